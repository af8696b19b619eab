"""Spark session settings and the shared folder for checkpoints and written tables.

Jobs never pick a machine-local folder on a cluster: streaming checkpoints,
keyed tables and result stores live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting (a test,
a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from runtime sizes and
# splits skewed join partitions; the session zone is pinned so timestamps print
# the same everywhere.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shopflow", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``conf`` entries use underscores for dots, e.g. ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``. A local session without it gets one new
    folder under the system temporary directory for its lifetime.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        folder = tempfile.mkdtemp(prefix="shopflow-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
        _LOCAL_DIRS[app] = folder
    return _LOCAL_DIRS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
