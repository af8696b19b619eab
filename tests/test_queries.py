"""Registered jobs on the smallest shop folder and the odd-rows folder, against reference SQL."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from compare import diff, multiset
from shopflow.plans import browse, changelog, customers, messages, reference_sql as ref, sales, streams
from shopflow.plans.shop import ShopData

CHECKS = {
    "decode_json_records": (messages.decode_json_records, ref.DECODE_JSON_RECORDS_SQL),
    "decode_products": (messages.decode_products, ref.DECODE_PRODUCTS_SQL),
    "decode_orders": (messages.decode_orders, ref.DECODE_ORDERS_SQL),
    "decode_browse_events": (messages.decode_browse_events, ref.DECODE_BROWSE_EVENTS_SQL),
    "drop_empty_messages": (messages.drop_empty_messages, ref.DROP_EMPTY_MESSAGES_SQL),
    "reject_bad_records": (streams.reject_bad_records, ref.REJECT_BAD_RECORDS_SQL),
    "topic_source": (streams.topic_source, ref.TOPIC_SOURCE_SQL),
    "replayed_messages": (messages.replayed_messages, ref.REPLAYED_MESSAGES_SQL),
    "message_outcomes": (messages.message_outcomes, ref.MESSAGE_OUTCOMES_SQL),
    "rejects_by_reason": (messages.rejects_by_reason, ref.REJECTS_BY_REASON_SQL),
    "merged_arrivals": (messages.merged_arrivals, ref.MERGED_ARRIVALS_SQL),
    "tumbling_window": (messages.tumbling_window, ref.TUMBLING_WINDOW_SQL),
    "time_format": (messages.time_format, ref.TIME_FORMAT_SQL),
    "sql_scalar_function": (streams.sql_scalar_function, ref.SQL_SCALAR_FUNCTION_SQL),
    "event_time_millis": (messages.event_time_millis, ref.EVENT_TIME_MILLIS_SQL),
    "browse_arrival_lag": (messages.browse_arrival_lag, ref.BROWSE_ARRIVAL_LAG_SQL),
    "normalize_attributes": (sales.normalize_attributes, ref.NORMALIZE_ATTRIBUTES_SQL),
    "user_dimension": (sales.user_dimension, ref.USER_DIMENSION_SQL),
    "product_dimension": (sales.product_dimension, ref.PRODUCT_DIMENSION_SQL),
    "user_dimension_as_of": (sales.user_dimension_as_of, ref.USER_DIMENSION_AS_OF_SQL),
    "user_versions": (sales.user_versions, ref.USER_VERSIONS_SQL),
    "dimension_churn": (sales.dimension_churn, ref.DIMENSION_CHURN_SQL),
    "latest_per_key": (sales.latest_order_per_id, ref.LATEST_PER_KEY_SQL),
    "resent_orders": (sales.resent_orders, ref.RESENT_ORDERS_SQL),
    "order_id_conflicts": (sales.order_id_conflicts, ref.ORDER_ID_CONFLICTS_SQL),
    "lookup_join_keyed": (sales.lookup_join_keyed, ref.LOOKUP_JOIN_KEYED_SQL),
    "lookup_join_star": (sales.lookup_join_star, ref.LOOKUP_JOIN_STAR_SQL),
    "filter_matching_keys": (sales.filter_matching_keys, ref.FILTER_MATCHING_KEYS_SQL),
    "lookup_join_asof": (sales.lookup_join_asof, ref.LOOKUP_JOIN_ASOF_SQL),
    "order_totals": (sales.order_totals_batch, ref.ORDER_TOTALS_SQL),
    "order_totals_decimal": (sales.order_totals_decimal, ref.ORDER_TOTALS_DECIMAL_SQL),
    "totals_as_of": (sales.totals_as_of, ref.TOTALS_AS_OF_SQL),
    "composite_key": (sales.composite_key, ref.COMPOSITE_KEY_SQL),
    "label_collisions": (sales.label_collisions, ref.LABEL_COLLISIONS_SQL),
    "live_sales": (sales.live_sales, ref.LIVE_SALES_SQL),
    "unmatched_orders": (sales.unmatched_orders, ref.UNMATCHED_ORDERS_SQL),
    "retract_changelog": (changelog.retract_changelog, ref.RETRACT_CHANGELOG_SQL),
    "changelog_upserts": (changelog.changelog_upserts, ref.CHANGELOG_UPSERTS_SQL),
    "window_compaction": (changelog.window_compaction, ref.WINDOW_COMPACTION_SQL),
    "browse_enrichment": (browse.browse_enrichment, ref.BROWSE_ENRICHMENT_SQL),
    "browse_activity": (browse.browse_activity, ref.BROWSE_ACTIVITY_SQL),
    "stream_sql_view": (streams.stream_sql_view, ref.STREAM_SQL_VIEW_SQL),
    "lookup_join_jdbc": (browse.lookup_join_jdbc, ref.LOOKUP_JOIN_JDBC_SQL),
    "product_key_fanout": (browse.product_key_fanout, ref.PRODUCT_KEY_FANOUT_SQL),
    "unmatched_browse_events": (browse.unmatched_browse_events, ref.UNMATCHED_BROWSE_EVENTS_SQL),
    "project_nested_fields": (browse.project_nested_fields, ref.PROJECT_NESTED_FIELDS_SQL),
    "jdbc_upsert": (streams.jdbc_upsert, ref.JDBC_UPSERT_SQL),
    "browse_sessions": (browse.browse_sessions, ref.BROWSE_SESSIONS_SQL),
    "customer_summary": (customers.customer_summary, ref.CUSTOMER_SUMMARY_SQL),
    "browse_order_link": (customers.browse_order_link, ref.BROWSE_ORDER_LINK_SQL),
    "totals_reconciliation": (sales.totals_reconciliation, ref.TOTALS_RECONCILIATION_SQL),
    "daily_type_sales": (streams.daily_type_sales, ref.DAILY_TYPE_SALES_SQL),
    "keyed_table_scan": (browse.keyed_table_scan, ref.KEYED_TABLE_SCAN_SQL),
    "jdbc_table_scan": (browse.jdbc_table_scan, ref.JDBC_TABLE_SCAN_SQL),
    "running_quantity": (sales.running_quantity, ref.RUNNING_QUANTITY_SQL),
    "running_revenue": (sales.running_revenue, ref.RUNNING_REVENUE_SQL),
    "bind_result_schema": (sales.bind_result_schema, ref.ORDER_TOTALS_SQL),
    "totals_backfill": (streams.totals_backfill, ref.ORDER_TOTALS_SQL),
    "product_dimension_stream": (streams.product_dimension, ref.PRODUCT_DIMENSION_SQL),
    "browse_enrichment_stream": (streams.browse_enrichment, ref.BROWSE_ENRICHMENT_SQL),
    "live_flush": (streams.live_flush, ref.ORDER_TOTALS_SQL),
    "order_totals_stream": (streams.order_totals, ref.ORDER_TOTALS_SQL),
    "live_sales_stream": (streams.live_sales, ref.LIVE_SALES_SQL),
    "resume_totals": (streams.resume_totals, ref.ORDER_TOTALS_SQL),
    "append_sink": (streams.append_sink, ref.BROWSE_ENRICHMENT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_against_reference_sql(spark, folder, name):
    job, sql = CHECKS[name]
    only_spark, only_sql = diff(job(spark, folder), folder, sql)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


def test_outcomes_account_for_every_message(spark, folder):
    for r in messages.message_outcomes(spark, folder).collect():
        assert r.messages == r.skipped + r.rejected + r.kept


def test_reject_causes_add_up_to_rejects(spark, folder):
    per_topic = {r.topic: r.rejected for r in messages.message_outcomes(spark, folder).collect()}
    by_cause = {}
    for r in messages.rejects_by_reason(spark, folder).collect():
        by_cause[r.topic] = by_cause.get(r.topic, 0) + r.rejected
    assert by_cause == {t: n for t, n in per_topic.items() if n}


def test_stream_totals_equal_batch(spark, small_dir):
    only_a, only_b = diff_frames(streams.order_totals(spark, small_dir), sales.order_totals_batch(spark, small_dir))
    assert not only_a and not only_b


def test_stream_dimension_equals_batch(spark, small_dir):
    assert multiset(streams.user_dimension(spark, small_dir).collect()) == multiset(
        sales.user_dimension(spark, small_dir).collect()
    )


def test_keyed_upsert_in_two_batches_equals_dimension(spark, folder):
    assert multiset(streams.keyed_upsert(spark, folder).collect()) == multiset(
        sales.user_dimension(spark, folder).collect()
    )


def test_live_sales_stream_equals_replay(spark, folder):
    only_a, only_b = diff_frames(streams.live_sales(spark, folder), sales.live_sales(spark, folder))
    assert not only_a and not only_b


def test_changelog_folds_to_totals(spark, folder):
    only_a, only_b = diff_frames(changelog.changelog_fold(spark, folder), sales.order_totals_batch(spark, folder))
    assert not only_a and not only_b


def diff_frames(a, b):
    from compare import diff_rows

    cols = b.columns
    return diff_rows(a.select(*cols).collect(), b.collect())


def test_jdbc_upsert_merge(spark, folder):
    merged = streams.jdbc_upsert(spark, folder)
    new = sales.order_totals_batch(spark, folder)
    saved = spark.read.parquet(os.path.join(folder, "saved_totals.parquet"))
    keys = ["userName", "productType", "productName", "buyDate"]
    cond = None
    for k in keys:
        c = saved[k].eqNullSafe(new[k])
        cond = c if cond is None else cond & c
    untouched = saved.join(new, cond, "left_anti")
    assert merged.count() == untouched.count() + new.count()


def test_merged_arrivals_numbering(spark, folder):
    rows = messages.merged_arrivals(spark, folder).collect()
    assert sorted(r.seq for r in rows) == list(range(1, len(rows) + 1))
    rank = {"shop.users": 0, "shop.products": 1, "shop.orders": 2}
    ordered = sorted(rows, key=lambda r: r.seq)
    keys = [(r.timestamp, rank.get(r.topic, 9), r.partition, r.offset) for r in ordered]
    assert keys == sorted(keys)


def test_sql_lookup_function_equals_keyed_join(spark, folder):
    assert multiset(streams.sql_lookup_function(spark, folder).collect()) == multiset(
        sales.lookup_join_keyed(spark, folder).collect()
    )


def test_last_emitted_totals_equal_batch(spark, folder):
    groups = ["userName", "productType", "productName", "buyDate"]
    emitted = streams.update_mode_totals(spark, folder)
    last = emitted.groupBy(*groups).agg(F.max_by(F.struct("productCount", "totalMoney"), "batch_id").alias("t"))
    only_a, only_b = diff_frames(last.select(*groups, "t.*"), sales.order_totals_batch(spark, folder))
    assert not only_a and not only_b


def test_cached_lookup_is_at_most_its_lifetime_stale(spark, folder):
    versions = {}
    for r in ShopData(spark, folder).accepted_users().orderBy("timestamp", "partition", "offset").collect():
        versions.setdefault(r.uid, []).append((r.timestamp, r.uname))
    found = {(r.partition, r.offset): r for r in streams.lookup_join_cached(spark, folder).collect()}
    lifetime = timedelta(seconds=streams.CACHE_TTL_SECONDS)
    for order in ShopData(spark, folder).orders().where("userID is not null").collect():
        known = versions.get(order.userID, [])
        before = [name for at, name in known if at <= order.timestamp - lifetime]
        since = [name for at, name in known if order.timestamp - lifetime < at <= order.timestamp]
        row = found.pop((order.partition, order.offset), None)
        assert row.uname in before[-1:] + since if row else not before
    assert not found


BATCH_JOBS = {name: job for name, (job, _) in CHECKS.items() if job.__module__ != streams.__name__}


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plans_stay_parallel_and_in_the_jvm(spark, small_dir, name):
    plan = BATCH_JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    if name != "merged_arrivals":  # its only single-partition step sums one row per partition
        assert "SinglePartition" not in plan
