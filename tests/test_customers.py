"""Orders linked to the browsing before them, on made-up messages with copies and a busy pair."""

import json
import random
from datetime import datetime, timedelta, timezone

from shopflow.plans.customers import browse_order_link

START = datetime(2026, 5, 3, tzinfo=timezone.utc)
SCHEMA = "value string, topic string, partition int, offset long, timestamp timestamp"


def test_links_match_brute_force_and_shuffle_messages_once(spark, tmp_path):
    rng = random.Random(4)
    pick = lambda: (rng.choice([1, 1, 1, 2, 3]), rng.choice([7, 7, 8]))
    minute = lambda: rng.randrange(400)
    orders = [(*pick(), minute(), i) for i in range(60)]
    events = [(*pick(), minute(), i, rng.choice(["click", "cart"])) for i in range(80) if i % 4]
    time = lambda m: START + timedelta(minutes=m)
    shown = lambda m: (time(m) + timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S")
    sent = [(json.dumps({"userID": u, "productID": p}), "order", 0, i, time(m)) for u, p, m, i in orders]
    seen = [
        (json.dumps({"userID": f"user_{u}", "productID": f"product_{p}", "eventTime": shown(m), "eventType": t}), "browse", 1, i, START)
        for u, p, m, i, t in events
    ]
    for k, name in enumerate(["user_01", "user_+1", "User_1", "user_1 ", "user_", "user_99999999999", None]):  # none of them is user 1
        seen.append((json.dumps({"userID": name, "productID": "product_7", "eventTime": shown(0)}), "browse", 2, k, START))
    spark.createDataFrame(sent + sent[:9], SCHEMA).write.parquet(f"{tmp_path}/order_topic.parquet")
    spark.createDataFrame(seen + seen[:9], SCHEMA).write.parquet(f"{tmp_path}/browse_topic.parquet")
    expected = set()
    for u, p, m, i in orders:
        same = sorted((e[2], e[3], e[4]) for e in events if e[:2] == (u, p))
        before = [e for e in same if e[0] <= m]
        if same:
            expected.add((0, i, u, p, len(same), len(before), *((1, *before[-1][1:]) if before else (None, None, None))))
    found = browse_order_link(spark, str(tmp_path))
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    # One exchange of the messages for each of its two uses, and two of their summaries.
    assert browse_order_link(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4
