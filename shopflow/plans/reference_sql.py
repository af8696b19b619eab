"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is a standalone query over the shop tables registered as views
under their own names (``user_topic``, ``order_topic``, ``browse_users``, ...).
They restate the decoding, de-duplication, dimension and totals rules in plain
SQL, as an independent check of the Spark jobs; tests run both and compare.
They are written for clarity, not speed, and do not model text after a
complete JSON object (DuckDB rejects it, the decoder ignores it).
"""

from __future__ import annotations

# Declared message fields per topic table, with their decoded types.
_FIELDS = {
    "user_topic": [("userID", "INT"), ("userName", "STRING"), ("sex", "STRING"), ("address", "STRING")],
    "product_topic": [("productID", "INT"), ("productName", "STRING"), ("productType", "STRING")],
    "order_topic": [
        ("orderID", "INT"),
        ("userID", "INT"),
        ("productID", "INT"),
        ("productCount", "INT"),
        ("money", "DOUBLE"),
        ("buyDate", "STRING"),
    ],
    "browse_topic": [
        ("userID", "STRING"),
        ("eventTime", "STRING"),
        ("eventType", "STRING"),
        ("productID", "STRING"),
        ("productPrice", "INT"),
    ],
}


def _typed(name: str, kind: str) -> tuple[str, str]:
    """(typed value, accepted) expressions for one field of JSON text ``j``."""
    t = f"json_type(j, '$.{name}')"
    s = f"json_extract_string(j, '$.{name}')"
    absent = f"({t} IS NULL OR {t} = 'NULL')"
    if kind == "INT":
        value = (
            f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({s} AS INTEGER) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"
        )
    elif kind == "DOUBLE":
        value = (
            f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END"
        )
    else:
        value = f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    return value, f"({absent} OR ({value}) IS NOT NULL)"


def outcomes_sql(table: str) -> str:
    """Every distinct message of ``table`` with its outcome and decoded fields."""
    fields = _FIELDS[table]
    typed = [_typed(n, k) for n, k in fields]
    ok = " AND ".join(o for _, o in typed)
    cols = ", ".join(f'CASE WHEN outcome = \'kept\' THEN {v} END AS "{n}"' for (n, _), (v, _) in zip(fields, typed))
    return f"""
    SELECT DISTINCT "topic", "partition", "offset", "timestamp", "value", outcome, {cols}
    FROM (
      SELECT *, CASE
          WHEN value IS NULL OR value = '' THEN 'skipped'
          WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND {ok} THEN 'kept'
          ELSE 'rejected' END AS outcome
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM {table})
    )"""


def reasons_sql(table: str) -> str:
    """Every distinct rejected message of ``table`` with the cause of its rejection."""
    fields = _FIELDS[table]
    blame = " ".join(f"WHEN NOT {_typed(n, k)[1]} THEN 'field:{n}'" for n, k in fields)
    return f"""
    SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' {blame} ELSE 'malformed' END AS reason
    FROM (
      SELECT DISTINCT "topic", "partition", "offset", "timestamp", "value",
             CASE WHEN json_valid(value) THEN value END AS j
      FROM ({outcomes_sql(table)}) WHERE outcome = 'rejected'
    )"""


def records_sql(table: str) -> str:
    """Kept messages of ``table``, one row per message, with envelope and fields."""
    names = ", ".join(f'"{n}"' for n, _ in _FIELDS[table])
    return f"""SELECT "topic", "partition", "offset", "timestamp", {names}
    FROM ({outcomes_sql(table)}) WHERE outcome = 'kept'"""


_ARRIVAL_DESC = '"timestamp" DESC, "partition" DESC, "offset" DESC'

USER_TABLE_CTE = f"""
users AS (
  SELECT "userID" AS uid, coalesce("userName", '') AS uname, coalesce(sex, '') AS sex,
         coalesce(address, '') AS address, "timestamp", "partition", "offset"
  FROM ({records_sql('user_topic')}) WHERE "userID" IS NOT NULL
),
user_dim AS (
  SELECT uid, uname, sex, address FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY {_ARRIVAL_DESC}) AS rn FROM users
  ) WHERE rn = 1
)"""

PRODUCT_TABLE_CTE = f"""
products AS (
  SELECT "productID" AS pid, coalesce("productName", '') AS pname, coalesce("productType", '') AS pt,
         "timestamp", "partition", "offset"
  FROM ({records_sql('product_topic')}) WHERE "productID" IS NOT NULL
),
product_dim AS (
  SELECT pid, pname, pt FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY {_ARRIVAL_DESC}) AS rn FROM products
  ) WHERE rn = 1
)"""

USER_DIMENSION_SQL = f"""
WITH {USER_TABLE_CTE}
SELECT uid AS "rowKey", {{'uid': uid, 'uname': uname, 'sex': sex, 'address': address}} AS f FROM user_dim
"""

PRODUCT_DIMENSION_SQL = f"""
WITH {PRODUCT_TABLE_CTE}
SELECT pid AS "rowKey", {{'pid': pid, 'pname': pname, 'pt': pt}} AS f FROM product_dim
"""

ORDER_TOTALS_SQL = f"""
WITH {USER_TABLE_CTE}, {PRODUCT_TABLE_CTE},
orders AS (SELECT * FROM ({records_sql('order_topic')}))
SELECT u.uname AS "userName", p.pt AS "productType", p.pname AS "productName", o."buyDate",
       CAST(sum(o."productCount") AS BIGINT) AS "productCount",
       sum(o.money * o."productCount") AS "totalMoney"
FROM orders o
JOIN user_dim u ON o."userID" = u.uid
JOIN product_dim p ON o."productID" = p.pid
GROUP BY ALL
"""

MESSAGE_OUTCOMES_SQL = "\nUNION ALL\n".join(
    f"""SELECT min("topic") AS topic, count(*) AS messages,
       count(*) FILTER (WHERE outcome = 'skipped') AS skipped,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE outcome = 'kept') AS kept
FROM ({outcomes_sql(t)})"""
    for t in ("user_topic", "product_topic", "order_topic", "browse_topic")
)

_VALID_EVENT_TIME = (
    "(regexp_full_match(\"eventTime\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(\"eventTime\", '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

BROWSE_ENRICHMENT_SQL = f"""
WITH events AS (SELECT * FROM ({records_sql('browse_topic')}) WHERE {_VALID_EVENT_TIME})
SELECT e."userID", e."eventTime", e."eventType", e."productID", e."productPrice",
       u.f1.name AS "userName", u.f1.age AS "userAge", p."productName", p."productCategory"
FROM events e
JOIN browse_users u ON e."userID" = u.uid
JOIN browse_products p ON e."productID" = p.pid
"""

EVENT_TIME_MILLIS_SQL = f"""
SELECT "partition", "offset", "eventTime",
       CASE WHEN {_VALID_EVENT_TIME}
            THEN epoch_ms(try_strptime("eventTime", '%Y-%m-%d %H:%M:%S')) - 8 * 3600 * 1000 END
            AS "eventTimeTimestamp"
FROM ({records_sql('browse_topic')})
"""

# Topics and decoding ----------------------------------------------------------

_TOPIC_TABLES = ("user_topic", "product_topic", "order_topic", "browse_topic")

_ALL_MESSAGES = " UNION ALL ".join(
    f'SELECT value, "topic", "partition", "offset", "timestamp" FROM {t}' for t in _TOPIC_TABLES
)

TOPIC_SOURCE_SQL = f"SELECT DISTINCT * FROM ({_ALL_MESSAGES})"

DROP_EMPTY_MESSAGES_SQL = f"""
SELECT DISTINCT "topic", "partition", "offset", "timestamp", value
FROM ({_ALL_MESSAGES}) WHERE value IS NOT NULL AND value <> ''
"""

REJECT_BAD_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT "topic", "partition", "offset", value FROM ({outcomes_sql(t)}) WHERE outcome = 'rejected'"""
    for t in _TOPIC_TABLES
)

REPLAYED_MESSAGES_SQL = f"""
SELECT "topic", "partition", "offset", count(*) AS copies
FROM ({_ALL_MESSAGES}) GROUP BY ALL HAVING count(*) >= 2
"""


def _decoded_sql(table: str) -> str:
    names = ", ".join(f'"{n}"' for n, _ in _FIELDS[table])
    return f'SELECT "partition", "offset", "timestamp", {names} FROM ({records_sql(table)})'


DECODE_JSON_RECORDS_SQL = _decoded_sql("user_topic")
DECODE_PRODUCTS_SQL = _decoded_sql("product_topic")
DECODE_ORDERS_SQL = _decoded_sql("order_topic")
DECODE_BROWSE_EVENTS_SQL = _decoded_sql("browse_topic")

NORMALIZE_ATTRIBUTES_SQL = f"""
WITH {USER_TABLE_CTE}
SELECT "partition", "offset", uid, uname, sex, address FROM users
"""

_ORDERS_CTE = f"orders AS (SELECT * FROM ({records_sql('order_topic')}))"

RESENT_ORDERS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT "orderID", count(*) AS messages FROM orders WHERE "orderID" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

LATEST_PER_KEY_SQL = f"""
WITH {_ORDERS_CTE}
SELECT "orderID", "partition", "offset", "userID", "productID", "productCount", money, "buyDate" FROM (
  SELECT *, row_number() OVER (PARTITION BY "orderID" ORDER BY {_ARRIVAL_DESC}) AS rn
  FROM orders WHERE "orderID" IS NOT NULL
) WHERE rn = 1
"""

TIME_FORMAT_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S') AS formatted
FROM order_topic
"""

SQL_SCALAR_FUNCTION_SQL = """
SELECT DISTINCT "partition", "offset",
       CASE WHEN "partition" % 2 = 0 THEN strftime(timezone('UTC', "timestamp"), '%Y-%m-%d')
            ELSE strftime(timezone('UTC', "timestamp"), '%H:%M') END AS formatted
FROM order_topic
"""

TUMBLING_WINDOW_SQL = """
SELECT to_timestamp(w * 10) AS window_start, to_timestamp(w * 10 + 10) AS window_end, count(*) AS messages
FROM (SELECT DISTINCT "partition", "offset", CAST(floor(epoch("timestamp") / 10) AS BIGINT) AS w FROM order_topic)
GROUP BY w
"""

# Lookups ----------------------------------------------------------------------

LOOKUP_JOIN_KEYED_SQL = f"""
WITH {USER_TABLE_CTE}, {_ORDERS_CTE}
SELECT o."partition", o."offset", o."orderID", o."userID", u.uname, u.sex, u.address
FROM orders o JOIN user_dim u ON o."userID" = u.uid
"""

LOOKUP_JOIN_STAR_SQL = f"""
WITH {USER_TABLE_CTE}, {PRODUCT_TABLE_CTE}, {_ORDERS_CTE}
SELECT o."partition", o."offset", o."orderID", o."buyDate", o."productCount", o.money, u.uname, p.pname, p.pt
FROM orders o JOIN user_dim u ON o."userID" = u.uid JOIN product_dim p ON o."productID" = p.pid
"""

FILTER_MATCHING_KEYS_SQL = f"""
WITH {USER_TABLE_CTE}, {PRODUCT_TABLE_CTE}, {_ORDERS_CTE}
SELECT o."partition", o."offset", o."orderID", o."userID", o."productID", u.uid, p.pid
FROM orders o JOIN user_dim u ON o."userID" = u.uid JOIN product_dim p ON o."productID" = p.pid
"""

LOOKUP_JOIN_JDBC_SQL = f"""
SELECT e."partition", e."offset", e."productID", p."productName", p."productCategory", p."updatedAt"
FROM ({records_sql('browse_topic')}) e JOIN browse_products p ON e."productID" = p.pid
"""

USER_DIMENSION_AS_OF_SQL = USER_DIMENSION_SQL.replace(
    'WHERE "userID" IS NOT NULL', "WHERE \"userID\" IS NOT NULL AND \"timestamp\" <= TIMESTAMPTZ '2026-05-07 00:00:00+00'"
)

USER_VERSIONS_SQL = f"""
WITH {USER_TABLE_CTE}
SELECT uid AS "userID", "partition", "offset", "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY uid ORDER BY "timestamp", "partition", "offset") AS valid_to,
       uname, sex, address
FROM users
"""

_ASOF_USERS = f"""
WITH {USER_TABLE_CTE}, {_ORDERS_CTE},
seq AS (
  SELECT uid AS k, "timestamp", 0 AS rnk, "partition", "offset", uname, sex, address,
         NULL::INTEGER AS "orderID" , false AS is_order
  FROM users
  UNION ALL
  SELECT "userID", "timestamp", 2, "partition", "offset", NULL, NULL, NULL, "orderID", true
  FROM orders WHERE "userID" IS NOT NULL
),
filled AS (
  SELECT *,
    last_value(uname IGNORE NULLS) OVER w AS f_uname,
    last_value(sex IGNORE NULLS) OVER w AS f_sex,
    last_value(address IGNORE NULLS) OVER w AS f_address
  FROM seq
  WINDOW w AS (PARTITION BY k ORDER BY "timestamp", rnk, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

LOOKUP_JOIN_ASOF_SQL = f"""{_ASOF_USERS}
SELECT "partition", "offset", k AS "userID", f_uname AS uname, f_sex AS sex, f_address AS address
FROM filled WHERE is_order AND f_uname IS NOT NULL
"""

# Orders meeting the dimensions as they stood on arrival (users rank 0, products 1, orders 2).
_LIVE_CTE = f"""
WITH {USER_TABLE_CTE}, {PRODUCT_TABLE_CTE}, {_ORDERS_CTE},
useq AS (
  SELECT uid AS k, "timestamp", 0 AS rnk, "partition", "offset", uname, false AS is_order FROM users
  UNION ALL
  SELECT "userID", "timestamp", 2, "partition", "offset", NULL, true FROM orders WHERE "userID" IS NOT NULL
),
uf AS (
  SELECT "partition", "offset", last_value(uname IGNORE NULLS) OVER (
    PARTITION BY k ORDER BY "timestamp", rnk, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_uname, is_order
  FROM useq
),
pseq AS (
  SELECT pid AS k, "timestamp", 1 AS rnk, "partition", "offset", pname, pt, false AS is_order FROM products
  UNION ALL
  SELECT "productID", "timestamp", 2, "partition", "offset", NULL, NULL, true FROM orders WHERE "productID" IS NOT NULL
),
pf AS (
  SELECT "partition", "offset", is_order,
    last_value(pname IGNORE NULLS) OVER w AS a_pname, last_value(pt IGNORE NULLS) OVER w AS a_pt
  FROM pseq
  WINDOW w AS (PARTITION BY k ORDER BY "timestamp", rnk, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
arrived AS (
  SELECT o.*, uf.a_uname, pf.a_pname, pf.a_pt
  FROM orders o
  LEFT JOIN (SELECT * FROM uf WHERE is_order) uf ON o."partition" = uf."partition" AND o."offset" = uf."offset"
  LEFT JOIN (SELECT * FROM pf WHERE is_order) pf ON o."partition" = pf."partition" AND o."offset" = pf."offset"
)"""

LIVE_SALES_SQL = f"""{_LIVE_CTE}
SELECT a_uname AS "userName", a_pt AS "productType", a_pname AS "productName", "buyDate",
       CAST(sum("productCount") AS BIGINT) AS "productCount", sum(money * "productCount") AS "totalMoney"
FROM arrived WHERE a_uname IS NOT NULL AND a_pname IS NOT NULL
GROUP BY ALL
"""

UNMATCHED_ORDERS_SQL = f"""{_LIVE_CTE}
SELECT "partition", "offset", "orderID", "userID", "productID",
  CASE WHEN "userID" IS NULL OR "userID" NOT IN (SELECT uid FROM users) THEN 'user_missing'
       WHEN a_uname IS NULL THEN 'user_late'
       WHEN "productID" IS NULL OR "productID" NOT IN (SELECT pid FROM products) THEN 'product_missing'
       ELSE 'product_late' END AS reason
FROM arrived WHERE a_uname IS NULL OR a_pname IS NULL
"""

# Browse -----------------------------------------------------------------------

KEYED_TABLE_SCAN_SQL = "SELECT uid, f1 FROM browse_users"
JDBC_TABLE_SCAN_SQL = 'SELECT pid, "productName", "productCategory", "updatedAt" FROM browse_products'
PROJECT_NESTED_FIELDS_SQL = 'SELECT uid, f1.name AS "userName", f1.age AS "userAge" FROM browse_users'

PRODUCT_KEY_FANOUT_SQL = """
SELECT pid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT pid, "productName", "productCategory", "updatedAt", count(*) AS n
      FROM browse_products WHERE pid IS NOT NULL GROUP BY ALL)
GROUP BY pid HAVING sum(n) >= 2
"""

STREAM_SQL_VIEW_SQL = f"""
SELECT "userID", "eventTime", "eventTimeTimestamp", "eventType", "productID", "productPrice"
FROM ({EVENT_TIME_MILLIS_SQL.replace('SELECT "partition", "offset", "eventTime",', 'SELECT *,')})
WHERE "eventTimeTimestamp" IS NOT NULL
"""

BROWSE_ARRIVAL_LAG_SQL = f"""
SELECT "partition", "offset", (epoch_us("timestamp") // 1000) - "eventTimeTimestamp" AS lag_ms
FROM ({EVENT_TIME_MILLIS_SQL.replace('SELECT "partition", "offset", "eventTime",', 'SELECT "partition", "offset", "timestamp", "eventTime",')})
WHERE "eventTimeTimestamp" IS NOT NULL
"""

UNMATCHED_BROWSE_EVENTS_SQL = f"""
SELECT "partition", "offset", "userID", "productID",
  CASE WHEN NOT coalesce({_VALID_EVENT_TIME}, false) THEN 'bad_time'
       WHEN "userID" IS NULL OR "userID" NOT IN (SELECT uid FROM browse_users) THEN 'user_missing'
       ELSE 'product_missing' END AS reason
FROM ({records_sql('browse_topic')})
WHERE NOT coalesce({_VALID_EVENT_TIME}, false)
   OR "userID" IS NULL OR "userID" NOT IN (SELECT uid FROM browse_users)
   OR "productID" IS NULL OR "productID" NOT IN (SELECT pid FROM browse_products WHERE pid IS NOT NULL)
"""

# Totals variants --------------------------------------------------------------

_KEYS = '"userName", "productType", "productName", "buyDate"'

RUNNING_QUANTITY_SQL = f'SELECT {_KEYS}, "productCount" FROM ({ORDER_TOTALS_SQL})'
RUNNING_REVENUE_SQL = f'SELECT {_KEYS}, "totalMoney" FROM ({ORDER_TOTALS_SQL})'

COMPOSITE_KEY_SQL = f"""
SELECT {_KEYS}, concat_ws(':', coalesce("userName", 'null'), coalesce("productType", 'null'),
       coalesce("productName", 'null'), coalesce("buyDate", 'null')) AS label
FROM ({ORDER_TOTALS_SQL})
"""

LABEL_COLLISIONS_SQL = f"SELECT label, count(*) AS groups FROM ({COMPOSITE_KEY_SQL}) GROUP BY label HAVING count(*) >= 2"

TOTALS_AS_OF_SQL = (
    ORDER_TOTALS_SQL.replace(
        'WHERE "userID" IS NOT NULL', "WHERE \"userID\" IS NOT NULL AND \"timestamp\" <= TIMESTAMPTZ '2026-05-07 12:00:00+00'"
    )
    .replace(
        'WHERE "productID" IS NOT NULL',
        "WHERE \"productID\" IS NOT NULL AND \"timestamp\" <= TIMESTAMPTZ '2026-05-07 12:00:00+00'",
    )
    .replace(
        f"orders AS (SELECT * FROM ({records_sql('order_topic')}))",
        f"orders AS (SELECT * FROM ({records_sql('order_topic')}) WHERE \"timestamp\" <= TIMESTAMPTZ '2026-05-07 12:00:00+00')",
    )
)

ORDER_TOTALS_DECIMAL_SQL = ORDER_TOTALS_SQL.replace(
    'sum(o.money * o."productCount") AS "totalMoney"',
    'CAST(sum(round(CAST(CAST(o.money AS VARCHAR) AS DECIMAL(38,20)), 2) * o."productCount") AS DOUBLE) AS "totalMoney"',
)

JDBC_UPSERT_SQL = f"""
WITH new AS ({ORDER_TOTALS_SQL})
SELECT s.* FROM saved_totals s
WHERE NOT EXISTS (
  SELECT 1 FROM new n WHERE n."userName" IS NOT DISTINCT FROM s."userName"
    AND n."productType" IS NOT DISTINCT FROM s."productType"
    AND n."productName" IS NOT DISTINCT FROM s."productName"
    AND n."buyDate" IS NOT DISTINCT FROM s."buyDate")
UNION ALL
SELECT * FROM new
"""

MERGED_ARRIVALS_SQL = """
SELECT "topic", "partition", "offset", "timestamp",
       row_number() OVER (ORDER BY "timestamp", rnk, "partition", "offset") AS seq
FROM (
  SELECT DISTINCT "topic", "partition", "offset", "timestamp", 0 AS rnk FROM user_topic
  UNION ALL SELECT DISTINCT "topic", "partition", "offset", "timestamp", 1 FROM product_topic
  UNION ALL SELECT DISTINCT "topic", "partition", "offset", "timestamp", 2 FROM order_topic
)
"""

# Changelog --------------------------------------------------------------------

_CHANGES_CTE = f"""
WITH {USER_TABLE_CTE}, {PRODUCT_TABLE_CTE}, {_ORDERS_CTE},
matched AS (
  SELECT o."partition", o."offset", o."timestamp", u.uname AS "userName", p.pt AS "productType",
         p.pname AS "productName", o."buyDate", CAST(o."productCount" AS BIGINT) AS q, o.money * o."productCount" AS m
  FROM orders o JOIN user_dim u ON o."userID" = u.uid JOIN product_dim p ON o."productID" = p.pid
),
running AS (
  SELECT *,
    sum(q) OVER w AS new_q, sum(m) OVER w AS new_m,
    sum(q) OVER wb AS old_q, sum(m) OVER wb AS old_m,
    count(*) OVER wb AS before_n
  FROM matched
  WINDOW w AS (PARTITION BY {_KEYS} ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY {_KEYS} ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
changes AS (
  SELECT * FROM running
  WHERE before_n = 0 OR new_q IS DISTINCT FROM old_q OR new_m IS DISTINCT FROM old_m
),
changelog AS (
  SELECT "partition", "offset", "timestamp", true AS is_add, {_KEYS}, new_q AS "productCount", new_m AS "totalMoney"
  FROM changes
  UNION ALL
  SELECT "partition", "offset", "timestamp", false, {_KEYS}, old_q, old_m FROM changes WHERE before_n > 0
)"""

RETRACT_CHANGELOG_SQL = f"""{_CHANGES_CTE}
SELECT "partition", "offset", is_add, {_KEYS}, "productCount", "totalMoney" FROM changelog
"""

CHANGELOG_UPSERTS_SQL = f"""{_CHANGES_CTE}
SELECT "partition", "offset", {_KEYS}, "productCount", "totalMoney" FROM changelog WHERE is_add
"""

WINDOW_COMPACTION_SQL = f"""{_CHANGES_CTE}
SELECT window_start, {_KEYS}, "productCount", "totalMoney" FROM (
  SELECT to_timestamp(CAST(floor(epoch("timestamp") / 10) AS BIGINT) * 10) AS window_start, *,
         row_number() OVER (PARTITION BY CAST(floor(epoch("timestamp") / 10) AS BIGINT), {_KEYS}
                            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM changelog WHERE is_add
) WHERE rn = 1
"""

REJECTS_BY_REASON_SQL = f"""
SELECT "topic", DATE '1970-01-01' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS day, reason,
       count(*) AS rejected
FROM ({" UNION ALL ".join(reasons_sql(t) for t in ("user_topic", "product_topic", "order_topic", "browse_topic"))})
GROUP BY ALL
"""

ORDER_ID_CONFLICTS_SQL = f"""WITH {_ORDERS_CTE}
SELECT "orderID", sum(n) AS messages, count(*) AS versions
FROM (SELECT "orderID", "userID", "productID", "productCount", money, "buyDate", count(*) AS n
      FROM orders WHERE "orderID" IS NOT NULL GROUP BY ALL)
GROUP BY "orderID" HAVING count(*) >= 2
"""

DIMENSION_CHURN_SQL = f"""
WITH {USER_TABLE_CTE},
ordered AS (
  SELECT *, lag(struct_pack(uname, sex, address)) OVER (PARTITION BY uid ORDER BY "timestamp", "partition", "offset") AS prev
  FROM users
)
SELECT DATE '1970-01-01' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS day,
       count(DISTINCT uid) AS changed_users, count(*) AS changes
FROM ordered
WHERE prev IS NOT NULL AND (prev.uname <> uname OR prev.sex <> sex OR prev.address <> address)
GROUP BY ALL
"""

BROWSE_ACTIVITY_SQL = f"""
SELECT "productID", "eventType", count(*) AS events, count(DISTINCT "userID") AS users
FROM ({records_sql('browse_topic')})
GROUP BY ALL
"""

_TIMED_EVENTS = f"""
events AS (
  SELECT *, make_timestamptz((epoch_ms(try_strptime("eventTime", '%Y-%m-%d %H:%M:%S')) - 8 * 3600 * 1000) * 1000) AS instant
  FROM ({records_sql('browse_topic')}) WHERE {_VALID_EVENT_TIME}
)"""

BROWSE_SESSIONS_SQL = f"""
WITH {_TIMED_EVENTS},
marked AS (
  SELECT *, coalesce(instant - lag(instant) OVER (PARTITION BY "userID" ORDER BY instant) > INTERVAL 30 MINUTE, true) AS begins
  FROM events WHERE "userID" IS NOT NULL
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY "userID" ORDER BY instant) AS visit FROM marked
)
SELECT "userID", min(instant) AS session_start, max(instant) AS session_end, count(*) AS events,
       count(DISTINCT "productID") AS products, count(*) FILTER (WHERE lower("eventType") = 'purchase') AS purchases
FROM numbered GROUP BY "userID", visit
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {USER_TABLE_CTE}, {PRODUCT_TABLE_CTE}, {_ORDERS_CTE}, {_TIMED_EVENTS},
bought AS (
  SELECT "userID", count(*) AS orders, CAST(sum("productCount") AS BIGINT) AS quantity,
         sum(money * "productCount") AS revenue, max(orders."timestamp") AS last_order
  FROM orders WHERE "productID" IN (SELECT pid FROM product_dim) GROUP BY "userID"
),
browsed AS (SELECT "userID" AS browser, count(*) AS n, max(instant) AS last_browse FROM events GROUP BY ALL)
SELECT uid AS "userID", uname, sex, address, coalesce(orders, 0) AS orders, quantity AS "productCount",
       revenue AS "totalMoney", last_order, coalesce(n, 0) AS browse_events, last_browse
FROM user_dim LEFT JOIN bought ON uid = bought."userID" LEFT JOIN browsed ON browser = 'user_' || uid
"""

BROWSE_ORDER_LINK_SQL = f"""
WITH {_ORDERS_CTE}, {_TIMED_EVENTS}
SELECT o."partition", o."offset", o."userID", o."productID", count(*) AS events,
       count(*) FILTER (WHERE instant <= o."timestamp") AS events_before,
       last(e."partition" ORDER BY instant, e."partition", e."offset") FILTER (WHERE instant <= o."timestamp") AS last_partition,
       last(e."offset" ORDER BY instant, e."partition", e."offset") FILTER (WHERE instant <= o."timestamp") AS last_offset,
       last(e."eventType" ORDER BY instant, e."partition", e."offset") FILTER (WHERE instant <= o."timestamp") AS last_type
FROM orders o JOIN events e ON e."userID" = 'user_' || o."userID" AND e."productID" = 'product_' || o."productID"
GROUP BY ALL
"""

DAILY_TYPE_SALES_SQL = f"""
SELECT "productType", "buyDate", CAST(sum("productCount") AS BIGINT) AS "productCount",
       sum("totalMoney") AS "totalMoney", count(DISTINCT "userName") AS buyers
FROM ({ORDER_TOTALS_SQL}) GROUP BY ALL
"""

LIVE_SALES_EXACT_SQL = LIVE_SALES_SQL.replace(
    'sum(money * "productCount") AS "totalMoney"',
    'CAST(sum(round(CAST(CAST(money AS VARCHAR) AS DECIMAL(38,20)), 2) * "productCount") AS DOUBLE) AS "totalMoney"',
)

TOTALS_RECONCILIATION_SQL = f"""
WITH live AS ({LIVE_SALES_EXACT_SQL}), again AS ({ORDER_TOTALS_DECIMAL_SQL})
SELECT coalesce(l."userName", a."userName") AS "userName", coalesce(l."productType", a."productType") AS "productType",
       coalesce(l."productName", a."productName") AS "productName", coalesce(l."buyDate", a."buyDate") AS "buyDate",
       CASE WHEN a."userName" IS NULL THEN 'live_only' WHEN l."userName" IS NULL THEN 'recomputed_only' ELSE 'changed' END AS status,
       l."productCount" AS live_count, l."totalMoney" AS live_money,
       a."productCount" AS recomputed_count, a."totalMoney" AS recomputed_money
FROM live l FULL JOIN again a ON l."userName" = a."userName" AND l."productType" = a."productType"
  AND l."productName" = a."productName" AND l."buyDate" IS NOT DISTINCT FROM a."buyDate"
WHERE l."userName" IS NULL OR a."userName" IS NULL
   OR l."productCount" IS DISTINCT FROM a."productCount" OR l."totalMoney" IS DISTINCT FROM a."totalMoney"
"""
