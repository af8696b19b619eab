"""Small shop inputs built by the tests. All names, ids and messages are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from shopflow.schemas import ENVELOPE

T0 = datetime(2020, 5, 1, tzinfo=timezone.utc)


def _msg(topic, offset, ms, body, partition=0):
    value = body if (body is None or isinstance(body, str)) else json.dumps(
        {k: v for k, v in body.items() if v is not None}, ensure_ascii=False
    )
    return (value, topic, partition, offset, T0 + timedelta(milliseconds=ms))


USERS = [
    (0, 1, "Ann", "F", "Hefei"),
    (1, 2, "Bo", "M", "Wuhan"),
    (2, 3, "Ann", "F", "Xian"),
    (3, 4, None, None, None),
    (4, 2, "Bob", "M", None),
    (5, None, "Kim", None, None),
]

PRODUCTS = [(0, 10, "pen", "office"), (1, 11, "茶", "food"), (2, 12, "c", "a:b"), (3, 13, "b:c", "a")]

# offset, ms, orderID, userID, productID, productCount, money, buyDate
ORDERS = [
    (0, 1000, 100, 1, 10, 2, 1.5, "2020-05-01"),
    (1, 2000, 101, 3, 10, 1, 2.0, "2020-05-01"),
    (2, 3000, 102, 2, 11, 3, 4.25, "May 1"),
    (3, 4000, 103, 9, 10, 1, 1.0, "2020-05-01"),
    (4, 5000, 104, 1, 99, 1, 1.0, "2020-05-01"),
    (5, 9999, 105, 2, 11, 1, None, "May 1"),
    (6, 10000, 100, 1, 10, 2, 1.5, "2020-05-01"),
    (7, 11000, 106, 4, 10, None, 3.0, None),
    (8, 12000, 107, 2, 11, 0, 9.0, "May 1"),
    (9, 31000, 108, 1, 12, 1, 1.0, "2020-05-01"),
    (10, 32000, 109, 1, 13, 1, 2.0, "2020-05-01"),
    (11, 33000, 110, 1, 10, -1, 1.5, "2020-05-01"),
]

EXPECTED_TOTALS = {
    ("Ann", "office", "pen", "2020-05-01"): (4, 6.5),
    ("Bob", "food", "茶", "May 1"): (4, 12.75),
    ("", "office", "pen", None): (None, None),
    ("Ann", "a:b", "c", "2020-05-01"): (1, 1.0),
    ("Ann", "a", "b:c", "2020-05-01"): (1, 2.0),
}


def user_messages():
    return [
        _msg("shop.users", off, 100 + off, {"userID": uid, "userName": n, "sex": s, "address": a})
        for off, uid, n, s, a in USERS
    ]


def product_messages():
    return [
        _msg("shop.products", off, 500 + off, {"productID": pid, "productName": n, "productType": t})
        for off, pid, n, t in PRODUCTS
    ]


def order_messages():
    keys = ["orderID", "userID", "productID", "productCount", "money", "buyDate"]
    return [_msg("shop.orders", row[0], row[1], dict(zip(keys, row[2:]))) for row in ORDERS]


def frame(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)
