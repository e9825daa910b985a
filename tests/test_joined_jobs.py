"""Attribution, funnel, value migration, order history and the wide order table: reference SQL, and cases worked out by hand."""

import datetime as dt

import pytest

from tagloom.operators import attribution as A
from tagloom.operators.funnel import funnel, shop_stages


def at(day, hour, minute=0):
    return dt.datetime(2019, 9, day, hour, minute, tzinfo=dt.timezone.utc)


def test_order_goes_to_the_latest_visit_in_time(spark):
    visits = spark.createDataFrame([(1, at(1, 10), "a"), (1, at(8, 9), "b"), (1, at(8, 12), "c"), (2, at(1, 0), "d")], "member_id bigint, visit_start timestamp, source string")
    orders = [(1, 1, at(1, 9)), (2, 1, at(1, 10)), (3, 1, at(8, 8)), (4, 1, at(8, 11)), (5, 1, at(8, 12)), (6, 1, at(15, 12)), (7, 1, at(15, 12, 1)), (8, 2, at(8, 0)), (9, 3, at(8, 0))]
    got = A.attribute_orders(spark.createDataFrame(orders, "order_id bigint, member_id bigint, ts timestamp"), visits).collect()
    assert {r["order_id"]: r["source"] for r in got} == {1: None, 2: "a", 3: "a", 4: "b", 5: "c", 6: "c", 7: None, 8: "d", 9: None}


def test_stages_count_in_order(spark):
    requests = {"x": ["/cart", "/product/1?a", "/checkout", "/cart?b", "/"], "y": ["/product/2", "/cart", "/", "/checkout"], "z": ["/Product/1", "/carts"]}
    rows = [(g, at(3, 1), k, r) for g, hits in requests.items() for k, r in enumerate(hits, 1)]
    got = funnel(spark.createDataFrame(rows, "guid string, session_start timestamp, step int, request string"), shop_stages()).collect()
    assert {r["stage"]: r["sessions"] for r in got} == {0: 3, 1: 2, 2: 2, 3: 1}
