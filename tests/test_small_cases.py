"""Small hand-made cases with known answers, and reruns that must change nothing."""

import datetime as dt
from decimal import Decimal

import pytest
from tagloom.operators import profiles as P
from tagloom.operators import scores as S
from tagloom.operators.clickstream import parse_access_log


def test_price_sensitivity_fixture(spark):
    # (gross, discount) per order; paid = gross - discount; member 5 has no discount
    orders = {1: [(199.49, 0), (499, 5), (376, 42.95)], 2: [(649, 60), (104.80, 23)],
              3: [(158, 4.34), (1099, 150), (1099, 0)], 4: [(1399, 420.50), (60.99, 5)], 5: [(100, 0)]}
    rows = [(m, Decimal(str(g)) - Decimal(str(d)), Decimal(str(d))) for m, os in orders.items() for g, d in os]
    df = spark.createDataFrame(rows, "member_id bigint, order_amount decimal(10,2), coupon_code_value decimal(10,2)")
    got = {r["member_id"]: round(r["score"], 6) for r in S.price_sensitivity(df).collect()}
    assert got == {1: 0.778231, 2: 1.220218, 3: 0.830440, 4: 1.582881, 5: 0.0}


def test_activity_score_bands(spark):
    base = dt.datetime(2019, 8, 9, 10, 0)
    hits = [(i, 1, base + dt.timedelta(hours=2 * i)) for i in range(4)]
    df = spark.createDataFrame(hits, "id bigint, member_id bigint, ts timestamp")
    r = S.activity_score(df, "2019-08-10").first()
    assert (r["recency"], r["visits"], r["page_views"], r["score"]) == (1, 4, 4, 6 + 3 + 4)


def test_log_line_parsing(spark):
    # invented log lines in the access-log layout
    lines = [
        ('v1 192.0.2.1 - - 2024-01-01 10:00:00 "GET /a HTTP/1.1" 200 512 "-" "Agent 1.0"', "d"),
        ('v1 192.0.2.1 - - 2024-01-01 10:00:00 "GET /a HTTP/1.1" 400 512 "-" "Agent 1.0"', "d"),
        ('v1 192.0.2.1 - - 2024-01-01 10:00:00 "GET /a HTTP/1.1" 200 512 "-"', "d"),
        ('v1 192.0.2.1 - - 2024-01-01 10:00:00 "GET /a HTTP/1.1" OK 512 "-" "Agent 1.0"', "d"),
        ('v1 192.0.2.1 - - 2024-01-01 10:00:00 "GET /a HTTP/1.1" 200 512', "d"),
    ]
    hits, bad = parse_access_log(spark.createDataFrame(lines, "line string, dt string"))
    got = sorted((r["status"], r["valid"], r["agent"], r["referrer"]) for r in hits.collect())
    assert got == [(200, True, "", "-"), (200, True, "Agent 1.0", "-"), (400, False, "Agent 1.0", "-")]
    assert bad.count() == 2


def test_composite_precedence(spark):
    terms = spark.createDataFrame(
        [(1, 1, 97, "or"), (2, 1, 98, "and"), (3, 1, 132, "or"), (4, 1, 133, "and"), (5, 1, 214, "and")],
        "id bigint, merge_tag_id bigint, basic_tag_id bigint, conditions string")
    profile = spark.createDataFrame([(1, 98), (1, 132), (1, 214), (2, 97)], "entity_id bigint, tag_id bigint")
    assert [r["entity_id"] for r in P.tag_composites(profile, terms).collect()] == [1]


def _catalog(spark):
    # a made-up catalog: dimension 9 with values 50 and 51; tag 150 belongs elsewhere
    return spark.createDataFrame(
        [(9, "Gender", None, 4, 4, 1, 1), (50, "A", "1", 5, 9, 1, 1), (51, "B", "2", 5, 9, 2, 1),
         (150, "X", "x", 5, 77, 1, 1)],
        "id bigint, name string, rule string, level int, pid bigint, ordinal int, state int")


def test_merge_append_and_replace(spark):
    cat = _catalog(spark)
    stored = P.with_dimensions(spark.createDataFrame([(1, 150), (2, 50), (2, 999), (3, 50)], "entity_id bigint, tag_id bigint"), cat)
    new = spark.createDataFrame([(1, 9, 50), (2, 9, 51)], "entity_id bigint, dimension_id bigint, tag_id bigint")

    def lists(rows):
        return {r["entity_id"]: r["tag_ids"] for r in P.profile_lists(rows).collect()}

    assert lists(P.merge_assignments(stored, new, [9], "append")) == {1: [50, 150], 2: [50, 51, 999], 3: [50]}
    rep = P.merge_assignments(stored, new, [9])
    assert lists(rep) == {1: [50, 150], 2: [51, 999], 3: [50]}
    assert sorted(P.merge_assignments(rep, new, [9]).collect()) == sorted(rep.collect())


@pytest.mark.parametrize("days,band", [(1, 56), (7, 56), (8, 57), (90, 60), (91, None)])
def test_recency_bands(spark, sf001, days, band):
    from tagloom.operators.tags import purchase_recency
    from tagloom.plans.common import Tables

    dim = Tables(spark, sf001).dimension("purchase recency")
    finish = int(dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc).timestamp()) - days * 86400 + 3600
    df = spark.createDataFrame([(1, finish)], "member_id bigint, finish_time bigint")
    rows = purchase_recency(df, dim, "2019-10-01").collect()
    assert ([r["tag_id"] for r in rows] or [None]) == [band]


def test_vote_threshold(spark):
    from tagloom.operators.ml import tag_by_vote

    rows = [(1, 1.0)] * 3 + [(1, 0.0)] * 2 + [(2, 1.0), (2, 0.0)]
    df = spark.createDataFrame(rows, "member_id bigint, prediction double")
    assert [(r["member_id"], r["class"]) for r in tag_by_vote(df).collect()] == [(1, 1)]
