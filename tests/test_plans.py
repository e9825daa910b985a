"""Physical plan checks: pushdown, pruning, broadcasts, no Python, no single-task windows over data."""

import contextlib
import io

import pytest

from tagloom.operators.relational import spread_left_join
from tagloom.plans import clickstream as C
from tagloom.plans import etl as E
from tagloom.plans import member_tags as J
from tagloom.plans import profiles as P
from tagloom.plans import segments as G


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(E.filter_compare(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_amount), IsNotNull(payment_code), GreaterThanOrEqual(order_amount,1000.00), EqualTo(payment_code,alipay)]" in plan
    assert "ReadSchema: struct<id:bigint,payment_code:string,order_amount:decimal(10,2)>" in plan


def test_range_scan_is_pushed(spark, sf001):
    plan = plan_of(E.scan_range(spark, sf001))
    assert "GreaterThanOrEqual(modified" in plan and "LessThan(modified" in plan


def test_rule_tags_are_projections(spark, sf001):
    plan = plan_of(J.tag_gender(spark, sf001))
    assert "Exchange" not in plan and "Join" not in plan
    assert "ReadSchema: struct<id:bigint,gender:int>" in plan


def test_dimensions_are_broadcast(spark, sf001):
    plan = plan_of(E.star_sales(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize("job", [J.tag_dwell_time, G.activity_score, C.summarize_visits, J.tag_time_of_day,
                                 P.build_user_profiles, E.add_sequence, G.rfm_segments, P.audience_any])
def test_no_python_and_no_global_window(spark, sf001, job):
    df = job(spark, sf001)
    plan = plan_of(df)
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan
    tree = df._jdf.queryExecution().executedPlan().toString()
    for spec in tree.split("windowspecdefinition(")[1:]:
        first = spec.split(",", 1)[0]
        unpartitioned = first.startswith("specifiedwindowframe") or " ASC " in first + " " or " DESC " in first + " "
        # the only window without keys allowed runs over one row per partition (sequence offsets)
        assert not unpartitioned or first.startswith("_p#"), first


def test_profile_build_scans_each_source_once(spark, sf001):
    from tagloom.plans.profiles import all_assignments
    from tagloom.plans.common import Tables

    rows, _ = all_assignments(Tables(spark, sf001))
    plan = plan_of(rows)
    assert plan.count("members.parquet") == 1
    assert plan.count("shop_orders.parquet") == 1


def test_copies_of_a_spread_lookup_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, 8)], "id bigint, k bigint")
    joined = spread_left_join(rows, spark.createDataFrame([(7, "a")], "k bigint, v string"), "k", "id")
    assert sorted((r["id"], r["v"]) for r in joined.collect()) == [(1, "a"), (2, "a"), (3, None), (4, None)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
