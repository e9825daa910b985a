"""Skew-safe sessionization equals a brute-force per-visitor pass, whatever the bucket size."""

import datetime as dt
import random

import pytest

from tagloom.operators.clickstream import sessionize


def brute_force(rows, gap_s=1800):
    out = {}
    by_key = {}
    for key, t, tie in rows:
        by_key.setdefault(key, []).append((t, tie))
    for key, hits in by_key.items():
        hits.sort()
        start, step = None, 0
        for i, (t, tie) in enumerate(hits):
            if i == 0 or (t - hits[i - 1][0]).total_seconds() > gap_s:
                start, step = t, 1
            else:
                step += 1
            nxt = hits[i + 1][0] if i + 1 < len(hits) else None
            stay = int((nxt - t).total_seconds() * 1000) if nxt is not None and (nxt - t).total_seconds() <= gap_s else 60000
            out[(key, tie)] = (start, step, stay)
    return out


def made_up_hits():
    """Invented visitors: a fixture example, a hot visitor spanning many buckets, equal times, random gaps."""
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [("v1", base, "a"), ("v1", base + dt.timedelta(minutes=10), "b"),
            ("v1", base + dt.timedelta(minutes=40), "c"), ("v1", base + dt.timedelta(minutes=70, seconds=1), "d")]
    for i in range(300):  # one visitor every 10 minutes for 50 hours: one long session over many buckets
        rows.append(("hot", base + dt.timedelta(minutes=10 * i), f"h{i:04d}"))
    rows += [("eq", base, "x1"), ("eq", base, "x2"), ("eq", base + dt.timedelta(minutes=30), "x3")]
    rnd = random.Random(7)
    t = base
    for i in range(400):
        t += dt.timedelta(seconds=rnd.choice([5, 60, 1799, 1800, 1801, 3600, 7200, 40000]))
        rows.append((f"r{i % 3}", t, f"r{i:04d}"))
    return rows


@pytest.mark.parametrize("bucket", [60, 3600, 86400, 10 ** 7])
def test_bucketed_sessions_equal_brute_force(spark, bucket):
    rows = made_up_hits()
    df = spark.createDataFrame(rows, "k string, t timestamp, tie string")
    got = {(r["k"], r["tie"]): (r["session_start"], r["step"], r["stay_ms"])
           for r in sessionize(df, ["k"], "t", "tie", bucket_seconds=bucket).collect()}
    assert got == brute_force(rows)


def test_fixture_example(spark):
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [("v", base + dt.timedelta(seconds=s), str(i)) for i, s in enumerate([0, 600, 2400, 4201])]
    df = spark.createDataFrame(rows, "k string, t timestamp, tie string")
    out = sorted(((r["t"], r["step"], r["stay_ms"]) for r in sessionize(df, ["k"], "t", "tie").collect()))
    assert [(s, m) for _, s, m in out] == [(1, 600000), (2, 1800000), (3, 60000), (1, 60000)]


def test_skewed_job_equals_plain_buckets(spark, sf001):
    from tagloom.plans import clickstream as C

    a = C.sessionize(spark, sf001, bucket_seconds=86400 * 365)
    b = C.sessionize_skewed(spark, sf001, bucket_seconds=300)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_page_visits_add_up_to_clean_hits(spark, sf001):
    from tagloom.plans import clickstream as C

    visits = C.summarize_visits(spark, sf001)
    assert visits.agg({"page_visits": "sum"}).first()[0] == C.clean_hits(spark, sf001).count()


def test_approx_visitors_within_bound(spark, sf001):
    import math

    from pyspark.sql import functions as F

    from tagloom.functions.times import ts_to_date

    from tagloom.operators.clickstream import clean_hits
    from tagloom.plans import clickstream as C

    approx = {r["day"]: (r["hits"], r["visitors"]) for r in C.approx_daily_visitors(spark, sf001).collect()}
    hits = clean_hits(spark.read.parquet(sf001 + "/access_lines.parquet"))
    exact = {r["day"]: (r["hits"], r["v"]) for r in hits.groupBy(ts_to_date("time_local").alias("day")).agg(
        F.count("*").alias("hits"), F.count_distinct("guid").alias("v")).collect()}
    assert set(approx) == set(exact)
    for day, (h, v) in exact.items():
        assert approx[day][0] == h
        assert abs(approx[day][1] - v) <= math.ceil(0.05 * v)

