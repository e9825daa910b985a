"""Staged and dated writes: reruns and resumed runs leave the same rows."""

from pyspark.sql import functions as F
from tagloom.plans import io as IO
from tagloom.plans import profiles as P


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_profile_build_rerun_is_stable(spark, sf001, scratch):
    first = P.build_user_profiles(spark, sf001, store=scratch + "/p")
    rows = sorted(first.collect())
    second = P.build_user_profiles(spark, sf001, store=scratch + "/p")
    assert sorted(second.collect()) == rows


def test_append_page_logs_skips_done_days(spark, sf001, scratch):
    a = IO.append_page_logs(spark, sf001, target=scratch + "/w")
    b = IO.append_page_logs(spark, sf001, target=scratch + "/w")
    assert a.count() == b.count() == a.select("id").distinct().count()
