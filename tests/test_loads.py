"""Loads that are stopped, repeated or continued neither lose nor repeat a row. All lines and members are made up for the tests."""

import uuid

import pytest

from tagloom.plans.log_folders import load_log_folders
from tagloom.sources.cells import from_cells
from tagloom.sources.store import PartitionedTable

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def line(guid, time, request="/a", status=200):
    return f'{guid} 1.1.1.1 - - {time} "GET {request} HTTP/1.1" {status} 5 "-" "x"'


def land(spark, folder, dt, lines, text=True):
    rows = spark.createDataFrame([(x,) for x in lines], "value string" if text else "line string").coalesce(1)
    (rows.write.text if text else rows.write.parquet)(f"{folder}/dt={dt}")


def test_folders_are_loaded_once(spark, scratch):
    a, b = line("v", "2019-09-01 10:00:00"), line("v", "2019-09-01 10:05:00")
    land(spark, f"{scratch}/in", "2019-09-01", [a, a, "", "cut off", line("v", "2019-09-01 10:01:00", status=404), line("v", "2019-09-01 10:01:00", "/favicon.ico")])
    load_log_folders(spark, f"{scratch}/in", f"{scratch}/out")
    land(spark, f"{scratch}/in", "2019-09-02", [a, b])
    land(spark, f"{scratch}/in", "2019-09-03", [b, b])
    want = [("2019-09-01", 6, 2, 1, 1, 1, 1), ("2019-09-02", 2, 0, 0, 0, 1, 1), ("2019-09-03", 2, 0, 0, 0, 2, 0)]
    for stop_after in (1, None, None):
        got = load_log_folders(spark, f"{scratch}/in", f"{scratch}/out", stop_after=stop_after).collect()
    assert [tuple(r) for r in got] == want
    assert sorted(r["line"] for r in PartitionedTable(spark, f"{scratch}/out/hits").read().collect()) == [a, b]
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2


def test_partitions_left_alone_keep_their_files(spark, scratch):
    table = PartitionedTable(spark, scratch)
    assert not table.exists()
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x int, p string"), "p", ["a", "b", "c"])
    before = set(table.read(["a"]).inputFiles())
    got = table.replace(spark.createDataFrame([(9, "b")], "x int, p string"), "p", ["b", "c"], notes=[1])
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (9, "b")] and table.notes() == [1]
    assert set(table.read(["a"]).inputFiles()) == before


def land_late_hits(spark, folder):
    """Made-up hits; the second day brings two that lie within the visit of the first."""
    first, late = ("23:00:00", "23:20:00"), ("23:10:00", "23:15:00")
    for day, times in (("2019-09-01", first), ("2019-09-02", late), ("2019-09-05", ())):
        land(spark, folder, day, [line("v", f"2019-09-01 {t}") for t in times] or ["not a hit"], text=False)


def test_a_key_without_the_asked_fields_is_a_row(spark):
    cells = [("1", "f", "a", "x", 1), ("1", "f", "a", "y", 2), ("2", "f", "b", "z", 1)]
    got = from_cells(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, version int"), "f", ["a"])
    assert sorted(map(tuple, got.collect())) == [("1", "y"), ("2", None)]
