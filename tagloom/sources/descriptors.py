"""Source descriptors of catalog dimensions and loading each source once.

A live level-4 catalog row describes where its dimension reads from, as
'key=value' lines (inType, table, selectFields). Descriptors are parsed with
Spark expressions; each named table is then opened once, whatever the number
of dimensions it feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.catalog import DIMENSION_LEVEL, LIVE
from tagloom.sources import fs
from tagloom.sources.tables import table_path

MAX_DIMENSIONS = 100_000


def descriptors(catalog: DataFrame) -> DataFrame:
    """(dimension_id, options map, source, fields, repeats) of every live dimension; ``repeats`` tells whether a key occurs twice, in which case its first value is taken."""
    lines = F.filter(F.split(F.coalesce(F.col("rule"), F.lit("")), r"\r?\n"), lambda l: l.contains("="))
    entries = F.transform(lines, lambda l: F.struct(
        F.trim(F.substring_index(l, "=", 1)).alias("k"),
        F.trim(F.regexp_extract(l, "^[^=]*=(.*)$", 1)).alias("v")))
    first = F.filter(F.transform(entries, lambda e, i: F.struct(e["k"], e["v"], (F.array_position(F.transform(entries, lambda x: x["k"]), e["k"]) == i + 1).alias("first"))),
                     lambda e: e["first"])
    opts = F.map_from_entries(F.transform(first, lambda e: F.struct(e["k"], e["v"])))
    fields = F.filter(F.transform(F.split(F.coalesce(F.try_element_at(opts, F.lit("selectFields")), F.lit("")), ","),
                                  lambda x: F.trim(x)), lambda x: x != "")
    return catalog.where((F.col("state") == LIVE) & (F.col("level") == DIMENSION_LEVEL)).select(
        F.col("id").alias("dimension_id"), opts.alias("options"),
        F.try_element_at(opts, F.lit("table")).alias("source"), fields.alias("fields"),
        (F.size(first) < F.size(entries)).alias("repeats"))


@dataclass
class SourceCheck:
    exists: bool
    columns: set[str]
    rows: int | None


def check_sources(spark: SparkSession, root: str, names: list[str]) -> dict[str, SourceCheck]:
    """Open each named table once: its columns from the schema and its stored row count."""
    out = {}
    for name in sorted(set(n for n in names if n)):
        path = table_path(root, name)
        if not fs.exists(spark, path):
            out[name] = SourceCheck(False, set(), None)
            continue
        df = spark.read.parquet(path)
        out[name] = SourceCheck(True, set(df.columns), df.count())
    return out


def load_tag_sources(spark: SparkSession, catalog: DataFrame, root: str) -> DataFrame:
    """One row per live dimension: its source, listed fields, whether they validate, and the source rows."""
    desc = descriptors(catalog).select("dimension_id", "source", "fields", "repeats").limit(MAX_DIMENSIONS + 1).collect()
    if len(desc) > MAX_DIMENSIONS:
        raise ValueError("too many dimensions")
    checks = check_sources(spark, root, [d["source"] for d in desc])
    rows = []
    for d in desc:
        c = checks.get(d["source"]) if d["source"] else None
        ok = bool(c and c.exists and not d["repeats"] and d["fields"] and all(f in c.columns for f in d["fields"]))
        rows.append((d["dimension_id"], d["source"], list(d["fields"] or []), ok, c.rows if ok else None))
    return spark.createDataFrame(rows, "dimension_id bigint, source string, fields array<string>, ok boolean, rows bigint")
