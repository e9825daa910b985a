"""Keyed writes on stored tables: keyed copy, upsert and delete.

Each computes the new table with one join on the key; the caller stages the
result and publishes it in one step (``tagloom.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sync_table(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows copied over target rows by key; a null source value keeps the stored one."""
    cols = [c for c in target.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") if c in source.columns else F.lit(None).alias(f"_s_{c}")
                             for c in cols], F.lit(True).alias("_in_s"))
    j = t.join(s, key, "full_outer")
    return j.select(key, *[F.coalesce(F.col(f"_s_{c}"), F.col(f"_t_{c}")).cast(target.schema[c].dataType).alias(c)
                           for c in cols])


def upsert_rows(target: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Matched rows take the listed columns from the change (nulls included); unmatched changes are inserted."""
    cols = [c for c in target.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    c_ = changes.select(key, *[F.col(c).alias(f"_c_{c}") for c in cols], F.lit(True).alias("_in_c"))
    j = t.join(c_, key, "full_outer")
    out = []
    for c in cols:
        if c in columns:
            v = F.when(F.col("_in_c"), F.col(f"_c_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            v = F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_c_{c}"))
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(key, *out)


def delete_rows(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not among ``keys``."""
    return target.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_anti")
