"""Shared plumbing of the jobs: table access, dimensions and the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.catalog import Dimension, load_dimensions
from tagloom.operators.profiles import import_profile_lists, merge_assignments, with_dimensions
from tagloom.sources.store import PartitionedTable
from tagloom.sources.tables import read_table

DEFAULT_AS_OF = "2019-10-01"


class Tables:
    """Lazy access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._dims: dict[str, Dimension] | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def dimension(self, name: str) -> Dimension:
        if self._dims is None:
            self._dims = load_dimensions(self.tag_catalog)
        key = name.strip().lower()
        if key not in self._dims:
            raise LookupError(f"no live dimension named {name!r}")
        return self._dims[key]


def merge_into_store(t: Tables, store: str, assignments: DataFrame, dimensions: list[int],
                     mode: str = "replace", catalog: DataFrame | None = None) -> DataFrame:
    """Merge assignments into the stored profile and publish the result in one step; return all stored assignments.

    The store keeps (entity_id, dimension_id, tag_id) by dimension: only the files of ``dimensions``, which hold all of
    ``assignments``, are read and written. An empty store starts from the imported lists. A tag stays in the dimension
    that was its parent in ``catalog`` when it was stored.
    """
    table = PartitionedTable(t.spark, store)
    if table.exists():
        parts = [str(d) for d in dimensions]
        stored = table.read(parts)
    else:
        parts = None
        stored = with_dimensions(import_profile_lists(t.profile_tags), t.tag_catalog if catalog is None else catalog)
    return table.replace(merge_assignments(stored, assignments, dimensions, mode), "dimension_id", parts)
