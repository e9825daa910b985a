"""Versioned tables with a one-step publish.

A table is a folder of immutable versions plus a pointer file naming the
current one. A job writes a complete new version, then publishes a new pointer, so
readers see either the old or the new table, never half of one. A job that
stops before that leaves the old version current, and rerunning it writes
another complete version. One writer per table is assumed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.sources import fs

POINTER = "_CURRENT"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> str | None:
        text = fs.read_text(self.spark, f"{self.path}/{POINTER}")
        return text.strip() if text else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/versions/{version}")

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a complete new version without publishing it."""
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/versions/{version}")
        return version

    def publish(self, version: str) -> None:
        fs.write_text(self.spark, f"{self.path}/{POINTER}", version)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Stage then publish ``df``; return the published rows."""
        version = self.stage(df, partition_by)
        self.publish(version)
        return self.read()


class PartitionedTable:
    """A table stored by the values of one column, of which a job replaces only some, in one step.

    The pointer file lists where each partition lies, and may carry notes such as a ledger of applied days: rows and notes are
    always published together. Partitions that a job leaves alone keep their files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _manifest(self) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.path}/{POINTER}") or '{"schema": null, "parts": {}, "notes": null}')

    def exists(self) -> bool:
        return self._manifest()["schema"] is not None

    def notes(self):
        return self._manifest()["notes"]

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """All rows, or those of some partitions; files of other partitions aren't listed."""
        manifest = self._manifest()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self.path}/{folder}" for part, folder in manifest["parts"].items() if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, column: str, parts: list[str] | None = None, notes=None) -> DataFrame:
        """Put the rows of ``df`` in place of the partitions ``parts``, which hold all of them; return the whole table.

        Without ``parts`` the whole table is replaced.
        """
        manifest = self._manifest()
        version = f"versions/{uuid.uuid4().hex}"
        stored = df.withColumn("stored_part", F.col(column).cast("string"))
        stored.hint("rebalance", "stored_part").write.partitionBy("stored_part").parquet(f"{self.path}/{version}")
        written = fs.file_names(self.spark, f"{self.path}/{version}")
        if parts is None:
            parts = [*manifest["parts"], *(name.removeprefix("stored_part=") for name in written)]
        kept = {p: folder for p, folder in manifest["parts"].items() if p not in parts}
        new = {p: f"{version}/stored_part={p}" for p in parts if f"stored_part={p}" in written}
        fs.write_text(self.spark, f"{self.path}/{POINTER}", json.dumps({"schema": df.schema.jsonValue(), "parts": kept | new, "notes": notes}))
        return self.read()
