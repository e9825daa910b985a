"""Raw web-log files in day folders to clean hits, each folder once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.times import ts_to_date
from tagloom.operators.clickstream import DEFAULT_EXCLUDED, parse_access_log
from tagloom.session import cut_lineage, work_dir
from tagloom.sources import fs
from tagloom.sources.files import read_lines
from tagloom.sources.sinks import write_partitions
from tagloom.sources.store import PartitionedTable

CLASSES = ("malformed", "invalid", "excluded", "repeated", "hits")
COUNTS = "dt string, lines bigint, malformed bigint, invalid bigint, excluded bigint, repeated bigint, hits bigint"


def load_log_folders(spark: SparkSession, source: str, store: str | None = None, excluded=DEFAULT_EXCLUDED, stop_after: int | None = None) -> DataFrame:
    """Load the folders ``dt=yyyy-MM-dd`` under ``source`` that weren't loaded before; return what became of the lines of every folder.

    A line is malformed, or has an error status or no readable time (invalid), or asks for one of the pages in ``excluded``,
    or repeats a hit of an earlier folder or of its own (repeated), or else is a hit. Malformed lines are kept aside by dt.

    Hits are stored by the UTC day of their time: equal lines have equal times, so new lines are compared with the stored hits of
    the days that they speak of, not with all earlier loads. Hits and the list of loaded folders are published in one step;
    after a stop the next run loads the same folders again. ``stop_after`` limits the folders of one run.
    """
    store = store or work_dir(spark, "log-folders")
    table = PartitionedTable(spark, f"{store}/hits")
    loaded = table.notes() or []
    done = {c[0] for c in loaded}
    days = sorted(name.removeprefix("dt=") for name in fs.file_names(spark, source) if name.startswith("dt="))
    todo = [d for d in days if d not in done][:stop_after]
    if todo:
        lines = read_lines(spark, source).where(F.col("dt").isin(todo))
        parsed, malformed = parse_access_log(lines)
        write_partitions(malformed, f"{store}/quarantine", "dt")
        kind = F.when(~F.col("valid"), "invalid").when(F.col("request").isin(*excluded), "excluded").otherwise("hits")
        parsed = parsed.withColumn("kind", kind)
        columns = ["line", "guid", "remote_addr", "time_local", "request", "status", "referrer", "agent"]
        new = parsed.where("kind = 'hits'").groupBy(*columns).agg(F.min("dt").alias("dt")).withColumn("day", ts_to_date("time_local").cast("string"))
        new = cut_lineage(new)
        touched = [r[0] for r in new.select("day").distinct().collect()]
        if table.exists():
            stored = table.read(touched)
            new = cut_lineage(new.join(stored.select("line", "day"), ["line", "day"], "left_anti"))
            hits = stored.unionByName(new)
        else:
            hits = new
        counts = parsed.groupBy("dt", "kind").count().unionByName(malformed.groupBy("dt").count().withColumn("kind", F.lit("malformed"))) \
            .unionByName(new.groupBy("dt").count().withColumn("kind", F.lit("new")))
        by_day = {d: dict.fromkeys([*CLASSES, "new"], 0) for d in todo}
        for r in counts.collect():
            by_day[r["dt"]][r["kind"]] = r["count"]
        for d, c in by_day.items():
            total = sum(c[k] for k in CLASSES)
            loaded.append([d, total, c["malformed"], c["invalid"], c["excluded"], c["hits"] - c["new"], c["new"]])
        table.replace(hits, "day", touched, loaded)
    return spark.createDataFrame([tuple(c) for c in loaded], COUNTS)
