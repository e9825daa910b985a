"""Tag jobs that take sources, filters and rules from the catalog, so that a new dimension needs no code."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import profiles as P
from tagloom.operators.catalog import Dimension, find_dimension, live_dimensions
from tagloom.operators.rules import assign, match_expr, range_expr
from tagloom.plans.common import Tables, merge_into_store
from tagloom.session import work_dir
from tagloom.sources import fs
from tagloom.sources.descriptors import descriptors
from tagloom.sources.store import PartitionedTable
from tagloom.sources.tables import table_path


def plain(text: str) -> str:
    return text.strip().lower()


def plain_text(c: Column) -> Column:
    """Trimmed lower-case text; numbers as they are written."""
    return F.lower(F.trim(c.cast("string")))


def _listed(options: dict, key: str) -> list[str]:
    return [x.strip() for x in options[key].split(",")] if options.get(key) else []


def source_tags(source: DataFrame, plans: list[tuple[Dimension, dict]]) -> DataFrame:
    """Assignments of several dimensions (each with its descriptor's options) from one pass over the table that they read."""
    items = []
    for dim, options in plans:
        entity, value = _listed(options, "selectFields")
        wanted = zip(_listed(options, "whereFields"), _listed(options, "whereValues"))
        holds = reduce(lambda a, b: a & b, [plain_text(F.col(f)) == plain(v) for f, v in wanted], F.lit(True))
        items.append(F.struct(F.col(entity).cast("bigint").alias("entity_id"), F.lit(dim.id).cast("bigint").alias("dimension_id"),
                              F.when(holds, match_expr(plain_text(F.col(value)), dim, plain)).alias("tag_id")))
    found = source.select(F.explode(F.array(*items)).alias("a")).select("a.*")
    return found.where("entity_id is not null and tag_id is not null").distinct()


def tag_from_catalog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Members' tags in every added dimension that matches a column's value, merged into the stored profile.

    A dimension's descriptor names its table, the columns with the entity and the value, and the values that other columns
    must hold. Each table is read once for all its dimensions. Dimensions whose table or columns don't exist are listed in
    ``_rejected`` under ``store`` with the reason, and don't stop the others.
    """
    t = Tables(spark, root)
    store = store or work_dir(spark, "catalog-profiles")
    dims = {d.id: d for d in live_dimensions(t.tag_catalog_added)}
    rejected, by_table, columns = {}, {}, {}
    for d in descriptors(t.tag_catalog_added).collect():
        options = d["options"]
        if (options.get("entity"), options.get("method")) != ("member", "match"):
            continue
        table, fields = d["source"], _listed(options, "selectFields")
        conditions, values = _listed(options, "whereFields"), _listed(options, "whereValues")
        if table and table not in columns:
            columns[table] = spark.read.parquet(table_path(root, table)).columns if fs.exists(spark, table_path(root, table)) else None
        missing = None if not table or columns[table] is None else [f for f in fields + conditions if f not in columns[table]]
        if missing is None:
            rejected[d["dimension_id"]] = f"no table {table}"
        elif missing or len(fields) != 2 or len(conditions) != len(values) or d["repeats"]:
            rejected[d["dimension_id"]] = f"no columns {missing}" if missing else "unclear descriptor"
        else:
            by_table.setdefault(table, []).append((dims[d["dimension_id"]], options))
    fs.write_text(spark, f"{store}/_rejected", json.dumps(rejected))
    parts = [source_tags(getattr(t, table), plans) for table, plans in sorted(by_table.items())]
    if not parts:
        return spark.createDataFrame([], "entity_id bigint, dimension_id bigint, tag_id bigint")
    rows = reduce(DataFrame.unionByName, parts)
    refreshed = [dim.id for plans in by_table.values() for dim, _ in plans]
    catalog = t.tag_catalog.select("id", "pid").unionByName(t.tag_catalog_added.select("id", "pid"))
    merge_into_store(t, store, rows, refreshed, catalog=catalog)
    return rows


def item_tags(products: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products' assignments (entity_id, dimension_id, tag_id) by type, colour, price level and units sold."""
    sold = lines.groupBy("product_id").agg(F.sum("number").alias("units"))
    rows = products.join(sold, "product_id", "left").withColumn("units", F.coalesce("units", F.lit(0)))
    type_, colour, price, units = (find_dimension(catalog, n) for n in ("product type", "colour", "price level", "units sold"))
    tags = [(type_, match_expr(plain_text(F.col("product_type")), type_, plain)), (colour, match_expr(plain_text(F.col("og_color")), colour, plain)),
            (price, range_expr(F.floor("list_price"), price)), (units, range_expr(F.col("units"), units))]
    items = F.explode(F.array(*[F.struct(F.lit(d.id).cast("bigint").alias("dimension_id"), tag.alias("tag_id")) for d, tag in tags]))
    return rows.select(F.col("product_id").alias("entity_id"), items.alias("a")).select("entity_id", "a.*").where("tag_id is not null")


def tag_item_profiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Product profiles, kept in one table with other kinds of entity: a product and a member may have the same id."""
    t = Tables(spark, root)
    rows = item_tags(t.products, t.order_goods, t.tag_catalog_added).withColumn("entity_kind", F.lit("item"))
    table = PartitionedTable(spark, store or work_dir(spark, "assignments"))
    stored = table.replace(rows, "entity_kind", ["item"]).where("entity_kind = 'item'")
    return P.profile_lists(stored).withColumnRenamed("entity_id", "product_id")
