"""Everyday ETL jobs over the shop tables: filters, splits, recodes, keys and shapes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import text as TX
from tagloom.functions.times import as_date, day_key, epoch_seconds_to_date, parse_log_time, ts_to_date, utc_hour
from tagloom.operators import relational as R
from tagloom.operators.weblogs import member_id, unique_rows
from tagloom.plans.common import DEFAULT_AS_OF, Tables
from tagloom.session import work_dir
from tagloom.sources.store import VersionedTable
from tagloom.sources.tables import broadcast_if_small

PAYMENT_ROUTES = ("alipay", "cod", "chinapay")
GENDER_TEXT = {0: "undisclosed", 1: "male", 2: "female"}
MAX_DIMENSION_ROWS = 2_000_000


def filter_compare(spark: SparkSession, root: str, conditions=None, mode: str = "and") -> DataFrame:
    conditions = conditions or [("order_amount", "ge", 1000), ("payment_code", "eq", "alipay")]
    orders = Tables(spark, root).shop_orders
    return R.filter_compare(orders, conditions, mode).select("id", "order_amount", "payment_code")


def filter_presence(spark: SparkSession, root: str, column: str = "finish_time", present: bool = False) -> DataFrame:
    return R.filter_presence(Tables(spark, root).shop_orders, column, present).select("id", column)


def filter_text(spark: SparkSession, root: str, column: str = "username", text: str = "sar",
                mode: str = "contains") -> DataFrame:
    return R.filter_text(Tables(spark, root).members, column, text, mode).select("id", column)


def count_matching(spark: SparkSession, root: str, column: str = "loc_url", text: str = "/product/") -> DataFrame:
    return R.count_matching(Tables(spark, root).page_logs, column, text)


def lookup_keys(spark: SparkSession, root: str, min_amount: int = 5000) -> DataFrame:
    t = Tables(spark, root)
    keys = t.shop_orders.where(F.col("order_amount") > min_amount).select("member_id")
    return R.lookup_keys(t.members, keys, "id").select("id", "username", "email")


def scan_range(spark: SparkSession, root: str, column: str = "modified",
               start: str = "2019-09-01 00:00:00", stop: str = "2019-09-15 00:00:00") -> DataFrame:
    lo = _dt.datetime.fromisoformat(start).replace(tzinfo=_dt.timezone.utc)
    hi = _dt.datetime.fromisoformat(stop).replace(tzinfo=_dt.timezone.utc)
    return R.scan_range(Tables(spark, root).shop_orders, column, lo, hi).select("id", column)


def age_on(birthday: F.Column, as_of) -> F.Column:
    """Whole calendar years from birthday to as_of."""
    d = as_date(as_of)
    years = F.lit(d.year) - F.year(birthday)
    before = (F.month(birthday) > d.month) | ((F.month(birthday) == d.month) & (F.dayofmonth(birthday) > d.day))
    return (years - F.when(before, 1).otherwise(0)).cast("int")


def split_rows(spark: SparkSession, root: str, min_age: int = 25, as_of: str = DEFAULT_AS_OF,
               out: str | None = None) -> DataFrame:
    """Members split by age >= min_age (null to false); both outputs written."""
    members = Tables(spark, root).members.select("id", age_on(F.col("birthday"), as_of).alias("age"))
    rows = members.withColumn("branch", F.coalesce(F.col("age") >= min_age, F.lit(False)))
    out = out or work_dir(spark, "split-rows")
    yes, no = R.split_rows(rows, F.col("branch"))
    yes.write.mode("overwrite").parquet(f"{out}/true")
    no.write.mode("overwrite").parquet(f"{out}/false")
    return rows


def route_rows(spark: SparkSession, root: str, cases=PAYMENT_ROUTES, default: str = "other",
               out: str | None = None) -> DataFrame:
    """Orders routed by normalised payment code; each route written to its own folder."""
    orders = Tables(spark, root).shop_orders
    routed = R.route_rows(orders.select("id", "payment_code"), F.lower(F.trim("payment_code")), list(cases), default)
    out = out or work_dir(spark, "routes")
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return routed.select("id", "route")


def map_values(spark: SparkSession, root: str, mapping=None, default: str = "unknown") -> DataFrame:
    members = Tables(spark, root).members.select("id", "gender")
    return R.map_values(members, "gender", mapping or GENDER_TEXT, default, "gender_text")


def star_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales amount and quantity per day, province and product."""
    t = Tables(spark, root)
    areas = broadcast_if_small(t.areas.select(F.col("area_id").alias("province_id"), F.col("area_name").alias("province_name")),
                               MAX_DIMENSION_ROWS)
    products = broadcast_if_small(t.products.select("product_id", "product_name"), MAX_DIMENSION_ROWS)
    lines = t.order_goods.select("order_id", "product_id", "price", "number")
    orders = t.shop_orders.select(F.col("id").alias("order_id"), epoch_seconds_to_date("add_time").alias("day"),
                                  F.col("province").alias("province_id"))
    joined = lines.join(orders, "order_id").join(areas, "province_id").join(products, "product_id")
    return joined.groupBy("day", "province_id", "province_name", "product_id", "product_name").agg(
        F.sum(F.col("price") * F.col("number")).cast("decimal(22,2)").alias("amount"),
        F.sum("number").cast("bigint").alias("quantity"))


def area_type_grid(spark: SparkSession, root: str, max_types: int = 100_000) -> DataFrame:
    """Every province with every product type and the lines sold, zero where none.

    The distinct types are few (checked); they are attached to each province
    as an array and exploded, so no join has to pair all rows.
    """
    t = Tables(spark, root)
    types = [r[0] for r in t.products.select("product_type").distinct().limit(max_types + 1).collect()]
    if len(types) > max_types:
        raise ValueError("too many product types for a grid")
    provinces = t.areas.where(F.col("area_level") == 1).select(F.col("area_id").alias("province_id"))
    grid = provinces.select("province_id", F.explode(F.array(*[F.lit(x) for x in sorted(types)])).alias("product_type"))
    sold = (
        t.order_goods.select("order_id", F.lower(F.trim("product_type")).alias("key"))
        .join(t.shop_orders.select(F.col("id").alias("order_id"), F.col("province").alias("province_id")), "order_id")
        .groupBy("province_id", "key").agg(F.count("*").alias("lines"))
    )
    return grid.withColumn("key", F.lower("product_type")).join(sold, ["province_id", "key"], "left") \
        .select("province_id", "product_type", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def duplicate_keys(spark: SparkSession, root: str, key: str = "id") -> DataFrame:
    return R.duplicate_keys(Tables(spark, root).page_logs, key)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return R.profile_columns(Tables(spark, root).members)


def add_sequence(spark: SparkSession, root: str, start: int = 1, step: int = 1) -> DataFrame:
    orders = Tables(spark, root).shop_orders
    return R.add_sequence(orders, ["add_time", "id"], start, step, keep=("id",))


def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    a = t.shop_orders.select("member_id", F.lit(True).alias("o"), F.lit(False).alias("l"))
    b = t.page_logs.select(member_id().alias("member_id"), F.lit(False).alias("o"), F.lit(True).alias("l")) \
        .where(F.col("member_id").isNotNull())
    return a.unionByName(b).groupBy("member_id").agg(F.max("o").alias("in_orders"), F.max("l").alias("in_logs"))


def normalize_times(spark: SparkSession, root: str) -> DataFrame:
    logs = unique_rows(Tables(spark, root).page_logs.select("id", "log_time"))
    ts = parse_log_time(F.col("log_time"))
    rows = logs.select("id", ts.alias("ts"))
    d = ts_to_date("ts")
    minute = ((F.unix_micros("ts") % 86_400_000_000) / 60_000_000).cast("int")
    return rows.select(
        "id", "ts", day_key("ts").alias("day_key"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("month_key"),
        utc_hour("ts").alias("hour"),
        (day_key("ts").cast("bigint") * 10000 + (minute / 60).cast("int") * 100 + minute % 60).alias("minute_key"),
    )


def date_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    members = Tables(spark, root).members
    reg = epoch_seconds_to_date("register_time")
    start = F.trunc(reg, "month")
    end = F.last_day(reg)
    return members.select(
        "id", age_on(F.col("birthday"), as_of).alias("age"),
        F.datediff(F.lit(as_date(as_of)), reg).alias("days_registered"),
        start.alias("reg_month_start"), end.alias("reg_month_end"),
        (F.datediff(end, start) + 1).alias("month_days"),
        ((F.dayofweek(start) + 5) % 7 + 1).cast("int").alias("start_weekday"),
        F.add_months(reg, 3).alias("reg_plus_3_months"),
    )


def hash_keys(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).members.select("id", TX.md5_text(F.col("id")).alias("key_hash"))


def reshape_columns(spark: SparkSession, root: str) -> DataFrame:
    orders = Tables(spark, root).shop_orders
    return orders.select(
        F.col("id").alias("order_id"), F.col("member_id").alias("member"),
        F.col("order_amount").cast("double").alias("amount"),
        F.when(F.col("pay_time") > 0, F.timestamp_seconds("pay_time")).alias("paid_at"),
        F.when(F.col("finish_time") > 0, F.timestamp_seconds("finish_time")).alias("finished_at"),
        F.col("payment_code").alias("code"),
    )


def mask_columns(spark: SparkSession, root: str) -> DataFrame:
    m = Tables(spark, root).members
    return m.select("id", TX.mask_name("username").alias("username_masked"), TX.mask_middle("email").alias("email"),
                    TX.mask_middle("mobile").alias("mobile"), TX.mask_middle("qq").alias("qq"))


def classify_identifiers(spark: SparkSession, root: str) -> DataFrame:
    m = Tables(spark, root).members
    cells = m.select("id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ("email", "mobile", "qq")
    ])).alias("c")).select("id", "c.field", "c.value").where(F.col("value").isNotNull())
    kind = TX.identifier_kind(F.col("value"))
    return cells.select("id", "field", kind.alias("kind"), (kind == F.col("field")).alias("valid"))


def resolve_identities(spark: SparkSession, root: str, every: int = 50,
                       extra=("nobody@example.invalid",)) -> DataFrame:
    """Find members by any identifier; the queries are the identifiers of every ``every``-th member."""
    m = Tables(spark, root).members
    sample = R.add_sequence(m.select("id", "email", "mobile", "qq", "username"), ["id"], keep=("id", "email", "mobile", "qq", "username"))
    sample = sample.where((F.col("seq") - 1) % every == 0)
    queries = sample.select(F.explode(F.array("email", "mobile", "qq", "username")).alias("query")) \
        .where(F.col("query").isNotNull())
    queries = queries.unionByName(spark.createDataFrame([(q,) for q in extra], "query string")).distinct()
    return resolve(queries, m)


def query_kind(q: F.Column) -> F.Column:
    mobile = TX.normalize_mobile(q)
    return (
        F.when(mobile.rlike(TX.MOBILE), "mobile")
        .when(F.trim(q).rlike(TX.EMAIL), "email")
        .when(F.trim(q).rlike(TX.QQ), "qq")
        .otherwise("username")
    )


def resolve(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Join queries to members on (kind, normalised value) in one equi-join."""
    q = queries.select("query", query_kind(F.col("query")).alias("kind"))
    qn = F.when(F.col("kind") == "mobile", TX.normalize_mobile(F.col("query"))) \
        .when(F.col("kind").isin("email", "username"), F.lower(F.trim("query"))) \
        .otherwise(F.trim("query"))
    q = q.withColumn("value", qn)
    ids = members.select(F.col("id").alias("member_id"), F.explode(F.array(
        F.struct(F.lit("mobile").alias("kind"), TX.normalize_mobile(F.col("mobile")).alias("value")),
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")),
        F.struct(F.lit("qq").alias("kind"), F.trim("qq").alias("value")),
        F.struct(F.lit("username").alias("kind"), F.lower(F.trim("username")).alias("value")),
    )).alias("i")).select("member_id", "i.kind", "i.value").where(F.col("value").isNotNull())
    return q.join(ids, ["kind", "value"]).select("query", "kind", "member_id").distinct()


def order_wide_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every order line with its order, buyer's site, province, product and current refund state, stored by day.

    Lines stay whatever else is missing. Buyers with very many orders, and lines without an order, are spread over tasks.
    """
    t = Tables(spark, root)
    versions = t.refund_changes.groupBy("id").agg(F.max("modified_time").alias("modified_time"),
                                                  F.max_by(F.struct("goods_id", "back_money", "refund_status"), "modified_time").alias("v"))
    refunds = versions.select("id", "modified_time", "v.*").groupBy(F.col("goods_id").alias("line_id")).agg(
        F.coalesce(F.sum("back_money"), F.lit(0)).cast("decimal(20,2)").alias("refunded"), F.max_by("refund_status", F.struct("modified_time", "id")).alias("refund_status"))
    provinces = t.areas.select(F.col("area_id").alias("province"), F.trim("area_name").alias("province_name"))
    orders = R.spread_left_join(t.shop_orders.select("id", "add_time", "member_id", "province"), t.members.select(F.col("id").alias("member_id"), "site_id"), "member_id", "id")
    orders = orders.join(broadcast_if_small(provinces, 100_000), "province", "left").select(
        F.col("id").alias("order_id"), epoch_seconds_to_date("add_time").alias("day"), "member_id", "site_id", "province_name")
    lines = t.order_goods.select(F.col("id").alias("line_id"), "order_id", "product_id", (F.col("price") * F.col("number")).cast("decimal(22,2)").alias("amount"))
    wide = lines.join(orders, "order_id", "left").join(refunds, "line_id", "left") \
        .join(broadcast_if_small(t.products.select("product_id", "list_price"), 100_000), "product_id", "left")
    wide = wide.select("line_id", "order_id", "day", "member_id", "site_id", "province_name", "product_id", "list_price", "amount",
                       F.coalesce("refunded", F.lit(0)).cast("decimal(20,2)").alias("refunded"), "refund_status")
    stored = VersionedTable(spark, store or work_dir(spark, "order-lines")).write(wide.hint("rebalance", "day"), ["day"])
    return stored.select(*wide.columns)
