"""Rule and statistics tag jobs, one dimension each.

Each returns the assignment rows of its dimension. The profile dimensions are
also merged into the stored profile at ``store`` (a folder of the versioned
profile table; a new work folder when not given), replacing that dimension,
and the new profile is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import tags as T
from tagloom.operators.catalog import find_dimension
from tagloom.operators.clickstream import sessionize
from tagloom.operators.weblogs import member_hits
from tagloom.plans.common import DEFAULT_AS_OF, Tables, merge_into_store
from tagloom.session import work_dir


def _finish(t: Tables, rows: DataFrame, dim_id: int, store: str | None) -> DataFrame:
    """Merge the dimension into the stored profile (a new work folder when none is given)."""
    merge_into_store(t, store or work_dir(t.spark, "profiles"),
                     rows.select("entity_id", "dimension_id", "tag_id"), [dim_id])
    return rows


def _member_attribute(spark, root, name, store):
    t = Tables(spark, root)
    dim = t.dimension(name)
    return _finish(t, T.member_tag(t.members, name, dim), dim.id, store)


def tag_gender(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Gender value whose rule equals the member's gender code."""
    return _member_attribute(spark, root, "gender", store)


def tag_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Occupation value whose rule equals the member's job code."""
    return _member_attribute(spark, root, "occupation", store)


def tag_political_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _member_attribute(spark, root, "political status", store)


def tag_marital_status(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _member_attribute(spark, root, "marital status", store)


def tag_nationality(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _member_attribute(spark, root, "nationality", store)


def tag_birth_decade(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _member_attribute(spark, root, "birth decade", store)


def tag_zodiac(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _member_attribute(spark, root, "zodiac", store)


def tag_purchase_recency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                         store: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    dim = t.dimension("purchase recency")
    return _finish(t, T.purchase_recency(t.shop_orders, dim, as_of), dim.id, store)


def tag_usual_payment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    dim = t.dimension("usual payment")
    return _finish(t, T.usual_payment(t.shop_orders, dim), dim.id, store)


def tag_latest_payment(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    dim = t.dimension("latest payment")
    return _finish(t, T.latest_payment(t.shop_orders, dim), dim.id, store)


def tag_average_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.average_order(t.shop_orders, t.dimension("average order"))


def tag_largest_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.largest_order(t.shop_orders, t.dimension("largest order"))


def tag_purchase_frequency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    t = Tables(spark, root)
    return T.purchase_frequency(t.members, t.shop_orders, t.dimension("purchase frequency"), as_of, days)


def tag_return_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.return_rate(t.order_goods, t.shop_orders, t.dimension("return rate"))


def tag_discount_depth(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.discount_depth(t.shop_orders, t.dimension("discount depth"))


def tag_last_login(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return T.last_login(member_hits(t.page_logs, as_of), t.dimension("last login"), as_of)


def tag_dwell_time(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    hits = member_hits(t.page_logs, as_of)
    stays = sessionize(hits, ["member_id"], "ts", "id")
    return T.dwell_time(stays, t.dimension("dwell time"))


def tag_time_of_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return T.time_of_day(member_hits(t.page_logs, as_of), t.dimension("time of day"))


def tag_device(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    hits = member_hits(t.page_logs, need_time=False, columns=("user_agent",))
    return T.device(hits, t.dimension("device system"), t.dimension("browser"))


def tag_preference(spark: SparkSession, root: str, attribute: str = "product_type", n: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return T.preference(t.order_goods, t.shop_orders, attribute, n)


def tag_touched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return T.touched_pages(member_hits(t.page_logs, need_time=False, columns=("loc_url",)))


def tag_visit_frequency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Members by their visits in the last ``days`` days, those without one included."""
    t = Tables(spark, root)
    return T.visit_frequency(t.members, member_hits(t.page_logs, as_of), find_dimension(t.tag_catalog_added, "visit frequency"), as_of, days)


def tag_login_frequency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Members by the days on which they came in the last ``days`` days, those who didn't come included."""
    t = Tables(spark, root)
    return T.login_frequency(t.members, member_hits(t.page_logs, as_of), find_dimension(t.tag_catalog_added, "login frequency"), as_of, days)


def tag_support_frequency(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Members by their support tickets in the last ``days`` days, those without one included."""
    t = Tables(spark, root)
    return T.support_frequency(t.members, t.support_contacts, find_dimension(t.tag_catalog_added, "support contacts"), as_of, days)


def tag_products_touched(spark: SparkSession, root: str) -> DataFrame:
    """Every product that a member viewed or bought."""
    t = Tables(spark, root)
    hits = member_hits(t.page_logs, need_time=False, columns=("loc_url",))
    return T.products_touched(hits, t.order_goods, t.shop_orders, t.products)
