"""Rule and statistics taggers over member, order and log tables.

Each returns assignment rows (entity_id, dimension_id, tag_id) plus the
measure the tag was computed from. Rules come from a catalog ``Dimension``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.times import as_date, date_to_epoch_seconds, epoch_seconds_to_date, ts_to_date, utc_hour
from tagloom.operators.catalog import Dimension
from tagloom.operators.clickstream import sessionize
from tagloom.operators.rules import assign, match_expr, range_expr, upper_bound_expr, ordinal_of

# Cut days of the star signs: the sign changes on this day of January .. December.
ZODIAC_CUT_DAYS = (20, 19, 21, 21, 21, 22, 23, 23, 23, 23, 22, 22)

# Payment codes that count for the latest-payment tag.
LATEST_PAYMENT_CODES = ("alipay", "cod", "chinapay")


def norm_code(c) -> Column:
    """Trimmed, lower-cased code; blank gives null."""
    v = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(v != "", v)


# ---- member attributes -------------------------------------------------------

def code_tag(column: str, dim: Dimension, text: bool = False) -> Column:
    """Tag id for a member code column; integer codes compare as plain integer text."""
    value = F.trim(F.col(column)) if text else F.col(column).cast("string")
    return match_expr(value, dim)


def birthday_key(column: str = "birthday") -> Column:
    d = F.col(column)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def birth_decade_tag(dim: Dimension, column: str = "birthday") -> Column:
    return range_expr(birthday_key(column), dim)


def zodiac_sign(column: str = "birthday") -> Column:
    """Sign 1..12: month m, plus one from the month's cut day on; 13 wraps to 1."""
    d = F.col(column)
    cut = F.element_at(F.array(*[F.lit(c) for c in ZODIAC_CUT_DAYS]), F.month(d))
    s = F.when(F.dayofmonth(d) >= cut, F.month(d) + 1).otherwise(F.month(d))
    return F.when(s == 13, F.lit(1)).otherwise(s)


def zodiac_tag(dim: Dimension, column: str = "birthday") -> Column:
    return match_expr(zodiac_sign(column).cast("string"), dim)


MEMBER_TAGGERS = {
    "gender": lambda dim: code_tag("gender", dim),
    "occupation": lambda dim: code_tag("job", dim),
    "political status": lambda dim: code_tag("political_face", dim),
    "marital status": lambda dim: code_tag("marriage", dim),
    "nationality": lambda dim: code_tag("nationality", dim, text=True),
    "birth decade": lambda dim: birth_decade_tag(dim),
    "zodiac": lambda dim: zodiac_tag(dim),
}


def member_tags(members: DataFrame, dims: dict[str, Dimension]) -> DataFrame:
    """All member-attribute dimensions from one scan, as long assignment rows."""
    items = [
        F.struct(F.lit(dim.id).cast("bigint").alias("dimension_id"), MEMBER_TAGGERS[name](dim).alias("tag_id"))
        for name, dim in dims.items()
    ]
    return (
        members.select(F.col("id").alias("entity_id"), F.explode(F.array(*items)).alias("a"))
        .select("entity_id", "a.dimension_id", "a.tag_id")
        .where(F.col("tag_id").isNotNull())
    )


def member_tag(members: DataFrame, name: str, dim: Dimension) -> DataFrame:
    return assign(members, F.col("id"), dim, MEMBER_TAGGERS[name](dim))


# ---- orders ------------------------------------------------------------------

def finished_before(as_of) -> Column:
    limit = date_to_epoch_seconds(as_of)
    f = F.col("finish_time")
    return f.isNotNull() & (f > 0) & (f < F.lit(limit))


def days_before(as_of, day: Column) -> Column:
    return F.datediff(F.lit(as_date(as_of)), day)


def purchase_recency(orders: DataFrame, dim: Dimension, as_of) -> DataFrame:
    last = (
        orders.where(finished_before(as_of))
        .groupBy("member_id").agg(F.max("finish_time").alias("last_finish"))
    )
    days = days_before(as_of, epoch_seconds_to_date("last_finish"))
    return assign(last, F.col("member_id"), dim, range_expr(days, dim))


def usual_payment(orders: DataFrame, dim: Dimension) -> DataFrame:
    """Mode of the normalised payment code per member; ties to the smallest code."""
    counts = (
        orders.select("member_id", norm_code("payment_code").alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("member_id", "code").count()
    )
    mode = counts.groupBy("member_id").agg(
        F.min_by("code", F.struct(F.negative("count"), F.col("code"))).alias("mode_code"))
    return assign(mode, F.col("member_id"), dim, match_expr(F.col("mode_code"), dim, _norm_rule),
                  [F.col("mode_code")])


def _norm_rule(rule: str) -> str:
    return rule.strip().lower()


def latest_payment(orders: DataFrame, dim: Dimension, codes=LATEST_PAYMENT_CODES) -> DataFrame:
    """Code of the latest paid order among the allowed codes; ties to the larger order id."""
    kept = (
        orders.select("member_id", "id", "pay_time", norm_code("payment_code").alias("code"))
        .where((F.col("pay_time") > 0) & F.col("code").isin(*codes))
    )
    latest = kept.groupBy("member_id").agg(F.max(F.struct("pay_time", "id", "code")).alias("l"))
    return assign(latest, F.col("member_id"), dim, match_expr(F.col("l.code"), dim, _norm_rule),
                  [F.col("l.id").alias("order_id")])


def order_tags(orders: DataFrame, dims: dict[str, Dimension], as_of) -> DataFrame:
    """Purchase recency, usual payment and latest payment from one scan of the orders."""
    code = norm_code("payment_code")
    per_code = (
        orders.select("member_id", "id", "pay_time", "finish_time", code.alias("code"))
        .groupBy("member_id", "code")
        .agg(
            F.count("*").alias("n"),
            F.max(F.when(finished_before(as_of), F.col("finish_time"))).alias("last_finish"),
            F.max(F.when((F.col("pay_time") > 0) & F.col("code").isin(*LATEST_PAYMENT_CODES),
                         F.struct("pay_time", "id", "code"))).alias("latest"),
        )
    )
    per_member = per_code.groupBy("member_id").agg(
        F.max("last_finish").alias("last_finish"),
        F.min_by(F.col("code"), F.when(F.col("code").isNotNull(), F.struct(F.negative("n"), F.col("code")))).alias("mode_code"),
        F.max("latest").alias("latest"),
    )
    items = []
    if "purchase recency" in dims:
        dim = dims["purchase recency"]
        days = days_before(as_of, epoch_seconds_to_date("last_finish"))
        items.append(F.struct(F.lit(dim.id).cast("bigint").alias("dimension_id"), range_expr(days, dim).alias("tag_id")))
    if "usual payment" in dims:
        dim = dims["usual payment"]
        items.append(F.struct(F.lit(dim.id).cast("bigint").alias("dimension_id"),
                              match_expr(F.col("mode_code"), dim, _norm_rule).alias("tag_id")))
    if "latest payment" in dims:
        dim = dims["latest payment"]
        items.append(F.struct(F.lit(dim.id).cast("bigint").alias("dimension_id"),
                              match_expr(F.col("latest.code"), dim, _norm_rule).alias("tag_id")))
    return (
        per_member.select(F.col("member_id").alias("entity_id"), F.explode(F.array(*items)).alias("a"))
        .select("entity_id", "a.dimension_id", "a.tag_id")
        .where(F.col("tag_id").isNotNull())
    )


def paid(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("pay_time") > 0)


def average_order(orders: DataFrame, dim: Dimension) -> DataFrame:
    per = paid(orders).groupBy("member_id").agg(F.floor(F.avg("order_amount")).cast("bigint").alias("value"))
    return assign(per, F.col("member_id"), dim, range_expr(F.col("value"), dim), [F.col("value")])


def largest_order(orders: DataFrame, dim: Dimension) -> DataFrame:
    per = paid(orders).groupBy("member_id").agg(F.floor(F.max("order_amount")).cast("bigint").alias("value"))
    return assign(per, F.col("member_id"), dim, range_expr(F.col("value"), dim), [F.col("value")])


def tag_counts(members: DataFrame, counts: DataFrame, dim: Dimension, name: str) -> DataFrame:
    """Every member tagged by its number in ``counts`` (member_id, ``name``), those without one by 0."""
    per = members.select(F.col("id").alias("member_id")).join(counts, "member_id", "left") \
        .select("member_id", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))
    return assign(per, F.col("member_id"), dim, range_expr(F.col(name), dim), [F.col(name)])


def within(seconds: Column, as_of, days: int) -> Column:
    """Whether an epoch time lies in the ``days`` days before ``as_of``, that day excluded."""
    end = date_to_epoch_seconds(as_of)
    return (seconds >= end - days * 86400) & (seconds < end)


def purchase_frequency(members: DataFrame, orders: DataFrame, dim: Dimension, as_of, days: int = 365) -> DataFrame:
    """Paid orders in [as_of - days, as_of) per member, members with none counted 0."""
    counts = orders.where((F.col("pay_time") > 0) & within(F.col("pay_time"), as_of, days)).groupBy("member_id").agg(F.count("*").alias("count"))
    return tag_counts(members, counts, dim, "count")


def visit_frequency(members: DataFrame, hits: DataFrame, dim: Dimension, as_of, days: int = 30) -> DataFrame:
    """Visits in [as_of - days, as_of) per member; a hit more than 30 minutes after the one before starts a visit."""
    recent = hits.where(within(F.unix_micros("ts") / 1_000_000, as_of, days)).select("id", "member_id", "ts")
    visits = sessionize(recent, ["member_id"], "ts", "id").where("step = 1").groupBy("member_id").agg(F.count("*").alias("visits"))
    return tag_counts(members, visits, dim, "visits")


def login_frequency(members: DataFrame, hits: DataFrame, dim: Dimension, as_of, days: int = 7) -> DataFrame:
    """UTC days in [as_of - days, as_of) on which each member came to the site."""
    recent = hits.where(within(F.unix_micros("ts") / 1_000_000, as_of, days))
    logins = recent.groupBy("member_id").agg(F.count_distinct(ts_to_date("ts")).alias("login_days"))
    return tag_counts(members, logins, dim, "login_days")


def support_frequency(members: DataFrame, contacts: DataFrame, dim: Dimension, as_of, days: int = 365) -> DataFrame:
    """Support tickets in [as_of - days, as_of) per member; tickets without a time or a member don't count."""
    recent = contacts.where((F.col("contact_time") > 0) & within(F.col("contact_time"), as_of, days) & F.col("member_id").isNotNull())
    return tag_counts(members, recent.groupBy("member_id").agg(F.count("*").alias("contacts")), dim, "contacts")


def return_rate(lines: DataFrame, orders: DataFrame, dim: Dimension) -> DataFrame:
    flag = F.lower(F.trim("after_sale")).isin("return", "exchange")
    per = (
        lines.select("order_id", flag.alias("returned"))
        .join(orders.select(F.col("id").alias("order_id"), "member_id"), "order_id")
        .groupBy("member_id")
        .agg(F.count("*").alias("lines"), F.count_if("returned").alias("returned"))
        .select("member_id", (F.col("returned") / F.col("lines")).alias("rate"))
    )
    return assign(per, F.col("member_id"), dim, range_expr(F.col("rate"), dim), [F.col("rate")])


def discount_depth(orders: DataFrame, dim: Dimension) -> DataFrame:
    per = (
        paid(orders).groupBy("member_id")
        .agg(F.sum("order_amount").alias("paid"), F.sum("product_amount").alias("listed"))
        .select("member_id", F.round(F.try_divide("paid", "listed"), 1).cast("decimal(3,1)").alias("depth"))
        .where(F.col("depth").isNotNull())
    )
    return assign(per, F.col("member_id"), dim, range_expr(F.col("depth"), dim), [F.col("depth")])


# ---- page logs ---------------------------------------------------------------

def last_login(hits: DataFrame, dim: Dimension, as_of) -> DataFrame:
    per = hits.groupBy("member_id").agg(F.max("ts").alias("last"))
    days = days_before(as_of, ts_to_date("last"))
    per = per.select("member_id", days.alias("days"))
    return assign(per, F.col("member_id"), dim, upper_bound_expr(F.col("days"), dim), [F.col("days")])


def dwell_time(stays: DataFrame, dim: Dimension) -> DataFrame:
    """Mean stay per member against rules written in seconds."""
    per = stays.groupBy("member_id").agg(F.avg("stay_ms").alias("mean_stay_ms"))
    return assign(per, F.col("member_id"), dim, range_expr(F.col("mean_stay_ms"), dim, Decimal(1000)),
                  [F.col("mean_stay_ms")])


def time_of_day(hits: DataFrame, dim: Dimension) -> DataFrame:
    """Band of hours (hour 0 counted as 24) holding most of a member's hits; ties to the lowest ordinal."""
    hour = utc_hour("ts")
    hour = F.when(hour == 0, F.lit(24)).otherwise(hour)
    band = range_expr(hour, dim)
    counts = (
        hits.select("member_id", band.alias("tag_id")).where(F.col("tag_id").isNotNull())
        .groupBy("member_id", "tag_id").count()
    )
    best = counts.groupBy("member_id").agg(
        F.max_by(F.struct("tag_id", "count"), F.struct("count", F.negative(ordinal_of(dim, F.col("tag_id"))))).alias("b"))
    return assign(best, F.col("member_id"), dim, F.col("b.tag_id"), [F.col("b.count").alias("hits")])


SYSTEM_CLASSES = (("android", "android"), ("iphone", "iphone"), ("windows", "windows"),
                  ("mac os", "mac os"), ("linux", "linux"))
BROWSER_CLASSES = (("edg/", "edge"), ("chrome/", "chrome"), ("firefox/", "firefox"), ("safari/", "safari"))


def _classify(agent: Column, classes, default) -> Column:
    expr = None
    for needle, cls in classes:
        expr = F.when(agent.contains(needle), F.lit(cls)) if expr is None else expr.when(agent.contains(needle), F.lit(cls))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def device(hits: DataFrame, system: Dimension, browser: Dimension) -> DataFrame:
    """Usual operating system and browser per member from user agents."""
    agent = F.lower("user_agent")
    rows = hits.where(F.col("user_agent").isNotNull()).select(
        "member_id",
        F.explode(F.array(
            F.struct(F.lit(system.id).cast("bigint").alias("dimension_id"),
                     match_expr(_classify(agent, SYSTEM_CLASSES, None), system, _norm_rule).alias("tag_id")),
            F.struct(F.lit(browser.id).cast("bigint").alias("dimension_id"),
                     match_expr(_classify(agent, BROWSER_CLASSES, "other"), browser, _norm_rule).alias("tag_id")),
        )).alias("a"),
    ).select("member_id", "a.dimension_id", "a.tag_id").where(F.col("tag_id").isNotNull())
    counts = rows.groupBy("member_id", "dimension_id", "tag_id").count()
    ordinals = F.coalesce(ordinal_of(system, F.col("tag_id")), ordinal_of(browser, F.col("tag_id")))
    best = counts.groupBy("member_id", "dimension_id").agg(
        F.max_by("tag_id", F.struct("count", F.negative(ordinals), F.negative("tag_id"))).alias("tag_id"))
    return best.select(F.col("member_id").alias("entity_id"), "dimension_id", "tag_id")


def preference(lines: DataFrame, orders: DataFrame, attribute: str = "product_type", n: int = 3) -> DataFrame:
    """Each member's top ``n`` values of an order-line attribute by lines, then units."""
    value = F.lower(F.trim(F.col(attribute).cast("string")))
    per = (
        lines.select("order_id", value.alias("value"), "number")
        .where(F.col("value").isNotNull())
        .join(orders.select(F.col("id").alias("order_id"), "member_id"), "order_id")
        .groupBy("member_id", "value")
        .agg(F.count("*").alias("lines"), F.sum("number").cast("bigint").alias("units"))
    )
    from tagloom.operators.relational import top_per_group

    top = top_per_group(per, ["member_id"], [F.desc("lines"), F.desc("units"), F.asc("value")], n)
    return top.select("member_id", F.col("rank").cast("int"), "value", "lines", "units")


def page_type(url: Column) -> Column:
    """First path segment of a URL, lower-cased, without query or '.html'; root and index are 'home'."""
    u = F.lower(url)
    path = F.when(u.rlike(r"^[a-z][a-z0-9+.-]*://"), F.regexp_extract(u, r"^[a-z][a-z0-9+.-]*://[^/?#]*([^?#]*)", 1)) \
        .otherwise(F.regexp_extract(u, r"^([^?#]*)", 1))
    seg = F.regexp_extract(path, r"^/*([^/]*)", 1)
    seg = F.regexp_replace(seg, r"\.html$", "")
    return F.when((path == "") | (path == "/") | (path == "/index.html") | (seg == ""), F.lit("home")).otherwise(seg)


def touched_pages(hits: DataFrame) -> DataFrame:
    return (
        hits.where(F.col("loc_url").isNotNull())
        .select("member_id", page_type(F.col("loc_url")).alias("page_type"))
        .groupBy("member_id", "page_type").agg(F.count("*").alias("hits"))
    )


def products_touched(hits: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per member and product: product pages viewed, paid order lines and units bought."""
    number = F.regexp_extract("loc_url", r"(?i)^[^/?#]*//[^/?#]*/product/([0-9]+)\.html(?:[?#]|$)", 1).try_cast("bigint")
    zero = F.lit(0).cast("bigint")
    views = hits.select("member_id", number.alias("product_id"), F.lit(1).cast("bigint").alias("views"), zero.alias("lines"), zero.alias("units"))
    bought = lines.select("order_id", "product_id", "number").join(paid(orders).select(F.col("id").alias("order_id"), "member_id"), "order_id") \
        .select("member_id", "product_id", zero.alias("views"), F.lit(1).cast("bigint").alias("lines"), F.col("number").cast("bigint").alias("units"))
    known = products.select("product_id").distinct()
    touched = views.where("product_id is not null").unionByName(bought).groupBy("member_id", "product_id") \
        .agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("views", "lines", "units")])
    return touched.join(known, "product_id", "left_semi").select("member_id", "product_id", "views", "lines", "units")
