"""Profile, composite, audience and catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import profiles as P
from tagloom.operators import taxonomy as X
from tagloom.operators import tags as T
from tagloom.operators.catalog import LIVE, VALUE_LEVEL
from tagloom.plans.common import DEFAULT_AS_OF, Tables, merge_into_store
from tagloom.sources.files import write_delimited
from tagloom.session import work_dir

MEMBER_DIMENSIONS = ("gender", "occupation", "political status", "marital status", "nationality",
                     "birth decade", "zodiac")
ORDER_DIMENSIONS = ("purchase recency", "usual payment", "latest payment")
WIDE_COLUMNS = {"gender": "gender", "occupation": "occupation", "political_status": "political status",
                "marital_status": "marital status", "nationality": "nationality"}


def all_assignments(t: Tables, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, list[int]]:
    """Rule and statistics assignments of the ten profile dimensions: one scan per source."""
    mdims = {name: t.dimension(name) for name in MEMBER_DIMENSIONS}
    odims = {name: t.dimension(name) for name in ORDER_DIMENSIONS}
    rows = T.member_tags(t.members, mdims).unionByName(T.order_tags(t.shop_orders, odims, as_of))
    return rows, [d.id for d in (*mdims.values(), *odims.values())]


def import_profile_lists(spark: SparkSession, root: str) -> DataFrame:
    return P.import_profile_lists(Tables(spark, root).profile_tags)


def profile_lists(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rows, _ = all_assignments(Tables(spark, root), as_of)
    return P.profile_lists(rows)


def profile_wide(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    dims = {name: t.dimension(name) for name in WIDE_COLUMNS.values()}
    rows = T.member_tags(t.members, dims)
    return P.profile_wide(rows, {col: dims[name].id for col, name in WIDE_COLUMNS.items()})


def merge_profiles(spark: SparkSession, root: str, mode: str = "replace", store: str | None = None) -> DataFrame:
    """Gender assignments merged into the stored profiles, staged and published in one step."""
    t = Tables(spark, root)
    dim = t.dimension("gender")
    new = T.member_tag(t.members, "gender", dim)
    return P.profile_lists(merge_into_store(t, store or work_dir(spark, "profiles"), new, [dim.id], mode))


def build_user_profiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        store: str | None = None) -> DataFrame:
    """Daily profile build: all ten dimensions merged into the stored profile, published in one step.

    The stored profile is what the store holds, or the imported comma lists
    when it is empty. The new files of the ten dimensions are written first
    and then published, so a stop leaves the old ones current.
    """
    t = Tables(spark, root)
    store = store or work_dir(spark, "profiles")
    rows, dims = all_assignments(t, as_of)
    return P.profile_lists(merge_into_store(t, store, rows, dims))


def tag_composites(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.tag_composites(P.import_profile_lists(t.profile_tags), t.tag_terms)


def _ids_named(catalog: DataFrame, level: int, names: list[str]) -> list[int]:
    rows = catalog.where((F.col("state") == LIVE) & (F.col("level") == level)
                         & F.lower(F.trim("name")).isin([n.strip().lower() for n in names])).select("id").collect()
    return sorted(r[0] for r in rows)


def default_audience_ids(t: Tables) -> list[int]:
    """The 'usual payment' dimension and the 'Male' value."""
    return [t.dimension("usual payment").id, *_ids_named(t.tag_catalog, VALUE_LEVEL, ["male"])]


def audience_any(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    t = Tables(spark, root)
    ids = default_audience_ids(t) if ids is None else ids
    leaves = X.taxonomy_leaves(t.tag_catalog, ids)
    return P.audience_any(P.import_profile_lists(t.profile_tags), leaves)


def audience_all(spark: SparkSession, root: str, basic_ids: list[int] | None = None,
                 composite_ids: list[int] | None = None) -> DataFrame:
    t = Tables(spark, root)
    if basic_ids is None:
        basic_ids = _ids_named(t.tag_catalog, VALUE_LEVEL, ["male", "married"])
    if composite_ids is None:
        composite_ids = [1001]
    return P.audience_all(P.import_profile_lists(t.profile_tags), t.tag_terms, basic_ids, composite_ids)


def tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.tag_coverage(P.import_profile_lists(t.profile_tags), t.tag_catalog)


def sample_members(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return P.sample_members(P.import_profile_lists(t.profile_tags), t.members, t.tag_catalog, n)


def export_audience(spark: SparkSession, root: str, out: str | None = None, mask: bool = True) -> DataFrame:
    """The default audience with masked contact columns, written as delimited text with a header."""
    t = Tables(spark, root)
    rows = P.export_rows(audience_any(spark, root), t.members, mask)
    out = out or work_dir(spark, "audience-export")
    write_delimited(rows, out, sep=",", header=True)
    return rows


def paginate_audience(spark: SparkSession, root: str, page: int = 1, size: int = 15) -> DataFrame:
    return P.paginate(audience_any(spark, root).select("entity_id"), page, size)


def portraits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.portraits(P.import_profile_lists(t.profile_tags), t.tag_catalog)


def taxonomy_paths(spark: SparkSession, root: str) -> DataFrame:
    return X.taxonomy_paths(Tables(spark, root).tag_catalog)


def taxonomy_leaves(spark: SparkSession, root: str, ids: list[int] | None = None) -> DataFrame:
    return X.taxonomy_leaves(Tables(spark, root).tag_catalog, ids)


def search_taxonomy(spark: SparkSession, root: str, text: str = "pay", level: int | None = None,
                    parent: int | None = None) -> DataFrame:
    return X.search_taxonomy(Tables(spark, root).tag_catalog, text, level, parent)


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return X.catalog_summary(t.tag_catalog, t.tag_terms)


def load_tag_sources(spark: SparkSession, root: str) -> DataFrame:
    """Validate every live dimension's source descriptor against the stored tables."""
    from tagloom.sources.descriptors import load_tag_sources as check

    return check(spark, Tables(spark, root).tag_catalog, root)


def profile_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tags each member gains and loses when today's build replaces the stored profile.

    The rows are what an incremental update of a search index or a
    wide-column profile store needs, instead of rewriting every profile.
    """
    t = Tables(spark, root)
    rows, dims = all_assignments(t, as_of)
    stored = P.import_profile_lists(t.profile_tags)
    return P.profile_changes(stored, P.merge_assignments(P.with_dimensions(stored, t.tag_catalog), rows, dims))
