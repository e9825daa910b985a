"""Profiles: stored tag lists, merging new assignments, composites and audiences.

The central table is the long assignment table (entity_id, tag_id) with the
tag's dimension. Profile lists, wide profiles and audiences are views of it.
Groups are per entity, and an entity holds a bounded number of tags, so
collecting one entity's tags into an array is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.text import mask_middle, mask_name
from tagloom.operators.catalog import LIVE, VALUE_LEVEL, DIMENSION_LEVEL, tag_parents
from tagloom.operators.relational import add_sequence
from tagloom.session import cut_lineage
from tagloom.sources.tables import broadcast_if_small

#: Catalog rows, terms or leaves up to which they are broadcast; more of them are joined by a shuffle.
MAX_BROADCAST = 1_000_000
#: The dimension of stored tags that the catalog doesn't hold.
NO_DIMENSION = -1


def import_profile_lists(profile_tags: DataFrame) -> DataFrame:
    """Stored comma lists 'u_<id>' -> 'a,b,c' as distinct (entity_id, tag_id) rows."""
    rest = F.regexp_extract("user_id", r"^u_([0-9]+)$", 1)
    entity = F.when(rest != "", rest.try_cast("bigint"))
    pieces = F.filter(F.transform(F.split("tag_ids", ","), lambda p: F.trim(p)), lambda p: p.rlike("^[0-9]+$"))
    return (
        profile_tags.select(entity.alias("entity_id"), F.explode(pieces).alias("piece"))
        .select("entity_id", F.col("piece").try_cast("bigint").alias("tag_id"))
        .where(F.col("entity_id").isNotNull() & F.col("tag_id").isNotNull())
        .distinct()
    )


def profile_lists(assignments: DataFrame) -> DataFrame:
    """One sorted, distinct tag list per entity."""
    return assignments.groupBy("entity_id").agg(F.array_sort(F.collect_set("tag_id")).alias("tag_ids"))


def with_dimensions(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """(entity_id, tag_id) rows with each tag's parent in the catalog, in any state, or ``NO_DIMENSION``."""
    parents = broadcast_if_small(tag_parents(catalog), MAX_BROADCAST)
    return profile.join(parents, "tag_id", "left").select(
        "entity_id", F.coalesce("dimension_id", F.lit(NO_DIMENSION)).cast("bigint").alias("dimension_id"), "tag_id")


def merge_assignments(stored: DataFrame, new: DataFrame, dimensions: list[int], mode: str = "replace") -> DataFrame:
    """Merge new (entity_id, dimension_id, tag_id) rows into stored ones.

    replace: entities present in ``new`` lose their stored tags of ``dimensions`` before the new tags are added.
    append: only adds. Entities absent from ``new`` keep their tags. Tags are exact ids. Merging the result with the same
    ``new`` again changes nothing.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    columns = ["entity_id", "dimension_id", "tag_id"]
    rows = stored.select(*columns, F.lit(False).alias("is_new")).unionByName(new.select(*columns, F.lit(True).alias("is_new")))
    if mode == "replace":
        refreshed = F.max("is_new").over(Window.partitionBy("entity_id"))
        rows = rows.withColumn("refreshed", refreshed).where(
            F.col("is_new") | ~F.col("refreshed") | ~F.col("dimension_id").isin([int(d) for d in dimensions]))
    return rows.select(*columns).distinct()


def profile_wide(assignments: DataFrame, columns: dict[str, int]) -> DataFrame:
    """One column per dimension (name -> dimension id) holding the entity's tag in it."""
    return assignments.groupBy("entity_id").agg(*[
        F.max(F.when(F.col("dimension_id") == F.lit(dim_id), F.col("tag_id"))).alias(name)
        for name, dim_id in columns.items()
    ])


def composite_groups(terms: DataFrame) -> DataFrame:
    """(composite_id, tag_id, grp, groups): terms in id order, OR binding tighter than AND.

    A term joined to the previous one by 'or' stays in its group; any other
    connector (and, unknown, null) starts a new group. The last term's
    connector is ignored.
    """
    w = Window.partitionBy("merge_tag_id").orderBy("id")
    conn = F.lower(F.trim("conditions"))
    starts = F.when(F.lag(conn).over(w) == "or", 0).otherwise(1)
    grouped = terms.select("merge_tag_id", "id", "basic_tag_id", starts.alias("starts")) \
        .withColumn("grp", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.select(
        F.col("merge_tag_id").alias("composite_id"), F.col("basic_tag_id").alias("tag_id"), "grp",
        F.max("grp").over(Window.partitionBy("merge_tag_id")).alias("groups"),
    )


def tag_composites(profile: DataFrame, terms: DataFrame) -> DataFrame:
    """(entity_id, composite_id) for every composite whose every group holds a tag of the entity."""
    groups = composite_groups(terms)
    return (
        profile.select("entity_id", "tag_id").join(broadcast_if_small(groups, MAX_BROADCAST), "tag_id")
        .groupBy("entity_id", "composite_id")
        .agg(F.count_distinct("grp").alias("met"), F.max("groups").alias("groups"))
        .where(F.col("met") == F.col("groups"))
        .select("entity_id", "composite_id")
    )


def audience_any(profile: DataFrame, leaves: DataFrame) -> DataFrame:
    """Entities holding any of the leaf tags, with the number of distinct leaves held."""
    leaf_ids = leaves.select(F.col("leaf_id").alias("tag_id")).distinct()
    return (
        profile.select("entity_id", "tag_id").join(broadcast_if_small(leaf_ids, MAX_BROADCAST), "tag_id")
        .groupBy("entity_id").agg(F.count_distinct("tag_id").alias("matched"))
    )


def audience_all(profile: DataFrame, terms: DataFrame, basic_ids: list[int],
                 composite_ids: list[int]) -> DataFrame:
    """Entities holding every basic tag and meeting every composite; nothing for an empty selection."""
    spark = profile.sparkSession
    basic_ids = sorted({int(i) for i in basic_ids})
    composite_ids = sorted({int(i) for i in composite_ids})
    if not basic_ids and not composite_ids:
        return spark.createDataFrame([], "entity_id bigint")
    parts = []
    if basic_ids:
        parts.append(
            profile.where(F.col("tag_id").isin(basic_ids)).groupBy("entity_id")
            .agg(F.count_distinct("tag_id").alias("n")).where(F.col("n") == len(basic_ids)).select("entity_id"))
    if composite_ids:
        met = tag_composites(profile.where(F.col("tag_id").isin(
            [r[0] for r in composite_groups(terms).where(F.col("composite_id").isin(composite_ids))
             .select("tag_id").distinct().collect()] or [-1])), terms)
        parts.append(
            met.where(F.col("composite_id").isin(composite_ids)).groupBy("entity_id")
            .agg(F.count_distinct("composite_id").alias("n")).where(F.col("n") == len(composite_ids))
            .select("entity_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "entity_id")
    return out


def tag_coverage(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Holders and share of every live value tag, and of every live dimension, in one pass.

    A rollup over (dimension, tag) of the profile counts distinct holders per
    tag, per dimension (of its level-5 children, any state) and in total.
    """
    children = catalog.where(F.col("level") == VALUE_LEVEL).select(F.col("id").alias("tag_id"), F.col("pid").alias("dimension_id"))
    counts = (
        profile.select("entity_id", "tag_id").join(broadcast_if_small(children, MAX_BROADCAST), "tag_id", "left")
        .rollup("dimension_id", "tag_id")
        .agg(F.count_distinct("entity_id").alias("entities"), F.grouping_id().alias("_level"))
    )
    counts = cut_lineage(counts)
    total_row = counts.where(F.col("_level") == 3).select("entities").first()
    total = total_row[0] if total_row else 0
    share = (F.col("entities") / F.lit(total)) if total else F.lit(0.0)
    values = catalog.where((F.col("state") == LIVE) & (F.col("level") == VALUE_LEVEL)) \
        .select(F.col("id").alias("tag_id"), F.col("pid").alias("dimension_id"))
    per_tag = counts.where((F.col("_level") == 0) & F.col("dimension_id").isNotNull()).select("tag_id", "entities")
    tag_rows = values.join(per_tag, "tag_id", "left").select(
        "tag_id", "dimension_id", F.coalesce("entities", F.lit(0)).alias("entities"))
    dims = catalog.where((F.col("state") == LIVE) & (F.col("level") == DIMENSION_LEVEL)).select(F.col("id").alias("dimension_id"))
    per_dim = counts.where((F.col("_level") == 1) & F.col("dimension_id").isNotNull()).select("dimension_id", "entities")
    dim_rows = dims.join(per_dim, "dimension_id", "left").select(
        F.col("dimension_id").alias("tag_id"), "dimension_id", F.coalesce("entities", F.lit(0)).alias("entities"))
    return tag_rows.unionByName(dim_rows).select(
        "tag_id", "dimension_id", F.col("entities").cast("bigint"), share.cast("double").alias("share"))


def attach_members(keys: DataFrame, members: DataFrame, key: str = "entity_id") -> DataFrame:
    """Left-join a small key table to members, shuffling only the members that match."""
    wanted = keys.select(F.col(key).alias("id")).distinct()
    found = members.join(wanted, "id", "left_semi")
    return keys.join(found.withColumnRenamed("id", key), key, "left")


def sample_members(profile: DataFrame, members: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` holders with the smallest ids of every live value tag, masked."""
    values = catalog.where((F.col("state") == LIVE) & (F.col("level") == VALUE_LEVEL)).select(F.col("id").alias("tag_id"))
    w = Window.partitionBy("tag_id").orderBy("entity_id")
    sample = (
        profile.join(broadcast_if_small(values, MAX_BROADCAST), "tag_id")
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    )
    joined = attach_members(sample, members.select("id", "username", "mobile"))
    return joined.select(
        "tag_id", F.col("rank").cast("int"), "entity_id",
        mask_name("username").alias("username_masked"), mask_middle("mobile").alias("mobile_masked"),
    )


def export_rows(audience: DataFrame, members: DataFrame, mask: bool = True) -> DataFrame:
    """Audience members with renamed, optionally masked contact columns."""
    joined = attach_members(audience.select(F.col("entity_id")).distinct(),
                            members.select("id", "username", "email", "mobile"))
    if mask:
        cols = [mask_name("username").alias("name"), mask_middle("email").alias("email"),
                mask_middle("mobile").alias("mobile")]
    else:
        cols = [F.col("username").alias("name"), "email", "mobile"]
    return joined.select(F.col("entity_id").alias("member_id"), *cols)


def paginate(audience: DataFrame, page: int = 1, size: int = 15, order: str = "entity_id") -> DataFrame:
    """Rows offset+1 .. offset+size of the audience in ``order``, with positions and the total.

    Positions come from a distributed sort, so a deep page costs no more than the first.
    """
    offset = max(0, (page - 1) * size)
    placed = add_sequence(audience, [order], keep=(order,))
    total = placed.count()
    return placed.where(F.col("seq").between(offset + 1, offset + size)).select(
        F.col("seq").alias("position"), order, F.lit(total).cast("bigint").alias("total"))


def tag_edges(catalog: DataFrame) -> DataFrame:
    """(tag_id, parent_id, child_id, child_name): the edges from each node up to its root."""
    from tagloom.operators.taxonomy import ancestor_pairs

    nodes = catalog.select("id", "pid", F.trim("name").alias("name"))
    on_path = ancestor_pairs(catalog).select(F.col("id").alias("tag_id"), F.col("ancestor_id").alias("node")) \
        .unionByName(nodes.select(F.col("id").alias("tag_id"), F.col("id").alias("node")))
    parents = nodes.select(F.col("id").alias("parent_id"))
    return (
        on_path.join(nodes, on_path.node == nodes.id)
        .join(parents, F.col("pid") == F.col("parent_id"))
        .select("tag_id", "parent_id", F.col("id").alias("child_id"), F.col("name").alias("child_name"))
    )


def portraits(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per entity, the distinct parent-child edges above its tags, with child counts."""
    edges = profile.select("entity_id", "tag_id").join(broadcast_if_small(tag_edges(catalog), MAX_BROADCAST), "tag_id") \
        .select("entity_id", "parent_id", "child_id", "child_name").distinct()
    w = Window.partitionBy("entity_id", "parent_id")
    return edges.withColumn("children", F.count("child_id").over(w).cast("bigint"))


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per entity, the tags a rebuild adds and removes: (entity_id, added, removed), changed entities only."""
    rows = (
        old.select("entity_id", "tag_id", F.lit(True).alias("o"), F.lit(False).alias("n"))
        .unionByName(new.select("entity_id", "tag_id", F.lit(False).alias("o"), F.lit(True).alias("n")))
        .groupBy("entity_id", "tag_id").agg(F.max("o").alias("o"), F.max("n").alias("n"))
        .where(F.col("o") != F.col("n"))
    )
    return rows.groupBy("entity_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("n"), F.col("tag_id")))).alias("added"),
        F.array_sort(F.collect_list(F.when(F.col("o"), F.col("tag_id")))).alias("removed"),
    )
