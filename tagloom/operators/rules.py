"""Apply a dimension's value rules to a table: match, range and bound taggers.

Every tagger returns the long assignment table (entity_id, dimension_id,
tag_id) plus any measure columns asked for. No matching rule means no row;
the first matching value in catalog order wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.catalog import Dimension, RuleValue


def _first_match(pairs: list[tuple[Column, int]]) -> Column:
    if not pairs:
        return F.lit(None).cast("bigint")
    head_cond, head_tag = pairs[0]
    expr = F.when(head_cond, F.lit(head_tag))
    for cond, tag in pairs[1:]:
        expr = expr.when(cond, F.lit(tag))
    return expr.cast("bigint")


def match_expr(value: Column, dim: Dimension, normalize=lambda s: s) -> Column:
    """Tag id of the first value whose normalised rule equals ``value``."""
    seen: dict[str, int] = {}
    for v in dim.values:
        seen.setdefault(normalize(v.rule), v.tag_id)
    pairs = [(value == F.lit(rule), tag) for rule, tag in seen.items()]
    return _first_match(pairs)


def range_condition(value: Column, v: RuleValue) -> Column | None:
    lo = F.lit(v.lo) if v.lo is not None else None
    hi = F.lit(v.hi) if v.hi is not None else None
    if v.kind == "range":
        return (value >= lo) & (value <= hi)
    if v.kind == "gt":
        return value > lo
    if v.kind == "ge":
        return value >= lo
    if v.kind == "lt":
        return value < hi
    if v.kind == "le":
        return value <= hi
    if v.kind == "eq" and hi is not None:
        return value == hi
    return None


def range_expr(value: Column, dim: Dimension, scale=None) -> Column:
    """Tag id of the first value (by ordinal) whose bounds hold ``value``.

    ``scale`` multiplies the rule's numbers, e.g. 1000 to compare second
    rules with milliseconds.
    """
    pairs = []
    for v in dim.values:
        if scale is not None:
            v = RuleValue(v.tag_id, v.ordinal, v.rule, v.kind,
                          v.lo * scale if v.lo is not None else None,
                          v.hi * scale if v.hi is not None else None)
        cond = range_condition(value, v)
        if cond is not None:
            pairs.append((cond, v.tag_id))
    return _first_match(pairs)


def upper_bound_expr(value: Column, dim: Dimension) -> Column:
    """Tag id of the value with the smallest number N such that value <= N."""
    numbered = sorted((v.hi, v.ordinal, v.tag_id) for v in dim.values if v.hi is not None)
    return _first_match([(value <= F.lit(n), tag) for n, _, tag in numbered])


def assign(df: DataFrame, entity: Column, dim: Dimension, tag: Column,
           extra: list[Column] | None = None) -> DataFrame:
    """Rows (entity_id, dimension_id, tag_id, *extra) where ``tag`` is not null."""
    out = df.select(
        entity.cast("bigint").alias("entity_id"),
        F.lit(dim.id).cast("bigint").alias("dimension_id"),
        tag.alias("tag_id"),
        *(extra or []),
    )
    return out.where(F.col("tag_id").isNotNull() & F.col("entity_id").isNotNull())


def ordinal_of(dim: Dimension, tag: Column) -> Column:
    """Catalog ordinal of a tag id of this dimension, as an expression."""
    return reduce(lambda e, v: e.when(tag == F.lit(v.tag_id), F.lit(v.ordinal)),
                  dim.values[1:], F.when(tag == F.lit(dim.values[0].tag_id), F.lit(dim.values[0].ordinal)))
