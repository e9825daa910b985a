"""The tag catalog: dimensions, their value rules and the typed rule table.

The catalog is a five-level tree. Level 4 rows are dimensions (gender), level 5
rows are values (male) whose ``rule`` says which entities get them: a code
("1", "alipay"), an inclusive range ("lo-hi"), a bound (">20"), a date span
("yyyyMMdd-yyyyMMdd") or a number with a unit ("7day", "<60second").

Rules are turned into typed rows in Spark; only one dimension's values, a
handful of rows with a checked bound, are collected to build expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIVE = 1
DELETED = -1
DIMENSION_LEVEL = 4
VALUE_LEVEL = 5
MAX_VALUES = 10_000  # values of one dimension collected to build expressions

NUM = r"-?[0-9]+(?:\.[0-9]+)?"


@dataclass(frozen=True)
class RuleValue:
    tag_id: int
    ordinal: int
    rule: str          # trimmed rule text
    kind: str          # eq, range, gt, ge, lt, le
    lo: Decimal | None
    hi: Decimal | None


@dataclass(frozen=True)
class Dimension:
    id: int
    name: str
    values: tuple[RuleValue, ...]  # ordered by ordinal, then id


def norm_name(c) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def typed_rules(catalog: DataFrame) -> DataFrame:
    """Live level-5 rows as (dimension_id, tag_id, ordinal, rule, kind, lo, hi).

    Unit suffixes (second, day) are dropped before reading numbers, so
    '60-300second' is the range 60..300 and '7day' the number 7.
    """
    rule = F.trim(F.col("rule"))
    core = F.regexp_replace(F.lower(rule), r"\s*(seconds?|days?)$", "")
    rng = rf"^({NUM})\s*-\s*({NUM})$"
    kind = (
        F.when(core.rlike(rng), "range")
        .when(core.rlike(rf"^>=\s*{NUM}$"), "ge")
        .when(core.rlike(rf"^>\s*{NUM}$"), "gt")
        .when(core.rlike(rf"^<=\s*{NUM}$"), "le")
        .when(core.rlike(rf"^<\s*{NUM}$"), "lt")
        .otherwise("eq")
    )
    bound = F.regexp_extract(core, rf"({NUM})$", 1)
    lo = F.when(kind == "range", F.regexp_extract(core, rng, 1)).when(kind.isin("gt", "ge"), bound)
    hi = (F.when(kind == "range", F.regexp_extract(core, rng, 2)).when(kind.isin("lt", "le"), bound)
          .when((kind == "eq") & core.rlike(rf"^{NUM}$"), core))
    return (
        catalog.where((F.col("state") == LIVE) & (F.col("level") == VALUE_LEVEL))
        .select(
            F.col("pid").alias("dimension_id"), F.col("id").alias("tag_id"), "ordinal",
            rule.alias("rule"), kind.alias("kind"), lo.alias("lo"), hi.alias("hi"),
        )
    )


def live_dimensions(catalog: DataFrame) -> list[Dimension]:
    """Every live dimension with its live values, by id: two small collects."""
    dims = (
        catalog.where((F.col("state") == LIVE) & (F.col("level") == DIMENSION_LEVEL))
        .select("id", F.trim("name").alias("name")).limit(MAX_VALUES + 1).collect()
    )
    if len(dims) > MAX_VALUES:
        raise ValueError(f"more than {MAX_VALUES} live dimensions")
    ids = [d["id"] for d in dims]
    rows = (
        typed_rules(catalog).where(F.col("dimension_id").isin(ids or [-1]))
        .limit(MAX_VALUES * 10 + 1).collect()
    )
    if len(rows) > MAX_VALUES * 10:
        raise ValueError("too many dimension values to collect")
    by_dim: dict[int, list] = {}
    for r in rows:
        by_dim.setdefault(r["dimension_id"], []).append(r)
    out = []
    for d in sorted(dims, key=lambda d: d["id"]):
        values = tuple(
            RuleValue(r["tag_id"], r["ordinal"], r["rule"] or "", r["kind"],
                      Decimal(r["lo"]) if r["lo"] else None, Decimal(r["hi"]) if r["hi"] else None)
            for r in sorted(by_dim.get(d["id"], []), key=lambda r: (r["ordinal"], r["tag_id"]))
        )
        out.append(Dimension(d["id"], d["name"], values))
    return out


def load_dimensions(catalog: DataFrame) -> dict[str, Dimension]:
    """Every live dimension by normalised name; of equal names the smallest id counts."""
    return {(d.name or "").lower(): d for d in reversed(live_dimensions(catalog))}


def find_dimension(catalog: DataFrame, name: str) -> Dimension:
    """The live level-4 dimension called ``name`` (trimmed, any case), with its live values."""
    dims = load_dimensions(catalog)
    key = name.strip().lower()
    if key not in dims:
        raise LookupError(f"no live dimension named {name!r}")
    return dims[key]


def tag_parents(catalog: DataFrame) -> DataFrame:
    """(tag_id, dimension_id): every catalog row with its parent, any state."""
    return catalog.select(F.col("id").alias("tag_id"), F.col("pid").alias("dimension_id"))
