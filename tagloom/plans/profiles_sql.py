"""Reference SQL (DuckDB) for the profile, audience and catalog jobs."""

from tagloom.plans.member_tags_sql import (BIRTH_DECADE_TAGS, GENDER_TAGS, JOB_TAGS, LATEST_PAYMENT_TAGS,
                                           MARITAL_STATUS_TAGS, NATIONALITY_TAGS, POLITICAL_STATUS_TAGS,
                                           PURCHASE_RECENCY_TAGS, USUAL_PAYMENT_TAGS, ZODIAC_TAGS)
from tagloom.plans.sql_parts import dimension

STORED_PROFILE = """(SELECT DISTINCT CAST(regexp_extract(user_id, '^u_([0-9]+)$', 1) AS BIGINT) AS entity_id,
    CAST(trim(p) AS BIGINT) AS tag_id
  FROM (SELECT user_id, unnest(string_split(tag_ids, ',')) AS p FROM profile_tags WHERE tag_ids IS NOT NULL)
  WHERE regexp_full_match(user_id, 'u_[0-9]+') AND regexp_full_match(trim(p), '[0-9]+'))"""

PROFILE_LONG = f"SELECT entity_id, tag_id FROM {STORED_PROFILE}"

_TEN = [GENDER_TAGS, JOB_TAGS, POLITICAL_STATUS_TAGS, MARITAL_STATUS_TAGS, NATIONALITY_TAGS, BIRTH_DECADE_TAGS,
        ZODIAC_TAGS, PURCHASE_RECENCY_TAGS, USUAL_PAYMENT_TAGS, LATEST_PAYMENT_TAGS]
ALL_ASSIGNMENTS = " UNION ALL ".join(f"SELECT entity_id, dimension_id, tag_id FROM ({q})" for q in _TEN)

PROFILE_LISTS = f"""SELECT entity_id, list_sort(list_distinct(list(tag_id))) AS tag_ids
  FROM ({ALL_ASSIGNMENTS}) GROUP BY entity_id"""

PROFILE_WIDE = f"""WITH a AS ({" UNION ALL ".join(f"SELECT entity_id, dimension_id, tag_id FROM ({q})" for q in _TEN[:5])})
SELECT entity_id,
  max(tag_id) FILTER (WHERE dimension_id = {dimension('gender')}) AS gender,
  max(tag_id) FILTER (WHERE dimension_id = {dimension('occupation')}) AS occupation,
  max(tag_id) FILTER (WHERE dimension_id = {dimension('political status')}) AS political_status,
  max(tag_id) FILTER (WHERE dimension_id = {dimension('marital status')}) AS marital_status,
  max(tag_id) FILTER (WHERE dimension_id = {dimension('nationality')}) AS nationality
FROM a GROUP BY entity_id"""


def _merge(new_sql: str, mode: str = "replace") -> str:
    drop = ("AND NOT (s.entity_id IN (SELECT entity_id FROM n) AND coalesce(c.pid IN (SELECT dimension_id FROM n), FALSE))"
            if mode == "replace" else "")
    return f"""WITH n AS ({new_sql}),
s AS (SELECT * FROM {STORED_PROFILE}),
kept AS (SELECT s.entity_id, s.tag_id FROM s LEFT JOIN tag_catalog c ON c.id = s.tag_id WHERE TRUE {drop}),
allr AS (SELECT entity_id, tag_id FROM kept UNION ALL SELECT entity_id, tag_id FROM n)
SELECT entity_id, list_sort(list_distinct(list(tag_id))) AS tag_ids FROM allr GROUP BY entity_id"""


MERGE_GENDER_PROFILES = _merge(GENDER_TAGS)
BUILD_USER_PROFILES = _merge(ALL_ASSIGNMENTS)

_GROUPS = """(SELECT merge_tag_id AS composite_id, basic_tag_id AS tag_id, grp, max(grp) OVER (PARTITION BY merge_tag_id) AS groups
  FROM (SELECT *, sum(starts) OVER (PARTITION BY merge_tag_id ORDER BY id ROWS UNBOUNDED PRECEDING) AS grp
        FROM (SELECT *, CASE WHEN lag(lower(trim(conditions))) OVER (PARTITION BY merge_tag_id ORDER BY id) = 'or'
                             THEN 0 ELSE 1 END AS starts FROM tag_terms)))"""

COMPOSITES_MET = f"""WITH g AS {_GROUPS}, p AS ({PROFILE_LONG})
SELECT p.entity_id, g.composite_id FROM p JOIN g ON p.tag_id = g.tag_id
GROUP BY 1, 2 HAVING count(DISTINCT g.grp) = max(g.groups)"""

_LIVE_PATHS = """(WITH RECURSIVE up(id, anc) AS (
    SELECT c.id, p.id FROM tag_catalog c JOIN tag_catalog p ON c.pid = p.id WHERE c.state = 1 AND p.state = 1
    UNION ALL
    SELECT up.id, p.id FROM up JOIN tag_catalog a ON a.id = up.anc JOIN tag_catalog p ON a.pid = p.id WHERE p.state = 1)
  SELECT id AS leaf_id, anc AS given_id FROM up UNION ALL SELECT id, id FROM tag_catalog WHERE state = 1)"""


def _leaves(given: str) -> str:
    return f"""(SELECT DISTINCT r.given_id, r.leaf_id FROM {_LIVE_PATHS} r
  JOIN tag_catalog l ON l.id = r.leaf_id AND l.state = 1 AND l.level = 5
  WHERE r.given_id IN ({given}))"""


_DEFAULT_SELECTION = f"""SELECT {dimension('usual payment')} UNION ALL
  SELECT id FROM tag_catalog WHERE state = 1 AND level = 5 AND lower(trim(name)) = 'male'"""

TAXONOMY_LEAVES = f"SELECT * FROM {_leaves('SELECT id FROM tag_catalog WHERE state = 1 AND level = 3')}"

AUDIENCE_ANY = f"""WITH l AS {_leaves(_DEFAULT_SELECTION)}, p AS ({PROFILE_LONG})
SELECT p.entity_id, count(DISTINCT p.tag_id) AS matched FROM p WHERE p.tag_id IN (SELECT leaf_id FROM l) GROUP BY 1"""

AUDIENCE_ALL = f"""WITH b AS (SELECT id FROM tag_catalog WHERE state = 1 AND level = 5 AND lower(trim(name)) IN ('male', 'married')),
p AS ({PROFILE_LONG}),
hb AS (SELECT entity_id FROM p WHERE tag_id IN (SELECT id FROM b) GROUP BY 1 HAVING count(DISTINCT tag_id) = (SELECT count(*) FROM b)),
hc AS (SELECT entity_id FROM ({COMPOSITES_MET}) WHERE composite_id = 1001)
SELECT entity_id FROM hb INTERSECT SELECT entity_id FROM hc"""

TAG_COVERAGE = f"""WITH p AS ({PROFILE_LONG}), t AS (SELECT count(DISTINCT entity_id) AS total FROM p),
v AS (SELECT id AS tag_id, pid AS dimension_id, (SELECT count(DISTINCT entity_id) FROM p WHERE p.tag_id = c.id) AS entities
      FROM tag_catalog c WHERE state = 1 AND level = 5),
d AS (SELECT id AS tag_id, id AS dimension_id,
        (SELECT count(DISTINCT p.entity_id) FROM p JOIN tag_catalog k ON k.id = p.tag_id AND k.level = 5 AND k.pid = c.id) AS entities
      FROM tag_catalog c WHERE state = 1 AND level = 4)
SELECT tag_id, dimension_id, entities, CASE WHEN total = 0 THEN 0.0 ELSE entities / total END AS share
FROM (SELECT * FROM v UNION ALL SELECT * FROM d), t"""


def _mask(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL THEN '' WHEN length({col}) <= 6 THEN {col} "
            f"ELSE substr({col}, 1, 3) || repeat('*', length({col}) - 6) || substr({col}, length({col}) - 2) END)")


def _mask_name(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL THEN '' ELSE substr(trim({col}), 1, 1) || '**' END)"


SAMPLE_MEMBERS = f"""WITH p AS ({PROFILE_LONG}),
r AS (SELECT p.tag_id, p.entity_id, row_number() OVER (PARTITION BY p.tag_id ORDER BY p.entity_id) AS rank
      FROM p JOIN tag_catalog c ON c.id = p.tag_id AND c.state = 1 AND c.level = 5)
SELECT r.tag_id, CAST(r.rank AS INTEGER) AS rank, r.entity_id, {_mask_name('m.username')} AS username_masked,
  {_mask('m.mobile')} AS mobile_masked FROM r LEFT JOIN members m ON m.id = r.entity_id WHERE r.rank <= 5"""

EXPORT_AUDIENCE = f"""SELECT a.entity_id AS member_id, {_mask_name('m.username')} AS name, {_mask('m.email')} AS email,
  {_mask('m.mobile')} AS mobile FROM ({AUDIENCE_ANY}) a LEFT JOIN members m ON m.id = a.entity_id"""

PAGINATE_AUDIENCE = f"""WITH a AS (SELECT entity_id, row_number() OVER (ORDER BY entity_id) AS position,
  count(*) OVER () AS total FROM ({AUDIENCE_ANY}))
SELECT CAST(position AS BIGINT) AS position, entity_id, CAST(total AS BIGINT) AS total FROM a WHERE position BETWEEN 1 AND 15"""

_PATHS = """(WITH RECURSIVE up(id, anc, depth) AS (
    SELECT c.id, p.id, 1 FROM tag_catalog c JOIN tag_catalog p ON c.pid = p.id
    UNION ALL
    SELECT up.id, p.id, up.depth + 1 FROM up JOIN tag_catalog a ON a.id = up.anc JOIN tag_catalog p ON a.pid = p.id)
  SELECT c.id, c.level,
    coalesce((SELECT list(anc ORDER BY depth DESC) FROM up WHERE up.id = c.id), []) AS ancestors,
    array_to_string(list_append(coalesce((SELECT list(trim(t.name) ORDER BY depth DESC) FROM up JOIN tag_catalog t ON t.id = up.anc
                                 WHERE up.id = c.id), []), trim(c.name)), ' / ') AS path
  FROM tag_catalog c)"""

TAXONOMY_PATHS = f"SELECT * FROM {_PATHS}"

SEARCH_TAXONOMY = f"""SELECT c.id, trim(c.name) AS name, c.level, c.pid, p.path FROM tag_catalog c JOIN {_PATHS} p ON p.id = c.id
  WHERE c.state <> -1 AND contains(lower(trim(c.name)), 'pay')"""

CATALOG_SUMMARY = """SELECT 'level' AS kind, CAST(level AS BIGINT) AS item, count(*) FILTER (WHERE state = 1) AS count,
    CAST(NULL AS BIGINT[]) AS members FROM tag_catalog GROUP BY level
  UNION ALL
  SELECT 'composite', merge_tag_id, count(DISTINCT basic_tag_id), list_sort(list_distinct(list(basic_tag_id)))
  FROM tag_terms GROUP BY merge_tag_id"""

PORTRAITS = f"""WITH RECURSIVE up(tag_id, node) AS (
    SELECT id, id FROM tag_catalog
    UNION ALL
    SELECT up.tag_id, c.pid FROM up JOIN tag_catalog c ON c.id = up.node WHERE c.pid IN (SELECT id FROM tag_catalog)),
e AS (SELECT DISTINCT up.tag_id, c.pid AS parent_id, c.id AS child_id, trim(c.name) AS child_name
      FROM up JOIN tag_catalog c ON c.id = up.node WHERE c.pid IN (SELECT id FROM tag_catalog)),
x AS (SELECT DISTINCT p.entity_id, e.parent_id, e.child_id, e.child_name FROM ({PROFILE_LONG}) p JOIN e ON e.tag_id = p.tag_id)
SELECT *, count(*) OVER (PARTITION BY entity_id, parent_id) AS children FROM x"""

LOAD_TAG_SOURCES = """WITH d AS (SELECT id AS dimension_id,
    trim(regexp_extract(rule, 'table\\s*=([^\\n]*)', 1)) AS source,
    list_filter(list_transform(string_split(trim(regexp_extract(rule, 'selectFields\\s*=([^\\n]*)', 1)), ','),
                               lambda x: trim(x)), lambda x: x <> '') AS fields
  FROM tag_catalog WHERE state = 1 AND level = 4),
c AS (SELECT 'members' AS t, (SELECT count(*) FROM members) AS n, (SELECT list(column_name) FROM (DESCRIBE members)) AS cols
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT list(column_name) FROM (DESCRIBE shop_orders))
  UNION ALL SELECT 'order_goods', (SELECT count(*) FROM order_goods), (SELECT list(column_name) FROM (DESCRIBE order_goods))
  UNION ALL SELECT 'page_logs', (SELECT count(*) FROM page_logs), (SELECT list(column_name) FROM (DESCRIBE page_logs)))
SELECT d.dimension_id, d.source, d.fields,
  coalesce(c.t IS NOT NULL AND len(d.fields) > 0 AND list_has_all(c.cols, d.fields), FALSE) AS ok,
  CASE WHEN c.t IS NOT NULL AND len(d.fields) > 0 AND list_has_all(c.cols, d.fields) THEN c.n END AS rows
FROM d LEFT JOIN c ON c.t = d.source"""

PROFILE_CHANGES = f"""WITH o AS ({PROFILE_LONG}),
n AS (SELECT entity_id, unnest(tag_ids) AS tag_id FROM ({BUILD_USER_PROFILES})),
d AS (SELECT coalesce(o.entity_id, n.entity_id) AS entity_id, coalesce(o.tag_id, n.tag_id) AS tag_id,
    o.tag_id IS NOT NULL AS was, n.tag_id IS NOT NULL AS now
  FROM o FULL OUTER JOIN n ON o.entity_id = n.entity_id AND o.tag_id = n.tag_id)
SELECT entity_id, list_sort(coalesce(list(tag_id) FILTER (WHERE now AND NOT was), [])) AS added,
  list_sort(coalesce(list(tag_id) FILTER (WHERE was AND NOT now), [])) AS removed
FROM d WHERE was <> now GROUP BY entity_id"""
