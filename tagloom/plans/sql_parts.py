"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries restate what a job returns in plain SQL over the same
tables; tests compare the Spark jobs with them.
"""

# A log time in one of the collected formats, as a UTC timestamp (null when unreadable).
LOG_TS = """(CASE WHEN regexp_full_match(log_time, '[0-9]+') THEN
    CASE WHEN length(log_time) <= 10 AND TRY_CAST(log_time AS BIGINT) > 0
              THEN make_timestamp(TRY_CAST(log_time AS BIGINT) * 1000000)
         WHEN length(log_time) = 13 AND TRY_CAST(log_time AS BIGINT) > 0
              THEN make_timestamp(TRY_CAST(log_time AS BIGINT) * 1000) END
  ELSE coalesce(try_strptime(log_time, '%Y-%m-%d %H:%M:%S'), try_strptime(log_time, '%Y/%m/%d %H:%M:%S')) END)"""

# The member id of a page-log row, or null.
LOG_MEMBER = """(CASE WHEN regexp_full_match(trim(global_user_id), '[0-9]+')
  THEN TRY_CAST(trim(global_user_id) AS BIGINT) END)"""

# Page-log rows once per id, with member and time.
LOG_ROWS = f"""(SELECT DISTINCT ON (id) *, {LOG_MEMBER} AS member_id, {LOG_TS} AS ts FROM page_logs)"""

# Readable member hits before 2019-10-01.
MEMBER_HITS = f"""(SELECT * FROM {LOG_ROWS} WHERE member_id IS NOT NULL AND ts IS NOT NULL
  AND ts < TIMESTAMP '2019-10-01 00:00:00')"""


def epoch_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400) AS INTEGER))"


def dimension(name: str) -> str:
    return (f"(SELECT min(id) FROM tag_catalog WHERE state = 1 AND level = 4 "
            f"AND lower(trim(name)) = '{name}')")


def values(name: str) -> str:
    return (f"(SELECT id AS tag_id, trim(rule) AS rule, ordinal, pid AS dimension_id FROM tag_catalog "
            f"WHERE state = 1 AND level = 5 AND pid = {dimension(name)})")


def ranges(name: str) -> str:
    """Values with numeric inclusive bounds parsed from 'lo-hi' rules."""
    return (f"(SELECT tag_id, ordinal, dimension_id, "
            f"CAST(regexp_extract(rule, '^([0-9.]+)-', 1) AS DECIMAL(18,4)) AS lo, "
            f"CAST(regexp_extract(rule, '-([0-9.]+)$', 1) AS DECIMAL(18,4)) AS hi FROM {values(name)} "
            f"WHERE regexp_full_match(rule, '[0-9.]+-[0-9.]+'))")


def equal_rule_tag(name: str, expr: str, norm: str = "trim(rule)") -> str:
    """The first value (lowest ordinal, then id) whose normalised rule equals expr."""
    return (f"(SELECT tag_id FROM {values(name)} v WHERE {norm.replace('rule', 'v.rule')} = {expr} "
            f"ORDER BY ordinal, tag_id LIMIT 1)")


def range_tag(name: str, expr: str) -> str:
    return (f"(SELECT tag_id FROM {ranges(name)} r WHERE {expr} BETWEEN r.lo AND r.hi "
            f"ORDER BY ordinal, tag_id LIMIT 1)")
