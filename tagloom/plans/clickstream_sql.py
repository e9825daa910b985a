"""Reference SQL (DuckDB) for the clickstream jobs."""

from tagloom.plans.sql_parts import LOG_ROWS, MEMBER_HITS

_TOKENS = """(SELECT line, dt, string_split(line, ' ') AS t FROM {src})"""

_PARSED = """(SELECT line, dt, t[1] AS guid, t[2] AS remote_addr, t[3] AS remote_user,
    try_strptime(t[5] || ' ' || t[6], '%Y-%m-%d %H:%M:%S') AS time_local, t[8] AS request,
    TRY_CAST(t[10] AS INTEGER) AS status, TRY_CAST(t[11] AS BIGINT) AS body_bytes,
    regexp_replace(t[12], '^"(.*)"$', '\\1') AS referrer,
    regexp_replace(array_to_string(t[13:], ' '), '^"(.*)"$', '\\1') AS agent
  FROM {tokens} WHERE len(t) >= 12 AND TRY_CAST(t[10] AS INTEGER) IS NOT NULL)"""


def parsed(src: str) -> str:
    return _PARSED.format(tokens=_TOKENS.format(src=src))


PARSE_ACCESS_LOG = f"""SELECT guid, remote_addr, remote_user, time_local, request, status, body_bytes, referrer, agent,
  (status < 400 AND time_local IS NOT NULL) AS valid, dt FROM {parsed('access_lines')}"""

_DISTINCT = "(SELECT line, min(dt) AS dt FROM access_lines GROUP BY line)"
_EXCLUDED = "('/static/app.js', '/static/logo.png', '/favicon.ico')"
CLEAN_HITS = f"""SELECT line, guid, remote_addr, time_local, request, status, referrer, agent, dt FROM {parsed(_DISTINCT)}
  WHERE status < 400 AND time_local IS NOT NULL AND request NOT IN {_EXCLUDED}"""


def sessions(hits: str, keys: str = "guid") -> str:
    return f"""(WITH h AS (SELECT *, lag(time_local) OVER w AS prev, lead(time_local) OVER w AS nxt
      FROM ({hits}) WINDOW w AS (PARTITION BY {keys} ORDER BY time_local, line)),
  s AS (SELECT *, sum(CASE WHEN prev IS NULL OR time_local - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY {keys} ORDER BY time_local, line ROWS UNBOUNDED PRECEDING) AS sn FROM h)
  SELECT *, min(time_local) OVER (PARTITION BY {keys}, sn) AS session_start,
    CAST(row_number() OVER (PARTITION BY {keys}, sn ORDER BY time_local, line) AS INTEGER) AS step,
    CASE WHEN nxt IS NOT NULL AND nxt - time_local <= INTERVAL 30 MINUTE
         THEN epoch_ms(nxt) - epoch_ms(time_local) ELSE 60000 END AS stay_ms FROM s)"""


SESSIONIZE = f"""SELECT guid, session_start, step, time_local, request, remote_addr, referrer, stay_ms
  FROM {sessions(CLEAN_HITS)}"""


def visits(pv: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""SELECT {k}guid, session_start, arg_min(remote_addr, step) AS remote_addr, arg_min(referrer, step) AS referrer,
  arg_min(time_local, step) AS in_time, arg_min(request, step) AS in_page, arg_max(time_local, step) AS out_time,
  arg_max(request, step) AS out_page, count(*) AS page_visits FROM {pv} GROUP BY {k}guid, session_start"""


SUMMARIZE_VISITS = visits(sessions(CLEAN_HITS))

_DAY_HITS = f"""SELECT line, guid, remote_addr, time_local, request, status, referrer, agent, dt
  FROM {parsed('(SELECT DISTINCT line, dt FROM access_lines)')}
  WHERE status < 400 AND time_local IS NOT NULL AND request NOT IN {_EXCLUDED}"""
CLICKSTREAM_DAILY_VISITS = f"""SELECT dt, guid, session_start, in_time, in_page, out_time, out_page, page_visits
  FROM ({visits(sessions(_DAY_HITS, 'dt, guid'), 'dt')})"""

MONTHLY_PAGEVIEWS = f"""SELECT remote_ip, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  count(*) AS pageviews FROM {LOG_ROWS} WHERE ts IS NOT NULL AND remote_ip IS NOT NULL GROUP BY 1, 2, 3"""


_VISITS = f"""(SELECT member_id, ts AS visit_start, ref_url FROM (
  SELECT *, lag(ts) OVER (PARTITION BY member_id ORDER BY ts, id) AS prev FROM {MEMBER_HITS}) WHERE prev IS NULL OR ts - prev > INTERVAL 30 MINUTE)"""
ATTRIBUTE_ORDERS = f"""WITH o AS (SELECT id AS order_id, member_id, make_timestamp(add_time * 1000000) AS t FROM shop_orders WHERE pay_time > 0),
j AS (SELECT o.*, v.visit_start, coalesce(nullif(lower(regexp_extract(v.ref_url, '^.*?//([^/?#:]*)', 1, 's')), ''), 'direct') AS source
  FROM o LEFT JOIN {_VISITS} v ON v.member_id = o.member_id AND v.visit_start <= o.t AND o.t - v.visit_start <= INTERVAL 168 HOUR)
SELECT DISTINCT ON (order_id) order_id, member_id, visit_start, CASE WHEN visit_start IS NOT NULL THEN source END AS source
FROM j ORDER BY order_id, visit_start DESC NULLS LAST"""

VISIT_FUNNEL = f"""WITH s AS (SELECT guid, session_start, string_agg(CASE WHEN split_part(request, '?', 1) LIKE '/product/%' THEN 'p'
    WHEN split_part(request, '?', 1) = '/cart' THEN 'c' WHEN split_part(request, '?', 1) = '/checkout' THEN 'o' ELSE '-' END, '' ORDER BY step) AS path
  FROM ({SESSIONIZE}) GROUP BY 1, 2)
SELECT CAST(session_start AS DATE) AS day, k.stage, count(*) FILTER (WHERE path LIKE k.pattern) AS sessions
FROM s CROSS JOIN (VALUES (0, '%'), (1, '%p%'), (2, '%p%c%'), (3, '%p%c%o%')) k(stage, pattern) GROUP BY 1, 2"""

VISIT_LATENCY = f"""WITH h AS ({CLEAN_HITS}), v AS ({visits(sessions("SELECT * FROM h WHERE CAST(dt AS DATE) - CAST(time_local AS DATE) <= 3"))}),
b AS (SELECT *, (SELECT min(dt) FROM access_lines WHERE CAST(dt AS DATE) >= CAST(out_time + INTERVAL 30 MINUTE AS DATE) + 3) AS batch_dt FROM v)
SELECT guid, session_start, out_time, page_visits, batch_dt, epoch_ms(CAST(CAST(batch_dt AS DATE) + 1 AS TIMESTAMP)) - epoch_ms(out_time) AS delay_ms FROM b"""
