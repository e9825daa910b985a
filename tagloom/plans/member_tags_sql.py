"""Reference SQL (DuckDB) for the rule and statistics tag jobs."""

from tagloom.plans.sql_parts import MEMBER_HITS, LOG_ROWS, dimension, epoch_date, equal_rule_tag, range_tag, values


def _member_code(name: str, expr: str) -> str:
    return f"""SELECT id AS entity_id, {dimension(name)} AS dimension_id, tag_id FROM (
  SELECT id, {equal_rule_tag(name, expr)} AS tag_id FROM members) WHERE tag_id IS NOT NULL"""


GENDER_TAGS = _member_code("gender", "CAST(members.gender AS VARCHAR)")
JOB_TAGS = _member_code("occupation", "CAST(members.job AS VARCHAR)")
POLITICAL_STATUS_TAGS = _member_code("political status", "CAST(members.political_face AS VARCHAR)")
MARITAL_STATUS_TAGS = _member_code("marital status", "CAST(members.marriage AS VARCHAR)")
NATIONALITY_TAGS = _member_code("nationality", "trim(members.nationality)")

BIRTH_DECADE_TAGS = f"""SELECT id AS entity_id, {dimension('birth decade')} AS dimension_id, tag_id FROM (
  SELECT id, (SELECT tag_id FROM {values('birth decade')} v
     WHERE CAST(strftime(members.birthday, '%Y%m%d') AS INTEGER)
       BETWEEN CAST(split_part(v.rule, '-', 1) AS INTEGER) AND CAST(split_part(v.rule, '-', 2) AS INTEGER)
     ORDER BY ordinal, tag_id LIMIT 1) AS tag_id
  FROM members WHERE birthday IS NOT NULL) WHERE tag_id IS NOT NULL"""

ZODIAC_TAGS = f"""WITH s AS (
  SELECT id, month(birthday) AS m, day(birthday) AS d,
    [20, 19, 21, 21, 21, 22, 23, 23, 23, 23, 22, 22][month(birthday)] AS cut FROM members WHERE birthday IS NOT NULL),
sign AS (SELECT id, CASE WHEN d >= cut THEN (CASE WHEN m = 12 THEN 1 ELSE m + 1 END) ELSE m END AS s FROM s)
SELECT id AS entity_id, {dimension('zodiac')} AS dimension_id, tag_id FROM (
  SELECT id, {equal_rule_tag('zodiac', 'CAST(sign.s AS VARCHAR)')} AS tag_id FROM sign) WHERE tag_id IS NOT NULL"""

PURCHASE_RECENCY_TAGS = f"""WITH last AS (
  SELECT member_id, max(finish_time) AS f FROM shop_orders
  WHERE finish_time IS NOT NULL AND finish_time > 0 AND finish_time < 1569888000 GROUP BY member_id),
days AS (SELECT member_id, DATE '2019-10-01' - {epoch_date('f')} AS days FROM last)
SELECT member_id AS entity_id, {dimension('purchase recency')} AS dimension_id, tag_id FROM (
  SELECT member_id, {range_tag('purchase recency', 'days.days')} AS tag_id FROM days) WHERE tag_id IS NOT NULL"""

USUAL_PAYMENT_TAGS = f"""WITH c AS (
  SELECT member_id, lower(trim(payment_code)) AS code, count(*) AS n FROM shop_orders
  WHERE payment_code IS NOT NULL AND trim(payment_code) <> '' GROUP BY 1, 2),
m AS (SELECT member_id, arg_min(code, (-n, code)) AS mode_code FROM c GROUP BY 1)
SELECT member_id AS entity_id, {dimension('usual payment')} AS dimension_id, tag_id, mode_code FROM (
  SELECT member_id, mode_code, {equal_rule_tag('usual payment', 'm.mode_code', 'lower(trim(rule))')} AS tag_id FROM m)
WHERE tag_id IS NOT NULL"""

LATEST_PAYMENT_TAGS = f"""WITH k AS (
  SELECT member_id, id, pay_time, lower(trim(payment_code)) AS code FROM shop_orders
  WHERE pay_time > 0 AND lower(trim(payment_code)) IN ('alipay', 'cod', 'chinapay')),
l AS (SELECT member_id, arg_max(code, (pay_time, id)) AS code, arg_max(id, (pay_time, id)) AS order_id FROM k GROUP BY 1)
SELECT member_id AS entity_id, {dimension('latest payment')} AS dimension_id, tag_id, order_id FROM (
  SELECT member_id, order_id, {equal_rule_tag('latest payment', 'l.code', 'lower(trim(rule))')} AS tag_id FROM l)
WHERE tag_id IS NOT NULL"""


def _order_value(name: str, agg: str) -> str:
    return f"""WITH v AS (SELECT member_id, CAST(floor({agg}(order_amount)) AS BIGINT) AS value FROM shop_orders
  WHERE pay_time > 0 GROUP BY 1)
SELECT member_id AS entity_id, {dimension(name)} AS dimension_id, tag_id, value FROM (
  SELECT member_id, value, {range_tag(name, 'v.value')} AS tag_id FROM v) WHERE tag_id IS NOT NULL"""


AVERAGE_ORDER_TAGS = _order_value("average order", "avg")
LARGEST_ORDER_TAGS = _order_value("largest order", "max")

PURCHASE_FREQUENCY_TAGS = f"""WITH c AS (
  SELECT m.id AS member_id, count(o.id) AS cnt FROM members m LEFT JOIN shop_orders o
    ON o.member_id = m.id AND o.pay_time > 0 AND o.pay_time >= 1569888000 - 365 * 86400 AND o.pay_time < 1569888000
  GROUP BY m.id),
r AS (SELECT tag_id, ordinal, rule FROM {values('purchase frequency')})
SELECT member_id AS entity_id, {dimension('purchase frequency')} AS dimension_id, tag_id, cnt AS count FROM (
  SELECT member_id, cnt, (SELECT tag_id FROM r WHERE
     (regexp_full_match(rule, '[0-9]+-[0-9]+') AND cnt BETWEEN CAST(split_part(rule, '-', 1) AS BIGINT)
                                                    AND CAST(split_part(rule, '-', 2) AS BIGINT))
     OR (rule LIKE '>%' AND rule NOT LIKE '>=%' AND cnt > CAST(substr(rule, 2) AS BIGINT))
     ORDER BY ordinal, tag_id LIMIT 1) AS tag_id FROM c) WHERE tag_id IS NOT NULL"""

RETURN_RATE_TAGS = f"""WITH l AS (
  SELECT o.member_id, count(*) AS lines,
    count(*) FILTER (WHERE lower(trim(g.after_sale)) IN ('return', 'exchange')) AS returned
  FROM order_goods g JOIN shop_orders o ON g.order_id = o.id GROUP BY 1),
r AS (SELECT member_id, CAST(returned AS DOUBLE) / lines AS rate FROM l)
SELECT member_id AS entity_id, {dimension('return rate')} AS dimension_id, tag_id, rate FROM (
  SELECT member_id, rate, {range_tag('return rate', 'r.rate')} AS tag_id FROM r) WHERE tag_id IS NOT NULL"""

DISCOUNT_DEPTH_TAGS = f"""WITH s AS (
  SELECT member_id, sum(order_amount) AS paid, sum(product_amount) AS listed FROM shop_orders WHERE pay_time > 0 GROUP BY 1),
d AS (SELECT member_id, CAST(round(CAST(paid AS DECIMAL(38,10)) / listed, 1) AS DECIMAL(3,1)) AS depth FROM s WHERE listed <> 0)
SELECT member_id AS entity_id, {dimension('discount depth')} AS dimension_id, tag_id, depth FROM (
  SELECT member_id, depth, {range_tag('discount depth', 'd.depth')} AS tag_id FROM d) WHERE tag_id IS NOT NULL"""

LAST_LOGIN_TAGS = f"""WITH d AS (SELECT member_id, CAST(DATE '2019-10-01' - CAST(max(ts) AS DATE) AS INTEGER) AS days
  FROM {MEMBER_HITS} GROUP BY 1),
r AS (SELECT tag_id, ordinal, CAST(regexp_extract(rule, '^([0-9]+)', 1) AS INTEGER) AS n FROM {values('last login')})
SELECT member_id AS entity_id, {dimension('last login')} AS dimension_id, tag_id, days FROM (
  SELECT member_id, days, (SELECT tag_id FROM r WHERE d.days <= r.n ORDER BY n, ordinal LIMIT 1) AS tag_id FROM d)
WHERE tag_id IS NOT NULL"""

DWELL_TIME_TAGS = f"""WITH h AS (SELECT id, member_id, ts, lag(ts) OVER w AS prev, lead(ts) OVER w AS nxt
  FROM {MEMBER_HITS} WINDOW w AS (PARTITION BY member_id ORDER BY ts, id)),
s AS (SELECT member_id, CASE WHEN nxt IS NOT NULL AND nxt - ts <= INTERVAL 30 MINUTE
    THEN epoch_ms(nxt) - epoch_ms(ts) ELSE 60000 END AS stay FROM h),
m AS (SELECT member_id, avg(stay) AS mean_stay_ms FROM s GROUP BY 1),
r AS (SELECT tag_id, rule FROM {values('dwell time')})
SELECT member_id AS entity_id, {dimension('dwell time')} AS dimension_id,
  CASE WHEN mean_stay_ms < 60000 THEN (SELECT tag_id FROM r WHERE rule = '<60second')
       WHEN mean_stay_ms <= 300000 THEN (SELECT tag_id FROM r WHERE rule = '60-300second')
       ELSE (SELECT tag_id FROM r WHERE rule = '>300second') END AS tag_id, mean_stay_ms FROM m"""

TIME_OF_DAY_TAGS = f"""WITH h AS (SELECT member_id, CASE WHEN hour(ts) = 0 THEN 24 ELSE hour(ts) END AS hr FROM {MEMBER_HITS}),
b AS (SELECT h.member_id, r.tag_id, r.ordinal, count(*) AS n FROM h JOIN (SELECT tag_id, ordinal,
    CAST(split_part(rule, '-', 1) AS INTEGER) AS lo, CAST(split_part(rule, '-', 2) AS INTEGER) AS hi
    FROM {values('time of day')}) r ON h.hr BETWEEN r.lo AND r.hi GROUP BY 1, 2, 3)
SELECT member_id AS entity_id, {dimension('time of day')} AS dimension_id, arg_max(tag_id, (n, -ordinal)) AS tag_id,
  max(n) AS hits FROM b GROUP BY 1"""

DEVICE_TAGS = f"""WITH h AS (SELECT member_id, lower(user_agent) AS a FROM {LOG_ROWS}
  WHERE member_id IS NOT NULL AND user_agent IS NOT NULL),
c AS (
  SELECT member_id, {dimension('device system')} AS dimension_id, CASE WHEN a LIKE '%android%' THEN 'android'
    WHEN a LIKE '%iphone%' THEN 'iphone' WHEN a LIKE '%windows%' THEN 'windows' WHEN a LIKE '%mac os%' THEN 'mac os'
    WHEN a LIKE '%linux%' THEN 'linux' END AS cls FROM h
  UNION ALL
  SELECT member_id, {dimension('browser')}, CASE WHEN a LIKE '%edg/%' THEN 'edge' WHEN a LIKE '%chrome/%' THEN 'chrome'
    WHEN a LIKE '%firefox/%' THEN 'firefox' WHEN a LIKE '%safari/%' THEN 'safari' ELSE 'other' END FROM h),
v AS (SELECT id AS tag_id, pid AS dimension_id, lower(trim(rule)) AS rule, ordinal FROM tag_catalog WHERE state = 1 AND level = 5),
n AS (SELECT c.member_id, c.dimension_id, v.tag_id, v.ordinal, count(*) AS k FROM c
  JOIN v ON v.dimension_id = c.dimension_id AND v.rule = c.cls GROUP BY 1, 2, 3, 4)
SELECT member_id AS entity_id, dimension_id, arg_max(tag_id, (k, -ordinal, -tag_id)) AS tag_id FROM n GROUP BY 1, 2"""

PREFERENCE_TOP3 = """WITH p AS (
  SELECT o.member_id, lower(trim(g.product_type)) AS value, count(*) AS lines, CAST(sum(g.number) AS BIGINT) AS units
  FROM order_goods g JOIN shop_orders o ON g.order_id = o.id WHERE g.product_type IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY lines DESC, units DESC, value) AS rank FROM p)
SELECT member_id, CAST(rank AS INTEGER) AS rank, value, lines, units FROM r WHERE rank <= 3"""

TOUCHED_PAGES = f"""WITH h AS (SELECT member_id, lower(loc_url) AS u FROM {LOG_ROWS}
  WHERE member_id IS NOT NULL AND loc_url IS NOT NULL),
p AS (SELECT member_id, CASE WHEN regexp_matches(u, '^[a-z][a-z0-9+.-]*://')
    THEN regexp_extract(u, '^[a-z][a-z0-9+.-]*://[^/?#]*([^?#]*)', 1) ELSE regexp_extract(u, '^([^?#]*)', 1) END AS path FROM h),
s AS (SELECT member_id, path, regexp_replace(regexp_extract(path, '^/*([^/]*)', 1), '\\.html$', '') AS seg FROM p)
SELECT member_id, CASE WHEN path IN ('', '/', '/index.html') OR seg = '' THEN 'home' ELSE seg END AS page_type,
  count(*) AS hits FROM s GROUP BY 1, 2"""


def count_tags(name: str, measure: str, counts: str) -> str:
    """Every member with the first value of an added dimension that holds its count."""
    live = "state = 1 AND level"
    dim = f"(SELECT min(id) FROM tag_catalog_added WHERE {live} = 4 AND lower(trim(name)) = '{name}')"
    fits = f"""CASE WHEN trim(v.rule) LIKE '>%' THEN c.{measure} > CAST(substr(trim(v.rule), 2) AS BIGINT)
      ELSE c.{measure} BETWEEN CAST(split_part(trim(v.rule), '-', 1) AS BIGINT) AND CAST(split_part(trim(v.rule), '-', 2) AS BIGINT) END"""
    return f"""WITH c AS (SELECT m.id, coalesce(n.{measure}, 0) AS {measure} FROM members m LEFT JOIN ({counts}) n ON n.member_id = m.id)
SELECT * FROM (SELECT id AS entity_id, {dim} AS dimension_id, (SELECT v.id FROM tag_catalog_added v WHERE {live} = 5 AND v.pid = {dim} AND {fits}
  ORDER BY v.ordinal, v.id LIMIT 1) AS tag_id, {measure} FROM c) WHERE tag_id IS NOT NULL"""


VISIT_FREQUENCY_TAGS = count_tags("visit frequency", "visits", f"""SELECT member_id, count(*) FILTER (WHERE prev IS NULL OR ts - prev > INTERVAL 30 MINUTE) AS visits
  FROM (SELECT member_id, ts, lag(ts) OVER (PARTITION BY member_id ORDER BY ts, id) AS prev FROM {MEMBER_HITS} WHERE ts >= TIMESTAMP '2019-09-01') GROUP BY 1""")
LOGIN_FREQUENCY_TAGS = count_tags("login frequency", "login_days", f"""SELECT member_id, count(DISTINCT CAST(ts AS DATE)) AS login_days FROM {MEMBER_HITS}
  WHERE ts >= TIMESTAMP '2019-09-24' GROUP BY 1""")
SUPPORT_FREQUENCY_TAGS = count_tags("support contacts", "contacts", """SELECT member_id, count(*) AS contacts FROM support_contacts
  WHERE contact_time >= 1538352000 AND contact_time < 1569888000 GROUP BY 1""")

PRODUCTS_TOUCHED = f"""WITH t AS (
  SELECT member_id, TRY_CAST(nullif(regexp_extract(loc_url, '^[^/?#]*//[^/?#]*/product/([0-9]+)\\.html([?#].*)?$', 1, 'is'), '') AS BIGINT) AS product_id,
    1 AS views, 0 AS lines, 0 AS units FROM {LOG_ROWS} WHERE member_id IS NOT NULL
  UNION ALL SELECT o.member_id, g.product_id, 0, 1, g.number FROM order_goods g JOIN shop_orders o ON g.order_id = o.id WHERE o.pay_time > 0)
SELECT member_id, product_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(lines) AS BIGINT) AS lines, CAST(coalesce(sum(units), 0) AS BIGINT) AS units
FROM t WHERE product_id IN (SELECT product_id FROM products) GROUP BY 1, 2"""
