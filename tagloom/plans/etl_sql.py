"""Reference SQL (DuckDB) for the ETL and IO jobs."""

from tagloom.plans.profiles_sql import _mask, _mask_name
from tagloom.plans.sql_parts import LOG_MEMBER, LOG_ROWS, LOG_TS, epoch_date

FILTER_COMPARE = """SELECT id, order_amount, payment_code FROM shop_orders
  WHERE order_amount >= 1000 AND payment_code = 'alipay'"""
FILTER_PRESENCE = "SELECT id, finish_time FROM shop_orders WHERE finish_time IS NULL"
FILTER_TEXT = "SELECT id, username FROM members WHERE contains(lower(username), 'sar')"
COUNT_MATCHING = """SELECT count(*) FILTER (WHERE contains(loc_url, '/product/')) AS matching, count(*) AS rows FROM page_logs"""
LOOKUP_KEYS = """SELECT id, username, email FROM members WHERE id IN (SELECT member_id FROM shop_orders WHERE order_amount > 5000)"""
SCAN_RANGE = """SELECT id, modified FROM shop_orders
  WHERE modified >= TIMESTAMPTZ '2019-09-01 00:00:00+00' AND modified < TIMESTAMPTZ '2019-09-15 00:00:00+00'"""

_AGE = """(CASE WHEN birthday IS NULL THEN NULL ELSE 2019 - year(birthday)
  - CASE WHEN month(birthday) > 10 OR (month(birthday) = 10 AND day(birthday) > 1) THEN 1 ELSE 0 END END)"""
SPLIT_ROWS = f"""SELECT id, CAST({_AGE} AS INTEGER) AS age, coalesce({_AGE} >= 25, FALSE) AS branch FROM members"""
ROUTE_ROWS = """SELECT id, CASE WHEN lower(trim(payment_code)) IN ('alipay', 'cod', 'chinapay') THEN lower(trim(payment_code))
  ELSE 'other' END AS route FROM shop_orders"""
MAP_VALUES = """SELECT id, gender, CASE gender WHEN 0 THEN 'undisclosed' WHEN 1 THEN 'male' WHEN 2 THEN 'female'
  ELSE 'unknown' END AS gender_text FROM members"""
STAR_SALES = f"""SELECT {epoch_date('o.add_time')} AS day, a.area_id AS province_id, a.area_name AS province_name,
  p.product_id, p.product_name, CAST(sum(g.price * g.number) AS DECIMAL(22,2)) AS amount, CAST(sum(g.number) AS BIGINT) AS quantity
FROM order_goods g JOIN shop_orders o ON g.order_id = o.id JOIN areas a ON o.province = a.area_id
  JOIN products p ON g.product_id = p.product_id GROUP BY 1, 2, 3, 4, 5"""
AREA_TYPE_GRID = """WITH t AS (SELECT DISTINCT product_type FROM products),
s AS (SELECT o.province, lower(trim(g.product_type)) AS k, count(*) AS n FROM order_goods g JOIN shop_orders o ON g.order_id = o.id GROUP BY 1, 2)
SELECT a.area_id AS province_id, t.product_type, coalesce(s.n, 0) AS lines FROM areas a CROSS JOIN t
  LEFT JOIN s ON s.province = a.area_id AND s.k = lower(t.product_type) WHERE a.area_level = 1"""
DUPLICATE_KEYS = "SELECT id, count(*) AS copies FROM page_logs GROUP BY id HAVING count(*) > 1"
ADD_SEQUENCE = "SELECT id, row_number() OVER (ORDER BY add_time, id) AS seq FROM shop_orders"
UNION_DISTINCT = f"""WITH a AS (SELECT member_id, TRUE AS o, FALSE AS l FROM shop_orders
  UNION ALL SELECT {LOG_MEMBER}, FALSE, TRUE FROM page_logs WHERE {LOG_MEMBER} IS NOT NULL)
SELECT member_id, bool_or(o) AS in_orders, bool_or(l) AS in_logs FROM a GROUP BY member_id"""
NORMALIZE_TIMES = f"""SELECT id, ts, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS day_key, CAST(strftime(ts, '%Y%m') AS INTEGER) AS month_key,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(strftime(ts, '%Y%m%d%H%M') AS BIGINT) AS minute_key
  FROM (SELECT DISTINCT ON (id) id, {LOG_TS} AS ts FROM page_logs)"""
DATE_FEATURES = f"""WITH r AS (SELECT id, birthday, {epoch_date('register_time')} AS reg FROM members)
SELECT id, CAST({_AGE} AS INTEGER) AS age, CAST(DATE '2019-10-01' - reg AS INTEGER) AS days_registered,
  CAST(date_trunc('month', reg) AS DATE) AS reg_month_start, last_day(reg) AS reg_month_end,
  CAST(day(last_day(reg)) AS INTEGER) AS month_days, CAST(isodow(date_trunc('month', reg)) AS INTEGER) AS start_weekday,
  CAST(reg + INTERVAL 3 MONTH AS DATE) AS reg_plus_3_months FROM r"""
HASH_KEYS = "SELECT id, md5(CAST(id AS VARCHAR)) AS key_hash FROM members"
RESHAPE_COLUMNS = """SELECT id AS order_id, member_id AS member, CAST(order_amount AS DOUBLE) AS amount,
  CASE WHEN pay_time > 0 THEN to_timestamp(pay_time) END AS paid_at,
  CASE WHEN finish_time > 0 THEN to_timestamp(finish_time) END AS finished_at, payment_code AS code FROM shop_orders"""
MASK_COLUMNS = f"""SELECT id, {_mask_name('username')} AS username_masked, {_mask('email')} AS email,
  {_mask('mobile')} AS mobile, {_mask('qq')} AS qq FROM members"""
_KIND = """(CASE WHEN regexp_full_match(v, '1[0-9]{10}') THEN 'mobile'
  WHEN regexp_full_match(v, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN 'email'
  WHEN regexp_full_match(v, '[1-9][0-9]{4,10}') THEN 'qq' WHEN regexp_full_match(v, '[0-9]{17}[0-9X]') THEN 'id_card'
  ELSE 'other' END)"""
CLASSIFY_IDENTIFIERS = f"""SELECT id, field, {_KIND} AS kind, {_KIND} = field AS valid FROM (
  SELECT id, 'email' AS field, email AS v FROM members UNION ALL SELECT id, 'mobile', mobile FROM members
  UNION ALL SELECT id, 'qq', qq FROM members) WHERE v IS NOT NULL"""
DELETE_ORDERS = "SELECT id, member_id, order_amount FROM shop_orders WHERE member_id <> 7"
APPEND_PAGE_LOGS = f"""SELECT id, CAST(ts AS DATE) AS day, global_user_id, loc_url FROM {LOG_ROWS} WHERE ts IS NOT NULL"""
TO_CELLS = """SELECT * FROM (
  SELECT CAST(id AS VARCHAR) AS row_key, 'detail' AS family, unnest(['site_id', 'username', 'email', 'mobile', 'qq', 'gender',
    'birthday', 'register_time', 'last_login_time', 'job', 'political_face', 'marriage', 'nationality', 'money', 'modified']) AS qualifier,
    unnest([CAST(site_id AS VARCHAR), username, email, mobile, qq, CAST(gender AS VARCHAR), strftime(birthday, '%Y-%m-%d'),
      CAST(register_time AS VARCHAR), CAST(last_login_time AS VARCHAR), CAST(job AS VARCHAR), CAST(political_face AS VARCHAR),
      CAST(marriage AS VARCHAR), nationality, CAST(money AS VARCHAR), strftime(modified, '%Y-%m-%d %H:%M:%S')]) AS value
  FROM members) WHERE value IS NOT NULL"""
PROFILE_COLUMNS = """WITH c AS (SELECT * FROM (
  SELECT unnest(['id', 'site_id', 'username', 'email', 'mobile', 'qq', 'gender', 'birthday', 'register_time', 'last_login_time',
    'job', 'political_face', 'marriage', 'nationality', 'money', 'modified']) AS "column",
  unnest([CAST(id AS VARCHAR), CAST(site_id AS VARCHAR), username, email, mobile, qq, CAST(gender AS VARCHAR),
    strftime(birthday, '%Y-%m-%d'), CAST(register_time AS VARCHAR), CAST(last_login_time AS VARCHAR), CAST(job AS VARCHAR),
    CAST(political_face AS VARCHAR), CAST(marriage AS VARCHAR), nationality, CAST(money AS VARCHAR),
    strftime(modified, '%Y-%m-%d %H:%M:%S')]) AS value FROM members)),
n AS (SELECT count(*) AS rows FROM members),
v AS (SELECT "column", value, count(*) AS k FROM c WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", sum(k) AS non_null, count(*) AS "distinct", 1 - sum(k) / (SELECT rows FROM n) AS null_share,
  arg_min(value, (-k, value)) AS top_value FROM v GROUP BY 1"""

_Q = """(SELECT DISTINCT q FROM (
    SELECT unnest([email, mobile, qq, username]) AS q FROM (
      SELECT *, row_number() OVER (ORDER BY id) AS n FROM members) WHERE (n - 1) % 50 = 0
    UNION ALL SELECT 'nobody@example.invalid') WHERE q IS NOT NULL)"""
_MOBILE = "regexp_replace(regexp_replace({c}, ' ', '', 'g'), '^\\+86', '')"
RESOLVE_IDENTITIES = f"""WITH k AS (SELECT q AS query,
    CASE WHEN regexp_full_match({_MOBILE.format(c='q')}, '1[0-9]{{10}}') THEN 'mobile'
         WHEN regexp_full_match(trim(q), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN 'email'
         WHEN regexp_full_match(trim(q), '[1-9][0-9]{{4,10}}') THEN 'qq' ELSE 'username' END AS kind FROM {_Q})
SELECT DISTINCT k.query, k.kind, m.id AS member_id FROM k JOIN members m ON
  (k.kind = 'mobile' AND {_MOBILE.format(c='m.mobile')} = {_MOBILE.format(c='k.query')})
  OR (k.kind = 'email' AND lower(trim(m.email)) = lower(trim(k.query)))
  OR (k.kind = 'qq' AND trim(m.qq) = trim(k.query))
  OR (k.kind = 'username' AND lower(trim(m.username)) = lower(trim(k.query)))"""

ORDER_WIDE_TABLE = """WITH v AS (SELECT DISTINCT ON (id) * FROM refund_changes ORDER BY id, modified_time DESC),
r AS (SELECT goods_id, CAST(sum(coalesce(back_money, 0)) AS DECIMAL(20,2)) AS refunded, arg_max(refund_status, (modified_time, id)) AS refund_status FROM v GROUP BY 1)
SELECT g.id AS line_id, g.order_id, CAST(make_timestamp(o.add_time * 1000000) AS DATE) AS day, o.member_id, m.site_id, trim(a.area_name) AS province_name,
  g.product_id, p.list_price, CAST(g.price * g.number AS DECIMAL(22,2)) AS amount, coalesce(r.refunded, 0) AS refunded, r.refund_status
FROM order_goods g LEFT JOIN shop_orders o ON o.id = g.order_id LEFT JOIN members m ON m.id = o.member_id LEFT JOIN areas a ON a.area_id = o.province
LEFT JOIN products p ON p.product_id = g.product_id LEFT JOIN r ON r.goods_id = g.id"""
