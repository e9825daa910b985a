"""Reference SQL (DuckDB) for the customer metric and score jobs."""

from tagloom.plans.sql_parts import MEMBER_HITS, epoch_date

RFM_METRICS = f"""SELECT member_id, CAST(DATE '2019-10-01' - {epoch_date('max(finish_time)')} AS INTEGER) AS recency,
  count(*) AS frequency, CAST(sum(order_amount) AS DECIMAL(20,2)) AS monetary FROM shop_orders
  WHERE finish_time IS NOT NULL AND finish_time > 0 AND finish_time < 1569888000 GROUP BY member_id"""

RFM_SCORES = f"""SELECT *,
  CASE WHEN recency >= 16 THEN 1 WHEN recency >= 10 THEN 2 WHEN recency >= 7 THEN 3 WHEN recency >= 4 THEN 4 ELSE 5 END AS r_score,
  CASE WHEN frequency >= 200 THEN 5 WHEN frequency >= 150 THEN 4 WHEN frequency >= 100 THEN 3 WHEN frequency >= 50 THEN 2 ELSE 1 END AS f_score,
  CASE WHEN monetary >= 200000 THEN 5 WHEN monetary >= 100000 THEN 4 WHEN monetary >= 50000 THEN 3 WHEN monetary >= 10000 THEN 2 ELSE 1 END AS m_score
  FROM ({RFM_METRICS})"""

RFE_METRICS = f"""SELECT member_id, CAST(DATE '2019-10-01' - CAST(max(ts) AS DATE) AS INTEGER) AS recency, count(*) AS frequency,
  count(DISTINCT loc_url) AS engagement FROM {MEMBER_HITS} GROUP BY member_id"""

RFE_SCORES = f"""SELECT *,
  CASE WHEN recency >= 16 THEN 1 WHEN recency >= 10 THEN 2 WHEN recency >= 7 THEN 3 WHEN recency >= 4 THEN 4 ELSE 5 END AS r_score,
  CASE WHEN frequency >= 400 THEN 5 WHEN frequency >= 300 THEN 4 WHEN frequency >= 200 THEN 3 WHEN frequency >= 100 THEN 2 ELSE 1 END AS f_score,
  CASE WHEN engagement >= 250 THEN 5 WHEN engagement >= 230 THEN 4 WHEN engagement >= 210 THEN 3 WHEN engagement >= 200 THEN 2 ELSE 1 END AS e_score
  FROM ({RFE_METRICS})"""

PRICE_SENSITIVITY = """WITH a AS (SELECT member_id, count(*) AS orders, count(*) FILTER (WHERE coupon_code_value > 0) AS discounted,
    CAST(sum(coalesce(coupon_code_value, 0)) AS DECIMAL(20,2)) AS total_discount,
    CAST(sum(order_amount) + sum(coalesce(coupon_code_value, 0)) AS DECIMAL(20,2)) AS total_gross
  FROM shop_orders GROUP BY member_id)
SELECT *, coalesce(discounted / nullif(orders, 0), 0)
  + coalesce((CAST(total_discount AS DOUBLE) / nullif(discounted, 0)) / nullif(CAST(total_gross AS DOUBLE) / nullif(orders, 0), 0), 0)
  + coalesce(CAST(total_discount AS DOUBLE) / nullif(CAST(total_gross AS DOUBLE), 0), 0) AS score FROM a"""

ACTIVITY_SCORE = f"""WITH h AS (SELECT member_id, ts, lag(ts) OVER (PARTITION BY member_id ORDER BY ts, id) AS prev FROM {MEMBER_HITS}),
a AS (SELECT member_id, CAST(DATE '2019-10-01' - CAST(max(ts) AS DATE) AS INTEGER) AS recency,
    count(*) FILTER (WHERE prev IS NULL OR ts - prev > INTERVAL 30 MINUTE) AS visits, count(*) AS page_views
  FROM h GROUP BY member_id)
SELECT *, CAST(
  (CASE WHEN recency >= 15 THEN 1 WHEN recency >= 8 THEN 2 WHEN recency >= 6 THEN 3 WHEN recency >= 4 THEN 4 WHEN recency >= 2 THEN 5 ELSE 6 END)
  + (CASE WHEN visits >= 10 THEN 6 WHEN visits >= 8 THEN 5 WHEN visits >= 6 THEN 4 WHEN visits >= 4 THEN 3 WHEN visits >= 2 THEN 2 ELSE 1 END)
  + (CASE WHEN page_views >= 6 THEN 6 WHEN page_views >= 5 THEN 5 WHEN page_views >= 4 THEN 4 WHEN page_views >= 3 THEN 3 WHEN page_views >= 2 THEN 2 ELSE 1 END)
  AS INTEGER) AS score FROM a"""

_COLOURS = "['black', 'white', 'grey', 'silver', 'rose', 'pink', 'purple', 'gold', 'blue', 'navy', 'red', 'green', 'champagne', 'brown']"
_TYPES = ("['phone', 'laptop', 'tv', 'fridge', 'washer', 'aircon', 'oven', 'juicer', 'hair dryer', 'beauty device', "
          "'rice cooker', 'speaker']")

SHOPPING_FEATURES = f"""SELECT g.id AS line_id, o.member_id,
  CAST(list_position({_COLOURS}, lower(trim(g.og_color))) AS INTEGER) AS colour_code,
  CAST(list_position({_TYPES}, lower(trim(g.product_type))) AS INTEGER) AS type_code,
  CASE WHEN lower(trim(g.og_color)) IN ('rose', 'pink', 'purple', 'champagne')
         OR lower(trim(g.product_type)) IN ('beauty device', 'hair dryer', 'juicer') THEN 1.0 ELSE 0.0 END AS label
FROM order_goods g JOIN shop_orders o ON g.c_order_sn = o.order_sn
WHERE list_position({_COLOURS}, lower(trim(g.og_color))) > 0 AND list_position({_TYPES}, lower(trim(g.product_type))) > 0"""

TAG_BY_VOTE = f"""WITH v AS (SELECT member_id, count(*) AS rows, count(*) FILTER (WHERE label = 1.0) AS ones
  FROM ({SHOPPING_FEATURES}) GROUP BY 1)
SELECT member_id, CASE WHEN ones / rows >= 0.6 THEN 1 ELSE 0 END AS class, rows, ones / rows AS share FROM v
WHERE ones / rows >= 0.6 OR (rows - ones) / rows >= 0.6"""

PREPARE_FEATURES = """WITH o AS (SELECT id, CAST(order_amount AS DOUBLE) AS a, CAST(coupon_code_value AS DOUBLE) AS c,
    CAST(product_amount AS DOUBLE) AS p, lower(trim(payment_code)) AS label FROM shop_orders),
k AS (SELECT * FROM o WHERE a IS NOT NULL AND c IS NOT NULL AND p IS NOT NULL AND NOT isnan(a) AND NOT isnan(c)
  AND NOT isnan(p) AND label IS NOT NULL AND label <> ''),
ix AS (SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index FROM k GROUP BY label)
SELECT k.id, [k.a, k.c, k.p] AS features, ix.label_index, k.label AS label_text FROM k JOIN ix USING (label)"""

NORMALIZE_VECTORS_L1 = f"""SELECT member_id,
  CASE WHEN n = 0 THEN recency ELSE recency / n END AS v1, CASE WHEN n = 0 THEN frequency ELSE frequency / n END AS v2,
  CASE WHEN n = 0 THEN monetary ELSE monetary / n END AS v3
FROM (SELECT member_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
        CAST(monetary AS DOUBLE) AS monetary, abs(recency) + abs(frequency) + abs(CAST(monetary AS DOUBLE)) AS n
      FROM ({RFM_METRICS}))"""

SCALE_MIN_MAX = f"""WITH m AS (SELECT member_id, CAST(recency AS DOUBLE) AS r, CAST(frequency AS DOUBLE) AS f,
    CAST(engagement AS DOUBLE) AS e FROM ({RFE_METRICS})),
b AS (SELECT min(r) AS r0, max(r) AS r1, min(f) AS f0, max(f) AS f1, min(e) AS e0, max(e) AS e1 FROM m)
SELECT member_id, CASE WHEN r1 = r0 THEN 0.5 ELSE (r - r0) / (r1 - r0) END AS recency,
  CASE WHEN f1 = f0 THEN 0.5 ELSE (f - f0) / (f1 - f0) END AS frequency,
  CASE WHEN e1 = e0 THEN 0.5 ELSE (e - e0) / (e1 - e0) END AS engagement FROM m, b"""

READ_LIBSVM_FEATURES = f"""SELECT label, list_transform(range(1, 27), lambda i:
    CASE WHEN i = colour_code OR i = 14 + type_code THEN 1.0 ELSE 0.0 END) AS features FROM ({SHOPPING_FEATURES})"""

_MISSING_TEXT = "({c} IS NULL OR lower(trim({c})) IN ('', 'na', 'nan', 'null'))"
_TEXT = ("nationality", "email", "mobile", "qq")
_INTS = ("gender", "job", "political_face", "marriage")


def _clean_missing() -> str:
    shares = ", ".join([f"avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS s_{c}, avg({c}) AS a_{c}" for c in _INTS]
                       + [f"avg(CASE WHEN {_MISSING_TEXT.format(c=c)} THEN 1.0 ELSE 0.0 END) AS s_{c}" for c in _TEXT])
    cols = ", ".join([f"CASE WHEN {c} IS NULL THEN CAST(round(a_{c}) AS INTEGER) ELSE {c} END AS {c}" for c in _INTS]
                     + [f"CASE WHEN {_MISSING_TEXT.format(c=c)} THEN 'unknown' ELSE {c} END AS {c}" for c in _TEXT])
    return f"WITH s AS (SELECT {shares} FROM members) SELECT id, {cols} FROM members, s"


CLEAN_MISSING_FILLED = _clean_missing()

VALUE_MIGRATION = f"""WITH m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2018-11-01', DATE '2019-10-02', INTERVAL 1 MONTH)),
a AS (SELECT m.month, o.member_id, m.month - {epoch_date('max(finish_time)')} AS r, count(*) AS f, sum(order_amount) AS v FROM m
  JOIN shop_orders o ON o.finish_time > 0 AND o.finish_time < epoch(m.month) GROUP BY 1, 2),
s AS (SELECT month, member_id, CAST(CASE WHEN r >= 16 THEN 1 WHEN r >= 10 THEN 2 WHEN r >= 7 THEN 3 WHEN r >= 4 THEN 4 ELSE 5 END
  + CASE WHEN f >= 200 THEN 5 WHEN f >= 150 THEN 4 WHEN f >= 100 THEN 3 WHEN f >= 50 THEN 2 ELSE 1 END
  + CASE WHEN v >= 200000 THEN 5 WHEN v >= 100000 THEN 4 WHEN v >= 50000 THEN 3 WHEN v >= 10000 THEN 2 ELSE 1 END AS INTEGER) AS score FROM a)
SELECT t.month, coalesce(b.score, 0) AS from_score, t.score AS to_score, count(*) AS members
FROM s t LEFT JOIN s b ON b.member_id = t.member_id AND b.month = t.month - INTERVAL 1 MONTH WHERE t.month > DATE '2018-11-01' GROUP BY 1, 2, 3"""
