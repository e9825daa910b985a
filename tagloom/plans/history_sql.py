"""Reference SQL (DuckDB) for the refund history and calendar jobs."""

_LAST = """(SELECT DISTINCT ON (id) * FROM refund_changes WHERE dt <= '2019-09-01' ORDER BY id, modified_time DESC)"""

HISTORY_INITIAL = f"""SELECT id, order_id, goods_id, back_money, refund_status, create_time, modified_time,
  CAST(modified_time AS DATE) AS dw_start_date, DATE '9999-12-31' AS dw_end_date,
  strftime(CAST(create_time AS DATE), '%Y-%m-%d') AS part_day FROM {_LAST}"""

HISTORY_MERGE = f"""WITH init AS (SELECT id, refund_status, back_money, modified_time, CAST(modified_time AS DATE) AS s,
    strftime(CAST(create_time AS DATE), '%Y-%m-%d') AS part_day, 0 AS r FROM {_LAST}),
b AS (SELECT DISTINCT ON (id, dt) id, refund_status, back_money, modified_time, CAST(dt AS DATE) AS s,
    strftime(CAST(create_time AS DATE), '%Y-%m-%d') AS part_day, 1 AS r
  FROM refund_changes WHERE dt > '2019-09-01' ORDER BY id, dt, modified_time DESC),
v AS (SELECT DISTINCT ON (id, s) * FROM (SELECT * FROM init UNION ALL SELECT * FROM b) ORDER BY id, s, r)
SELECT id, s AS dw_start_date, coalesce(lead(s) OVER (PARTITION BY id ORDER BY s) - 1, DATE '9999-12-31') AS dw_end_date,
  refund_status, back_money, modified_time, part_day FROM v"""

HISTORY_PARTITIONED = """SELECT id, dw_start_date, dw_end_date, refund_status, part_day FROM ({merge})""".format(merge=HISTORY_MERGE)

DATE_DIMENSION = """WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2018-01-01', DATE '2021-01-01', INTERVAL 1 DAY))
SELECT d.day, CAST(strftime(d.day, '%Y%m%d') AS INTEGER) AS date_key, CAST(dayofyear(d.day) AS INTEGER) AS day_of_year,
  CAST(day(d.day) AS INTEGER) AS day_of_month, day(d.day) = 1 AS is_first_day, d.day = last_day(d.day) AS is_last_day,
  CAST(isodow(d.day) AS INTEGER) AS weekday,
  CAST((day(d.day) - 1 + isodow(date_trunc('month', d.day)) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
  CAST(month(d.day) AS INTEGER) AS month, CAST(quarter(d.day) AS INTEGER) AS quarter,
  CASE WHEN h.is_workday = FALSE THEN 'holiday' WHEN h.is_workday THEN 'workday'
       WHEN isodow(d.day) >= 6 THEN 'weekend' ELSE 'workday' END AS day_type, h.holiday_name
FROM d LEFT JOIN holidays h ON h.day = d.day"""

ORDER_HISTORY = """WITH t AS (SELECT id, add_time, unnest([{'t': add_time, 's': 0}, {'t': nullif(pay_time, 0), 's': 1}, {'t': nullif(finish_time, 0), 's': 3}]) AS b FROM shop_orders),
c AS (SELECT id, add_time, CAST(make_timestamp(b.t * 1000000) AS DATE) AS dw_start_date, max(b).s AS order_status FROM t WHERE b.t IS NOT NULL GROUP BY 1, 2, 3)
SELECT id, dw_start_date, coalesce(lead(dw_start_date) OVER (PARTITION BY id ORDER BY dw_start_date) - 1, DATE '9999-12-31') AS dw_end_date, order_status,
  strftime(make_timestamp(add_time * 1000000), '%Y-%m-%d') AS part_day FROM c"""
