"""Reference SQL (DuckDB) for the tag jobs that the catalog describes."""

TAGS_FROM_CATALOG = """WITH s AS (
  SELECT 2001 AS dimension_id, id AS entity_id, CAST(site_id AS VARCHAR) AS value FROM members
  UNION SELECT 2005, member_id, lower(trim(payment_code)) FROM shop_orders WHERE order_status = 3
  UNION SELECT 2012, member_id, CAST(order_status AS VARCHAR) FROM shop_orders)
SELECT DISTINCT s.entity_id, s.dimension_id, arg_min(v.id, (v.ordinal, v.id)) AS tag_id FROM s
JOIN tag_catalog_added v ON v.pid = s.dimension_id AND v.state = 1 AND v.level = 5 AND lower(trim(v.rule)) = s.value
GROUP BY s.entity_id, s.dimension_id, s.value"""

_FITS = """CASE WHEN trim(v.rule) LIKE '>%' THEN s.n > CAST(substr(trim(v.rule), 2) AS BIGINT)
    ELSE s.n BETWEEN CAST(split_part(trim(v.rule), '-', 1) AS BIGINT) AND CAST(split_part(trim(v.rule), '-', 2) AS BIGINT) END"""
ITEM_PROFILES = f"""WITH u AS (SELECT product_id, sum(number) AS n FROM order_goods GROUP BY 1),
d AS (SELECT min(id) AS id, lower(trim(name)) AS name FROM tag_catalog_added WHERE state = 1 AND level = 4 GROUP BY 2),
v AS (SELECT v.id, v.ordinal, v.rule, d.name FROM tag_catalog_added v JOIN d ON v.pid = d.id WHERE v.state = 1 AND v.level = 5),
texts AS (SELECT product_id, 'product type' AS name, lower(trim(product_type)) AS value FROM products
  UNION ALL SELECT product_id, 'colour', lower(trim(og_color)) FROM products),
numbers AS (SELECT product_id, 'price level' AS name, CAST(floor(list_price) AS BIGINT) AS n FROM products
  UNION ALL SELECT p.product_id, 'units sold', CAST(coalesce(u.n, 0) AS BIGINT) FROM products p LEFT JOIN u USING (product_id)),
t AS (SELECT s.product_id, s.name, arg_min(v.id, (v.ordinal, v.id)) AS id FROM texts s JOIN v ON v.name = s.name AND lower(trim(v.rule)) = s.value GROUP BY 1, 2
  UNION ALL SELECT s.product_id, s.name, arg_min(v.id, (v.ordinal, v.id)) FROM numbers s
    JOIN v ON v.name = s.name AND v.name IN ('price level', 'units sold') AND {_FITS} GROUP BY 1, 2)
SELECT product_id, list_sort(list(DISTINCT id)) AS tag_ids FROM t GROUP BY 1"""
