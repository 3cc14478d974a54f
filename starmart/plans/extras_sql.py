"""Reference SQL (DuckDB dialect) of the document demand, region group and shipping delay reports."""

from __future__ import annotations

from starmart.plans.star_sql import STAR_CTES, TYPED_PRODUCTS_SQL, sql_round_div

DOCUMENT_PRODUCT_DEMAND_SQL = f"""
WITH docs AS (SELECT DISTINCT invoice_id, issued_on, customer_id, items FROM invoice_docs),
items AS (SELECT invoice_id, unnest(items) AS item FROM docs),
demand AS (
  SELECT item.product_id AS product_id, CAST(count(DISTINCT invoice_id) AS BIGINT) AS documents,
         CAST(coalesce(sum(item.quantity), 0) AS BIGINT) AS units
  FROM items WHERE item.product_id IS NOT NULL GROUP BY 1
),
names AS (SELECT product_id, min(product) AS product FROM ({TYPED_PRODUCTS_SQL}) GROUP BY product_id)
SELECT d.product_id, n.product, d.documents, d.units FROM demand d LEFT JOIN names n USING (product_id)
"""

REGION_GROUP_REVENUE_SQL = """
WITH t AS (
  SELECT territory_id, region_group,
         lower(translate(trim(region_group), 'áéíóúüñÁÉÍÓÚÜÑ', 'aeiouunAEIOUUN')) AS g FROM territories
),
o AS (SELECT territory_id, count(*) AS n, sum(total_due) AS due FROM order_headers GROUP BY territory_id)
SELECT max(t.region_group) AS region_group, CAST(count(*) AS BIGINT) AS territories,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS orders, CAST(coalesce(sum(o.due), 0) AS DECIMAL(38,2)) AS total_due
FROM t LEFT JOIN o USING (territory_id) GROUP BY t.g
"""

SHIPPING_DELAYS_SQL = STAR_CTES + f""",
d AS (SELECT i.market_id, date_diff('day', i.sale_date, l.ship_date) AS days
      FROM lines l JOIN invoices i ON i.invoice_id = l.invoice_id)
SELECT m.market_id, m.market, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE days <= -1) AS BIGINT) AS before_sale,
       CAST(count(*) FILTER (WHERE days BETWEEN 0 AND 7) AS BIGINT) AS within_week,
       CAST(count(*) FILTER (WHERE days BETWEEN 8 AND 30) AS BIGINT) AS within_month,
       CAST(count(*) FILTER (WHERE days >= 31) AS BIGINT) AS later,
       {sql_round_div('sum(days)', 'count(*)', 0, 0)} AS mean_days
FROM d JOIN markets m ON m.market_id = d.market_id GROUP BY m.market_id, m.market
"""
