"""Reference SQL (DuckDB dialect) of the dashboard tables and of undone deletes."""

from __future__ import annotations

from starmart.plans.insights_sql import _LINE_FIELDS
from starmart.plans.star_sql import STAR_CTES

STORE_SALES_BY_INVOICE_SQL = STAR_CTES + """,
sums AS (
  SELECT invoice_id, count(*) AS lines, sum(quantity) AS units, sum(unit_price * quantity) AS revenue, sum(unit_cost * quantity) AS cost
  FROM lines GROUP BY invoice_id
)
SELECT invoice_id, sale_date, seller_id, customer_id, market_id, coalesce(lines, 0) AS lines, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(cost, 0) AS DECIMAL(38,2)) AS cost
FROM invoices LEFT JOIN sums USING (invoice_id)
"""

SALES_SUBTOTALS_SQL = STAR_CTES + """,
wide AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, market_id, brand_id, invoice_id, customer_id, quantity, unit_price, unit_cost
  FROM lines JOIN invoices USING (invoice_id) LEFT JOIN products USING (product_id)
)
SELECT grouping(month) = 0 AS by_month, grouping(market_id) = 0 AS by_market, grouping(brand_id) = 0 AS by_brand,
       month, market_id, brand_id, count(DISTINCT invoice_id) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(sum((unit_price - unit_cost) * quantity) AS DECIMAL(38,2)) AS profit
FROM wide GROUP BY CUBE (month, market_id, brand_id)
"""

UNUSUAL_PRICES_SQL = STAR_CTES + """,
placed AS (
  SELECT product_id, unit_price, row_number() OVER (PARTITION BY product_id ORDER BY unit_price) AS place,
         count(*) OVER (PARTITION BY product_id) AS everything
  FROM lines
),
usual AS (
  SELECT product_id, CAST(sum(unit_price) * CAST(5 AS DECIMAL(2,0)) * CAST(0.1 AS DECIMAL(2,1)) / CASE WHEN count(*) = 1 THEN 0.5 ELSE 1 END AS DECIMAL(38,3)) AS usual_price
  FROM placed WHERE place IN ((everything + 1) // 2, everything // 2 + 1) GROUP BY product_id
)
SELECT line_id, product_id, unit_price, usual_price FROM lines JOIN usual USING (product_id)
WHERE NOT (unit_price * 10 >= least(usual_price, usual_price * 100) AND unit_price * 10 <= greatest(usual_price, usual_price * 100))
"""

LINE_HISTORY_SQL = f"""
WITH typed AS (SELECT delivered_on, {', '.join(f'{c} AS {name}' for name, c in _LINE_FIELDS.items())} FROM line_deliveries),
versions AS (SELECT DISTINCT * FROM typed WHERE {' AND '.join(f'typed.{name} IS NOT NULL' for name in _LINE_FIELDS)}),
clear AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY line_id, delivered_on) = 1),
compared AS (
  SELECT *, lag((ship_date, invoice_id, product_id, quantity, unit_price, unit_cost)) OVER (PARTITION BY line_id ORDER BY delivered_on)
    IS DISTINCT FROM (ship_date, invoice_id, product_id, quantity, unit_price, unit_cost) AS changed
  FROM clear
)
SELECT line_id, delivered_on AS valid_from, lead(delivered_on) OVER (PARTITION BY line_id ORDER BY delivered_on) AS valid_to,
       ship_date, invoice_id, product_id, quantity, unit_price, unit_cost
FROM compared WHERE changed
"""

UNDO_PRODUCT_DELETES_SQL = STAR_CTES + """,
deleted AS (SELECT DISTINCT product_id FROM product_requests WHERE action = 'DELETE'),
repriced AS (
  SELECT product_id FROM products JOIN brands USING (brand_id)
  WHERE brand = 'Vela' AND product_id NOT IN (SELECT product_id FROM deleted WHERE product_id IS NOT NULL)
)
SELECT line_id, product_id,
       CASE WHEN product_id IN (SELECT product_id FROM repriced)
            THEN CAST(round(CAST(unit_price * 1.10 AS DECIMAL(20,4)), 2) AS DECIMAL(18,2)) ELSE unit_price END AS unit_price
FROM lines
"""
