"""Reference SQL (DuckDB dialect) of the load steps, checks and stock metrics.

Each constant states what the job of the same name returns for the input
tables registered as views; the star tables come from ``STAR_CTES``.
"""

from __future__ import annotations

from starmart.plans.star_sql import CLEAN_SALES_SQL, STAR_CTES, TYPED_PRODUCTS_SQL

CLEAN_SALES_SQL_QUERY = CLEAN_SALES_SQL

LOAD_MARKETS_SQL = STAR_CTES + "SELECT * FROM markets"
LOAD_CUSTOMERS_SQL = STAR_CTES + "SELECT * FROM customers"
LOAD_BRANDS_SQL = STAR_CTES + "SELECT * FROM brands"
LOAD_PRODUCTS_SQL = STAR_CTES + "SELECT * FROM products"
LOAD_SELLERS_SQL = STAR_CTES + "SELECT * FROM sellers"
LOAD_INVOICES_SQL = STAR_CTES + "SELECT * FROM invoices"
LOAD_LINES_SQL = STAR_CTES + "SELECT * FROM lines"
CLUSTER_INVOICES_BY_DATE_SQL = LOAD_INVOICES_SQL

VALIDATE_STAR_SQL = STAR_CTES + """
SELECT 'line_without_invoice' AS rule, 50001 AS code,
       CAST(count(*) FILTER (WHERE l.invoice_id IS NULL OR l.invoice_id NOT IN (SELECT invoice_id FROM invoices)) AS BIGINT)
         AS violations FROM lines l
UNION ALL
SELECT 'line_without_product', 50002,
       count(*) FILTER (WHERE l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM products)) FROM lines l
UNION ALL
SELECT 'required_null', 50003,
       count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL OR unit_cost IS NULL) FROM lines
"""

DUPLICATE_PRODUCT_IDS_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS occurrences FROM ({TYPED_PRODUCTS_SQL})
GROUP BY product_id HAVING count(*) > 1
"""

ORPHAN_REQUESTS_SQL = f"""
SELECT r.request_id, r.action, r.product_id FROM product_requests r
WHERE r.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({TYPED_PRODUCTS_SQL}) p WHERE p.product_id = r.product_id)
"""

MEAN_STOCK_SQL = f"""
SELECT CAST(CASE WHEN count(stock) > 0 THEN sum(stock) // count(stock) END AS INTEGER) AS mean_stock
FROM ({TYPED_PRODUCTS_SQL})
"""

PRODUCTS_ABOVE_MEAN_STOCK_SQL = f"""
WITH p AS ({TYPED_PRODUCTS_SQL}),
m AS (SELECT CASE WHEN count(stock) > 0 THEN sum(stock) // count(stock) END AS mean_stock FROM p)
SELECT product_id, product, stock FROM p, m WHERE p.stock >= m.mean_stock
"""

ADJUST_STOCK_SQL = STAR_CTES + """,
sold AS (SELECT product_id, sum(quantity) AS q FROM product_requests WHERE action = 'SELL' AND quantity > 0 GROUP BY product_id)
SELECT p.product_id, CAST(p.stock - coalesce(s.q, 0) AS INTEGER) AS stock
FROM products p LEFT JOIN sold s ON s.product_id = p.product_id
"""

REPRICE_BRAND_SQL = STAR_CTES + """
SELECT l.line_id, l.product_id,
       CAST(CASE WHEN l.product_id IN (SELECT p.product_id FROM products p JOIN brands b ON b.brand_id = p.brand_id
                                       WHERE b.brand = 'Vela')
                 THEN round(l.unit_price * 1.10, 2) ELSE l.unit_price END AS DECIMAL(18,2)) AS unit_price
FROM lines l
"""
