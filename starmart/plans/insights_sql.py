"""Reference SQL (DuckDB dialect) of the planning reports, the reconciliation and the reports on faulty input."""

from __future__ import annotations

from starmart.plans.star_sql import STAR_CTES, _date, _dec, _int, sql_pct

CUSTOMER_RETENTION_SQL = STAR_CTES + f""",
firsts AS (SELECT customer_id, date_trunc('month', min(sale_date)) AS cohort FROM invoices GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS everyone FROM firsts GROUP BY cohort),
counts AS (
  SELECT cohort, date_diff('month', cohort, sale_date) AS months_since, count(DISTINCT customer_id) AS customers
  FROM invoices JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(cohort AS DATE) AS cohort, CAST(months_since AS INTEGER) AS months_since, customers,
       {sql_pct('customers', 'everyone', 0, 0)} AS retained_pct
FROM counts JOIN sizes USING (cohort)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAR_CTES + """,
baskets AS (SELECT DISTINCT invoice_id, product_id FROM lines),
single AS (SELECT product_id, CAST(count(*) AS DOUBLE) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS invoices
  FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, invoices,
       invoices * (SELECT CAST(count(DISTINCT invoice_id) AS DOUBLE) FROM lines) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""

STOCK_COVER_SQL = STAR_CTES + """,
sold AS (
  SELECT l.product_id, sum(l.quantity) AS units FROM lines l JOIN invoices i USING (invoice_id)
  WHERE i.sale_date > (SELECT max(sale_date) FROM invoices) - 90 GROUP BY 1
)
SELECT p.product_id, p.product, p.stock, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CAST(CASE WHEN s.units > 0 AND p.stock < 0 THEN 0 WHEN s.units > 0 THEN (p.stock::HUGEINT * 90) // s.units END AS BIGINT) AS days_left
FROM products p LEFT JOIN sold s USING (product_id)
"""

STORE_SALES_BY_DATE_SQL = STAR_CTES + """
SELECT l.line_id, l.invoice_id, i.sale_date, l.ship_date, i.seller_id, i.customer_id, i.market_id, l.product_id,
       p.brand_id, l.quantity, l.unit_price, l.unit_cost
FROM lines l LEFT JOIN invoices i USING (invoice_id) LEFT JOIN products p ON p.product_id = l.product_id
"""

APPEND_ROWS_SQL = STAR_CTES + """
SELECT product_id, product, brand_id, stock FROM products UNION ALL SELECT product_id, name, NULL, NULL FROM product_list
"""

RECONCILE_DOCUMENTS_SQL = STAR_CTES + """,
docs AS (SELECT DISTINCT invoice_id, issued_on, customer_id, items FROM sale_documents),
items AS (SELECT invoice_id, unnest(items) AS item FROM docs),
d AS (SELECT invoice_id, item.product_id AS product_id, sum(coalesce(item.quantity, 0)) AS units
      FROM items WHERE item.product_id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT invoice_id, product_id, sum(quantity) AS units FROM lines GROUP BY 1, 2)
SELECT invoice_id, product_id, CAST(d.units AS BIGINT) AS document_units, CAST(l.units AS BIGINT) AS line_units,
       CASE WHEN invoice_id NOT IN (SELECT invoice_id FROM docs) THEN 'no_document'
            WHEN invoice_id NOT IN (SELECT invoice_id FROM lines) THEN 'no_lines' ELSE 'differs' END AS finding
FROM d FULL JOIN l USING (invoice_id, product_id) WHERE d.units IS DISTINCT FROM l.units
"""

LOAD_CONFLICTS_SQL = STAR_CTES + """,
versions AS (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value FROM customers
  UNION ALL SELECT 'brands', brand FROM brands
  UNION ALL SELECT 'sellers', CAST(seller_id AS VARCHAR) FROM sellers
  UNION ALL SELECT 'invoices', CAST(invoice_id AS VARCHAR) FROM invoices
  UNION ALL SELECT 'lines', CAST(line_id AS VARCHAR) FROM lines
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR) FROM products
)
SELECT table_name, key_value, count(*) AS versions FROM versions GROUP BY 1, 2 HAVING count(*) > 1
"""

_LINE_FIELDS = {
    "line_id": _int("line_id"), "invoice_id": _int("invoice_id"), "ship_date": _date("ship_date"),
    "product_id": _int("product_id"), "quantity": _int("quantity", "INTEGER"),
    "unit_price": _dec("unit_price", 18, 2), "unit_cost": _dec("unit_cost", 18, 2),
}
REJECTED_SALES_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(_LINE_FIELDS)}, list_filter(
    [{', '.join(f"CASE WHEN ({c}) IS NULL THEN '{name}' END" for name, c in _LINE_FIELDS.items())}], lambda x: x IS NOT NULL
  ) AS problems FROM raw_sales
) WHERE len(problems) > 0
"""

# Lines as deliveries bring them, up to the first delivery that contradicts an earlier line.
DELIVERED_LINES_SQL = f"""
WITH typed AS (SELECT delivered_on, {', '.join(f'{c} AS {name}' for name, c in _LINE_FIELDS.items())} FROM line_deliveries),
versions AS (
  SELECT {', '.join(_LINE_FIELDS)}, min(delivered_on) AS first_delivered FROM typed
  WHERE {' AND '.join(f'typed.{name} IS NOT NULL' for name in _LINE_FIELDS)} GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY first_delivered) AS version FROM versions)
SELECT line_id, ship_date, invoice_id, product_id, quantity, unit_price, unit_cost, first_delivered FROM numbered
WHERE first_delivered < coalesce((SELECT min(first_delivered) FROM numbered WHERE version > 1), DATE '9999-12-31')
"""
