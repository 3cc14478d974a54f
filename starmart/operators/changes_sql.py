"""Reference SQL (DuckDB dialect) of the batch changes over the loaded star.

The sequential sale rule is stated with a recursive CTE that walks each
product's requests in order, independently of the prefix-sum replay.
"""

from __future__ import annotations

from starmart.plans.star_sql import STAR_CTES

_AT = "TIMESTAMP '2018-01-01 00:00:00'"
_ACTOR = "'tienda\\admin'"
_NOTE = "'Eliminación bloqueada: el producto tiene ' || CAST(p.stock AS VARCHAR) || ' unidades en stock'"

_REPLAY = """,
sells AS (SELECT request_id, requested_at, product_id, quantity FROM {requests} WHERE action = 'SELL'),
ordered AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.product_id ORDER BY s.requested_at, s.request_id) AS k
  FROM sells s WHERE s.product_id IN (SELECT product_id FROM products)
),
walk AS (
  WITH RECURSIVE w AS (
    SELECT p.product_id, CAST(0 AS BIGINT) AS k, CAST(p.stock AS BIGINT) AS s,
           CAST(NULL AS BOOLEAN) AS ok, CAST(NULL AS BIGINT) AS request_id
    FROM products p WHERE p.product_id IN (SELECT product_id FROM ordered)
    UNION ALL
    SELECT w.product_id, o.k,
           CASE WHEN coalesce(o.quantity > 0, false) AND (w.s IS NULL OR w.s >= o.quantity)
                THEN w.s - o.quantity ELSE w.s END,
           coalesce(o.quantity > 0, false) AND (w.s IS NULL OR w.s >= o.quantity),
           o.request_id
    FROM w JOIN ordered o ON o.product_id = w.product_id AND o.k = w.k + 1
  )
  SELECT * FROM w WHERE request_id IS NOT NULL
)
SELECT s.request_id, s.product_id, coalesce(w.ok, false) AS accepted, CAST(w.s AS INTEGER) AS stock_after
FROM sells s LEFT JOIN walk w ON w.request_id = s.request_id
"""
REGISTER_SALES_SQL = STAR_CTES + _REPLAY.format(requests="product_requests")
REGISTER_CAMPAIGN_SALES_SQL = "WITH products AS (SELECT * FROM campaign_stock)" + _REPLAY.format(requests="campaign_requests")

_TARGETS = """
targets AS (
  SELECT DISTINCT product_id FROM product_requests
  WHERE action = 'DELETE' AND product_id IN (SELECT product_id FROM products)
)"""

DELETE_PRODUCTS_AUDITED_SQL = STAR_CTES + f""", {_TARGETS}
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS audit_id, {_AT} AS logged_at,
       'products' AS table_name, 'DELETE' AS operation, p.product_id, p.product, p.brand_id, p.stock,
       {_ACTOR} AS actor, 'Eliminado' AS status, CAST(NULL AS VARCHAR) AS note
FROM products p JOIN targets t USING (product_id)
"""

DELETE_PRODUCTS_GUARDED_SQL = STAR_CTES + f""", {_TARGETS},
flag AS (SELECT coalesce(bool_or(p.stock > 0), false) AS blocked FROM products p JOIN targets t USING (product_id))
SELECT CAST(row_number() OVER (ORDER BY p.product_id) AS BIGINT) AS audit_id, {_AT} AS logged_at,
       'products' AS table_name,
       CASE WHEN flag.blocked THEN 'DELETE - BLOQUEADO' ELSE 'DELETE' END AS operation,
       p.product_id, p.product, p.brand_id, p.stock, {_ACTOR} AS actor,
       CASE WHEN flag.blocked THEN 'Bloqueado' ELSE 'Eliminado' END AS status,
       CASE WHEN flag.blocked THEN {_NOTE} END AS note
FROM products p JOIN targets t USING (product_id), flag
WHERE NOT flag.blocked OR p.stock > 0
"""

RETIRE_PRODUCTS_SQL = STAR_CTES + """,
asked AS (SELECT DISTINCT product_id FROM product_requests WHERE action = 'RETIRE' AND product_id IS NOT NULL),
tagged AS (
  SELECT a.product_id, p.product_id IS NOT NULL AS known,
         a.product_id IN (SELECT product_id FROM lines WHERE product_id IS NOT NULL) AS sold, p.stock
  FROM asked a LEFT JOIN products p USING (product_id)
),
flag AS (SELECT coalesce(bool_or(stock > 0), false) AS blocked FROM tagged WHERE known AND NOT sold)
SELECT product_id,
       CASE WHEN NOT known THEN 'unknown' WHEN sold THEN 'has_sales'
            WHEN flag.blocked THEN 'blocked' ELSE 'deleted' END AS outcome
FROM tagged, flag
"""
