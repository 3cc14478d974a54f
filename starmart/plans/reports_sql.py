"""Reference SQL (DuckDB dialect) of the star reports, views and metrics.

Each constant states what the report of the same name in
:mod:`starmart.plans.reports` returns, over the star built by ``STAR_CTES``
with the default parameters.
"""

from __future__ import annotations

from starmart.plans.star_sql import STAR_CTES, sql_currency, sql_pct, sql_round_div

LOAD_SUMMARY_SQL = STAR_CTES + """
SELECT 'markets' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM markets
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'brands', count(*) FROM brands
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'lines', count(*) FROM lines
"""

MONTHLY_PROFIT_SQL = STAR_CTES + """
SELECT CAST(year(i.sale_date) AS INTEGER) AS year, CAST(month(i.sale_date) AS INTEGER) AS month,
       monthname(min(i.sale_date)) AS month_name,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(l.unit_cost * l.quantity) AS DECIMAL(38,2)) AS cost,
       CAST(sum(l.unit_price * l.quantity) - sum(l.unit_cost * l.quantity) AS DECIMAL(38,2)) AS profit
FROM lines l JOIN invoices i ON l.invoice_id = i.invoice_id
WHERE year(i.sale_date) = 2016 AND month(i.sale_date) BETWEEN 1 AND 3
GROUP BY 1, 2
ORDER BY 2
"""

_PER_PRODUCT = """
per_product AS (
  SELECT product_id, count(*) AS n, sum(unit_price) AS sp, sum(unit_cost) AS sc FROM lines GROUP BY product_id
)"""

PRODUCT_MARGIN_SQL = STAR_CTES + f""", {_PER_PRODUCT}
SELECT p.product_id, p.product,
  {sql_round_div('x.sp', 'x.n')} AS mean_price,
  {sql_round_div('x.sc', 'x.n')} AS mean_cost,
  {sql_round_div('(x.sp - x.sc)', 'x.n')} AS mean_difference,
  {sql_pct('(x.sp - x.sc)', 'x.sp')} AS margin_pct
FROM per_product x JOIN products p ON p.product_id = x.product_id
"""

PRODUCT_PROFITABILITY_SQL = STAR_CTES + f""", {_PER_PRODUCT}
SELECT p.product_id, p.product, b.brand, p.stock,
  {sql_round_div('x.sp', 'x.n')} AS mean_price,
  {sql_round_div('x.sc', 'x.n')} AS mean_cost,
  {sql_round_div('(x.sp - x.sc)', 'x.n')} AS mean_difference,
  {sql_pct('(x.sp - x.sc)', 'x.sp')} AS margin_pct
FROM per_product x JOIN products p ON p.product_id = x.product_id JOIN brands b ON b.brand_id = p.brand_id
"""

_BRAND_INVENTORY = """
brand_stock AS (SELECT brand_id, CAST(sum(stock) AS BIGINT) AS total_stock FROM products GROUP BY brand_id),
brand_cost AS (
  SELECT p.brand_id, count(*) AS n, sum(l.unit_cost) AS sc FROM lines l JOIN products p ON p.product_id = l.product_id
  GROUP BY p.brand_id
)"""

BRAND_INVENTORY_SQL = STAR_CTES + f""", {_BRAND_INVENTORY}
SELECT b.brand_id, b.brand, b.hub, s.total_stock,
  {sql_round_div('c.sc', 'c.n')} AS mean_cost,
  {sql_round_div('(c.sc * s.total_stock)', 'c.n')} AS inventory_value
FROM brand_cost c JOIN brands b ON b.brand_id = c.brand_id LEFT JOIN brand_stock s ON s.brand_id = c.brand_id
"""

BRAND_INVENTORY_COST_SQL = STAR_CTES + f""", {_BRAND_INVENTORY}
SELECT b.brand_id, b.brand, s.total_stock,
  {sql_round_div('c.sc', 'c.n')} AS mean_cost,
  {sql_round_div('(c.sc * s.total_stock)', 'c.n')} AS inventory_value
FROM brand_cost c JOIN brands b ON b.brand_id = c.brand_id LEFT JOIN brand_stock s ON s.brand_id = c.brand_id
"""

BRAND_MARGIN_SQL = STAR_CTES + f""",
per_brand AS (
  SELECT p.brand_id, CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(l.unit_cost * l.quantity) AS DECIMAL(38,2)) AS cost
  FROM lines l JOIN products p ON p.product_id = l.product_id GROUP BY p.brand_id
)
SELECT b.brand_id, b.brand, x.revenue, x.cost, CAST(x.revenue - x.cost AS DECIMAL(38,2)) AS profit,
  {sql_pct('(x.revenue - x.cost)', 'x.revenue')} AS margin_pct
FROM per_brand x JOIN brands b ON b.brand_id = x.brand_id
"""

_MARKET_SALES = """
ms AS (
  SELECT m.market_id, m.market, CAST(count(*) AS BIGINT) AS invoices,
         CAST(count(DISTINCT i.customer_id) AS BIGINT) AS customers,
         CAST(sum(i.revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(i.cost) AS DECIMAL(38,2)) AS cost,
         CAST(sum(i.revenue) - sum(i.cost) AS DECIMAL(38,2)) AS profit
  FROM inv_with_lines i JOIN markets m ON m.market_id = i.market_id
  GROUP BY m.market_id, m.market
)"""

MARKET_SALES_SQL = STAR_CTES + f", {_MARKET_SALES} SELECT * FROM ms"

MARKET_COMPARISON_SQL = STAR_CTES + f""", {_MARKET_SALES}
SELECT market_id, market, invoices, customers, profit,
  {sql_pct('profit', '(SELECT sum(profit) FROM ms)')} AS profit_share_pct
FROM ms
"""

MARKET_PERFORMANCE_SQL = STAR_CTES + f""", {_MARKET_SALES},
pair AS (
  SELECT market_id, seller_id, CAST(sum(profit) AS DECIMAL(38,2)) AS p FROM inv_with_lines GROUP BY market_id, seller_id
),
best AS (
  SELECT market_id, seller_id, p,
         row_number() OVER (PARTITION BY market_id ORDER BY p DESC, seller_id ASC NULLS LAST) AS r
  FROM pair
)
SELECT ms.*, b.seller_id AS top_seller_id, s.seller AS top_seller, b.p AS top_seller_profit
FROM ms LEFT JOIN best b ON b.market_id = ms.market_id AND b.r = 1
LEFT JOIN sellers s ON s.seller_id = b.seller_id
"""

_SELLER_PERF = f"""
sp AS (
  SELECT s.seller_id, s.seller, m.market, CAST(count(*) AS BIGINT) AS invoices,
         {sql_round_div('sum(i.revenue)', 'count(*)')} AS mean_ticket,
         CAST(sum(i.revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(i.revenue) - sum(i.cost) AS DECIMAL(38,2)) AS profit
  FROM inv_with_lines i JOIN sellers s ON s.seller_id = i.seller_id JOIN markets m ON m.market_id = s.home_market_id
  GROUP BY s.seller_id, s.seller, m.market
)"""

SELLER_PERFORMANCE_SQL = STAR_CTES + f", {_SELLER_PERF} SELECT * FROM sp"

SELLER_ACTIVITY_SQL = STAR_CTES + f""", {_SELLER_PERF}
SELECT seller_id, seller, market, invoices, mean_ticket, profit FROM sp WHERE invoices > 50
"""

TOP_SELLERS_SQL = STAR_CTES + f""", {_SELLER_PERF}
SELECT CAST(row_number() OVER (ORDER BY profit DESC, seller_id) AS INTEGER) AS rank, seller_id, seller, profit
FROM sp ORDER BY profit DESC, seller_id LIMIT 5
"""

_CUSTOMER_SEGMENTS = """
cs AS (
  SELECT c.customer_id, c.customer, c.country, CAST(count(*) AS BIGINT) AS invoices,
         CASE WHEN count(*) >= 20 THEN 'PREMIUM' WHEN count(*) >= 5 THEN 'STANDARD' ELSE 'Nuevos' END AS segment
  FROM invoices i JOIN customers c ON c.customer_id = i.customer_id
  GROUP BY c.customer_id, c.customer, c.country
)"""

CUSTOMER_SEGMENTS_SQL = STAR_CTES + f", {_CUSTOMER_SEGMENTS} SELECT * FROM cs"

CUSTOMER_SEGMENT_COUNTS_SQL = STAR_CTES + f""", {_CUSTOMER_SEGMENTS}
SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM cs GROUP BY segment
"""

DAILY_PROFIT_TREND_SQL = STAR_CTES + """,
daily AS (
  SELECT i.sale_date, CAST(sum((l.unit_price - l.unit_cost) * l.quantity) AS DECIMAL(38,2)) AS profit
  FROM lines l JOIN invoices i ON i.invoice_id = l.invoice_id
  WHERE year(i.sale_date) = 2016 AND month(i.sale_date) = 2
  GROUP BY i.sale_date
),
prev AS (SELECT sale_date, profit, lag(profit) OVER (ORDER BY sale_date) AS previous_profit FROM daily)
SELECT sale_date, profit, previous_profit, CAST(profit - previous_profit AS DECIMAL(38,2)) AS change,
  CASE WHEN previous_profit IS NULL THEN '—' WHEN profit > previous_profit THEN 'Subió'
       WHEN profit < previous_profit THEN 'Bajó' ELSE 'Se Mantuvo' END AS trend
FROM prev
"""

SELLER_PARETO_SQL = STAR_CTES + f""",
ps AS (
  SELECT s.seller_id, s.seller, CAST(sum(i.profit) AS DECIMAL(38,2)) AS profit
  FROM inv_with_lines i JOIN sellers s ON s.seller_id = i.seller_id GROUP BY s.seller_id, s.seller
),
tot AS (SELECT sum(profit) AS t FROM ps),
cum AS (
  SELECT a.seller_id, sum(b.profit) AS c FROM ps a JOIN ps b ON b.profit >= a.profit GROUP BY a.seller_id
)
SELECT CAST(row_number() OVER (ORDER BY ps.profit DESC, ps.seller_id) AS INTEGER) AS rank,
  ps.seller_id, ps.seller, ps.profit,
  {sql_pct('ps.profit', 'tot.t')} AS share_pct,
  {sql_pct('cum.c', 'tot.t')} AS cumulative_pct
FROM ps JOIN cum ON cum.seller_id = ps.seller_id, tot
"""

LINE_PROFIT_SQL = STAR_CTES + """
SELECT line_id, product_id, CAST((unit_price - unit_cost) * quantity AS DECIMAL(38,2)) AS profit FROM lines
"""

SELLER_AGE_SQL = STAR_CTES + """
SELECT seller_id, seller, CAST(date_diff('year', birth_date, DATE '2018-01-01')
  - CASE WHEN (month(DATE '2018-01-01'), day(DATE '2018-01-01')) < (month(birth_date), day(birth_date))
         THEN 1 ELSE 0 END AS INTEGER) AS age
FROM sellers
"""

BRAND_STOCK_STATUS_SQL = STAR_CTES + """
SELECT b.brand_id, b.brand, CAST(coalesce(sum(coalesce(p.stock, 0)), 0) AS BIGINT) AS total_stock,
  CASE WHEN coalesce(sum(coalesce(p.stock, 0)), 0) >= 50000 THEN 'Suficiente' ELSE 'Crítico' END AS status
FROM brands b LEFT JOIN products p ON p.brand_id = b.brand_id
GROUP BY b.brand_id, b.brand
"""

CUSTOMER_MEAN_TICKET_SQL = STAR_CTES + f""",
pc AS (SELECT customer_id, sum(revenue) AS r, count(*) AS n FROM inv_with_lines GROUP BY customer_id)
SELECT c.customer_id, c.customer, {sql_round_div('pc.r', 'pc.n')} AS mean_ticket
FROM customers c LEFT JOIN pc ON pc.customer_id = c.customer_id
"""

_NAME_GROUPS = """
ng AS (
  SELECT c.customer, CAST(count(DISTINCT l.invoice_id) AS BIGINT) AS invoices,
         CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
  FROM lines l LEFT JOIN invoices i ON i.invoice_id = l.invoice_id LEFT JOIN customers c ON c.customer_id = i.customer_id
  GROUP BY c.customer
),
seg AS (SELECT *, CASE WHEN invoices >= 20 THEN 'Premium' ELSE 'Standard' END AS segment FROM ng)"""

SEGMENT_SUMMARY_SQL = STAR_CTES + f""", {_NAME_GROUPS}
SELECT segment, CAST(count(customer) AS BIGINT) AS customers, CAST(sum(invoices) AS BIGINT) AS invoices,
  {sql_currency('CAST(sum(revenue) AS DECIMAL(38,2))')} AS revenue
FROM seg WHERE contains(lower(segment), 'stand') GROUP BY segment
"""

SEGMENT_MEMBERS_SQL = STAR_CTES + f""", {_NAME_GROUPS}
SELECT customer, segment FROM seg WHERE contains(lower(segment), 'stand')
"""

SUPPLIER_COST_INCREASE_SQL = STAR_CTES + f""",
pp AS (
  SELECT l.product_id, b.brand, count(*) AS n, sum(l.unit_cost) AS sc, sum(l.unit_cost * 0.20) AS sr
  FROM lines l JOIN products p ON p.product_id = l.product_id JOIN brands b ON b.brand_id = p.brand_id
  WHERE lower(left(b.brand, 1)) = 'v'
  GROUP BY l.product_id, b.brand
)
SELECT product_id, brand, {sql_round_div('sc', 'n')} AS current_cost,
  CAST({sql_round_div('sc', 'n')} + {sql_round_div('sr', 'n', 4)} AS DECIMAL(38,2)) AS new_cost
FROM pp
"""

CALENDAR_DIMENSION_SQL = STAR_CTES + """
SELECT CAST(d AS DATE) AS date, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       dayname(d) AS day_name, CAST(year(d) AS INTEGER) AS year
FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS d FROM invoices)
"""
