"""Reference SQL (DuckDB dialect) of the order, inventory, territory and staff reports.

Each constant states what the function of the same name in
:mod:`starmart.plans.orders` or :mod:`starmart.plans.staff` returns with its
default parameters.
"""

from __future__ import annotations

from starmart.plans.star_sql import sql_currency, sql_pct, sql_round_div

DISTINCT_COLORS_SQL = """
SELECT min(color) AS color FROM product_list WHERE color IS NOT NULL GROUP BY lower(color)
"""

LOOKUP_ORDERS_BY_DATE_SQL = """
SELECT order_id, customer_id, total_due FROM order_headers WHERE order_date = DATE '2016-12-24'
"""

LOOKUP_PEOPLE_BY_NAME_SQL = """
SELECT person_id, first_name, last_name FROM people
WHERE lower(trim(first_name)) = 'ana' AND lower(trim(last_name)) = 'paz'
"""

ORDER_BASKETS_SQL = """
SELECT order_id, CAST(count(product_id) AS BIGINT) AS product_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * round(unit_price, 2)) AS DECIMAL(38,2)) AS amount
FROM order_details GROUP BY order_id
"""

LARGE_STOCK_ROWS_SQL = "SELECT product_id, location_id, quantity FROM inventory WHERE quantity > 1000"

PRODUCT_STOCK_TOTALS_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total FROM inventory GROUP BY product_id HAVING sum(quantity) > 1000
"""

NET_LINE_REVENUE_SQL = """
SELECT detail_id, product_id,
       CAST(round(CAST(quantity AS DECIMAL(38,0)) * (unit_price - unit_price * discount), 2) AS DECIMAL(38,2)) AS net
FROM order_details
"""

PRICE_POINT_SALES_SQL = f"""
SELECT product_id, unit_price, CAST(sum(line_total) AS DECIMAL(38,6)) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       {sql_round_div('sum(line_total)', 'sum(quantity)', 6, 0, 4)} AS average_price
FROM order_details GROUP BY product_id, unit_price
"""

BEST_PRICE_POINT_SQL = f"""
SELECT product_id, unit_price, CAST(sum(line_total) AS DECIMAL(38,6)) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       {sql_round_div('sum(line_total)', 'sum(quantity)', 6, 0, 4)} AS average_price
FROM order_details GROUP BY product_id, unit_price
ORDER BY sales DESC, product_id ASC NULLS LAST, unit_price ASC LIMIT 1
"""

ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(line_total) AS DECIMAL(38,6)) AS total, CAST(sum(quantity) AS BIGINT) AS units
FROM order_details GROUP BY order_id
"""

BUSY_TERRITORIES_SQL = """
SELECT territory_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_due) AS DECIMAL(38,2)) AS total_due
FROM order_headers GROUP BY territory_id HAVING count(*) >= 5000
"""

CUSTOMER_LOYALTY_TIERS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN count(*) >= 20 THEN 'Premium' WHEN count(*) >= 10 THEN 'Plata' ELSE 'Bronce' END AS tier
FROM order_headers GROUP BY customer_id
"""

CUSTOMER_ORDER_COUNTS_SQL = """
WITH ids AS (SELECT person_id AS customer_id FROM people UNION SELECT customer_id FROM order_headers),
cnt AS (SELECT customer_id, count(*) AS n FROM order_headers GROUP BY customer_id)
SELECT ids.customer_id,
       CASE WHEN p.person_id IS NULL THEN ' ' ELSE coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') END
         AS full_name,
       CAST(coalesce(cnt.n, 0) AS BIGINT) AS orders
FROM ids LEFT JOIN people p ON p.person_id = ids.customer_id LEFT JOIN cnt ON cnt.customer_id = ids.customer_id
"""

TERRITORY_ORDERS_SQL = """
SELECT o.territory_id, o.order_id, o.total_due FROM order_headers o
WHERE o.territory_id = (SELECT territory_id FROM territories WHERE name = 'Norte')
"""

SEGMENT_REVENUE_SQL = """
WITH per AS (SELECT customer_id, count(*) AS n, sum(total_due) AS due FROM order_headers GROUP BY customer_id)
SELECT CASE WHEN n >= 20 THEN 'Premium' WHEN n >= 5 THEN 'Standard' ELSE 'Nuevo' END AS segment,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(n) AS BIGINT) AS orders,
       CAST(sum(due) AS DECIMAL(38,2)) AS total_due
FROM per GROUP BY 1
"""

TERRITORY_REVENUE_SHARE_SQL = f"""
WITH per AS (SELECT territory_id, sum(total_due) AS due FROM order_headers GROUP BY territory_id)
SELECT territory_id, {sql_pct('due', '(SELECT sum(due) FROM per)')} AS share_pct FROM per
"""

TERRITORY_REVENUE_SQL = f"""
WITH t AS (
  SELECT CAST(sum(o.total_due) AS DECIMAL(18,2)) AS total FROM order_headers o
  WHERE o.territory_id IN (SELECT territory_id FROM territories WHERE contains(lower(name), 'or'))
)
SELECT total, {sql_currency('total')} AS total_text FROM t
"""

SELLER_ROSTER_SQL = """
WITH per AS (
  SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_due) AS DECIMAL(38,2)) AS total_due
  FROM order_headers
  WHERE seller_id IS NOT NULL
    AND territory_id IN (SELECT territory_id FROM territories WHERE contains(lower(country_code), 'ar'))
  GROUP BY seller_id
)
SELECT per.seller_id, e.birth_date, e.hire_date, per.orders, per.total_due
FROM per LEFT JOIN employees e ON e.employee_id = per.seller_id
"""

ADD_TWO_INTEGERS_SQL = """
SELECT product_id, location_id, CAST(bin + quantity AS INTEGER) AS total FROM inventory
"""

STAFF_INNER_JOIN_SQL = """
SELECT e.employee_id, e.name, e.job_title, d.name AS department
FROM employees e JOIN departments d ON d.department_id = e.department_id
"""

STAFF_LEFT_JOIN_SQL = """
SELECT e.employee_id, e.name, e.job_title, d.name AS department
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
"""

STAFF_RIGHT_JOIN_SQL = """
SELECT d.department_id, d.name AS department, e.employee_id, e.name
FROM employees e RIGHT JOIN departments d ON d.department_id = e.department_id
"""

STAFF_FULL_JOIN_SQL = """
SELECT e.employee_id, e.name, d.department_id, d.name AS department
FROM employees e FULL JOIN departments d ON d.department_id = e.department_id
"""

BIRTH_DATE_PARTS_SQL = """
SELECT employee_id, birth_date, CAST(month(birth_date) AS INTEGER) AS birth_month,
       CAST(year(birth_date) AS INTEGER) AS birth_year, monthname(birth_date) AS month_name,
       CAST(2018 - year(birth_date) AS INTEGER) AS year_difference
FROM employees
"""

HEADCOUNT_BY_TITLE_SQL = """
SELECT job_title, CAST(count(*) AS BIGINT) AS employees FROM employees GROUP BY job_title
"""

HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS employees FROM (
  SELECT CASE WHEN contains(lower(job_title), 'mark') THEN 'Marketing'
              WHEN contains(lower(job_title), 'eng') THEN 'Engineering'
              WHEN contains(lower(job_title), 'hum') THEN 'Human Resources' END AS department
  FROM employees
) WHERE department IS NOT NULL GROUP BY department
"""
