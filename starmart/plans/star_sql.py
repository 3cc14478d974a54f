"""Reference SQL (DuckDB dialect) for the star load, stated independently of Spark.

The tests register the input tables as views under their own names and
compare these statements with the DataFrame jobs.  ``STAR_CTES`` builds the
loaded star from ``raw_sales`` and ``raw_products`` as plain CTEs.
"""

from __future__ import annotations


def sql_round_div(a: str, b: str, a_scale: int = 2, b_scale: int = 0, scale: int = 2) -> str:
    """SQL for ``a / b`` rounded half away from zero, computed on exact integers."""
    big_a = f"CAST(abs({a}) * {10**a_scale} AS HUGEINT)"
    big_b = f"CAST(abs({b}) * {10**b_scale} AS HUGEINT)"
    n = f"({big_a} * {10 ** (b_scale + scale)})"
    d = f"({big_b} * {10**a_scale})"
    q = f"((2 * {n} + {d}) // (2 * {d}))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN {b} <> 0 THEN CAST(CAST({signed} AS DOUBLE) / {10**scale} AS DECIMAL(38,{scale})) END)"


def sql_pct(a: str, b: str, a_scale: int = 2, b_scale: int = 2) -> str:
    """SQL for the percentage ``100 * a / b`` rounded once to 2 places."""
    return sql_round_div(f"(({a}) * 100)", b, a_scale, b_scale)


def sql_currency(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 0 THEN '-$' || format('{{:,.2f}}', round(abs({x}), 2)) "
        f"ELSE '$' || format('{{:,.2f}}', round(abs({x}), 2)) END)"
    )


def _int(c: str, t: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END"


def _dec(c: str, p: int, s: int) -> str:
    t = f"replace(trim({c}), ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END"


def _txt(c: str) -> str:
    return f"nullif(trim({c}), '')"


CLEAN_SALES_SQL = f"""
SELECT
  {_int('line_id')} AS line_id,
  {_int('invoice_id')} AS invoice_id,
  {_date('sale_date')} AS sale_date,
  {_date('ship_date')} AS ship_date,
  {_int('product_id')} AS product_id,
  {_txt('product')} AS product,
  {_txt('brand')} AS brand,
  {_txt('hub')} AS hub,
  {_dec('latitude', 9, 5)} AS latitude,
  {_dec('longitude', 9, 5)} AS longitude,
  {_int('seller_id')} AS seller_id,
  {_txt('seller_first_name')} || ' ' || {_txt('seller_last_name')} AS seller,
  {_date('birth_date')} AS birth_date,
  CASE WHEN lower(trim(market)) = 'brazil' THEN 'Brasil' ELSE {_txt('market')} END AS market,
  {_int('customer_id')} AS customer_id,
  {_txt('customer')} AS customer,
  {_txt('country')} AS country,
  {_int('quantity', 'INTEGER')} AS quantity,
  {_dec('unit_price', 18, 2)} AS unit_price,
  {_dec('unit_cost', 18, 2)} AS unit_cost
FROM raw_sales
WHERE {_txt('line_id')} IS NOT NULL
"""

TYPED_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT {_int('product_id')} AS product_id, {_txt('product')} AS product,
         {_int('brand_id')} AS brand_id, {_int('stock', 'INTEGER')} AS stock
  FROM raw_products
) WHERE product_id IS NOT NULL
"""

STAR_CTES = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
markets AS (
  SELECT CAST(row_number() OVER (ORDER BY market) AS BIGINT) AS market_id, market
  FROM (SELECT DISTINCT market FROM clean WHERE market IS NOT NULL)
),
customers AS (
  SELECT DISTINCT customer_id, customer, country FROM clean
  WHERE customer_id IS NOT NULL AND customer IS NOT NULL
),
brands AS (
  SELECT CAST(row_number() OVER (ORDER BY lower(brand), brand) AS BIGINT) AS brand_id, brand, hub, latitude, longitude
  FROM (SELECT DISTINCT brand, hub, latitude, longitude FROM clean
        WHERE brand IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
),
products AS ({TYPED_PRODUCTS_SQL}),
sellers AS (
  SELECT DISTINCT c.seller_id, c.seller, c.birth_date, m.market_id AS home_market_id
  FROM clean c JOIN markets m ON c.market = m.market
  WHERE c.seller_id IS NOT NULL AND c.seller IS NOT NULL AND c.birth_date IS NOT NULL
),
invoices AS (
  SELECT DISTINCT c.invoice_id, c.sale_date, c.seller_id, c.customer_id, m.market_id
  FROM clean c JOIN markets m ON c.market = m.market
  WHERE c.invoice_id IS NOT NULL AND c.sale_date IS NOT NULL AND c.seller_id IS NOT NULL AND c.customer_id IS NOT NULL
),
lines AS (
  SELECT DISTINCT line_id, ship_date, invoice_id, product_id, quantity, unit_price, unit_cost FROM clean
  WHERE line_id IS NOT NULL AND ship_date IS NOT NULL AND invoice_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
),
inv_totals AS (
  SELECT invoice_id, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(unit_cost * quantity) AS DECIMAL(38,2)) AS cost
  FROM lines GROUP BY invoice_id
),
inv_with_lines AS (
  SELECT i.*, t.revenue, t.cost, t.revenue - t.cost AS profit FROM invoices i JOIN inv_totals t USING (invoice_id)
)
"""
