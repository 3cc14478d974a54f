"""SQL functions for analysts who query the star with ``spark.sql``.

They are SQL-bodied temporary functions, so Spark inlines them into the plan
like any built-in expression; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    # Integer sum of two inputs, NULL when either is NULL.
    "add_two_integers": "(a INT, b INT) RETURNS INT RETURN a + b",
    # Net profit of a sale line.
    "line_profit": "(unit_price DECIMAL(18,2), unit_cost DECIMAL(18,2), quantity INT) "
                   "RETURNS DECIMAL(38,2) RETURN CAST((unit_price - unit_cost) * quantity AS DECIMAL(38,2))",
    # Dollar text with comma thousands: $1,234.50 and -$3.00.
    "currency_text": "(x DECIMAL(38,2)) RETURNS STRING RETURN "
                     "CASE WHEN x < 0 THEN concat('-$', format_number(round(abs(x), 2), 2)) "
                     "ELSE concat('$', format_number(round(abs(x), 2), 2)) END",
    # Completed years of age on a date.
    "age_on": "(birth DATE, on_day DATE) RETURNS INT RETURN "
              "year(on_day) - year(birth) - CASE WHEN month(on_day) < month(birth) OR "
              "(month(on_day) = month(birth) AND day(on_day) < day(birth)) THEN 1 ELSE 0 END",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions in the session; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
