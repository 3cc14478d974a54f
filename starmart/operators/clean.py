"""Typing and cleaning of the staged text rows.

Both functions are single narrow projections: no shuffle, and Catalyst prunes
the raw columns a downstream step does not use, so each dimension of the load
reads only the fields it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import clean_date, clean_decimal, clean_integer, clean_text

# Market spellings folded into one name, compared trimmed and lower-cased.
MARKET_ALIASES = {"brazil": "Brasil"}


def normalize_values(c, aliases: dict[str, str]):
    """Trimmed text with each alias (matched ignoring case) replaced."""
    text = clean_text(c)
    expr = None
    for alias, value in aliases.items():
        cond = F.lower(text) == F.lit(alias)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return text if expr is None else expr.otherwise(text)


def _line_fields() -> dict[str, Column]:
    """The typed fields of a sale line; a row lacking any of them gives no line."""
    return {
        "line_id": clean_integer("line_id"),
        "invoice_id": clean_integer("invoice_id"),
        "ship_date": clean_date("ship_date"),
        "product_id": clean_integer("product_id"),
        "quantity": clean_integer("quantity", "int"),
        "unit_price": clean_decimal("unit_price", 18, 2),
        "unit_cost": clean_decimal("unit_cost", 18, 2),
    }


def clean_sales(raw: DataFrame) -> DataFrame:
    """Type the 21 text fields of the sales export into 20 columns.

    Rows whose line id is blank are dropped; a non-numeric line id survives
    as NULL and still feeds the dimensions.  The seller's name is first name,
    one space and last name, NULL when either is missing.
    """
    first, last = clean_text("seller_first_name"), clean_text("seller_last_name")
    line = _line_fields()
    return raw.where(clean_text("line_id").isNotNull()).select(
        line["line_id"].alias("line_id"),
        line["invoice_id"].alias("invoice_id"),
        clean_date("sale_date").alias("sale_date"),
        line["ship_date"].alias("ship_date"),
        line["product_id"].alias("product_id"),
        clean_text("product").alias("product"),
        clean_text("brand").alias("brand"),
        clean_text("hub").alias("hub"),
        clean_decimal("latitude", 9, 5).alias("latitude"),
        clean_decimal("longitude", 9, 5).alias("longitude"),
        clean_integer("seller_id").alias("seller_id"),
        F.concat(first, F.lit(" "), last).alias("seller"),
        clean_date("birth_date").alias("birth_date"),
        normalize_values("market", MARKET_ALIASES).alias("market"),
        clean_integer("customer_id").alias("customer_id"),
        clean_text("customer").alias("customer"),
        clean_text("country").alias("country"),
        line["quantity"].alias("quantity"),
        line["unit_price"].alias("unit_price"),
        line["unit_cost"].alias("unit_cost"),
    )


def complete_lines(raw: DataFrame, *others: str) -> DataFrame:
    """The typed line fields of the rows that have all of them, after the columns ``others``."""
    fields = _line_fields()
    return raw.select(*others, *[c.alias(name) for name, c in fields.items()]).dropna(subset=list(fields))


def rejected_sales_rows(raw: DataFrame) -> DataFrame:
    """The sales rows that give no sale line, as received, with the fields at fault in ``problems``.

    A field is at fault if it is missing or unreadable.  Repeated rows stay repeated.
    """
    at_fault = F.array_compact(F.array(*[F.when(value.isNull(), name) for name, value in _line_fields().items()]))
    return raw.withColumn("problems", at_fault).where(F.size("problems") > 0)


def type_products(raw: DataFrame) -> DataFrame:
    """Type the product file; rows without an integer product id are junk and dropped."""
    typed = raw.select(
        clean_integer("product_id").alias("product_id"),
        clean_text("product").alias("product"),
        clean_integer("brand_id").alias("brand_id"),
        clean_integer("stock", "int").alias("stock"),
    )
    return typed.where(F.col("product_id").isNotNull())
