"""Declared schemas of the star tables and the ``Star`` bundle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
COORD = T.DecimalType(9, 5)
SUM_MONEY = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


MARKETS = _struct(("market_id", T.LongType(), False), ("market", T.StringType(), False))
CUSTOMERS = _struct(
    ("customer_id", T.LongType(), False),
    ("customer", T.StringType(), False),
    ("country", T.StringType(), True),
)
BRANDS = _struct(
    ("brand_id", T.LongType(), False),
    ("brand", T.StringType(), False),
    ("hub", T.StringType(), True),
    ("latitude", COORD, False),
    ("longitude", COORD, False),
)
PRODUCTS = _struct(
    ("product_id", T.LongType(), False),
    ("product", T.StringType(), True),
    ("brand_id", T.LongType(), True),
    ("stock", T.IntegerType(), True),
)
SELLERS = _struct(
    ("seller_id", T.LongType(), False),
    ("seller", T.StringType(), False),
    ("birth_date", T.DateType(), False),
    ("home_market_id", T.LongType(), True),
)
INVOICES = _struct(
    ("invoice_id", T.LongType(), False),
    ("sale_date", T.DateType(), False),
    ("seller_id", T.LongType(), True),
    ("customer_id", T.LongType(), True),
    ("market_id", T.LongType(), True),
)
LINES = _struct(
    ("line_id", T.LongType(), False),
    ("ship_date", T.DateType(), False),
    ("invoice_id", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("quantity", T.IntegerType(), False),
    ("unit_price", MONEY, False),
    ("unit_cost", MONEY, False),
)
# Sale lines of daily deliveries, each with the first delivery that held it.
DELIVERED_LINES = T.StructType([*LINES.fields, T.StructField("first_delivered", T.DateType(), False)])
AUDIT = _struct(
    ("audit_id", T.LongType(), False),
    ("logged_at", T.TimestampNTZType(), False),
    ("table_name", T.StringType(), False),
    ("operation", T.StringType(), False),
    ("product_id", T.LongType(), False),
    ("product", T.StringType(), True),
    ("brand_id", T.LongType(), True),
    ("stock", T.IntegerType(), True),
    ("actor", T.StringType(), False),
    ("status", T.StringType(), False),
    ("note", T.StringType(), True),
)
CALENDAR = _struct(
    ("date", T.DateType(), False),
    ("month", T.IntegerType(), False),
    ("month_name", T.StringType(), False),
    ("day_name", T.StringType(), False),
    ("year", T.IntegerType(), True),
)

DAILY_PROFIT = _struct(
    ("sale_date", T.DateType(), False),
    ("revenue", SUM_MONEY, True),
    ("cost", SUM_MONEY, True),
    ("profit", SUM_MONEY, True),
)
# Micro-batches that line streams have published, each with its stream and the segment of lines it wrote.
STREAM_EPOCHS = _struct(
    ("epoch", T.LongType(), False), ("stream", T.StringType(), False), ("segment", T.StringType(), False)
)
# Invoices known to the streaming daily profit; an invoice with two different headers stops it.
INVOICE_HEADERS = _struct(
    ("invoice_id", T.LongType(), False), ("sale_date", T.DateType(), False), ("seller_id", T.LongType(), False),
    ("customer_id", T.LongType(), False), ("market", T.StringType(), False),
)

# What happened to products after their sale lines were stored; lines are read with it.
PRODUCT_CHANGES = _struct(
    ("product_id", T.LongType(), False), ("version", T.LongType(), False), ("change", T.StringType(), False),
    ("factor", T.DecimalType(18, 6), True),
)

# The seven tables a load builds, in load order, with their primary keys.
STAR_TABLES: dict[str, tuple[T.StructType, str]] = {
    "markets": (MARKETS, "market_id"),
    "customers": (CUSTOMERS, "customer_id"),
    "brands": (BRANDS, "brand_id"),
    "products": (PRODUCTS, "product_id"),
    "sellers": (SELLERS, "seller_id"),
    "invoices": (INVOICES, "invoice_id"),
    "lines": (LINES, "line_id"),
}
ALL_TABLES: dict[str, tuple[T.StructType, str]] = {**STAR_TABLES, "audit": (AUDIT, "audit_id")}
# Every table a warehouse can hold: the star, the audit log and streaming state.
WAREHOUSE_TABLES: dict[str, tuple[T.StructType, str]] = {
    **ALL_TABLES,
    "daily_profit": (DAILY_PROFIT, "sale_date"),
    "invoice_headers": (INVOICE_HEADERS, "invoice_id"),
    "waiting_lines": (LINES, "line_id"),
    "stream_epochs": (STREAM_EPOCHS, "epoch"),
    "delivered_lines": (DELIVERED_LINES, "line_id"),
    "conflicting_lines": (DELIVERED_LINES, "line_id"),
    "product_changes": (PRODUCT_CHANGES, "product_id"),
}

# Declared text lengths, checked by the column-violation report.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "markets": {"market": 100},
    "customers": {"customer": 100, "country": 100},
    "brands": {"brand": 100, "hub": 100},
    "products": {"product": 200},
    "sellers": {"seller": 150},
    "audit": {"table_name": 50, "operation": 50, "product": 200, "actor": 100, "status": 50, "note": 4000},
}


class Star(NamedTuple):
    """The seven star tables and the audit log as DataFrames, and the warehouse version that they were read from, if any."""

    markets: DataFrame
    customers: DataFrame
    brands: DataFrame
    products: DataFrame
    sellers: DataFrame
    invoices: DataFrame
    lines: DataFrame
    audit: DataFrame
    version: int | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Star":
        return self._replace(**tables)

    def register_views(self, prefix: str = "") -> None:
        """Expose every table to SQL users as a temporary view."""
        for name in ALL_TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in its order."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
