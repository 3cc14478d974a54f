"""The nightly refresh: store the five views and the calendar as tables for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.sources.warehouse import Warehouse

REPORTING_TABLES = {
    "product_profitability": reports.product_profitability,
    "market_sales": reports.market_sales,
    "seller_performance": reports.seller_performance,
    "customer_segments": reports.customer_segments,
    "brand_inventory": reports.brand_inventory,
}


def refresh_reporting_tables(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write each view of the newest star, and the calendar, under ``folder``; returns row counts.

    Every table goes to its own new sub-folder, so SQL users reading the
    previous night's tables are never disturbed.
    """
    star = warehouse.star()
    spark = warehouse.spark
    outputs = {name: fn(star) for name, fn in REPORTING_TABLES.items()}
    outputs["calendar"] = reports.calendar_dimension(star.invoices)
    counts = []
    for name, df in outputs.items():
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
