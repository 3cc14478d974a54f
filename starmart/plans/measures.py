"""Shared building blocks of the sales reports.

Reports aggregate sale lines *before* joining them to invoices or products:
``lines`` is the largest table, and a map-side partial aggregate shrinks it to
one row per invoice (or product) before anything is shuffled.  Hot keys such
as the best-selling product collapse in that partial aggregate too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schema import SUM_MONEY


def money_sum(c: Column) -> Column:
    return F.sum(c).cast(SUM_MONEY)


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice with lines: revenue, cost and profit over its lines."""
    agg = lines.groupBy("invoice_id").agg(
        money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
        money_sum(F.col("unit_cost") * F.col("quantity")).alias("cost"),
    )
    return agg.withColumn("profit", (F.col("revenue") - F.col("cost")).cast(SUM_MONEY))


def product_line_sums(lines: DataFrame) -> DataFrame:
    """Per product with lines: line count, sums of unit price and unit cost, revenue and cost."""
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("unit_price").alias("sum_price"),
        F.sum("unit_cost").alias("sum_cost"),
        money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
        money_sum(F.col("unit_cost") * F.col("quantity")).alias("cost"),
    )


def invoices_with_totals(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices that have lines, with their totals."""
    return invoice_totals(lines).join(invoices, "invoice_id")
