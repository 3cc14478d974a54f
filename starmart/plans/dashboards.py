"""Tables that feed dashboards: sales with all subtotals, invoice totals over stored months, unusual prices, line history."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.clean import complete_lines
from starmart.operators.load import LINE_FIELDS, broadcast_if_small
from starmart.plans.measures import money_sum
from starmart.schema import SUM_MONEY, Star


def invoice_sums(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Every invoice with the number, units, revenue and cost of its lines, 0 if it has none.

    Tables stored in equal buckets by invoice are joined without a shuffle.
    """
    sums = lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
        money_sum(F.col("unit_cost") * F.col("quantity")).alias("cost"),
    )
    header = ["invoice_id", "sale_date", "seller_id", "customer_id", "market_id"]
    joined = invoices.select(*header).join(sums, "invoice_id", "left")
    return joined.select(*header, *[F.coalesce(name, F.lit(0)).cast(sums.schema[name].dataType).alias(name) for name in sums.columns[1:]])


# Subsets of month, market and brand with the other columns; those after one another share an order of rows.
_SUBSETS = {
    (): ("month", "market_id", "brand_id"), ("month",): ("market_id", "brand_id"), ("month", "market_id"): ("brand_id",),
    ("market_id",): ("brand_id", "month"), ("market_id", "brand_id"): ("month",),
    ("brand_id",): ("month", "market_id"), ("brand_id", "month"): ("market_id",),
}


def sales_subtotals(star: Star) -> DataFrame:
    """Sales for each subset of month, market and brand, with distinct invoices and customers.

    Lines shrink to one row per invoice and brand, then to one per customer,
    month, market and brand.  An invoice has one month and market, so only its
    first brand counts it where brands are summed up.  In the same way each
    subset has one row of a customer that counts them in a group.  All values
    then add up, so the subsets are formed from one row per month, market and
    brand, however many customers there are.
    """
    brands = broadcast_if_small(star.products.select("product_id", "brand_id"))
    per_brand = star.lines.join(brands, "product_id", "left").groupBy("invoice_id", "brand_id").agg(
        F.sum("quantity").alias("units"),
        money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
        money_sum(F.col("unit_cost") * F.col("quantity")).alias("cost"),
    )
    first = F.row_number().over(Window.partitionBy("invoice_id").orderBy("brand_id")) == 1
    headers = star.invoices.select("invoice_id", F.trunc("sale_date", "month").alias("month"), "market_id", "customer_id")
    keys = ["month", "market_id", "brand_id"]
    per_customer = per_brand.withColumn("first", first.cast("int")).join(headers, "invoice_id").groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("with_brand"), F.sum("first").alias("once"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
    )
    counting = {subset: f"customers_{n}" for n, subset in enumerate(_SUBSETS)}
    for subset, name in counting.items():
        once = Window.partitionBy("customer_id", *subset).orderBy(*_SUBSETS[subset])
        counts = F.col("customer_id").isNotNull() & (F.row_number().over(once) == 1)
        per_customer = per_customer.withColumn(name, counts.cast("int"))
    every = F.col("customer_id").isNotNull().cast("int")
    sums = ["with_brand", "once", "units", "revenue", "cost", *counting.values()]
    groups = per_customer.groupBy(*keys).agg(F.sum(every).alias("customers"), *[F.sum(name).alias(name) for name in sums])
    customers = F.sum("customers")
    for subset, name in counting.items():
        grouped = [F.grouping(key) == int(key not in subset) for key in keys]
        customers = F.when(reduce(and_, grouped), F.sum(name)).otherwise(customers)
    flags = [(F.grouping(key) == 0).alias(name) for key, name in zip(keys, ("by_month", "by_market", "by_brand"))]
    invoices = F.when(F.grouping("brand_id") == 0, F.sum("with_brand")).otherwise(F.sum("once"))
    return groups.cube(*keys).agg(
        *flags,
        invoices.alias("invoices"),
        customers.alias("customers"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        (F.sum("revenue") - F.sum("cost")).cast(SUM_MONEY).alias("profit"),
    ).select("by_month", "by_market", "by_brand", *keys, "invoices", "customers", "units", "revenue", "profit")


def usual_prices(lines: DataFrame) -> DataFrame:
    """The exact median price of each product's lines, found from how often each price occurs."""
    counts = lines.where(F.col("product_id").isNotNull()).groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    by_price = Window.partitionBy("product_id").orderBy("unit_price")
    ranked = counts.withColumn("upto", F.sum("n").over(by_price)).withColumn("all", F.sum("n").over(Window.partitionBy("product_id")))
    # The middle places are (all + 1) / 2 rounded down and up; a price holds the places after upto - n up to upto.
    held = [F.when(F.col("upto") >= F.expr(middle), F.col("unit_price")) for middle in ("(all + 1) div 2", "all div 2 + 1")]
    middle = [F.min(price).cast("decimal(36,3)") for price in held]
    return ranked.groupBy("product_id").agg(((middle[0] + middle[1]) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(38,3)").alias("usual_price"))


def unusual_prices(star: Star) -> DataFrame:
    """Lines whose price lies outside a tenth to ten times the usual price of their product."""
    usual = broadcast_if_small(usual_prices(star.lines))
    tenfold, most = F.col("unit_price") * 10, F.col("usual_price") * 100
    outside = (tenfold < F.least("usual_price", most)) | (tenfold > F.greatest("usual_price", most))
    return star.lines.join(usual, "product_id").where(outside).select("line_id", "product_id", "unit_price", "usual_price")


def line_history(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The values of each delivered line with the days they held from and to, and the rows set aside.

    A delivery, all rows of one ``delivered_on``, replaces a line's values by
    those that it brings.  If it holds the line with different values, it
    leaves the line as it was, and those rows are the second result.
    """
    rows = complete_lines(deliveries, "delivered_on").distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy("line_id", "delivered_on"))
    counted = rows.withColumn("versions", versions)
    values = F.struct(*LINE_FIELDS[1:])
    in_order = Window.partitionBy("line_id").orderBy("delivered_on")
    changed = (
        counted.where("versions = 1").withColumn("before", F.lag(values).over(in_order))
        .where(~values.eqNullSafe(F.col("before")))
    )
    history = changed.select(
        "line_id", F.col("delivered_on").alias("valid_from"), F.lead("delivered_on").over(in_order).alias("valid_to"), *LINE_FIELDS[1:]
    )
    return history, counted.where("versions > 1").drop("versions")
