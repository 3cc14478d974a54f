"""Reports for planning: customer retention, market baskets, stock cover and a forecast of invoices.

Like the other reports they take a :class:`~starmart.schema.Star` and return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import pct
from starmart.schema import Star
from starmart.sources.warehouse import workspace


def customer_retention(star: Star) -> DataFrame:
    """How many customers of each month of first purchase buy again in each later month.

    Invoices shrink to one row per customer and month before anything else,
    so a customer with very many invoices weighs no more than others.
    """
    known = star.invoices.where(F.col("customer_id").isNotNull())
    active = known.select("customer_id", F.trunc("sale_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.months_between("month", "cohort")).cast("int")
    counts = active.withColumn("cohort", first).groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", "customers", pct("customers", everyone).alias("retained_pct"))


def products_bought_together(star: Star) -> DataFrame:
    """Invoices that hold both products of each pair, and how much more often than by chance.

    Pairs are formed within an invoice only, whose products are few however
    popular one of them is.  The numbers of invoices per product go to all tasks
    while they are few enough, so the pairs of a popular product don't meet in one.
    """
    from starmart.operators.load import broadcast_if_small

    workspace(star.lines.sparkSession)
    baskets = star.lines.where(F.col("product_id").isNotNull()).select("invoice_id", "product_id").distinct()
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "invoice_id").where("product_a < product_b")
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint()
    a = broadcast_if_small(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("_a")))
    b = broadcast_if_small(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("_b")))
    every = star.lines.agg(F.count_distinct("invoice_id").cast("double")).scalar()
    lift = F.col("invoices") * every / (F.col("_a") * F.col("_b"))
    return counts.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "invoices", lift.alias("lift"))


def stock_cover(star: Star, days: int = 90) -> DataFrame:
    """Whole days that each product's stock lasts at the rate of sale of the latest ``days`` days."""
    latest = star.invoices.agg(F.max("sale_date")).scalar()
    recent = star.invoices.where(F.col("sale_date") > F.date_sub(latest, days)).select("invoice_id")
    sold = star.lines.join(recent, "invoice_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    stock = F.greatest(F.col("stock"), F.when(F.col("stock").isNotNull(), F.lit(0))).cast("bigint")
    left = F.when(F.col("units_sold") > 0, F.call_function("div", stock * F.lit(days), F.col("units_sold")))
    joined = star.products.join(sold, "product_id", "left").withColumn("units_sold", units)
    return joined.select("product_id", "product", "stock", "units_sold", left.alias("days_left"))


def wide_sales(star: Star) -> DataFrame:
    """Every sale line with the keys of its invoice and of its product's brand."""
    from starmart.operators.load import broadcast_if_small

    brands = broadcast_if_small(star.products.select("product_id", "brand_id"))
    return star.lines.join(star.invoices, "invoice_id", "left").join(brands, "product_id", "left").select(
        "line_id", "invoice_id", "sale_date", "ship_date", "seller_id", "customer_id", "market_id",
        "product_id", "brand_id", "quantity", "unit_price", "unit_cost",
    )


_YEAR = 364  # whole weeks, so that weekdays fall on weekdays


def forecast_daily_invoices(star: Star, horizon: int = 28) -> DataFrame:
    """Invoices per market on each of the latest ``horizon`` days, and their forecast from the days before.

    The forecast is the number of all invoices per day in the same week a
    year ago, scaled by the growth since, by the weekday and by the market's
    share in the past year.  Without a year of history the mean of the latest
    four weeks stands in for the week a year ago.
    """
    daily = star.invoices.where(F.col("market_id").isNotNull()).groupBy("market_id", "sale_date").agg(F.count(F.lit(1)).alias("invoices"))
    latest = star.invoices.agg(F.max("sale_date")).first()[0] or _dt.date(1970, 1, 1)
    start = latest - _dt.timedelta(days=horizon - 1)
    earlier = daily.where(F.col("sale_date") < F.lit(start))

    def total(first: int, last: int):
        """Invoices from ``first`` to ``last`` days before the forecast starts."""
        within = F.col("sale_date").between(F.lit(start - _dt.timedelta(first)), F.lit(start - _dt.timedelta(last)))
        return F.coalesce(F.sum(F.when(within, F.col("invoices"))), F.lit(0))

    year, quarter, same_quarter, month = earlier.agg(
        total(_YEAR, 1), total(84, 1), total(_YEAR + 84, _YEAR + 1), total(28, 1)
    ).first()
    growth = quarter / same_quarter if same_quarter else 1.0

    shares = earlier.groupBy("market_id").agg((total(_YEAR, 1) / F.lit(max(year, 1))).alias("share"))
    weekday = F.dayofweek("sale_date").alias("weekday")
    weekdays = earlier.groupBy(weekday).agg((total(_YEAR, 1) * F.lit(7 / max(year, 1))).alias("weight"))
    day = F.explode(F.sequence(F.lit(start), F.lit(latest))).alias("sale_date")
    # Each day takes part in the weeks around the seven days that lie a year after it.
    shifted = earlier.select(F.explode(F.sequence(F.date_add("sale_date", _YEAR - 3), F.date_add("sale_date", _YEAR + 3))).alias("sale_date"), "invoices")
    season = shifted.groupBy("sale_date").agg((F.sum("invoices") / 7 * F.lit(growth)).alias("level"))
    level = F.coalesce("level", F.lit(month / 28))
    forecast = F.col("share") * level * F.coalesce("weight", F.lit(0.0))
    return (
        shares.select("market_id", "share", day).withColumn("weekday", F.dayofweek("sale_date"))
        .join(weekdays, "weekday", "left").join(season, "sale_date", "left").join(daily, ["market_id", "sale_date"], "left")
        .select("market_id", "sale_date", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"), forecast.alias("forecast"))
    )
