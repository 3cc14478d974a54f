"""Business reports over a published star.

Every function takes a :class:`~starmart.schema.Star` and returns a lazy
DataFrame.  Money is exact decimal arithmetic; ratios are rounded once from
the exact quotient (:func:`~starmart.functions.money.round_div`).  Windows
without a partition key only ever run over aggregated rows with one row per
seller, market or day, never over sale lines.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import currency_text, pct, round_div
from starmart.functions.tiers import INVOICE_SEGMENTS, NAME_SEGMENTS, tier
from starmart.operators.keys import number_rows, running_sum
from starmart.plans.measures import invoices_with_totals, money_sum, product_line_sums
from starmart.schema import SUM_MONEY, Star

# Labels of the daily trend: first day, profit up, profit down, unchanged.
TREND_LABELS = ("—", "Subió", "Bajó", "Se Mantuvo")
# Initials accepted by the supplier cost what-if.
SUPPLIER_INITIALS = ("V", "C", "Z", "N", "E")


def _month_range(year: int, first_month: int, last_month: int) -> tuple[_dt.date, _dt.date]:
    start = _dt.date(year, first_month, 1)
    end = _dt.date(year + 1, 1, 1) if last_month == 12 else _dt.date(year, last_month + 1, 1)
    return start, end


def _invoices_between(invoices: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    # A half-open range on the raw column reaches the Parquet scan as a pushed filter.
    return invoices.where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end)))


def monthly_profit(star: Star, year: int = 2016, months: tuple[int, int] = (1, 3)) -> DataFrame:
    """Revenue, cost and profit per month of ``year`` in the inclusive month range."""
    start, end = _month_range(year, *months)
    invoices = _invoices_between(star.invoices, start, end).select("invoice_id", "sale_date")
    joined = star.lines.join(invoices, "invoice_id")
    agg = joined.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
        money_sum(F.col("unit_cost") * F.col("quantity")).alias("cost"),
    )
    return agg.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "revenue",
        "cost",
        (F.col("revenue") - F.col("cost")).cast(SUM_MONEY).alias("profit"),
    ).orderBy("month")


def product_margin(star: Star) -> DataFrame:
    """Per sold product: mean price and cost per line, their difference and margin %."""
    sums = product_line_sums(star.lines)
    joined = sums.join(star.products.select("product_id", "product"), "product_id")
    diff = F.col("sum_price") - F.col("sum_cost")
    return joined.select(
        "product_id",
        "product",
        round_div("sum_price", "n_lines").alias("mean_price"),
        round_div("sum_cost", "n_lines").alias("mean_cost"),
        round_div(diff, "n_lines").alias("mean_difference"),
        pct(diff, "sum_price").alias("margin_pct"),
    ).orderBy(F.desc_nulls_last("margin_pct"), "product_id")


def brand_inventory(star: Star) -> DataFrame:
    """Per brand with sales: hub, total stock of all its products, mean line cost, stock value.

    Stock and line costs are aggregated separately and then joined, so a
    product's stock is never counted once per line.
    """
    stock = star.products.groupBy("brand_id").agg(F.sum("stock").cast("bigint").alias("total_stock"))
    per_product = product_line_sums(star.lines).select("product_id", "n_lines", "sum_cost")
    costs = (
        per_product.join(star.products.select("product_id", "brand_id"), "product_id")
        .groupBy("brand_id")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("sum_cost").alias("sum_cost"))
    )
    joined = costs.join(star.brands.select("brand_id", "brand", "hub"), "brand_id").join(stock, "brand_id", "left")
    return joined.select(
        "brand_id",
        "brand",
        "hub",
        "total_stock",
        round_div("sum_cost", "n_lines").alias("mean_cost"),
        round_div(F.col("sum_cost") * F.col("total_stock"), "n_lines").alias("inventory_value"),
    )


def brand_inventory_cost(star: Star) -> DataFrame:
    """Per brand with sales: total stock, mean line cost and stock valued at it, by value."""
    view = brand_inventory(star)
    return view.select("brand_id", "brand", "total_stock", "mean_cost", "inventory_value").orderBy(
        F.desc_nulls_last("inventory_value"), "brand_id"
    )


def brand_margin(star: Star) -> DataFrame:
    """Per brand: revenue, cost, profit and quantity-weighted margin %."""
    per_product = product_line_sums(star.lines).select("product_id", "revenue", "cost")
    per_brand = (
        per_product.join(star.products.where(F.col("brand_id").isNotNull()).select("product_id", "brand_id"), "product_id")
        .groupBy("brand_id")
        .agg(money_sum(F.col("revenue")).alias("revenue"), money_sum(F.col("cost")).alias("cost"))
    )
    joined = per_brand.join(star.brands.select("brand_id", "brand"), "brand_id")
    profit = (F.col("revenue") - F.col("cost")).cast(SUM_MONEY)
    return joined.select(
        "brand_id", "brand", "revenue", "cost", profit.alias("profit"), pct(profit, "revenue").alias("margin_pct")
    ).orderBy(F.desc_nulls_last("margin_pct"), "brand_id")


def market_sales(star: Star) -> DataFrame:
    """Per invoice market: invoices with lines, distinct customers, revenue, cost, profit."""
    inv = invoices_with_totals(star.lines, star.invoices)
    agg = inv.groupBy("market_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        money_sum(F.col("revenue")).alias("revenue"),
        money_sum(F.col("cost")).alias("cost"),
    )
    joined = agg.join(star.markets, "market_id")
    return joined.select(
        "market_id", "market", "invoices", "customers", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).cast(SUM_MONEY).alias("profit"),
    )


def market_comparison(star: Star) -> DataFrame:
    """Per invoice market: invoices, customers, profit and share of total profit."""
    view = market_sales(star)
    total = view.agg(F.sum("profit")).scalar()
    return view.select(
        "market_id", "market", "invoices", "customers", "profit", pct("profit", total).alias("profit_share_pct")
    ).orderBy(F.desc("profit"), "market_id")


def approx_market_customers(star: Star, relative_error: float = 0.01) -> DataFrame:
    """Per invoice market: an estimate of the distinct customers (HyperLogLog++)."""
    inv = invoices_with_totals(star.lines, star.invoices)
    agg = inv.groupBy("market_id").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("bigint").alias("customers")
    )
    return agg.join(star.markets, "market_id").select("market_id", "market", "customers")


def _seller_totals(star: Star) -> DataFrame:
    inv = invoices_with_totals(star.lines, star.invoices)
    return inv.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        money_sum(F.col("revenue")).alias("revenue"),
        money_sum(F.col("cost")).alias("cost"),
    )


def seller_performance(star: Star) -> DataFrame:
    """Per seller with invoices with lines: home market, invoices, mean ticket, revenue, profit."""
    sellers = star.sellers.join(
        star.markets.withColumnRenamed("market_id", "home_market_id"), "home_market_id"
    ).select("seller_id", "seller", "market")
    joined = _seller_totals(star).join(sellers, "seller_id")
    return joined.select(
        "seller_id", "seller", "market", "invoices",
        round_div("revenue", "invoices").alias("mean_ticket"),
        "revenue",
        (F.col("revenue") - F.col("cost")).cast(SUM_MONEY).alias("profit"),
    )


def seller_activity(star: Star, more_than: int = 50) -> DataFrame:
    """Sellers with more than ``more_than`` invoices, by profit."""
    view = seller_performance(star).where(F.col("invoices") > more_than)
    return view.select("seller_id", "seller", "market", "invoices", "mean_ticket", "profit").orderBy(
        F.desc("profit"), "seller_id"
    )


def customer_segments(star: Star, tiers=INVOICE_SEGMENTS) -> DataFrame:
    """Per customer with invoices: name, country, invoice count and segment."""
    counts = star.invoices.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("invoices"))
    joined = counts.join(star.customers, "customer_id")
    return joined.select("customer_id", "customer", "country", "invoices", tier("invoices", tiers).alias("segment"))


def customer_segment_counts(star: Star, tiers=INVOICE_SEGMENTS) -> DataFrame:
    """Customers per invoice-count segment, highest segment first."""
    view = customer_segments(star, tiers)
    counts = view.groupBy("segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    rank = None
    for i, (_, label) in enumerate(tiers):
        cond = F.col("segment") == F.lit(label)
        rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    return counts.orderBy(rank)


def daily_profit_trend(star: Star, year: int = 2016, month: int = 2, labels=TREND_LABELS) -> DataFrame:
    """Daily profit of a month with the previous selling day's profit, change and trend label."""
    start, end = _month_range(year, month, month)
    invoices = _invoices_between(star.invoices, start, end).select("invoice_id", "sale_date")
    joined = star.lines.join(invoices, "invoice_id")
    daily = joined.groupBy("sale_date").agg(
        money_sum((F.col("unit_price") - F.col("unit_cost")) * F.col("quantity")).alias("profit")
    )
    # At most 31 rows: one per selling day of the month.
    previous = F.lag("profit").over(Window.orderBy("sale_date"))
    with_prev = daily.withColumn("previous_profit", previous)
    first, up, down, same = labels
    trend = (
        F.when(F.col("previous_profit").isNull(), F.lit(first))
        .when(F.col("profit") > F.col("previous_profit"), F.lit(up))
        .when(F.col("profit") < F.col("previous_profit"), F.lit(down))
        .otherwise(F.lit(same))
    )
    return with_prev.select(
        "sale_date", "profit", "previous_profit",
        (F.col("profit") - F.col("previous_profit")).cast(SUM_MONEY).alias("change"),
        trend.alias("trend"),
    ).orderBy("sale_date")


def _seller_profit(star: Star) -> DataFrame:
    totals = _seller_totals(star)
    joined = totals.join(star.sellers.select("seller_id", "seller"), "seller_id")
    return joined.select("seller_id", "seller", (F.col("revenue") - F.col("cost")).cast(SUM_MONEY).alias("profit"))


def seller_pareto(star: Star) -> DataFrame:
    """Sellers ranked by profit with share and cumulative share of the total.

    The rank breaks ties by seller id.  The cumulative share sums the profit
    of every seller at or above this one, so tied sellers share one value: it
    is a running sum over the distinct profit values, joined back by value.
    Ranks and running sums use range-partitioned numbering, never a window
    over all sellers in one task.
    """
    per_seller = _seller_profit(star)
    total = per_seller.agg(F.sum("profit")).scalar()
    ranked = number_rows(per_seller, [F.desc("profit"), F.asc("seller_id")], "rank")
    levels = per_seller.groupBy("profit").agg(F.sum("profit").alias("level_profit"))
    running = running_sum(levels, [F.desc("profit")], "level_profit", "cumulative")
    joined = ranked.join(running.select("profit", "cumulative"), "profit")
    return joined.select(
        F.col("rank").cast("int").alias("rank"),
        "seller_id",
        "seller",
        "profit",
        pct("profit", total).alias("share_pct"),
        pct("cumulative", total).alias("cumulative_pct"),
    ).orderBy("rank")


def top_rows(df: DataFrame, measure: str, n: int, tie_key: str) -> DataFrame:
    """The ``n`` rows with the largest ``measure``, ties broken by ``tie_key``, ranked 1..n."""
    top = df.orderBy(F.desc(measure), F.asc(tie_key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(measure), F.asc(tie_key)))
    return top.withColumn("rank", rank.cast("int"))


def top_sellers(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` sellers of the performance view with the highest profit."""
    top = top_rows(seller_performance(star), "profit", n, "seller_id")
    return top.select("rank", "seller_id", "seller", "profit").orderBy("rank")


def market_performance(star: Star) -> DataFrame:
    """The market sales view with each market's most profitable seller (lowest id on ties)."""
    inv = invoices_with_totals(star.lines, star.invoices)
    pair = inv.groupBy("market_id", "seller_id").agg(money_sum(F.col("profit")).alias("seller_profit"))
    best = Window.partitionBy("market_id").orderBy(F.desc("seller_profit"), F.asc_nulls_last("seller_id"))
    top = pair.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    top = top.join(star.sellers.select("seller_id", "seller"), "seller_id", "left").select(
        "market_id",
        F.col("seller_id").alias("top_seller_id"),
        F.col("seller").alias("top_seller"),
        F.col("seller_profit").alias("top_seller_profit"),
    )
    return market_sales(star).join(top, "market_id", "left")


def product_profitability(star: Star) -> DataFrame:
    """Product margin view with brand name and stock, for products whose brand exists."""
    sums = product_line_sums(star.lines)
    products = star.products.join(star.brands.select("brand_id", "brand"), "brand_id")
    joined = sums.join(products, "product_id")
    diff = F.col("sum_price") - F.col("sum_cost")
    return joined.select(
        "product_id", "product", "brand", "stock",
        round_div("sum_price", "n_lines").alias("mean_price"),
        round_div("sum_cost", "n_lines").alias("mean_cost"),
        round_div(diff, "n_lines").alias("mean_difference"),
        pct(diff, "sum_price").alias("margin_pct"),
    )


def line_profit(star: Star) -> DataFrame:
    """Net profit of every sale line."""
    profit = ((F.col("unit_price") - F.col("unit_cost")) * F.col("quantity")).cast(SUM_MONEY)
    return star.lines.select("line_id", "product_id", profit.alias("profit"))


def seller_age(star: Star, as_of: _dt.date = _dt.date(2018, 1, 1)) -> DataFrame:
    """Completed years of age of every seller on ``as_of``."""
    day = F.lit(as_of)
    b = F.col("birth_date")
    before_birthday = (F.month(day) < F.month(b)) | ((F.month(day) == F.month(b)) & (F.dayofmonth(day) < F.dayofmonth(b)))
    age = F.year(day) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return star.sellers.select("seller_id", "seller", age.cast("int").alias("age"))


def brand_stock_status(star: Star, minimum: int = 50000, labels: tuple[str, str] = ("Suficiente", "Crítico")) -> DataFrame:
    """Every brand with its total stock (NULL as 0) and whether it reaches ``minimum``."""
    stock = star.products.groupBy("brand_id").agg(F.sum(F.coalesce("stock", F.lit(0))).alias("total_stock"))
    joined = star.brands.select("brand_id", "brand").join(stock, "brand_id", "left")
    total = F.coalesce("total_stock", F.lit(0)).cast("bigint")
    ok, critical = labels
    return joined.select(
        "brand_id", "brand", total.alias("total_stock"),
        F.when(total >= minimum, F.lit(ok)).otherwise(F.lit(critical)).alias("status"),
    )


def customer_mean_ticket(star: Star) -> DataFrame:
    """Every customer's revenue divided by its invoices with lines; NULL without lines."""
    inv = invoices_with_totals(star.lines, star.invoices)
    per_customer = inv.groupBy("customer_id").agg(
        money_sum(F.col("revenue")).alias("revenue"), F.count(F.lit(1)).alias("invoices")
    )
    joined = star.customers.select("customer_id", "customer").join(per_customer, "customer_id", "left")
    return joined.select("customer_id", "customer", round_div("revenue", "invoices").alias("mean_ticket"))


def _name_groups(star: Star) -> DataFrame:
    # Lines reduced to invoice totals first; a NULL invoice id forms its own group.
    totals = star.lines.groupBy("invoice_id").agg(money_sum(F.col("unit_price") * F.col("quantity")).alias("revenue"))
    # Then to one row per customer, so that a customer with very many invoices is no hot key of the next join.
    per_customer = totals.join(star.invoices.select("invoice_id", "customer_id"), "invoice_id", "left").groupBy("customer_id").agg(
        F.count("invoice_id").alias("invoices"), money_sum(F.col("revenue")).alias("revenue")
    )
    groups = per_customer.join(star.customers.select("customer_id", "customer"), "customer_id", "left").groupBy("customer").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    return groups.withColumn("segment", tier("invoices", NAME_SEGMENTS))


def segment_summary(star: Star, text: str = "stand") -> DataFrame:
    """Per name segment matching ``text``: customers, invoices and revenue as currency text."""
    groups = _name_groups(star).where(F.lower("segment").contains(text.lower()))
    agg = groups.groupBy("segment").agg(
        F.count("customer").cast("bigint").alias("customers"),
        F.sum("invoices").cast("bigint").alias("invoices"),
        money_sum(F.col("revenue")).alias("revenue"),
    )
    return agg.select("segment", "customers", "invoices", currency_text("revenue").alias("revenue"))


def segment_members(star: Star, text: str = "stand") -> DataFrame:
    """Customer names in the name segments matching ``text``."""
    groups = _name_groups(star).where(F.lower("segment").contains(text.lower()))
    return groups.select("customer", "segment")


def supplier_cost_increase(
    star: Star, rate: Decimal | str = Decimal("0.20"), initial: str = "V", allowed=SUPPLIER_INITIALS
) -> DataFrame:
    """Read-only what-if: mean line cost and that cost raised by ``rate``, per sold product of the brands starting with ``initial``."""
    if initial.upper() not in allowed:
        raise ValueError(f"initial {initial!r} is not one of {', '.join(allowed)}")
    rate = Decimal(str(rate))
    brands = star.brands.where(F.lower(F.substring("brand", 1, 1)) == initial.lower()).select("brand_id", "brand")
    products = star.products.join(brands, "brand_id").select("product_id", "brand")
    # Summed before the join: the lines of a best-selling product meet as one row per task.
    per_product = star.lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("unit_cost").alias("sum_cost"),
        F.sum(F.col("unit_cost") * F.lit(rate)).alias("sum_raise"),
    )
    current = round_div("sum_cost", "n")
    raise_ = round_div("sum_raise", "n")
    return per_product.join(products, "product_id").select(
        "product_id", "brand", current.alias("current_cost"), (current + raise_).cast(SUM_MONEY).alias("new_cost")
    )


def calendar_dimension(invoices: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale date, with month and day names.

    Only the two dates reach one task; the days are generated with
    ``sequence`` and ``explode``.
    """
    bounds = invoices.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(
        "date",
        F.month("date").cast("int").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.year("date").cast("int").alias("year"),
    )


def mean_stock(products: DataFrame) -> DataFrame:
    """Integer mean of the known stocks, truncated toward zero; NULL when none is known."""
    agg = products.agg(F.sum("stock").alias("s"), F.count("stock").alias("n"))
    return agg.select(F.when(F.col("n") > 0, F.call_function("div", F.col("s"), F.col("n"))).cast("int").alias("mean_stock"))


def products_above_mean_stock(products: DataFrame) -> DataFrame:
    """Products whose stock is at or above the integer mean stock."""
    mean = mean_stock(products).scalar()
    return products.where(F.col("stock") >= mean).select("product_id", "product", "stock")


# Shipping delay buckets: label and the inclusive range of days after the sale.
DELAY_BUCKETS = (("before_sale", None, -1), ("within_week", 0, 7), ("within_month", 8, 30), ("later", 31, None))


def shipping_delays(star: Star, buckets=DELAY_BUCKETS) -> DataFrame:
    """Per invoice market: sale lines by days between sale and shipment, and the mean delay.

    A data-quality view of the fulfilment side: lines shipped before their
    sale, within a week, within a month and later.  Lines are joined to the
    narrow (invoice, date, market) projection of invoices and aggregated per
    market with partial aggregation.
    """
    invoices = star.invoices.select("invoice_id", "sale_date", "market_id")
    days = F.datediff("ship_date", "sale_date")
    joined = star.lines.select("invoice_id", "ship_date").join(invoices, "invoice_id").withColumn("_days", days)
    counts = []
    for label, lo, hi in buckets:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_days") >= lo)
        if hi is not None:
            cond = cond & (F.col("_days") <= hi)
        counts.append(F.count_if(cond).cast("bigint").alias(label))
    agg = joined.groupBy("market_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        *counts,
        round_div(F.sum("_days"), F.count(F.lit(1))).alias("mean_days"),
    )
    return agg.join(star.markets, "market_id").select("market_id", "market", "lines", *[b[0] for b in buckets], "mean_days")
