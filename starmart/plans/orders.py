"""Order, inventory and territory reports of the training exercises.

Inputs are the order headers and details, the product list, inventory,
people and territories tables.  Every report aggregates with map-side
partial aggregation before any join, so hot keys (the walk-in customer,
the busiest territory, the best-selling product) never reach one task as raw
rows.  Territories are a small fixed table; joins to it are broadcast after
counting its rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import currency_text, pct, round_div
from starmart.functions.tiers import LOYALTY_TIERS, ORDER_SEGMENTS, tier
from starmart.operators.load import broadcast_if_small
from starmart.schema import SUM_MONEY


def distinct_colors(product_list: DataFrame) -> DataFrame:
    """Distinct non-NULL colours, compared ignoring case; the smallest spelling is kept."""
    rows = product_list.where(F.col("color").isNotNull())
    return rows.groupBy(F.lower("color").alias("_k")).agg(F.min("color").alias("color")).select("color")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(column).dropna().distinct()


def lookup_orders_by_date(order_headers: DataFrame, date: _dt.date = _dt.date(2016, 12, 24)) -> DataFrame:
    """Orders placed on ``date`` (an equality filter pushed to the scan)."""
    return order_headers.where(F.col("order_date") == F.lit(date)).select("order_id", "customer_id", "total_due")


def lookup_people_by_name(people: DataFrame, first: str = "Ana", last: str = "Paz") -> DataFrame:
    """People whose trimmed first and last names equal the parameters, ignoring case."""
    match = (F.lower(F.trim("first_name")) == first.strip().lower()) & (
        F.lower(F.trim("last_name")) == last.strip().lower()
    )
    return people.where(match).select("person_id", "first_name", "last_name")


def order_baskets(order_details: DataFrame) -> DataFrame:
    """Per order: product lines, units and amount at unit prices rounded to cents first."""
    price = F.round("unit_price", 2)
    return order_details.groupBy("order_id").agg(
        F.count("product_id").cast("bigint").alias("product_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * price).cast(SUM_MONEY).alias("amount"),
    )


def large_stock_rows(inventory: DataFrame, above: int = 1000) -> DataFrame:
    """Single inventory rows holding more than ``above`` units."""
    return inventory.where(F.col("quantity") > above).select("product_id", "location_id", "quantity")


def product_stock_totals(inventory: DataFrame, above: int | None = 1000) -> DataFrame:
    """Total quantity per product over its locations, kept when above ``above``."""
    totals = inventory.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total"))
    return totals if above is None else totals.where(F.col("total") > above)


def net_line_revenue(order_details: DataFrame) -> DataFrame:
    """Per order line: quantity x (price - price x discount), exact then rounded to cents."""
    net = F.col("quantity") * (F.col("unit_price") - F.col("unit_price") * F.col("discount"))
    return order_details.select("detail_id", "product_id", F.round(net, 2).cast(SUM_MONEY).alias("net"))


def price_point_sales(order_details: DataFrame) -> DataFrame:
    """Per (product, unit price): sales, units and average price."""
    agg = order_details.groupBy("product_id", "unit_price").agg(
        F.sum("line_total").cast("decimal(38,6)").alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    return agg.withColumn("average_price", round_div("sales", "units", 4))


def best_price_point(order_details: DataFrame) -> DataFrame:
    """The price point with the highest sales; ties to the smaller product id, then price."""
    ranked = price_point_sales(order_details).orderBy(
        F.desc("sales"), F.asc_nulls_last("product_id"), F.asc("unit_price")
    )
    return ranked.limit(1)


def order_totals(order_details: DataFrame) -> DataFrame:
    """Per order: exact sum of line totals and of units."""
    return order_details.groupBy("order_id").agg(
        F.sum("line_total").cast("decimal(38,6)").alias("total"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def busy_territories(order_headers: DataFrame, at_least: int = 5000) -> DataFrame:
    """Territories with at least ``at_least`` orders, with order count and total due."""
    agg = order_headers.groupBy("territory_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("total_due").cast(SUM_MONEY).alias("total_due")
    )
    return agg.where(F.col("orders") >= at_least)


def _orders_per_customer(order_headers: DataFrame) -> DataFrame:
    return order_headers.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("total_due").alias("total_due")
    )


def customer_loyalty_tiers(order_headers: DataFrame, tiers=LOYALTY_TIERS) -> DataFrame:
    """Per ordering customer: order count and loyalty tier, most orders first."""
    per = _orders_per_customer(order_headers)
    return per.select("customer_id", "orders", tier("orders", tiers).alias("tier")).orderBy(
        F.desc("orders"), "customer_id"
    )


def customer_order_counts(order_headers: DataFrame, people: DataFrame) -> DataFrame:
    """Every customer (a person or an ordering id) with full name and order count, 0 if none."""
    counts = order_headers.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    names = people.select(
        F.col("person_id").alias("customer_id"),
        F.concat_ws("", F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))).alias(
            "full_name"
        ),
    )
    joined = names.join(counts, "customer_id", "full")
    return joined.select(
        "customer_id",
        F.coalesce("full_name", F.lit(" ")).alias("full_name"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


class AmbiguousName(ValueError):
    """A name that should identify one row matches several."""


def territory_orders(order_headers: DataFrame, territories: DataFrame, name: str = "Norte") -> DataFrame:
    """Each order of the territory called ``name``; several territories with that name is an error."""
    ids = territories.where(F.col("name") == name).select("territory_id").limit(2).collect()
    if len(ids) > 1:
        raise AmbiguousName(f"more than one territory is named {name!r}")
    if not ids:
        return order_headers.where(F.lit(False)).select("territory_id", "order_id", "total_due")
    return order_headers.where(F.col("territory_id") == ids[0][0]).select("territory_id", "order_id", "total_due")


def segment_revenue(order_headers: DataFrame, tiers=ORDER_SEGMENTS) -> DataFrame:
    """Customers, orders and total due per order-count segment."""
    per = _orders_per_customer(order_headers).withColumn("segment", tier("orders", tiers))
    return per.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("total_due").cast(SUM_MONEY).alias("total_due"),
    )


def territory_revenue_share(order_headers: DataFrame) -> DataFrame:
    """Each territory's share of all total due, aggregated before the (one-row-per-territory) window."""
    per = order_headers.groupBy("territory_id").agg(F.sum("total_due").alias("due"))
    total = per.agg(F.sum("due")).scalar()
    return per.select("territory_id", pct("due", total).alias("share_pct"))


def _territories_matching(territories: DataFrame, column: str, text: str) -> DataFrame:
    return broadcast_if_small(territories.where(F.lower(column).contains(text.lower())))


def territory_revenue(order_headers: DataFrame, territories: DataFrame, text: str = "or") -> DataFrame:
    """Total due of orders in territories whose name contains ``text``, as number and currency."""
    matching = _territories_matching(territories, "name", text).select("territory_id")
    total = order_headers.join(matching, "territory_id", "left_semi").agg(
        F.sum("total_due").cast("decimal(18,2)").alias("total")
    )
    return total.select("total", currency_text("total").alias("total_text"))


def seller_roster(
    order_headers: DataFrame, employees: DataFrame, territories: DataFrame, text: str = "AR"
) -> DataFrame:
    """Per seller with orders in territories whose country code contains ``text``: dates, orders, total due."""
    matching = _territories_matching(territories, "country_code", text).select("territory_id")
    orders = order_headers.where(F.col("seller_id").isNotNull()).join(matching, "territory_id", "left_semi")
    per = orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("total_due").cast(SUM_MONEY).alias("total_due")
    )
    staff = employees.select(F.col("employee_id").alias("seller_id"), "birth_date", "hire_date")
    return per.join(staff, "seller_id", "left").select("seller_id", "birth_date", "hire_date", "orders", "total_due")


def add_two_integers(inventory: DataFrame) -> DataFrame:
    """Per inventory row: bin + quantity as an integer, NULL when either is NULL."""
    return inventory.select("product_id", "location_id", (F.col("bin") + F.col("quantity")).cast("int").alias("total"))


# Accented letters folded to plain ones when comparing spellings of a region group.
ACCENTED = "áéíóúüñÁÉÍÓÚÜÑ"
PLAIN = "aeiouunAEIOUUN"


def region_group_revenue(order_headers: DataFrame, territories: DataFrame) -> DataFrame:
    """Per territory region group: territories, orders and total due.

    Spellings of a group that differ only in accents or letter case
    ('Sur América', 'Sur America') are one group; its name is the accented
    spelling, the largest by code points.  Orders are summed per territory
    first, so the busiest territory never reaches one task as raw rows.
    """
    key = F.lower(F.translate(F.trim("region_group"), ACCENTED, PLAIN))
    groups = territories.select("territory_id", "region_group", key.alias("_group"))
    per_territory = order_headers.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_due").alias("due")
    )
    joined = broadcast_if_small(groups).join(per_territory, "territory_id", "left")
    return joined.groupBy("_group").agg(
        F.max("region_group").alias("region_group"),
        F.count(F.lit(1)).cast("bigint").alias("territories"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("due"), F.lit(0)).cast(SUM_MONEY).alias("total_due"),
    ).drop("_group")
