"""Changes to products as their sale lines see them, applied when lines are read.

Deleting a product takes it off its lines, and repricing a brand changes the
price of its products' lines.  Either can touch lines in every file, so the
lines are left as they are and a small table tells what happened to a product:
``removed``, ``restored`` or ``priced`` with a factor.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schema import PRODUCT_CHANGES, conform

REMOVED, RESTORED, PRICED = "removed", "restored", "priced"


def product_changes(products: DataFrame, version: int, change: str, factor: Decimal | None = None) -> DataFrame:
    """Rows of the table of changes for all ``products``."""
    if factor is not None and factor != round(factor, 6):
        raise ValueError(f"{factor} has more than six decimals")
    rows = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return conform(rows.select("*", F.lit(version).alias("version"), F.lit(change).alias("change"), F.lit(factor).alias("factor")), PRODUCT_CHANGES)


def scaled(price: Column, factor: Column) -> Column:
    """A price changed by a factor, rounded to cents."""
    return F.round(price * factor, 2).cast("decimal(18,2)")


def with_product_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """``lines`` after ``changes``, in the order of their versions.

    A line of a removed product has none, and so keeps its price when products
    are repriced, until the product is restored.
    """
    steps = F.sort_array(F.collect_list(F.struct("version", "change", "factor"))).alias("_steps")
    per_product = changes.groupBy("product_id").agg(steps)

    def step(state: Column, change: Column) -> Column:
        linked = F.when(change["change"] == PRICED, state["linked"]).otherwise(change["change"] == RESTORED)
        priced = (change["change"] == PRICED) & state["linked"]
        price = F.when(priced, scaled(state["price"], change["factor"])).otherwise(state["price"])
        return F.struct(linked.alias("linked"), price.alias("price"))

    start = F.struct(F.lit(True).alias("linked"), F.col("unit_price").alias("price"))
    joined = lines.join(per_product, "product_id", "left").withColumn("_now", F.aggregate("_steps", start, step))
    now = {
        "product_id": F.when(F.coalesce("_now.linked", F.lit(True)), F.col("product_id")),
        "unit_price": F.coalesce("_now.price", "unit_price"),
    }
    return joined.select(*[now.get(name, F.col(name)).alias(name) for name in lines.columns])
