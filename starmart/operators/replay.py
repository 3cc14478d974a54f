"""Ordered application of product requests, without sending a product's requests to one task.

Requests of one product must be applied in (requested_at, request_id) order:
a sale is accepted only if the stock left by the earlier ones covers it.  A
plain replay per product puts a best-selling product's requests into a
single task.  This module computes the same outcomes with range-partitioned
prefix sums, using two facts:

1. Up to the first sale whose running total of valid quantities exceeds the
   initial stock (the *shortfall*), every valid sale is accepted and the stock
   before each request is the initial stock minus that running total.
2. From the shortfall on, with stock ``s`` left, the accepted sales of one
   quantity ``v`` are the first occurrences of ``v`` up to the first refused
   one (the stock only falls), and there are at most ``s // v`` of them.  So
   only the first ``s // v`` occurrences of each quantity ``v <= s`` can be
   accepted, about ``s * ln(s)`` rows per product whatever the request volume;
   only they are walked in order, keeping no more than the stock left.

Deletes and retirements are decided from the stock and the "has sold" flag
before them; the first one that deletes the product ends its history, and
every later request is refused (sales) or finds it unknown.

Outcomes: SELL ``accepted``/``refused``; DELETE ``deleted``/``blocked``/
``unknown``; RETIRE additionally ``has_sales``.  ``stock_before`` and
``stock_after`` are NULL for unknown products and for NULL stock.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import placed
from starmart.schema import Star

_BLOCK = 256  # neighbouring places whose sales travel together
_QUANTITY_BITS = 32  # a quantity is an int
_QUANTITY = (1 << _QUANTITY_BITS) - 1

ORDER = ["product_id", "requested_at", "request_id"]

REPLAY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("stock_before", T.IntegerType()),
    T.StructField("stock_after", T.IntegerType()),
])


def _in_order(rows: DataFrame) -> DataFrame:
    """The rows in request order; a hot product spans several partitions, each a slice of its history."""
    return placed(rows, ORDER)


def _running(tagged: DataFrame, sums: dict[str, Column], keys: tuple[str, ...] = ()) -> DataFrame:
    """Add running sums ``<name>_incl`` per product (and ``keys``) in request order.

    Each slice is summed and its running values computed locally; the totals
    of earlier slices of the same product are added as offsets, so a product
    spread over many slices never meets in one task.
    """
    group = ["product_id", *keys]
    values = tagged.select("*", *[e.alias(f"_v_{n}") for n, e in sums.items()])
    per_slice = values.groupBy(*group, "_part").agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in sums])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *group, "_part", *[F.coalesce(F.sum(f"_s_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in sums]
    )
    upto = Window.partitionBy(*group, "_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = values.select("*", *[F.sum(f"_v_{n}").over(upto).alias(f"_l_{n}") for n in sums])
    joined = local.join(offsets, [*group, "_part"])
    return joined.select(*tagged.columns, *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(f"{n}_incl") for n in sums])


def _first(df: DataFrame, flag: Column, name: str) -> DataFrame:
    """Per product, the ``_mid`` of the first row where ``flag`` holds (one row per product)."""
    return df.where(flag).groupBy("product_id").agg(F.min("_mid").alias(name))


def replay_requests(star: Star, requests: DataFrame) -> DataFrame:
    """Outcome of every request with a product id, applied per product in time order."""
    known = star.products.select("product_id", F.lit(True).alias("_known"), F.col("stock").alias("_s0"))
    sold = (
        star.lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()
        .withColumn("_sold0", F.lit(True))
    )
    rows = (
        requests.where(F.col("product_id").isNotNull())
        .select("request_id", "requested_at", "action", "product_id", "quantity")
        .join(known, "product_id", "left")
        .join(sold, "product_id", "left")
        .select(
            "request_id", "requested_at", "action", "product_id", "quantity",
            F.coalesce("_known", F.lit(False)).alias("_known"), "_s0",
            F.coalesce("_sold0", F.lit(False)).alias("_sold0"),
        )
    )
    valid_sell = (F.col("action") == "SELL") & F.col("_known") & (F.col("quantity") > 0)
    rows = rows.withColumn("_vq", F.when(valid_sell, F.col("quantity").cast("long")).otherwise(F.lit(0).cast("long")))
    tagged = _in_order(rows)

    # Pass 1: assume every valid sale is accepted.
    a = _running(tagged, {"vq": F.col("_vq"), "vs": (F.col("_vq") > 0).cast("long")})
    a = a.withColumn("_stock_a", (F.col("_s0") - (F.col("vq_incl") - F.col("_vq"))).cast("long"))
    a = a.withColumn("_sold_a", F.col("_sold0") | ((F.col("vs_incl") - (F.col("_vq") > 0).cast("long")) > 0))
    shortfall = (F.col("_vq") > 0) & F.col("_s0").isNotNull() & (F.col("vq_incl") > F.col("_s0"))
    ends = _removes(F.col("_stock_a"), F.col("_sold_a"))
    marks = (
        _first(a, shortfall, "_c")
        .join(_first(a, F.col("_known") & ends, "_d"), "product_id", "full")
    )
    # A shortfall after the product was deleted never happens: nothing is sold then.
    marks = marks.withColumn("_c", F.when(F.col("_d").isNull() | (F.col("_c") < F.col("_d")), F.col("_c")))
    a = a.join(marks, "product_id", "left")
    # Rows decided by pass 1: everything before the shortfall, deletes included.
    a = a.withColumn("_in_a", F.col("_c").isNull() | (F.col("_mid") < F.col("_c"))).checkpoint()
    out_a = _outcomes(a.where("_in_a"), F.col("_stock_a"), F.col("_sold_a"), F.col("_vq") > 0, "_d")

    # Pass 2: from the shortfall on, keep the first s // v occurrences of each
    # quantity v <= s (the only sales that can still be accepted) and walk them.
    b = a.where(~F.col("_in_a")).drop("vq_incl", "vs_incl")
    start = a.where(F.col("_mid") == F.col("_c")).select(
        "product_id", F.col("_stock_a").alias("_sc"), F.col("_sold_a").alias("_sold_c")
    )
    b = b.join(start, "product_id")
    b2 = _running(b, {"occ": F.lit(1).cast("long")}, keys=("_vq",))
    candidate = (F.col("_vq") > 0) & (F.col("_vq") <= F.col("_sc"))
    record = candidate & (F.col("occ_incl") <= F.floor(F.col("_sc") / F.col("_vq")))
    accepted = _accepted(b2.where(record).select("product_id", "_mid", "_vq", "_sc")).withColumn("_acc", F.lit(True))
    b3 = b2.join(accepted, ["product_id", "_mid"], "left").withColumn("_acc", F.coalesce("_acc", F.lit(False)))
    b3 = b3.withColumn("_aq", F.when(F.col("_acc"), F.col("_vq")).otherwise(F.lit(0).cast("long")))

    # Pass 3: stock and "has sold" before each request of the second phase.
    b4 = _running(b3, {"aq": F.col("_aq"), "an": F.col("_acc").cast("long")}).checkpoint()
    b4 = b4.withColumn("_stock_b", (F.col("_sc") - (F.col("aq_incl") - F.col("_aq"))).cast("long"))
    b4 = b4.withColumn("_sold_b", F.col("_sold_c") | ((F.col("an_incl") - F.col("_acc").cast("long")) > 0))
    e = _first(b4, _removes(F.col("_stock_b"), F.col("_sold_b")), "_e")
    b4 = b4.drop("_d").join(e.withColumnRenamed("_e", "_d"), "product_id", "left")
    out_b = _outcomes(b4, F.col("_stock_b"), F.col("_sold_b"), F.col("_acc"), "_d")
    # Materialized once: callers read the outcomes several times.
    return out_a.unionByName(out_b).checkpoint()


def _removes(stock: Column, sold: Column) -> Column:
    """A DELETE, or a RETIRE of a never-sold product, that meets no stock: it deletes the product."""
    no_stock = stock.isNull() | (stock <= 0)
    return ((F.col("action") == "DELETE") | ((F.col("action") == "RETIRE") & ~sold)) & no_stock


def _outcomes(df: DataFrame, stock: Column, sold: Column, accept: Column, end: str) -> DataFrame:
    """Outcome columns, given the stock and flag before each request and which sales are accepted."""
    gone = F.col(end).isNotNull() & (F.col("_mid") > F.col(end))
    alive = F.col("_known") & ~gone
    is_sell = F.col("action") == "SELL"
    outcome = (
        F.when(~alive & is_sell, F.lit("refused"))
        .when(~alive, F.lit("unknown"))
        .when(is_sell, F.when(accept, F.lit("accepted")).otherwise(F.lit("refused")))
        .when((F.col("action") == "RETIRE") & sold, F.lit("has_sales"))
        .when(F.col("action").isin("DELETE", "RETIRE"), F.when(stock > 0, F.lit("blocked")).otherwise(F.lit("deleted")))
        .otherwise(F.lit("ignored"))
    )
    before = F.when(alive, stock)
    after = F.when(alive, F.when(is_sell & accept, stock - F.col("_vq")).otherwise(stock))
    return df.select(
        "request_id", "product_id", "action", outcome.alias("outcome"),
        before.cast("int").alias("stock_before"), after.cast("int").alias("stock_after"),
    )


def _accepted(sales: DataFrame) -> DataFrame:
    """(product_id, _mid) of the sales that the stock ``_sc`` covers, taken one by one in the order of ``_mid``.

    Only the stock left of the product at hand is kept.  All sales of a product
    are walked by one task; they come to it in blocks of neighbours, eight
    bytes a sale, so that bringing them in order takes little memory.
    """
    place = F.col("_mid").bitwiseAND(F.lit(_BLOCK - 1))
    packed = F.shiftleft(place, _QUANTITY_BITS).bitwiseOR(F.col("_vq"))  # orders a block's sales by place
    block = (F.col("_mid") - place).alias("_block")
    blocks = sales.groupBy("product_id", block).agg(F.max("_sc").alias("_sc"), F.sort_array(F.collect_list(packed)).alias("_sales"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, left = None, 0
        for batch in batches:
            products, places = [], []
            for key, first, stock, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if key != product:
                    product, left = key, stock
                for sale in packed:
                    quantity = sale & _QUANTITY
                    if quantity <= left:
                        left -= quantity
                        products.append(key)
                        places.append(first + (sale >> _QUANTITY_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(products, pa.int64()), pa.array(places, pa.int64())], ["product_id", "_mid"])

    ordered = blocks.repartition("product_id").sortWithinPartitions("product_id", "_block")
    return ordered.mapInArrow(rows, sales.select("product_id", "_mid").schema)
