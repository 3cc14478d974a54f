"""Generated keys and insert-only merges.

Keys must be dense and follow a sort order (brand keys are alphabetical and
the product file relies on that), which rules out
``monotonically_increasing_id`` alone.  A global ``row_number`` window would
pull every row into one task, so :func:`number_rows` ranges-partitions the
rows, numbers them inside each partition and adds the row count of all
earlier partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.warehouse import workspace

_POSITION_BITS = 33  # monotonically_increasing_id: partition id above bit 33, row position below


def placed(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """``df`` range-partitioned and sorted, with each row's partition ``_part`` and place ``_mid`` fixed.

    The rows are checkpointed, so that everything read from the result sees
    the same partitions: a range partitioning that is computed again may sample
    other boundaries.
    """
    workspace(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    return tagged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).checkpoint()


def _earlier(tagged: DataFrame, value: Column) -> DataFrame:
    """Total of ``value`` in all partitions before each one.  One row per partition: safe to broadcast."""
    totals = tagged.groupBy("_part").agg(value.alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))


def number_rows(df: DataFrame, order_by: list[Column | str], name: str, start: Column | int = 0) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ``order_by`` order, without gaps or repeats.

    A row's number is its place in its partition after the rows of all
    partitions before it.  Rows that tie in ``order_by`` are numbered in any order.
    """
    tagged = placed(df, order_by)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    base = F.lit(start) if isinstance(start, int) else start
    numbered = tagged.join(_earlier(tagged, F.count(F.lit(1))), "_part")
    return numbered.withColumn(name, (base + F.col("_offset") + position + 1).cast("bigint")).drop(
        "_mid", "_part", "_offset"
    )


def insert_missing(existing: DataFrame, rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``rows`` whose key is absent from ``existing``; existing rows are never updated."""
    keys = [key] if isinstance(key, str) else key
    return rows.join(existing.select(*keys), keys, "left_anti")


def max_key(df: DataFrame, key: str) -> Column:
    """The largest key as a one-row scalar subquery (0 for an empty table)."""
    return F.coalesce(df.agg(F.max(key)).scalar(), F.lit(0))


def running_sum(df: DataFrame, order_by: list[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over this row and every row before it in ``order_by`` order.

    Like :func:`number_rows`, the rows are range-partitioned; each partition's
    running sum is computed inside it and offset by the totals of the
    partitions before it, so no single task sees all rows.
    """
    tagged = placed(df, order_by)
    local = F.sum(value).over(
        Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = tagged.withColumn("_local", local).join(_earlier(tagged, F.sum(value)), "_part")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop("_mid", "_part", "_offset", "_local")
