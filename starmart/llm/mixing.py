"""Mixing sources to target weights by hash thresholds, without sorting any documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.operators.load import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
_LEVELS, _BITS = 3, 16  # thresholds are refined to 48 bits of a hash


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def share_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Add ``target`` to (``source``, ``source_size``): the sources' weighted shares of all sizes.

    Sources take the ``weights`` in turn by code point, NULL last.  No target
    exceeds ``most`` times its source's size; what is cut off is shared among
    the others by weight until none exceeds it.  That ends where every target
    is the smaller of its bound and one common level times its weight, so the
    level is found from the sources in the order in which they reach their
    bounds.  The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
    bound = F.col("source_size") * float(most)
    order = Window.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    spare = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(bound).over(before), F.lit(0.0))
    levels = weighted.withColumn("level", spare / F.sum("weight").over(onward))
    free = F.when(F.col("level") * F.col("weight") <= bound, F.col("level"))
    common = F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least(bound, F.coalesce(common * F.col("weight"), bound))).drop("level", "weight")


def _hash(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _LEVELS * _BITS)


def _edges(sized: DataFrame, rests: DataFrame) -> DataFrame:
    """(``of``, ``edge``, ``rest``): the hash below which all rows of a source fit into its ``rest``, and what they leave of it."""
    edges = rests.select("of", F.lit(0).cast("bigint").alias("edge"), "rest")
    for level in range(1, _LEVELS + 1):
        shift = (_LEVELS - level) * _BITS
        bucket = F.shiftrightunsigned("hash", shift)
        inside = F.shiftrightunsigned("hash", shift + _BITS) == F.col("edge")  # the bucket that is cut
        found = sized.join(broadcast_if_small(edges), F.col("source").eqNullSafe(F.col("of")) & inside)
        sums = found.groupBy("of", "rest", bucket.alias("bucket")).agg(F.sum("size").alias("sum"))
        upto = Window.partitionBy("of").orderBy("bucket")  # at most 2 ** _BITS rows per source
        reached = F.coalesce(F.sum("sum").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        passed = sums.withColumn("reached", reached).where("reached <= rest")
        last = passed.groupBy("of").agg(
            F.max_by(F.struct(F.col("bucket").alias("edge"), (F.col("rest") - F.col("reached")).alias("rest")), "bucket").alias("last")
        )
        edges = stored(last.select("of", "last.edge", "last.rest"), "edges")
    return edges


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns of both for each source ``of`` of ``left``."""
    right = right.withColumnRenamed("of", "same")
    return left.join(right, F.col("of").eqNullSafe(F.col("same")), "left").drop("same")


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most: int = 3,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How often the mix takes each row: (id, ``keep``, ``size``, ``source``, ``source_size``, ``target``, ``times``).

    A source whose target is ``k`` times its size and a rest gives every
    document ``k`` times, and once more those whose id and text hash below a
    threshold chosen so that their sizes come near the rest.  The threshold is
    found on histograms: sizes are summed by source and hash bucket, and only
    the bucket in which the sum reaches the rest is cut into finer ones.
    Rows equal in id and text share a hash; if the threshold falls on them, a
    second one on a hash of their row numbers takes as many as fit.
    The same documents always give the same mix.  NULL and empty texts have
    size 0 and change nothing.
    """
    sized = docs.select(
        F.col(id_column).alias("id"), *keep, F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        _hash(id_column, text).alias("hash"), F.monotonically_increasing_id().alias("row"),
    )
    sized = stored(sized, "sizes")
    totals = stored(share_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    totals = totals.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole"))
    edges = _edges(sized, totals.select("of", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest")))
    at_edge = F.col("source").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("edge"))
    equal = stored(sized.join(broadcast_if_small(edges), at_edge).select("source", "size", _hash("row").alias("hash")), "equal")
    within = _edges(equal, edges).withColumnRenamed("edge", "row_edge")
    ends = stored(_beside(_beside(totals, edges.drop("rest")), within), "edges")
    # Below the edges all documents are taken; of the others the one that fits the rest best, if any brings it nearer.
    below = (F.col("hash") < F.col("edge")) | (F.col("hash") == F.col("edge")) & (_hash("row") < F.col("row_edge"))
    left = sized.join(broadcast_if_small(ends), F.col("source").eqNullSafe(F.col("of")) & ~below)
    off = F.abs(F.col("size") - F.col("rest"))
    fits = left.where(off < F.col("rest")).groupBy("of").agg(F.min_by("row", F.struct(off, "hash", "row")).alias("extra"))
    ends = stored(_beside(ends, fits), "edges")
    taken = sized.join(broadcast_if_small(ends), F.col("source").eqNullSafe(F.col("of")))
    more = below | F.coalesce(F.col("row") == F.col("extra"), F.lit(False))
    return taken.select(
        F.col("id").alias(id_column), *keep, "size", F.col("source").alias(source), "source_size", "target",
        F.least(F.col("whole") + more.cast("bigint"), F.lit(most)).alias("times"),
    )
