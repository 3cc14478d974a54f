"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Vectors are centred, rotated at random and reduced to the signs of their
components.  How well the signs of a vector stand for it is one number, kept
with its code; with it, the inner product with any query can be estimated from
the code alone, and the rotation bounds the error.  Only vectors whose upper
bound reaches the lower bound of enough others are compared in full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

_BLOCK = 5_000  # vectors searched at a time
_QUERIES = 1_024  # queries answered at a time


def rotation(size: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of the rows of a matrix, around their mean."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.centre = vectors.mean(0)
        turned = (vectors - self.centre) @ turn
        self.lengths = np.linalg.norm(turned, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        # Inner product of the unit vector with the unit vector of its signs: 1 if the code is exact.
        self.fits = np.abs(turned).sum(1) / np.sqrt(turned.shape[1]) / np.maximum(self.lengths, 1e-30)
        self.fits[self.lengths < 1e-30] = 1.0

    def estimates(self, queries: np.ndarray, turn: np.ndarray, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (queries by vectors), and how far off they may be.

        The error of a unit vector's estimate is spread like a random
        direction's component of length sqrt(1 - fit^2) / fit; ``certainty``
        is the number of standard deviations allowed.
        """
        size = queries.shape[1]
        signs = (np.unpackbits(self.bits, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size)
        turned = (queries @ turn).astype(np.float32)
        middle = queries @ self.centre
        close = turned @ signs.T * (self.lengths / self.fits).astype(np.float32) + middle[:, None].astype(np.float32)
        spread = self.lengths * np.sqrt(np.maximum(0, 1 - self.fits**2)) / self.fits / np.sqrt(max(1, size - 1))
        return close, certainty * np.linalg.norm(queries, axis=1)[:, None] * spread[None, :]


def nearest(
    queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, own: np.ndarray, count: int, certainty: float = 3.0
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its place, the ids and the exact inner products of its ``count`` nearest ``vectors``.

    ``own`` holds the queries' ids, which are no neighbours of themselves;
    ties go to the smaller id.
    """
    turn = rotation(queries.shape[1])
    close, slack = Codes(vectors, turn).estimates(queries, turn, certainty)
    lower = close - slack
    lower[names[None, :] == own[:, None]] = -np.inf
    if len(vectors) > count:
        bar = np.partition(lower, len(vectors) - count, axis=1)[:, len(vectors) - count]
    else:
        bar = np.full(len(queries), -np.inf)
    wanted = close + slack >= bar[:, None]
    for i, row in enumerate(wanted):
        at = np.flatnonzero(row & (names != own[i]))
        scores = (vectors[at] * queries[i]).sum(1)
        order = np.lexsort((names[at], -scores))[:count]
        yield i, names[at][order], scores[order]


def _usable(vector: str) -> Column:
    """Neither NULL, empty or zero, nor with a NULL or infinite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Vectors of equal size packed into rows of at most ``most``: (``size``, ``name``_ids, ``name``_data)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            for size in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == size)
                data = lists.take(pa.array(at)).flatten().to_numpy()
                for i in range(0, len(at), most):
                    part = [[size], [ids[at[i : i + most]].tobytes()], [data[i * size : (i + most) * size].tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(part[0], pa.int32()), pa.array(part[1]), pa.array(part[2])], ["size", "ids", "data"])

    return rows.mapInArrow(pack, "size int, ids binary, data binary").toDF("size", f"{name}_ids", f"{name}_data")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector: str = "embedding", count: int = 20
) -> DataFrame:
    """(``query_id``, ``rank``, id, ``score``): the ``count`` nearest rows of each query row by inner product.

    All rows are candidates but the query itself, and only of the same number
    of components.  Vectors that are NULL or zero or hold a NULL or non-finite
    component take no part.  A repeated query row is answered once, one id with
    several vectors once for each; repeated candidates each take a rank.

    The candidates are dealt into twice as many parts as the cluster has cores,
    and the queries, copied to every part, are answered where the candidates
    lie.  So what is shuffled grows in proportion to the data.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("data"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(_usable("data") & F.col("id").isNotNull())
    parts = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    asked = stored(_blocks(rows.where("asks").select("id", "data").distinct(), _QUERIES, "query"), "queries")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    held = _blocks(rows.select("id", "data"), _BLOCK, "vector").withColumn("part", F.pmod(F.xxhash64("vector_ids"), F.lit(parts)).cast("int"))
    pairs = held.repartition(parts, "size", "part").join(asked.repartition(parts, "size", "part").hint("merge"), ["size", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, *packed = (c[row].as_py() for c in batch.columns)
                own, queries, names, data = (np.frombuffer(p, t) for p, t in zip(packed, (np.int64, float, np.int64, float)))
                queries = queries.reshape(-1, size)
                found = list(nearest(queries, names, data.reshape(-1, size), own, count))
                times = [len(ids) for _, ids, _ in found]
                asked_by, which = np.repeat(own, times), np.repeat([zlib.crc32(q) for q in queries], times)
                ids, scores = (np.concatenate([f[k] for f in found]) for k in (1, 2))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (asked_by, which, ids, scores))), ["query_id", "query", "id", "score"])

    order = ["size", "query_ids", "query_data", "vector_ids", "vector_data"]
    best = pairs.select(order).mapInArrow(search, "query_id bigint, query bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")
