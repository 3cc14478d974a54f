"""Labelled training rows, and isotonic calibration of raw scores to probabilities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a classifier learns from; of more, a hash of the ids picks about so many.
TRAINING_ROWS = 200_000
_BINS = 4096


def remainder(id_column: Column | str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a fixed split of documents into folds. NULL for a NULL id."""
    return F.crc32(F.col(id_column).cast("string") if isinstance(id_column, str) else id_column.cast("string")) % divisor


def training_labels(labels: DataFrame, label: str, id_column: str = "doc_id", most: int = TRAINING_ROWS) -> DataFrame:
    """(``labelled``, ``label``) of at most about ``most`` rows, few enough to broadcast.

    Rows without an id or a label teach nothing; of repeated ids the largest label counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("labelled")).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    return known.where(F.abs(F.xxhash64("labelled") % 1_000_000) < int(share * 1_000_000))


def isotonic(scored: DataFrame, unlabelled: float) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from raw ``score`` to the share of ``label`` 1, from (``score``, ``label``) rows.

    Labels are counted in at most 4096 bins of the score; neighbouring bins
    that fall are pooled until none does.  Without rows the curve is flat at
    ``unlabelled``.
    """
    bins = F.floor(_squeezed(F.col("score")) * _BINS)
    sums = scored.groupBy(bins.alias("bin")).agg(F.avg("score"), F.sum("label"), F.count("label")).orderBy("bin").collect()
    pools: list[list[float]] = []  # mean score, labels 1, rows
    for _, score, ones, rows in sums:
        pools.append([score, ones, rows])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            x, k, n = pools.pop()
            y, j, m = pools.pop()
            pools.append([(x * n + y * m) / (n + m), k + j, n + m])
    if not pools:
        return np.zeros(1), np.full(1, unlabelled)
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def _squeezed(score: Column) -> Column:
    return (score / (1 + F.abs(score)) + 1) / 2


def calibrated(scored: DataFrame, curve: tuple[np.ndarray, np.ndarray], name: str = "score") -> DataFrame:
    """``scored`` with ``name`` replaced by its probability: the curve, and a thousandth of the raw score's rank in it."""
    kind = scored.schema.simpleString().removeprefix("struct<").removesuffix(">")
    place = scored.columns.index(name)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(place).to_numpy(zero_copy_only=False)
            chance = 0.999 * np.interp(raw, *curve) + 0.0005 * (raw / (1 + np.abs(raw)) + 1)
            yield batch.set_column(place, batch.schema.field(place), pa.array(chance))

    return scored.mapInArrow(rows, kind.replace(":", " "))
