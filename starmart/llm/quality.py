"""A quality classifier on document statistics: random Fourier features, ridge regression, isotonic calibration.

Random cosines of the standardised statistics approximate a Gaussian kernel,
so a linear fit on them separates classes that no line through the statistics
could.  The fit needs only sums over rows, which every task adds up for its
own rows before they are added together.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.calibration import TRAINING_ROWS, calibrated, isotonic, training_labels
from starmart.llm.storage import stored

STATISTICS = 14
_FITTING_TASKS = 16
_UPPER, _DIGIT = slice(65, 91), slice(48, 58)
_SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'\"-"]


def statistics(text: bytes | None) -> list[float]:
    """Numbers that describe a UTF-8 text's form: length, kinds of characters, word lengths, repetition."""
    if not text:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    size, n = len(text), max(1, len(words))
    pairs = max(1, len(words) - 1)
    return [
        float(np.log1p(size)),
        float(np.log1p(len(words))),
        size / n if n < size else 0.0,
        counts[_UPPER].sum() / size,
        counts[_DIGIT].sum() / size,
        counts[_SYMBOLS].sum() / size,
        counts[_SYMBOLS].max() / size,
        counts[[44, 46]].sum() / size,
        counts[10] / n,
        counts[128:].sum() / size,
        counts.max() / size,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / pairs,
        sum(map(eq, words, words[1:])) / pairs,
    ]


class Features:
    """Standardises statistics and maps them to random cosines, the same for the same seed."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, width: int, count: int = 256, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = random.normal(size=(width, count)) / np.sqrt(width)
        self.phases = random.uniform(0, 2 * np.pi, count)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        plain = np.clip((values - self.mean) / self.deviation, -8, 8)
        waves = np.cos(plain @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, plain / 8, np.ones((len(values), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def _normal_equations(rows: DataFrame, features: Features) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """X'X and X'y of the (``stats``, ``label``, ``fold``) rows of each fold, summed task by task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            x, y = features(_matrix(batch.column(0))), batch.column(1).to_numpy(zero_copy_only=False)
            folds = batch.column(2).to_numpy(zero_copy_only=False)
            for fold in np.unique(folds).tolist():
                own = np.column_stack([x[folds == fold], y[folds == fold]])
                held[fold] = held.get(fold, 0) + own.T @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int32()), pa.array([v.tobytes() for v in held.values()], pa.binary())], ["fold", "sums"]
        )

    total: dict[int, np.ndarray] = {}
    for fold, data in rows.coalesce(_FITTING_TASKS).mapInArrow(sums, "fold int, sums binary").collect():
        total[fold] = total.get(fold, 0) + np.frombuffer(data)
    side = features(np.zeros((1, STATISTICS))).shape[1] + 1
    return {k: (v.reshape(side, side)[:-1, :-1], v.reshape(side, side)[:-1, -1]) for k, v in total.items()}


def _ridge(parts: list[tuple[np.ndarray, np.ndarray]], penalty: float) -> np.ndarray:
    """Weights of the rows summed in ``parts``; the constant, the last feature, isn't penalised."""
    products = sum(p[0] for p in parts)
    damping = np.full(len(products), penalty)
    damping[-1] = 1e-6
    return np.linalg.solve(products + np.diag(damping), sum(p[1] for p in parts))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    penalty: float = 0.03,
    most: int = TRAINING_ROWS,
) -> DataFrame:
    """(id, ``score``) of every document: the chance of ``label`` 1, from statistics of its whole text alone.

    The calibration uses scores of rows that their own fit has not seen: two
    folds, each scored by the other's weights.  NULL and empty texts have all
    statistics zero and are scored like any other.  Without labels every score
    is about one half.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["id", "stats"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    described = stored(texts.mapInArrow(describe, f"id {kind}, stats array<double>"), "statistics")
    known = training_labels(labels, label, id_column, most)
    train = described.join(F.broadcast(known), F.col("id") == F.col("labelled"))
    train = stored(train.select("stats", "label", (F.abs(F.hash("id")) % 2).alias("fold")), "training")
    moments = [f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    found = np.array([x or 0.0 for x in train.agg(*moments).first()])
    features = Features(found[:STATISTICS], found[STATISTICS:], STATISTICS)
    sums = _normal_equations(train, features)
    if not sums:
        return described.select(F.col("id").alias(id_column), F.lit(0.5).alias("score"))
    weights = _ridge(list(sums.values()), penalty)
    others = {k: _ridge([v for j, v in sums.items() if j != k] or [sums[k]], penalty) for k in sums}

    def score(batches: Iterator[pa.RecordBatch], fold: int | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = features(_matrix(batch.column(1))) @ (weights if fold is None else others[fold])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw)], [batch.schema.names[0], "score"])

    unseen = [
        train.where(F.col("fold") == k).select("label", "stats").mapInArrow(lambda b, k=k: score(b, k), "label int, score double")
        for k in sums
    ]
    seen = unseen[0] if len(unseen) == 1 else unseen[0].union(unseen[1])
    curve = isotonic(seen.select("score", "label"), unlabelled=0.5)
    scored = described.mapInArrow(score, f"id {kind}, score double")
    return calibrated(scored, curve).withColumnRenamed("id", id_column)
