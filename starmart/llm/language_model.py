"""Scoring texts with a hidden Markov language model trained on the corpus itself.

Latent states emit words; Baum-Welch learns them from expected counts that
every task sums over its own documents.  The most frequent words have a chance
of their own in each state.  All others share classes by their endings: a
state emits the class, and within a class a word's chance follows its count in
the training texts, which lies in a table that grows with the corpus and is
joined, not broadcast.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.hmm import Counts, expected_counts, first_model, fitted, log10_likelihoods
from starmart.llm.storage import stored
from starmart.llm.tokens import slices

END = b"\n"  # the token after a text's last word; no word holds a line break
FREQUENT = 50_000  # words with chances of their own
CLASSES = 512
_FLUSH = 500_000  # counts that a task holds before it passes them on
_CHUNK = 4_096  # symbols whose counts travel together


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z, and the end."""
    return [*text.lower().split(), END] if text else [END]


def _class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


def word_counts(texts: DataFrame) -> DataFrame:
    """(``word``, ``count``) over the binary texts in the only column."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "count"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(tokens(text))
                if len(counts) > _FLUSH:
                    yield out()
                    counts.clear()
        yield out()

    return texts.mapInArrow(rows, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _symbols(rows: DataFrame, shared: Broadcast) -> DataFrame:
    """Texts as symbols, with what the frequent words alone add to the results, and the rare words to look up."""
    kind = rows.schema["id"].dataType.simpleString()
    fields = "symbols binary, n_tokens bigint, frequent bigint, base double, shares double, rare array<binary>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, sizes = shared.value
        logs = np.log10(counts + 1)
        for batch in slices(batches):
            columns: list[list] = [[] for _ in range(6)]
            for text in batch.column(2).to_pylist():
                words = tokens(text)
                found = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
                places = np.flatnonzero(found < 0)
                rare = [words[i] for i in places.tolist()]
                classes = np.fromiter(map(_class, rare), np.int64, len(rare))
                base = float(logs[found[found >= 0]].sum())
                found[places] = len(known) + classes
                values = (found.astype(np.uint16).tobytes(), len(words), len(words) - len(rare), base, float(-np.log10(sizes[classes]).sum()), rare)
                for column, value in zip(columns, values):
                    column.append(value)
            types = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["id", "held_out", *(f.split()[0] for f in fields.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names)

    return rows.mapInArrow(encode, f"id {kind}, held_out boolean, {fields}")


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = column.to_pylist()
    return np.frombuffer(b"".join(data), np.uint16).astype(np.int64), np.fromiter((len(x) // 2 for x in data), np.int64, len(data))


def _summed(parts: DataFrame, *keys: Column) -> DataFrame:
    """Vectors of equal length added up by ``chunk`` and ``keys``."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v, np.float32).astype(float) for v in table.column("sums").to_pylist())
        sums = pa.array([total.astype(np.float32).tobytes()], pa.binary())
        return table.slice(0, 1).select(["chunk", "part"]).append_column("sums", sums)

    return parts.groupBy("chunk", *keys).applyInArrow(add, "chunk int, part int, sums binary")


def _pass(train: DataFrame, model: Broadcast, symbols: int, states: int, groups: int) -> Counts:
    """Expected counts over all training texts, added up within ``groups`` of tasks first, so that no task gets those of all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in slices(batches, 500):
            found = expected_counts(model.value, *_sequences(batch.column(0)))
            total = found if total is None else total + found
        if total is not None:
            flat = np.vstack([total.start, total.moves, total.emits]).astype(np.float32)
            chunks = [flat[i : i + _CHUNK].tobytes() for i in range(0, len(flat), _CHUNK)]
            part = zlib.crc32(chunks[0]) % groups
            columns = [pa.array(range(len(chunks)), pa.int32()), pa.array([part] * len(chunks), pa.int32()), pa.array(chunks)]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "part", "sums"])

    parts = train.select("symbols").mapInArrow(count, "chunk int, part int, sums binary")
    sums = _summed(_summed(parts, F.col("part"))).orderBy("chunk").select("sums").collect()
    flat = np.frombuffer(b"".join(r[0] for r in sums), np.float32).astype(float).reshape(-1, states) if sums else np.zeros((1 + states + symbols, states))
    return Counts(flat[0], flat[1 : 1 + states], flat[1 + states :])


def text_scores(
    docs: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text: str = "text",
    states: int = 8,
    passes: int = 8,
    frequent: int = FREQUENT,
) -> DataFrame:
    """Log10 probabilities of every whole text under a model learned from the texts that aren't ``held_out``.

    Returns (id, ``held_out``, ``n_tokens``, ``n_known``: tokens that occur in
    the training texts, ``train_tokens``, ``base_score``: by single words with
    one added to each count, ``score``: by the hidden Markov model).  NULL and
    empty texts consist of the end alone.  A NULL in ``held_out`` counts as false.
    Each of the ``passes`` of training goes over all training texts.  ``frequent``
    is the number of words with a chance of their own in each state.
    """
    if frequent + CLASSES > 65_536:
        raise ValueError(f"at most {65_536 - CLASSES} frequent words can be told apart, not {frequent}")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("binary").alias("text"))
    counts = stored(word_counts(rows.where(~F.col("held_out")).select("text")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(frequent).collect()
    least = top[-1]["count"] if len(top) == frequent else 0  # words as frequent as the last one are rare ones, too
    top = [r for r in top if r["count"] > least]
    ending = F.crc32(F.expr("substring(word, -3, 3)")) % CLASSES
    shared = dict((k, n) for k, n in counts.where(F.col("count") <= least).groupBy(ending).agg(F.sum(F.col("count") + 1)).collect())
    usual = np.array([*(r["count"] for r in top), *(shared.get(k, 0) for k in range(CLASSES))], float)
    sizes = np.array([shared.get(k, 0) + 1.0 for k in range(CLASSES)])
    known = {bytes(r["word"]): i for i, r in enumerate(top)}
    coded = _symbols(rows, spark.sparkContext.broadcast((known, usual[: len(top)], sizes)))
    coded = stored(coded.withColumn("place", F.monotonically_increasing_id()), "symbols")

    train, usual = coded.where(~F.col("held_out")), (usual + 0.5) / (usual + 0.5).sum()
    model = first_model(usual, states)
    tasks = train.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(model)
        model = fitted(_pass(train, shared, len(usual), states, groups=1 + int(tasks**0.5)), usual)
    final = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            likely = log10_likelihoods(final.value, *_sequences(batch.column("symbols")))
            yield batch.drop_columns(["symbols"]).append_column("model", pa.array(likely))

    kept = coded.drop("rare").schema.simpleString()[7:-1].replace("symbols:binary,", "").replace(":", " ")
    scored = coded.drop("rare").mapInArrow(score, f"{kept}, model double")
    words = coded.select("place", F.explode("rare").alias("word"))
    found = words.join(counts.where(F.col("count") <= least), "word")
    extra = found.groupBy("place").agg(F.count("word").alias("found"), F.sum(F.log10(F.col("count") + 1)).alias("logs"))
    none = F.lit(0.0)
    return scored.join(extra, "place", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("frequent") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", none) - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("model") + F.col("shares") + F.coalesce("logs", none)).alias("score"),
    )
