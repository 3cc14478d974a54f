"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint holds, for each of 64 bits, whether more than half of
its word shingles' hashes have that bit set.  Two fingerprints are linked when
few bits differ.  To find the links without comparing all pairs, a fingerprint
is cut into segments: if at most ``d`` bits differ in total, some segment
differs in at most ``d // segments`` bits.  So every fingerprint looks up, for
each of its segments, all values within that small Hamming ball, and the
complete distance of each match is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import stored
from starmart.llm.tokens import forget_encoder

BITS = 64
_SLICE = 1 << 15  # shingle hashes whose bits are unpacked at a time


def fingerprint(text: bytes | None, words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles, as an unsigned integer.

    A-Z count as a-z, words are separated by ASCII white space, repeated
    shingles count each time.  A text with fewer words is one shingle; one
    without words (or None) has the fingerprint 0.
    """
    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), seed)
    joined = memoryview(b" ".join(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    total = len(tokens) - words + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, _SLICE):
        to = min(total, at + _SLICE)
        spans = zip(starts[at:to].tolist(), ends[at + words - 1 : to + words - 1].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def with_fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """(id, ``fingerprint`` as a signed 64-bit integer) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        for batch in batches:
            marks = [fingerprint(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "fingerprint"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    return texts.mapInArrow(rows, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_column)


def _segments(count: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment; the widths differ by one at most."""
    borders = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(borders, borders[1:])]


def _value(mark: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(mark, low).bitwiseAND(F.lit((1 << width) - 1))


def linked_fingerprints(marks: DataFrame, distance: int, segments: int = 3) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints that differ in at most ``distance`` bits."""
    mark, parts = F.col("fingerprint"), _segments(segments)
    radius = distance // segments
    keyed = [F.struct(F.lit(i).alias("segment"), _value(mark, *p).alias("value")) for i, p in enumerate(parts)]
    table = marks.select(mark.alias("b"), F.inline(F.array(*keyed)))

    def ball(segment: int, low: int, width: int) -> Column:
        """Every value that differs from the segment's in at most ``radius`` bits."""
        flips = [sum(1 << bit for bit in c) for r in range(radius + 1) for c in combinations(range(width), r)]
        value = _value(mark, low, width)
        return F.transform(
            F.lit(flips).cast("array<bigint>"),
            lambda flip: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(flip).alias("value")),
        )

    probes = [ball(i, *part) for i, part in enumerate(parts)]
    lookups = marks.select(mark.alias("a"), F.inline(F.concat(*probes)))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return (
        lookups.alias("l")
        .join(table.alias("t"), (F.col("l.segment") == F.col("t.segment")) & (F.col("l.value") == F.col("t.value")) & near)
        .select("a", "b")
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4, segments: int = 3
) -> DataFrame:
    """(id, ``fingerprint`` as 16 hex digits, ``component_id``) of every document.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints; a document without near duplicates has its own.  Documents
    without words (empty or NULL) share the fingerprint zero and so one group.
    Rows with a NULL id take part, but never name a group.  Exact copies
    collapse into one fingerprint before any search, so a text repeated in a
    third of the rows is looked up once.
    """
    marks = stored(with_fingerprints(docs, id_column, text, words).withColumnRenamed(id_column, "id"), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    groups = connected_components(linked_fingerprints(distinct, distance, segments))
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, unchanged; repeated rows are near duplicates too."""
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("place")), "documents")
    groups = near_duplicate_groups(rows, "place", f"doc.{text}", words, distance)
    repeats = groups.where("place <> component_id").select("place")
    return rows.join(repeats, "place", "left_anti").select("doc.*")
