"""Documents that hold passages of a benchmark, found by greedy string tiling.

A benchmark item and a document that share a run of words are compared by
tiles: the longest run that both have in common is marked in both, then the
longest among the words still unmarked, and so on until none of at least
``shortest`` words is left.  The share of the item's words under tiles shows
how much of it the document gives away, in whatever order its parts stand.
Runs are found by Karp-Rabin hashes of word windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import forget_encoder

#: Bytes of benchmark text that are broadcast and searched for at a time.
BLOCK_BYTES = 32_000_000
_REMEMBERED = 500_000
_PAIRS = 1_000_000  # common windows of a document and the benchmark that are held at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_EDGES = b".,;:!?\"'()[]{}<>*|#&%$_-"


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z, without punctuation at their ends."""
    return [w for w in (x.strip(_EDGES) for x in text.lower().split()) if w] if text else []


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` words."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        out = out * _BASE + ids[k : k + len(out)].astype(np.uint64)
    return out


def _longest(pairs: np.ndarray, shortest: int) -> tuple[int, int, int]:
    """The longest run (place in the item, place in the document, words); ties go to the smallest distance of the places."""
    diagonal = pairs[:, 1] - pairs[:, 0]
    order = np.lexsort((pairs[:, 0], diagonal))
    pairs, diagonal = pairs[order], diagonal[order]
    starts = np.flatnonzero(np.append(True, (np.diff(diagonal) != 0) | (np.diff(pairs[:, 0]) != 1)))
    lengths = np.diff(np.append(starts, len(pairs)))
    best = int(np.argmax(lengths))
    i, j = pairs[starts[best]].tolist()
    return i, j, int(lengths[best]) + shortest - 1


def _unmarked(pairs: np.ndarray, tile: tuple[int, int, int], shortest: int) -> np.ndarray:
    """The windows that share no word with a tile."""
    i, j, size = tile
    free = (pairs[:, 0] + shortest <= i) | (pairs[:, 0] >= i + size)
    return pairs[free & ((pairs[:, 1] + shortest <= j) | (pairs[:, 1] >= j + size))]


def tiles(item: np.ndarray, doc: np.ndarray, pairs: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the item, place in the document, words), longest first.

    ``pairs`` has a row (place in the item, place in the document) for every
    window of ``shortest`` words that both have in common.
    """
    found = []
    while len(pairs):
        i, j, size = tile = _longest(pairs, shortest)
        if np.array_equal(item[i : i + size], doc[j : j + size]):
            found.append(tile)
        pairs = _unmarked(pairs, tile, shortest)
    return found


def tiles_of_repetitive(item: np.ndarray, doc: np.ndarray, hashes: np.ndarray, shortest: int, most: int) -> list[tuple[int, int, int]]:
    """The same tiles, with only about ``most`` common windows in memory at a time.

    ``hashes`` are those of the document's windows.  Each tile is found by
    going through the document in parts, which overlap by the item's length so
    that every run lies whole in one of them.
    """
    own = window_hashes(item, shortest)
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    low, high = (np.searchsorted(ranked, hashes, side) for side in ("left", "right"))
    places = np.flatnonzero(high > low)
    low, counts = low[places], (high - low)[places]
    ends = np.cumsum(counts)
    marked: list[tuple[int, int, int]] = []
    found = []
    while True:
        best, start = None, 0
        while start < len(places):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + most)))
            upto = int(np.searchsorted(places, places[end - 1] + len(own), side="right"))
            times = counts[start:upto]
            inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            pairs = np.column_stack([order[np.repeat(low[start:upto], times) + inner], np.repeat(places[start:upto], times)])
            for tile in marked:
                pairs = _unmarked(pairs, tile, shortest)
            if len(pairs):
                tile = _longest(pairs, shortest)
                best = min(best or tile, tile, key=lambda t: (-t[2], t[1] - t[0], t[0]))
                if best[2] == len(item):  # no later one can come before it
                    break
            start = end
        if best is None:
            return found
        i, j, size = best
        if np.array_equal(item[i : i + size], doc[j : j + size]):
            found.append(best)
        marked.append(best)


class Benchmark(dict):
    """Benchmark items as word ids, with an index of their windows; maps words of documents to ids, -1 if unknown."""

    def __init__(self, items: list[tuple[int, bytes]], shortest: int):
        super().__init__()
        self.known: dict[bytes, int] = {}
        self.shortest = shortest
        self.short: dict[int, list[int]] = {}  # items that are shorter than a run, by their number of words
        self.items, hashes, owners, places = [], [], [], []
        for name, text in items:
            ids = np.array([self.known.setdefault(w, len(self.known)) for w in words_of(text)], np.int64)
            own = window_hashes(ids, shortest)
            hashes.append(own)
            owners.append(np.full(len(own), len(self.items)))
            places.append(np.arange(len(own)))
            if 0 < len(ids) < shortest:
                self.short.setdefault(len(ids), []).append(len(self.items))
            self.items.append((name, ids))
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners, self.places = (np.concatenate([np.zeros(0, np.int64), *x])[order] for x in (owners, places))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        bare = word.strip(_EDGES)
        self[word] = out = self.known.get(bare, -1) if bare else -2
        return out

    def matches(self, text: bytes | None, least: float) -> Iterator[tuple[int, int, int, int, int, int]]:
        """(item, item's words, words under tiles, tiles, first and last place in the text) of each item given away."""
        words = text.lower().split() if text else []
        doc = np.fromiter((self[w] for w in words), np.int64, len(words))
        doc = doc[doc != -2]  # words of punctuation alone
        for size, owners in self.short.items():
            yield from self._whole(doc, size, owners)
        hashes = window_hashes(doc, self.shortest)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        if not len(at):
            return
        counts = (high - low)[at]
        if counts.sum() > _PAIRS:
            runs = np.unique(np.column_stack([low[at], high[at]]), axis=0)
            for owner in np.unique(np.concatenate([np.unique(self.owners[a:b]) for a, b in runs])):
                name, item = self.items[owner]
                yield from self._judged(name, item, tiles_of_repetitive(item, doc, hashes, self.shortest, _PAIRS), least)
            return
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        entry, place = np.repeat(low[at], counts) + inner, np.repeat(at, counts)
        owner = self.owners[entry]
        order = np.argsort(owner, kind="stable")
        owner, entry, place = owner[order], entry[order], place[order]
        borders = np.append(np.flatnonzero(np.append(True, np.diff(owner) != 0)), len(owner))
        for a, b in zip(borders, borders[1:]):
            name, item = self.items[owner[a]]
            marked = tiles(item, doc, np.column_stack([self.places[entry[a:b]], place[a:b]]), self.shortest)
            yield from self._judged(name, item, marked, least)

    def _whole(self, doc: np.ndarray, size: int, owners: list[int]) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Short items that the document holds whole, each at its first place."""
        hashes, places = np.unique(window_hashes(doc, size), return_index=True)
        for name, item in (self.items[k] for k in owners):
            at = np.searchsorted(hashes, window_hashes(item, size)[0])
            if at < len(hashes) and np.array_equal(doc[places[at] : places[at] + size], item):
                yield name, size, size, 1, int(places[at]), int(places[at]) + size

    @staticmethod
    def _judged(name: int, item: np.ndarray, marked: list[tuple[int, int, int]], least: float) -> Iterator[tuple[int, int, int, int, int, int]]:
        covered = sum(t[2] for t in marked)
        if marked and covered >= least * len(item):
            yield name, len(item), covered, len(marked), min(t[1] for t in marked), max(t[1] + t[2] for t in marked)


_RESULT = "item_id bigint, item_words int, covered_words int, tiles int, first_word int, end_word int"


def _blocks(benchmark: DataFrame, item_column: str, text: str) -> Iterator[list[tuple[int, bytes]]]:
    items = benchmark.select(F.col(item_column).cast("bigint").alias("item"), F.col(text).cast("binary").alias("text"))
    items = items.where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for k in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k).collect()]


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    shortest: int = 5,
    least: float = 0.8,
) -> DataFrame:
    """A row for each document and benchmark item of which at least the share ``least`` lies under tiles.

    Items of fewer than ``shortest`` words match where they occur whole.
    Texts that are NULL or without words never match.  The benchmark is
    searched for in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("binary").alias("text"))
    result = spark.createDataFrame([], f"id {kind}, {_RESULT}")
    for items in _blocks(benchmark, item_column, item_text):
        shared = spark.sparkContext.broadcast(items)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            forget_encoder()
            index = Benchmark(shared.value, shortest)
            names = ["id", *(x.split()[0] for x in _RESULT.split(", "))]
            types = [pa.int64(), *[pa.int32()] * 5]
            for batch in batches:
                found = [(i, *m) for i, t in enumerate(batch.column(1).to_pylist()) for m in index.matches(t, least)]
                if found:
                    at, *columns = zip(*found)
                    ids = batch.column(0).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns, types))], names)

        result = result.union(texts.mapInArrow(rows, f"id {kind}, {_RESULT}"))
    return result.withColumn("coverage", F.col("covered_words") / F.col("item_words")).withColumnRenamed("id", id_column)
