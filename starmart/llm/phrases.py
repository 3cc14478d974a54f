"""Phrases of two and three words that occur together more often than chance.

Candidates grow from left to right: words are counted first, then pairs of
frequent words, then triples that continue a promising pair.  A triple scores
at most the share of its first word's occurrences that its first two words
have, so pairs are opened best first, and only as many as settle the best
phrases of each language.

Each step reads all texts and sends partial counts per slice of text.  What a
task must know of earlier counts are tables of fixed size, indexed by hashes:
a collision only makes it count a phrase in vain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Bits of a table of known words or pairs, as a power of two; 8 MB each.
_TABLE_BITS = 26
_SLICE_BYTES = 1_000_000
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD, _BLANK, _BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[[0x09, 0x20]] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
#: Stands for all words in the counts; no word is empty.
_ALL_WORDS = ""


@dataclass
class Words:
    """The words of some texts in order, each different one stored once."""

    names: pa.StringArray
    ids: np.ndarray
    piece: np.ndarray  # words of one piece have the same number
    lang: np.ndarray
    langs: pa.Array

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.names.to_pylist()), np.uint64, len(self.names))


def words_of(langs: pa.Array, texts: pa.StringArray) -> Words:
    """Words between blanks, A-Z as a-z, in pieces that end at punctuation and line breaks."""
    texts = pc.fill_null(texts, "")
    limits = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[limits[0] : limits[-1]]
    limits = limits - limits[0]
    kind = _KIND[data]
    border = kind == _BREAK
    border[limits[:-1][limits[:-1] < len(data)]] = True
    inside = kind == _WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | border[1:]
    starts = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    langs = langs.dictionary_encode()
    doc = np.searchsorted(limits, starts, "right") - 1
    return Words(
        words.dictionary,
        words.indices.to_numpy().astype(np.int64),
        np.cumsum(border, dtype=np.int32)[starts],
        langs.indices.to_numpy()[doc].astype(np.int64),
        langs.dictionary,
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``_SLICE_BYTES`` of text; a longer text is a batch of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + _SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def _known(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _word_places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _word_places(first * _FIRST + second * _SECOND)


def _counted(words: Words, parts: list[np.ndarray], at: np.ndarray) -> pa.RecordBatch:
    """How often the words ``parts``, joined by spaces, occur at the places ``at``."""
    key, size, heads = words.lang[at], len(words.names), None
    for i, part in enumerate(parts):
        if i == 2:
            heads, key = np.unique(key, return_inverse=True)  # else the numbers could get too large
        key = key * size + part
    key, counts = np.unique(key, return_counts=True)
    found = []
    for i in reversed(range(len(parts))):
        key, part = np.divmod(key, size)
        found.insert(0, words.names.take(pa.array(part)))
        if i == 2:
            key = heads[key]
    phrases = pc.binary_join_element_wise(*found, " ") if len(found) > 1 else found[0]
    return pa.RecordBatch.from_arrays([words.langs.take(pa.array(key)), phrases, pa.array(counts)], ["lang", "phrase", "n"])


def _count(docs: DataFrame, counts: Callable[[Words], Iterator[pa.RecordBatch]]) -> DataFrame:
    """The total of the partial counts (lang, phrase, n) that ``counts`` makes of the words of each slice of text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = words_of(batch.column(0), batch.column(1).cast(pa.string()))
            if len(words.ids):
                yield from counts(words)

    return docs.mapInArrow(rows, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _table(phrases: DataFrame) -> np.ndarray:
    """A table with a bit set for each word or pair in the column ``phrase``, of the same size for however many."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [phrase.split(" ") for phrase in batch.column(0).to_pylist()]
            hashes = [np.fromiter((xxhash.xxh64_intdigest(x[i]) for x in parts), np.uint64, len(parts)) for i in range(len(parts[0]) if parts else 0)]
            if hashes:
                made = _pair_places(*hashes) if len(hashes) == 2 else _word_places(*hashes)
                yield pa.RecordBatch.from_arrays([pa.array(made)], ["place"])

    bits = phrases.select("phrase").mapInArrow(places, "place bigint")
    blocks = bits.groupBy(F.shiftright("place", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits"))
    table = np.zeros((1 << _TABLE_BITS - 15, 4096), np.uint8)
    for block, found in blocks.toLocalIterator():
        table[block] = np.frombuffer(found, np.uint8)
    return table.reshape(-1)


def _word_counts(words: Words) -> Iterator[pa.RecordBatch]:
    every = np.arange(len(words.ids))
    yield _counted(words, [words.ids], every)
    langs, counts = np.unique(words.lang, return_counts=True)
    names = pa.array([_ALL_WORDS] * len(langs), pa.string())
    yield pa.RecordBatch.from_arrays([words.langs.take(pa.array(langs)), names, pa.array(counts)], ["lang", "phrase", "n"])


def _pair_counts(frequent) -> Callable[[Words], Iterator[pa.RecordBatch]]:
    def counts(words: Words) -> Iterator[pa.RecordBatch]:
        known = _known(frequent.value, _word_places(words.hashes()))[words.ids]
        at = np.flatnonzero((words.piece[1:] == words.piece[:-1]) & known[1:] & known[:-1])
        if len(at):
            yield _counted(words, [words.ids[at], words.ids[at + 1]], at)

    return counts


def _triple_counts(tables) -> Callable[[Words], Iterator[pa.RecordBatch]]:
    """Counts of triples of known pairs, if the first pair is open or the second one has to be settled."""

    def counts(words: Words) -> Iterator[pa.RecordBatch]:
        known, opened, unsettled = tables.value
        hashes = words.hashes()[words.ids]
        at = np.flatnonzero(words.piece[2:] == words.piece[:-2])
        pairs = _pair_places(hashes[:-1], hashes[1:])
        at = at[_known(known, pairs[at]) & _known(known, pairs[at + 1])]
        at = at[_known(opened, pairs[at]) | _known(unsettled, pairs[at + 1])]
        if len(at):
            yield _counted(words, [words.ids[at], words.ids[at + 1], words.ids[at + 2]], at)

    return counts


def _scored(phrases: DataFrame, counts: DataFrame, length: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) of phrases of ``length`` words by their weakest cut.

    Products are decimals of 38 digits, exact for counts below 10 ** 14.
    """
    words = F.split("phrase", " ")
    cuts = [
        F.struct(
            F.lit(k).alias("k"),
            F.array_join(F.slice(words, 1, k), " ").alias("first"),
            F.array_join(F.slice(words, k + 1, length), " ").alias("rest"),
        )
        for k in range(1, length)
    ]
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array(*cuts)).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    a, left, right = (f"cast({name} as decimal(14, 0))" for name in "alr")
    score = F.expr(f"({a} * {a} * 1000000) div ({left} * {right})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _least_open(pairs: DataFrame, count: int) -> DataFrame:
    """(lang, least): the score of the ``count``-th best pair of each language, 0 if it has fewer."""
    scores = pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))  # at most a million for each language
    so_far = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reached = scores.withColumn("so_far", so_far).where(F.col("so_far") >= count)
    return pairs.select("lang").distinct().join(reached.groupBy("lang").agg(F.max("score").alias("least")), "lang", "left").fillna(0, "least")


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank, found in parts of a language before the whole."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.hash("phrase"), F.lit(64))
    for keys in (["lang", part], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return phrases.withColumn("rank", F.col("rank").cast("bigint"))


def collocations(docs: DataFrame, top: int = 2000, at_least: int = 10, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; a NULL text is empty, a NULL lang ``und``, and
    repeated rows count again.  Texts are cut at ``.,;:!?`` and line breaks,
    and into words at spaces and tabs; A-Z count as a-z.  ``a`` is how often a
    phrase occurs, at least ``at_least`` times, ``l`` and ``r`` how often its
    parts at the weakest cut do, ``n`` how many words the language has, and
    ``score`` a * a / (l * r) in millionths.  A pair is left out if a triple
    around it has ``covered`` percent of its occurrences or more.  Equal
    scores rank by ``a``, then in byte order.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    enough = F.col("n") >= at_least
    words = stored(_count(texts, _word_counts).where(enough | (F.col("phrase") == _ALL_WORDS)), "word-counts")
    frequent = spark.sparkContext.broadcast(_table(words.where(F.col("phrase") != _ALL_WORDS)))
    pairs = stored(_count(texts, _pair_counts(frequent)).where(enough), "pair-counts")
    scores = stored(_scored(pairs, words, 2), "pair-scores")
    known, opened = _table(pairs), 10 * top
    while True:
        frontier = scores.join(stored(_least_open(scores, opened), "open-pairs"), "lang")
        unsettled = frontier.where("score >= least")
        # A triple has no more occurrences than its first pair, and its last two words have no fewer than the triple.
        extended = frontier.where("cast(a as decimal(14, 0)) * 1000000 >= cast(least as decimal(7, 0)) * cast(l as decimal(14, 0))")
        tables = spark.sparkContext.broadcast((known, _table(extended), _table(unsettled)))
        triples = stored(_count(texts, _triple_counts(tables)).where(enough), "triple-counts")
        parts = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
        longer = triples.select("lang", F.explode(parts).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        alone = unsettled.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a").drop("longer")
        grown = _scored(triples, words.unionByName(pairs), 3).join(frontier.select("lang", "least").distinct(), "lang").where("score >= least")
        settled = stored(alone.unionByName(grown), "phrases")
        counts = settled.groupBy("lang").agg(F.count("*").alias("n"))
        short = frontier.where("least > 0").select("lang").distinct().join(counts, "lang", "left").where(F.coalesce("n", F.lit(0)) < top)
        if short.isEmpty():
            break
        opened *= 10
    total = words.where(F.col("phrase") == _ALL_WORDS).select("lang", "n")
    return _best(settled, top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
