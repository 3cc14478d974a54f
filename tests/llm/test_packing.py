"""Packed sequences: every piece has its place, without gaps, in hardly more sequences than its tokens need."""

import collections
import random
import zlib

import numpy as np
import pytest

from starmart.llm.jobs import tokenizer_file
from starmart.llm.packing import packed, packing, token_pieces
from starmart.llm.tokens import Encoder

DOCS = "doc_id bigint, text string, piece string, offset double"


def best_fit_count(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("low, high, count", [(1, 64, 900), (1, 9, 300), (17, 40, 900), (33, 64, 50), (5, 5, 1), (64, 64, 7)])
def test_all_pieces_are_packed_well(low, high, count):
    rnd = random.Random(low)
    lengths = [rnd.randint(low, high) for _ in range(count)]
    groups = packing(np.bincount(lengths, minlength=65))
    held = collections.Counter()
    for times, numbers in groups:
        assert times > 0 and sum(n * k for n, k in numbers) <= 64
        for n, k in numbers:
            held[n] += k * times
    assert held == collections.Counter(lengths)
    assert sum(times for times, _ in groups) <= 1.03 * best_fit_count(lengths, 64) + 1


def test_work_does_not_grow_with_the_corpus():
    groups = packing(np.where(np.arange(65), 10**10, 0))
    tokens = sum(range(65)) * 10**10
    assert sum(times for times, _ in groups) <= 1.01 * tokens / 64


def test_documents_keep_their_tokens(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice(["river", "stone", "Lamp!"]) for _ in range(rnd.randrange(60))) for _ in range(80)]
    texts += [None, "", "same text", "same text", "long " * 20_000]
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x", 0.5) for i, t in enumerate(texts)], DOCS).repartition(4)
    pieces = token_pieces(docs, tokenizer_file(), end_id=0, longest=64, with_ids=True)
    rows = packed(pieces, 64).collect()
    plain = Encoder(tokenizer_file()).ids
    assert collections.Counter(r.doc_id for r in rows if r.piece == 0) == collections.Counter(i if i % 9 else None for i in range(len(texts)))
    by_doc = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        if i % 9:
            own = sorted(by_doc[i], key=lambda r: r.piece)
            assert [x for r in own for x in r.ids] == [*plain(text or ""), 0]
            assert [(r.piece, r.start) for r in own] == [(k, 64 * k) for k in range(len(own))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.02 + 1


def test_nothing_to_pack_and_lengths_that_do_not_fit(spark):
    assert packed(token_pieces(spark.createDataFrame([], DOCS), tokenizer_file(), 0, 64), 64).count() == 0
    with pytest.raises(Exception, match="must lie between"):
        packed(spark.createDataFrame([(65,)], "length int"), 64).count()
