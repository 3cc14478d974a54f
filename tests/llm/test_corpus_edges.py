"""Corpus operators on layouts, repetitions and odd tables that real corpora hold; all texts are made up."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hmm
from starmart.llm.contamination import Benchmark, contaminated, tiles, tiles_of_repetitive, window_hashes, words_of
from starmart.llm.jobs import tokenizer_file
from starmart.llm.language_model import text_scores
from starmart.llm.pages import main_text, with_main_text
from starmart.llm.quality import quality_scores
from starmart.llm.tokens import with_token_counts
from starmart.llm.toxicity import toxicity_scores
from starmart.llm.vectors import nearest_neighbours

ARTICLE = "<h1>Title</h1>" + "".join(f"<p>Paragraph {i} tells more about the matter at hand, in full sentences.</p>" for i in range(8))
BESIDE = (
    "<div class=sidebar><h3>About</h3><p>Some words on the author of this blog.</p></div><nav><a href=/>Home</a></nav>"
    "<div class=comment-list><article><p>I liked it very much, thanks for that.</p></article></div>"
)


@pytest.mark.parametrize("around", [
    "<div class='content-sidebar-wrap'>%s</div>",
    "<div class='page has-sidebar'>%s</div>",
    "<div class='post social-science'>%s</div>",
    "<div class='post comments-open'>%s</div>",
    "<form action=/>%s</form>",
    "<main><div class=has-sidebar><div class=content-sidebar-wrap>%s</div></div></main>",
])
def test_layouts_named_like_a_sidebar_keep_their_article(around):
    text = main_text(f"<body>{ARTICLE}</body>")
    assert text.startswith("Title Paragraph 0") and text.endswith("sentences.")
    for inner in (ARTICLE, f"<div class=text>{ARTICLE}</div>{BESIDE}"):
        assert main_text(f"<body><header><a href=/>Site</a></header>{around % inner}<footer>Imprint</footer></body>") == text


def plain_tiles(item, doc, shortest):
    """Greedy string tiling as defined: compare every pair of places, mark the longest free match, repeat."""
    used, taken, covered = [False] * len(item), [False] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i, j in itertools.product(range(len(item)), range(len(doc))):
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and not used[i + n] and not taken[j + n]:
                n += 1
            best = max(best, (n, i - j, -i))
        n, i = best[0], -best[2]
        if n < shortest:
            return covered
        for k in range(n):
            used[i + k] = taken[i - best[1] + k] = True
        covered += n


def test_tiles_match_a_plain_comparison_of_all_places():
    rnd = random.Random(2)
    for kinds in (1, 2, 3, 6) * 15:
        item, doc = ([rnd.randrange(kinds) for _ in range(rnd.randrange(3, most))] for most in (14, 40))
        a, b = np.array(item), np.array(doc)
        hashes = window_hashes(b, 3)
        pairs = np.argwhere(window_hashes(a, 3)[:, None] == hashes[None, :])
        found = tiles(a, b, pairs, 3)
        assert sum(t[2] for t in found) == plain_tiles(item, doc, 3)
        assert found == tiles_of_repetitive(a, b, hashes, 3, most=7)


def test_very_repetitive_texts_are_compared_whole():
    text = b"same " * 100_000 + b"one two three four five six seven"
    found = {m[0]: m[2] for m in Benchmark([(1, b"same " * 60), (2, b"four five six seven one two"), (3, b"six, seven")], 5).matches(text, 0.8)}
    assert found == {1: 60, 3: 2} and words_of(b"- six, ...") == [b"six"]


def test_expected_counts_match_a_sum_over_all_paths():
    model = hmm.first_model(np.full(3, 1 / 3), states=2)
    symbols, lengths = np.array([0, 2, 1, 1, 2, 0, 0]), np.array([4, 3])
    start, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for part in (symbols[:4], symbols[4:]):
        chances = {}
        for path in itertools.product(range(2), repeat=len(part)):
            steps = [model.moves[a, b] for a, b in zip(path, path[1:])]
            chances[path] = np.prod([model.start[path[0]], *steps, *(model.emits[s, k] for s, k in zip(part, path))])
        for path, chance in chances.items():
            share = chance / sum(chances.values())
            start[path[0]] += share
            for a, b in zip(path, path[1:]):
                moves[a, b] += share
            for s, k in zip(part, path):
                emits[s, k] += share
    got = hmm.expected_counts(model, symbols, lengths)
    assert np.allclose(got.start, start) and np.allclose(got.moves, moves) and np.allclose(got.emits, emits)


def test_long_sequences_are_counted_like_whole_ones(monkeypatch):
    rnd = np.random.default_rng(1)
    lengths = np.array([700, 3, 1, 193, 192, 1000])
    symbols = rnd.integers(0, 30, lengths.sum())
    model = hmm.first_model(np.full(30, 1 / 30), states=4)
    cut = hmm.expected_counts(model, symbols, lengths)
    monkeypatch.setattr(hmm, "_SEGMENT", 10_000)
    whole = hmm.expected_counts(model, symbols, lengths)
    assert cut.moves.sum() == pytest.approx((lengths - 1).sum())
    assert np.allclose(cut.moves, whole.moves, atol=0.05) and np.allclose(cut.emits, whole.emits, atol=0.05)


def test_repeated_query_rows_are_answered_once(spark):
    rnd = np.random.default_rng(5)
    rows = [(i, list(map(float, v))) for i, v in enumerate(rnd.normal(size=(60, 8)))]
    once, twice = (
        nearest_neighbours(spark.createDataFrame(r, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0, count=5).collect()
        for r in (rows, rows + rows[:1] * 3)
    )
    assert sorted(once) == sorted(twice) and len(once) == 5


def test_empty_tables_and_clashing_names(spark):
    """A table without rows gives a result without rows; columns named like those used inside do no harm."""
    schema = "doc_id bigint, text string, id int, word string, place int, part int, page string, _ int"
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    benchmark = spark.createDataFrame([(1, "a few words that are not in any text")], "item_id bigint, text string")
    for rows in ([], [(1, "a short text", 1, "w", 2, 3, "p", 4), (None, None, None, None, None, None, None, None)]):
        docs = spark.createDataFrame(rows, schema)
        results = [
            text_scores(docs, held_out=F.lit(False), states=2, passes=2),
            with_token_counts(docs, tokenizer_file()),
            with_main_text(docs, html="text", name="main"),
            toxicity_scores(docs, labels.select("doc_id", "toxic")),
            quality_scores(docs, labels.select("doc_id", "quality")),
        ]
        assert [r.count() for r in results] == [len(rows)] * 5
        assert contaminated(docs, benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>, part int, size int")
    assert nearest_neighbours(vectors, F.col("vec_id") == 0).count() == 0
