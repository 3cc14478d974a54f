"""Corpus operators against brute force, exact round trips and made-up labelled texts, with odd rows."""

import collections
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import hmm
from starmart.llm.contamination import contaminated
from starmart.llm.jobs import tokenizer_file
from starmart.llm.language_model import text_scores
from starmart.llm.mixing import mix
from starmart.llm.pages import main_text, with_main_text
from starmart.llm.quality import quality_scores
from starmart.llm.sequences import read_documents, write_sequences
from starmart.llm.simhash import fingerprint, near_duplicate_groups, one_per_group
from starmart.llm.storage import stored
from starmart.llm.tokens import Encoder, count_in_chunks, with_token_counts
from starmart.llm.toxicity import toxicity_scores
from starmart.llm.vectors import nearest_neighbours

DOCS = "doc_id bigint, text string, source string"
WORDS = "river stone cloud lamp green door under seven walk light paper bird cold train moss".split()
ODD = [None, "", " ", "\n\n", "word", "a\0b c", "  two  spaces ", "é　ü", "long " * 9000]


def prose(rnd, n):
    return " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    plain = [prose(rnd, rnd.randrange(5, 80)) for _ in range(60)]
    return plain + plain[:5] + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "b", "a", "a", "a"][i % 5]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_tokens_are_those_of_the_library(docs, texts):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"):
        path = tokenizer_file(name)
        plain = Encoder(path).ids
        got = {r.doc_id: r.n_tokens for r in with_token_counts(docs, path, huge=500).collect()}
        assert got == {i: len(plain(t or "")) for i, t in enumerate(texts)}


def test_chunks_without_a_common_boundary_are_widened():
    spans = Encoder(tokenizer_file()).spans
    for text in ("x" * 9000, "ab cd " * 2000, " " * 5000, "one " + "y" * 3000 + " two three four"):
        assert count_in_chunks(text, spans, chunk=700, overlap=20) == len(spans(text))


def test_token_files_round_trip(spark, docs, texts, scratch):
    files = write_sequences(docs, scratch, tokenizer_file(), end_id=1, length=64, batch=4)
    got = {r.id: (r.start, r.n_tokens, r.ids_crc32) for r in read_documents(files).collect()}
    plain, start = Encoder(tokenizer_file()).ids, 0
    for i, text in enumerate(texts):
        ids = np.array([*plain(text or ""), 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = write_sequences(docs.limit(0), f"{scratch}/empty", tokenizer_file(), end_id=1)
    assert read_documents(empty).count() == 0


def test_near_duplicate_groups_match_all_pairs(spark, docs, texts):
    marks = [fingerprint(t.encode() if t else None) for t in texts]
    group = list(range(len(marks)))
    for _ in marks:
        group = [min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4) for a in marks]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{m:016x}", group[i]) for i, m in enumerate(marks)}
    kept = one_per_group(docs.union(docs))
    assert kept.count() == len(set(group)) and kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_mix_comes_near_its_targets(docs, texts):
    rows = mix(docs).collect()
    sizes = {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes and sorted(mix(docs).collect()) == sorted(rows)
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        taken[r.source] += r["size"] * r.times
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.times <= 3
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    open_ = [s for s in target if target[s] < 3 * size[s] - 1e-6]
    weights = {"a": 1, "b": 2, None: 3}
    assert len({round(target[s] / weights[s], 6) for s in open_}) == 1
    assert mix(docs.limit(0)).count() == 0


def test_scores_of_the_hidden_markov_model(spark, docs, texts):
    got = {r.doc_id: r for r in text_scores(docs, held_out=F.col("doc_id") % 7 == 2, states=3, frequent=20).collect()}
    split = [[*(t or "").encode().lower().split(), b"\n"] for t in texts]
    counts = collections.Counter(w for i, ws in enumerate(split) if i % 7 != 2 for w in ws)
    total = sum(counts.values())
    for i, words in enumerate(split):
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(words)
        assert got[i].n_known == sum(counts[w] > 0 for w in words) and got[i].score < 0


def test_forward_recursion_matches_a_sum_over_all_paths():
    model = hmm.first_model(np.full(4, 0.25), states=2)
    symbols = np.array([0, 3, 1, 1, 2])
    paths = [[int(b) for b in f"{p:05b}"] for p in range(32)]
    chance = sum(
        np.prod([model.start[p[0]], *(model.moves[a, b] for a, b in zip(p, p[1:])), *(model.emits[s, k] for s, k in zip(symbols, p))])
        for p in paths
    )
    assert hmm.log10_likelihoods(model, symbols, np.array([5]))[0] == pytest.approx(np.log10(chance))


def test_nearest_neighbours_match_brute_force(spark):
    rnd = np.random.default_rng(2)
    data = [list(map(float, v)) for v in rnd.normal(size=(300, 16))]
    data[7], data[8], data[9], data[10] = None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15
    data[21] = data[20]
    vectors = spark.createDataFrame(list(enumerate(data)), "vec_id bigint, embedding array<double>").repartition(4)
    got = collections.defaultdict(list)
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, count=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    usable = [i for i in range(300) if i not in (7, 8, 9, 10)]
    found = 0
    for q in range(0, 300, 20):
        scores = sorted((-float(np.dot(data[i], data[q])), i) for i in usable if i != q)
        found += len(set(got[q]) & {i for _, i in scores[:5]})
    assert found >= 0.9 * 15 * 5


def test_reordered_benchmark_passages_are_found(spark):
    rnd = random.Random(9)
    items = [prose(rnd, 24) for _ in range(6)] + ["too short", None, ""]
    first, second = items[1].split()[:12], items[1].split()[12:]
    rows = [
        (0, prose(rnd, 50) + " " + items[0].upper() + ", " + prose(rnd, 30)),
        (1, " ".join([*second, "and then", *first])),
        (2, " ".join(items[2].split()[:10])),
        (3, prose(rnd, 200) + " too short"),
        (4, None),
        (5, ""),
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = contaminated(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.tiles) for r in found.collect()} == {(0, 0, 1), (1, 1, 2), (3, 6, 1)}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<body><div id=menu><a href=/>Home</a></div><div class=post><h1>Title</h1><p>First &amp; long enough paragraph of text."
        "<p>Second <b>bold</b> one,\n also long.</div><div class=comments><p>A reader wrote very much more than the article "
        "itself, on and on, without an end in sight for anybody.</p></div><footer>Imprint</footer>"
    )
    assert main_text(page) == "Title First & long enough paragraph of text. Second bold one, also long."
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div>" * 3000 + "deep")], "page_id bigint, html string")
    assert [r.text for r in with_main_text(rows).orderBy("page_id").collect()] == [main_text(page), "", "", "deep"]


def test_classifiers_learn_from_labelled_texts(spark):
    """Texts and insults here are made up; the second insult is spelled with look-alike letters."""
    rnd = random.Random(1)
    rows = []
    for i in range(400):
        words, toxic, good = prose(rnd, 60).split(), i % 4 == 0, i % 3 != 0
        if toxic:
            words[5], words[30] = "blorkhead", "bl0rkhеad"
        if not good:
            words = [w for w in words for _ in range(4)]
        rows.append((i, " ".join(words), int(toxic), int(good)))
    rows += [(400, None, None, None), (401, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")
    known = table.where("doc_id % 5 <> 0")
    for score, label, bar in ((toxicity_scores, "toxic", 0.3), (quality_scores, "quality", 0.7)):
        result = {r.doc_id: r.score for r in score(table.select("doc_id", "text"), known.select("doc_id", label)).collect()}
        truth = {r[0]: r[2 if label == "toxic" else 3] for r in rows[:400] if r[0] % 5 == 0}
        assert np.mean([(result[i] >= bar) == bool(y) for i, y in truth.items()]) > 0.95
        assert len(result) == 402 and all(0 <= s <= 1 for s in result.values())
        none = score(table.select("doc_id", "text"), known.select("doc_id", label).limit(0))
        assert none.count() == 402


def test_token_counts_of_many_short_and_some_long_texts(spark):
    rnd = random.Random(3)
    texts = [prose(rnd, 400 if i % 500 == 7 else 3) for i in range(4500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    plain = Encoder(tokenizer_file()).ids
    got = {r.doc_id: r.n_tokens for r in with_token_counts(rows, tokenizer_file(), huge=1000).collect()}
    assert got == {i: len(plain(t)) for i, t in enumerate(texts)}


def test_clean_documents_stay_when_one_of_the_same_id_is_rejected(spark, scratch):
    """Texts, insults and the benchmark item are made up."""
    rnd = random.Random(6)
    item = prose(rnd, 20)
    labelled = [(i, prose(rnd, 40) + " blorkhead" * (i % 2), "a") for i in range(100)]
    clean = [(i, prose(rnd, 40), "a") for i in (None, None, None, 500, 500)]
    toxic = [(i, prose(rnd, 40) + " blorkhead", "a") for i in (None, 500)]
    leaks = [(i, prose(rnd, 10) + " " + item, "a") for i in (None, 500)]
    spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_toxic(spark, stored(spark.createDataFrame(labelled + clean + toxic, DOCS), "documents"), scratch)
    assert {r.text for r in kept.collect()} == {t for _, t, _ in labelled[::2] + clean}
    kept = corpus_pipeline.drop_benchmark_leaks(spark, stored(spark.createDataFrame(clean + leaks, DOCS), "documents"), scratch)
    assert {r.text for r in kept.collect()} == {t for _, t, _ in clean}
    assert kept.columns == ["doc_id", "text", "source"]


def test_mix_splits_rows_with_equal_or_missing_ids(spark):
    rnd = random.Random(8)
    rows = [(None, prose(rnd, 10), "a") for _ in range(300)] + [(None, "the same ten words in each of these many rows", "b")] * 300
    rows += [(i, prose(rnd, 10), "c") for i in range(300)]
    table = spark.createDataFrame(rows, DOCS).repartition(5)
    taken, target = collections.Counter(), {}
    for r in mix(table).collect():
        taken[r.source] += r["size"] * r.times
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 5 for s in "abc")
    got = [collections.Counter(corpus_pipeline.mix_sources(spark, stored(t, "documents"), "").collect()) for t in (table, table.repartition(3))]
    assert got[0] == got[1]


def test_rows_of_different_sources_with_one_id_are_mixed_apart(spark):
    rnd = random.Random(8)
    table = spark.createDataFrame([(i, prose(rnd, 10), s) for i in range(60) for s in "abc"], DOCS)
    table = stored(table, "documents")
    size = collections.Counter(r.source for r in corpus_pipeline.mix_sources(spark, table, "").collect())
    assert size == {"a": 30, "b": 60, "c": 90}
