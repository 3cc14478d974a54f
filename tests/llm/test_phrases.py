"""Collocations against plain counting.  The texts are made up for these tests."""

import collections
import random
import re

import pytest

from starmart.llm.phrases import collocations

DOCS = "doc_id bigint, text string, lang string, n bigint, phrase string"


def counted_plainly(rows, top, at_least, covered):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    found = collections.defaultdict(list)
    longer = collections.Counter()
    for (lang, *words), a in counts.items():
        if len(words) == 3 and a >= at_least:
            for part in (words[:2], words[1:]):
                longer[lang, *part] = max(longer[lang, *part], a)
    for (lang, *words), a in counts.items():
        if len(words) == 1 or a < at_least or (len(words) == 2 and longer[lang, *words] and 100 * longer[lang, *words] >= covered * a):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, rows in found.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])
    }


@pytest.mark.parametrize("top", [2000, 5])
def test_phrases_are_those_of_plain_counting(spark, top):
    rnd = random.Random(top)
    words = "the of Of a river STONE new york city é　ü x\xa0y old green lamp".split(" ")
    fixed = ["New York City", "of the", "kick the bucket", "green  lamp"]
    texts = ["".join(rnd.choice([*words, *fixed]) + rnd.choice([" ", " ", " ", "\t", ". ", ",", "\r\n", "  "]) for _ in range(80)) for _ in range(60)]
    rows = [(t, rnd.choice(["en", "en", "fr", None])) for t in texts]
    rows += rows[:9] + [(None, "en"), ("", None), (" .\n", "fr"), ("a b " * 60_000, "long"), ("one", "alone")]
    docs = spark.createDataFrame([(i, *r, 1, "p") for i, r in enumerate(rows)], DOCS).repartition(5)
    assert {tuple(r) for r in collocations(docs, top).collect()} == counted_plainly(rows, top, 10, 50)


def test_the_search_goes_on_until_enough_phrases_are_settled(spark):
    # The best pairs all lie in triples, so the first pairs to be opened don't give enough phrases.
    rows = [(f"a{i} b{i} c{i} d{i} e{i}. {'f g' if i % 2 else 'g h'}", "en") for i in range(40)] * 12
    docs = spark.createDataFrame([(i, *r, 1, "p") for i, r in enumerate(rows)], DOCS)
    assert {tuple(r) for r in collocations(docs, 3).collect()} == counted_plainly(rows, 3, 10, 50)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
