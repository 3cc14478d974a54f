"""Toxic documents by a weighted lexicon that is learned from labelled ones.

Texts are folded first: lower case, letters of other scripts and digits that
look like Latin letters become those, everything else separates words.  The
lexicon holds beginnings of words, so it covers inflected forms, each with the
log odds of the documents that hold it.  An Aho-Corasick automaton finds all
entries in one pass over the text; where several match, the longest counts,
so a longer phrase with a small weight is an exception.  The sum of weights is
divided by the square root of the text's length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.calibration import TRAINING_ROWS, calibrated, isotonic, training_labels
from starmart.llm.storage import stored
from starmart.llm.tokens import forget_encoder

#: Digits and letters of other scripts, and the Latin letters that they resemble; l and i count as one letter.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "υ": "u", "ι": "i", "κ": "k", "ν": "v", "τ": "t",
}
_SHORTEST, _LONGEST = 4, 12  # letters of a lexicon entry
_FLUSH = 500_000  # counts that a task holds before it passes them on


class _Folding(dict):
    """A table for str.translate that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        letters = unicodedata.normalize("NFKC", chr(code)).lower()
        folded = "".join(LOOKALIKES.get(x, x) for x in letters)
        mark = unicodedata.category(chr(code)) in ("Mn", "Cf")  # accents written apart, invisible characters
        self[code] = out = folded if folded.isalpha() else "" if mark else " "
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> list[str]:
    """The folded words of a text."""
    return unicodedata.normalize("NFC", text).translate(_FOLDING).split() if text else []


def _beginnings(words: list[str]) -> set[str]:
    return {w[:k] for w in set(words) for k in range(_SHORTEST, min(len(w), _LONGEST) + 1)}


def _document_counts(texts: DataFrame, terms: Callable[[list[str]], set[str]]) -> DataFrame:
    """(``term``, ``documents``) over the texts in the only column."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(terms(fold(text)))
                if len(counts) > _FLUSH:
                    yield pa.RecordBatch.from_pydict({"term": list(counts), "documents": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "documents"]
        )

    return texts.mapInArrow(rows, "term string, documents bigint").groupBy("term").agg(F.sum("documents").alias("documents"))


def learn_lexicon(texts: DataFrame, share: float = 0.02, odds: float = 3.0) -> dict[str, float]:
    """Weights of word beginnings that mark toxic documents, from (``text``, ``label``) rows.

    An entry occurs in at least ``share`` of the toxic documents and its log
    odds lie ``odds`` standard errors above zero.  Among beginnings of the same
    words the longest is kept.  A longer one that is far less toxic than the
    entry it extends is kept as an exception.
    """
    sizes = dict(texts.groupBy("label").count().collect())
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    least = max(2, math.ceil(share * bad))
    # At most (beginnings of a document / share) terms occur in so many documents.
    found = _document_counts(texts.where("label = 1").select("text"), _beginnings).where(F.col("documents") >= least)
    toxic = dict(found.collect())
    known = texts.sparkSession.sparkContext.broadcast(frozenset(toxic))
    clean = dict(_document_counts(texts.where("label = 0").select("text"), lambda w: _beginnings(w) & known.value).collect())
    replaced = {t[:-1] for t, n in toxic.items() if n >= 0.9 * toxic.get(t[:-1], math.inf)}
    lexicon: dict[str, float] = {}
    for term in sorted(toxic, key=len):
        p, n = toxic[term] + 0.5, clean.get(term, 0) + 0.5
        weight = math.log(p / (bad + 1) * (good + 1) / n)
        base = next((lexicon[term[:k]] for k in range(len(term) - 1, 0, -1) if term[:k] in lexicon), 0.0)
        marks = weight > 1.5 and weight > odds * math.sqrt(1 / p + 1 / n)
        if (marks and term not in replaced and weight > base + 1) or weight < base - 2:
            lexicon[term] = max(weight, 0.0)
    return lexicon


def automaton(lexicon: dict[str, float], exceptions: tuple[str, ...] = ()) -> ahocorasick.Automaton:
    """Finds lexicon entries at the beginnings of words; ``exceptions`` are phrases that weigh nothing."""
    found = ahocorasick.Automaton()
    for term, weight in (lexicon | {" ".join(fold(x)): 0.0 for x in exceptions}).items():
        found.add_word(" " + term, weight)
    found.make_automaton()
    return found


def density(text: str | None, found: ahocorasick.Automaton) -> float:
    """Weights of the entries in the text over the square root of its length; 0 without any."""
    words = fold(text)
    if not words or not len(found):
        return 0.0
    return sum(weight for _, weight in found.iter_long(" " + " ".join(words))) / math.sqrt(len(words) + 20)


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    exceptions: tuple[str, ...] = (),
    most: int = TRAINING_ROWS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(id, ``keep``, ``score``) of every document: the chance that it is toxic, as the ``labels`` (id, label) mark it.

    NULL and empty texts hold no entry and get the lowest score.  Without any
    labels no document is held toxic.
    """
    known = training_labels(labels, label, id_column, most)
    texts = docs.join(F.broadcast(known), F.col(id_column) == F.col("labelled")).select(F.col(text).alias("text"), "label")
    lexicon = learn_lexicon(texts)
    names = ["id", *keep]
    kinds = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(names, [id_column, *keep]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        found = automaton(lexicon, exceptions)
        for batch in batches:
            *kept, texts = batch.columns
            scores = [density(t, found) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(scores, pa.float64())], [*names, "score"])

    scored = docs.select(F.col(id_column).alias("id"), *keep, F.col(text).alias("text")).mapInArrow(rows, f"{kinds}, score double")
    scored = stored(scored, "toxicity")
    curve = isotonic(scored.join(F.broadcast(known), F.col("id") == F.col("labelled")), unlabelled=0.0)
    return calibrated(scored, curve).withColumnRenamed("id", id_column)
