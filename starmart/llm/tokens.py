"""Tokenisation with the vocabularies of public tokenizers, exact and in bounded memory."""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose token ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED = 1_000_000
_BOUNDARY = re.compile(r"\S \S+ ")  # a lone space where chunks may be spliced, and the word after it
_SPACE = r"[\s\pZ\x{85}\x{1c}-\x{1f}]"
#: Parts that no safe cut begins or ends: white space alone, doubled at the start, or at the end.
_UNSAFE = rf"^$|^{_SPACE}{_SPACE}|{_SPACE}$"


def _spans(surfaces: Iterator[str]) -> list[tuple[int, int]]:
    return list(pairwise(accumulate(map(len, surfaces), initial=0)))


class Encoder(dict):
    """Encodes texts with one tokenizer file, remembering the ids of each word.

    Tokenizers that split at white space first encode a word alike wherever it
    stands, so a text cut before its lone spaces and line breaks has the ids
    of its parts, one after the other.  Whether a tokenizer does so is read
    from its file; if not, texts are encoded whole.  The dict maps a part, a
    white-space character and a word, to its ids as little-endian 32-bit
    integers, and a part with more white space at its ends, where no safe cut
    lies, to None.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.ids = lambda text: model.encode(text, num_threads=1)
            self.spans = lambda text: _spans(p.surface for p in model.encode(text, return_type="proto").pieces)
            pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
            self.cuts = " " if not any("▁" in p.lstrip("▁") for p in pieces) else ""
            self.lowers, self.special, self.ends = False, [], None
            self.size = model.get_piece_size()
            self.joins = None  # the library itself puts a space before every text
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.size = model.get_vocab_size(with_added_tokens=True)
            self.joins = lambda text: model.encode(text, add_special_tokens=False)
            self.ids = lambda text: model.encode_batch_fast([text], add_special_tokens=False)[0].ids
            self.spans = lambda text: model.encode(text, add_special_tokens=False).offsets
            with open(path, encoding="utf-8") as file:
                settings = json.load(file)
            added = settings.get("added_tokens") or []
            steps = settings.get("normalizer") or {}
            self.lowers = any(step["type"] == "Lowercase" for step in steps.get("normalizers", [steps]) if step)
            self.special = [token["content"] for token in added]
            suffix = settings["model"].get("end_of_word_suffix")
            self.ends = suffix and np.array([(model.id_to_token(i) or "").endswith(suffix) for i in range(self.size)])
            words = model.pre_tokenizer.pre_tokenize_str("a b") if model.pre_tokenizer else []
            safe = len(words) == 2 and not any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in added)
            self.cuts = " \n" if safe else ""

    def _pack(self, text: str) -> bytes:
        return array("I", self.ids(text)).tobytes()

    def _learn_words(self, rest: list[int], names: list[str], found: list) -> list[int]:
        """Encode parts that are single words to the tokenizer, told apart by the tokens that end a word; returns all others."""
        others = []
        for at in range(0, len(rest), 20_000):
            some = rest[at : at + 20_000]
            ids = np.array(self.ids("".join([names[i] for i in some])), np.uint32)
            borders = np.append(0, np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(borders) != len(some) + 1 or borders[-1] != 4 * len(ids):
                others += some
                continue
            packed = ids.tobytes()
            for i, (a, b) in zip(some, pairwise(borders.tolist())):
                found[i] = packed[a:b]
        return others

    def learn(self, parts: pa.StringArray) -> list[bytes | None]:
        """The ids of all different ``parts``; those not yet known are encoded as one text, which is faster than one by one."""
        if len(self) + len(parts) > REMEMBERED:
            self.clear()
        names = parts.to_pylist()
        found = list(map(self.get, names, repeat(0)))
        new = np.flatnonzero(np.fromiter((x == 0 for x in found), bool, len(found)))
        spaced = pc.starts_with(parts, self.cuts[0])
        for space in self.cuts[1:]:
            spaced = pc.or_(spaced, pc.starts_with(parts, space))
        unsafe = pc.match_substring_regex(parts, _UNSAFE).to_numpy(zero_copy_only=False)[new]
        spaced = spaced.to_numpy(zero_copy_only=False)[new]
        for i in new[unsafe].tolist():
            found[i] = None
        for i in new[~unsafe & ~spaced].tolist():  # the first words of texts
            found[i] = self._pack(names[i])
        rest = new[~unsafe & spaced].tolist()
        if not self.joins:
            for i in rest:
                found[i] = self._pack(names[i][1:])
        if self.ends is not None and rest:
            letters = pc.match_substring_regex(parts, r"^\s\pL+$").to_numpy(zero_copy_only=False)
            rest = [i for i in rest if not letters[i]] + self._learn_words([i for i in rest if letters[i]], names, found)
        for at in range(0, len(rest) if self.joins else 0, 20_000):
            some = rest[at : at + 20_000]
            made = self.joins("".join([names[i] for i in some]))
            ids = array("I", made.ids).tobytes()
            begins = np.fromiter(chain.from_iterable(made.offsets), np.int64, len(ids) // 2)[::2]
            sizes = np.fromiter((len(names[i]) for i in some), np.int64, len(some))
            borders = (np.searchsorted(begins, np.append(0, np.cumsum(sizes))) * 4).tolist()
            for i, (a, b) in zip(some, pairwise(borders)):
                found[i] = ids[a:b]
        self.update((names[i], found[i]) for i in new.tolist())
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids begin and end among them.

        NULL counts as an empty text.  The texts are cut into parts and each
        different part is encoded once; a text without safe cuts is encoded whole.
        Where the tokenizer ignores letter case, A-Z are lowered first, as that
        leaves fewer different parts, unless a special token would appear.
        """
        texts = pc.fill_null(texts, "")
        if self.lowers:
            lowered = pc.ascii_lower(texts)
            if not any(pc.any(pc.match_substring(lowered, token)).as_py() for token in self.special):
                texts = lowered
        whole = pc.match_substring(texts, "\0").to_numpy(zero_copy_only=False) | (not self.cuts)
        marked = texts
        for space in self.cuts:
            marked = pc.replace_substring(marked, space, "\0" + space)
        lists = pc.split_pattern(marked, "\0")
        coded = lists.flatten().dictionary_encode()
        parts, which = coded.dictionary, coded.indices.to_numpy()
        borders = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        found = self.learn(parts) if self.cuts else [None] * len(parts)
        unsafe = np.fromiter((x is None for x in found), bool, len(found))
        whole |= np.add.reduceat(np.append(unsafe[which], False), borders[:-1]).astype(bool) if len(borders) > 1 else False
        found = [x or b"" for x in found]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        pool = np.frombuffer(b"".join(found), np.uint32)
        counts = sizes[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        origin = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = pool[np.repeat(origin, counts) + np.arange(ends[-1])]
        limits = ends[borders]
        if whole.any():
            pieces = [
                np.frombuffer(self._pack(texts[i].as_py()), np.uint32) if whole[i] else ids[limits[i] : limits[i + 1]]
                for i in range(len(texts))
            ]
            ids, limits = np.concatenate(pieces), np.cumsum([0, *map(len, pieces)])
        return ids, limits


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made from them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks until :func:`forget_encoder`."""
    return Encoder(path)


def forget_encoder() -> None:
    """Free the words that this worker remembers; tasks that need the memory for something else begin with it."""
    encoder.cache_clear()


def _cut(text: str, start: int, left: list, right: list, low: int, high: int) -> tuple[int, int] | None:
    """A stable boundary in text[low:high] that both encodings share: tokens before it in each.

    ``left`` and ``right`` are token spans of pieces that begin at ``start`` and
    ``low``.  A lone space between two words is where every tokenizer that
    splits at white space starts anew; it counts only if no token of either
    encoding crosses it and both agree on all tokens of the following word.
    """
    begins = [a for a, _ in left], [a for a, _ in right]
    at = text.find(" ", low + 1, high)
    while at > 0:
        after = text.find(" ", at + 1, high)
        if after < 0:
            return None
        if not text[at - 1].isspace() and not text[at + 1].isspace() and not text[after - 1].isspace():
            i, j = bisect_left(begins[0], at - start), bisect_left(begins[1], at - low)
            n, m = bisect_left(begins[0], after - start), bisect_left(begins[1], after - low)
            whole = (not i or left[i - 1][1] <= at - start) and (not j or right[j - 1][1] <= at - low)
            same = [(a + start, b + start) for a, b in left[i:n]] == [(a + low, b + low) for a, b in right[j:m]]
            if whole and same:
                return i, j
        at = after
    return None


def count_in_chunks(text: str, spans, chunk: int = 16_384, overlap: int = 256) -> int:
    """The number of tokens of a huge text, encoded in overlapping chunks.

    ``spans`` gives a text's token spans.  Neighbouring chunks share
    ``overlap`` characters and are spliced at a boundary there that both
    encodings have.  If there is none, the overlap doubles, and at last the
    chunk is encoded anew at four times its length.  So the count is always that of
    the whole text, and the time grows in proportion to its length.
    """
    total, start, end = 0, 0, min(len(text), chunk)
    tokens, skip = spans(text[:end]), 0
    while end < len(text):
        width, cut = overlap, None
        to = min(len(text), end + chunk)
        while not cut and end - width > start and width <= 4 * chunk:
            low = end - width
            if _BOUNDARY.search(text, low, end):
                right = spans(text[low:to])
                cut = _cut(text, start, tokens, right, low, end)
            width *= 2
        if cut and cut[0] >= skip:
            total += cut[0] - skip
            tokens, skip, start, end = right, cut[1], low, to
        else:
            end = min(len(text), start + 4 * (end - start))
            tokens = spans(text[start:end])
    return total + len(tokens) - skip


def with_token_counts(
    docs: DataFrame, tokenizer: str, text: str = "text", huge: int = 32_768, name: str = "n_tokens"
) -> DataFrame:
    """``docs`` with the number of tokens of every whole text; NULL and empty texts have none.

    Texts of more than ``huge`` characters are encoded in overlapping chunks
    if the tokenizer's file shows that it splits at white space first.
    A column of the same name as ``name`` is replaced.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in slices(batches):
            texts = batch.column(1).cast(pa.string())
            long = pc.fill_null(pc.greater(pc.utf8_length(texts), huge), False).to_numpy(zero_copy_only=False) & bool(coder.cuts)
            counts = np.zeros(len(texts), np.int64)
            counts[~long] = np.diff(coder.encode(texts.filter(pa.array(~long)))[1])
            for i in np.flatnonzero(long):
                counts[i] = count_in_chunks(texts[i].as_py(), coder.spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc", "n"])

    kept = [c for c in docs.columns if c != name]
    nested = docs.select(F.struct(*kept).alias("doc"), F.col(text).alias("text"))
    kind = nested.schema["doc"].dataType.simpleString()
    return nested.mapInArrow(rows, f"doc {kind}, n bigint").select("doc.*", F.col("n").alias(name))
