"""Packs token sequences of up to a fixed length from documents, so that little padding is left.

What counts is how many pieces there are of each length, a histogram that
doesn't grow with the corpus.  A configuration is a set of lengths that fit
into one sequence, and the configuration linear program asks how often to use
each.  It is solved by multiplicative weights: lengths that lag behind get
dearer, and a knapsack by dynamic programming finds the most valuable
configurations at these prices.  The solution is rounded down, and what is
left goes where it fits best.  Each piece then finds its place by its number
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.tokens import encoder, slices

_ROUNDS = 40
_STEP = 0.05  # how fast prices follow the demand
_TIES = 0.001  # values this close count as equal, so that all lengths get used
_SHARES = (1.0, 0.75, 0.5, 0.25)  # of the solution that are tried as its fixed part


def _most_valuable(lengths: np.ndarray, prices: np.ndarray, capacity: int, noise: np.ndarray) -> np.ndarray:
    """For each room up to ``capacity`` the length to take first in the most valuable filling, 0 to leave one token free."""
    value, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room], n = value[room - 1], fitting[room]
        if n:
            values = value[room - lengths[:n]] + prices[:n]
            shift = room * 7919 % len(lengths)
            best = (values + noise[shift : shift + n]).argmax()
            if values[best] >= value[room]:
                value[room], first[room] = values[best], lengths[best]
    return first


def configurations(histogram: np.ndarray) -> dict[tuple[tuple[int, int], ...], float]:
    """How often to use each configuration, (length, number) pairs, by the linear program; no piece is used twice.

    ``histogram[n]`` is the number of pieces of length n, up to the capacity.
    """
    capacity = len(histogram) - 1
    left, used = histogram.astype(float), defaultdict(float)
    random = np.random.default_rng(0)
    for rounds_left in range(_ROUNDS, 0, -1):
        lengths = np.flatnonzero(left > 1e-3 * histogram)
        if not len(lengths):
            break
        lag = left[lengths] / histogram[lengths]
        prices = lengths / capacity * np.exp(_STEP * (lag - left[lengths].sum() / histogram[lengths].sum()))
        first = _most_valuable(lengths, prices, capacity, _TIES * random.random(2 * len(lengths))).tolist()
        goal = left * (1 - 1 / rounds_left)
        for length in lengths[::-1].tolist():
            if left[length] <= goal[length]:
                continue
            numbers, room = Counter([length]), capacity - length
            while room:
                numbers[first[room]] += 1
                room -= first[room] or 1
            numbers.pop(0, None)
            times = min((left[length] - goal[length]) / numbers[length], *(left[n] / k for n, k in numbers.items()))
            if times > 0:
                used[tuple(sorted(numbers.items(), reverse=True))] += times
                for n, k in numbers.items():
                    left[n] -= k * times
    return used


def _rounded(histogram: np.ndarray, solution: dict, share: float) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """(number of sequences, their lengths) for all pieces: ``share`` of the solution rounded down, the rest by best fit.

    Equal sequences are handled together, so the work follows the number of
    lengths and configurations, not that of pieces.
    """
    capacity, left = len(histogram) - 1, histogram.tolist()
    free = defaultdict(list)  # sequences by the room they have left
    for numbers, times in solution.items():
        times = min(int(times * share), *(left[n] // k for n, k in numbers))
        if times:
            free[capacity - sum(n * k for n, k in numbers)].append((times, numbers))
            for n, k in numbers:
                left[n] -= k * times
    rooms = sorted(free)
    for length in range(capacity, 0, -1):
        while left[length]:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            times, numbers = free[room].pop() if at < len(rooms) else (left[length], ())
            each = min(room // length, left[length])
            filled = min(times, left[length] // each)
            if at < len(rooms):
                if filled < times:
                    free[room].append((times - filled, numbers))
                if not free[room]:
                    rooms.pop(at)
            left[length] -= each * filled
            rest = room - each * length
            if not free[rest]:
                insort(rooms, rest)
            free[rest].append((filled, (*numbers, (length, each))))
    return [group for groups in free.values() for group in groups]


def packing(histogram: np.ndarray) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """(number of sequences, the (length, number) pairs in each) that together hold all pieces."""
    solution = configurations(histogram)
    return min((_rounded(histogram, solution, share) for share in _SHARES), key=lambda groups: sum(times for times, _ in groups))


def _slots(groups: list) -> np.ndarray:
    """Rows (length, first number, first sequence, pieces of the length in each, offset), ordered by the first two."""
    rows, numbers, sequence = [], defaultdict(int), 0
    for times, lengths in groups:
        offset = 0
        for length, each in lengths:
            rows.append((length, numbers[length], sequence, each, offset))
            numbers[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences of ``capacity`` as can be found.

    The pieces of a sequence follow each other without gaps from offset 0.
    Lengths must lie between 1 and ``capacity``; other rows raise an error.
    """
    nested = pieces.select(F.struct("*").alias("piece"), F.col(length).cast("bigint").alias("length"))
    kind = nested.schema["piece"].dataType.simpleString()

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(1).to_numpy(zero_copy_only=False)
            if not ((lengths >= 1) & (lengths <= capacity)).all():
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            lengths = lengths.astype(np.int64)
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            number = np.empty(len(lengths), np.int64)
            number[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(np.full(len(lengths), part)), pa.array(number)],
                ["piece", "length", "part", "number"],
            )

    rows = stored(nested.mapInArrow(numbered, f"piece {kind}, length bigint, part bigint, number bigint"), "pieces")
    counts = stored(rows.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for at, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        histogram[at] = n
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(packing(histogram)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("earlier"))
    ranked = rows.join(earlier, ["length", "part"]).select("piece", "length", (F.col("number") + F.col("earlier")).alias("number"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        span = int(table[:, 1].max(initial=0)) + 1
        starts = table[:, 0] * span + table[:, 1]
        for batch in batches:
            lengths, number = (batch.column(i).to_numpy() for i in (1, 2))
            slot = table[np.searchsorted(starts, lengths * span + np.minimum(number, span - 1), "right") - 1]
            sequence, place = np.divmod(number - slot[:, 1], slot[:, 3])
            columns = [batch.column(0), pa.array(slot[:, 2] + sequence), pa.array(slot[:, 4] + place * lengths)]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "sequence_id", "offset"])

    found = ranked.mapInArrow(placed, f"piece {kind}, sequence_id bigint, offset bigint")
    kept = [f"piece.`{name}`" for name in pieces.columns if name not in ("sequence_id", "offset")]
    return found.select(*kept, "sequence_id", "offset")


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, longest: int, id_column: str = "doc_id", text: str = "text", with_ids: bool = False
) -> DataFrame:
    """The token ids of every whole text and an end id, cut into pieces of ``longest`` tokens; the last may be shorter.

    Returns the id column, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids_crc32``, the CRC-32 of its ids as
    little-endian 32-bit integers; ``with_ids`` adds the ids themselves.  A
    NULL text counts as empty.  Rows with equal or NULL ids stay apart.
    """
    columns = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in slices(batches):
            ids, borders = coder.encode(batch.column(1).cast(pa.string()))
            ids = np.insert(ids, borders[1:], end_id).astype("<u4")
            sizes = np.diff(borders) + 1
            numbers = -(-sizes // longest)
            doc = np.repeat(np.arange(len(sizes)), numbers)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
            start = piece * longest
            lengths = np.minimum(sizes[doc] - start, longest)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            arrays = [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(lengths), pa.array(sums, pa.int64())]
            if with_ids:
                arrays.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(arrays, columns)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_column).alias("id"), text).mapInArrow(rows, schema).withColumnRenamed("id", id_column)
