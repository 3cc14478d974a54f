"""Repairs the turns of chat conversations at least cost.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn, told by the first letter of the role.  Each turn is kept
(K, cost 0), given the role that is due (R, 2) or deleted (D, 3), and turns
without text can be inserted (I, 2).  Blank turns and repeated ones must be
deleted; a turn that ends in mid-sentence costs 1 more unless it is deleted.

The cheapest edits are found by depth-first branch and bound, for each
conversation by itself.  Spark sorts the turns and passes them through a task
one by one; only a few bytes are kept for each, never its text, so a huge
conversation takes time but little memory.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
_BLANKS = " \t\n\x0b\f\r"
_INITIALS = "usa"  # a turn's mark is 4 * (place of its role's initial here, 3 if none) + its fault
#: What the repaired turns so far end in; _START and _ASSISTANT may end a conversation.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = (_USER, _USER, _ASSISTANT, _USER)  # the role of an inserted or changed turn
_FITS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}


def mark(initial: str, fault: int) -> int:
    return 4 * (_INITIALS.index(initial) if initial and initial in _INITIALS else 3) + fault


def _edits(mark: int) -> list[list[tuple[str, int, int]]]:
    """For each state the edits that use up a turn, in ASCII order: name, cost, next state."""
    initial, fault = (*_INITIALS, None)[mark // 4], mark % 4
    edits = [[("D", 3, state)] for state in range(4)]
    for state in range(4) if fault in (SOUND, TRUNCATED) else ():
        if (state, initial) in _FITS:
            edits[state].append(("K", fault, _FITS[state, initial]))
        edits[state].append(("R", 2 + fault, _DUE[state]))
    return edits


_EDITS = [_edits(mark) for mark in range(16)]


def _with_inserts(costs: list[int]) -> list[int]:
    """The least costs from each state if turns may be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, assistant + 2), min(assistant, user + 2)
    return [min(start, user + 2), min(system, user + 2), user, assistant]


def cheapest_edits(marks: bytes) -> tuple[int, str]:
    """The least cost of repairing the marked turns, and the ASCII-least edits that have it.

    The bound of a suffix is its least cost after whatever role came before.
    It is a few units too low at most, so that a node, a turn and a state, is
    entered a few times at most: only by cheaper prefixes than before.  Edits
    are tried in ASCII order, so of equal prefixes the first is the least.
    """
    n = len(marks)
    costs = _with_inserts([0, 4, 2, 0])
    bounds = array("q", [min(costs)]) * (n + 1)
    for at in range(n - 1, -1, -1):
        costs = _with_inserts([min([cost + costs[to] for _, cost, to in edits]) for edits in _EDITS[marks[at]]])
        bounds[at] = min(costs)
    best, audit = costs[_START] + 1, ""
    entered = array("q", [best]) * (4 * (n + 1))  # the least cost of the prefixes that led to each node
    path, stack = bytearray(), [(0, _START, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[at] >= best or cost >= entered[4 * at + state]:
            continue
        entered[4 * at + state] = cost
        path[max(depth - 1, 0) :] = edit.encode()
        if at == n and state in (_START, _ASSISTANT):
            best, audit = cost, path.decode()
            continue
        edits = _EDITS[marks[at]][state] if at < n else []
        for name, more, to in reversed(edits[1:]):
            stack.append((at + 1, to, cost + more, depth + 1, name))
        stack.append((at, _DUE[state], cost + 2, depth + 1, "I"))
        for name, more, to in edits[:1]:
            stack.append((at + 1, to, cost + more, depth + 1, name))
    return best, audit


class _Plan:
    """A conversation's faults and marks, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.marks, self.illegal, self.initial = conv_id, bytearray(), 0, None
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.marks.append(mark(initial, fault))

    def row(self) -> tuple:
        faults = [sum(self.marks.count(4 * role + fault) for role in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *faults, self.illegal, *cheapest_edits(bytes(self.marks))


def _streamed(df: DataFrame, schema: str, steps) -> DataFrame:
    """Rows made from those of ``df`` in order: ``steps`` takes an iterator of rows and yields rows, or None to pause."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batches(inputs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in inputs for row in zip(*(column.to_pylist() for column in batch.columns)))
        made, size = [], 0
        for row in steps(rows):
            made.append(row)
            size += 100 + len(row[-1] or "")
            if size > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), arrow)], schema=arrow)
                made, size = [], 0
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*made), arrow)], schema=arrow)

    return df.mapInArrow(batches, schema)


def _filled(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("bigint"), role, text)


def _order() -> list[str | Column]:
    return [F.asc_nulls_first("turn"), "role", "text"]


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it as ``cost`` and ``audit``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, NULL first, those of one number by role and
    text.  A NULL role or text counts as one space, a NULL conv_id as a
    conversation of its own.  Of each turn the first fault counts: ``blank``,
    ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (its
    last visible character isn't one of ``.!?``).  ``gaps`` are the numbers
    missing between the first and the last turn, ``illegal`` the neighbours
    whose roles don't follow each other.
    """
    filled = _filled(turns).repartition("conv_id").withColumn("end", F.rtrim("text", F.lit(_BLANKS)))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    mended = F.right("end", F.lit(1)).isin(".", "!", "?")
    fault = F.when(F.col("end") == "", BLANK).when(again, DUPLICATE).when(mended, SOUND).otherwise(TRUNCATED)
    marked = filled.withColumn("fault", fault).sortWithinPartitions("conv_id", *_order())

    def plans(rows: Iterator[tuple]) -> Iterator[tuple]:
        now = None
        for conv_id, turn, initial, fault in rows:
            if now is None or conv_id != now.conv_id:
                if now:
                    yield now.row()
                now = _Plan(conv_id)
            now.add(turn, initial, fault)
        if now:
            yield now.row()

    counts = ", ".join(f"{name} bigint" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {counts}, audit string"
    return _streamed(marked.select("conv_id", "turn", F.left("role", F.lit(1)), "fault"), schema, plans)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that the edits in ``plans`` make; ``place`` counts from 0.

    Each conversation lies in one partition with its turns in order.
    """
    audits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = audits.unionByName(_filled(turns).withColumn("kind", F.lit(1)))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_order())

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        now = audit = None
        at = place = 0
        state = _START

        def inserted() -> Iterator[tuple]:
            nonlocal at, place, state
            while at < len(audit) and audit[at] == "I":
                at, state = at + 1, _DUE[state]
                yield now, place, _NAMES[state], ""
                place += 1

        for conv_id, kind, _, role, text in rows:
            if kind == 0:
                now, audit, at, place, state = conv_id, text, 0, 0, _START
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    role = role if edit == "K" else _NAMES[_DUE[state]]
                    state = _FITS[state, role[0]]
                    yield conv_id, place, role, text
                    place += 1
            yield from inserted()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _streamed(rows, f"conv_id {kind}, place bigint, role string, text string", repaired)


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation that :func:`repaired_turns` returns."""

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        now = digest = None
        for conv_id, place, role, text in rows:
            if place == 0:
                if digest:
                    yield now, digest.hexdigest()
                now, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if digest:
            yield now, digest.hexdigest()

    return _streamed(repaired, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string", hashed)
