"""Conversation repair against brute force over all edits.  All turns are made up for these tests."""

import hashlib
import itertools
import random
import re

from starmart.llm.conversations import BLANK, DUPLICATE, TRUNCATED, cheapest_edits, digests, mark, repair_plans, repaired_turns

TURNS = "conv_id bigint, turn bigint, role string, text string"
SOUND_ROLES = re.compile(r"(s?(ua)+)?")
COST = {"D": 3, "I": 2, "K": 0, "R": 2}


def all_repairs(turns):
    """(cost, audit, roles) of every way to edit ``turns``, pairs of initial and fault, with up to 3 inserted turns."""
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(fault in (BLANK, DUPLICATE) and edit != "D" for edit, (_, fault) in zip(edits, turns)):
            continue
        cost = sum(COST[e] + (fault == TRUNCATED and e != "D") for e, (_, fault) in zip(edits, turns))
        options = [[""] if e == "D" else [i] if e == "K" else ["u", "a"] for e, (i, _) in zip(edits, turns)]
        for extra in range(4):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), extra):
                audit = "".join("I" * places.count(i) + e for i, e in enumerate([*edits, ""]))
                for roles in itertools.product(*options, *["ua"] * extra):
                    own, new = iter(roles[: len(turns)]), iter(roles[len(turns) :])
                    if SOUND_ROLES.fullmatch("".join(next(new) if e == "I" else next(own) for e in audit)):
                        yield cost + 2 * extra, audit


def test_edits_are_the_cheapest_and_least():
    rnd = random.Random(3)
    for _ in range(120):
        turns = [(rnd.choice("uuaasx"), rnd.choice([0, 0, 0, 1, 2, 3])) for _ in range(rnd.randrange(4))]
        assert cheapest_edits(bytes(mark(*t) for t in turns)) == min(all_repairs(turns)), turns


def test_long_conversations_take_linear_time():
    marks = bytes(mark(*t) for t in [("a", 0), ("u", 1), ("u", 0), ("x", 0), ("s", 0), ("a", 2)] * 20_000)
    cost, audit = cheapest_edits(marks)
    assert cost > 0 and len(audit.replace("I", "")) == len(marks)


def test_odd_turns(spark):
    rows = [
        (1, 2, "assistant", "Fine."), (1, 1, "user", "How?"), (1, 5, "user", "How?"), (1, 6, "user", "cut off"),
        (2, None, None, None), (2, None, "system", "Be kind."),
        (3, 0, "", "x" * 300_000 + "."), (3, 0, "user", "tie!"), (None, 1, "assistant", " a?\n"),
    ]
    turns = spark.createDataFrame([(*r, 7, "z") for r in rows], TURNS + ", fault int, audit string").repartition(4)
    plans = repair_plans(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 6, "KKDD"),
        2: (0, 1, 0, 0, 1, 6, "DD"),
        3: (0, 0, 0, 0, 1, 4, "RR"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    repaired = repaired_turns(turns, plans)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[1] == ["user:How?", "assistant:Fine."]
    assert texts[3][1] == "assistant:tie!"
    hashes = {r.conv_id: r.sha256 for r in digests(repaired).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_no_turns_and_one_huge_conversation(spark):
    none = spark.createDataFrame([], TURNS)
    assert repair_plans(none).count() == 0 and digests(repaired_turns(none, repair_plans(none))).count() == 0
    many = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('turn ', id, '.') text")
    plan = repair_plans(many).first()
    assert (plan.cost, plan.audit) == (0, "K" * 30_000)
    assert repaired_turns(many, repair_plans(many)).count() == 30_000
