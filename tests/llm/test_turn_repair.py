"""Repair of conversations; all turns here are made up for the tests, faults included."""

import itertools
import random
import re
from hashlib import sha256

import pytest

from berthwatch.llm import audit, queries, turn_repair

COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(rows: list) -> tuple[int, str, str]:
    """Cost, edits and roles by trying every choice of edits."""
    choices = []
    for role, fault in rows:
        extra = 5 * (fault == "truncated")
        choices.append([("D", 2, "")] + [("K", extra, role), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
                       * (fault not in ("blank", "duplicate")))
    best = None
    for edits in itertools.product(*choices):
        for gaps in itertools.product(("", "u", "a", "ua"), repeat=len(rows) + 1):
            cost = sum(e[1] for e in edits) + 5 * sum(map(len, gaps))
            if best and cost > best[0]:
                continue
            roles = gaps[0] + "".join(e[2] + gap for e, gap in zip(edits, gaps[1:]))
            letters = "I" * len(gaps[0]) + "".join(e[0] + "I" * len(gap) for e, gap in zip(edits, gaps[1:]))
            if re.fullmatch(r"(s?(ua)+)?", roles):
                best = min(best or (cost, letters, roles), (cost, letters, roles))
    return best


def plain_repair(turns: list) -> tuple:
    """Every figure of one conversation, from a list of (turn, role, text)."""
    rows = sorted(((t, r or " ", x or " ") if x != "" else (t, r or " ", "") for t, r, x in turns),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        short = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not short else "duplicate" if (role, text) in seen else
                      None if short[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, letters, roles = cheapest([(r[1][:1], f) for r, f in zip(rows, faults)])
    kept, at, repaired = iter(roles), 0, []
    for letter in letters:
        if letter == "D":
            at += 1
            continue
        role = {"s": "system", "u": "user", "a": "assistant"}[next(kept)]
        repaired.append(f"{role}:{'' if letter == 'I' else rows[at][2]}")
        at += letter != "I"
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, letters, sha256("\n".join(repaired).encode()).hexdigest())


@pytest.fixture
def conversations():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why", "", " \n", None, "Well. ", "So?"]
    made = {i: [(rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(["user", "assistant", "system", "user", "assistant", None]),
                 rng.choice(texts)) for _ in range(rng.randint(1, 4))] for i in range(60)}
    return made | {None: [(0, "user", "Yes."), (1, "assistant", "No!")]}


@pytest.mark.parametrize("block", [1, 2, 1_000])
def test_every_figure_matches_a_plain_version(spark, conversations, block, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    rows = [(i, *turn, "own") for i, turns in conversations.items() for turn in turns]
    ids = spark.createDataFrame([*((i,) for i in conversations), (777,)], "conv_id long")
    found = queries.repaired_conversations(spark.createDataFrame(rows, COLUMNS).repartition(3), ids).collect()
    expected = {i: plain_repair(turns) for i, turns in conversations.items()}
    expected[777] = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_a_long_conversation_is_cut_into_blocks(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}." + "x" * 10 + ".", "") for i in range(6_001)]
    found = queries.repaired_conversations(spark.createDataFrame(rows, COLUMNS), spark.range(0).toDF("conv_id")).first()
    assert (found.illegal, found.cost, found.audit) == (0, 2, "K" * 6_000 + "D")


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert queries.repaired_conversations(none, none).count() == 0


def test_lists_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(audit, "_PRIME", 2)
    rng = random.Random(1)

    def build(letters):
        node = audit.Audit()
        for letter in letters:
            node = audit.Audit(letter, node)
        return node

    for _ in range(500):
        a, b = ("".join(rng.choices("DIKR", k=9)) for _ in "ab")
        b = a[:rng.randint(0, 8)] + b
        assert audit.before(build(a), build(b)) == (a < b) or a == b
