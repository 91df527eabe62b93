"""Conversation repair against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from shelfwise.llm import conversation_repair

LEGAL = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """(cost, audit, repaired lines) by enumerating edits, best first."""
    best = None
    most = 7 * len(turns) + 1  # deleting everything costs less

    def tried(at: int, cost: int, audit: str, lines: tuple[str, ...]) -> None:
        nonlocal best
        if cost >= most or best and cost > best[0]:
            return
        if at == len(turns) and LEGAL.fullmatch("".join(line[0] for line in lines)):
            best = min(best or (most,), (cost, audit, "\n".join(lines)))
        if at < len(turns):
            role, text, fault = turns[at]
            tried(at + 1, cost + 2, audit + "D", lines)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    tried(at + 1, cost + extra, audit + "K", (*lines, f"{role}:{text}"))
                for name in NAMES.values():
                    tried(at + 1, cost + extra + 1, audit + "R", (*lines, f"{name}:{text}"))
        for name in NAMES.values():
            if len(audit) < len(turns) + 2:
                tried(at, cost + 5, audit + "I", (*lines, f"{name}:"))

    tried(0, 0, "", ())
    return best


def faults(turns: list[tuple]) -> list[tuple[str, str, str | None]]:
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        out.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    """Made-up chats of a few turns with all faults, some without numbers."""
    random = Random(21)
    out = {}
    for i in range(150):
        turns = [(None if random.random() < 0.05 else n, random.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]),
                  random.choice([f"Text {n}.", f"Text {n}", "", " \n", "Same!", "Ends. \t"])) for n in range(random.randint(1, 5))]
        out[i] = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    return out


def test_repair_against_all_edits(spark, conversations):
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(table).collect()}
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        judged = faults([turn[1:] for turn in turns])
        cost, audit, lines = cheapest(judged)
        row = found[i]
        assert (row["cost"], row["audit"]) == (cost, audit), (i, judged)
        assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [sum(t[2] == f for t in judged) for f in ("blank", "duplicate", "truncated")]
        initials = [t[1][:1] for t in turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_state_is_carried_over_batches(spark):
    rows = [(7, n, ("user", "assistant")[n % 2], f"Turn {n}.", None) for n in range(3001)] + [(8, 0, "assistant", "Yes.", None)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, extra string")
        found = defaultdict(list)
        for r in conversation_repair.repair(turns).collect():
            found[r["conv_id"]].append(r)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [r["position"] for r in found[7]] == list(range(3001))
    assert [r["edit"] for r in found[7]].count("delete") == 1 and len(found[7]) == 3001
    assert [(r["edit"], r["text"]) for r in found[8]] == [("delete", "Yes.")]


def test_missing_values_and_an_empty_table(spark):
    turns = spark.createDataFrame([(None, None, None, None), (1, 0, None, "Hello."), (1, 1, "assistant", "Hi.")],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r["audit"] for r in conversation_repair.repair_report(turns).collect()}
    assert found == {None: "D", 1: "RK"}
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0


def test_the_first_of_equal_turns_stays(spark):
    # Made-up chats; a turn is repeated under its own number.
    rows = [(i, n, role, text) for i in range(40) for n, role, text in
            [(0, "user", f"Hello {i}."), (0, "user", f"Hello {i}."), (1, "assistant", "Hi."), (1, "assistant", "Hi."), (1, "assistant", "Hi.")]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: (r["duplicate"], r["audit"]) for r in conversation_repair.repair_report(turns).collect()}
    assert found == dict.fromkeys(range(40), (3, "KDKDD"))
