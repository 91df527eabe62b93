"""Repairs conversations whose turns are blank, repeated, cut off, missing or
have the wrong role, with as little change as possible.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Keeping a turn is free, giving it another role
costs 1, deleting it 2 and inserting an empty one 5; a cut-off turn that stays
costs 5 more.  Blank and repeated turns have to go.

The turns of a conversation meet in one task, sorted, and pass through it as a
stream.  A first pass goes backwards and carries the least cost to repair what
follows, for each of four states: nothing so far, or a last turn by the system,
the user or the assistant.  It leaves the best edit for each state in a few bits
beside every turn.  Spark then sorts the turns forwards, on disk where they are
many, and a second pass follows these edits.  Neither pass holds more than one
batch, however long a conversation is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
REASSIGN, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States: 0 at the start, then by the last turn that stays.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_EXPECTED = "uuau"
_NAMES = {"u": "user", "a": "assistant"}
#: Turns to insert at the end, by state.
_MISSING = (0, 2, 1, 0)
# What may be done at a turn: up to two insertions, then one edit of the turn.
_EDITS = [inserted * "I" + edit for inserted in range(3) for edit in "DKR"]


@lru_cache(maxsize=1 << 16)
def _best_edits(after: tuple[int, ...], role: str, gone: bool, cut: bool) -> tuple[tuple[int, ...], int]:
    """The least cost from each state on, apart from a common part, and the
    edits that reach it, four bits a state; of equal ones the first in the alphabet."""
    costs, picks = [], 0
    for start in range(4):
        options, state = [], start
        for inserted in range(3):
            cost = INSERT * inserted
            options.append((cost + DELETE + after[state], inserted * "I" + "D"))
            if not gone:
                cost += CUT_OFF * cut
                if (state, role) in _NEXT:
                    options.append((cost + after[_NEXT[state, role]], inserted * "I" + "K"))
                options.append((cost + REASSIGN + after[_NEXT[state, _EXPECTED[state]]], inserted * "I" + "R"))
            state = _NEXT[state, _EXPECTED[state]]
        cost, edit = min(options)
        costs.append(cost)
        picks |= _EDITS.index(edit) << 4 * start
    return tuple(c - min(costs) for c in costs), picks


def _backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to turns, the last first, the edits to make and their number from the end."""
    current, number, after = object(), 0, ()
    for batch in batches:
        numbers, picks = [], []
        for conversation, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conversation != current:
                current, number, after = conversation, 0, tuple(INSERT * n for n in _MISSING)
            after, pick = _best_edits(after, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
            numbers.append(number)
            picks.append(pick)
            number += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64()), pa.array(picks, pa.int32())],
                                         [*batch.schema.names, "_from_end", "_picks"])


def _forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, inserted ones among them, with the edit made to each."""
    current, state, position, kind = None, 0, 0, None
    started = False

    def inserted(n: int) -> None:
        nonlocal state
        for _ in range(n):
            added(None, "insert", _NAMES[_EXPECTED[state]])
            state = _NEXT[state, _EXPECTED[state]]

    def added(row: int | None, edit: str, role: str | None) -> None:
        nonlocal position
        for column, value in zip(out, (row, current, position, edit, role)):
            column.append(value)
        position += 1

    def batch_of(batch: pa.RecordBatch | None) -> pa.RecordBatch:
        rows, conversations, positions, edits, roles = out
        taken = [batch.column(c).take(pa.array(rows, pa.int64())) for c in _KEPT] if batch else [pa.nulls(len(rows), t) for t in types]
        return pa.RecordBatch.from_arrays(
            [pa.array(conversations, kind), pa.array(positions, pa.int64()), *taken, pa.array(edits, pa.string()), pa.array(roles, pa.string())],
            ["conv_id", "position", *_KEPT, "edit", "repaired_role"])

    for batch in batches:
        kind, types = batch.schema.field("conv_id").type, [batch.schema.field(c).type for c in _KEPT]
        out: list[list] = [[] for _ in range(5)]
        for row, (conversation, role, picks) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "_picks")))):
            if not started or conversation != current:
                if started:
                    inserted(_MISSING[state])
                current, state, position, started = conversation, 0, 0, True
            edit = _EDITS[picks >> 4 * state & 15]
            inserted(len(edit) - 1)
            if edit[-1] == "D":
                added(row, "delete", None)
                continue
            new = role if edit[-1] == "K" else _NAMES[_EXPECTED[state]]
            added(row, "keep" if edit[-1] == "K" else "reassign", new)
            state = _NEXT[state, new[:1]]
        yield batch_of(batch)
    if started and _MISSING[state]:
        out = [[] for _ in range(5)]
        inserted(_MISSING[state])
        yield batch_of(None)


_KEPT = ("turn", "role", "text", "fault")


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Every turn of every conversation and every inserted one: conv_id,
    position, turn, role, text, fault, edit and repaired_role.

    Rows whose ``edit`` is not "delete" make up the repaired conversation, in
    the order of ``position``, by their ``repaired_role``; inserted turns have
    no text yet.  ``fault`` is the first that applies: "blank" without any
    character but white space, "duplicate" with role and text of an earlier
    turn, "truncated" without a closing . ! or ?.  Turns are ordered by number,
    those without one first, and equal numbers by role and text.  A null role
    or text is an empty one; a null id is a conversation of its own.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).repartition("conv_id")
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    faulty = rows.withColumn("_nth", nth).withColumn(
        "fault", F.when(end == "", "blank").when(F.col("_nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    # Equal turns with the same number keep the order in which they were counted: the first one stays.
    last_first = faulty.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("_nth")).drop("_nth")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in last_first.schema)
    planned = last_first.mapInArrow(_backwards, f"{types}, _from_end long, _picks int")
    id_type, turn_type = (rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    return planned.sortWithinPartitions("conv_id", F.desc("_from_end")).mapInArrow(
        _forwards, f"conv_id {id_type}, position long, turn {turn_type}, role string, text string, fault string, "
                   "edit string, repaired_role string")


_FAULTS = ("blank", "duplicate", "truncated")
_LETTERS = {"delete": "D", "insert": "I", "keep": "K", "reassign": "R"}
_COSTS = {"delete": DELETE, "insert": INSERT, "keep": 0, "reassign": REASSIGN}


class _Report:
    """Counts over the turns of one conversation, which are added in order."""

    def __init__(self, conversation: object):
        self.conversation, self.faults, self.illegal, self.cost = conversation, dict.fromkeys(_FAULTS, 0), 0, 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns, self.edits, self.digest, self.empty = 0, bytearray(), hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, repaired_role: str | None) -> None:
        self.edits += _LETTERS[edit].encode()
        self.cost += _COSTS[edit] + CUT_OFF * (fault == "truncated" and edit != "delete")
        if edit != "insert":
            if fault:
                self.faults[fault] += 1
            if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_initial = role[:1]
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.last_turn = turn
                self.first_turn = turn if self.first_turn is None else self.first_turn
        if edit != "delete":
            self.digest.update(f"{'' if self.empty else chr(10)}{repaired_role}:{text or ''}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.digest.hexdigest())


def repair_report(turns: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit and repaired_sha256.

    ``gaps`` counts missing turn numbers, the next three the faults found and
    ``illegal`` neighbours whose roles do not follow each other.  ``audit`` has
    the first letter of each edit (Delete, Insert, Keep, Reassign) in order, and
    the digest is that of the repaired "role:text" lines.  ``columns`` go to
    ``repair``, which also settles odd input.
    """
    repaired = repair(turns, **columns)

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "position", *_KEPT, "edit", "repaired_role"))
            for conversation, position, *turn in zip(*columns):
                if position == 0:
                    done += [report.row()] if report else []
                    report = _Report(conversation)
                report.add(*turn)
            yield as_batch(done, batch.schema.field("conv_id").type)
        if report:
            yield as_batch([report.row()], batch.schema.field("conv_id").type)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    names = ["conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    # The turns come in order, each conversation in one task, as ``repair`` leaves them.
    return repaired.mapInArrow(reported, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, "
                                         "duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
