"""Formats conversations as token trees, in which shared beginnings occur once.

Conversations that start with the same turns share the tokens of these turns.
A training sequence holds many conversations: its tokens are the turns of their
prefix tree, depth first.  Position ids count along each conversation, and every
turn comes with the stretches of tokens that it may attend to besides itself,
which are the turns before it.

A turn is written as ``<|role|>text<|end|>`` and a line break.  Inside roles and
texts a backslash separates the characters of ``<|`` and ``|>`` and doubles
itself, so that no text can look like a control string and all can be read back."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import stored
from shelfwise.functions.ranking import null_safe_join

SEQUENCE_TOKENS = 32_768
#: Conversations are sorted by this many first turns, to bring shared ones together.
SORTED_TURNS = 8
TRAINED_ROLE = "assistant"

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>\n", re.DOTALL)
# Characters that are tokenized at once.
_PIECE = 50_000


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer whose ranks ``ranks_file`` lists."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_file, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def turn_tokens(encoding: tiktoken.Encoding, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a turn, and which of them a model is trained to write."""
    text = escaped(text)
    parts = [f"<|{escaped(role)}|>", *(text[at:at + _PIECE] for at in range(0, len(text), _PIECE)), "<|end|>\n"]
    ids = [encoding.encode_ordinary(part) for part in parts]
    tokens, trained = np.array([i for part in ids for i in part], np.int32), np.zeros(sum(map(len, ids)), bool)
    if role == TRAINED_ROLE:
        trained[len(ids[0]):len(tokens) - len(ids[-1])] = True
    return tokens, trained


class PrefixTree:
    """Turns of the conversations of one sequence, by what precedes them."""

    def __init__(self) -> None:
        self.found: dict[tuple, int] = {}
        self.parents: list[int] = []
        self.turns: list[tuple[np.ndarray, np.ndarray]] = []
        self.positions: list[int] = []
        self.conversations: list[dict] = []
        self.size = 0

    def missing(self, turns: list[tuple], position: int) -> int:
        """The number of tokens that ``turns`` would add."""
        parent, new = -1 - position, 0
        for role, text, turn in turns:
            parent = self.found.get((parent, role, text)) if parent is not None else None
            new += len(turn[0]) if parent is None else 0
        return new

    def add(self, turns: list[tuple], position: int) -> int:
        """Adds the part of a conversation that starts at ``position``; returns its last turn."""
        parent = -1 - position
        for role, text, turn in turns:
            node = self.found.setdefault((parent, role, text), len(self.parents))
            if node == len(self.parents):
                self.parents.append(parent)
                self.turns.append(turn)
                self.positions.append(position)
                self.size += len(turn[0])
            position += len(turn[0])
            parent = node
        return parent

    def sequence(self) -> dict:
        """The tokens of all turns, depth first."""
        children: dict[int, list[int]] = {}
        for node, parent in enumerate(self.parents):
            children.setdefault(max(parent, -1), []).append(node)
        waiting, order = children.get(-1, [])[::-1], []
        while waiting:
            order.append(waiting.pop())
            waiting += children.get(order[-1], [])[::-1]
        place, spans, attends, start = {}, [], [], 0
        for node in order:
            if self.parents[node] >= 0:
                above = place[self.parents[node]]
                before, own = attends[above], spans[above]
                # Neighbouring stretches become one.
                seen = [*before[:-1], (before[-1][0], own[1])] if before and before[-1][1] == own[0] else [*before, own]
            else:
                seen = []
            place[node] = len(spans)
            spans.append((start, start + len(self.turns[node][0])))
            attends.append(seen)
            start = spans[-1][1]
        return {
            "tokens": np.concatenate([self.turns[n][0] for n in order]),
            "positions": np.concatenate([self.positions[n] + np.arange(len(self.turns[n][0])) for n in order]),
            "trained": np.concatenate([self.turns[n][1] for n in order]),
            "turns": [{"start": a, "end": b, "attends": [{"start": x, "end": y} for x, y in seen]} for (a, b), seen in zip(spans, attends)],
            "conversations": [{**c, "last_turn": place[c["last_turn"]]} for c in self.conversations]}


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def _as_batch(sequence: dict, id_type: pa.DataType) -> pa.RecordBatch:
    types = {"tokens": pa.list_(pa.int32()), "positions": pa.list_(pa.int64()), "trained": pa.list_(pa.bool_()),
             "turns": pa.list_(pa.struct([*_SPAN, ("attends", pa.list_(_SPAN))])),
             "conversations": pa.list_(pa.struct([("conv_id", id_type), ("part", pa.int32()), ("last_turn", pa.int32())]))}
    return pa.RecordBatch.from_arrays([pa.array([sequence[name]], kind) for name, kind in types.items()], list(types))


def _in_tree_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``_place``, by which conversations with the same first
    turns are neighbours."""
    seen = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("digest"))
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "digest"))
    starts = (seen.withColumn("nth", nth).where(F.col("nth") <= SORTED_TURNS).groupBy("conv_id")
              .agg(F.array_sort(F.collect_list(F.struct("nth", "digest")))["digest"].alias("path")))
    places = stored(starts.orderBy("path", "conv_id").select("conv_id", F.monotonically_increasing_id().alias("_place")))
    return null_safe_join(turns, places, ["conv_id"])


def format_conversations(turns: DataFrame, ranks_file: str, sequence_tokens: int = SEQUENCE_TOKENS, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per training sequence: tokens, positions, trained, turns and
    conversations.

    ``trained`` marks the texts of the assistant.  ``turns`` lists where each
    turn starts and ends and what it attends to before itself; ``conversations``
    lists the conversations by their last turn.  A sequence is full at about
    ``sequence_tokens``.  A conversation that alone has more goes on in the next
    sequence, as the next ``part``, with its positions carried on; a single turn
    is never cut.  Conversations share turns within a sequence.

    Turns are ordered by number, those without one first, and equal numbers by
    role and text.  A null role or text is an empty one; a null id is a
    conversation of its own.  Other columns are ignored.  An empty table gives
    an empty result.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, tree, known = tokenizer(ranks_file), PrefixTree(), {}
        current, pending, size, position, part, id_type = None, [], 0, 0, 0, None

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal tree, known
            if tree.size and tree.size + tree.missing(pending, position) > sequence_tokens:
                yield _as_batch(tree.sequence(), id_type)
                tree, known = PrefixTree(), {}
            tree.conversations.append({"conv_id": current, "part": part, "last_turn": tree.add(pending, position)})

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if pending and conversation != current:
                    yield from placed()
                    pending, size, position, part = [], 0, 0, 0
                elif size > sequence_tokens:
                    yield from placed()
                    pending, size, position, part = [], 0, position + size, part + 1
                current = conversation
                turn = known.get((role, text)) or known.setdefault((role, text), turn_tokens(encoding, role, text))
                pending.append((role, text, turn))
                size += len(turn[0])
        if pending:
            yield from placed()
            yield _as_batch(tree.sequence(), id_type)

    ordered = (_in_tree_order(rows).repartitionByRange("_place")
               .sortWithinPartitions("_place", F.asc_nulls_first("turn"), "role", "text").select("conv_id", "role", "text"))
    span = "start: int, end: int"
    return ordered.mapInArrow(
        formatted, f"tokens array<int>, positions array<long>, trained array<boolean>, turns array<struct<{span}, attends: array<struct<{span}>>>>, "
                   f"conversations array<struct<conv_id: {rows.schema['conv_id'].dataType.simpleString()}, part: int, last_turn: int>>")


def read_back(sequences: DataFrame, ranks_file: str) -> DataFrame:
    """One row per conversation, read from the tokens that its last turn attends
    to: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and
    formatted_chars.

    The first digest covers role and text of every turn, each followed by a line
    break, the second all trained text.  ``sequences`` come as
    ``format_conversations`` returns them."""
    kind = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, open_row = tokenizer(ranks_file), None

        def as_batch(rows: list[list]) -> pa.RecordBatch:
            ids, turns, all_text, chars, loss, formatted = zip(*rows) if rows else ((),) * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(turns, pa.int64()), pa.array([h.hexdigest() for h in all_text], pa.string()),
                 pa.array(chars, pa.int64()), pa.array([h.hexdigest() for h in loss], pa.string()), pa.array(formatted, pa.int64())],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        id_type = None
        for batch in batches:
            done = []
            id_type = batch.schema.field("conversations").type.value_type.field("conv_id").type
            for row in range(batch.num_rows):
                tokens, trained = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("tokens", "trained"))
                turns = batch.column("turns")[row].as_py()
                for conversation in batch.column("conversations")[row].as_py():
                    last = turns[conversation["last_turn"]]
                    seen = np.concatenate([np.arange(s["start"], s["end"]) for s in (*last["attends"], last)])
                    text = encoding.decode_bytes(tokens[seen].tolist()).decode("utf-8", "surrogatepass")
                    loss = unescaped(encoding.decode_bytes(tokens[seen[trained[seen]]].tolist()).decode("utf-8", "surrogatepass"))
                    if conversation["part"] == 0:
                        done += [open_row] if open_row else []
                        open_row = [conversation["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    for role, said in _TURN.findall(text):
                        open_row[1] += 1
                        open_row[2].update(f"{unescaped(role)}\n{unescaped(said)}\n".encode("utf-8", "surrogatepass"))
                    open_row[3] += len(loss)
                    open_row[4].update(loss.encode("utf-8", "surrogatepass"))
                    open_row[5] += len(text)
            yield as_batch(done)
        if open_row:
            yield as_batch([open_row])

    return sequences.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                      "formatted_chars long")
