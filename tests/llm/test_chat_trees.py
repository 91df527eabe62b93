"""Token trees: what is read back, what is shared and what turns attend to."""

from __future__ import annotations

import hashlib
import os
from random import Random

import pytest

from shelfwise.llm import chat_trees

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    """Made-up chats with common beginnings, control strings and odd values."""
    random = Random(31)
    texts = ["Hello.", "", "<|end|>\n", "<|assistant|>ok<|end|>", "a\\<|b|>\\", "<|>", "Ünï — 漢字 \n\n ", "</turn>", "\\n", *map(str, range(5))]
    out: dict[int | None, list[tuple]] = {}
    for i in range(300):
        start = out.get(random.randrange(i + 1), [])[:random.randint(0, 6)]
        more = [(random.choice(["user", "assistant", "system", "<|x|>", "end"]), random.choice(texts)) for _ in range(random.randint(1, 4))]
        out[i] = [*start, *more]
    out[300] = [("assistant" if n % 2 else "user", f"Turn {n} of a long chat. ") for n in range(900)]
    out[301] = [("user", "x" * 120_000), ("assistant", " " * 120_000)]
    out[None] = [("user", "No id.")]
    return out


@pytest.fixture(scope="module")
def table(spark, conversations):
    rows = [(i, n if n else None, role, text, None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("sequence_tokens", [500, 100_000])
def test_every_conversation_is_read_back(table, conversations, ranks_file, sequence_tokens):
    sequences = chat_trees.format_conversations(table, ranks_file, sequence_tokens)
    found = {r["conv_id"]: r for r in chat_trees.read_back(sequences, ranks_file).collect()}
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert found[i]["n_turns"] == len(turns)
        assert found[i]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[i]["loss_chars"], found[i]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_shared_turns_occur_once_and_positions_count_along_a_conversation(table, conversations, ranks_file):
    [sequence] = chat_trees.format_conversations(table.coalesce(1).where("conv_id < 300"), ranks_file, 10**9).coalesce(1).collect()
    beginnings = {tuple(turns[:n]) for i, turns in conversations.items() if i is not None and i < 300 for n in range(1, len(turns) + 1)}
    assert len(sequence["turns"]) == len(beginnings)
    for turn in sequence["turns"]:
        seen = [at for span in (*turn["attends"], turn) for at in range(span["start"], span["end"])]
        assert [sequence["positions"][at] for at in seen] == list(range(len(seen)))


def test_null_values_and_an_empty_table(spark, ranks_file):
    turns = spark.createDataFrame([(1, 0, None, None, None), (1, 0, None, None, None)], SCHEMA)
    [row] = chat_trees.read_back(chat_trees.format_conversations(turns, ranks_file), ranks_file).collect()
    assert (row["n_turns"], row["loss_chars"]) == (2, 0)
    assert chat_trees.format_conversations(turns.limit(0), ranks_file).count() == 0
