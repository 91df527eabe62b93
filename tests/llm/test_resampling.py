"""The draw of documents that look like a target, against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfwise.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def runs(text: str | None) -> list[str]:
    words = WORDS.findall((text or "").translate(UPPER))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(run: str) -> int:
    return zlib.crc32(run.encode()) % 10_000


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up words, some far more frequent than others, and odd texts."""
    random = Random(11)
    known = ["".join(random.choices("abcdéFG1", k=random.randint(1, 7))) for _ in range(300)]
    out = [(i, " ".join(random.choices(known[:20] if i % 3 else known, k=random.randint(0, 90))), "x", i) for i in range(400)]
    return out + [(400, None, None, None), (401, "", None, None), (402, " \n.,", None, None), (403, "one", None, None),
                  (404, "Ünï " * 60_000, None, None), (405, "q" * 3000 + " w" * 30, None, None), (406, out[5][1], None, None),
                  (-3, out[5][1], None, None), (407, "ÄB-cd_ef " * 25, None, None)]


def test_draw_against_brute_force(spark, rows):
    target = [text for _, text, _, _ in rows[:60:2]]
    corpus, wanted = (Counter(bucket(run) for text in texts for run in runs(text)) for texts in ([r[1] for r in rows], target))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))))
            for b in corpus}
    expected, drawn = {}, []
    for doc, text, _, _ in rows:
        found = runs(text)
        weight = sum(gain[bucket(run)] for run in found)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc] = [len(found), weight, score, None]
        if len(WORDS.findall((text or "").translate(UPPER))) >= 20:
            drawn.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(drawn)[:5 * len(drawn) // 100], 1):
        expected[doc][3] = rank
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, rank long").repartition(3)
    targets = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.draw_scores(docs, targets)
    assert {r["doc_id"]: list(r)[1:] for r in found.collect()} == expected
    kept = resampling.resample(docs, targets)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {doc for doc, (*_, rank) in expected.items() if rank}


def test_crc_of_joined_texts():
    random = Random(12)
    for length in (0, 1, 63, 64, 65, 4095, 70_000):
        left, right = random.randbytes(9), random.randbytes(length)
        crc = resampling.joined(*(np.array([x], np.uint32) for x in (zlib.crc32(left), zlib.crc32(right))), np.array([length]))
        assert crc[0] == zlib.crc32(left + right)


def test_shared_and_missing_ids_and_empty_tables(spark):
    text = "some words " * 20
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "other words " * 20)], "doc_id long, text string")
    assert resampling.draw_scores(docs, docs, percent=100).count() == 4
    assert resampling.resample(docs, docs, percent=100).count() == 4
    assert resampling.draw_scores(docs, docs.limit(0)).where("rank is not null").count() == 0
    assert resampling.draw_scores(docs.limit(0), docs).count() == 0
