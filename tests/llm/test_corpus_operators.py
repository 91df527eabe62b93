"""The corpus operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import exact_dedup, html_pages, html_text, license_scan, mixing, packing, quality, repeats, search, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, shard string, kept string"


def words(random: Random, n: int) -> str:
    return " ".join("".join(random.choices("abcdefgh", k=random.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Nulls, empty and blank texts, copies, near copies, shared passages and one long text."""
    random = Random(1)
    passage = words(random, 150)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "Two  words", 5: "two words", 6: "Twowords"}
    for i in range(7, 60):
        out[i] = words(random, random.randint(1, 300))
    for i in range(60, 90):
        out[i] = out[20]
    for i in range(90, 100):
        out[i] = f"{words(random, 30)} {passage} {words(random, 30)}"
    out[100] = words(random, 30_000)
    out[101] = "Ünï çödé, 'quoted' text's end — 漢字. " * 40
    out[102] = out[100] + " tail"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i == 9 else "big" if i % 3 else f"s{i % 5}", "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_duplicates(docs, texts):
    squeezed = {i: "".join(c for c in t or "" if c not in " \t\n\v\f\r") for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i, t in squeezed.items():
        groups.setdefault(t, []).append(i)
    found = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(docs).collect()}
    assert found.keys() == texts.keys()
    for same, members in groups.items():
        best = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (best, len(members), i == best)
            assert found[i]["text_sha256"] == hashlib.sha256(same.encode()).hexdigest()
    left = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns and left.count() == len(groups)


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = sharding.shard_documents(docs, 5).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    shard_of: dict[str, set[int]] = {}
    for r in rows:
        shard_of.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert all(len(s) == 1 for s in shard_of.values())


def test_smallest_capacity_against_all_cuts():
    from itertools import combinations
    random = Random(2)
    for _ in range(60):
        sizes = [random.randint(1, 30) for _ in range(random.randint(1, 9))]
        shards = random.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes))))
                   for n in range(min(shards, len(sizes))) for cut in combinations(range(1, len(sizes)), n))
        assert sharding.smallest_capacity(sizes, shards) == best
        load = Counter()
        for size, shard in zip(sizes, sharding.contiguous_shards(sizes, shards)):
            load[shard] += size
        assert max(load.values()) == best and sum(load.values()) == sum(sizes)


def test_near_duplicate_groups_against_all_pairs(docs, texts):
    prints = {i: simhash.fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        before = dict(group)
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
        if group == before:
            break
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_and_links_connect(spark, radius):
    random = Random(radius)
    masks = simhash.covering_masks(radius)
    for _ in range(500):
        changed = sum(1 << i for i in random.sample(range(64), radius))
        assert any(m & changed == 0 for m in masks)
    near = random.getrandbits(63)
    values = {near, near ^ sum(1 << i for i in random.sample(range(60), radius)), near ^ sum(1 << i for i in random.sample(range(60), radius + 4))}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius).collect()
    assert links and all((r["a"] ^ r["b"]).bit_count() <= radius for r in links)


def test_mix_stays_within_a_block_of_its_weights(docs, texts):
    rows = mixing.mixed_order(docs, {"big": 3.0, "s0": 1.0}, block_rows=2).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    blocks = sorted({(r["slot"], r["source"]) for r in rows if r["phase"] == "target"})
    assert len(blocks) == len({slot for slot, _ in blocks})
    big = 0
    for n, (_, source) in enumerate(blocks, 1):
        big += source == "big"
        assert abs(big - 0.75 * n) < 1
    assert mixing.mix(docs).count() == len(texts) and mixing.mix(docs).columns == docs.columns


def placed_blocks(blocks: dict[str, int], weights: dict[str, float]) -> list[str]:
    """The source of each block, in the order of the plan."""
    order = {begin + n // len(slots) * period + slots[n % len(slots)]: source
             for source, begin, period, _, slots in mixing.mixing_plan(blocks, weights) for n in range(blocks[source])}
    assert len(order) == sum(blocks.values())
    return [order[slot] for slot in sorted(order)]


def test_sources_keep_their_weights_when_another_runs_out():
    blocks = {"a": 3000, "b": 1500, "c": 700, "tiny": 1, "unnamed": 40}
    placed = placed_blocks(blocks, {"a": 2.0, "b": 1.0, "c": 1.0, "tiny": 1.0})
    # All but the tiny source last for 2800 blocks.
    for at in range(100, 2700, 100):
        held = Counter(placed[at:at + 100])
        assert abs(held["a"] - 50) <= 2 and abs(held["b"] - 25) <= 2 and abs(held["c"] - 25) <= 2
    assert set(placed[-40:]) == {"unnamed"}


def test_mix_against_a_direct_simulation():
    random = Random(15)
    for _ in range(20):
        weights = {f"s{i}": random.choice([1, 1, 2, 5, 40]) for i in range(random.randint(2, 12))}
        blocks = {s: random.randint(1, 3000) for s in weights}
        quotas = mixing.whole_quotas(weights, mixing.PERIOD)
        done, expected, slot = dict.fromkeys(weights, 0), [], 0
        while any(done[s] < blocks[s] for s in weights):
            # Of the blocks released by now, the one that is due first has the slot.
            ready = [(-(-(done[s] + 1) * mixing.PERIOD // q), s) for s, q in quotas.items() if done[s] * mixing.PERIOD // q <= slot]
            source = min(ready)[1]
            expected += [source] if done[source] < blocks[source] else []
            done[source] += 1
            slot += 1
        assert placed_blocks(blocks, weights) == expected


def test_plan_of_many_sources_is_small():
    blocks = {f"s{i}": i % 70 + 1 for i in range(10_000)}
    plan = mixing.mixing_plan(blocks, {s: n ** 0.7 for s, n in blocks.items()})
    assert len(plan) == len(blocks) and sum(len(slots) for *_, slots in plan) == 160_000


def test_rows_keep_all_their_columns(spark):
    random = Random(16)
    names = ["slot", "block", "place", "_position", "phase", "_source", "_row", "_text", "_values", "a.b", "doc_id", "text", "source", "lang"]
    rows = [(*[f"{name}{i}" for name in names[:10]], i, words(random, 60), f"s{i % 3}", "en", {"key": i}) for i in range(30)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names) + ", held map<string, long>")
    labels = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    for kept in (mixing.mix(docs), exact_dedup.drop_duplicates(docs), simhash.drop_near_duplicates(docs), quality.drop_low_quality(docs, labels)):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)


def test_rows_with_shared_or_missing_ids_are_kept(spark):
    random = Random(6)
    first, second, third, fourth, copied = (words(random, 80) for _ in range(5))
    rows = [(None, first), (None, second), (7, third), (7, copied), (3, copied), (8, fourth), (8, fourth)]
    docs = spark.createDataFrame([(i, text, "en", "s", None, None) for i, text in rows], SCHEMA)
    texts = sorted([first, second, third, fourth, copied])
    assert sorted(r["text"] for r in exact_dedup.drop_duplicates(docs).collect()) == texts
    assert sorted(r["text"] for r in simhash.drop_near_duplicates(docs).collect()) == texts
    assert sorted(r["text"] for r in mixing.mix(docs).collect()) == sorted(text for _, text in rows)


def test_most_frequent_word_is_found_anywhere():
    share = quality.form_features("first some again longest again middle again end")[quality.FEATURES.index("most_frequent_word")]
    assert share == 3 / 8


def test_quality_is_decided_for_each_row(spark):
    random = Random(8)
    # Texts made up for the test: prose, and one word repeated.
    good = [". ".join(words(random, 9).capitalize() for _ in range(8)) + "." for _ in range(121)]
    bad = ["###! " * random.randint(40, 90) for _ in range(42)]
    rows = [*enumerate(good[:120]), *enumerate(bad[:40], 200), (500, good[120]), (500, bad[40]), (None, bad[41])]
    docs = spark.createDataFrame([(i, text, "en", "s", None, None) for i, text in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in rows[:160]], "doc_id long, quality int")
    left = [(r["doc_id"], r["text"]) for r in quality.drop_low_quality(docs, labels).collect()]
    assert [text for i, text in left if i in (500, None)] == [good[120]]


def test_sequences_follow_the_order_of_the_documents(spark, tokenizer_file, tmp_path):
    random = Random(9)
    rows = [(random.getrandbits(40), "a " * random.choice([150, 333, 420, 700, 2500]), "en", "s", None, None) for _ in range(3000)]
    place = {row[0]: i for i, row in enumerate(rows)}
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.pack_sequences(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert sorted({r["doc_id"] for r in found}) == sorted(place)
    last = max(r["sequence_id"] for r in found)
    assert {r["sequence_id"] for r in found} == set(range(last + 1))
    assert sum(abs(r["sequence_id"] / last - place[r["doc_id"]] / len(rows)) for r in found) / len(found) < 0.03
    held: dict[int, list[tuple[int, int]]] = {}
    for r in found:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in held.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= packing.CAPACITY


def test_packing_round_trip(docs, texts, tokenizer_file):
    capacity = 256
    rows = packing.pack_documents(docs, tokenizer_file, capacity).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    sequences: dict[int, list] = {}
    for r in rows:
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        own = ids[r["start"]:r["start"] + capacity]
        assert r["start"] == r["piece"] * capacity and r["length"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= math.ceil(total / capacity) * 1.05 + 1


@pytest.mark.parametrize("ids", ["distinct", "shared"])
def test_repeated_passages_against_all_windows(spark, docs, texts, ids):
    length = 400
    rows = [(i if ids == "distinct" else None if i % 3 == 0 else i % 5, t) for i, t in texts.items()]
    seen = Counter(b[i:i + length] for b in ((t or "").encode() for _, t in rows) for i in range(len(b) - length + 1))
    expected = []
    for doc, text in rows:
        b = (text or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        left = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((doc, len(b), sum(gone), spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
    table = docs if ids == "distinct" else spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, repeats.remove_repeats(table, length).collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("at_once", [4096, 3])
def test_search_against_scoring_every_text(docs, texts, monkeypatch, at_once):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    letters = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
    counts = {i: Counter((t or "").encode().translate(letters).split()) for i, t in texts.items()}
    n, df = len(texts), Counter(w for c in counts.values() for w in c)
    mean = sum(c.total() for c in counts.values()) / n
    found: dict[int, list[int]] = {}
    for r in search.search(docs, F.col("doc_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["doc_id"])
    for query in (i for i in texts if i % 10 == 0):
        scores = {i: round(sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                               for w in counts[query] if w in c), 7) for i, c in counts.items()}
        best = sorted((i for i in scores if scores[i]), key=lambda i: (-scores[i], i))[:5]
        assert found.get(query, []) == best


def test_license_notices(spark):
    filler = words(Random(3), 300)
    notice = license_scan.NOTICES["MIT"][2]
    rows = spark.createDataFrame([
        (1, f"{filler}\nReleased under the MIT License.\n{filler}"), (2, notice.replace("free of charge", "free of cost")),
        (3, "Licensed under the Apache License, Version 2.0."), (4, filler), (5, None), (6, ""), (7, "under the MIT"),
        (8, "This work is licensed under the GNU General Public License, version 3."), (9, " ".join(notice.split()[:12]))],
        "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(rows).collect()} == {
        (1, "MIT"), (2, "MIT"), (3, "Apache-2.0"), (8, "GPL-3.0")}


def test_notices_with_inserted_words_are_found_at_any_start():
    index = license_scan.NoticeIndex(tuple((name, text) for name, texts in license_scan.NOTICES.items() for text in texts))
    random = Random(13)
    for name, texts in license_scan.NOTICES.items():
        for notice in texts:
            split = notice.split()
            own = {tuple(w) for w in zip(*[license_scan.words_of(notice)[i:] for i in range(5)])}
            for inserted in range(7):
                at = random.randrange(len(split) + 1)
                text = " ".join([*["filler"] * random.randrange(60), *split[:at], *["extra"] * inserted, *split[at:], *["filler"] * random.randrange(60)])
                there = {tuple(w) for w in zip(*[license_scan.words_of(text)[i:] for i in range(5)])}
                held = len(own & there) / len(own) if own else float(at in (0, len(split)) or not inserted)
                spread = len(own) + inserted <= len(own) * license_scan.SPREAD or at in (0, len(split))
                if held >= license_scan.CONTAINMENT and spread:
                    # A notice whose version is torn apart may fit that of another version as well.
                    found = {m[0]: m[1] for m in index.matches(text)}
                    assert name in found or inserted and max(found.values()) >= held, text


@pytest.mark.parametrize("text, name", [
    ("Copyright 2020 X. All rights reserved.", "All rights reserved"), ("Under CC0 1.0 Universal", "CC0-1.0"),
    ("redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version.", "LGPL-3.0"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "AGPL-3.0")])
def test_short_and_similar_notices(text, name):
    index = license_scan.NoticeIndex(tuple((n, t) for n, texts in license_scan.NOTICES.items() for t in texts))
    assert [m[0] for m in index.matches(text)] == [name]


def test_quality_of_held_out_documents(spark):
    random = Random(4)
    # Texts made up for the test: prose, and prose spoilt by symbols or repetition.
    def prose() -> str:
        return ". ".join(words(random, 9).capitalize() for _ in range(random.randint(3, 12))) + "."
    spoil = [lambda t: t.replace(" ", "### "), lambda t: t.upper().replace(" ", "!! "), lambda t: t.split()[0] * 1 + (" " + t.split()[0]) * 80]
    rows = [(i, random.choice(spoil)(prose()) if i % 4 == 0 else prose(), "en", f"s{i % 6}", None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    found = {r["doc_id"]: r["accepted"] for r in quality.document_quality(docs, labels).collect()}
    assert len(found) == 401 and not found[400]
    assert sum(found[i] == (i % 4 != 0) for i in range(200, 400)) >= 190
    assert quality.document_quality(docs, labels.limit(0)).count() == 401


def test_page_texts(spark):
    model = html_text.default_model(spark)
    held_out = html_pages.annotated_pages(150, seed=77)
    odd = [(None, ""), ("", ""), ("plain", None), ("<article><h1>A &amp; B</h1><p>One\n two <b>three</b>.<script>x('</p>')</script></article>", "A & B\nOne two three.")]
    pages = spark.createDataFrame([(i, "u", html) for i, (html, _) in enumerate(held_out + odd)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in html_text.extract_main_text(pages, model).collect()}
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    right = sum(found[i]["text"] == text for i, (_, text) in enumerate(held_out))
    assert right >= 0.85 * len(held_out)
    assert all(found[len(held_out) + i]["text"] == text for i, (_, text) in enumerate(odd) if text is not None)


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><body><p>Kept text.</p></body></html>",
    "<head><title>T</title><meta charset=utf-8><p>Kept text.</p>",
    "<head><title>T</title>Kept text.",
    "<body><div><svg/><p>Kept text.</p></div>",
    "<body><div><math /><svg><g><path d='M0'/></g><title>x</title></svg>Kept text.</div>",
    "<head><script>let x;</script><style>p {}</style></head><body>Kept text."])
def test_text_after_an_open_head_or_a_self_closed_element(html):
    assert [text for _, text in html_pages.Page(html).runs] == ["Kept text."]


def test_empty_tables(spark, docs, tokenizer_file):
    none = docs.limit(0)
    assert not sharding.shard_documents(none, 3).count()
    assert not exact_dedup.duplicate_groups(none).count()
    assert not simhash.near_duplicate_groups(none).count()
    assert not mixing.mixed_order(none).count()
    assert not packing.pack_documents(none, tokenizer_file).count()
    assert not repeats.remove_repeats(none).count()
    assert not search.search(none, F.lit(True)).count()
    assert not license_scan.scan_licenses(none).count()
    assert not quality.document_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count()
