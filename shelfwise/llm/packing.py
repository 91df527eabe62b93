"""Packing of tokenized documents into as few fixed-size sequences as possible.

Documents are cut only where they exceed a sequence.  What matters for packing
is then the histogram of piece lengths, whose size is bounded by the sequence
length: patterns of a few lengths that fill a sequence are enumerated,
non-negative least squares fits how often to use each so that together they
reproduce the histogram, and what rounding leaves over is packed best-fit.  The
resulting plan has one entry per pattern whatever the number of documents."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.functions.ranking import with_positions
from shelfwise.llm.positions import numbered

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: Words whose ids a Python worker remembers, and texts it splits at once.
REMEMBERED_WORDS = 600_000
TEXTS_AT_ONCE = 512
#: A Latin-1 letter or digit followed by an ASCII mark other than an apostrophe.
WORD_BEFORE_MARK = r"([0-9a-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"
FIT_STEPS = 400
#: Sequences of one pattern that a single row of the plan stands for.
REPEATS_AT_ONCE = 1000
#: Multiples of it, less their whole part, are spread evenly between 0 and 1.
GOLDEN = 0.6180339887498949


class WordTokenizer:
    """Ids of whole texts from a tokenizer file that lower-cases texts, drops
    white space and keeps letters, digits and other characters apart, so that
    every distinct word is encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[str, bytes] = {}

    def _word_ids(self, words: list[str]) -> list[bytes]:
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        new = [w for w in words if w not in self._ids]
        for word, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._ids[word] = array("I", encoded.ids).tobytes()
        return [self._ids[w] for w in words]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, followed by the end-of-document id."""
        texts = pc.fill_null(texts, "")
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_BEFORE_MARK, r"\1 \2")
        # Special tokens are found in the text as it is written.
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, apart))
        distinct = words.flatten().dictionary_encode()
        found = self._word_ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        pool = np.frombuffer(b"".join(found), "<u4")
        starts = np.cumsum(sizes) - sizes
        which, offsets = distinct.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
        for begin, end in zip(offsets[:-1], offsets[1:]):
            own = which[begin:end]
            n = sizes[own]
            shift = starts[own] - (np.cumsum(n) - n)
            ids = pool[np.repeat(shift, n) + np.arange(n.sum())]
            yield np.append(ids, np.uint32(END_OF_DOCUMENT))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it knows."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces.

    ``tokenizer_file`` is a path that every machine can read.  A null text is
    an empty one, whose only id is the end of document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = [(row, start // capacity, start, min(capacity, len(ids) - start),
                          zlib.crc32(ids[start:start + capacity].tobytes()))
                         for row, ids in enumerate(tokenizer.encode(part.column(1)))
                         for start in range(0, len(ids), capacity)]
                row, piece, start, length, crc = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def filling_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to four of ``lengths`` (0 for none), one per row, each
    closed with the longest length that still fits.

    Every length starts patterns with itself, with a spread of other lengths,
    and with pairs of them; the number of patterns is bounded by ``capacity``."""
    floor = np.zeros(capacity + 1, np.int64)
    floor[lengths] = lengths
    floor = np.maximum.accumulate(floor)
    spread = np.unique(lengths[np.linspace(0, len(lengths) - 1, 24).astype(int)])
    a = lengths[:, None, None]
    b = np.concatenate([[0], spread])[None, :, None]
    c = np.concatenate([[0], spread[::4]])[None, None, :]
    a, b, c = (x.ravel() for x in np.broadcast_arrays(a, b, c))
    fits = a + b + c <= capacity
    a, b, c = a[fits], b[fits], c[fits]
    rows = np.stack([a, b, c, floor[capacity - a - b - c]], axis=1)
    return np.unique(np.sort(rows, axis=1), axis=0)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts x that least-squares fit the summed patterns
    to ``histogram`` (count by length), by multiplicative updates."""
    used = (patterns > 0).astype(float)

    def summed(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (used * x[:, None]).ravel(), len(histogram))

    def gathered(y: np.ndarray) -> np.ndarray:
        return (y[patterns] * used).sum(axis=1)

    target = gathered(histogram.astype(float))
    x = np.full(len(patterns), histogram.sum() / max(1, len(patterns)))
    for _ in range(FIT_STEPS):
        x *= target / np.maximum(gathered(summed(x)), 1e-12)
    return x


def packing_plan(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that hold every piece of ``histogram``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns = filling_patterns(lengths, capacity)
        patterns = patterns[patterns.sum(axis=1) > capacity - capacity // 256]
        repeats = fitted_repeats(patterns, left) if len(patterns) else np.zeros(0)
        for k in np.argsort(-repeats, kind="stable"):
            needed = Counter(int(x) for x in patterns[k] if x)
            times = min(round(float(repeats[k])), *(int(left[x]) // n for x, n in needed.items()))
            if times > 0:
                plan.append((tuple(sorted(needed.elements(), reverse=True)), times))
                for x, n in needed.items():
                    left[x] -= n * times
    while left.any():
        chosen, room = [], capacity
        rest = left.copy()
        while (fitting := np.flatnonzero(rest[:room + 1])).size:
            chosen.append(int(fitting[-1]))
            rest[chosen[-1]] -= 1
            room -= chosen[-1]
        needed = Counter(chosen)
        times = min(int(left[x]) // n for x, n in needed.items())
        plan.append((tuple(chosen), times))
        for x, n in needed.items():
            left[x] -= n * times
    return plan


def in_order(pieces: DataFrame, plan: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """``pieces`` with the sequence_id and offset that ``plan`` gives them, so
    that sequences follow the order of the pieces' column ``at``.

    The repeats of every pattern are spread evenly over that order, pieces of
    one length take that length's places from first to last, and sequences are
    numbered by the mean position of their pieces."""
    patterns = [(n, repeats, n * GOLDEN % 1, [(length, sum(lengths[:i])) for i, length in enumerate(lengths)])
                for n, (lengths, repeats) in enumerate(plan)]
    at_once = F.lit(REPEATS_AT_ONCE).cast("long")
    places = (pieces.sparkSession.createDataFrame(
        patterns, "pattern int, repeats long, shift double, places array<struct<length: long, offset: long>>")
        .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("repeats") - 1, at_once))).repartition("pattern", "first")
        .withColumn("repeat", F.explode(F.sequence("first", F.least(F.col("first") + at_once, F.col("repeats")) - 1)))
        .select("pattern", "repeat", ((F.col("repeat") + F.col("shift")) / F.col("repeats")).alias("when"), F.inline("places")))
    places = with_positions(places, ["length"], [F.col(c) for c in ("when", "pattern", "repeat", "offset")]).drop("_before", "when")
    placed = with_positions(pieces, [], [F.col("at"), F.col("piece")]).withColumnRenamed("_index", "position").drop("_before", "at")
    placed = with_positions(placed, ["length"], [F.col("position")]).drop("_before")
    placed = checkpointed(placed.join(places, ["length", "_index"]).drop("_index"))
    sequences = placed.groupBy("pattern", "repeat").agg(F.avg("position").alias("mean"))
    sequences = with_positions(sequences, [], [F.col("mean"), F.col("pattern"), F.col("repeat")])
    return placed.join(sequences.select("pattern", "repeat", F.col("_index").alias("sequence_id")), ["pattern", "repeat"])


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text", order: Column | None = None) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.

    Pieces of a sequence lie without gaps from offset 0.  Pieces of one length
    take that length's places in the plan by their position among them.  With
    ``order``, a value of its own for each row, sequences follow it: every
    stretch of them is made of a stretch of ``docs``.  Rows that share an id
    are packed one by one.  An empty table gives an empty result.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if order is None:
        pieces = checkpointed(token_pieces(docs, tokenizer_file, capacity, id_col, text_col))
    else:
        rows = docs.select(F.struct(F.col(id_col).alias("id"), order.alias("at")).alias("row"), F.col(text_col).alias("text"))
        pieces = checkpointed(token_pieces(rows, tokenizer_file, capacity, "row", "text")
                              .select(F.col("doc_id.id").alias("doc_id"), F.col("doc_id.at").alias("at"), *columns[1:]))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = packing_plan(histogram, capacity)
    if order is not None:
        return in_order(pieces, plan).select(*columns, "sequence_id", "offset")
    places, sequence, seen = [], 0, Counter()
    for lengths, repeats in plan:
        offsets: dict[int, list[int]] = {}
        offset = 0
        for length in lengths:
            offsets.setdefault(length, []).append(offset)
            offset += length
        for length, at in offsets.items():
            places.append((length, seen[length], seen[length] + repeats * len(at), sequence, at))
            seen[length] += repeats * len(at)
        sequence += repeats
    ranges = docs.sparkSession.createDataFrame(
        places, "length long, _from long, _to long, _sequence long, _offsets array<long>")
    placed = numbered(pieces, ["length"], ["doc_id", "piece"], sum(histogram.values()), "_nth")
    nth, slots = F.col("_nth") - F.col("_from"), F.size("_offsets")
    return (placed.join(F.broadcast(ranges), "length")
            .where((F.col("_nth") >= F.col("_from")) & (F.col("_nth") < F.col("_to")))
            .select(*columns,
                    (F.col("_sequence") + F.floor(nth / slots)).alias("sequence_id"),
                    F.get("_offsets", (nth % slots).cast("int")).alias("offset")))
