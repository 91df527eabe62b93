"""Removes passages that occur more than once in a corpus.

A passage is a string of ``LENGTH`` bytes, so every position of every text
starts one: too many to sort or shuffle as suffixes.  They are put in buckets
first.  Among the short grams inside a passage the one with the least hash is
its anchor, which equal passages share, and neighbouring passages with one
anchor form a run.  Equal runs are settled by one hash each.  Only where runs
with equal anchors differ are their passages compared one by one."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import stored

LENGTH, GRAM = 400, 192
#: Positions of a text that are hashed at once.
POSITIONS_AT_ONCE = 1 << 18

_LOW = np.uint64(0xFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.multiply.accumulate(np.full(POSITIONS_AT_ONCE + LENGTH, _BASE, np.uint64))
_INVERSES = np.multiply.accumulate(np.full(POSITIONS_AT_ONCE + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Polynomial hashes of all strings inside a piece of text."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _POWERS[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings [start, end), which may be given as two slices."""
        return _mixed((self.sums[ends] - self.sums[starts]) * _INVERSES[starts])


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    out, have = x, 1
    while 2 * have <= width:
        out, have = np.minimum(out[:-have], out[have:]), 2 * have
    return np.minimum(out[:len(x) - width + 1], out[width - have:]) if have < width else out


def pieces(size: int, length: int) -> Iterator[tuple[int, int]]:
    """(start, end) of pieces that together hold each string of ``length`` once."""
    for start in range(0, size - length + 1, POSITIONS_AT_ONCE):
        yield start, min(size, start + POSITIONS_AT_ONCE + length - 1)


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(anchor, run, start, size) of the runs of a text: the hash of the anchor
    gram, that of the whole run, its first passage and their number."""
    found = []
    for start, end in pieces(len(data), length):
        hashes = Hashes(data[start:end])
        n = end - start
        grams = hashes.of(slice(0, n - GRAM + 1), slice(GRAM, n + 1))
        least = _sliding_least(grams & ~_LOW | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        anchors = (least & _LOW).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        size = np.diff(first, append=len(anchors))
        anchor = anchors[first]
        whole = hashes.of(first, first + size + (length - 1))
        shape = ((anchor - first) * 1024 + size).astype(np.uint64)
        found.append((grams[anchor].view(np.int64), _mixed(whole + shape * np.uint64(_BASE)).view(np.int64), first + start, size))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _bytes(text: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*values, np.zeros(0, np.int64)]), kind))


def passage_runs(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, anchor, run, start, size) of all runs of all texts."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [runs(_bytes(text), length) for text in batch.column(1)]
            if not each:
                continue
            rows = np.repeat(np.arange(len(each)), [len(x[0]) for x in each])
            anchor, run, start, size = (np.concatenate(x) for x in zip(*each))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(anchor), pa.array(run),
                 pa.array(start, pa.int32()), pa.array(size, pa.int16())], ["doc_id", "anchor", "run", "start", "size"])

    return docs.mapInArrow(found, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                  "anchor long, run long, start int, size short")


def _passages(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(passage, run, nth, again): the hash of every passage of the ``wanted``
    runs (doc_id, run, start, size), each of which is read from one text.

    ``again`` marks passages seen more than once in a batch of texts.  All but
    the first of these get a hash of their own: they are settled, and a passage
    that very many texts share does not meet in one place."""
    listed = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("run", "start", "size")).alias("runs"))
    read = docs.join(listed, "doc_id", "left").select(
        F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"),
        *[F.col(f"runs.{name}").alias(name) for name in ("run", "start", "size")])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 3]
            for text, run, start, size in zip(*(batch.column(i) for i in range(4))):
                if not run.is_valid:
                    continue
                data = _bytes(text)
                run, start, size = (x.values.to_numpy() for x in (run, start, size))
                for begin, end in pieces(len(data), length):
                    own = (start >= begin) & (start < begin + POSITIONS_AT_ONCE)
                    if not own.any():
                        continue
                    n = size[own].astype(np.int64)
                    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    at = np.repeat(start[own] - begin, n) + nth
                    found.append((Hashes(data[begin:end]).of(at, at + length).view(np.int64), np.repeat(run[own], n), nth))
            passage, run, nth = (np.concatenate(x) for x in zip(*found))
            _, first, which, count = np.unique(passage, return_index=True, return_inverse=True, return_counts=True)
            later = np.ones(len(passage), bool)
            later[first] = False
            spread = _mixed(run.view(np.uint64) + nth.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(later, spread, passage)), pa.array(run), pa.array(nth, pa.int16()), pa.array(count[which] > 1)],
                ["passage", "run", "nth", "again"])

    return read.mapInArrow(hashed, "passage long, run long, nth short, again boolean")


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and kept_text.

    Every byte is removed that lies in a string of ``length`` UTF-8 bytes which
    also starts anywhere else in the corpus, the same text included; n_spans
    counts the maximal removed stretches and the digest is of the remaining
    bytes.  ``kept_text`` is what remains, without the parts of characters that a
    cut may leave.  A null text is an empty one; texts shorter than ``length``
    stay as they are.  Rows may share an id or have none.  Strings are told apart
    by hashes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    unclear = texts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("id is null or n > 1")
    # Rows with one id and one text are copies, which lose the same passages.
    clear = unclear.isEmpty()
    texts = texts.select((F.col("id") if clear else F.struct("id", F.xxhash64("text").alias("digest"))).alias("doc_id"), "text")
    all_runs = stored(passage_runs(texts, length))
    by_run = all_runs.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "size")).alias("first"))
    by_anchor = all_runs.groupBy("anchor").agg((F.min("run") != F.max("run")).alias("open")).where("open")
    notable = stored(by_run.join(by_anchor, "anchor", "left").where("open or n > 1").select("anchor", "run", "n", "first.*", "open"))

    passages = _passages(texts, notable.where("open").select("doc_id", "run", "start", "size"), length)
    copies = F.count(F.lit(1)).over(Window.partitionBy("passage"))
    partly = (passages.withColumn("n", copies).where("again or n > 1")
              .groupBy("run").agg(F.collect_list("nth").alias("nth")))
    repeated = (all_runs.join(notable.where("n > 1").select("anchor", "run"), ["anchor", "run"])
                .select("doc_id", "start", "size", F.lit(None).cast("array<smallint>").alias("nth"))
                .unionByName(notable.where("n = 1 and open").join(partly, "run").select("doc_id", "start", "size", "nth")))
    listed = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "nth")).alias("runs"))
    read = texts.join(listed, "doc_id", "left").select(F.col("doc_id" if clear else "doc_id.id").alias("doc_id"), "text", "runs")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = _bytes(text)
                change = np.zeros(len(data) + 1, np.int32)
                for run in found.as_py() or ():
                    at = run["start"] + np.array(run["nth"] if run["nth"] is not None else range(run["size"]))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                kept = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            n_bytes, removed, spans, digest, left = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digest, pa.string()), pa.array(left, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return read.mapInArrow(cleaned, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                                    "n_spans long, kept_sha256 string, kept_text string")
