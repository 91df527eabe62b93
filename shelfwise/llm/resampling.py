"""Draws the documents of a corpus that are most like a target collection.

A text is described by its runs of one to three words, each put in a bucket by
the CRC-32 of its bytes.  Buckets that are commoner in the target than in the
corpus speak for a document, and Gumbel noise turns the sum into a draw without
replacement.

The CRC of a run follows from the CRC of its first words and those of the next
one.  The most frequent words and pairs of the corpus are therefore looked up
in a broadcast vocabulary of fixed size, which holds their CRC states; all
others are computed from their bytes.  Both give the same buckets."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import stored
from shelfwise.functions.ranking import with_positions
from shelfwise.llm.exact_dedup import with_row_key

BUCKETS = 10_000
#: Words and pairs of words in the broadcast vocabulary, a few megabytes.
FREQUENT_WORDS, FREQUENT_PAIRS = 30_000, 60_000
#: Bytes of text that are worked on at once.
PART = 1 << 18
#: Words that a task counts before it passes their counts on.
COUNTED = 1 << 22

_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _after(zeros: int) -> np.ndarray:
    """What a CRC becomes when ``zeros`` null bytes follow, by each of its bytes."""
    nulls = bytes(zeros)
    none = zlib.crc32(nulls)
    return np.array([zlib.crc32(nulls, byte << 8 * at) ^ none for at in range(4) for byte in range(256)], np.uint32)


_SHORT = np.concatenate([_after(n) for n in range(64)])
_LONG = [_after(64 << n) for n in range(20)]


def _shift(crc: np.ndarray, tables: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    return (tables[(crc & 255) + at] ^ tables[(crc >> 8 & 255) + (at + 256)]
            ^ tables[(crc >> 16 & 255) + (at + 512)] ^ tables[(crc >> 24) + (at + 768)])


def joined(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRCs of left texts followed by right ones of ``length`` bytes, from the
    CRCs of both."""
    out = _shift(left, _SHORT, (length & 63) << 10)
    if (rest := length >> 6).any():
        for bit, table in enumerate(_LONG):
            out = np.where(rest >> bit & 1, _shift(out, table), out)
    return out ^ right


class Vocabulary(dict):
    """CRC states of words and of frequent pairs of words.

    The state of a word holds the CRC of a space and the word in its low 32
    bits, and the length of both above them.  A word that is not in the
    vocabulary gets its state from its bytes."""

    SLOTS = 1 << 17

    def __init__(self, words: Sequence[bytes] = (), pairs: Sequence[tuple[int, int]] = ()):
        super().__init__((word, self[word]) for word in words)
        self.first, self.second = np.full((2, self.SLOTS), -1, np.int64)
        self.pair = np.zeros(self.SLOTS, np.uint32)
        # The later of two entries takes a slot, so the most frequent pairs come last.
        first, second = np.array(pairs, np.int64).reshape(-1, 2)[::-1].T
        slots = self._slots(first, second)
        self.first[slots], self.second[slots] = first, second
        self.pair[slots] = self._joined(first, second)

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word, _SPACE) | len(word) + 1 << 32

    def _slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 31 ^ second) & self.SLOTS - 1

    @staticmethod
    def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return joined(_alone(first), second.astype(np.uint32), second >> 32)

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """CRCs of pairs of words joined by a space, from their states."""
        slots = self._slots(first, second)
        out = self.pair[slots]
        rare = np.flatnonzero((self.first[slots] != first) | (self.second[slots] != second))
        out[rare] = self._joined(first[rare], second[rare])
        return out

    def buckets(self, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows of all words, rows of all runs, buckets of all runs) of one
        to three words inside a text, in parts of bounded size."""
        rows, states = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for new_rows, words in word_parts(texts):
            old = len(states)
            rows = np.concatenate([rows, new_rows])
            states = np.concatenate([states, np.fromiter(map(self.__getitem__, words), np.int64, len(words))])
            pairs = self.pairs(states[:-1], states[1:])
            triples = joined(pairs[:-1], states[2:].astype(np.uint32), states[2:] >> 32)
            in_pair, in_triple = rows[:-1] == rows[1:], rows[:-2] == rows[2:]
            in_pair[:max(old - 1, 0)] = False
            crc = np.concatenate([_alone(states[old:]), pairs[in_pair], triples[in_triple]])
            yield new_rows, np.concatenate([new_rows, rows[1:][in_pair], rows[2:][in_triple]]), crc - crc // BUCKETS * BUCKETS
            rows, states = rows[-2:], states[-2:]


_SPACE = zlib.crc32(b" ")
_SPACES = np.array([zlib.crc32(bytes(n), _SPACE) ^ zlib.crc32(bytes(n)) for n in range(64)], np.uint32)


def _alone(states: np.ndarray) -> np.ndarray:
    """CRCs of words without the space before them."""
    crc, length = states.astype(np.uint32), (states >> 32) - 1
    if (length < 64).all():
        return crc ^ _SPACES[length]
    return crc ^ joined(np.full(len(crc), _SPACE, np.uint32), np.uint32(0), length)


def word_parts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """(rows, words) of all texts in order, at least ``PART`` bytes at a time.

    Words are runs of digits, letters and characters beyond ASCII, with A to Z
    lower-cased.  A long text is spread over several parts."""
    words: list[bytes] = []
    rows, counts, size = [], [], 0
    for row, text in enumerate(texts):
        text, start = text.translate(_LETTERS), 0
        while start < len(text):
            end = text.find(b" ", start + PART)
            end = len(text) if end < 0 else end
            found = text[start:end].split()
            words += found
            rows.append(row)
            counts.append(len(found))
            size += end - start
            start = end
            if size >= PART:
                yield np.repeat(rows, counts), words
                words, rows, counts, size = [], [], [], 0
    if words:
        yield np.repeat(rows, counts), words


def _texts(docs: DataFrame, text_col: str, others: Sequence = ()) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"), *others)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _most(counts: np.ndarray, size: int) -> np.ndarray:
    """Where ``counts`` has its ``size`` largest values, those of 1 left out."""
    at = np.flatnonzero(counts > 1)
    return at if len(at) <= size else at[np.argpartition(-counts[at], size)[:size]]


def frequent_vocabulary(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """The most frequent words and pairs of words of all texts.

    Every ``COUNTED`` words are counted in memory, and their most frequent
    words and pairs are then added up over the corpus."""
    def counts_of(numbers: _Numbers, found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        own, states = np.concatenate(found), np.array([Vocabulary.__missing__(None, w) for w in numbers], np.int64)
        counts = np.bincount(own)
        top, names = _most(counts, FREQUENT_WORDS), list(numbers)
        pairs, n = np.unique(own[:-1] << 32 | own[1:], return_counts=True)
        both = _most(n, FREQUENT_PAIRS)
        first, second = states[pairs[both] >> 32], states[pairs[both] & 0xFFFFFFFF]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[i] for i in top] + [None] * len(both), pa.binary()),
             pa.array(np.concatenate([np.zeros_like(top), first])), pa.array(np.concatenate([np.zeros_like(top), second])),
             pa.array(np.concatenate([counts[top], n[both]]))], ["word", "first", "second", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found, size = _Numbers(), [], 0
        for batch in batches:
            for _, words in word_parts(text.as_py() for text in batch.column(0)):
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= COUNTED:
                    yield from counts_of(numbers, found)
                    numbers, found, size = _Numbers(), [], 0
        if found:
            yield from counts_of(numbers, found)

    counts = stored(_texts(docs, text_col).mapInArrow(counted, "word binary, first long, second long, n long")
                    .groupBy("word", "first", "second").agg(F.sum("n").alias("n")))
    most = [F.desc("n"), "word", "first", "second"]
    words = counts.where("word is not null").orderBy(*most).limit(FREQUENT_WORDS).collect()
    pairs = counts.where("word is null").orderBy(*most).limit(FREQUENT_PAIRS).collect()
    return Vocabulary([bytes(r["word"]) for r in words], [(r["first"], r["second"]) for r in pairs])


def bucket_totals(docs: DataFrame, vocabulary: Broadcast[Vocabulary], text_col: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall in each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in vocabulary.value.buckets(text.as_py() for text in batch.column(0)):
                totals += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = _texts(docs, text_col).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    out[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much commoner each bucket is in the
    target, with one more run in each; rounded down."""
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def draw_scores(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score, rank and
    the columns ``keep``.

    ``rank`` counts the drawn documents from 1 and is null for all others: of
    the documents with at least ``least_words`` words, ``percent`` of a hundred
    with the highest scores are drawn, ties to the smaller id.  The noise of a
    score depends on ``seed`` and the id alone.  A null text is an empty one; a
    text without words has weight 0.  Rows that share an id share its noise and
    are ranked one after the other.  An empty ``target`` gives every bucket a
    gain by its rarity alone; an empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(frequent_vocabulary(docs, text_col))
    gains = bucket_gains(bucket_totals(docs, vocabulary, text_col), bucket_totals(target, vocabulary, text_col))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = np.zeros((3, batch.num_rows), np.int64)
            for word_rows, rows, buckets in vocabulary.value.buckets(text.as_py() for text in batch.column(0)):
                words += np.bincount(word_rows, minlength=len(words))
                features += np.bincount(rows, minlength=len(words))
                weights += np.bincount(rows, gains[buckets], len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(words), pa.array(features), pa.array(weights)],
                                             [*batch.schema.names[1:], "_words", "n_features", "weight"])

    rows = _texts(docs, text_col, [F.col(id_col).alias("doc_id"), *keep])
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    weights = stored(rows.mapInArrow(weighed, f"{types}, _words long, n_features long, weight long"))

    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((hashed.cast("double") + 0.5) / 4294967296.0)))
    enough = F.col("_words") >= least_words
    drawn = percent * weights.where(enough).count() // 100
    placed = with_positions(weights.withColumn("score", F.col("weight") + noise), [], [enough.desc(), F.desc("score"), F.asc("doc_id")])
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("_index") < drawn, F.col("_index") + 1).alias("rank"), *keep)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The drawn rows of ``docs`` with all their columns.  Rows that repeat both
    id and text are drawn together."""
    keyed = with_row_key(docs, id_col, text_col)
    texts = target.select(F.col(f"`{text_col}`").alias("_text"))
    drawn = draw_scores(keyed, texts, percent, least_words, seed, "_row.id", "_text", keep=["_row"]).where("rank is not null")
    return keyed.join(drawn.select("_row").distinct(), "_row", "left_semi").select("_values.*")
