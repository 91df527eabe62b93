"""Exact top-k search by BM25 over sharded inverted indexes.

Block-max WAND skips documents that cannot reach the k-th score so far.  A shard
keeps, for each frequent term, its highest impact in each block of documents.
A query reads the short postings of its rare terms in full; what these give a
document, plus the block's highest impacts of the frequent terms, bounds its
score.  The best bounds are scored first, and frequent terms are then looked up
only where the bound reaches the k-th score, which rises from shard to shard.
Scores use statistics of the whole corpus, so the shards' best rows merge exactly.

Documents stay where they are: each task indexes the shards it reads and answers
a broadcast block of queries with them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import checkpoint_dir, checkpointed

K1, B = 1.2, 0.75
SHARD_ROWS = 8_192
BLOCK_ROWS = 32
#: Queries that are broadcast at once, some kilobytes each.
QUERIES_AT_ONCE = 4_096
FREQUENT = 6
FIRST_SCORED = 128
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", asks: Column | None = None) -> DataFrame:
    """(doc_id, asks, words, terms, counts): the terms of a text as sorted hashes.
    Terms are runs of letters and digits, ASCII letters lower-cased."""
    asks = F.lit(False) if asks is None else F.coalesce(asks, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), asks.alias("asks"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            words, terms, counts = [], [], []
            for text in batch.column(1):
                found = Counter((text.as_py() or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split())
                hashes = np.array([digest(w) for w in found], np.uint64).view(np.int64)
                order = np.argsort(hashes)
                terms.append(hashes[order])
                counts.append(np.fromiter(found.values(), np.int32, len(found))[order])
                words.append(found.total())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(words, pa.int64()), pa.array(terms, pa.list_(pa.int64())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "asks", "words", "terms", "counts"])

    return rows.mapInArrow(counted, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, asks boolean, words long, "
                                    "terms array<long>, counts array<int>")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges [start, end), one after the other."""
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Shard:
    """The inverted index of some documents.

    Terms in at least one of ``FREQUENT`` documents have a table of impacts by
    document, with their highest impact in each block; all others have postings."""

    def __init__(self, docs: pd.DataFrame, mean_words: float):
        # Documents alike in language and length share blocks, which keeps the bounds tight.
        leading = [t[np.argmax(c)] if len(t) else 0 for t, c in zip(docs["terms"], docs["counts"])]
        docs = docs.iloc[np.lexsort((docs["doc_id"], docs["words"], leading))]
        self.ids = docs["doc_id"].to_numpy()
        terms = np.concatenate([*docs["terms"], np.zeros(0, np.int64)])
        counts = np.concatenate([*docs["counts"], np.zeros(0, np.int32)])
        rows = np.repeat(np.arange(len(docs), dtype=np.int32), docs["terms"].str.len())
        norms = K1 * (1 - B + B * docs["words"].to_numpy() / mean_words)
        order = np.argsort(terms, kind="stable")
        terms, self.rows = terms[order], rows[order]
        self.impacts = counts[order] * (K1 + 1) / (counts[order] + norms[self.rows])
        self.terms, first = np.unique(terms, return_index=True)
        self.starts = np.append(first, len(terms))

        frequent = np.flatnonzero(np.diff(self.starts) * FREQUENT >= len(docs))
        self.column = np.full(len(self.terms), -1)
        self.column[frequent] = np.arange(len(frequent))
        blocks = -(-len(docs) // BLOCK_ROWS)
        self.table = np.zeros((blocks * BLOCK_ROWS, len(frequent)))
        for column, term in enumerate(frequent):
            own = slice(self.starts[term], self.starts[term + 1])
            self.table[self.rows[own], column] = self.impacts[own]
        self.peaks = self.table.reshape(blocks, BLOCK_ROWS, len(frequent)).max(axis=1)

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents that score at least ``least``, ties by id."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = self.terms[at] == terms
        at, weights = at[here], weights[here]
        column = self.column[at]
        looked_up = np.zeros(self.table.shape[1])
        looked_up[column[column >= 0]] = weights[column >= 0]
        at, weights = at[column < 0], weights[column < 0]
        begin, end = self.starts[at], self.starts[at + 1]
        postings = _ranges(begin, end)
        partial = np.bincount(self.rows[postings], self.impacts[postings] * np.repeat(weights, end - begin), len(self.ids))
        bounds = (partial + np.repeat(self.peaks @ looked_up, BLOCK_ROWS)[:len(partial)]) * (1 + 1e-9)

        def scored(rows: np.ndarray) -> np.ndarray:
            return np.round(partial[rows] + self.table[rows] @ looked_up, 9)

        least = max(least, 1e-9)
        if len(bounds) > FIRST_SCORED > k:
            least = max(least, np.partition(scored(np.argpartition(-bounds, FIRST_SCORED)[:FIRST_SCORED]), -k)[-k])
        rows = np.flatnonzero(bounds >= least - 1e-9)
        scores = scored(rows)
        rows, scores = rows[scores >= least], scores[scores >= least]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


Best = tuple[np.ndarray, np.ndarray]


def _merged(a: Best, b: Best, k: int) -> Best:
    ids, scores = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def best_documents(held: Iterator[pa.RecordBatch], queries: Sequence[Best], mean_words: float, k: int) -> list[Best]:
    """The k best documents of ``held`` for each query, one shard after the other."""
    best: list[Best | None] = [None] * len(queries)
    waiting, rows = [], 0
    for batch in chain(held, [None]):
        if batch is not None:
            waiting.append(batch)
            rows += batch.num_rows
            if rows < SHARD_ROWS:
                continue
        docs = pa.Table.from_batches(waiting).to_pandas() if rows else pd.DataFrame({"words": []})
        waiting, rows = [], 0
        if not docs["words"].any():
            continue
        shard = Shard(docs, mean_words)
        for i, (terms, weights) in enumerate(queries):
            so_far = best[i]
            least = so_far[1][-1] if so_far and len(so_far[1]) == k else 0.0
            found = shard.top(terms, weights, k, least)
            best[i] = _merged(so_far, found, k) if so_far else found
    return best


def search(docs: DataFrame, is_query: Column, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): for every row of ``docs`` for which
    ``is_query`` holds, the k rows whose texts score highest for its terms.

    A query is a whole text; each of its distinct terms counts once.  It finds
    itself and its copies like any other row; ties go to the smaller id.  Rows
    without a term in common are not returned, so a null or empty query has no
    results.  Query rows that share an id ask one question with all their terms;
    other rows that share an id are found one by one.  The documents are stored
    once and read once for every ``QUERIES_AT_ONCE`` queries.
    """
    spark = docs.sparkSession
    indexed = checkpointed(term_counts(docs, id_col, text_col, is_query))
    n, words = indexed.agg(F.count(F.lit(1)), F.coalesce(F.avg("words"), F.lit(1.0))).first()
    mean_words = max(words, 1e-9)

    asked = indexed.where("asks").select(F.col("doc_id").alias("query_id"), F.explode("terms").alias("term")).distinct()
    frequencies = indexed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    queries = checkpointed(
        asked.join(frequencies, "term").groupBy("query_id")
        .agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("weight")))).alias("q"))
        .select("query_id", F.col("q.term").alias("terms"), F.col("q.weight").alias("weights")))
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    numbered = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))

    id_type = indexed.schema["doc_id"].dataType.simpleString()
    folder = f"{checkpoint_dir(spark)}/search-{uuid4().hex}"
    for block in range(blocks):
        asking = numbered.where(F.col("block") == block).toArrow()
        shared = spark.sparkContext.broadcast((asking["query_id"].combine_chunks(), [
            (t.values.to_numpy(), w.values.to_numpy()) for t, w in zip(asking["terms"], asking["weights"])]))

        def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, asking = shared.value
            best = best_documents(batches, asking, mean_words, k)
            found = [i for i, b in enumerate(best) if b is not None and len(b[0])]
            if found:
                rows = np.repeat(found, [len(best[i][0]) for i in found])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), pa.array(np.concatenate([best[i][0] for i in found]), ids.type),
                     pa.array(np.concatenate([best[i][1] for i in found]))], ["query_id", "doc_id", "score"])

        (indexed.select("doc_id", "words", "terms", "counts").mapInArrow(answered, f"query_id {id_type}, doc_id {id_type}, score double")
         .write.mode("append").parquet(folder))
        shared.unpersist()
    answers = spark.read.schema(f"query_id {id_type}, doc_id {id_type}, score double").parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
