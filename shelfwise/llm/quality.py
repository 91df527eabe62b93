"""Quality of documents, from their own form and from the site they come from.

A logistic regression over form features gives each document's own evidence.
Hosts, and paths below them, add a second source: their share of good
documents is estimated by hierarchical empirical Bayes, which shrinks a host to
the share of the whole corpus and a path to that of its host, the more so the
fewer documents it has."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.llm.exact_dedup import with_row_key

#: At most about this many labelled documents fit the classifier.
TRAINING_ROWS = 50_000
#: Documents below this probability of being good are rejected: only clear
#: cases, since a good document lost costs more than a bad one kept.
THRESHOLD = 0.3
# Limits of the fitted prior strengths, in documents.
WEAKEST, STRONGEST = 1.0, 10_000.0
MOST_EVIDENCE = 12.0

FEATURES = ("log_words", "word_length", "distinct_words", "upper_case", "digits", "marks", "symbols",
            "other_bytes", "line_words", "distinct_lines", "most_frequent_word", "ended_lines")
_MARKS, _OTHER = 3, 5
_KIND = np.full(256, 4, np.uint8)  # of a byte: 0 lower case, 1 upper case, 2 digit, 3 mark, 4 symbol, 5 non-ASCII, 6 space
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b".,;:'\"-()?", (), range(128, 256), b" \t\n\v\f\r")):
    _KIND[list(_bytes)] = _kind if _bytes else 4


def form_features(text: str | None) -> list[float]:
    """``FEATURES`` of a text; a null text is an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)
    printed = len(data) - kinds[6]
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct = Counter(words)
    return [log(len(words)), printed / len(words), len(distinct) / len(words) ** 0.9,
            *(kinds[k] / printed for k in (1, 2, _MARKS, 4, _OTHER)),
            log(len(words) / len(lines)), len(set(lines)) / len(lines),
            max(distinct.values()) / len(words),
            sum(line.rstrip().endswith((b".", b"!", b"?", b":")) for line in lines) / len(lines)]


def with_form_features(docs: DataFrame, id_col: str, text_col: str, site: Sequence[str]) -> DataFrame:
    """(doc_id, features, level_0, level_1, ...) of every document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"level_{i}") for i, c in enumerate(site)])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([form_features(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found, *batch.columns[2:]],
                                             ["doc_id", "features", *batch.schema.names[2:]])

    levels = "".join(f", level_{i} string" for i in range(len(site)))
    return rows.mapInArrow(measured, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, features array<double>{levels}")


def fitted_evidence(rows: DataFrame, labels: DataFrame, label_col: str) -> tuple[Column, float]:
    """The log-odds of a document being good by its features, and the log-odds
    of the labelled documents it was fitted to.

    Labelled documents beyond ``TRAINING_ROWS`` are sampled by id.  Without
    labels of both classes every document gets the labelled share."""
    marked = (rows.join(labels.select(F.col("doc_id"), F.col(label_col).cast("double").alias("label")).dropna(), "doc_id")
              .select("doc_id", "label", "features"))
    marked = checkpointed(marked)
    good, n = marked.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    share = log((good + 0.5) / (n - good + 0.5))
    if not 0 < good < n:
        return F.lit(share), share
    if n > TRAINING_ROWS:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * TRAINING_ROWS / n))
    model = LogisticRegression(regParam=1e-4, maxIter=60, featuresCol="vector").fit(
        marked.withColumn("vector", array_to_vector("features")).select("vector", "label"))
    terms = [F.lit(float(w)) * F.col("features")[i] for i, w in enumerate(model.coefficients)]
    odds = sum(terms, F.lit(float(model.intercept)))
    odds = F.greatest(F.lit(-MOST_EVIDENCE), F.least(F.lit(MOST_EVIDENCE), odds))
    wordless = F.col("features")[FEATURES.index("word_length")] == 0
    return F.when(wordless, F.lit(-MOST_EVIDENCE)).otherwise(odds), share


def _prior_strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the prior of a group counts for, from the spread of
    the groups' shares around it beyond what their sizes explain."""
    size, share = F.col("n"), F.col("good") / F.col("n")
    expected = mean * (1 - mean)
    between, within, freedom = groups.agg(
        F.sum(size * (share - mean) * (share - mean)), F.sum(expected), F.sum(size)).first()
    groups_n = groups.count()
    if not groups_n or not within or between <= within:
        return STRONGEST
    variance = (between - within) / freedom
    return min(STRONGEST, max(WEAKEST, within / groups_n / variance - 1))


def document_quality(docs: DataFrame, labels: DataFrame, site: Sequence[str] = ("source", "lang"),
                     threshold: float = THRESHOLD, label_col: str = "quality",
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, own_quality, site_quality, quality
    and accepted.

    ``labels`` holds doc_id and ``label_col`` (1 good, 0 bad) for some
    documents.  ``site`` names the columns of a document's host and of the
    paths below it, from wide to narrow; null is a place of its own.
    ``own_quality`` is the classifier's probability, ``site_quality`` the
    narrowest posterior share of good documents without the document itself,
    and ``quality`` combines both.  A text without words counts as surely
    bad where labels allow a classifier.  An empty table gives an empty result.
    """
    rows = checkpointed(with_form_features(docs, id_col, text_col, site))
    odds, prior_odds = fitted_evidence(rows, labels, label_col)
    levels = [f"level_{i}" for i in range(len(site))]
    scored = rows.select("doc_id", *levels, odds.alias("_odds")).withColumn("_own", 1 / (1 + F.exp(-F.col("_odds"))))

    mean = scored.agg(F.avg("_own")).first()[0] or 0.5
    groups = None
    for i in range(len(site)):
        at = levels[:i + 1]
        own = checkpointed(scored.groupBy(*at).agg(F.sum("_own").alias("good"), F.count(F.lit(1)).alias("n")))
        own = own.withColumn("_above", F.lit(mean)) if groups is None else own.join(
            groups.select(*levels[:i], F.col("_share").alias("_above")), levels[:i])
        strength = _prior_strength(own, F.col("_above"))
        groups = own.withColumn("_strength", F.lit(strength)).withColumn(
            "_share", (F.col("good") + strength * F.col("_above")) / (F.col("n") + strength))
    if groups is None:
        placed = scored.withColumn("site_quality", F.lit(mean))
    else:
        others = ((F.col("good") - F.col("_own") + F.col("_strength") * F.col("_above"))
                  / (F.col("n") - 1 + F.col("_strength")))
        placed = scored.join(checkpointed(groups), levels).withColumn("site_quality", others)
    site_share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("site_quality")))
    combined = F.col("_odds") - F.lit(log(mean / (1 - mean)) if 0 < mean < 1 else prior_odds) + F.log(site_share / (1 - site_share))
    return (placed.withColumn("quality", 1 / (1 + F.exp(-combined)))
            .select("doc_id", F.col("_own").alias("own_quality"), "site_quality", "quality",
                    (F.col("quality") >= threshold).alias("accepted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, site: Sequence[str] = ("source", "lang"),
                     threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The accepted rows of ``docs``, with all their columns.  Rows that share
    an id, or have none, are judged one by one."""
    keyed = with_row_key(docs, id_col, text_col, site)
    marked = (keyed.select("_row", F.col("_row.id").alias("doc_id")).join(labels, "doc_id")
              .drop("doc_id").withColumnRenamed("_row", "doc_id").dropDuplicates(["doc_id"]))
    rejected = (document_quality(keyed, marked, [f"_other_{i}" for i in range(len(site))], threshold, id_col="_row", text_col="_text")
                .where(~F.col("accepted")).select(F.col("doc_id").alias("_row")).distinct())
    return keyed.join(rejected, "_row", "left_anti").select("_values.*")
