"""Exact deduplication of texts, with frequent texts split off.

Copies of one text can be a large share of a corpus.  A Misra-Gries sketch of
the text digests names every digest that may be that frequent; their exact
counts and surviving rows are a table of bounded size, broadcast so that each
task resolves its own copies.  All other digests are spread by an ordinary
shuffle, in which no group is large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import checkpointed

WHITE_SPACE = " \t\n\v\f\r"
# A digest on more than about 3.5 / TRACKED of the rows is always found; of
# those found, at most FREQUENT are broadcast.
TRACKED = 16_384
FREQUENT = 2_000


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they match after white space is deleted; a null text
    is an empty one.  Of equal texts the longest original (in code points)
    stays, then the smallest id.  Rows of a group that repeat the id that stays
    are all marked as kept; ``drop_duplicates`` leaves one of them.  An empty table
    gives an empty result, and other columns of ``docs`` are ignored.
    """
    digests = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(without_white_space(F.col(text_col)), 256).alias("text_sha256"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("_length")))
    best = F.min(F.struct((-F.col("_length")).alias("n"), F.col("doc_id").alias("id")))

    sketch = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top"))
    candidates = sketch.select(F.explode("top").alias("c")).where("c.count > 1").select(F.col("c.item").alias("text_sha256"))
    winners = checkpointed(
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy("text_sha256")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("group_size")))

    frequent = digests.join(F.broadcast(winners), "text_sha256")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    group = Window.partitionBy("text_sha256")
    rest = rest.withColumn("_best", best.over(group)).withColumn("group_size", F.count(F.lit(1)).over(group))
    columns = ["doc_id", F.col("_best.id").alias("keep_id"), "group_size",
               F.col("doc_id").eqNullSafe(F.col("_best.id")).alias("kept"), "text_sha256"]
    return frequent.select(*columns).unionByName(rest.select(*columns))


def with_row_key(docs: DataFrame, id_col: str, text_col: str, others: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs`` as ``_values``, with their text as ``_text``, the
    columns ``others`` as ``_other_0`` and so on, and ``_row``, which is made of
    the id, a digest of the text and these columns.

    Rows with one key are copies; a shared or missing id alone does not make them
    so.  Whatever ``docs`` calls its columns, ``_values.*`` gives them back."""
    held = [F.col(f"`{c}`").alias(f"_other_{i}") for i, c in enumerate(others)]
    text = F.col(f"`{text_col}`").cast("string")
    return docs.select(F.struct("*").alias("_values"), text.alias("_text"),
                       F.struct(F.col(f"`{id_col}`").alias("id"), F.sha2(text, 256).alias("text"), *held).alias("_row"), *held)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one of each set
    of equal texts, whether or not ids are repeated or missing."""
    keyed = with_row_key(docs, id_col, text_col)
    dropped = duplicate_groups(keyed, "_row", "_text").where(~F.col("kept")).select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(dropped, "_row", "left_anti").dropDuplicates(["_row"]).select("_values.*")
