"""Ranks, positions and exact quantiles without a single-task window.

An unpartitioned ``Window`` (or one partitioned by a key that holds a third of
the rows) sorts everything in one task.  These helpers instead range-partition
the rows by (group, order), number them inside each range partition, and add
the offset of the preceding partitions of the same group.  The partitioned
rows are checkpointed first, so the range bounds Spark samples are fixed and
both the local numbering and the offsets see the same partitions.

Only the offsets table (at most one row per group and range partition) is
small; nothing else is bounded by memory of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import checkpoint_dir

_PART = "_range_part"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL equals NULL; keeps one copy of each key."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   weight: Column | None = None) -> DataFrame:
    """Add ``_index`` (0-based row number within the group, in ``order``) and
    ``_before`` (sum of ``weight`` over the earlier rows of the group; equals
    ``_index`` when no weight is given).  ``order`` should make rows unique
    within a group when ``_index`` must be repeatable."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    w = F.lit(1).cast("long") if weight is None else weight
    # No explicit partition count: adaptive execution may merge neighbouring
    # ranges of a small input, which keeps them in order.
    keyed = (df.withColumn("_weight", w)
             .repartitionByRange(*[F.col(g).asc_nulls_first() for g in group_cols], *order)
             .withColumn(_PART, F.spark_partition_id())
             .checkpoint(eager=True))
    local_w = Window.partitionBy(_PART, *group_cols).orderBy(*order)
    local = (keyed
             .withColumn("_index_local", F.row_number().over(local_w) - 1)
             .withColumn("_before_local",
                         F.coalesce(F.sum("_weight").over(local_w.rowsBetween(Window.unboundedPreceding, -1)),
                                    F.lit(0))))
    per_part = keyed.groupBy(*group_cols, _PART).agg(F.count(F.lit(1)).alias("_rows"),
                                                     F.sum("_weight").alias("_wsum"))
    off_w = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_part
               .withColumn("_index_off", F.coalesce(F.sum("_rows").over(off_w), F.lit(0)))
               .withColumn("_before_off", F.coalesce(F.sum("_wsum").over(off_w), F.lit(0)))
               .drop("_rows", "_wsum"))
    joined = null_safe_join(local, offsets, [*group_cols, _PART])
    return (joined
            .withColumn("_index", F.col("_index_local") + F.col("_index_off"))
            .withColumn("_before", F.col("_before_local") + F.col("_before_off"))
            .drop("_index_local", "_index_off", "_before_local", "_before_off", "_weight", _PART))


def average_rank_pct(df: DataFrame, value: Column, out: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Ascending rank of ``value`` divided by the number of rows of the group,
    where tied values share the mean of their ranks (rank 1 is the smallest).
    Rows with a NULL value get NULL.  Example: 10, 20, 20, 30 give
    0.25, 0.625, 0.625, 1."""
    spark_df = df.withColumn("_rank_value", value)
    distinct = spark_df.groupBy(*group_cols, "_rank_value").agg(F.count(F.lit(1)).alias("_ties"))
    distinct = distinct.where(F.col("_rank_value").isNotNull())
    ranked = with_positions(distinct, group_cols, [F.col("_rank_value").asc()], F.col("_ties"))
    totals = distinct.groupBy(*group_cols).agg(F.sum("_ties").alias("_n"))
    ranked = null_safe_join(ranked, totals, list(group_cols))
    ranked = ranked.select(*group_cols, "_rank_value",
                           ((F.col("_before") + (F.col("_ties") + 1) / 2.0) / F.col("_n")).alias(out))
    return null_safe_join(spark_df, ranked, [*group_cols, "_rank_value"], "left").drop("_rank_value")


def dense_rank_desc(df: DataFrame, value: Column, out: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Dense rank of ``value`` descending within each group: the largest value
    is 1, equal values share a rank and the next value follows by one."""
    spark_df = df.withColumn("_rank_value", value)
    distinct = spark_df.select(*group_cols, "_rank_value").where(F.col("_rank_value").isNotNull()).distinct()
    ranked = with_positions(distinct, group_cols, [F.col("_rank_value").desc()])
    ranked = ranked.select(*group_cols, "_rank_value", (F.col("_index") + 1).cast("int").alias(out))
    return null_safe_join(spark_df, ranked, [*group_cols, "_rank_value"], "left").drop("_rank_value")


def exact_quantiles(df: DataFrame, value: Column, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics
    (position p x (n - 1), 0-based, over the non-NULL values as double),
    for the whole frame or a bounded number of groups.

    Returns one row per group and probability: group columns, ``p``,
    ``value`` and ``n``.  Values are first counted per distinct value (a
    map-side combine), then each distinct value learns the positions it
    covers; the two order statistics each quantile needs are picked out by a
    join against the small table of wanted positions."""
    vals = df.select(*group_cols, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    distinct = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    covered = with_positions(distinct, group_cols, [F.col("_v").asc()], F.col("_cnt"))
    covered = covered.select(*group_cols, "_v", F.col("_before").alias("_lo_pos"),
                             (F.col("_before") + F.col("_cnt") - 1).alias("_hi_pos"))
    sizes = distinct.groupBy(*group_cols).agg(F.sum("_cnt").alias("n"))
    prob_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    wanted = (sizes.select(*group_cols, "n", prob_rows)
              .withColumn("_h", F.col("p") * (F.col("n") - 1))
              .withColumn("_k0", F.floor("_h").cast("long"))
              .withColumn("_k1", F.ceil("_h").cast("long"))
              .withColumn("_frac", F.col("_h") - F.col("_k0")))
    picks = wanted.select(*group_cols, "p", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("_k0").alias("pos")),
        F.struct(F.lit(1).alias("side"), F.col("_k1").alias("pos")))).alias("_pick"))
    picks = picks.select(*group_cols, "p", "_pick.side", "_pick.pos")
    cond = (F.col("pos") >= F.col("_lo_pos")) & (F.col("pos") <= F.col("_hi_pos"))
    for g in group_cols:
        cond = cond & F.col(f"_w_{g}").eqNullSafe(F.col(g))
    picks_renamed = picks.select(*[F.col(g).alias(f"_w_{g}") for g in group_cols], "p", "side", "pos")
    # The wanted positions are groups x probabilities x 2 rows.  Quantiles
    # are asked for a bounded number of groups (a whole table, its columns,
    # a few cohorts or buckets), so this table is broadcast: a join keyed
    # by a handful of groups would otherwise put each group in one task.
    located = covered.join(F.broadcast(picks_renamed), cond, "inner")
    stats = located.groupBy(*[F.col(f"_w_{g}").alias(g) for g in group_cols], "p").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_x0"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_x1"))
    result = null_safe_join(wanted, stats, [*group_cols, "p"], "left")
    return result.select(*group_cols, "p",
                         (F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0"))).alias("value"),
                         "n")


def quantile_columns(df: DataFrame, value: Column, probs: Sequence[float], names: Sequence[str],
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles pivoted into one column per probability (one row per group)."""
    q = exact_quantiles(df, value, probs, group_cols)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(name) for p, name in zip(probs, names)]
    if group_cols:
        return q.groupBy(*group_cols).agg(*aggs, F.max("n").alias("n"))
    return q.agg(*aggs, F.max("n").alias("n"))
