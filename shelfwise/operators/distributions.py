"""Distributions that are compared with each other on common bins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import unpivot_columns


def _bin(bins: int) -> Column:
    """Bin of ``value`` among ``bins`` equal ones from ``lo`` to ``hi``; the
    largest value is in the last, and equal values are all in bin 1."""
    span = F.col("hi") - F.col("lo")
    return F.when(span > 0, F.least(F.floor(F.try_divide(bins * (F.col("value") - F.col("lo")), span)) + 1,
                                    F.lit(bins))).otherwise(1).cast("int")


def _bins_of(bins: int) -> Column:
    """One row for every bin of a group; equal values need only the first."""
    return F.explode(F.sequence(F.lit(1), F.when(F.col("hi") > F.col("lo"), bins).otherwise(1)))


def filter_histogram(rows: DataFrame, keeps: Column, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Rows per equal-width bin of every column, and how many of them satisfy
    ``keeps``; empty bins appear with 0."""
    long = unpivot_columns(rows.withColumn("_kept", keeps), columns, keep=["_kept"]).where("value IS NOT NULL")
    # One row per column: a bounded broadcast.
    ranges = F.broadcast(long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    counts = (long.join(ranges, "column_name").groupBy("column_name", _bin(bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("_kept").alias("rows_after")))
    width = F.col("hi") - F.col("lo")
    return (ranges.select("*", _bins_of(bins).alias("bin")).join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", (F.col("lo") + (F.col("bin") - 1) * width / bins).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * width / bins).alias("bin_high"),
                    F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after")))


def cohort_distribution(cohorts: DataFrame, column: str = "ProfitMargin", bins: int = 30) -> DataFrame:
    """Histogram of ``column`` per cohort, with the count that a smoothed
    (Gaussian kernel) curve has in the middle of each bin; NULL where all
    values of a cohort are equal.

    Equal values are counted first; each distinct one then adds to every bin."""
    values = (cohorts.where(F.col(column).isNotNull()).groupBy("cohort", F.col(column).cast("double").alias("value"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    figures = cohorts.groupBy("cohort").agg(
        F.min(F.col(column).cast("double")).alias("lo"), F.max(F.col(column).cast("double")).alias("hi"),
        (F.stddev_samp(column) * F.pow(F.count(column), F.lit(-0.2))).alias("_h"))
    width = (F.col("hi") - F.col("lo")) / bins
    offset = (F.col("lo") + (F.col("bin") - 0.5) * width - F.col("value")) / F.col("_h")
    kernel = F.when(F.col("hi") > F.col("lo"), F.col("_copies") * F.exp(-offset * offset / 2))
    # One row per cohort: a bounded broadcast.
    spread = values.join(F.broadcast(figures), "cohort").select("*", _bins_of(bins).alias("bin"))
    sums = spread.groupBy("cohort", "bin", "lo", "hi", "_h").agg(
        F.sum(F.when(_bin(bins) == F.col("bin"), F.col("_copies")).otherwise(0)).alias("row_count"),
        F.sum(kernel).alias("_kernels"))
    low = F.col("lo") + (F.col("bin") - 1) * width
    return sums.select("cohort", "bin", low.alias("bin_low"), (low + width).alias("bin_high"), "row_count",
                       F.try_divide(width * F.col("_kernels"), F.col("_h") * math.sqrt(2 * math.pi))
                       .alias("curve_count"))
