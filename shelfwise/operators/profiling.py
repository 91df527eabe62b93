"""Data profiling: descriptive statistics, missing values, distributions,
correlations and duplicate counts.

Wide operations are expressed in long form (one row per input row and
column) so that one aggregate handles every column at once; per-column
statistics are then attached back by column name, which is a table of at
most one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import numeric_columns, unpivot_columns, with_scalars
from shelfwise.functions.ranking import null_safe_join, quantile_columns
from shelfwise.operators.analysis import ANALYSIS_ROWS_SQL, box_figures
from shelfwise.operators.quality import distinct_rows_with_copies
from shelfwise.operators.summary import RAW_VENDOR_SUMMARY_SQL, VENDOR_SALES_SUMMARY_SQL
from shelfwise.schemas import RAW_SCHEMAS, RAW_SUMMARY_COLUMNS, SUMMARY_NUMERIC_COLUMNS


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count of values, mean, sample deviation (NULL for
    fewer than 2 values), min, exact quartiles and max, all as double."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = unpivot_columns(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = quantile_columns(long, F.col("value"), [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                                 ["column_name"]).drop("n")
    return (moments.join(quartiles, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"))


def null_counts(df: DataFrame) -> DataFrame:
    """Rows where each column is NULL, one output row per column."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("null_count"))
                                for c in df.columns]))
    return counts.select(pairs.alias("_p")).select("_p.column_name", "_p.null_count")


def table_null_profile(name: str, df: DataFrame) -> DataFrame:
    """For one table: row count, NULLs per column and repeated rows (rows
    minus distinct rows, NULLs equal), one output row per column."""
    distinct = distinct_rows_with_copies(df).agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("_rows"),
                                                 F.count(F.lit(1)).alias("_distinct"))
    return with_scalars(null_counts(df), distinct).select(
        F.lit(name).alias("table_name"), "column_name", F.col("_rows").cast("bigint").alias("row_count"), "null_count",
        (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"))


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 30,
              by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from min to max per numeric column (NULLs skipped),
    per group of ``by`` when given (e.g. per cohort).  Bin b holds
    min + (b-1)w <= v < min + bw and the maximum goes to the last bin; a
    constant column gives a single bin 1 holding every value.  Empty bins
    appear with 0."""
    cols = list(columns) if columns is not None else [c for c in numeric_columns(df) if c not in by]
    keys = [*by, "column_name"]
    long = unpivot_columns(df, cols, keep=by).where(F.col("value").isNotNull())
    # One stats row per column (and cohort of ``by``): broadcast to the values.
    stats = long.groupBy(*keys).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = stats.withColumn("_w", (F.col("_max") - F.col("_min")) / F.lit(float(bins)))
    constant = F.col("_max") == F.col("_min")
    # First guess from the scaled offset, then corrected against the edges
    # min + (b-1)w and min + bw themselves, so a value on an edge lands in the
    # bin the edges say (division and multiplication round differently).
    guess = F.least(F.floor(F.try_divide(F.col("value") - F.col("_min"), F.col("_w"))).cast("int") + 1, F.lit(bins))
    low_edge = F.col("_min") + (F.col("_guess") - 1) * F.col("_w")
    high_edge = F.col("_min") + F.col("_guess") * F.col("_w")
    corrected = (F.when(F.col("value") < low_edge, F.col("_guess") - 1)
                 .when((F.col("value") >= high_edge) & (F.col("_guess") < bins), F.col("_guess") + 1)
                 .otherwise(F.col("_guess")))
    bin_of = F.when(constant, F.lit(1)).otherwise(F.greatest(F.lit(1), corrected))
    counts = (null_safe_join(long, F.broadcast(stats), keys).withColumn("_guess", guess).select(*keys, bin_of.alias("bin"))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid = stats.select(*keys, "_min", "_w",
                        F.explode(F.when(constant, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
                        .alias("bin"))
    return (null_safe_join(grid, counts, [*keys, "bin"], "left")
            .select(*keys, F.col("bin").cast("int").alias("bin"),
                    (F.col("_min") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
                    (F.col("_min") + F.col("bin") * F.col("_w")).alias("bin_high"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def density_curve(df: DataFrame, columns: Sequence[str] | None = None, points: int = 200,
                  bins: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density per numeric column (and group of ``by``) with
    n >= 2 values and a non-zero sample deviation s: bandwidth
    h = s n^(-1/5), evaluated at ``points`` evenly spaced values from min to
    max; ``count_scale`` puts the curve on the axis of a ``bins``-bin
    histogram.

    Equal values are counted first.  Each distinct value then contributes to
    every grid point of its column, weighted by its count; contributions are
    pre-summed inside each task before the shuffle, so the shuffle carries at
    most points x columns rows per task and group."""
    cols = list(columns) if columns is not None else [c for c in numeric_columns(df) if c not in by]
    keys = [*by, "column_name"]
    long = unpivot_columns(df, cols, keep=by).where(F.col("value").isNotNull())
    stats = (long.groupBy(*keys)
             .agg(F.count("value").alias("_n"), F.stddev_samp("value").alias("_s"),
                  F.min("value").alias("_min"), F.max("value").alias("_max"))
             .where((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    step = (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    distinct = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_copies"))
    contributions = (null_safe_join(distinct, F.broadcast(stats), keys)
                     .select(*keys, "value", "_copies", "_h", "_min", step.alias("_step"),
                             F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
                     .withColumn("x", F.col("_min") + F.col("k") * F.col("_step"))
                     .select(*keys, "k",
                             (F.col("_copies") * F.exp(-0.5 * F.pow((F.col("x") - F.col("value")) / F.col("_h"), 2)))
                             .alias("_kern")))
    sums = contributions.groupBy(*keys, "k").agg(F.sum("_kern").alias("_sum"))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2.0 * math.pi))
    density = F.col("_sum") / norm
    return null_safe_join(sums, stats, keys).select(
        *keys, F.col("k").cast("int").alias("k"),
        (F.col("_min") + F.col("k") * step).alias("x"),
        density.alias("density"),
        (density * F.col("_n") * (F.col("_max") - F.col("_min")) / F.lit(float(bins))).alias("count_scale"))


def box_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Quartiles, whiskers and outlier counts per numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    return box_figures(unpivot_columns(df, cols), ["column_name"])


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns over the rows where
    both are present; NULL with fewer than 2 such rows or a constant column.

    Every row is spread over the unordered pairs, whose co-moments are summed
    inside each task before the shuffle, so three aggregates serve all pairs.
    The matrix is mirrored: r(a, b) = r(b, a) exactly, and r(a, a) = 1."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    last = F.lit(len(cols) - 1)
    pairs = (df.select(F.array(*[F.col(f"`{c}`").cast("double") for c in cols]).alias("_v"),
                       F.explode(F.sequence(F.lit(0), last)).alias("_a"))
             .select("_v", "_a", F.explode(F.sequence(F.col("_a"), last)).alias("_b")))
    x, y = F.get("_v", F.col("_a")), F.get("_v", F.col("_b"))
    moments = pairs.groupBy("_a", "_b").agg(F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"),
                                            F.regr_syy(y, x).alias("syy"))
    ratio = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
               F.when(F.col("_a") == F.col("_b"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))))
    cells = df.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.lit(min(i, j)).alias("_a"), F.lit(max(i, j)).alias("_b"))
        for i, a in enumerate(cols) for j, b in enumerate(cols)])).alias("_cell")).select("_cell.*")
    # One row per pair of columns: a bounded broadcast.
    return (cells.join(F.broadcast(moments.select("_a", "_b", r.alias("r"))), ["_a", "_b"], "left")
            .select("column_a", "column_b", "r"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def top_frequencies(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values of ``column`` with their counts, ties
    by value ascending."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), F.col(column).asc()).limit(n)


# DuckDB SQL stating what the profiling queries return (used by the tests).
SUMMARY_NULL_COUNTS_SQL = "WITH r AS ({raw}) ".format(raw=RAW_VENDOR_SUMMARY_SQL) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count FROM r" for c in RAW_SUMMARY_COLUMNS)

TOP_FREQUENCIES_SQL = f"""
SELECT Description, COUNT(*) AS row_count FROM ({ANALYSIS_ROWS_SQL})
GROUP BY Description ORDER BY row_count DESC, Description LIMIT 10
"""

DESCRIBE_NUMERIC_SQL = "WITH s AS ({summary}) ".format(summary=VENDOR_SALES_SUMMARY_SQL) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS std, MIN(CAST({c} AS DOUBLE)) AS min, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75, MAX(CAST({c} AS DOUBLE)) AS max FROM s"
    for c in SUMMARY_NUMERIC_COLUMNS)


def _raw_null_profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS row_count, "
                         f"COUNT(*) - COUNT({field.name}) AS null_count, "
                         f"COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


# DuckDB SQL stating what raw_null_profile returns, for tables holding the declared columns.
RAW_NULL_PROFILE_SQL = _raw_null_profile_sql()
