"""Gapless positions inside groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 20_000


def numbered(df: DataFrame, group: Sequence[str], key: Sequence[str], rows: int, out: str) -> DataFrame:
    """``df`` with ``out``, a position from 0 inside each ``group``.

    Rows are spread over hashed cells of about ``ROWS_PER_CELL`` rows, numbered
    inside their cell and shifted by the size of the cells before it, so that a
    group holding any share of the rows is numbered by many tasks.  ``key``
    identifies a row and makes the numbering the same whenever it is computed;
    ``rows`` is the number of rows of ``df``.  Only the order inside a cell
    follows ``key``; equal keys are numbered in any order.
    """
    cells = max(1, -(-rows // ROWS_PER_CELL))
    celled = df.withColumn("_cell", F.pmod(F.xxhash64(*key), F.lit(cells)))
    before = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (celled.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_size"))
              .select(*group, "_cell", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*group, "_cell").orderBy(*key)) - 1
    return (celled.withColumn("_inside", inside).join(starts, [*group, "_cell"])
            .withColumn(out, F.col("_start") + F.col("_inside"))
            .drop("_cell", "_start", "_inside"))
