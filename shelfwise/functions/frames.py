"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ONE = "_scalar_key"


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (exactly one row, e.g. a
    grand total or a pair of thresholds) to every row of ``df``.

    The right side is a single row by construction, so broadcasting it is
    bounded whatever the size of ``df``; no row of ``df`` is duplicated."""
    return (df.withColumn(_ONE, F.lit(1))
            .join(F.broadcast(one_row.withColumn(_ONE, F.lit(1))), _ONE, "left")
            .drop(_ONE))


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed take-ordered: each
    task keeps its own n best rows, then n x tasks rows are merged)."""
    return df.orderBy(*order).limit(n)


def numbered_top_n(df: DataFrame, n: int, order: Sequence[Column], out: str = "rank_no") -> DataFrame:
    """``top_n`` with a 1-based position column.  The window runs over at
    most ``n`` rows."""
    top = top_n(df, n, order)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def unpivot_columns(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                    value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Long form of ``columns`` as (name, value double) pairs, one output row
    per input row and column."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                for c in columns])).alias("_pair")
    return df.select(*keep, pairs).select(*keep, f"_pair.{name}", f"_pair.{value}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric fields of ``df``, in schema order, ids included."""
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
