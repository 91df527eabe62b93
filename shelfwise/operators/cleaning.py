"""Cleaning steps applied to summaries after aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import numeric_text, strip_text


def coerce_numeric(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """Text columns to double.  Text that is not a plain decimal number
    becomes NULL, or fails the job when ``strict``."""
    out = df
    for c in columns:
        value = numeric_text(c)
        if strict:
            value = F.when(F.col(c).isNull() | value.isNotNull(), value).otherwise(
                F.raise_error(F.concat(F.lit(f"not a number in {c}: "), F.col(c))))
        out = out.withColumn(c, value.cast("double"))
    return out


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values become 0 in numeric columns and the text '0' in text
    columns (all columns, or only ``columns``)."""
    chosen = set(columns) if columns is not None else set(df.columns)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in chosen and isinstance(field.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        elif field.name in chosen and isinstance(field.dataType, T.StringType):
            c = F.coalesce(c, F.lit("0"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove leading and trailing white space (Unicode included) from text columns."""
    return df.select(*[strip_text(c).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns])


def select_numeric(df: DataFrame) -> DataFrame:
    """Project the numeric columns (ids included), in schema order."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def round_columns(df: DataFrame, places: int = 2, columns: Sequence[str] | None = None) -> DataFrame:
    """Round fractional numeric columns of a report to ``places`` (halves
    to even); integer columns are left as they are."""
    chosen = set(columns) if columns is not None else set(df.columns)
    fractional = (T.DoubleType, T.FloatType, T.DecimalType)
    return df.select(*[F.bround(F.col(f"`{f.name}`"), places).alias(f.name)
                       if f.name in chosen and isinstance(f.dataType, fractional) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` they are the first in that order."""
    return (df.orderBy(*order) if order else df).limit(n)
