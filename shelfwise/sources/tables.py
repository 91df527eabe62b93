"""Reading the raw tables.

Each raw table is one Parquet file (or folder) named after the table inside a
data directory.  Columns are matched to the declared schema by name,
case-insensitively, and cast to the declared type; columns the schema does not
declare pass through after the declared ones.  Casting a column that already
has its declared type is a no-op for Catalyst, so filters and column pruning
still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns first, matched
    case-insensitively and cast; undeclared columns pass through unchanged.
    A declared column the data lacks comes out as NULL of its type."""
    by_lower = {c.lower(): c for c in df.columns}
    declared = {f.name.lower() for f in schema.fields}
    cols = []
    for field in schema.fields:
        actual = by_lower.get(field.name.lower())
        if actual is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[actual].dataType == field.dataType:
            cols.append(F.col(f"`{actual}`").alias(field.name))
        else:
            cols.append(F.col(f"`{actual}`").cast(field.dataType).alias(field.name))
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols, *extras)


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table from ``data_dir`` under its declared schema.  ``fmt``
    is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv``, headed, with
    line breaks inside text allowed)."""
    if fmt == "csv":
        return csv_scan(spark, f"{str(data_dir).rstrip('/')}/{name}.csv", RAW_SCHEMAS[name])
    return conform(spark.read.parquet(table_path(data_dir, name)), RAW_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name, fmt) for name in names}


_WHOLE = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def infer_types(text: DataFrame) -> dict[str, str]:
    """The narrowest of bigint, double, date and string that holds every
    non-empty value of each text column, found in one pass over all rows.
    Values with outer white space, 'NaN' and 'None' are text, and so is a
    column without values."""
    checks = []
    for i, name in enumerate(text.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        fitting = {"bigint": value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull(), "double": value.rlike(_DECIMAL),
                   "date": value.rlike(_DAY) & value.try_cast("date").isNotNull()}
        checks += [F.every(F.when(value.isNotNull(), fits)).alias(f"{kind}_{i}") for kind, fits in fitting.items()]
    found = text.agg(*checks).first()
    return {name: next((kind for kind in ("bigint", "double", "date") if found[f"{kind}_{i}"]), "string")
            for i, name in enumerate(text.columns)}


def typed_by_values(text: DataFrame) -> DataFrame:
    """``text`` with each column cast to its inferred type and empty text as NULL."""
    return text.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).cast(kind).alias(name)
                         for name, kind in infer_types(text).items()])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read a headed CSV file or folder.

    Doubled quotes inside quoted fields are an escaped quote, as spreadsheet
    tools write them.  With a schema, columns are matched by header name and
    cast; without one, every column stays text (see ``typed_by_values``).  ``multiline`` allows line breaks inside quoted fields, which
    makes each file one read task; turn it off for large files whose fields
    hold no line breaks, so that files are split across tasks."""
    # An unquoted empty field is NULL; a quoted empty field ("") is the empty
    # text.  The parser reports the former as ``nullValue``, so a character
    # that never occurs in text stands for it.
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", multiline).option("encoding", "UTF-8")
           .option("nullValue", "\u0000").option("emptyValue", "").csv(path))
    return conform(raw, schema) if schema is not None else raw
