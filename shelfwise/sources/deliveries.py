"""Loading CSV deliveries under declared types.

Spreadsheet exports hold values that do not fit a column, such as "n/a" for a
number.  Such a record is set aside whole, with the table it was meant for, so
that one bad value neither stops a delivery nor turns into a missing one."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import RAW_SCHEMAS
from shelfwise.sources.catalog import csv_files, qualified
from shelfwise.sources.sinks import replace_table
from shelfwise.sources.tables import csv_scan

REJECTED_TABLE = "rejected_records"


def _fits(text: Column, kind: T.DataType) -> Column:
    """Whether a text is empty or holds a value of the type, nothing rounded off."""
    value = text.try_cast(kind)
    exact = value == text.try_cast(T.DecimalType(38, 10)) if isinstance(kind, T.DecimalType) else F.lit(True)
    return text.isNull() | F.coalesce(value.isNotNull() & exact, F.lit(False))


def split_by_fit(text: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows) of an all-text frame.

    Columns are matched by name, whatever their case.  A declared column that
    the file lacks is NULL; one that is not declared stays text."""
    given = {name.lower(): name for name in text.columns}
    types = {field.name.lower(): field for field in schema.fields}
    fits = reduce(and_, [_fits(F.col(f"`{given[name]}`"), field.dataType) for name, field in types.items() if name in given], F.lit(True))
    declared = [F.col(f"`{given[name]}`").try_cast(field.dataType).alias(field.name) if name in given
                else F.lit(None).cast(field.dataType).alias(field.name) for name, field in types.items()]
    others = [F.col(f"`{column}`") for name, column in given.items() if name not in types]
    return text.where(fits).select(*declared, *others), text.where(~fits)


def load_deliveries(spark: SparkSession, folder: str, database: str | None = None,
                    schemas: Mapping[str, T.StructType] = RAW_SCHEMAS, multiline: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """Loads every headed CSV of ``folder`` into the table named after it and
    returns these tables and that of the rejected records.

    Records that fit replace the table of an earlier delivery.  All others go to
    ``rejected_records``: table_name and the record as a map of its texts.  Text
    is kept exactly, line breaks included; ``multiline`` can be turned off for
    large files without any, which are then split among tasks.  Fails when the
    folder is missing, holds no CSV, or one without a declared schema."""
    files = csv_files(spark, folder)
    if unknown := sorted(set(files) - set(schemas)):
        raise ValueError(f"no declared columns for {', '.join(unknown)}")
    tables, rejected = {}, []
    for name, path in files.items():
        text = csv_scan(spark, path, multiline=multiline)
        fitting, others = split_by_fit(text, schemas[name])
        tables[name] = replace_table(fitting, qualified(spark, name, database))
        record = F.map_from_arrays(F.array(*[F.lit(c) for c in text.columns]), F.array(*[F.col(f"`{c}`") for c in text.columns]))
        rejected.append(others.select(F.lit(name).alias("table_name"), record.alias("record")))
    return tables, replace_table(reduce(DataFrame.unionByName, rejected), qualified(spark, REJECTED_TABLE, database))


def delivery_report(tables: Mapping[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Per table: records loaded, records rejected, and line breaks inside the
    descriptions that were loaded (0 without a description)."""
    def counted(name: str, rows: DataFrame) -> DataFrame:
        breaks = F.length("Description") - F.length(F.translate("Description", "\n", "")) if "Description" in rows.columns else F.lit(0)
        return rows.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(breaks), F.lit(0)).cast("long").alias("line_breaks")) \
            .select(F.lit(name).alias("table_name"), "row_count", "line_breaks")

    loaded = reduce(DataFrame.unionByName, [counted(name, rows) for name, rows in tables.items()])
    return (loaded.join(rejected.groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_count")), "table_name", "left")
            .select("table_name", "row_count", F.coalesce("rejected_count", F.lit(0)).alias("rejected_count"), "line_breaks"))
