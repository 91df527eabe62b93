"""Loading the raw tables into the catalog and counting them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import RAW_SCHEMAS, RAW_TABLES
from shelfwise.sources.sinks import replace_table
from shelfwise.sources.tables import csv_scan, read_raw, typed_by_values


def _available(spark: SparkSession, data_dir: str, names: Sequence[str], fmt: str) -> dict[str, DataFrame]:
    found = {}
    for name in names:
        try:
            df = read_raw(spark, data_dir, name, fmt)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                continue
            raise
        found[name] = df
    return found


def ingest_raw_tables(spark: SparkSession, data_dir: str, names: Sequence[str] = RAW_TABLES,
                      prefix: str = "", fmt: str = "parquet") -> DataFrame:
    """Load each raw table present in ``data_dir`` with its declared schema
    into a catalog table of the same name, replacing any earlier copy, and
    return (table_name, row_count) read back from the stored tables.
    Sources are Parquet by default; ``fmt="csv"`` loads headed CSV files.

    Every source is resolved before anything is written, so a missing
    location, or one holding none of the tables, fails with nothing written.
    Each table is replaced whole, so a rerun (also after a stop part-way)
    leaves exactly one copy of each source."""
    sources = _available(spark, data_dir, names, fmt)
    if not sources:
        raise FileNotFoundError(f"no raw tables found under {data_dir}")
    stored = {name: replace_table(df, prefix + name) for name, df in sources.items()}
    return table_census(stored)


def table_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count (repeated and all-NULL rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"),
                                                                  "row_count")
             for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Files and folders of ``folder`` whose name matches ``pattern``, in name order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def csv_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> dict[str, str]:
    """CSV files, or folders of part files, by the name of their table; fails without any."""
    paths = _matching_paths(spark, folder, pattern)
    if not paths:
        raise FileNotFoundError(f"no files matching {pattern} under {folder}")
    return {path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0].lower(): path for path in paths}


def qualified(spark: SparkSession, table: str, database: str | None) -> str:
    """``table`` in ``database``, which is created where it is missing."""
    if database is None:
        return table
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return f"{database}.{table}"


def load_directory(spark: SparkSession, folder: str, pattern: str = "*.csv", database: str | None = None,
                   multiline: bool = True, schemas: Mapping[str, T.StructType] = RAW_SCHEMAS) -> dict[str, DataFrame]:
    """Load every headed CSV of ``folder`` matching ``pattern`` into a catalog
    table named by its stem, replacing an earlier one, and return the tables.

    A CSV is a file or a folder of part files.  Tables in ``schemas`` get their
    declared types; a value that does not fit fails the load.  Types of other
    columns are found from all their values.  ``database`` is created where it is
    missing.  Text may hold line breaks, for which a file is read by one task;
    turn ``multiline`` off for large files without any, so that they are split.
    Fails when the folder is missing or holds no match."""
    tables = {}
    for stem, path in csv_files(spark, folder, pattern).items():
        if stem in schemas:
            rows = csv_scan(spark, path, schemas[stem], multiline=multiline)
        else:
            rows = typed_by_values(csv_scan(spark, path, multiline=multiline))
        tables[stem] = replace_table(rows, qualified(spark, stem, database))
    return tables


def ingest_directory(spark: SparkSession, folder: str, pattern: str = "*.csv", database: str | None = None,
                     multiline: bool = True) -> DataFrame:
    """``load_directory``, reporting the rows of each table."""
    return table_census(load_directory(spark, folder, pattern, database, multiline))


def column_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, rows and values that are not NULL of every column of ``tables``."""
    reports = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(f"`{f.name}`").alias(f"_{i}")
                                                            for i, f in enumerate(df.schema.fields)])
        columns = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                     F.col("_rows").alias("row_count"), F.col(f"_{i}").alias("value_count"))
            for i, f in enumerate(df.schema.fields)]))
        reports.append(counts.select(columns.alias("_c")).select(F.lit(name).alias("table_name"), "_c.*"))
    return reduce(DataFrame.unionByName, reports)


def run_sql(spark: SparkSession, sql: str | None = None, path: str | None = None) -> DataFrame:
    """Run a SQL query given as text or read from a file (which must exist)
    over the catalog tables."""
    if path is not None:
        text = spark.read.text(path, wholetext=True).collect()[0][0]
    elif sql is not None:
        text = sql
    else:
        raise ValueError("give sql text or a path")
    return spark.sql(text)
