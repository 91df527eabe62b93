"""Writing results: catalog tables and headed CSV extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.sources.tables import csv_scan


#: Records in one CSV part file at most.  A file with line breaks in its text is
#: read by one task, so parts have to stay small however large a table is.
CSV_PART_RECORDS = 250_000


def table_location(spark: SparkSession, name: str) -> str:
    """Where a table keeps its files: the folder that a managed table would use
    inside the warehouse.  ``name`` may start with a database."""
    warehouse = (spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse").rstrip("/")
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    return f"{warehouse}/{table}" if database == "default" else f"{warehouse}/{database}.db/{table}"


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalog table's schema and rows with ``df`` and return the
    stored table.

    The table is written at an explicit location, so a new session whose
    catalog does not know the table yet (a fresh in-memory catalog after a
    restart) overwrites the folder an earlier run left instead of failing."""
    spark = df.sparkSession
    (df.write.mode("overwrite").format("parquet").option("path", table_location(spark, name))
     .saveAsTable(name))
    return spark.table(name)


def declare_table(spark: SparkSession, name: str, schema: T.StructType, partition: str | None = None) -> DataFrame:
    """The catalog table ``name``, created where it is missing.  Rows that an
    earlier session left at its location are found again."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = f" PARTITIONED BY (`{partition}`)" if partition else ""
        folder = spark._jvm.org.apache.hadoop.fs.Path(table_location(spark, name))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{by} LOCATION '{table_location(spark, name)}'")
        if partition:
            spark.catalog.recoverPartitions(name)
    return spark.table(name)


def csv_export(df: DataFrame, path: str, order: Sequence[Column] | None = None) -> str:
    """Overwrite ``path`` with headed, UTF-8 CSV part files of ``df``.

    Quotes inside text are doubled, and neither leading nor trailing spaces
    are trimmed, so text round-trips exactly.  With ``order`` the rows are
    sorted globally: each part is sorted, and parts in name order continue each
    other.  Small results end up in one part; none has more than ``CSV_PART_RECORDS``."""
    out = df.orderBy(*order) if order else df
    (out.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").option("emptyValue", '""')
     .option("maxRecordsPerFile", CSV_PART_RECORDS)
     .csv(path))
    return path


def typed_csv_load(spark: SparkSession, path: str, types: dict[str, T.DataType]) -> DataFrame:
    """Read a headed CSV extract as text and type its columns by header name."""
    schema = T.StructType([T.StructField(name, dtype, True) for name, dtype in types.items()])
    return csv_scan(spark, path, schema)
