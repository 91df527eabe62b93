"""Structured Streaming jobs over arriving sales files.

Each job reads sales files as they land in a folder (or matching a path),
under the declared ``store_sales`` schema, and keeps its progress in a
checkpoint folder so that a restart neither loses nor repeats input.  The
registered jobs run with ``availableNow``: they process everything present,
then stop; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import source_tag, state_root
from shelfwise.schemas import RAW_SCHEMAS
from shelfwise.sources.sinks import declare_table, replace_table
from shelfwise.sources.tables import table_path


def sales_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales rows as a stream from the Parquet files landing in ``folder``
    whose names match ``pattern``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["store_sales"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def finished(query, name: str) -> DataFrame:
    """The table ``name`` once ``query``, which fills it, has ended."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    spark = SparkSession.active()
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_rows(stream: DataFrame, name: str, checkpoint: str, available_now: bool = True):
    """Append arriving rows to the catalog table ``name`` exactly once.

    The file sink commits each micro-batch together with the source offsets in
    ``checkpoint``; readers of the table see only committed files, and a restart
    resumes after the last committed batch."""
    declare_table(stream.sparkSession, name, stream.schema)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(name)


def vendor_brand_totals(stream: DataFrame) -> DataFrame:
    """Running sales totals per (VendorNo, Brand); a sum is NULL only when
    all its values are."""
    return stream.groupBy("VendorNo", "Brand").agg(
        F.sum("SalesQuantity").alias("TotalSalesQuantity"),
        F.sum("SalesDollars").alias("TotalSalesDollars"),
        F.sum("SalesPrice").alias("TotalSalesPrice"),
        F.sum("ExciseTax").alias("TotalExciseTax"))


def publish_totals(totals: DataFrame, name: str, checkpoint: str, available_now: bool = True):
    """Keep the catalog table ``name`` equal to the running totals.

    Aggregation state lives in the checkpoint, so a restart goes on from there.
    Each micro-batch replaces the table by all totals; these are as many as
    there are groups, not facts, and a repeated batch writes the same rows."""
    declare_table(totals.sparkSession, name, totals.schema)
    writer = (totals.writeStream.outputMode("complete").foreachBatch(lambda batch, _: replace_table(batch, name))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_brand_sales(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Units, dollars and rows per brand and sales day.  A day closes once
    the latest sales date seen passes its end by ``lateness``; rows for a
    closed day arriving later are dropped."""
    timed = stream.withColumn("_event_time", F.col("SalesDate").cast("timestamp"))
    return (timed.withWatermark("_event_time", lateness)
            .groupBy(F.window("_event_time", "1 day").alias("_day"), "Brand")
            .agg(F.sum("SalesQuantity").alias("units"), F.sum("SalesDollars").alias("dollars"),
                 F.count(F.lit(1)).alias("rows"))
            .select(F.col("_day.start").cast("date").alias("SalesDate"), "Brand", "units", "dollars", "rows"))


def _table_and_checkpoint(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Output table and checkpoint folder of one job over one input."""
    tag = source_tag(data_dir)
    return f"{name}_{tag}", f"{state_root(spark)}/{tag}/{name}"


def _is_folder(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def _raw_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales table of ``data_dir`` read as a stream of its files: those
    in the table's folder, or the one file it consists of."""
    table = table_path(str(data_dir).rstrip("/"), "store_sales")
    if _is_folder(spark, table):
        return sales_stream(spark, table)
    return sales_stream(spark, str(data_dir).rstrip("/"), pattern=table_path("", "store_sales").lstrip("/"))


def incremental_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the sales files of ``data_dir`` to a sales table exactly once
    and return the table."""
    name, checkpoint = _table_and_checkpoint(spark, data_dir, "arrived_sales")
    return finished(append_rows(_raw_sales_stream(spark, data_dir), name, checkpoint), name)


def streaming_vendor_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sales totals per vendor and brand, kept current from the
    sales stream; returns the current totals."""
    name, checkpoint = _table_and_checkpoint(spark, data_dir, "vendor_brand_sales")
    return finished(publish_totals(vendor_brand_totals(_raw_sales_stream(spark, data_dir)), name, checkpoint), name)


def streaming_daily_brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed days of per-brand daily sales from the sales stream."""
    name, checkpoint = _table_and_checkpoint(spark, data_dir, "daily_brand_sales")
    return finished(append_rows(daily_brand_sales(_raw_sales_stream(spark, data_dir)), name, checkpoint), name)
