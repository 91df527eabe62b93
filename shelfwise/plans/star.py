"""The raw tables as a dimensional model in the catalog.

Facts keep their keys, dates and measures, one row per raw row.  Names, which
vary between rows of one vendor or product, move to the dimensions, where each
key has exactly one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfwise.operators.procurement import stacked
from shelfwise.sources.sinks import replace_table
from shelfwise.sources.tables import read_tables


def dimension(tables: list[DataFrame], key: str, attributes: list[str]) -> DataFrame:
    """One row per value of ``key`` in any table; of differing attribute texts
    the first in alphabetical order is kept."""
    parts = [t.select(key, *[c for c in attributes if c in t.columns]) for t in tables if key in t.columns]
    return stacked(*parts).where(F.col(key).isNotNull()).groupBy(key).agg(*[F.min(c).alias(c) for c in attributes])


def date_dimension(tables: list[DataFrame]) -> DataFrame:
    """Every calendar day from the earliest to the latest date in any table."""
    ends = []
    for t in tables:
        days = [F.col(f.name) for f in t.schema.fields if isinstance(f.dataType, DateType)]
        if days:
            ends.append(t.agg(F.array_min(F.array(*[F.min(d) for d in days])).alias("first"),
                              F.array_max(F.array(*[F.max(d) for d in days])).alias("last")))
    span = stacked(*ends).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return span.select(F.explode(F.sequence("first", "last")).alias("date")).select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), F.dayofweek("date").alias("weekday"))


def star_tables(raw: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, str | None]]:
    """The tables of the model by name, each with its money expression."""
    raw = raw | {"store_sales": raw["store_sales"].withColumnRenamed("VendorNo", "VendorNumber")}
    tables = list(raw.values())
    names = ["VendorName", "Description", "City"]
    stock = stacked(raw["begin_inventory"].withColumnRenamed("startDate", "date").withColumn("count", F.lit("opening")),
                    raw["end_inventory"].withColumnRenamed("endDate", "date").withColumn("count", F.lit("closing")))
    return {
        "dim_vendor": (dimension(tables, "VendorNumber", ["VendorName"]), None),
        "dim_product": (dimension(tables, "Brand", ["Description", "Size", "Classification"]), None),
        "dim_store": (dimension(tables, "Store", ["City"]), None),
        "dim_date": (date_dimension(tables), None),
        "fact_purchases": (raw["purchases"].drop(*names), "Dollars"),
        "fact_sales": (raw["store_sales"].drop(*names), "SalesDollars"),
        "fact_invoices": (raw["vendor_invoice"].drop(*names), "Dollars"),
        "fact_inventory": (stock.drop(*names), "onHand * Price"),
    }


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model's tables, replacing earlier ones, and report the rows
    and dollars that each now holds."""
    reports = []
    for name, (df, money) in star_tables(read_tables(spark, data_dir)).items():
        dollars = F.sum(F.expr(money)) if money else F.lit(None)
        reports.append(replace_table(df, name).agg(F.count(F.lit(1)).alias("row_count"),
                                                   dollars.cast("decimal(38,2)").alias("dollars"))
                       .select(F.lit(name).alias("table_name"), "row_count", "dollars"))
    return reduce(DataFrame.unionByName, reports)


STAR_SCHEMA_SQL = """
WITH v AS (SELECT VendorNumber AS k FROM purchases UNION SELECT VendorNumber FROM purchase_prices
           UNION SELECT VendorNumber FROM vendor_invoice UNION SELECT VendorNo FROM store_sales),
b AS (SELECT Brand AS k FROM purchases UNION SELECT Brand FROM purchase_prices UNION SELECT Brand FROM store_sales
      UNION SELECT Brand FROM begin_inventory UNION SELECT Brand FROM end_inventory),
s AS (SELECT Store AS k FROM purchases UNION SELECT Store FROM store_sales
      UNION SELECT Store FROM begin_inventory UNION SELECT Store FROM end_inventory),
d AS (SELECT unnest([PODate, ReceivingDate, InvoiceDate, PayDate]) AS k FROM purchases
      UNION SELECT unnest([InvoiceDate, PODate, PayDate]) FROM vendor_invoice UNION SELECT SalesDate FROM store_sales
      UNION SELECT startDate FROM begin_inventory UNION SELECT endDate FROM end_inventory),
i AS (SELECT onHand * Price AS m FROM begin_inventory UNION ALL SELECT onHand * Price FROM end_inventory)
SELECT 'dim_vendor' AS table_name, COUNT(k) AS row_count, NULL AS dollars FROM v
UNION ALL SELECT 'dim_product', COUNT(k), NULL FROM b
UNION ALL SELECT 'dim_store', COUNT(k), NULL FROM s
UNION ALL SELECT 'dim_date', date_diff('day', MIN(k), MAX(k)) + 1, NULL FROM d
UNION ALL SELECT 'fact_purchases', COUNT(*), SUM(Dollars) FROM purchases
UNION ALL SELECT 'fact_sales', COUNT(*), SUM(SalesDollars) FROM store_sales
UNION ALL SELECT 'fact_invoices', COUNT(*), SUM(Dollars) FROM vendor_invoice
UNION ALL SELECT 'fact_inventory', COUNT(*), SUM(m) FROM i
"""
