"""Exploration drill-downs: one vendor across the raw tables.

A vendor filter is pushed to the Parquet scan, so only the row groups that
can hold the vendor are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.procurement import stacked

VENDOR_RECORD_COLUMNS = (
    "source_table", "VendorNumber", "VendorName", "Brand", "Description", "Size", "Classification", "Price",
    "ListVolume", "PurchasePrice", "InvoiceDate", "PONumber", "PODate", "PayDate", "Quantity", "Dollars", "Freight",
    "Approval", "InventoryId", "Store", "SalesQuantity", "SalesDollars", "SalesPrice", "SalesDate", "Volume",
    "ExciseTax",
)


def vendor_drilldown(table: DataFrame, vendor: int, key: str = "VendorNumber") -> DataFrame:
    """Every row of one vendor, unchanged, under any of its names."""
    return table.where(F.col(key) == F.lit(vendor))


def vendor_purchases_by_price(purchases: DataFrame, vendor: int) -> DataFrame:
    """One vendor's units and dollars bought per brand and unit cost; rows
    with a NULL brand or cost are left out and an all-NULL sum is 0."""
    rows = vendor_drilldown(purchases, vendor).where(F.col("Brand").isNotNull() & F.col("PurchasePrice").isNotNull())
    return rows.groupBy("Brand", "PurchasePrice").agg(
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("Quantity"),
        F.coalesce(F.sum("Dollars"), F.lit(0)).cast("decimal(28,2)").alias("Dollars"))


def vendor_sales_by_brand(sales: DataFrame, vendor: int) -> DataFrame:
    """One vendor's sales dollars, summed unit prices and units per brand;
    repeated rows count each time and an all-NULL sum is 0."""
    rows = vendor_drilldown(sales, vendor, "VendorNo").where(F.col("Brand").isNotNull())
    return rows.groupBy("Brand").agg(
        F.coalesce(F.sum("SalesDollars"), F.lit(0)).cast("decimal(28,2)").alias("SalesDollars"),
        F.coalesce(F.sum("SalesPrice"), F.lit(0)).cast("decimal(28,2)").alias("SalesPrice"),
        F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("bigint").alias("SalesQuantity"))


def vendor_records(prices: DataFrame, invoices: DataFrame, sales: DataFrame, vendor: int) -> DataFrame:
    """One vendor's price list, invoice and sales rows in one result, named by
    ``source_table``; columns that a source lacks are NULL.  The price list's
    textual volume is ``ListVolume``."""
    sources = {"purchase_prices": prices.withColumnRenamed("Volume", "ListVolume"), "vendor_invoice": invoices,
               "store_sales": sales.withColumnRenamed("VendorNo", "VendorNumber")}
    return stacked(*[vendor_drilldown(rows, vendor).withColumn("source_table", F.lit(name))
                     for name, rows in sources.items()]).select(*VENDOR_RECORD_COLUMNS)


# DuckDB SQL stating what the drill-downs return for vendor 8511.
VENDOR_DRILLDOWN_SQL = "SELECT * FROM purchases WHERE VendorNumber = 8511"

VENDOR_PURCHASES_BY_PRICE_SQL = """
SELECT Brand, PurchasePrice, COALESCE(SUM(Quantity), 0) AS Quantity, COALESCE(SUM(Dollars), 0) AS Dollars
FROM purchases WHERE VendorNumber = 8511 AND Brand IS NOT NULL AND PurchasePrice IS NOT NULL
GROUP BY Brand, PurchasePrice
"""

VENDOR_SALES_BY_BRAND_SQL = """
SELECT Brand, COALESCE(SUM(SalesDollars), 0) AS SalesDollars, COALESCE(SUM(SalesPrice), 0) AS SalesPrice,
       COALESCE(SUM(SalesQuantity), 0) AS SalesQuantity
FROM store_sales WHERE VendorNo = 8511 AND Brand IS NOT NULL GROUP BY Brand
"""

VENDOR_RECORDS_SQL = """
SELECT 'purchase_prices' AS source_table, * RENAME (Volume AS ListVolume) FROM purchase_prices WHERE VendorNumber = 8511
UNION ALL BY NAME SELECT 'vendor_invoice' AS source_table, * FROM vendor_invoice WHERE VendorNumber = 8511
UNION ALL BY NAME SELECT 'store_sales' AS source_table, * RENAME (VendorNo AS VendorNumber) FROM store_sales
WHERE VendorNo = 8511
"""
