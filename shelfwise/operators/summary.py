"""The vendor-by-product summary and its direct variants.

The summary answers "what did we buy, sell and earn per vendor and product?".
Facts are aggregated before they are joined: purchase lines are first summed
per (vendor, name, brand, description, unit cost) and only those groups meet
the price list, sales are summed per (vendor, brand) and freight per vendor.
The joins therefore see catalogue-sized inputs, never raw transactions, and
skewed vendors are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    gross_profit, profit_margin, sales_to_purchase_ratio, stock_turnover, unguarded_ratio,
)
from shelfwise.operators.cleaning import coerce_numeric, fill_missing, strip_columns
from shelfwise.schemas import RAW_SUMMARY_COLUMNS, SUMMARY_COLUMNS, SUMMARY_KEYS

_LINE_KEYS = ["VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice"]


def priced_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase lines with a positive unit cost; NULL costs drop too."""
    return purchases.where(F.col("PurchasePrice") > 0)


def freight_summary(invoices: DataFrame) -> DataFrame:
    """FreightCost = total Freight per vendor, repeated invoice rows included."""
    return invoices.groupBy("VendorNumber").agg(F.sum("Freight").alias("FreightCost"))


def purchase_summary(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Units and dollars bought per vendor, name, brand, description, unit
    cost, list price and volume text.

    Every priced line pairs with every price-list row of its brand (a brand
    listed twice counts twice; unlisted brands drop).  Summing lines per
    line-level key before the join gives the same sums as joining first,
    because each line group meets the same price rows; it keeps the join
    input at catalogue size."""
    lines = (priced_purchases(purchases)
             .groupBy(*_LINE_KEYS)
             .agg(F.sum("Quantity").alias("_qty"), F.sum("Dollars").alias("_dollars")))
    listed = prices.select("Brand", F.col("Price").alias("ActualPrice"), "Volume")
    return (lines.join(listed, "Brand", "inner")
            .groupBy(*SUMMARY_KEYS)
            .agg(F.sum("_qty").alias("TotalPurchaseQuantity"),
                 F.sum("_dollars").cast("decimal(28,2)").alias("TotalPurchaseDollars")))


def sales_summary(sales: DataFrame) -> DataFrame:
    """Units, dollars, summed unit prices and excise tax per vendor and brand."""
    return sales.groupBy("VendorNo", "Brand").agg(
        F.sum("SalesQuantity").alias("TotalSalesQuantity"),
        F.sum("SalesDollars").alias("TotalSalesDollars"),
        F.sum("SalesPrice").alias("TotalSalesPrice"),
        F.sum("ExciseTax").alias("TotalExciseTax"),
    )


def assemble_raw_summary(purchase_groups: DataFrame, sales_groups: DataFrame,
                         freight: DataFrame) -> DataFrame:
    """Left-join per-(vendor, brand) sales and per-vendor freight onto the
    purchase groups.  Unsold products keep NULL sales; sales without a
    purchase drop.  Every row of a vendor repeats the vendor's whole freight."""
    sold = sales_groups.withColumnRenamed("VendorNo", "VendorNumber")
    return (purchase_groups
            .join(sold, ["VendorNumber", "Brand"], "left")
            .join(freight, "VendorNumber", "left")
            .select(*RAW_SUMMARY_COLUMNS))


def raw_vendor_summary(purchases: DataFrame, prices: DataFrame, sales: DataFrame,
                       invoices: DataFrame) -> DataFrame:
    """Purchases, sales and freight per vendor, brand and price; NULLs kept."""
    return assemble_raw_summary(purchase_summary(purchases, prices), sales_summary(sales),
                                freight_summary(invoices))


def clean_summary(raw: DataFrame) -> DataFrame:
    """Clean the raw summary and add the profitability measures.

    Volume text becomes its number (else 0); every NULL number becomes 0 and a
    NULL name or description becomes the text '0'; names and descriptions
    lose outer white space (after grouping, so two rows may become alike and
    both stay).  Then GrossProfit, ProfitMargin (percent of sales),
    StockTurnover and SalesToPurchaseRatio, each 0 when its divisor is 0."""
    cleaned = strip_columns(fill_missing(coerce_numeric(raw.select(*RAW_SUMMARY_COLUMNS), ["Volume"])),
                            ["VendorName", "Description"])
    with_profit = cleaned.withColumn("GrossProfit", gross_profit())
    return with_profit.select(
        *RAW_SUMMARY_COLUMNS, "GrossProfit",
        profit_margin().alias("ProfitMargin"),
        stock_turnover().alias("StockTurnover"),
        sales_to_purchase_ratio().alias("SalesToPurchaseRatio"),
    )


def vendor_sales_summary(purchases: DataFrame, prices: DataFrame, sales: DataFrame,
                         invoices: DataFrame) -> DataFrame:
    """The cleaned 18-column vendor-by-product profitability summary."""
    return clean_summary(raw_vendor_summary(purchases, prices, sales, invoices)).select(*SUMMARY_COLUMNS)


def markup_summary(summary: DataFrame) -> DataFrame:
    """The exploration form of the summary: Markup = profit over purchase
    dollars as a fraction, unguarded turnover and purchase ratio (NULL, not 0
    or infinite, for a 0 divisor)."""
    return summary.select(
        *SUMMARY_KEYS, "GrossProfit",
        unguarded_ratio("GrossProfit", "TotalPurchaseDollars").alias("Markup"),
        unguarded_ratio("TotalSalesQuantity", "TotalPurchaseQuantity").alias("StockTurnover"),
        unguarded_ratio("TotalSalesDollars", "TotalPurchaseDollars").alias("TotalPurchaseRatio"),
    )


def summary_key_violations(summary: DataFrame) -> DataFrame:
    """Declared-key (VendorNumber, Brand) values held by more than one summary
    row, with the number of rows and of distinct (trimmed) vendor names."""
    return (summary.groupBy("VendorNumber", "Brand")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("VendorName").alias("names_count"))
            .where(F.col("row_count") > 1))


def purchases_by_vendor_brand(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Purchases per vendor number, name and brand with one representative
    unit cost, list price and volume, all three from the same (smallest)
    pair, so the choice is repeatable.  The exploration step sorts it
    ascending by dollars; order is applied at the sink."""
    lines = (priced_purchases(purchases)
             .groupBy("VendorNumber", "VendorName", "Brand", "PurchasePrice")
             .agg(F.sum("Quantity").alias("_qty"), F.sum("Dollars").alias("_dollars")))
    listed = prices.select("Brand", F.col("Price").alias("ActualPrice"), "Volume")
    pairs = lines.join(listed, "Brand", "inner")
    grouped = pairs.groupBy("VendorNumber", "VendorName", "Brand").agg(
        F.sum("_qty").alias("TotalPurchaseQuantity"),
        F.sum("_dollars").cast("decimal(28,2)").alias("TotalPurchaseDollars"),
        F.min(F.struct("PurchasePrice", "ActualPrice", "Volume")).alias("_rep"),
    )
    return grouped.select("VendorNumber", "VendorName", "Brand",
                          F.col("_rep.PurchasePrice").alias("PurchasePrice"),
                          F.col("_rep.Volume").alias("Volume"),
                          F.col("_rep.ActualPrice").alias("ActualPrice"),
                          "TotalPurchaseQuantity", "TotalPurchaseDollars")


# DuckDB SQL stating what raw_vendor_summary returns, over views named after
# the raw tables.  Used by the tests as an independent statement of the query.
RAW_VENDOR_SUMMARY_SQL = """
WITH bought AS (
    SELECT p.VendorNumber, p.VendorName, p.Brand, p.Description, p.PurchasePrice,
           l.Price AS ActualPrice, l.Volume,
           SUM(p.Quantity) AS TotalPurchaseQuantity, SUM(p.Dollars) AS TotalPurchaseDollars
    FROM purchases p JOIN purchase_prices l ON l.Brand = p.Brand
    WHERE p.PurchasePrice > 0
    GROUP BY ALL
), sold AS (
    SELECT VendorNo, Brand, SUM(SalesQuantity) AS TotalSalesQuantity,
           SUM(SalesDollars) AS TotalSalesDollars, SUM(SalesPrice) AS TotalSalesPrice,
           SUM(ExciseTax) AS TotalExciseTax
    FROM store_sales GROUP BY VendorNo, Brand
), freight AS (
    SELECT VendorNumber, SUM(Freight) AS FreightCost FROM vendor_invoice GROUP BY VendorNumber
)
SELECT b.*, s.TotalSalesQuantity, s.TotalSalesDollars, s.TotalSalesPrice, s.TotalExciseTax,
       f.FreightCost
FROM bought b
LEFT JOIN sold s ON s.VendorNo = b.VendorNumber AND s.Brand = b.Brand
LEFT JOIN freight f ON f.VendorNumber = b.VendorNumber
"""

# DuckDB SQL stating what vendor_sales_summary returns.
VENDOR_SALES_SUMMARY_SQL = f"""
WITH raw AS ({RAW_VENDOR_SUMMARY_SQL}), filled AS (
    SELECT VendorNumber,
           regexp_replace(COALESCE(VendorName, '0'), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS VendorName,
           Brand,
           regexp_replace(COALESCE(Description, '0'), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS Description,
           COALESCE(PurchasePrice, 0) AS PurchasePrice, COALESCE(ActualPrice, 0) AS ActualPrice,
           CASE WHEN regexp_full_match(Volume, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN CAST(Volume AS DOUBLE) ELSE 0 END AS Volume,
           COALESCE(TotalPurchaseQuantity, 0) AS TotalPurchaseQuantity,
           COALESCE(TotalPurchaseDollars, 0) AS TotalPurchaseDollars,
           COALESCE(TotalSalesQuantity, 0) AS TotalSalesQuantity,
           COALESCE(TotalSalesDollars, 0) AS TotalSalesDollars,
           COALESCE(TotalSalesPrice, 0) AS TotalSalesPrice,
           COALESCE(TotalExciseTax, 0) AS TotalExciseTax,
           COALESCE(FreightCost, 0) AS FreightCost
    FROM raw
)
SELECT *, TotalSalesDollars - TotalPurchaseDollars AS GrossProfit,
       CASE WHEN TotalSalesDollars = 0 THEN 0.0
            ELSE CAST(TotalSalesDollars - TotalPurchaseDollars AS DOUBLE) / CAST(TotalSalesDollars AS DOUBLE) * 100 END
           AS ProfitMargin,
       CASE WHEN TotalPurchaseQuantity = 0 THEN 0.0
            ELSE CAST(TotalSalesQuantity AS DOUBLE) / CAST(TotalPurchaseQuantity AS DOUBLE) END AS StockTurnover,
       CASE WHEN TotalPurchaseDollars = 0 THEN 0.0
            ELSE CAST(TotalSalesDollars AS DOUBLE) / CAST(TotalPurchaseDollars AS DOUBLE) END AS SalesToPurchaseRatio
FROM filled
"""

# DuckDB SQL stating what markup_summary returns.
MARKUP_SUMMARY_SQL = f"""
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, ActualPrice, Volume, GrossProfit,
       CAST(GrossProfit AS DOUBLE) / NULLIF(CAST(TotalPurchaseDollars AS DOUBLE), 0) AS Markup,
       CAST(TotalSalesQuantity AS DOUBLE) / NULLIF(CAST(TotalPurchaseQuantity AS DOUBLE), 0) AS StockTurnover,
       CAST(TotalSalesDollars AS DOUBLE) / NULLIF(CAST(TotalPurchaseDollars AS DOUBLE), 0) AS TotalPurchaseRatio
FROM ({VENDOR_SALES_SUMMARY_SQL})
"""

# DuckDB SQL stating what summary_key_violations returns.
SUMMARY_KEY_VIOLATIONS_SQL = f"""
SELECT VendorNumber, Brand, COUNT(*) AS row_count, COUNT(DISTINCT VendorName) AS names_count
FROM ({VENDOR_SALES_SUMMARY_SQL}) GROUP BY VendorNumber, Brand HAVING COUNT(*) > 1
"""

# DuckDB SQL stating what distinct_vendor_names returns.
DISTINCT_VENDOR_NAMES_SQL = f"""
SELECT DISTINCT VendorName FROM ({VENDOR_SALES_SUMMARY_SQL})
"""
