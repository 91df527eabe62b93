"""The dashboard's measures for every setting of its slicers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import guarded_ratio

SLICERS = ["month", "Classification", "VendorNumber"]


def dashboard_slices(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales, purchases, profit, turnover and counts by month, product category
    and vendor, where each of the three is one value or all of them (NULL).

    Purchases without a positive unit cost are left out.  The facts are summed
    per month, vendor and brand first, so that only these sums are combined."""
    none = F.lit(None)
    sold = sales.select(F.trunc("SalesDate", "month").alias("month"), "Classification", F.col("VendorNo").alias("VendorNumber"), "Brand",
                        F.col("SalesDollars").alias("sales"), F.col("SalesQuantity").alias("sold"),
                        none.cast("decimal(18,2)").alias("purchases"), none.cast("long").alias("bought"))
    bought = purchases.where(F.col("PurchasePrice") > 0).select(
        F.trunc("PODate", "month").alias("month"), "Classification", "VendorNumber", "Brand", none.cast("decimal(18,2)").alias("sales"),
        none.cast("long").alias("sold"), F.col("Dollars").alias("purchases"), F.col("Quantity").alias("bought"))
    amounts = ["sales", "sold", "purchases", "bought"]
    sums = sold.unionByName(bought).groupBy(*SLICERS, "Brand").agg(*[F.sum(a).alias(a) for a in amounts])
    settings = (sums.withColumn("vendor", F.col("VendorNumber")).cube(*SLICERS)
                .agg(*[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in amounts],
                     F.count_distinct("vendor").alias("VendorCount"), F.count_distinct("Brand").alias("BrandCount")))
    profit = F.col("sales") - F.col("purchases")
    return settings.select(
        *SLICERS, F.col("sales").cast("decimal(28,2)").alias("TotalSales"), F.col("purchases").cast("decimal(28,2)").alias("TotalPurchase"),
        profit.cast("decimal(29,2)").alias("GrossProfit"), guarded_ratio(profit, "sales").alias("ProfitMargin"),
        guarded_ratio("sold", "bought").alias("StockTurnover"), guarded_ratio("sales", "purchases").alias("SalesToPurchaseRatio"),
        "VendorCount", "BrandCount")


# DuckDB SQL stating what dashboard_slices returns.
DASHBOARD_SLICES_SQL = """
WITH facts AS (
    SELECT CAST(date_trunc('month', SalesDate) AS DATE) AS month, Classification, VendorNo AS VendorNumber, Brand,
           SalesDollars AS sales, SalesQuantity AS sold, 0 AS purchases, 0 AS bought
    FROM store_sales
    UNION ALL
    SELECT CAST(date_trunc('month', PODate) AS DATE), Classification, VendorNumber, Brand, 0, 0, Dollars, Quantity
    FROM purchases WHERE PurchasePrice > 0
)
SELECT month, Classification, VendorNumber, SUM(sales) AS TotalSales, SUM(purchases) AS TotalPurchase,
       SUM(sales) - SUM(purchases) AS GrossProfit,
       COALESCE(CAST(SUM(sales) - SUM(purchases) AS DOUBLE) / NULLIF(SUM(sales), 0), 0) AS ProfitMargin,
       COALESCE(CAST(SUM(sold) AS DOUBLE) / NULLIF(SUM(bought), 0), 0) AS StockTurnover,
       COALESCE(CAST(SUM(sales) AS DOUBLE) / NULLIF(SUM(purchases), 0), 0) AS SalesToPurchaseRatio,
       COUNT(DISTINCT VendorNumber) AS VendorCount, COUNT(DISTINCT Brand) AS BrandCount
FROM facts GROUP BY CUBE (month, Classification, VendorNumber)
"""
