"""Sales over time: seasonality, quarterly vendor performance and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_double
from shelfwise.operators.procurement import stacked, total


def vendor_monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales dollars and units per vendor number and calendar month; a row
    counts in the month of its date wherever it stands in the table."""
    return (sales.groupBy("VendorNo", F.trunc("SalesDate", "month").alias("month"))
            .agg(total("SalesDollars", "decimal(28,2)"), total("SalesQuantity")))


def vendor_performance_trend(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales, purchases, profit, margin and turnover per vendor number and
    calendar quarter, with the change of sales against the quarter before
    (NULL if the vendor sold nothing then)."""
    both = stacked(
        sales.select(F.col("VendorNo").alias("VendorNumber"), F.trunc("SalesDate", "quarter").alias("quarter"),
                     F.col("SalesDollars").alias("TotalSalesDollars"), F.col("SalesQuantity").alias("_sold")),
        purchases.where(F.col("PurchasePrice") > 0)
        .select("VendorNumber", F.trunc("PODate", "quarter").alias("quarter"),
                F.col("Dollars").alias("TotalPurchaseDollars"), F.col("Quantity").alias("_bought")))
    quarters = both.groupBy("VendorNumber", "quarter").agg(
        total("TotalSalesDollars", "decimal(28,2)"), total("TotalPurchaseDollars", "decimal(28,2)"),
        total("_sold"), total("_bought"))
    sold = as_double("TotalSalesDollars")
    earlier = Window.partitionBy("VendorNumber").orderBy("quarter")
    follows = F.lag("quarter").over(earlier) == F.add_months("quarter", -3)
    before = F.when(follows, F.lag(sold).over(earlier))
    profit = (F.col("TotalSalesDollars") - F.col("TotalPurchaseDollars")).cast("decimal(29,2)")
    return quarters.select(
        "VendorNumber", "quarter", "TotalSalesDollars", "TotalPurchaseDollars", profit.alias("GrossProfit"),
        F.coalesce(F.try_divide(profit.cast("double"), sold) * 100, F.lit(0.0)).alias("ProfitMargin"),
        F.coalesce(F.try_divide(as_double("_sold"), as_double("_bought")), F.lit(0.0)).alias("StockTurnover"),
        F.when(before > 0, F.try_divide(sold - before, before) * 100).alias("sales_change_pct"))


def demand_forecast(sales: DataFrame, month: str, months: int = 11, held_out: bool = False) -> DataFrame:
    """Units each brand will sell in ``month`` (its first day): the mean of the
    ``months`` calendar months before it, never below 0.

    Single months of one brand are mostly noise, so a long mean errs less than
    repeating the last month.  Only rows dated before ``month`` are used.  With
    ``held_out``, the units really sold in that month stand beside the
    forecast; else they are NULL."""
    start = F.lit(month).cast("date")
    day, units = F.col("SalesDate"), F.col("SalesQuantity")
    recent = (day >= F.add_months(start, -months)) & (day < start)
    actual = (day >= start) & (day < F.add_months(start, 1))
    brands = sales.groupBy("Brand").agg(
        F.max(day < start).alias("_known"), F.sum(F.when(recent, units)).alias("_recent"),
        F.coalesce(F.sum(F.when(actual, units)), F.lit(0)).cast("bigint").alias("_actual"))
    mean = F.coalesce(as_double("_recent"), F.lit(0.0)) / months
    return brands.where("_known").select(
        "Brand", start.alias("month"), F.greatest(mean, F.lit(0.0)).alias("forecast_units"),
        (F.col("_actual") if held_out else F.lit(None).cast("bigint")).alias("actual_units"))


# DuckDB SQL stating what the exact queries return.
VENDOR_MONTHLY_SALES_SQL = """
SELECT VendorNo, CAST(date_trunc('month', SalesDate) AS DATE) AS month, SUM(SalesDollars) AS SalesDollars,
       SUM(SalesQuantity) AS SalesQuantity
FROM store_sales GROUP BY ALL
"""

VENDOR_PERFORMANCE_TREND_SQL = """
WITH s AS (SELECT VendorNo AS v, CAST(date_trunc('quarter', SalesDate) AS DATE) AS q, SUM(SalesDollars) AS d,
                  SUM(SalesQuantity) AS n FROM store_sales GROUP BY ALL),
p AS (SELECT VendorNumber AS v, CAST(date_trunc('quarter', PODate) AS DATE) AS q, SUM(Dollars) AS d,
             SUM(Quantity) AS n FROM purchases WHERE PurchasePrice > 0 GROUP BY ALL),
b AS (SELECT v, q, COALESCE(s.d, 0) AS sd, COALESCE(p.d, 0) AS pd, COALESCE(s.n, 0) AS sn, COALESCE(p.n, 0) AS pn
      FROM s FULL JOIN p USING (v, q))
SELECT b.v AS VendorNumber, b.q AS quarter, b.sd AS TotalSalesDollars, b.pd AS TotalPurchaseDollars,
       b.sd - b.pd AS GrossProfit, COALESCE(CAST(b.sd - b.pd AS DOUBLE) / NULLIF(b.sd, 0) * 100, 0) AS ProfitMargin,
       COALESCE(CAST(b.sn AS DOUBLE) / NULLIF(b.pn, 0), 0) AS StockTurnover,
       CASE WHEN s.d > 0 THEN CAST(b.sd - s.d AS DOUBLE) / CAST(s.d AS DOUBLE) * 100 END AS sales_change_pct
FROM b LEFT JOIN s ON s.v = b.v AND s.q = b.q - INTERVAL 3 MONTH
"""
