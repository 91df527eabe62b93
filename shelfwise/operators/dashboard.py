"""Dashboard table and its extracts.

The dashboard table is the profitable part of the summary with each
product's ending stock attached.  Every extract is a small aggregate over
it, so a job materializes the table once and derives all extracts from
that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import checkpointed
from shelfwise.functions.columns import (
    as_double, fixed_label, guarded_ratio, millions_half_even, money_label, round9,
)
from shelfwise.functions.frames import top_n, with_scalars
from shelfwise.functions.ranking import exact_quantiles
from shelfwise.operators.summary import VENDOR_SALES_SUMMARY_SQL
from shelfwise.schemas import DASHBOARD_COLUMNS


def unsold_capital_value(on_hand="onHand", price="Price"):
    """Retail value of the stock on hand of one inventory row."""
    return F.col(on_hand) * F.col(price)


def inventory_summary(end_inventory: DataFrame) -> DataFrame:
    """Ending units and their retail value per (Brand, Description), text
    compared exactly; rows with a NULL key are left out and an all-NULL sum is 0."""
    return (end_inventory
            .where(F.col("Brand").isNotNull() & F.col("Description").isNotNull())
            .groupBy("Brand", "Description")
            .agg(F.coalesce(F.sum("onHand"), F.lit(0)).cast("bigint").alias("EndingInventoryUnits"),
                 F.coalesce(F.sum(unsold_capital_value()), F.lit(0))
                 .cast("decimal(38,2)").alias("UnsoldCapital")))


def dashboard_rows(summary: DataFrame) -> DataFrame:
    """Summary rows with positive sales, profit and margin."""
    return summary.where((F.col("TotalSalesDollars") > 0) & (F.col("GrossProfit") > 0)
                         & (F.col("ProfitMargin") > 0))


def dashboard_table(summary: DataFrame, inventory: DataFrame) -> DataFrame:
    """Profitable summary rows plus ending stock of the product with equal
    Brand and exactly equal Description (padded inventory text misses), 0
    when none matches.  The inventory has no vendor, so a shared brand's
    stock counts on every vendor's row."""
    joined = dashboard_rows(summary).join(inventory, ["Brand", "Description"], "left")
    return joined.select(
        *[c for c in DASHBOARD_COLUMNS if c not in ("EndingInventoryUnits", "UnsoldCapital")],
        F.coalesce("EndingInventoryUnits", F.lit(0).cast("bigint")).alias("EndingInventoryUnits"),
        F.coalesce("UnsoldCapital", F.lit(0).cast("decimal(38,2)")).alias("UnsoldCapital"),
    )


def kpi_summary(dashboard: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row of headline figures.  Sales, purchases and profit are summed
    over the dashboard rows, unsold capital over the whole inventory summary;
    margin and turnover are plain means; vendor and brand counts are exact
    distinct texts.  Both inputs are scanned in one aggregate."""
    d = dashboard.select(F.lit(True).alias("_d"), "TotalSalesDollars", "TotalPurchaseDollars",
                         "GrossProfit", "ProfitMargin", "StockTurnover", "VendorName", "Description",
                         F.lit(None).cast("decimal(38,2)").alias("_unsold"))
    i = inventory.select(F.lit(False).alias("_d"),
                         *[F.lit(None).cast(dashboard.schema[c].dataType).alias(c)
                           for c in ("TotalSalesDollars", "TotalPurchaseDollars", "GrossProfit",
                                     "ProfitMargin", "StockTurnover", "VendorName", "Description")],
                         F.col("UnsoldCapital").alias("_unsold"))
    zero = F.lit(0).cast("decimal(38,2)")
    totals = d.unionByName(i).agg(
        F.coalesce(F.sum("TotalSalesDollars"), zero).cast("decimal(38,2)").alias("TotalSales"),
        F.coalesce(F.sum("TotalPurchaseDollars"), zero).cast("decimal(38,2)").alias("TotalPurchase"),
        F.coalesce(F.sum("GrossProfit"), zero).cast("decimal(38,2)").alias("GrossProfit"),
        F.coalesce(F.sum("_unsold"), zero).cast("decimal(38,2)").alias("UnsoldCapital"),
        F.avg("ProfitMargin").alias("AverageProfitMargin"),
        F.avg("StockTurnover").alias("AverageStockTurnover"),
        F.count_distinct("VendorName").alias("VendorCount"),
        F.count_distinct("Description").alias("BrandCount"),
    )
    return totals.select(
        "*",
        millions_half_even("TotalSales").alias("TotalSalesMillions"),
        millions_half_even("TotalPurchase").alias("TotalPurchaseMillions"),
        millions_half_even("GrossProfit").alias("GrossProfitMillions"),
        millions_half_even("UnsoldCapital").alias("UnsoldCapitalMillions"),
    )


def purchase_contribution(df: DataFrame, purchases: str, out: str) -> DataFrame:
    """Each row's purchases as a percent of the purchases of all rows.  ``df``
    is stored first, since both the rows and their total read it."""
    df = checkpointed(df)
    total = df.agg(F.sum(purchases).alias("_all"))
    return (with_scalars(df, total)
            .withColumn(out, F.try_divide(as_double(purchases), as_double("_all")) * F.lit(100.0))
            .drop("_all"))


def vendor_summary(dashboard: DataFrame) -> DataFrame:
    """Per trimmed vendor name: summed sales, purchases, profit and unsold
    capital, plain means of row margin and turnover, and the vendor's
    percent of all dashboard purchases."""
    grouped = dashboard.groupBy("VendorName").agg(
        F.sum("TotalSalesDollars").cast("decimal(38,2)").alias("TotalSalesDollars"),
        F.sum("TotalPurchaseDollars").cast("decimal(38,2)").alias("TotalPurchaseDollars"),
        F.sum("GrossProfit").cast("decimal(38,2)").alias("GrossProfit"),
        F.avg("ProfitMargin").alias("ProfitMargin"),
        F.avg("StockTurnover").alias("StockTurnover"),
        F.sum("UnsoldCapital").cast("decimal(38,2)").alias("UnsoldCapital"),
    )
    return purchase_contribution(grouped, "TotalPurchaseDollars", "PurchaseContributionPct")


def top_vendors_by_sales(vendors: DataFrame, n: int = 5) -> DataFrame:
    return top_n(vendors, n, [F.col("TotalSalesDollars").desc(), F.col("VendorName").asc()])


def lowest_turnover_vendors(vendors: DataFrame, n: int = 5) -> DataFrame:
    """Vendors with the lowest mean row turnover (compared rounded to 9 places)."""
    return top_n(vendors, n, [round9("StockTurnover").asc(), F.col("VendorName").asc()])


def brand_summary(dashboard: DataFrame) -> DataFrame:
    """Per trimmed description: summed sales and profit, plain means of row
    margin and turnover.  Brands sharing a description merge."""
    return dashboard.groupBy("Description").agg(
        F.sum("TotalSalesDollars").cast("decimal(38,2)").alias("TotalSalesDollars"),
        F.sum("GrossProfit").cast("decimal(38,2)").alias("GrossProfit"),
        F.avg("ProfitMargin").alias("ProfitMargin"),
        F.avg("StockTurnover").alias("StockTurnover"),
    )


def top_brands_by_sales(brands: DataFrame, n: int = 5) -> DataFrame:
    return top_n(brands, n, [F.col("TotalSalesDollars").desc(), F.col("Description").asc()])


SEGMENT_HIGH_MARGIN_LOW_SALES = "High Profit Margin Low Sales"
SEGMENT_HIGH_SALES_HIGH_MARGIN = "High Sales High Profit Margin"
SEGMENT_LOW_MARGIN_LOW_SALES = "Low Profit Margin Low Sales"
SEGMENT_OTHERS = "Others"


def sales_margin_thresholds(brands: DataFrame, low: float = 0.15, high: float = 0.85) -> DataFrame:
    """One row: ``low_sales`` (the ``low`` quantile of sales) and
    ``high_margin`` (the ``high`` quantile of margin rounded to 9 places)."""
    both = brands.select(F.explode(F.array(
        F.struct(F.lit("sales").alias("_measure"), as_double("TotalSalesDollars").alias("_v")),
        F.struct(F.lit("margin").alias("_measure"), round9("ProfitMargin").alias("_v")))).alias("_m")) \
        .select("_m._measure", "_m._v")
    q = exact_quantiles(both, F.col("_v"), sorted({low, high}), ["_measure"])
    return q.agg(F.max(F.when((F.col("_measure") == "sales") & (F.col("p") == low), F.col("value"))).alias("low_sales"),
                 F.max(F.when((F.col("_measure") == "margin") & (F.col("p") == high), F.col("value")))
                 .alias("high_margin"))


def brand_segments(brands: DataFrame, low: float = 0.15, high: float = 0.85) -> DataFrame:
    """Label every brand by its sales against the ``low`` sales quantile and
    its margin against the ``high`` margin quantile.  "High Sales" only
    means above the low sales quantile."""
    t = with_scalars(brands, sales_margin_thresholds(brands, low, high))
    low_sales = as_double("TotalSalesDollars") <= F.col("low_sales")
    high_margin = round9("ProfitMargin") >= F.col("high_margin")
    segment = (F.when(low_sales & high_margin, F.lit(SEGMENT_HIGH_MARGIN_LOW_SALES))
               .when(~low_sales & high_margin, F.lit(SEGMENT_HIGH_SALES_HIGH_MARGIN))
               .when(low_sales & ~high_margin, F.lit(SEGMENT_LOW_MARGIN_LOW_SALES))
               .otherwise(F.lit(SEGMENT_OTHERS)))
    return t.select(*brands.columns, segment.alias("TargetSegment"))


def scaled_brands(segments: DataFrame) -> DataFrame:
    """Every brand with its segment and its sales, margin and profit as a
    fraction of the largest among all brands."""
    sources = {"sales_scaled": "TotalSalesDollars", "margin_scaled": "ProfitMargin", "profit_scaled": "GrossProfit"}
    maxima = segments.agg(*[F.max(source).alias(f"_max_{out}") for out, source in sources.items()])
    return with_scalars(segments, maxima).select(
        "Description", "TotalSalesDollars", "TargetSegment",
        *[guarded_ratio(source, f"_max_{out}").alias(out) for out, source in sources.items()])


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display labels of the headline figures: money as ``$12.35M``, margin
    with 2 decimals and ``%``, turnover with 2 decimals."""
    rows = [F.struct(F.lit(m).alias("measure"), as_double(m).alias("value"), money_label(m).alias("label"))
            for m in ("TotalSales", "TotalPurchase", "GrossProfit", "UnsoldCapital")]
    rows.append(F.struct(F.lit("AverageProfitMargin").alias("measure"), as_double("AverageProfitMargin").alias("value"),
                         fixed_label("AverageProfitMargin", "%").alias("label")))
    rows.append(F.struct(F.lit("AverageStockTurnover").alias("measure"), as_double("AverageStockTurnover").alias("value"),
                         fixed_label("AverageStockTurnover").alias("label")))
    return kpis.select(F.explode(F.array(*rows)).alias("_m")).select("_m.measure", "_m.value", "_m.label")


def scaled_leaders(vendors: DataFrame, n: int = 5, key: str = "VendorName",
                   measures: dict[str, str] | None = None) -> DataFrame:
    """The top ``n`` rows by sales with each measure divided by its maximum
    among them (0 when that maximum is 0), for side-by-side bars.  Works for
    vendor or brand summaries via ``key``."""
    measures = measures or {"sales_scaled": "TotalSalesDollars", "profit_scaled": "GrossProfit",
                            "purchases_scaled": "TotalPurchaseDollars"}
    top = top_n(vendors, n, [F.col("TotalSalesDollars").desc(), F.col(key).asc()])
    maxima = top.agg(*[F.max(src).alias(f"_max_{out}") for out, src in measures.items()])
    t = with_scalars(top, maxima)
    return t.select(key, "TotalSalesDollars",
                    *[guarded_ratio(src, f"_max_{out}").alias(out) for out, src in measures.items()])


# DuckDB SQL stating what the dashboard queries return, over views named
# after the raw tables (used by the tests as independent statements).
INVENTORY_SUMMARY_SQL = """
SELECT Brand, Description, COALESCE(SUM(onHand), 0) AS EndingInventoryUnits,
       COALESCE(SUM(onHand * Price), 0) AS UnsoldCapital
FROM end_inventory WHERE Brand IS NOT NULL AND Description IS NOT NULL
GROUP BY Brand, Description
"""

DASHBOARD_SQL = f"""
WITH s AS ({VENDOR_SALES_SUMMARY_SQL}), i AS ({INVENTORY_SUMMARY_SQL})
SELECT s.*, COALESCE(i.EndingInventoryUnits, 0) AS EndingInventoryUnits,
       COALESCE(i.UnsoldCapital, 0) AS UnsoldCapital
FROM s LEFT JOIN i ON i.Brand = s.Brand AND i.Description = s.Description
WHERE s.TotalSalesDollars > 0 AND s.GrossProfit > 0 AND s.ProfitMargin > 0
"""

KPI_SUMMARY_SQL = f"""
WITH d AS ({DASHBOARD_SQL}), i AS ({INVENTORY_SUMMARY_SQL}),
k AS (
  SELECT COALESCE(SUM(TotalSalesDollars), 0) AS TotalSales,
         COALESCE(SUM(TotalPurchaseDollars), 0) AS TotalPurchase,
         COALESCE(SUM(GrossProfit), 0) AS GrossProfit,
         (SELECT COALESCE(SUM(UnsoldCapital), 0) FROM i) AS UnsoldCapital,
         AVG(ProfitMargin) AS AverageProfitMargin, AVG(StockTurnover) AS AverageStockTurnover,
         COUNT(DISTINCT VendorName) AS VendorCount, COUNT(DISTINCT Description) AS BrandCount
  FROM d)
SELECT *, round_even(TotalSales / 1000000, 2) AS TotalSalesMillions,
       round_even(TotalPurchase / 1000000, 2) AS TotalPurchaseMillions,
       round_even(GrossProfit / 1000000, 2) AS GrossProfitMillions,
       round_even(UnsoldCapital / 1000000, 2) AS UnsoldCapitalMillions
FROM k
"""

VENDOR_SUMMARY_SQL = f"""
WITH d AS ({DASHBOARD_SQL})
SELECT VendorName, SUM(TotalSalesDollars) AS TotalSalesDollars,
       SUM(TotalPurchaseDollars) AS TotalPurchaseDollars, SUM(GrossProfit) AS GrossProfit,
       AVG(ProfitMargin) AS ProfitMargin, AVG(StockTurnover) AS StockTurnover,
       SUM(UnsoldCapital) AS UnsoldCapital,
       CAST(SUM(TotalPurchaseDollars) AS DOUBLE) / (SELECT CAST(SUM(TotalPurchaseDollars) AS DOUBLE) FROM d) * 100
           AS PurchaseContributionPct
FROM d GROUP BY VendorName
"""

TOP_VENDORS_BY_SALES_SQL = f"""
SELECT * FROM ({VENDOR_SUMMARY_SQL}) ORDER BY TotalSalesDollars DESC, VendorName LIMIT 5
"""

LOWEST_TURNOVER_VENDORS_SQL = f"""
SELECT * FROM ({VENDOR_SUMMARY_SQL}) ORDER BY round(StockTurnover, 9), VendorName LIMIT 5
"""

BRAND_SUMMARY_SQL = f"""
WITH d AS ({DASHBOARD_SQL})
SELECT Description, SUM(TotalSalesDollars) AS TotalSalesDollars, SUM(GrossProfit) AS GrossProfit,
       AVG(ProfitMargin) AS ProfitMargin, AVG(StockTurnover) AS StockTurnover
FROM d GROUP BY Description
"""

TOP_BRANDS_BY_SALES_SQL = f"""
SELECT * FROM ({BRAND_SUMMARY_SQL}) ORDER BY TotalSalesDollars DESC, Description LIMIT 5
"""

BRAND_SEGMENTS_SQL = f"""
WITH b AS ({BRAND_SUMMARY_SQL}),
t AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.15) AS low_sales,
             quantile_cont(round(ProfitMargin, 9), 0.85) AS high_margin FROM b)
SELECT b.*, CASE
    WHEN CAST(TotalSalesDollars AS DOUBLE) <= low_sales AND round(ProfitMargin, 9) >= high_margin
        THEN 'High Profit Margin Low Sales'
    WHEN CAST(TotalSalesDollars AS DOUBLE) > low_sales AND round(ProfitMargin, 9) >= high_margin
        THEN 'High Sales High Profit Margin'
    WHEN CAST(TotalSalesDollars AS DOUBLE) <= low_sales AND round(ProfitMargin, 9) < high_margin
        THEN 'Low Profit Margin Low Sales'
    ELSE 'Others' END AS TargetSegment
FROM b, t
"""

SCALED_LEADERS_SQL = f"""
WITH top AS ({TOP_VENDORS_BY_SALES_SQL})
SELECT VendorName, TotalSalesDollars,
       COALESCE(CAST(TotalSalesDollars AS DOUBLE) / NULLIF(CAST(MAX(TotalSalesDollars) OVER () AS DOUBLE), 0), 0) AS sales_scaled,
       COALESCE(CAST(GrossProfit AS DOUBLE) / NULLIF(CAST(MAX(GrossProfit) OVER () AS DOUBLE), 0), 0) AS profit_scaled,
       COALESCE(CAST(TotalPurchaseDollars AS DOUBLE) / NULLIF(CAST(MAX(TotalPurchaseDollars) OVER () AS DOUBLE), 0), 0)
           AS purchases_scaled
FROM top
"""

SCALED_BRANDS_SQL = f"""
SELECT Description, TotalSalesDollars, TargetSegment,
       CAST(TotalSalesDollars AS DOUBLE) / CAST(MAX(TotalSalesDollars) OVER () AS DOUBLE) AS sales_scaled,
       ProfitMargin / MAX(ProfitMargin) OVER () AS margin_scaled,
       CAST(GrossProfit AS DOUBLE) / CAST(MAX(GrossProfit) OVER () AS DOUBLE) AS profit_scaled
FROM ({BRAND_SEGMENTS_SQL})
"""
