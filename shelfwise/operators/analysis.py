"""Procurement analysis over the profitable, selling summary rows.

Answers: which brands need promotion, which vendors dominate purchasing, does
buying in bulk lower unit cost, and how much capital sits in unsold stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_double, compact_amount, round9, unguarded_ratio
from shelfwise.functions.frames import numbered_top_n, top_n, with_scalars
from shelfwise.functions.ranking import exact_quantiles, quantile_columns
from shelfwise.operators.dashboard import purchase_contribution, sales_margin_thresholds
from shelfwise.operators.summary import VENDOR_SALES_SUMMARY_SQL

ORDER_SIZES = ("Small", "Medium", "Large")


def profitable() -> Column:
    """Whether a summary row has positive profit, positive margin and units sold."""
    return (F.col("GrossProfit") > 0) & (F.col("ProfitMargin") > 0) & (F.col("TotalSalesQuantity") > 0)


def analysis_rows(summary: DataFrame) -> DataFrame:
    """The profitable rows of the summary."""
    return summary.where(profitable())


def brand_performance(rows: DataFrame) -> DataFrame:
    """Per description: summed sales and the plain mean of row margins."""
    return rows.groupBy("Description").agg(
        F.sum("TotalSalesDollars").cast("decimal(38,2)").alias("TotalSalesDollars"),
        F.avg("ProfitMargin").alias("ProfitMargin"))


def promotion_targets(brands: DataFrame, low: float = 0.15, high: float = 0.85) -> DataFrame:
    """Brands selling at or below the ``low`` sales quantile while earning at
    or above the ``high`` margin quantile (margins compared rounded to 9 places)."""
    t = with_scalars(brands, sales_margin_thresholds(brands, low, high))
    return t.where((as_double("TotalSalesDollars") <= F.col("low_sales"))
                   & (round9("ProfitMargin") >= F.col("high_margin"))).select(*brands.columns)


def brands_below_sales(brands: DataFrame, cap: float = 10000) -> DataFrame:
    """Brands with sales strictly under ``cap``; thresholds elsewhere are
    taken before this cut."""
    return brands.where(F.col("TotalSalesDollars") < F.lit(cap))


def top_vendors_over_analysis(rows: DataFrame, n: int = 10) -> DataFrame:
    totals = rows.groupBy("VendorName").agg(F.sum("TotalSalesDollars").cast("decimal(38,2)").alias("TotalSalesDollars"))
    top = numbered_top_n(totals, n, [F.col("TotalSalesDollars").desc(), F.col("VendorName").asc()])
    return top.select("rank_no", "VendorName", "TotalSalesDollars")


def top_brands_over_analysis(rows: DataFrame, n: int = 10) -> DataFrame:
    totals = rows.groupBy("Description").agg(F.sum("TotalSalesDollars").cast("decimal(38,2)").alias("TotalSalesDollars"))
    top = numbered_top_n(totals, n, [F.col("TotalSalesDollars").desc(), F.col("Description").asc()])
    return top.select("rank_no", "Description", "TotalSalesDollars")


def vendor_purchase_contribution(rows: DataFrame) -> DataFrame:
    """Per vendor: summed purchases, profit and sales, and percent of all purchases."""
    totals = rows.groupBy("VendorName").agg(
        F.sum("TotalPurchaseDollars").cast("decimal(38,2)").alias("TotalPurchaseDollars"),
        F.sum("GrossProfit").cast("decimal(38,2)").alias("GrossProfit"),
        F.sum("TotalSalesDollars").cast("decimal(38,2)").alias("TotalSalesDollars"))
    return purchase_contribution(totals, "TotalPurchaseDollars", "PurchaseContribution")


def purchase_pareto(contributions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` vendors by (unrounded) purchase contribution, each share
    rounded to 2 places (halves to even) and the running total of those
    rounded shares."""
    top = numbered_top_n(contributions, n, [F.col("PurchaseContribution").desc(), F.col("VendorName").asc()])
    running = Window.orderBy("rank_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shaped = top.select("rank_no", "VendorName", "TotalPurchaseDollars",
                        F.bround("PurchaseContribution", 2).alias("contribution_pct"))
    return shaped.withColumn("cumulative_pct", F.sum("contribution_pct").over(running))


def vendor_concentration(pareto: DataFrame, other_label: str = "Other Vendors") -> DataFrame:
    """The leaders' rounded shares plus one row holding the rest of 100 percent."""
    leaders = pareto.select("VendorName", "contribution_pct")
    rest = leaders.agg((F.lit(100.0) - F.coalesce(F.sum("contribution_pct"), F.lit(0.0))).alias("contribution_pct")) \
        .select(F.lit(other_label).alias("VendorName"), "contribution_pct")
    return leaders.unionByName(rest)


def order_size_buckets(rows: DataFrame) -> DataFrame:
    """Label each row Small, Medium or Large by terciles of units bought
    (bins include their upper edge) and attach its unit purchase price.
    Fails when min, the two edges and max are not strictly increasing, since
    the buckets would then not be three distinct ranges."""
    edges = quantile_columns(rows, as_double("TotalPurchaseQuantity"), [1.0 / 3.0, 2.0 / 3.0], ["_e1", "_e2"])
    bounds = rows.agg(F.min(as_double("TotalPurchaseQuantity")).alias("_lo"),
                      F.max(as_double("TotalPurchaseQuantity")).alias("_hi"))
    t = with_scalars(with_scalars(rows, edges.drop("n")), bounds)
    ok = (F.col("_lo") < F.col("_e1")) & (F.col("_e1") < F.col("_e2")) & (F.col("_e2") < F.col("_hi"))
    qty = as_double("TotalPurchaseQuantity")
    size = (F.when(~ok, F.raise_error(F.lit("order size edges are not strictly increasing")))
            .when(qty <= F.col("_e1"), F.lit("Small"))
            .when(qty <= F.col("_e2"), F.lit("Medium"))
            .otherwise(F.lit("Large")))
    return t.select("VendorNumber", "VendorName", "Brand", "Description", "TotalPurchaseQuantity",
                    "TotalPurchaseDollars",
                    unguarded_ratio("TotalPurchaseDollars", "TotalPurchaseQuantity").alias("UnitPurchasePrice"),
                    size.alias("OrderSize"))


def _order_size_labels(df: DataFrame) -> DataFrame:
    """The three bucket labels as a three-row frame (a fixed dimension)."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in ORDER_SIZES])).alias("OrderSize"))


def bulk_price_effect(buckets: DataFrame) -> DataFrame:
    """Mean unit purchase price and row count per bucket; all three buckets
    appear, an empty one with a NULL mean and 0 rows."""
    stats = buckets.groupBy("OrderSize").agg(F.avg("UnitPurchasePrice").alias("mean_unit_price"),
                                             F.count(F.lit(1)).alias("row_count"))
    labels = _order_size_labels(buckets)
    return (labels.join(stats, "OrderSize", "left")
            .select("OrderSize", "mean_unit_price",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def box_figures(long: DataFrame, group_cols: list[str], value: str = "value") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the quartiles)
    and outlier counts per group of a long (group..., value) frame."""
    vals = long.where(F.col(value).isNotNull())
    q = quantile_columns(vals, F.col(value), [0.25, 0.5, 0.75], ["q1", "median", "q3"], group_cols).drop("n")
    q = q.withColumn("_lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    q = q.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "q1", "median", "q3", "_lo_fence", "_hi_fence")
    cond = F.lit(True)
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    # One figures row per group (a numeric column or a bucket): a bounded
    # broadcast, so a group holding most values is not joined in one task.
    joined = vals.join(F.broadcast(q), cond, "inner")
    v = F.col(value)
    inside = (v >= F.col("_lo_fence")) & (v <= F.col("_hi_fence"))
    figures = joined.groupBy(*[F.col(f"_g_{g}").alias(g) for g in group_cols], "q1", "median", "q3").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))
    return figures.select(*group_cols, "q1", "median", "q3", "lower_whisker", "upper_whisker",
                          F.col("outliers").cast("bigint").alias("outliers"))


def unit_price_box_by_order_size(buckets: DataFrame) -> DataFrame:
    """Box-plot figures of unit purchase price per non-empty bucket."""
    long = buckets.select("OrderSize", F.col("UnitPurchasePrice").alias("value"))
    return box_figures(long, ["OrderSize"])


def slow_moving_vendors(rows: DataFrame, n: int = 10) -> DataFrame:
    """Keep rows that sold fewer units than they bought, then the ``n``
    vendors with the lowest mean turnover over those rows."""
    means = rows.where(F.col("StockTurnover") < 1).groupBy("VendorName") \
        .agg(F.avg("StockTurnover").alias("StockTurnover"))
    return top_n(means, n, [round9("StockTurnover").asc(), F.col("VendorName").asc()])


def unsold_inventory_value():
    """(Units bought - units sold) x unit purchase price; negative when more
    was sold than bought."""
    return (F.col("TotalPurchaseQuantity") - F.col("TotalSalesQuantity")) * F.col("PurchasePrice")


def total_unsold_value(rows: DataFrame) -> DataFrame:
    """Capital locked in unsold stock; negatives offset positives."""
    return rows.agg(F.sum(unsold_inventory_value()).cast("decimal(38,2)").alias("UnsoldInventoryValue"))


def locked_capital_vendors(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vendors with the most capital locked in unsold stock, with
    a compact display amount."""
    per_vendor = rows.groupBy("VendorName").agg(
        F.sum(unsold_inventory_value()).cast("decimal(38,2)").alias("UnsoldInventoryValue"))
    top = top_n(per_vendor, n, [F.col("UnsoldInventoryValue").desc(), F.col("VendorName").asc()])
    return top.select("VendorName", "UnsoldInventoryValue", compact_amount("UnsoldInventoryValue").alias("display"))


def sales_thresholds_long(rows: DataFrame, probs=(0.15, 0.25, 0.75, 0.85)) -> DataFrame:
    """Exact sales and margin quantiles as (column_name, p, value) rows."""
    long = rows.select(F.explode(F.array(
        F.struct(F.lit("TotalSalesDollars").alias("column_name"), as_double("TotalSalesDollars").alias("v")),
        F.struct(F.lit("ProfitMargin").alias("column_name"), as_double("ProfitMargin").alias("v")))).alias("_c")) \
        .select("_c.column_name", "_c.v")
    return exact_quantiles(long, F.col("v"), list(probs), ["column_name"]).select("column_name", "p", "value")


# DuckDB SQL stating what the analysis queries return (used by the tests).
ANALYSIS_ROWS_SQL = f"""
SELECT * FROM ({VENDOR_SALES_SUMMARY_SQL})
WHERE GrossProfit > 0 AND ProfitMargin > 0 AND TotalSalesQuantity > 0
"""

BRAND_PERFORMANCE_SQL = f"""
SELECT Description, SUM(TotalSalesDollars) AS TotalSalesDollars, AVG(ProfitMargin) AS ProfitMargin
FROM ({ANALYSIS_ROWS_SQL}) GROUP BY Description
"""

PROMOTION_TARGETS_SQL = f"""
WITH b AS ({BRAND_PERFORMANCE_SQL}),
t AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.15) AS low_sales,
             quantile_cont(round(ProfitMargin, 9), 0.85) AS high_margin FROM b)
SELECT b.* FROM b, t
WHERE CAST(TotalSalesDollars AS DOUBLE) <= low_sales AND round(ProfitMargin, 9) >= high_margin
"""

BRANDS_BELOW_SALES_SQL = f"""
SELECT * FROM ({BRAND_PERFORMANCE_SQL}) WHERE TotalSalesDollars < 10000
"""

TOP_VENDORS_OVER_ANALYSIS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, VendorName) AS INTEGER) AS rank_no,
       VendorName, TotalSalesDollars
FROM (SELECT VendorName, SUM(TotalSalesDollars) AS TotalSalesDollars FROM ({ANALYSIS_ROWS_SQL}) GROUP BY VendorName)
ORDER BY rank_no LIMIT 10
"""

TOP_BRANDS_OVER_ANALYSIS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, Description) AS INTEGER) AS rank_no,
       Description, TotalSalesDollars
FROM (SELECT Description, SUM(TotalSalesDollars) AS TotalSalesDollars FROM ({ANALYSIS_ROWS_SQL}) GROUP BY Description)
ORDER BY rank_no LIMIT 10
"""

VENDOR_PURCHASE_CONTRIBUTION_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL})
SELECT VendorName, SUM(TotalPurchaseDollars) AS TotalPurchaseDollars, SUM(GrossProfit) AS GrossProfit,
       SUM(TotalSalesDollars) AS TotalSalesDollars,
       CAST(SUM(TotalPurchaseDollars) AS DOUBLE) / (SELECT CAST(SUM(TotalPurchaseDollars) AS DOUBLE) FROM a) * 100
           AS PurchaseContribution
FROM a GROUP BY VendorName
"""

TOTAL_UNSOLD_VALUE_SQL = f"""
SELECT SUM((TotalPurchaseQuantity - TotalSalesQuantity) * PurchasePrice) AS UnsoldInventoryValue
FROM ({ANALYSIS_ROWS_SQL})
"""

SLOW_MOVING_VENDORS_SQL = f"""
SELECT VendorName, AVG(StockTurnover) AS StockTurnover
FROM ({ANALYSIS_ROWS_SQL}) WHERE StockTurnover < 1
GROUP BY VendorName ORDER BY round(AVG(StockTurnover), 9), VendorName LIMIT 10
"""

QUANTILE_THRESHOLDS_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
v AS (SELECT 'TotalSalesDollars' AS column_name, CAST(TotalSalesDollars AS DOUBLE) AS x FROM a
      UNION ALL SELECT 'ProfitMargin', ProfitMargin FROM a)
SELECT column_name, 0.15 AS p, quantile_cont(x, 0.15) AS value FROM v GROUP BY column_name
UNION ALL SELECT column_name, 0.25, quantile_cont(x, 0.25) FROM v GROUP BY column_name
UNION ALL SELECT column_name, 0.75, quantile_cont(x, 0.75) FROM v GROUP BY column_name
UNION ALL SELECT column_name, 0.85, quantile_cont(x, 0.85) FROM v GROUP BY column_name
"""

ORDER_SIZE_BUCKETS_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
e AS (SELECT quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 1.0 / 3) AS e1,
             quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 2.0 / 3) AS e2 FROM a)
SELECT VendorNumber, VendorName, Brand, Description, TotalPurchaseQuantity, TotalPurchaseDollars,
       CAST(TotalPurchaseDollars AS DOUBLE) / CAST(TotalPurchaseQuantity AS DOUBLE) AS UnitPurchasePrice,
       CASE WHEN TotalPurchaseQuantity <= e1 THEN 'Small' WHEN TotalPurchaseQuantity <= e2 THEN 'Medium'
            ELSE 'Large' END AS OrderSize
FROM a, e
"""

BULK_PRICE_EFFECT_SQL = f"""
WITH b AS ({ORDER_SIZE_BUCKETS_SQL}), l AS (SELECT unnest(['Small', 'Medium', 'Large']) AS OrderSize)
SELECT l.OrderSize, AVG(b.UnitPurchasePrice) AS mean_unit_price, COUNT(b.OrderSize) AS row_count
FROM l LEFT JOIN b ON b.OrderSize = l.OrderSize GROUP BY l.OrderSize
"""
