"""What closing stock cost, where it is needed, and how fast vendors deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def closing_stock_cost(purchases: DataFrame, end_inventory: DataFrame, closing: str) -> DataFrame:
    """Closing stock per brand at what was paid for it, first in first out.

    The units left are those received last up to ``closing``.  Lines are summed
    per day and price first, so a brand has few rows however often it is bought."""
    stock = end_inventory.groupBy("Brand").agg(F.sum("onHand").alias("on_hand"), F.sum(F.col("onHand") * F.col("Price")).alias("retail_value"))
    lines = (purchases.where((F.col("Quantity") > 0) & F.col("PurchasePrice").isNotNull() & (F.col("ReceivingDate") <= F.lit(closing).cast("date")))
             .groupBy("Brand", "ReceivingDate", "PurchasePrice").agg(F.sum("Quantity").alias("units")))
    latest = Window.partitionBy("Brand").orderBy(F.desc("ReceivingDate"), F.desc("PurchasePrice")).rowsBetween(Window.unboundedPreceding, -1)
    stock = stock.where("on_hand > 0")
    taken = F.least(F.col("units"), F.greatest(F.col("on_hand") - F.col("_later"), F.lit(0)))
    age = F.date_diff(F.lit(closing).cast("date"), "ReceivingDate")
    costed = (lines.withColumn("_later", F.coalesce(F.sum("units").over(latest), F.lit(0))).join(stock.select("Brand", "on_hand"), "Brand")
              .withColumn("taken", taken).groupBy("Brand")
              .agg(F.sum("taken").alias("costed"), F.sum(F.col("taken") * F.col("PurchasePrice")).alias("cost"), F.sum(F.col("taken") * age).alias("days")))
    units = F.coalesce("costed", F.lit(0))
    return stock.join(costed, "Brand", "left").select(
        "Brand", "on_hand", units.alias("costed_units"), (F.col("on_hand") - units).alias("uncosted_units"),
        F.coalesce("cost", F.lit(0)).cast("decimal(38,2)").alias("cost_value"), F.col("retail_value").cast("decimal(38,2)"),
        F.try_divide(F.col("days").cast("double"), F.col("costed")).alias("mean_age_days"))


def _lined_up(stores: DataFrame, units: Column, name: str) -> DataFrame:
    """Stores with ``units`` above 0, each with its stretch of the brand's line of units."""
    before = Window.partitionBy("Brand").orderBy(F.desc("_units"), "Store").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_units").over(before), F.lit(0))
    return (stores.withColumn("_units", units).where("_units > 0")
            .select("Brand", F.col("Store").alias(f"{name}_store"), start.alias(f"_{name}_start"), (start + F.col("_units")).alias(f"_{name}_end")))


def stock_transfers(sales: DataFrame, end_inventory: DataFrame, first_day: str, last_day: str, cover_days: int = 30) -> DataFrame:
    """Units of each brand to send from stores with more than ``cover_days`` of
    demand to stores with less, the largest surplus to the largest shortage.

    Demand is that of the days from ``first_day`` to ``last_day``."""
    days = F.date_diff(F.lit(last_day).cast("date"), F.lit(first_day).cast("date")) + 1
    recent = sales.where(F.col("SalesDate").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    rows = recent.select("Store", "Brand", F.col("SalesQuantity").alias("sold"), F.lit(0).cast("long").alias("held")).unionByName(
        end_inventory.select("Store", "Brand", F.lit(0).cast("long").alias("sold"), F.col("onHand").alias("held")))
    stores = (rows.groupBy("Store", "Brand").agg(F.sum("sold").alias("sold"), F.sum("held").alias("held"))
              # Surplus in units x days, which keeps it whole.
              .withColumn("_over", F.col("held") * days - F.greatest("sold", F.lit(0)) * cover_days).withColumn("_days", days))
    spare = _lined_up(stores, F.expr("_over div _days"), "from")
    missing = _lined_up(stores, F.expr("(_days - 1 - _over) div _days"), "to")
    units = F.least("_from_end", "_to_end") - F.greatest("_from_start", "_to_start")
    return (spare.join(missing, "Brand").withColumn("units", units).where("units > 0").select("Brand", "from_store", "to_store", "units"))


def vendor_delivery_times(purchases: DataFrame) -> DataFrame:
    """Days from order to receipt per vendor, and from invoice to payment.

    Percentiles are exact.  They are taken from counts per number of days, which
    stay few for a vendor with any number of lines."""
    days = F.date_diff("ReceivingDate", "PODate").alias("days")
    counts = (purchases.select("VendorNumber", days, F.date_diff("PayDate", "InvoiceDate").alias("payment"))
              .groupBy("VendorNumber", "days", "payment").agg(F.count(F.lit(1)).alias("n")))
    orders = purchases.groupBy("VendorNumber").agg(F.count_distinct("PONumber").alias("order_count"))
    times = counts.groupBy("VendorNumber").agg(
        F.sum("n").alias("line_count"), (F.sum(F.col("days") * F.col("n")) / F.sum(F.when(F.col("days").isNotNull(), F.col("n")))).alias("mean_days"),
        F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days"), F.percentile("days", F.lit(0.9), F.col("n")).alias("p90_days"),
        F.percentile("payment", F.lit(0.5), F.col("n")).alias("median_payment_days"))
    return times.join(orders, "VendorNumber").select(
        "VendorNumber", "line_count", "order_count", "mean_days", "median_days", "p90_days", "median_payment_days")


# DuckDB SQL stating what closing_stock_cost returns for 2025.
CLOSING_STOCK_COST_SQL = """
WITH stock AS (
    SELECT Brand, SUM(onHand) AS on_hand, SUM(onHand * Price) AS retail_value FROM end_inventory GROUP BY Brand HAVING SUM(onHand) > 0
), lines AS (
    SELECT Brand, ReceivingDate, PurchasePrice, Quantity,
           COALESCE(SUM(Quantity) OVER (PARTITION BY Brand ORDER BY ReceivingDate DESC, PurchasePrice DESC, rowid
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
    FROM (SELECT *, row_number() OVER () AS rowid FROM purchases)
    WHERE Quantity > 0 AND PurchasePrice IS NOT NULL AND ReceivingDate <= DATE '2025-12-31'
), taken AS (
    SELECT Brand, ReceivingDate, PurchasePrice, least(Quantity, greatest(on_hand - later, 0)) AS units FROM lines JOIN stock USING (Brand)
), costed AS (
    SELECT Brand, SUM(units) AS units, SUM(units * PurchasePrice) AS cost, SUM(units * date_diff('day', ReceivingDate, DATE '2025-12-31')) AS days
    FROM taken GROUP BY Brand
)
SELECT Brand, on_hand, COALESCE(units, 0) AS costed_units, on_hand - COALESCE(units, 0) AS uncosted_units, COALESCE(cost, 0) AS cost_value,
       retail_value, CAST(days AS DOUBLE) / NULLIF(units, 0) AS mean_age_days
FROM stock LEFT JOIN costed USING (Brand)
"""

# DuckDB SQL stating what stock_transfers returns for 30 days and the last quarter of 2025.
STOCK_TRANSFERS_SQL = """
WITH demand AS (
    SELECT Store, Brand, greatest(SUM(SalesQuantity), 0) AS sold FROM store_sales
    WHERE SalesDate BETWEEN DATE '2025-10-03' AND DATE '2025-12-31' GROUP BY ALL
), held AS (
    SELECT Store, Brand, SUM(onHand) AS held FROM end_inventory GROUP BY ALL
), stores AS (
    SELECT Store, Brand, COALESCE(held, 0) * 3 - COALESCE(sold, 0) AS thirds FROM demand FULL JOIN held USING (Store, Brand)
), spare AS (
    SELECT Brand, Store, unnest(range(CAST(thirds // 3 AS BIGINT))) AS i, thirds // 3 AS units FROM stores WHERE thirds >= 3
), missing AS (
    SELECT Brand, Store, unnest(range(CAST((2 - thirds) // 3 AS BIGINT))) AS i, (2 - thirds) // 3 AS units FROM stores WHERE thirds < 0
), spare_line AS (
    SELECT Brand, Store, row_number() OVER (PARTITION BY Brand ORDER BY units DESC, Store, i) AS place FROM spare
), missing_line AS (
    SELECT Brand, Store, row_number() OVER (PARTITION BY Brand ORDER BY units DESC, Store, i) AS place FROM missing
)
SELECT s.Brand, s.Store AS from_store, m.Store AS to_store, COUNT(*) AS units
FROM spare_line s JOIN missing_line m ON m.Brand = s.Brand AND m.place = s.place GROUP BY ALL
"""

# DuckDB SQL stating what vendor_delivery_times returns.
VENDOR_DELIVERY_TIMES_SQL = """
SELECT VendorNumber, COUNT(*) AS line_count, COUNT(DISTINCT PONumber) AS order_count, AVG(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days, quantile_cont(payment, 0.5) AS median_payment_days
FROM (SELECT *, date_diff('day', PODate, ReceivingDate) AS days, date_diff('day', InvoiceDate, PayDate) AS payment FROM purchases)
GROUP BY VendorNumber
"""
