"""Buying decisions: vendors' prices, invoices against orders, stock against
bookings, and what to reorder.

Tables that are compared are first stacked under common column names and then
grouped once, so a comparison takes one shuffle of partial sums and no join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_double


def stacked(*parts: DataFrame) -> DataFrame:
    """The rows of all ``parts``; a column that a part lacks is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def total(column: str, kind: str = "bigint") -> Column:
    """Sum of ``column``, 0 where it has no values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)


def brand_vendor_costs(purchases: DataFrame) -> DataFrame:
    """Unit cost per brand and vendor for brands bought from several vendors,
    and its ratio to the brand's lowest.  Lines without a positive price and
    pairs without positive units and dollars are left out."""
    pairs = (purchases.where(F.col("PurchasePrice") > 0).groupBy("Brand", "VendorNumber")
             .agg(F.sum("Quantity").cast("bigint").alias("units"),
                  F.sum("Dollars").cast("decimal(28,2)").alias("dollars"))
             .where((F.col("units") > 0) & (F.col("dollars") > 0))
             .withColumn("unit_cost", as_double("dollars") / as_double("units")))
    brand = Window.partitionBy("Brand")
    return (pairs.withColumn("_vendors", F.count(F.lit(1)).over(brand))
            .withColumn("cost_ratio", F.col("unit_cost") / F.min("unit_cost").over(brand))
            .where(F.col("_vendors") > 1).drop("_vendors"))


def purchase_cost_changes(purchases: DataFrame) -> DataFrame:
    """Each time a vendor changed a brand's unit cost: the old and the new cost,
    the units ordered until the next change, and what these cost more (or less).

    The cost of a day is the one at which most units were ordered, the lower one
    if two are even, so a single odd line makes no change.  Lines without positive
    cost and units and those without an order date are left out."""
    pair = ["VendorNumber", "Brand"]
    costs = (purchases.where((F.col("PurchasePrice") > 0) & (F.col("Quantity") > 0) & F.col("PODate").isNotNull())
             .groupBy(*pair, "PODate", "PurchasePrice").agg(F.sum("Quantity").alias("units")))
    days = costs.groupBy(*pair, "PODate").agg(
        F.max_by("PurchasePrice", F.struct("units", -F.col("PurchasePrice"))).alias("unit_cost"), F.sum("units").alias("units"))
    # A pair has at most one row for each day it was ordered.
    in_time = Window.partitionBy(*pair).orderBy("PODate")
    before = F.lag("unit_cost").over(in_time)
    periods = (days.withColumn("_new", F.when(F.col("unit_cost") == before, 0).otherwise(1))
               .withColumn("_period", F.sum("_new").over(in_time))
               .groupBy(*pair, "_period").agg(F.min("PODate").alias("since"), F.first("unit_cost").alias("unit_cost"),
                                              F.sum("units").cast("bigint").alias("units")))
    changes = periods.withColumn("previous_cost", F.lag("unit_cost").over(Window.partitionBy(*pair).orderBy("_period")))
    rise = F.col("unit_cost") - F.col("previous_cost")
    return changes.where(F.col("previous_cost").isNotNull()).select(
        *pair, "since", "previous_cost", "unit_cost", (as_double(rise) / as_double("previous_cost")).alias("change"),
        "units", (rise * F.col("units")).cast("decimal(28,2)").alias("extra_dollars"))


def invoice_reconciliation(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per purchase order: what was ordered, what was billed, and whether the
    two agree.  Repeated invoice rows count each time, so double billing shows."""
    both = stacked(
        purchases.select("PONumber", F.lit(1).alias("_lines"), F.col("Quantity").alias("ordered_quantity"),
                         F.col("Dollars").alias("ordered_dollars")),
        invoices.select("PONumber", F.lit(1).alias("invoice_rows"), F.col("Quantity").alias("invoiced_quantity"),
                        F.col("Dollars").alias("invoiced_dollars"), F.col("Freight").alias("freight")))
    orders = both.where(F.col("PONumber").isNotNull()).groupBy("PONumber").agg(
        total("ordered_quantity"), total("ordered_dollars", "decimal(28,2)"),
        total("invoiced_quantity"), total("invoiced_dollars", "decimal(28,2)"), total("freight", "decimal(28,2)"),
        total("invoice_rows"), total("_lines"))
    equal = ((F.col("ordered_quantity") == F.col("invoiced_quantity"))
             & (F.col("ordered_dollars") == F.col("invoiced_dollars")))
    status = (F.when(F.col("invoice_rows") == 0, "not_invoiced").when(F.col("_lines") == 0, "no_purchase")
              .when(equal, "match").otherwise("differs"))
    return orders.withColumn("status", status).drop("_lines")


def stock_reconciliation(opening: DataFrame, purchases: DataFrame, sales: DataFrame, closing: DataFrame,
                         first_day: str, last_day: str) -> DataFrame:
    """Per store and brand: the closing stock that opening stock, deliveries
    and sales from ``first_day`` to ``last_day`` imply, and how far the counted
    stock is from it (below 0: stock is missing)."""
    moves = stacked(
        opening.select("Store", "Brand", F.col("onHand").alias("opening_units")),
        purchases.where(F.col("ReceivingDate").between(first_day, last_day))
        .select("Store", "Brand", F.col("Quantity").alias("received_units")),
        sales.where(F.col("SalesDate").between(first_day, last_day))
        .select("Store", "Brand", F.col("SalesQuantity").alias("sold_units")),
        closing.select("Store", "Brand", F.col("onHand").alias("closing_units")))
    expected = F.col("opening_units") + F.col("received_units") - F.col("sold_units")
    return (moves.groupBy("Store", "Brand")
            .agg(total("opening_units"), total("received_units"), total("sold_units"), total("closing_units"))
            .withColumn("expected_units", expected)
            .withColumn("difference", F.col("closing_units") - F.col("expected_units")))


def reorder_recommendations(sales: DataFrame, stock: DataFrame, counted_on: str, demand_days: int = 90,
                            cover_days: int = 30) -> DataFrame:
    """Units to order per store and brand so that stock lasts ``cover_days``
    at the demand of the ``demand_days`` up to the stock count.  Only pairs
    that fall short appear, those without any stock row included."""
    last = F.lit(counted_on).cast("date")
    pairs = stacked(
        sales.where(F.col("SalesDate").between(F.date_sub(last, demand_days - 1), last))
        .select("Store", "Brand", F.col("SalesQuantity").alias("units_sold")),
        stock.select("Store", "Brand", F.col("onHand").alias("on_hand"))
    ).groupBy("Store", "Brand").agg(total("units_sold"), total("on_hand"))
    # The shortfall in units times demand_days is a whole number, so rounding
    # it up to whole units is exact.
    short = F.col("units_sold") * cover_days - F.col("on_hand") * demand_days
    padded = short + (demand_days - 1)
    units = ((padded - padded % demand_days) / demand_days).cast("bigint")
    return (pairs.where(short > 0)
            .withColumn("expected_units", as_double("units_sold") * cover_days / demand_days)
            .withColumn("order_units", units))


# DuckDB SQL stating what these queries return for the business year 2025.
BRAND_VENDOR_COSTS_SQL = """
WITH p AS (SELECT Brand, VendorNumber, SUM(Quantity) AS units, SUM(Dollars) AS dollars,
                  CAST(SUM(Dollars) AS DOUBLE) / NULLIF(SUM(Quantity), 0) AS unit_cost
           FROM purchases WHERE PurchasePrice > 0 GROUP BY ALL HAVING SUM(Quantity) > 0 AND SUM(Dollars) > 0)
SELECT *, unit_cost / (SELECT MIN(unit_cost) FROM p q WHERE q.Brand = p.Brand) AS cost_ratio
FROM p WHERE (SELECT COUNT(*) FROM p q WHERE q.Brand = p.Brand) > 1
"""

PURCHASE_COST_CHANGES_SQL = """
WITH costs AS (
    SELECT VendorNumber, Brand, PODate, PurchasePrice, SUM(Quantity) AS units FROM purchases
    WHERE PurchasePrice > 0 AND Quantity > 0 AND PODate IS NOT NULL GROUP BY ALL
), days AS (
    SELECT *, SUM(units) OVER (PARTITION BY VendorNumber, Brand, PODate) AS day_units FROM costs
    QUALIFY row_number() OVER (PARTITION BY VendorNumber, Brand, PODate ORDER BY units DESC, PurchasePrice) = 1
), changes AS (
    SELECT VendorNumber, Brand, PODate AS since, lag(PurchasePrice) OVER pair AS previous_cost, PurchasePrice AS unit_cost
    FROM days WINDOW pair AS (PARTITION BY VendorNumber, Brand ORDER BY PODate) QUALIFY previous_cost <> unit_cost
), periods AS (
    SELECT *, lead(since) OVER (PARTITION BY VendorNumber, Brand ORDER BY since) AS until FROM changes
), counted AS (
    SELECT p.*, (SELECT SUM(day_units) FROM days d WHERE d.VendorNumber IS NOT DISTINCT FROM p.VendorNumber
        AND d.Brand IS NOT DISTINCT FROM p.Brand AND d.PODate >= p.since AND (p.until IS NULL OR d.PODate < p.until)) AS units
    FROM periods p
)
SELECT VendorNumber, Brand, since, previous_cost, unit_cost,
       CAST(unit_cost - previous_cost AS DOUBLE) / CAST(previous_cost AS DOUBLE) AS change, units,
       (unit_cost - previous_cost) * units AS extra_dollars
FROM counted
"""

INVOICE_RECONCILIATION_SQL = """
WITH o AS (SELECT PONumber, SUM(Quantity) AS q, SUM(Dollars) AS d FROM purchases GROUP BY 1),
i AS (SELECT PONumber, SUM(Quantity) AS q, SUM(Dollars) AS d, SUM(Freight) AS f, COUNT(*) AS n
      FROM vendor_invoice GROUP BY 1)
SELECT COALESCE(o.PONumber, i.PONumber) AS PONumber, COALESCE(o.q, 0) AS ordered_quantity,
       COALESCE(o.d, 0) AS ordered_dollars, COALESCE(i.q, 0) AS invoiced_quantity,
       COALESCE(i.d, 0) AS invoiced_dollars, COALESCE(i.f, 0) AS freight, COALESCE(i.n, 0) AS invoice_rows,
       CASE WHEN i.PONumber IS NULL THEN 'not_invoiced' WHEN o.PONumber IS NULL THEN 'no_purchase'
            WHEN o.q = i.q AND o.d = i.d THEN 'match' ELSE 'differs' END AS status
FROM o FULL JOIN i ON o.PONumber = i.PONumber
"""

STOCK_RECONCILIATION_SQL = """
WITH m AS (
  SELECT Store, Brand, onHand AS o, 0 AS r, 0 AS s, 0 AS c FROM begin_inventory
  UNION ALL SELECT Store, Brand, 0, Quantity, 0, 0 FROM purchases WHERE year(ReceivingDate) = 2025
  UNION ALL SELECT Store, Brand, 0, 0, SalesQuantity, 0 FROM store_sales WHERE year(SalesDate) = 2025
  UNION ALL SELECT Store, Brand, 0, 0, 0, onHand FROM end_inventory)
SELECT Store, Brand, SUM(o) AS opening_units, SUM(r) AS received_units, SUM(s) AS sold_units,
       SUM(c) AS closing_units, SUM(o + r - s) AS expected_units, SUM(c - o - r + s) AS difference
FROM m GROUP BY Store, Brand
"""

REORDER_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT Store, Brand, SUM(SalesQuantity) AS sold FROM store_sales
           WHERE SalesDate BETWEEN DATE '2025-10-03' AND DATE '2025-12-31' GROUP BY ALL),
h AS (SELECT Store, Brand, SUM(onHand) AS held FROM end_inventory GROUP BY ALL)
SELECT Store, Brand, COALESCE(sold, 0) AS units_sold, COALESCE(held, 0) AS on_hand,
       COALESCE(sold, 0) / 3.0 AS expected_units,
       (COALESCE(sold, 0) - 3 * COALESCE(held, 0) + 2) // 3 AS order_units
FROM s FULL JOIN h USING (Store, Brand) WHERE COALESCE(sold, 0) > 3 * COALESCE(held, 0)
"""
