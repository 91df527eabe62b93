"""Keeping stored results current as purchases, sales and invoices arrive.

Only months with new, late or corrected rows are read again; all others are
taken from their stored sums, which are small."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.config import source_tag
from shelfwise.operators.summary import vendor_sales_summary
from shelfwise.sources.periods import FINGERPRINT, PERIOD, PeriodSums
from shelfwise.sources.sinks import replace_table
from shelfwise.sources.tables import read_tables


def summary_sums(purchases: DataFrame, sales: DataFrame, invoices: DataFrame, name: str) -> list[PeriodSums]:
    """Monthly sums of the facts, as fine as the summary needs them."""
    return [
        PeriodSums(f"{name}_purchases", purchases, "PODate", ["VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice"],
                   ["Quantity", "Dollars"]),
        PeriodSums(f"{name}_sales", sales, "SalesDate", ["VendorNo", "Brand"], ["SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax"]),
        PeriodSums(f"{name}_freight", invoices, "PODate", ["VendorNumber"], ["Freight"])]


def refresh_summary(purchases: DataFrame, prices: DataFrame, sales: DataFrame, invoices: DataFrame, name: str) -> DataFrame:
    """Merge the months that changed into the stored summary ``name``, one after
    the other, and return it.

    The summary always equals one made from all rows received so far: after each
    month it is made again from the monthly sums and the present price list.
    Without changed months it is only made again from the sums."""
    facts = summary_sums(purchases, sales, invoices, name)
    with ThreadPoolExecutor(len(facts)) as pool:
        changed = list(pool.map(PeriodSums.changed, facts))
        for month in sorted(set().union(*changed)):
            list(pool.map(lambda f, c: f.merge(month, c[month]) if month in c else None, facts, changed))
            summary = _write_summary(facts, prices, name)
    return summary if any(changed) else _write_summary(facts, prices, name)


def _write_summary(facts: list[PeriodSums], prices: DataFrame, name: str) -> DataFrame:
    bought, sold, freight = (f.table() for f in facts)
    return replace_table(vendor_sales_summary(bought, prices, sold, freight), name)


def summary_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary after all months of ``data_dir`` have been merged."""
    t = read_tables(spark, data_dir, ("purchases", "purchase_prices", "store_sales", "vendor_invoice"))
    return refresh_summary(t["purchases"], t["purchase_prices"], t["store_sales"], t["vendor_invoice"],
                           f"refreshed_summary_{source_tag(data_dir)}")


def arrival_totals(purchases: DataFrame, invoices: DataFrame, name: str) -> DataFrame:
    """How each monthly delivery changed the purchases and freight of the months
    its rows belong to.

    Rows arrive in the month of their receiving or invoice date and count in the
    month of their order, however late.  The sums of each delivery are stored in
    the table ``name``; a repeated delivery replaces itself."""
    month, none = F.trunc("PODate", "month").alias("month"), F.lit(None).cast("decimal(28,2)")
    rows = purchases.select("VendorNumber", month, F.col("ReceivingDate").alias("arrived"),
                            F.col("Dollars").cast("decimal(28,2)").alias("purchase_dollars"), none.alias("freight"))
    rows = rows.unionByName(invoices.select("VendorNumber", month, F.col("InvoiceDate").alias("arrived"), none.alias("purchase_dollars"),
                                            F.col("Freight").cast("decimal(28,2)").alias("freight")))
    deliveries = PeriodSums(name, rows, "arrived", ["VendorNumber", "month"], ["purchase_dollars", "freight"])
    for delivery, fingerprint in deliveries.changed().items():
        deliveries.merge(delivery, fingerprint)
    so_far = Window.partitionBy("VendorNumber", "month").orderBy(PERIOD)
    sums = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("purchase_dollars", "freight")]
    return (deliveries.table().drop(FINGERPRINT)
            .select("VendorNumber", "month", PERIOD, F.to_date(F.try_to_timestamp(F.concat(PERIOD, F.lit("-01")))).alias("delivery"), *sums)
            .withColumns({f"{c}_to_date": F.sum(c).over(so_far).cast("decimal(28,2)") for c in ("purchase_dollars", "freight")})
            .drop(PERIOD))


def late_arrival_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vendor totals with the deliveries that made them."""
    t = read_tables(spark, data_dir, ("purchases", "vendor_invoice"))
    return arrival_totals(t["purchases"], t["vendor_invoice"], f"arrivals_{source_tag(data_dir)}")


# DuckDB SQL stating what late_arrival_totals returns.
LATE_ARRIVAL_TOTALS_SQL = """
WITH arrived AS (
    SELECT VendorNumber, CAST(date_trunc('month', PODate) AS DATE) AS month,
           CAST(date_trunc('month', ReceivingDate) AS DATE) AS delivery, Dollars AS dollars, 0 AS freight
    FROM purchases
    UNION ALL
    SELECT VendorNumber, CAST(date_trunc('month', PODate) AS DATE), CAST(date_trunc('month', InvoiceDate) AS DATE), 0, Freight
    FROM vendor_invoice
), delivered AS (
    SELECT VendorNumber, month, delivery, COALESCE(SUM(dollars), 0) AS purchase_dollars, COALESCE(SUM(freight), 0) AS freight
    FROM arrived GROUP BY ALL
)
SELECT *, SUM(purchase_dollars) OVER so_far AS purchase_dollars_to_date, SUM(freight) OVER so_far AS freight_to_date
FROM delivered WINDOW so_far AS (PARTITION BY VendorNumber, month ORDER BY delivery)
"""
