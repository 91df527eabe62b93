"""What products really earn, and whether the summary accounts for all dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_double, guarded_ratio
from shelfwise.operators.summary import VENDOR_SALES_SUMMARY_SQL, freight_summary, priced_purchases, sales_summary


def _or_zero(value: str | Column) -> Column:
    return F.coalesce(value, F.lit(0))


def net_profitability(purchases: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Profit per vendor and brand after excise tax and freight.

    A vendor's freight is shared among its brands by their purchase dollars, so
    it is counted once, as is every sale.  Brands without purchases are left out."""
    bought = (priced_purchases(purchases).groupBy("VendorNumber", "Brand").agg(F.sum("Dollars").alias("purchase_dollars"))
              .where("purchase_dollars > 0"))
    sold = sales_summary(sales).select(F.col("VendorNo").alias("VendorNumber"), "Brand", "TotalSalesDollars", "TotalExciseTax")
    per_vendor = (bought.groupBy("VendorNumber").agg(F.sum("purchase_dollars").alias("_bought"))
                  .join(freight_summary(invoices), "VendorNumber", "left"))
    freight = guarded_ratio(as_double(_or_zero("FreightCost")) * as_double("purchase_dollars"), "_bought")
    net = as_double(F.col("sales_dollars") - F.col("purchase_dollars") - F.col("excise_tax")) - F.col("freight")
    return (bought.join(sold, ["VendorNumber", "Brand"], "left").join(per_vendor, "VendorNumber")
            .select("VendorNumber", "Brand", F.col("purchase_dollars").cast("decimal(28,2)"),
                    _or_zero("TotalSalesDollars").cast("decimal(28,2)").alias("sales_dollars"),
                    _or_zero("TotalExciseTax").cast("decimal(28,2)").alias("excise_tax"), freight.alias("freight"))
            .withColumn("net_profit", net).withColumn("net_margin", guarded_ratio("net_profit", "sales_dollars") * 100))


def summary_reconciliation(summary: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Dollars per vendor and brand in the raw facts and in the summary made from
    them, with a status: "missing" from the summary, "match" or "differs"."""
    zero = F.lit(0).cast("decimal(18,2)")
    facts = purchases.select("VendorNumber", "Brand", F.col("Dollars").alias("bought"), zero.alias("sold")).unionByName(
        sales.select(F.col("VendorNo").alias("VendorNumber"), "Brand", zero.alias("bought"), F.col("SalesDollars").alias("sold")))
    raw = facts.groupBy("VendorNumber", "Brand").agg(
        *[_or_zero(F.sum(c)).cast("decimal(28,2)").alias(f"{name}_dollars") for c, name in (("bought", "purchase"), ("sold", "sales"))])
    told = summary.groupBy("VendorNumber", "Brand").agg(
        F.count(F.lit(1)).alias("summary_rows"), F.sum("TotalPurchaseDollars").alias("p"), F.sum("TotalSalesDollars").alias("s"))
    equal = (F.col("purchase_dollars") == F.col("summary_purchase_dollars")) & (F.col("sales_dollars") == F.col("summary_sales_dollars"))
    return (raw.join(told, ["VendorNumber", "Brand"], "left")
            .select("VendorNumber", "Brand", "purchase_dollars", "sales_dollars", _or_zero("summary_rows").alias("summary_rows"),
                    _or_zero("p").cast("decimal(38,2)").alias("summary_purchase_dollars"),
                    _or_zero("s").cast("decimal(38,2)").alias("summary_sales_dollars"))
            .withColumn("status", F.when(F.col("summary_rows") == 0, "missing").when(equal, "match").otherwise("differs")))


# DuckDB SQL stating what net_profitability returns.
NET_PROFITABILITY_SQL = """
WITH bought AS (
    SELECT VendorNumber, Brand, SUM(Dollars) AS purchase_dollars FROM purchases WHERE PurchasePrice > 0
    GROUP BY ALL HAVING SUM(Dollars) > 0
), sold AS (
    SELECT VendorNo, Brand, SUM(SalesDollars) AS sales, SUM(ExciseTax) AS tax FROM store_sales GROUP BY ALL
), shipped AS (
    SELECT VendorNumber, SUM(Freight) AS freight FROM vendor_invoice GROUP BY ALL
), lines AS (
    SELECT b.VendorNumber, b.Brand, purchase_dollars, COALESCE(sales, 0) AS sales_dollars, COALESCE(tax, 0) AS excise_tax,
           CAST(COALESCE(f.freight, 0) AS DOUBLE) * purchase_dollars / SUM(purchase_dollars) OVER (PARTITION BY b.VendorNumber) AS freight
    FROM bought b LEFT JOIN sold s ON s.VendorNo = b.VendorNumber AND s.Brand = b.Brand
    LEFT JOIN shipped f ON f.VendorNumber = b.VendorNumber
)
SELECT *, sales_dollars - purchase_dollars - excise_tax - freight AS net_profit,
       COALESCE((sales_dollars - purchase_dollars - excise_tax - freight) / NULLIF(sales_dollars, 0) * 100, 0) AS net_margin
FROM lines
"""

# DuckDB SQL stating what summary_reconciliation returns.
SUMMARY_RECONCILIATION_SQL = f"""
WITH facts AS (
    SELECT VendorNumber, Brand, Dollars AS bought, 0 AS sold FROM purchases
    UNION ALL SELECT VendorNo, Brand, 0, SalesDollars FROM store_sales
), raw AS (
    SELECT VendorNumber, Brand, SUM(bought) AS purchase_dollars, SUM(sold) AS sales_dollars FROM facts GROUP BY ALL
), told AS (
    SELECT VendorNumber, Brand, COUNT(*) AS n, SUM(TotalPurchaseDollars) AS p, SUM(TotalSalesDollars) AS s
    FROM ({VENDOR_SALES_SUMMARY_SQL}) GROUP BY ALL
)
SELECT raw.*, COALESCE(n, 0) AS summary_rows, COALESCE(p, 0) AS summary_purchase_dollars, COALESCE(s, 0) AS summary_sales_dollars,
       CASE WHEN n IS NULL THEN 'missing' WHEN p = purchase_dollars AND s = sales_dollars THEN 'match' ELSE 'differs' END AS status
FROM raw LEFT JOIN told USING (VendorNumber, Brand)
"""
