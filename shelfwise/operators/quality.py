"""Data quality checks on the raw purchasing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.frames import with_scalars

REASON_OK, REASON_MISSING_KEY, REASON_NO_PRICE = "ok", "missing_key", "no_price"


def classify_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Every purchase line with a ``reason``: 'missing_key' when the vendor or
    brand is missing, else 'no_price' when the unit cost is missing or not
    positive (the summary drops such lines), else 'ok'."""
    reason = (F.when(F.col("VendorNumber").isNull() | F.col("Brand").isNull(), F.lit(REASON_MISSING_KEY))
              .when(F.col("PurchasePrice").isNull() | (F.col("PurchasePrice") <= 0), F.lit(REASON_NO_PRICE))
              .otherwise(F.lit(REASON_OK)))
    return purchases.withColumn("reason", reason)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The lines set aside, with their reason."""
    return classified.where(F.col("reason") != REASON_OK)


def accepted_lines(classified: DataFrame) -> DataFrame:
    """The lines passed on, unchanged."""
    return classified.where(F.col("reason") == REASON_OK).drop("reason")


def quarantine_report(classified: DataFrame) -> DataFrame:
    """Rows and dollars (NULL skipped) per reason."""
    return classified.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"),
                                            F.sum("Dollars").cast("decimal(28,2)").alias("dollars"))


# Natural key per raw purchasing table; None means "all columns".
NATURAL_KEYS: dict[str, Sequence[str] | None] = {
    "purchases": ("PONumber", "Brand", "Store"),
    "vendor_invoice": ("PONumber",),
    "purchase_prices": ("Brand",),
    "store_sales": None,
}


def row_digest(df: DataFrame) -> Column:
    """32 bytes that are equal for equal rows of ``df`` only (NULLs are equal, and so are 0.0 and -0.0)."""
    def plain(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        return F.when(value == 0, F.lit(0).cast(field.dataType)).otherwise(value) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else value

    # NULLs are left out of the text, so columns are told apart by their position.
    values = F.struct(*[plain(field).alias(str(i)) for i, field in enumerate(df.schema.fields)])
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(values, exact), 256))


def distinct_rows_with_copies(df: DataFrame) -> DataFrame:
    """The digest ``_row`` of each distinct row (NULLs equal) with ``_copies``,
    how often it occurs.  Copies are combined inside each task before the
    shuffle; digests keep what a task holds for that small, however wide rows are."""
    return df.select(row_digest(df).alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_rows(name: str, df: DataFrame, key: Sequence[str] | None) -> DataFrame:
    """Rows, rows minus distinct rows (NULLs equal) and rows minus distinct
    natural-key values, for one table."""
    totals = distinct_rows_with_copies(df).agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("_dr"))
    if key is None:
        counts = totals.withColumn("_dk", F.col("_dr"))
    else:
        keys = df.select(*[F.col(f"`{c}`") for c in key]).distinct().agg(F.count(F.lit(1)).alias("_dk"))
        counts = with_scalars(totals, keys)
    return counts.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
                         (F.col("rows") - F.col("_dr")).cast("bigint").alias("repeated_rows"),
                         (F.col("rows") - F.col("_dk")).cast("bigint").alias("repeated_keys"))


def duplicate_row_report(tables: Mapping[str, DataFrame],
                         keys: Mapping[str, Sequence[str] | None] = NATURAL_KEYS) -> DataFrame:
    """Exactly repeated rows and repeated natural keys per table."""
    parts = [duplicate_rows(name, tables[name], keys[name]) for name in keys]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# DuckDB SQL stating what the quality reports return.
PURCHASE_LINE_QUARANTINE_SQL = """
SELECT reason, COUNT(*) AS row_count, SUM(Dollars) AS dollars FROM (
  SELECT Dollars, CASE WHEN VendorNumber IS NULL OR Brand IS NULL THEN 'missing_key'
                       WHEN PurchasePrice IS NULL OR PurchasePrice <= 0 THEN 'no_price' ELSE 'ok' END AS reason
  FROM purchases) GROUP BY reason
"""

DUPLICATE_ROW_REPORT_SQL = """
SELECT 'purchases' AS table_name, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT PONumber, Brand, Store FROM purchases)) AS repeated_keys
FROM purchases
UNION ALL
SELECT 'vendor_invoice', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM vendor_invoice)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT PONumber FROM vendor_invoice))
FROM vendor_invoice
UNION ALL
SELECT 'purchase_prices', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchase_prices)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT Brand FROM purchase_prices))
FROM purchase_prices
UNION ALL
SELECT 'store_sales', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_sales)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_sales))
FROM store_sales
"""

TABLE_CENSUS_SQL = """
SELECT 'purchases' AS table_name, COUNT(*) AS row_count FROM purchases
UNION ALL SELECT 'purchase_prices', COUNT(*) FROM purchase_prices
UNION ALL SELECT 'vendor_invoice', COUNT(*) FROM vendor_invoice
UNION ALL SELECT 'store_sales', COUNT(*) FROM store_sales
UNION ALL SELECT 'end_inventory', COUNT(*) FROM end_inventory
UNION ALL SELECT 'begin_inventory', COUNT(*) FROM begin_inventory
"""
