"""Stock movement over the business year, from the opening and closing
stock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stock_by_brand(snapshot: DataFrame, units: str, value: str) -> DataFrame:
    """Units on hand and their retail value per brand of one snapshot."""
    return (snapshot.where(F.col("Brand").isNotNull()).groupBy("Brand")
            .agg(F.coalesce(F.sum("onHand"), F.lit(0)).cast("bigint").alias(units),
                 F.coalesce(F.sum(F.col("onHand") * F.col("Price")), F.lit(0)).cast("decimal(38,2)").alias(value)))


def inventory_movement(begin_inventory: DataFrame, end_inventory: DataFrame) -> DataFrame:
    """Per brand: opening and closing units and retail value, and their
    change over the year.  A brand stocked in only one snapshot counts 0 in
    the other."""
    opening = stock_by_brand(begin_inventory, "BeginUnits", "BeginValue")
    closing = stock_by_brand(end_inventory, "EndUnits", "EndValue")
    both = opening.join(closing, "Brand", "full")
    zero_units, zero_value = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(38,2)")
    filled = both.select("Brand",
                         F.coalesce("BeginUnits", zero_units).alias("BeginUnits"),
                         F.coalesce("EndUnits", zero_units).alias("EndUnits"),
                         F.coalesce("BeginValue", zero_value).alias("BeginValue"),
                         F.coalesce("EndValue", zero_value).alias("EndValue"))
    return filled.select("*", (F.col("EndUnits") - F.col("BeginUnits")).alias("UnitChange"),
                         (F.col("EndValue") - F.col("BeginValue")).cast("decimal(38,2)").alias("ValueChange"))


# DuckDB SQL stating what inventory_movement returns (used by the tests).
INVENTORY_MOVEMENT_SQL = """
WITH b AS (SELECT Brand, COALESCE(SUM(onHand), 0) AS u, COALESCE(SUM(onHand * Price), 0) AS v
           FROM begin_inventory WHERE Brand IS NOT NULL GROUP BY Brand),
     e AS (SELECT Brand, COALESCE(SUM(onHand), 0) AS u, COALESCE(SUM(onHand * Price), 0) AS v
           FROM end_inventory WHERE Brand IS NOT NULL GROUP BY Brand)
SELECT COALESCE(b.Brand, e.Brand) AS Brand, COALESCE(b.u, 0) AS BeginUnits, COALESCE(e.u, 0) AS EndUnits,
       COALESCE(b.v, 0) AS BeginValue, COALESCE(e.v, 0) AS EndValue,
       COALESCE(e.u, 0) - COALESCE(b.u, 0) AS UnitChange, COALESCE(e.v, 0) - COALESCE(b.v, 0) AS ValueChange
FROM b FULL OUTER JOIN e ON b.Brand = e.Brand
"""
