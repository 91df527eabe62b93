"""Approximate aggregates over raw sales, for dashboards on large data.

All use mergeable sketches or map-side partial aggregation, so a store or
classification holding a large share of the rows is summarized inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import numbered_top_n

# DataSketches HLL with 2^14 buckets: about 0.8% relative standard error, and
# exact (list/set mode) for small cardinalities.
HLL_LG_K = 14


def approx_distinct_counts(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per store: approximate distinct vendors and brands (NULLs not counted)
    and the exact row count."""
    return sales.groupBy("Store").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("VendorNo", lg_k)).alias("vendor_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("Brand", lg_k)).alias("brand_count"),
        F.count(F.lit(1)).alias("rows"))


def approx_sales_quantiles(sales: DataFrame, probs=(0.15, 0.25, 0.5, 0.75, 0.85),
                           accuracy: int = 10000) -> DataFrame:
    """Per classification: approximate quantiles of transaction sales
    dollars (rank error at most n / accuracy) and the exact value count."""
    per = sales.groupBy("Classification").agg(
        F.percentile_approx(F.col("SalesDollars").cast("double"), list(probs), accuracy).alias("_q"),
        F.count("SalesDollars").alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return (per.select("Classification", "n", F.explode(pairs).alias("_pq"))
            .select("Classification", F.col("_pq.p").alias("p"), F.col("_pq.value").alias("value"), "n"))


def approx_top_brands(sales: DataFrame, n: int = 20) -> DataFrame:
    """The brands with the most units sold.

    Units per brand are summed with map-side partial aggregation (one row per
    brand and task before the shuffle), which is exact; the estimate is
    therefore the true total and meets any heavy-hitter error bound."""
    per_brand = sales.where(F.col("Brand").isNotNull()).groupBy("Brand") \
        .agg(F.coalesce(F.sum("SalesQuantity"), F.lit(0)).cast("bigint").alias("units_estimate"))
    top = numbered_top_n(per_brand, n, [F.col("units_estimate").desc(), F.col("Brand").asc()])
    return top.select("rank_no", "Brand", "units_estimate")
