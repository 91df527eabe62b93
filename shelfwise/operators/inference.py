"""Confidence intervals and a two-sample test of profit margins.

The rows are reduced to counts, means and variances per cohort in Spark;
only the final Student t lookup runs in a vectorized Python helper, over one
row per cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_double
from shelfwise.functions.frames import with_scalars
from shelfwise.functions.ranking import quantile_columns
from shelfwise.functions.tdist import t_quantile_col, t_two_sided_p_col
from shelfwise.operators.analysis import ANALYSIS_ROWS_SQL


def sales_cohorts(rows: DataFrame, top: float = 0.75, low: float = 0.25) -> DataFrame:
    """Rows selling at or above the ``top`` quantile (cohort 'top') and at or
    below the ``low`` quantile (cohort 'low').  A row meeting both appears in
    both; rows without a margin are left out."""
    q = quantile_columns(rows, as_double("TotalSalesDollars"), [top, low], ["_top", "_low"]).drop("n")
    t = with_scalars(rows, q)
    cols = ["VendorNumber", "VendorName", "Brand", "TotalSalesDollars", "ProfitMargin"]
    sales = as_double("TotalSalesDollars")
    tops = t.where(sales >= F.col("_top")).select(F.lit("top").alias("cohort"), *cols)
    lows = t.where(sales <= F.col("_low")).select(F.lit("low").alias("cohort"), *cols)
    return tops.unionByName(lows).where(F.col("ProfitMargin").isNotNull())


def mean_confidence_interval(cohorts: DataFrame, value: str = "ProfitMargin",
                             confidence: float = 0.95) -> DataFrame:
    """Per cohort: n, mean, sample deviation, the t critical value at
    (1 + confidence) / 2 with n - 1 degrees of freedom, and the interval
    bounds.  Deviation, t and bounds are NULL when n < 2."""
    stats = cohorts.groupBy("cohort").agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                                          F.stddev_samp(value).alias("_s"))
    enough = F.col("n") >= 2
    t_crit = F.when(enough, t_quantile_col((1.0 + confidence) / 2.0, F.col("n") - 1))
    std = F.when(enough, F.col("_s"))
    half = F.col("t_critical") * F.col("std") / F.sqrt(as_double("n"))
    return (stats.select("cohort", "n", "mean", std.alias("std"), t_crit.alias("t_critical"))
            .select("cohort", "n", "mean", "std", "t_critical",
                    (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper")))


def welch_test(cohorts: DataFrame, value: str = "ProfitMargin", alpha: float = 0.05,
               first: str = "top", second: str = "low") -> DataFrame:
    """Two-sided unequal-variance t-test of cohort ``first`` against
    ``second``: t, Welch-Satterthwaite degrees of freedom, p-value and
    whether p < alpha."""
    v = F.col(value)
    is1, is2 = F.col("cohort") == first, F.col("cohort") == second
    m = cohorts.agg(
        F.count(F.when(is1, v)).alias("n_top"), F.count(F.when(is2, v)).alias("n_low"),
        F.avg(F.when(is1, v)).alias("_m1"), F.avg(F.when(is2, v)).alias("_m2"),
        F.var_samp(F.when(is1, v)).alias("_v1"), F.var_samp(F.when(is2, v)).alias("_v2"))
    a = F.try_divide(F.col("_v1"), as_double("n_top"))
    b = F.try_divide(F.col("_v2"), as_double("n_low"))
    se2 = a + b
    t_stat = F.when(se2 > 0, F.try_divide(F.col("_m1") - F.col("_m2"), F.sqrt(se2)))
    dof = F.when(se2 > 0, F.try_divide(se2 * se2, F.try_divide(a * a, as_double("n_top") - 1)
                                       + F.try_divide(b * b, as_double("n_low") - 1)))
    out = m.select("n_top", "n_low", t_stat.alias("t_stat"), dof.alias("dof"))
    out = out.withColumn("p_value", t_two_sided_p_col(F.col("t_stat"), F.col("dof")))
    return out.withColumn("reject_h0", F.col("p_value") < F.lit(alpha))


# DuckDB SQL stating what sales_cohorts returns (used by the tests).
SALES_COHORTS_SQL = f"""
WITH a AS ({ANALYSIS_ROWS_SQL}),
q AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.75) AS top,
             quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.25) AS low FROM a)
SELECT 'top' AS cohort, VendorNumber, VendorName, Brand, TotalSalesDollars, ProfitMargin
FROM a, q WHERE CAST(TotalSalesDollars AS DOUBLE) >= top AND ProfitMargin IS NOT NULL
UNION ALL
SELECT 'low', VendorNumber, VendorName, Brand, TotalSalesDollars, ProfitMargin
FROM a, q WHERE CAST(TotalSalesDollars AS DOUBLE) <= low AND ProfitMargin IS NOT NULL
"""
