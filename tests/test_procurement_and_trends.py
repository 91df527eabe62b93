"""Forecasts, distributions and procurement rules on hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import analysis, distributions, procurement, trends
from shelfwise.plans import jobs


def test_reorder_rounds_up_from_the_exact_value(spark):
    day = dt.date(2025, 12, 1)
    sales = spark.createDataFrame([(1, 1, 30, day), (1, 2, 31, day), (1, 3, 12, day), (1, 4, 99, dt.date(2025, 10, 2)),
                                   (2, 1, 5, day)], "Store long, Brand long, SalesQuantity long, SalesDate date")
    stock = spark.createDataFrame([(1, 1, 4), (1, 2, 4), (1, 3, 4), (1, 4, 0)], "Store long, Brand long, onHand long")
    got = {(r.Store, r.Brand): r.order_units
           for r in procurement.reorder_recommendations(sales, stock, "2025-12-31").collect()}
    assert got == {(1, 1): 6, (1, 2): 7, (2, 1): 2}


def test_forecast_uses_only_earlier_rows_and_beats_the_last_month(spark, data_root):
    sales = spark.createDataFrame(
        [(1, dt.date(2025, 1, 5), 11), (1, dt.date(2025, 12, 5), 500), (2, dt.date(2025, 12, 31), 7),
         (3, dt.date(2025, 11, 30), -4)], "Brand long, SalesDate date, SalesQuantity long")
    got = {r.Brand: (r.forecast_units, r.actual_units)
           for r in trends.demand_forecast(sales, "2025-12-01", held_out=True).collect()}
    assert got == {1: (1.0, 500), 3: (0.0, 0)}
    data_dir = str(data_root / "sf0.01")
    rows = jobs.demand_forecast(spark, data_dir).where("month = '2025-12-01'")
    november = (spark.read.parquet(f"{data_dir}/store_sales.parquet").where("SalesDate between '2025-11-01' and '2025-11-30'")
                .groupBy("Brand").agg(F.sum("SalesQuantity").alias("_last")))
    errors = rows.join(november, "Brand", "left").agg(
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))),
        F.sum(F.abs(F.coalesce("_last", F.lit(0)) - F.col("actual_units")))).first()
    assert errors[0] <= errors[1]


def test_cohort_distribution_matches_direct_sums(spark):
    values = [0.0, 1.0, 1.0, 2.5, 30.0, 7.25]
    rows = [("top", v) for v in values] + [("low", 3.0)] * 2
    got = distributions.cohort_distribution(spark.createDataFrame(rows, "cohort string, ProfitMargin double")).collect()
    low = [r for r in got if r.cohort == "low"]
    assert [(r.bin, r.bin_low, r.bin_high, r.row_count, r.curve_count) for r in low] == [(1, 3.0, 3.0, 2, None)]
    top = sorted((r for r in got if r.cohort == "top"), key=lambda r: r.bin)
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** -0.2
    middles = np.arange(30) + 0.5
    curve = np.exp(-((middles[:, None] - v) / h) ** 2 / 2).sum(axis=1) / (h * np.sqrt(2 * np.pi))
    assert [r.row_count for r in top] == np.histogram(v, bins=30)[0].tolist()
    assert [r.curve_count for r in top] == pytest.approx(curve.tolist())


def test_filter_histogram_counts_kept_rows_in_the_same_bins(spark):
    df = spark.createDataFrame([(float(v), 5) for v in range(31)], "x double, same long")
    got = distributions.filter_histogram(df, F.col("x") >= 15, ["x", "same"]).collect()
    x = sorted((r for r in got if r.column_name == "x"), key=lambda r: r.bin)
    assert [r.rows_before for r in x] == [1] * 29 + [2] and [r.rows_after for r in x] == [0] * 15 + [1] * 14 + [2]
    same = [r for r in got if r.column_name == "same"]
    assert [(r.bin, r.bin_low, r.bin_high, r.rows_before, r.rows_after) for r in same] == [(1, 5.0, 5.0, 31, 16)]


@pytest.fixture(scope="module")
def vendor_rows(spark):
    """Made-up vendors: B and C tie in purchases, D sells most but buys least."""
    rows = [("A", "40", "50", 10, 5), ("B", "20", "30", 10, 10), ("C", "20", "10", 10, 1), ("D", "5", "90", 10, 10),
            ("A", "15", "10", 4, 2)]
    return spark.createDataFrame(
        [(v, Decimal(p), Decimal(s), Decimal(s) - Decimal(p), q, n) for v, p, s, q, n in rows],
        "VendorName string, TotalPurchaseDollars decimal(28,2), TotalSalesDollars decimal(28,2), "
        "GrossProfit decimal(29,2), TotalPurchaseQuantity long, TotalSalesQuantity long") \
        .withColumn("PurchasePrice", F.lit(2).cast("decimal(18,2)"))


def test_capital_locked_per_vendor(vendor_rows):
    got = {r.VendorName: float(r[1]) for r in analysis.locked_capital_vendors(vendor_rows).collect()}
    assert got == {"A": 14.0, "B": 0.0, "C": 18.0, "D": 0.0}
