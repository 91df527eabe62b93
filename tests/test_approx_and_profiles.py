"""Approximate aggregates against their error bounds, and profiling reports
against pandas/NumPy on the summary of the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import duck
from shelfwise.operators import approx as X
from shelfwise.operators import profiling as P
from shelfwise.operators.quality import distinct_rows_with_copies
from shelfwise.plans import jobs
from shelfwise.schemas import SUMMARY_NUMERIC_COLUMNS
from shelfwise.sources.tables import read_raw


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return read_raw(spark, str(data_root / "sf0.01"), "store_sales").cache()


def test_approx_distinct_counts_within_bounds(sales):
    approx = {r.Store: r for r in X.approx_distinct_counts(sales).collect()}
    exact = {r.Store: r for r in sales.groupBy("Store").agg(
        F.count_distinct("VendorNo").alias("v"), F.count_distinct("Brand").alias("b"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for store, e in exact.items():
        a = approx[store]
        assert a.rows == e.n
        for got, want in ((a.vendor_count, e.v), (a.brand_count, e.b)):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want


def test_approx_quantiles_rank_error(sales):
    rows = X.approx_sales_quantiles(sales).collect()
    values = {c: np.sort(np.array([float(r.SalesDollars) for r in
                                   sales.where(F.col("Classification") == c).select("SalesDollars").collect()
                                   if r.SalesDollars is not None]))
              for c in {r.Classification for r in rows}}
    for r in rows:
        v = values[r.Classification]
        assert r.n == len(v)
        lo, hi = np.searchsorted(v, r.value, "left"), np.searchsorted(v, r.value, "right")
        target = r.p * len(v)
        distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert distance <= 0.01 * len(v)


def test_approx_top_brands_cover_heavy_hitters(sales):
    top = X.approx_top_brands(sales).collect()
    exact = {r.Brand: r.u for r in sales.groupBy("Brand").agg(F.sum("SalesQuantity").alias("u")).collect()
             if r.Brand is not None}
    total = sum(exact.values())
    assert len(top) <= 20 and [r.rank_no for r in top] == list(range(1, len(top) + 1))
    listed = {r.Brand for r in top}
    assert all(b in listed for b, u in exact.items() if u > 0.01 * total) or len(top) == 20
    assert all(abs(r.units_estimate - exact[r.Brand]) <= 0.001 * total for r in top)
    assert [r.units_estimate for r in top] == sorted((r.units_estimate for r in top), reverse=True)


@pytest.fixture(scope="module")
def frames(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    summary = jobs._summary(spark, data_dir).cache()
    analysis = jobs._analysis(spark, data_dir).cache()
    return summary, analysis, analysis.select(*SUMMARY_NUMERIC_COLUMNS).toPandas().astype(float)


def test_correlation_matches_pandas(frames):
    _, analysis, pdf = frames
    got = {(r.column_a, r.column_b): r.r for r in P.correlation_matrix(analysis, SUMMARY_NUMERIC_COLUMNS).collect()}
    expected = pdf.corr()
    assert len(got) == 256
    for (a, b), r in got.items():
        e = expected.loc[a, b]
        if math.isnan(e):
            assert r is None
        else:
            assert r == pytest.approx(e, abs=1e-9)


def test_histogram_matches_numpy(frames):
    _, analysis, pdf = frames
    rows = P.histogram(analysis, SUMMARY_NUMERIC_COLUMNS).collect()
    for c in SUMMARY_NUMERIC_COLUMNS:
        got = sorted((r.bin, r.row_count) for r in rows if r.column_name == c)
        values = pdf[c].to_numpy()
        if values.min() == values.max():
            assert got == [(1, len(values))]
            continue
        counts, _ = np.histogram(values, bins=30, range=(values.min(), values.max()))
        assert [n for _, n in got] == list(counts), c


def test_box_statistics_match_numpy(frames):
    summary, _, _ = frames
    pdf = summary.select(*SUMMARY_NUMERIC_COLUMNS).toPandas().astype(float)
    rows = {r.column_name: r for r in P.box_statistics(summary, SUMMARY_NUMERIC_COLUMNS).collect()}
    for c in SUMMARY_NUMERIC_COLUMNS:
        v = pdf[c].to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        r = rows[c]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3), rel=1e-12)
        assert (r.lower_whisker, r.upper_whisker) == (inside.min(), inside.max())
        assert r.outliers == int(((v < lo) | (v > hi)).sum())


def test_representative_price_comes_from_one_pair(spark, data_root):
    data_dir = data_root / "odd"
    got = jobs.purchases_by_vendor_brand(spark, str(data_dir)).collect()
    pairs = duck("""
        SELECT p.VendorNumber, p.VendorName, p.Brand, p.PurchasePrice, l.Price AS ActualPrice, l.Volume,
               p.Quantity, p.Dollars
        FROM purchases p JOIN purchase_prices l ON l.Brand = p.Brand WHERE p.PurchasePrice > 0""", data_dir)
    groups = {}
    for p in pairs:
        key = (p["VendorNumber"], p["VendorName"], p["Brand"])
        g = groups.setdefault(key, {"q": 0, "d": 0, "triples": set()})
        g["q"] += p["Quantity"] or 0
        g["d"] += float(p["Dollars"] or 0)
        g["triples"].add((p["PurchasePrice"], p["ActualPrice"], p["Volume"]))
    assert len(got) == len(groups)
    for r in got:
        g = groups[(r.VendorNumber, r.VendorName, r.Brand)]
        assert r.TotalPurchaseQuantity == g["q"] and float(r.TotalPurchaseDollars) == pytest.approx(g["d"])
        assert (r.PurchasePrice, r.ActualPrice, r.Volume) in g["triples"]


def test_repeated_rows_are_counted_by_short_digests(spark):
    rows = [(None, "a", 0.0, "2025-01-01 00:00:00.000001"), (None, "a", -0.0, "2025-01-01 00:00:00.000001"),
            ("a", None, 0.0, "2025-01-01 00:00:00.000001"), (None, "a", 0.0, "2025-01-01 00:00:00.000002"),
            (None, "a", None, "2025-01-01 00:00:00.000002"), ("x" * 5000, "", None, None), ("x" * 5000, "", None, None)]
    table = spark.createDataFrame(rows, "a string, b string, c double, d string").withColumn("d", F.col("d").cast("timestamp"))
    grouped = distinct_rows_with_copies(table).collect()
    assert sorted(r["_copies"] for r in grouped) == [1, 1, 1, 2, 2]
    assert {len(r["_row"]) for r in grouped} == {32}
