"""Quantiles, ranks, buckets, distributions and tests against known
values and NumPy/pandas on generated data with ties, NULLs and constants."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.ranking import average_rank_pct, dense_rank_desc, exact_quantiles, with_positions
from shelfwise.functions.tdist import t_quantile, t_two_sided_p
from shelfwise.operators import analysis as A
from shelfwise.operators import inference as I
from shelfwise.operators import profiling as P


def test_quantile_known_values(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 10)], "x double")
    got = {r.p: r.value for r in exact_quantiles(df, F.col("x"), [0.15, 0.85]).collect()}
    assert got[0.15] == pytest.approx(1.45) and got[0.85] == pytest.approx(7.3)


def test_quantiles_match_numpy_by_group(spark):
    rng = random.Random(7)
    rows = []
    for g, size in (("big", 400), ("small", 3), ("one", 1), ("ties", 50)):
        for _ in range(size):
            v = float(rng.randint(0, 20)) if g != "ties" else 5.0
            rows.append((g, v if rng.random() > 0.1 else None))
    rows.append((None, 3.0))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.15, 1 / 3, 0.5, 0.85, 1.0]
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, F.col("x"), probs, ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"])
    for g, part in pdf.groupby("g", dropna=False):
        values = part["x"].dropna().to_numpy()
        group = None if (isinstance(g, float) and math.isnan(g)) else g
        if len(values) == 0:
            assert all(k[0] != group for k in got)
            continue
        for p in probs:
            assert got[(group, p)] == pytest.approx(np.quantile(values, p)), (group, p)


def test_average_rank_known_values_and_pandas(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate((10, 20, 20, 30))], "id int, x double")
    got = {r.id: r.pct for r in average_rank_pct(df, F.col("x"), "pct").collect()}
    assert [got[i] for i in range(4)] == [0.25, 0.625, 0.625, 1.0]
    rng = random.Random(3)
    values = [float(rng.randint(0, 30)) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, x double")
    got = {r.id: r.pct for r in average_rank_pct(df, F.col("x"), "pct").collect()}
    expected = pd.Series(values).rank(pct=True)
    assert all(got[i] == pytest.approx(expected[i]) for i in range(len(values)))


def test_dense_rank_matches_pandas(spark):
    rng = random.Random(5)
    rows = [(i, "a" if i % 10 else "b", float(rng.randint(0, 40))) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g string, x double")
    got = {r.id: r.rk for r in dense_rank_desc(df, F.col("x"), "rk", ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "x"])
    pdf["rk"] = pdf.groupby("g")["x"].rank(method="dense", ascending=False).astype(int)
    assert all(got[r.id] == r.rk for r in pdf.itertuples())


def test_positions_with_a_hot_group(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = with_positions(df, ["g"], [F.col("v").asc()]).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.v, r._index))
    for pairs in by_group.values():
        pairs.sort()
        assert [i for _, i in pairs] == list(range(len(pairs)))


def _rows_frame(spark, quantities, dollars=None):
    dollars = dollars or [q * 2.0 for q in quantities]
    return spark.createDataFrame(
        [(1, "V", i, "D", q, d) for i, (q, d) in enumerate(zip(quantities, dollars))],
        "VendorNumber long, VendorName string, Brand long, Description string, TotalPurchaseQuantity long, "
        "TotalPurchaseDollars double")


def test_order_size_terciles(spark):
    got = [r.OrderSize for r in A.order_size_buckets(_rows_frame(spark, [1, 2, 2, 2, 3, 9])).collect()]
    assert got.count("Small") == 4 and got.count("Medium") == 0 and got.count("Large") == 2
    with pytest.raises(Exception):
        A.order_size_buckets(_rows_frame(spark, [1, 1, 1, 1, 2])).collect()


def test_bulk_price_effect_keeps_empty_buckets(spark):
    buckets = A.order_size_buckets(_rows_frame(spark, [1, 2, 2, 2, 3, 9]))
    got = {r.OrderSize: (r.mean_unit_price, r.row_count) for r in A.bulk_price_effect(buckets).collect()}
    assert got["Medium"] == (None, 0) and got["Small"][1] == 4 and got["Large"] == (2.0, 2)


def test_correlation_known_value_and_edges(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 4.0, 5.0), (3.0, 5.0, 5.0), (9.0, None, 5.0)],
                               "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.r for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.960769, abs=1e-6)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None


def test_confidence_interval_and_welch_known_values(spark):
    cohorts = spark.createDataFrame([("top", float(v)) for v in (1, 2, 3, 4, 5)]
                                    + [("low", float(v)) for v in (2, 4, 6, 8, 10, 12)] + [("one", 1.0)],
                                    "cohort string, ProfitMargin double")
    ci = {r.cohort: r for r in I.mean_confidence_interval(cohorts).collect()}
    assert ci["top"].mean == 3.0 and ci["top"].t_critical == pytest.approx(2.776445, abs=1e-6)
    assert ci["top"].upper - 3.0 == pytest.approx(1.963243, abs=1e-6)
    assert ci["one"].std is None and ci["one"].t_critical is None and ci["one"].lower is None
    w = I.welch_test(cohorts).collect()[0]
    assert (w.n_top, w.n_low) == (5, 6)
    assert w.t_stat == pytest.approx(-2.376354, abs=1e-6) and w.dof == pytest.approx(6.972256, abs=1e-6)
    assert w.p_value == pytest.approx(0.049284, abs=1e-6) and w.reject_h0 is True


def test_student_t_helpers():
    assert t_quantile(0.975, 4) == pytest.approx(2.776445105, abs=1e-8)
    assert t_quantile(0.5, 3) == 0.0 and t_quantile(0.025, 10) == pytest.approx(-2.228138852, abs=1e-8)
    assert t_two_sided_p(2.228138852, 10) == pytest.approx(0.05, abs=1e-8)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    # Closed form at one degree of freedom; the normal distribution for very many.
    assert t_two_sided_p(1e4, 1) == pytest.approx(1 - 2 / math.pi * math.atan(1e4), rel=1e-9)
    assert t_two_sided_p(3.0, 1e9) == pytest.approx(math.erfc(3 / math.sqrt(2)), rel=1e-6)
    assert t_quantile(0.975, 1e9) == pytest.approx(1.959963985, abs=1e-8)


def test_histogram_bins(spark):
    values = [0.0, 1.0, 2.5, 3.0, 30.0, None]
    df = spark.createDataFrame([(v, 7.0) for v in values], "x double, k double")
    rows = P.histogram(df, ["x", "k"]).collect()
    x = {r.bin: r.row_count for r in rows if r.column_name == "x"}
    assert len(x) == 30 and sum(x.values()) == 5 and x[30] == 1 and x[1] == 1
    k = [r for r in rows if r.column_name == "k"]
    assert len(k) == 1 and k[0].bin == 1 and k[0].row_count == 6


def test_density_matches_direct_sum(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(10, 3, 200)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = sorted(P.density_curve(df, ["x"]).collect(), key=lambda r: r.k)
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert [r.density for r in got] == pytest.approx(list(dens), rel=1e-9)
    assert got[5].count_scale == pytest.approx(dens[5] * n * (values.max() - values.min()) / 30)


def test_box_figures_match_numpy(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 40.0, -30.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = P.box_statistics(df, ["x"]).collect()[0]
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    assert (r.lower_whisker, r.upper_whisker) == (min(inside), max(inside)) and r.outliers == 2


def test_ranks_hold_when_range_partitions_are_many_and_merged(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rng = random.Random(11)
        values = [float(rng.randint(0, 50)) for _ in range(2000)]
        df = spark.createDataFrame(list(enumerate(values)), "id int, x double")
        got = {r.id: r.pct for r in average_rank_pct(df, F.col("x"), "pct").collect()}
        expected = pd.Series(values).rank(pct=True)
        assert all(got[i] == pytest.approx(expected[i]) for i in range(len(values)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=40),
       st.sampled_from([0.0, 0.15, 0.25, 0.5, 0.75, 0.85, 1.0]))
def test_exact_quantile_property(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, F.col("x"), [p]).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert got == [] or got[0].value is None
        return
    assert got[0].n == len(present)
    assert got[0].value == pytest.approx(float(np.quantile(present, p)))
