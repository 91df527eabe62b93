"""Jobs that write: catalog ingest, CSV extracts and their typed reload,
the whole-chain refresh, and laws that tie the extracts together."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, spark_rows
from shelfwise.operators import dashboard as D
from shelfwise.plans import jobs
from shelfwise.schemas import DASHBOARD_LOAD_TYPES
from shelfwise.sources import sinks
from shelfwise.sources.catalog import ingest_raw_tables
from shelfwise.sources.sinks import csv_export, typed_csv_load
from shelfwise.sources.tables import csv_scan, read_raw


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up names with the characters that break naive CSV handling.
    texts = ['Birch, Ltd', 'He said "hi"', '  padded  ', 'Rosé Añejo Grüner', '', 'a\\b', "x'y"]
    df = spark.createDataFrame([(i, t, 1.25 * i) for i, t in enumerate(texts)], "id long, name string, v double")
    path = str(tmp_path / "out")
    csv_export(df, path, order=[F.col("id")])
    back = typed_csv_load(spark, path, {"id": df.schema["id"].dataType, "name": df.schema["name"].dataType,
                                        "v": df.schema["v"].dataType})
    assert [(r.id, r.name, r.v) for r in back.orderBy("id").collect()] == [(i, t, 1.25 * i) for i, t in enumerate(texts)]


def test_parts_of_a_sorted_export_continue_each_other(spark, tmp_path):
    # Made-up names with line breaks and padding.
    df = spark.range(3000).select("id", F.concat(F.lit(' a,\n"'), F.col("id").cast("string")).alias("name"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        csv_export(df.repartition(5), str(tmp_path / "out"), order=[F.col("id").desc()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert len(parts) > 1
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = [tuple(r) for part in parts for r in typed_csv_load(spark, str(part), types).collect()]
    assert rows == [(i, f' a,\n"{i}') for i in reversed(range(3000))]


def test_accepted_purchase_lines_are_passed_on_unchanged(spark, data_root):
    data_dir = str(data_root / "odd")
    report = {r.reason: r.row_count for r in jobs.purchase_line_quarantine(spark, data_dir).collect()}
    accepted, raw = spark.table(jobs.ACCEPTED_TABLE), read_raw(spark, data_dir, "purchases")
    assert accepted.count() == report["ok"] < raw.count()
    assert accepted.columns == raw.columns and accepted.exceptAll(raw).count() == 0


def test_dashboard_extract_load_reads_the_existing_extract(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    earlier = spark.conf.get("shelfwise.output.dir")
    spark.conf.set("shelfwise.output.dir", str(tmp_path))
    try:
        dash = jobs.dashboard_extracts(spark, data_dir)
        csv_export(dash.limit(3), f"{jobs.out_dir(spark, data_dir)}/dashboard")
        assert jobs.dashboard_extract_load(spark, data_dir).count() == 3
    finally:
        spark.conf.set("shelfwise.output.dir", earlier)


def test_dashboard_extract_reload_equals_dashboard(spark, data_root):
    data_dir = str(data_root / "odd")
    loaded = jobs.dashboard_extract_load(spark, data_dir)
    assert [f.dataType for f in loaded.schema.fields] == list(DASHBOARD_LOAD_TYPES.values())
    direct = jobs._dashboard(spark, data_dir).select(
        *[F.col(c).cast(t).alias(c) for c, t in DASHBOARD_LOAD_TYPES.items()])
    assert_same_rows(spark_rows(loaded), spark_rows(direct), tol=0)


def test_ingest_fails_without_tables_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_raw_tables(spark, str(tmp_path / "missing"), prefix="nothing_")
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("nothing_")]


def test_ingest_replaces_tables_on_rerun(spark, data_root):
    data_dir = str(data_root / "odd")
    first = {r.table_name: r.row_count for r in ingest_raw_tables(spark, data_dir, prefix="odd_").collect()}
    second = {r.table_name: r.row_count for r in ingest_raw_tables(spark, data_dir, prefix="odd_").collect()}
    census = {r.table_name: r.row_count for r in jobs.table_census(spark, data_dir).collect()}
    assert first == second == census
    assert spark.table("odd_purchases").count() == census["purchases"]


def test_full_refresh_counts_match_queries(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    counts = {r.output_name: r.row_count for r in jobs.full_refresh(spark, data_dir).collect()}
    assert len(counts) == 17
    assert counts["vendor_sales_summary"] == jobs.vendor_sales_summary(spark, data_dir).count()
    assert counts["dashboard"] == jobs.dashboard_extracts(spark, data_dir).count()
    assert counts["kpi_summary"] == 1 and counts["top_5_vendors_by_sales"] <= 5
    assert counts["target_brand_segments"] == counts["brand_summary"]
    assert counts["vendor_classification"] == jobs.vendor_performance_labels(spark, data_dir).count()
    again = {r.output_name: r.row_count for r in jobs.full_refresh(spark, data_dir).collect()}
    assert again == counts


def test_full_refresh_while_the_raw_tables_are_loaded_again(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.001")
    classify = jobs.classify_vendors

    def classified_meanwhile(summary, export_dir):
        jobs.ingest_raw_tables(spark, data_dir)
        return classify(summary, export_dir)

    monkeypatch.setattr(jobs, "classify_vendors", classified_meanwhile)
    report = jobs.full_refresh(spark, data_dir)
    ingest_raw_tables(spark, data_dir, prefix=f"{jobs.REFRESH_DATABASE}.")
    assert report.count() == 17


@pytest.fixture(scope="module")
def dashboard_parts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    dash = jobs._dashboard(spark, data_dir).cache()
    return data_dir, dash, jobs._inventory(spark, data_dir)


def test_vendor_totals_add_up_to_kpis(dashboard_parts):
    _, dash, inventory = dashboard_parts
    k = D.kpi_summary(dash, inventory).collect()[0]
    vendors = D.vendor_summary(dash).collect()
    assert sum(r.TotalSalesDollars for r in vendors) == k.TotalSales
    assert sum(r.GrossProfit for r in vendors) == k.GrossProfit
    assert sum(r.PurchaseContributionPct for r in vendors) == pytest.approx(100.0)
    assert k.TotalSalesMillions == round(float(k.TotalSales) / 1e6, 2)


def test_segments_cover_each_brand_once(dashboard_parts):
    _, dash, _ = dashboard_parts
    segments = D.brand_segments(D.brand_summary(dash)).collect()
    assert len({r.Description for r in segments}) == len(segments) == D.brand_summary(dash).count()
    assert {r.TargetSegment for r in segments} <= {
        D.SEGMENT_HIGH_MARGIN_LOW_SALES, D.SEGMENT_HIGH_SALES_HIGH_MARGIN, D.SEGMENT_LOW_MARGIN_LOW_SALES,
        D.SEGMENT_OTHERS}


def test_shares_and_mixes_sum_to_whole(spark, dashboard_parts):
    data_dir, _, _ = dashboard_parts
    mix = jobs.top_purchase_mix(spark, data_dir).collect()
    assert len(mix) <= 7 and sum(r.purchase_pct for r in mix) == pytest.approx(100.0)
    lead = jobs.leading_seller_purchase_mix(spark, data_dir).collect()
    assert sum(r.purchase_share_pct for r in lead) == pytest.approx(100.0)
    conc = jobs.vendor_concentration(spark, data_dir).collect()
    assert sum(r.contribution_pct for r in conc) == pytest.approx(100.0)
    shares = jobs.sliced_purchase_share(spark, data_dir).groupBy("Classification").agg(
        F.sum("purchase_share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)
    scaled = jobs.scaled_leaders(spark, data_dir).agg(F.max("sales_scaled"), F.max("profit_scaled")).collect()[0]
    assert tuple(scaled) == (1.0, 1.0)


def test_pareto_running_total(spark, dashboard_parts):
    data_dir, _, _ = dashboard_parts
    rows = sorted(jobs.purchase_pareto(spark, data_dir).collect(), key=lambda r: r.rank_no)
    running = 0.0
    for r in rows:
        running += r.contribution_pct
        assert r.cumulative_pct == pytest.approx(running)


def test_labels_and_display_text(spark):
    kpis = spark.createDataFrame([(Decimal("12345678.90"), Decimal("5000.00"), Decimal("-2500000.00"), None,
                                   0.125, 2.675)],
                                 "TotalSales decimal(38,2), TotalPurchase decimal(38,2), GrossProfit decimal(38,2), "
                                 "UnsoldCapital decimal(38,2), AverageProfitMargin double, "
                                 "AverageStockTurnover double")
    got = {r.measure: r.label for r in D.kpi_labels(kpis).collect()}
    assert got == {"TotalSales": "$12.35M", "TotalPurchase": "$0.01M", "GrossProfit": "$-2.50M",
                   "UnsoldCapital": "$0.00M", "AverageProfitMargin": "0.13%", "AverageStockTurnover": "2.68"}
    from shelfwise.functions.columns import compact_amount
    amounts = spark.createDataFrame([(Decimal(v),) for v in ("1234567.00", "1005.00", "1015.00", "999.99",
                                                             "-5000000.00")], "a decimal(38,2)")
    assert [r.d for r in amounts.select(compact_amount("a").alias("d")).collect()] == [
        "1.23M", "1.00K", "1.02K", "999.99", "-5000000.00"]


def test_ingest_from_csv_files(spark, data_root, tmp_path):
    from shelfwise.sources.tables import read_tables
    data_dir = str(data_root / "odd")
    tables = read_tables(spark, data_dir)
    for name, df in tables.items():
        csv_export(df, str(tmp_path / f"{name}.csv"))
    counts = {r.table_name: r.row_count for r in
              ingest_raw_tables(spark, str(tmp_path), prefix="csv_", fmt="csv").collect()}
    assert counts == {name: df.count() for name, df in tables.items()}
    stored = spark.table("csv_purchases")
    assert stored.exceptAll(tables["purchases"]).count() == 0


def test_typed_summary_table_keeps_declared_types_and_all_rows(spark, data_root):
    data_dir = str(data_root / "odd")
    violations = jobs.summary_key_violations(spark, data_dir).collect()
    typed = spark.table(jobs.TYPED_SUMMARY_TABLE)
    assert typed.count() == jobs._summary(spark, data_dir).count()
    types = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    assert types["TotalPurchaseDollars"] == "decimal(28,2)" and types["GrossProfit"] == "decimal(29,2)"
    assert types["Volume"] == "double" and types["VendorNumber"] == "bigint"
    assert all(r.row_count > 1 and 1 <= r.names_count <= r.row_count for r in violations)


def test_large_exports_are_split_into_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_PART_RECORDS", 10)
    rows = spark.range(35).select("id", F.concat(F.lit("two\nlines "), F.col("id").cast("string")).alias("text")).coalesce(1)
    path = csv_export(rows, str(tmp_path / "rows"))
    parts = sorted(str(p) for p in (tmp_path / "rows").glob("part-*.csv"))
    assert [csv_scan(spark, part).count() for part in parts] == [10, 10, 10, 5]
    assert {(r.id, r.text) for r in csv_scan(spark, path).collect()} == {(str(i), f"two\nlines {i}") for i in range(35)}
