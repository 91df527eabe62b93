"""Cleaning helpers, directory ingest, SQL from files and grouped histograms."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfwise.operators import cleaning, profiling
from shelfwise.plans import jobs
from shelfwise.sources.catalog import column_report, ingest_directory, load_directory, run_sql
from shelfwise.sources.deliveries import delivery_report, load_deliveries
from shelfwise.sources.sinks import csv_export


def test_coerce_numeric_lenient_and_strict(spark):
    df = spark.createDataFrame([("750",), ("Unknown",), (None,), ("750d",), ("NaN",), ("-1.5",), (".5",)], "v string")
    got = [r.v for r in cleaning.coerce_numeric(df, ["v"]).collect()]
    assert got == [750.0, None, None, None, None, -1.5, 0.5]
    with pytest.raises(Exception):
        cleaning.coerce_numeric(df, ["v"], strict=True).collect()
    ok = spark.createDataFrame([("1",), (None,)], "v string")
    assert [r.v for r in cleaning.coerce_numeric(ok, ["v"], strict=True).collect()] == [1.0, None]


def test_fill_missing_and_strip(spark):
    df = spark.createDataFrame([(None, None, "  a b\t")], "n bigint, s string, t string")
    r = cleaning.strip_columns(cleaning.fill_missing(df), ["t"]).collect()[0]
    assert (r.n, r.s, r.t) == (0, "0", "a b")
    only = cleaning.fill_missing(df, ["n"]).collect()[0]
    assert only.n == 0 and only.s is None


def test_select_numeric_round_and_preview(spark):
    df = spark.createDataFrame([(1, "x", 0.125, 2.675), (2, "y", 1.0, 3.0)], "id long, s string, a double, b double")
    assert cleaning.select_numeric(df).columns == ["id", "a", "b"]
    r = cleaning.round_columns(df).orderBy("id").collect()[0]
    assert r.a == 0.12 and r.id == 1
    assert [x.id for x in cleaning.preview(df, 1, ["s"]).collect()] == [1]


def test_ingest_directory_and_sql_file(spark, tmp_path):
    # Two made-up extracts landing as CSV files.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "alpha.csv").write_text('k,v\n1,"a, with comma"\n2,b\n', encoding="utf-8")
    (folder / "beta.csv").write_text("k,v\n3,c\n", encoding="utf-8")
    (folder / "notes.txt").write_text("not a table\n", encoding="utf-8")
    counts = {r.table_name: r.row_count for r in ingest_directory(spark, str(folder), database="delivered").collect()}
    assert counts == {"alpha": 2, "beta": 1}
    assert spark.table("delivered.alpha").orderBy("k").collect()[0].v == "a, with comma"
    sql_file = tmp_path / "query.sql"
    sql_file.write_text("SELECT COUNT(*) AS n FROM delivered.alpha")
    assert run_sql(spark, path=str(sql_file)).collect()[0].n == 2
    with pytest.raises(FileNotFoundError):
        ingest_directory(spark, str(tmp_path / "nowhere"))


def test_line_breaks_in_declared_tables_survive(spark, tmp_path):
    # Made-up price rows with line breaks and quotes inside text.
    texts = ["Red\nWine", 'Old "Tom"\n\nGin ', "\n", "plain, with comma", "Añejo\r\nTequila"]
    rows = spark.createDataFrame([(i, t, Decimal("9.50"), None) for i, t in enumerate(texts)],
                                 "Brand long, Description string, Price decimal(18,2), Size string")
    csv_export(rows, str(tmp_path / "purchase_prices.csv"))
    assert ingest_directory(spark, str(tmp_path), database="broken").collect()[0].row_count == 5
    stored = spark.table("broken.purchase_prices")
    assert {r.Brand: r.Description for r in stored.collect()} == dict(enumerate(texts))


def test_deliveries_set_misfit_records_aside(spark, tmp_path):
    # Made-up delivery: a bad number, a bad date and a price with too many places.
    lines = ["Brand,Description,Price,VendorNumber,Extra", '1,"a\nb",1.50,7,x', "n/a,c,1.50,7,x", "2,,1.505,7,x", "3,,,,", "4,d,2,7.5,x", "3,,,,"]
    (tmp_path / "purchase_prices.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "vendor_invoice.csv").write_text("VendorNumber,PODate\n1,2025-01-31\n1,2025-13-31\n", encoding="utf-8")
    for _ in range(2):  # a rerun leaves one copy
        tables, rejected = load_deliveries(spark, str(tmp_path), database="checked")
        report = {r.table_name: tuple(r)[1:] for r in delivery_report(tables, rejected).collect()}
        assert report == {"purchase_prices": (3, 3, 1), "vendor_invoice": (1, 1, 0)}
    assert {r.record["Brand"] for r in rejected.where("table_name = 'purchase_prices'").collect()} == {"n/a", "2", "4"}
    assert tables["purchase_prices"].columns[-1] == "Extra"
    with pytest.raises(FileNotFoundError):
        load_deliveries(spark, str(tmp_path / "nowhere"))
    (tmp_path / "unknown.csv").write_text("a\n1\n", encoding="utf-8")
    with pytest.raises(ValueError):
        load_deliveries(spark, str(tmp_path))


def test_report_needs_its_sql_file(spark, data_root, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.report_from_sql(spark, str(data_root / "sf0.001"), str(tmp_path / "missing.sql"))
    assert jobs.sql_file_report(spark, str(data_root / "sf0.001")).count() > 0


def test_types_are_found_from_all_values(spark, tmp_path):
    # Made-up values at the edges of each type.
    rows = [("1", "1", "2025-01-31", "1", "750", "", "9223372036854775807"),
            ("-2", ".5e3", "2024-02-29", " 2", "750d", "", "9223372036854775808"),
            ("", "-7.", "", "3", "None", "", "1")]
    names = ["whole", "number", "day", "padded", "mixed", "empty", "large"]
    lines = [",".join(names), *[",".join(r) for r in rows]]
    (tmp_path / "edges.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = {r.column_name: (r.column_type, r.row_count, r.value_count)
           for r in column_report(load_directory(spark, str(tmp_path), database="typed")).collect()}
    assert got == {"whole": ("bigint", 3, 2), "number": ("double", 3, 3), "day": ("date", 3, 2),
                   "padded": ("string", 3, 3), "mixed": ("string", 3, 3), "empty": ("string", 3, 0),
                   "large": ("double", 3, 3)}


def test_histogram_per_cohort(spark):
    df = spark.createDataFrame([("top", float(v)) for v in range(10)] + [("low", 5.0)] * 3, "cohort string, x double")
    rows = profiling.histogram(df, ["x"], bins=5, by=["cohort"]).collect()
    top = [r for r in rows if r.cohort == "top"]
    low = [r for r in rows if r.cohort == "low"]
    assert len(top) == 5 and sum(r.row_count for r in top) == 10
    assert len(low) == 1 and low[0].row_count == 3
    curves = profiling.density_curve(df, ["x"], by=["cohort"]).select("cohort").distinct().collect()
    assert [r.cohort for r in curves] == ["top"]
