"""Streaming jobs over sales files that arrive in several parts, and the
incremental monthly refresh of the summary."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, spark_rows
from shelfwise.operators import summary as S
from shelfwise.plans import refresh
from shelfwise.sources.tables import read_raw, read_tables
from shelfwise.streaming import sales as streams


def _sales(data_root) -> pd.DataFrame:
    return pq.read_table(data_root / "sf0.001" / "store_sales.parquet").to_pandas()


def _land(folder, name, frame: pd.DataFrame, schema, arrival: int | None = None):
    """Write one arriving file; ``arrival`` orders files by modification time,
    which is the order the file source picks them up in."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{name}.parquet"
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
    if arrival is not None:
        os.utime(path, (1_700_000_000 + arrival * 60, 1_700_000_000 + arrival * 60))


def test_ingest_appends_each_file_once(spark, data_root, tmp_path):
    sales = _sales(data_root)
    schema = pq.read_schema(data_root / "sf0.001" / "store_sales.parquet")
    landing, out, ckpt = tmp_path / "landing", "landed_sales", str(tmp_path / "ckpt")
    parts = [sales.iloc[i::3] for i in range(3)]
    _land(landing, "part0", parts[0], schema)
    streams.finished(streams.append_rows(streams.sales_stream(spark, str(landing)), out, ckpt), out)
    assert spark.table(out).count() == len(parts[0])
    _land(landing, "part1", parts[1], schema)
    _land(landing, "part2", parts[2], schema)
    for _ in range(2):  # the second run finds nothing new
        streams.finished(streams.append_rows(streams.sales_stream(spark, str(landing)), out, ckpt), out)
    spark.sql(f"DROP TABLE {out}")  # a later session starts with an empty catalog
    streams.finished(streams.append_rows(streams.sales_stream(spark, str(landing)), out, ckpt), out)
    stored = spark.table(out)
    raw = read_raw(spark, str(data_root / "sf0.001"), "store_sales")
    assert stored.count() == len(sales)
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0


def test_running_totals_equal_batch_totals(spark, data_root, tmp_path):
    sales = _sales(data_root)
    schema = pq.read_schema(data_root / "sf0.001" / "store_sales.parquet")
    landing = tmp_path / "landing"
    for i in range(3):
        _land(landing, f"part{i}", sales.iloc[i::3], schema, arrival=i)
        stream = streams.sales_stream(spark, str(landing), max_files_per_trigger=1)
        totals = streams.finished(
            streams.publish_totals(streams.vendor_brand_totals(stream), "running_totals", str(tmp_path / "ckpt")), "running_totals")
    expected = S.sales_summary(read_raw(spark, str(data_root / "sf0.001"), "store_sales"))
    assert_same_rows(spark_rows(totals), spark_rows(expected))


def test_daily_sales_drop_rows_past_the_lateness_allowance(spark, data_root, tmp_path):
    sales = _sales(data_root)
    schema = pq.read_schema(data_root / "sf0.001" / "store_sales.parquet")
    landing = tmp_path / "landing"
    on_time = sales[sales["SalesDate"] >= dt.date(2025, 3, 1)]
    late = sales[(sales["SalesDate"] >= dt.date(2025, 1, 10)) & (sales["SalesDate"] < dt.date(2025, 1, 11))]
    # Spark drops a row as late against the watermark of the batch before the
    # previous one, so one more file arrives between the on-time and late ones.
    _land(landing, "a_on_time", on_time.iloc[: len(on_time) // 2], schema, arrival=1)
    _land(landing, "b_on_time", on_time.iloc[len(on_time) // 2:], schema, arrival=2)
    _land(landing, "c_late", late, schema, arrival=3)
    stream = streams.sales_stream(spark, str(landing), max_files_per_trigger=1)
    out = "daily_sales"
    daily = streams.finished(streams.append_rows(streams.daily_brand_sales(stream, "7 days"), out, str(tmp_path / "ckpt")), out)
    assert daily.where(F.col("SalesDate") == F.lit("2025-01-10").cast("date")).count() == 0
    closed = daily.where(F.col("SalesDate") == F.lit("2025-06-02").cast("date")).agg(F.sum("rows")).collect()[0][0]
    assert closed == int((on_time["SalesDate"] == dt.date(2025, 6, 2)).sum())


FACTS = ("purchases", "purchase_prices", "store_sales", "vendor_invoice")


def _rebuilt(tables: dict) -> list[dict]:
    return spark_rows(S.vendor_sales_summary(*(tables[name] for name in FACTS)))


def _refreshed(tables: dict, name: str) -> list[dict]:
    return spark_rows(refresh.refresh_summary(*(tables[t] for t in FACTS), name))


def test_refresh_follows_months_late_rows_and_the_next_year(spark, data_root):
    full = read_tables(spark, str(data_root / "sf0.001"), FACTS)
    dates = {"purchases": "PODate", "store_sales": "SalesDate", "vendor_invoice": "PODate"}
    until_may = {t: df.where(F.col(dates[t]) < "2025-06-01") if t in dates else df for t, df in full.items()}
    assert_same_rows(_refreshed(until_may, "followed"), _rebuilt(until_may))
    assert_same_rows(_refreshed(full, "followed"), _rebuilt(full))
    sums = refresh.summary_sums(full["purchases"], full["store_sales"], full["vendor_invoice"], "followed")
    assert [s.changed() for s in sums] == [{}, {}, {}]

    # Made-up late and next-year rows: copies of present ones with other dates.
    late = full["purchases"].limit(50).withColumn("PODate", F.lit(dt.date(2025, 2, 3)))
    next_year = full["purchases"].limit(20).withColumn("PODate", F.lit(dt.date(2026, 1, 5)))
    undated = full["store_sales"].limit(5).withColumn("SalesDate", F.lit(None).cast("date"))
    more = {**full, "purchases": full["purchases"].unionByName(late).unionByName(next_year),
            "store_sales": full["store_sales"].unionByName(undated)}
    changed = [list(s.changed()) for s in refresh.summary_sums(more["purchases"], more["store_sales"], more["vendor_invoice"], "followed")]
    assert changed == [["2025-02", "2026-01"], ["undated"], []]
    assert_same_rows(_refreshed(more, "followed"), _rebuilt(more))
    assert_same_rows(_refreshed(full, "followed"), _rebuilt(full))  # withdrawn again


def test_a_stopped_refresh_goes_on_in_a_new_session(spark, data_root):
    full = read_tables(spark, str(data_root / "odd"), FACTS)
    purchases = refresh.summary_sums(full["purchases"], full["store_sales"], full["vendor_invoice"], "stopped")[0]
    for month, fingerprint in list(purchases.changed().items())[:3]:
        purchases.merge(month, fingerprint)
    spark.sql("DROP TABLE stopped_purchases")
    assert len(purchases.changed()) == 9
    assert_same_rows(_refreshed(full, "stopped"), _rebuilt(full))


def test_late_deliveries_add_up_to_the_totals(spark, data_root):
    data_dir = str(data_root / "odd")
    t = read_tables(spark, data_dir, ("purchases", "vendor_invoice"))
    early = t["purchases"].where("ReceivingDate < '2025-07-01'")
    refresh.arrival_totals(early, t["vendor_invoice"], "arrivals")
    found = spark_rows(refresh.arrival_totals(t["purchases"], t["vendor_invoice"], "arrivals"))
    assert_same_rows(found, duck(refresh.LATE_ARRIVAL_TOTALS_SQL, data_dir))


@pytest.mark.parametrize("job", [streams.incremental_sales_ingest, streams.streaming_vendor_brand_sales,
                                 streams.streaming_daily_brand_sales])
def test_sales_table_may_be_a_file_or_a_folder(spark, data_root, tmp_path, job):
    source = str(data_root / "sf0.001")
    read_raw(spark, source, "store_sales").repartition(4).write.parquet(str(tmp_path / "store_sales.parquet"))
    from_file, from_folder = spark_rows(job(spark, source)), spark_rows(job(spark, str(tmp_path)))
    assert from_file
    if job is not streams.streaming_daily_brand_sales:  # which days are closed depends on the files' order
        assert_same_rows(from_folder, from_file)
    assert from_folder
