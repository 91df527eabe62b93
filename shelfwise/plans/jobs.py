"""Jobs: each takes a Spark session and the folder holding the raw tables
and returns its result as a DataFrame.

These wire the operators to the raw tables, to catalog tables and to CSV
extracts.  Outputs of a job that writes go under
``output_root(spark)/<input tag>/``; see :mod:`shelfwise.config`.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import checkpointed, output_root, source_tag
from shelfwise.operators import analysis as A
from shelfwise.operators import approx as X
from shelfwise.operators import classification as C
from shelfwise.operators import dashboard as D
from shelfwise.operators import explore as E
from shelfwise.operators import distributions as H
from shelfwise.operators import inference as I
from shelfwise.operators import inventory as V
from shelfwise.operators import measures as M
from shelfwise.operators import procurement as B
from shelfwise.operators import profiling as P
from shelfwise.operators import profitability as N
from shelfwise.operators import quality as Q
from shelfwise.operators import segments as G
from shelfwise.operators import slices as L
from shelfwise.operators import stock as K
from shelfwise.operators import summary as S
from shelfwise.operators import trends as T
from shelfwise.schemas import DASHBOARD_LOAD_TYPES, RAW_TABLES, SUMMARY_COLUMNS, SUMMARY_NUMERIC_COLUMNS
from shelfwise.operators.cleaning import preview, round_columns, select_numeric
from shelfwise.sources.catalog import ingest_raw_tables as _ingest, qualified, run_sql, table_census as _census
from shelfwise.sources.sinks import csv_export, replace_table, table_location, typed_csv_load
from shelfwise.sources.tables import csv_scan, read_raw, read_tables

DRILLDOWN_VENDOR = 8511
YEAR_START, YEAR_END, NEXT_YEAR = "2025-01-01", "2025-12-31", "2026-01-01"
SUMMARY_TABLE = "vendor_sales_summary"
REFRESH_DATABASE = "refreshed"
TYPED_SUMMARY_TABLE = "vendor_sales_summary_typed"
QUARANTINE_TABLE = "purchase_line_quarantine"
ACCEPTED_TABLE = "accepted_purchase_lines"

DASHBOARD_EXTRACTS = (
    "inventory_summary", "dashboard", "kpi_summary", "vendor_summary", "top_5_vendors_by_sales",
    "lowest_5_turnover_vendors", "brand_summary", "top_5_brands_by_sales", "target_brand_segments",
)


def out_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{output_root(spark)}/{source_tag(data_dir)}"


# ---------------------------------------------------------------- building blocks

def summary_of(tables: dict[str, DataFrame]) -> DataFrame:
    return S.vendor_sales_summary(tables["purchases"], tables["purchase_prices"], tables["store_sales"],
                                  tables["vendor_invoice"])


def _summary(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The summary of the raw tables in ``data_dir``.

    Jobs that rank or take exact quantiles run an eager checkpoint while
    they plan, then the final query; ``materialize`` writes the summary
    (catalogue-sized) once first, so the fact tables are aggregated once per
    job rather than once per pass."""
    summary = summary_of(read_tables(spark, data_dir, ("purchases", "purchase_prices", "store_sales",
                                                       "vendor_invoice")))
    return checkpointed(summary) if materialize else summary


def _inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.inventory_summary(read_raw(spark, data_dir, "end_inventory"))


def _dashboard(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    rows = D.dashboard_table(_summary(spark, data_dir), _inventory(spark, data_dir))
    return checkpointed(rows) if materialize else rows


def _analysis(spark: SparkSession, data_dir: str, stored_columns: tuple[str, ...] = ()) -> DataFrame:
    """The profitable summary rows.  Jobs that read them several times name the
    ``stored_columns`` they need; only those are written, once."""
    rows = A.analysis_rows(_summary(spark, data_dir))
    return checkpointed(rows.select(*stored_columns)) if stored_columns else rows


def _vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.vendor_summary(_dashboard(spark, data_dir))


def _brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.brand_summary(_dashboard(spark, data_dir))


# ---------------------------------------------------------------- ingest and summary

def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir)


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return _census(read_tables(spark, data_dir, RAW_TABLES))


def raw_vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("purchases", "purchase_prices", "store_sales", "vendor_invoice"))
    return S.raw_vendor_summary(t["purchases"], t["purchase_prices"], t["store_sales"], t["vendor_invoice"])


def publish_summary(summary: DataFrame, export_dir: str, table: str = SUMMARY_TABLE) -> DataFrame:
    """Store the summary as a catalog table (replacing the old one) and export
    it as headed CSV, descending by purchase dollars.  ``table`` may start with a database."""
    stored = replace_table(summary.select(*SUMMARY_COLUMNS), table)
    csv_export(stored, f"{export_dir}/{table.rpartition('.')[2]}", order=[F.col("TotalPurchaseDollars").desc()])
    return stored


def vendor_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_summary(_summary(spark, data_dir), out_dir(spark, data_dir))


_TYPED_SUMMARY_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  VendorNumber BIGINT, VendorName STRING, Brand BIGINT, Description STRING,
  PurchasePrice DECIMAL(18,2), ActualPrice DECIMAL(18,2), Volume DOUBLE,
  TotalPurchaseQuantity BIGINT, TotalPurchaseDollars DECIMAL(28,2), TotalSalesQuantity BIGINT,
  TotalSalesDollars DECIMAL(28,2), TotalSalesPrice DECIMAL(28,2), TotalExciseTax DECIMAL(28,2),
  FreightCost DECIMAL(28,2), GrossProfit DECIMAL(29,2), ProfitMargin DOUBLE, StockTurnover DOUBLE,
  SalesToPurchaseRatio DOUBLE
) USING parquet LOCATION '{location}'
"""


def summary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary under its declared typed schema (table created if
    absent, every row written unchanged) and report the declared key
    (VendorNumber, Brand) values held by more than one row."""
    spark.sql(_TYPED_SUMMARY_DDL.format(name=TYPED_SUMMARY_TABLE,
                                        location=table_location(spark, TYPED_SUMMARY_TABLE)))
    typed = spark.table(TYPED_SUMMARY_TABLE)
    rows = _summary(spark, data_dir).select(*[F.col(f.name).cast(f.dataType) for f in typed.schema.fields])
    rows.write.insertInto(TYPED_SUMMARY_TABLE, overwrite=True)
    return S.summary_key_violations(spark.table(TYPED_SUMMARY_TABLE))


def markup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.markup_summary(_summary(spark, data_dir))


def purchases_by_vendor_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("purchases", "purchase_prices"))
    return S.purchases_by_vendor_brand(t["purchases"], t["purchase_prices"])


def distinct_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_values(_summary(spark, data_dir), "VendorName")


# ---------------------------------------------------------------- dashboard

def write_dashboard_extracts(summary: DataFrame, end_inventory: DataFrame, export_dir: str) -> dict[str, DataFrame]:
    """Build the dashboard table once (checkpointed, so every extract reads
    the same materialized rows) and write the nine extracts as headed CSVs,
    each overwritten on rerun.  Returns the extracts by name."""
    inventory = checkpointed(D.inventory_summary(end_inventory))
    dash = checkpointed(D.dashboard_table(summary, inventory))
    vendors = D.vendor_summary(dash)
    brands = checkpointed(D.brand_summary(dash))
    by_sales = [F.col("TotalSalesDollars").desc()]
    extracts = {
        "inventory_summary": (inventory, None),
        "dashboard": (dash, None),
        "kpi_summary": (D.kpi_summary(dash, inventory), None),
        "vendor_summary": (vendors, by_sales + [F.col("VendorName")]),
        "top_5_vendors_by_sales": (D.top_vendors_by_sales(vendors), by_sales + [F.col("VendorName")]),
        "lowest_5_turnover_vendors": (D.lowest_turnover_vendors(vendors),
                                      [F.round("StockTurnover", 9), F.col("VendorName")]),
        "brand_summary": (brands, by_sales + [F.col("Description")]),
        "top_5_brands_by_sales": (D.top_brands_by_sales(brands), by_sales + [F.col("Description")]),
        "target_brand_segments": (D.brand_segments(brands), by_sales + [F.col("Description")]),
    }
    for name, (df, order) in extracts.items():
        csv_export(df, f"{export_dir}/{name}", order=order)
    return {name: df for name, (df, _) in extracts.items()}


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    # The summary feeds only the dashboard table, which is checkpointed once.
    extracts = write_dashboard_extracts(_summary(spark, data_dir),
                                        read_raw(spark, data_dir, "end_inventory"),
                                        out_dir(spark, data_dir))
    return extracts["dashboard"]


def load_dashboard_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the dashboard CSV extract back with its 20 declared column types
    and keep the profitable rows."""
    return D.dashboard_rows(typed_csv_load(spark, path, DASHBOARD_LOAD_TYPES))


def dashboard_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard extract as last written; without one, all extracts are
    written first."""
    path = f"{out_dir(spark, data_dir)}/dashboard"
    try:
        return load_dashboard_extract(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    dashboard_extracts(spark, data_dir)
    return load_dashboard_extract(spark, path)


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inventory(spark, data_dir)


def inventory_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.inventory_movement(read_raw(spark, data_dir, "begin_inventory"), read_raw(spark, data_dir, "end_inventory"))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpi_summary(_dashboard(spark, data_dir), _inventory(spark, data_dir))


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vendors(spark, data_dir)


def top_vendors_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_vendors_by_sales(_vendors(spark, data_dir))


def lowest_turnover_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.lowest_turnover_vendors(_vendors(spark, data_dir))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _brands(spark, data_dir)


def top_brands_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_brands_by_sales(_brands(spark, data_dir))


def brand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.brand_segments(checkpointed(_brands(spark, data_dir)))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.kpi_labels(kpi_summary(spark, data_dir))


def scaled_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.scaled_leaders(_vendors(spark, data_dir))


# ---------------------------------------------------------------- measures

def sales_measures_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sales_measures(_dashboard(spark, data_dir))


def inventory_measures_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.inventory_measures(_inventory(spark, data_dir))


def ratio_measures_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ratio_measures(_dashboard(spark, data_dir))


def count_measures_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.count_measures(_dashboard(spark, data_dir))


def vendor_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.vendor_sales_rank(_dashboard(spark, data_dir, materialize=True),
                               read_raw(spark, data_dir, "purchase_prices"))


def brand_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.brand_sales_rank(_dashboard(spark, data_dir, materialize=True))


def sliced_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sliced_purchase_share(_dashboard(spark, data_dir), read_raw(spark, data_dir, "purchase_prices"))


def lowest_weighted_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.lowest_weighted_turnover(M.ratio_measures(_dashboard(spark, data_dir)))


def top_purchase_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_purchase_mix(_dashboard(spark, data_dir))


def leading_seller_purchase_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.leading_seller_purchase_mix(_vendors(spark, data_dir))


# ---------------------------------------------------------------- procurement analysis

def analysis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir)


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.brand_performance(_analysis(spark, data_dir))


def promotion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.promotion_targets(checkpointed(A.brand_performance(_analysis(spark, data_dir))))


def brands_below_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.brands_below_sales(A.brand_performance(_analysis(spark, data_dir)))


def top_vendors_over_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_vendors_over_analysis(_analysis(spark, data_dir))


def top_brands_over_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_brands_over_analysis(_analysis(spark, data_dir))


def vendor_purchase_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vendor_purchase_contribution(_analysis(spark, data_dir))


def purchase_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.purchase_pareto(A.vendor_purchase_contribution(_analysis(spark, data_dir)))


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vendor_concentration(purchase_pareto(spark, data_dir))


def order_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.order_size_buckets(_analysis(spark, data_dir, (
        "VendorNumber", "VendorName", "Brand", "Description", "TotalPurchaseQuantity", "TotalPurchaseDollars")))


def bulk_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bulk_price_effect(order_size_buckets(spark, data_dir))


def unit_price_box_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unit_price_box_by_order_size(order_size_buckets(spark, data_dir))


def slow_moving_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.slow_moving_vendors(_analysis(spark, data_dir))


def total_unsold_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.total_unsold_value(_analysis(spark, data_dir))


def locked_capital_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.locked_capital_vendors(_analysis(spark, data_dir))


def quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sales_thresholds_long(_analysis(spark, data_dir, ("TotalSalesDollars", "ProfitMargin")))


def top_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_frequencies(_analysis(spark, data_dir), "Description")


# ---------------------------------------------------------------- profiling and inference

def summary_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.null_counts(raw_vendor_summary(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir, RAW_TABLES)
    parts = [P.table_null_profile(name, df) for name, df in tables.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(select_numeric(_summary(spark, data_dir, materialize=True)))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.histogram(_analysis(spark, data_dir), SUMMARY_NUMERIC_COLUMNS)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.density_curve(_analysis(spark, data_dir), SUMMARY_NUMERIC_COLUMNS)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.box_statistics(_summary(spark, data_dir, materialize=True), SUMMARY_NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(_analysis(spark, data_dir), SUMMARY_NUMERIC_COLUMNS)


def sales_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.sales_cohorts(_analysis(spark, data_dir, (
        "VendorNumber", "VendorName", "Brand", "TotalSalesDollars", "ProfitMargin")))


def mean_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.mean_confidence_interval(sales_cohorts(spark, data_dir))


def welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.welch_test(sales_cohorts(spark, data_dir))


# ---------------------------------------------------------------- classification

def vendor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.vendor_features(C.training_rows(_summary(spark, data_dir)))


def vendor_performance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.performance_labels(C.vendor_features(C.training_rows(_summary(spark, data_dir, materialize=True))))


def labelled_split(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled vendors and their train/test split, both checkpointed since
    training, scoring and reporting all read them."""
    labelled = checkpointed(C.performance_labels(C.vendor_features(C.training_rows(summary))))
    split = checkpointed(C.stratified_split(labelled))
    return labelled, split


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stratified_split(vendor_performance_labels(spark, data_dir))


def vendor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.vendor_segments(vendor_performance_labels(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.balanced_weights(stratified_split(spark, data_dir))


def fit_vendor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled, split = labelled_split(_summary(spark, data_dir, materialize=True))
    return C.feature_importances(C.fit_vendor_classifier(labelled, split))


def _scored(summary: DataFrame):
    labelled, split = labelled_split(summary)
    model = C.fit_vendor_classifier(labelled, split)
    return labelled, checkpointed(C.score_vendors(model, labelled, split))


def score_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(_summary(spark, data_dir, materialize=True))[1]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classification_metrics(score_vendors(spark, data_dir))


def classify_vendors(summary: DataFrame, export_dir: str) -> DataFrame:
    """Label, split, train, score; export the scored vendors and the
    held-out quality report as headed CSVs."""
    labelled, scored = _scored(summary)
    result = C.vendor_classification(labelled, scored)
    csv_export(result, f"{export_dir}/vendor_classification", order=[F.col("VendorNumber"), F.col("VendorName")])
    csv_export(C.classification_metrics(scored), f"{export_dir}/classification_report")
    return result


def vendor_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_vendors(_summary(spark, data_dir, materialize=True), out_dir(spark, data_dir))


# ---------------------------------------------------------------- exploration, quality, approximate

def vendor_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.vendor_drilldown(read_raw(spark, data_dir, "purchases"), DRILLDOWN_VENDOR)


def vendor_purchases_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.vendor_purchases_by_price(read_raw(spark, data_dir, "purchases"), DRILLDOWN_VENDOR)


def vendor_sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.vendor_sales_by_brand(read_raw(spark, data_dir, "store_sales"), DRILLDOWN_VENDOR)


def purchase_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the set-aside purchase lines with their reason to the quarantine
    table and the others, unchanged, to the table of accepted lines; report
    rows and dollars per reason."""
    classified = Q.classify_purchase_lines(read_raw(spark, data_dir, "purchases"))
    replace_table(Q.quarantined_lines(classified), QUARANTINE_TABLE)
    replace_table(Q.accepted_lines(classified), ACCEPTED_TABLE)
    return Q.quarantine_report(classified)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_row_report(read_tables(spark, data_dir, tuple(Q.NATURAL_KEYS)))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_counts(read_raw(spark, data_dir, "store_sales"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_sales_quantiles(read_raw(spark, data_dir, "store_sales"))


def approx_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_top_brands(read_raw(spark, data_dir, "store_sales"))


def vendor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("purchase_prices", "vendor_invoice", "store_sales"))
    return E.vendor_records(*t.values(), DRILLDOWN_VENDOR)


# ---------------------------------------------------------------- procurement and trends

def brand_vendor_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.brand_vendor_costs(read_raw(spark, data_dir, "purchases"))


def purchase_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.purchase_cost_changes(read_raw(spark, data_dir, "purchases"))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.invoice_reconciliation(read_raw(spark, data_dir, "purchases"), read_raw(spark, data_dir, "vendor_invoice"))


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, ("begin_inventory", "purchases", "store_sales", "end_inventory"))
    return B.stock_reconciliation(*t.values(), YEAR_START, YEAR_END)


def reorder_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.reorder_recommendations(read_raw(spark, data_dir, "store_sales"),
                                     read_raw(spark, data_dir, "end_inventory"), YEAR_END)


def vendor_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.vendor_monthly_sales(read_raw(spark, data_dir, "store_sales"))


def vendor_performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.vendor_performance_trend(read_raw(spark, data_dir, "purchases"), read_raw(spark, data_dir, "store_sales"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next January's demand, and December's forecast beside what was sold."""
    sales = read_raw(spark, data_dir, "store_sales")
    return (T.demand_forecast(sales, "2025-12-01", held_out=True)
            .unionByName(T.demand_forecast(sales, NEXT_YEAR)))


def scaled_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.scaled_brands(checkpointed(brand_segments(spark, data_dir)))


def profit_filter_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.filter_histogram(_summary(spark, data_dir, materialize=True), A.profitable(), SUMMARY_NUMERIC_COLUMNS)


def cohort_margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cohort_distribution(checkpointed(sales_cohorts(spark, data_dir)))


# ---------------------------------------------------------------- whole chain

def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw tables, build and publish the summary from the stored
    tables, classify vendors from the stored summary and write the dashboard
    extracts; report each output with its row count, counted from what was
    written.  Stages run in order and the first failure stops the chain.
    Every output is replaced whole, so a rerun gives the same result.

    The tables are kept in the database ``REFRESH_DATABASE``: other jobs that load
    the raw tables meanwhile cannot replace files that a later stage still reads."""
    export_dir = out_dir(spark, data_dir)
    census = _ingest(spark, data_dir, prefix=qualified(spark, "", REFRESH_DATABASE))
    stored = {name: spark.table(f"{REFRESH_DATABASE}.{name}") for name in RAW_TABLES}
    summary = publish_summary(summary_of(stored), export_dir, f"{REFRESH_DATABASE}.{SUMMARY_TABLE}")
    classify_vendors(summary, export_dir)
    write_dashboard_extracts(summary, stored["end_inventory"], export_dir)
    counts = [census.select(F.col("table_name").alias("output_name"), "row_count"),
              summary.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(SUMMARY_TABLE).alias("output_name"),
                                                                        "row_count")]
    for name in ("vendor_classification",) + DASHBOARD_EXTRACTS:
        counts.append(csv_scan(spark, f"{export_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("output_name"), "row_count"))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    # Counted now, so that the report outlasts the next refresh.
    return checkpointed(result)


# ---------------------------------------------------------------- slices, profit and stock

def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.dashboard_slices(read_raw(spark, data_dir, "purchases"), read_raw(spark, data_dir, "store_sales"))


def net_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.net_profitability(*[read_raw(spark, data_dir, t) for t in ("purchases", "store_sales", "vendor_invoice")])


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.summary_reconciliation(_summary(spark, data_dir), read_raw(spark, data_dir, "purchases"), read_raw(spark, data_dir, "store_sales"))


def closing_stock_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.closing_stock_cost(read_raw(spark, data_dir, "purchases"), read_raw(spark, data_dir, "end_inventory"), YEAR_END)


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers that cover 30 days of the demand of the last 90."""
    return K.stock_transfers(read_raw(spark, data_dir, "store_sales"), read_raw(spark, data_dir, "end_inventory"), "2025-10-03", YEAR_END)


def vendor_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.vendor_delivery_times(read_raw(spark, data_dir, "purchases"))


def report_from_sql(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The result of the SQL file ``path`` over the raw tables and the summary,
    which are stored in the catalog first; fractions are rounded to two places."""
    if not Path(path).is_file():
        raise FileNotFoundError(path)
    _ingest(spark, data_dir)
    replace_table(_summary(spark, data_dir), SUMMARY_TABLE)
    return round_columns(run_sql(spark, Path(path).read_text(encoding="utf-8")))


def sql_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors by the value of their closing stock, as the SQL file states it."""
    return report_from_sql(spark, data_dir, str(Path(__file__).parent / "reports" / "overstocked_vendors.sql"))


def raw_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of each raw table, in the order of its columns, as JSON."""
    return reduce(DataFrame.unionByName, [
        preview(rows, 5, rows.columns).select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("record"))
        for name, rows in read_tables(spark, data_dir).items()])
