"""The summary, dashboard and KPI rules on a small hand-built case.

The vendors, brands and amounts below are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import dashboard as D
from shelfwise.operators import summary as S
from shelfwise.schemas import RAW_SCHEMAS
from shelfwise.sources.tables import conform

PRICES = [(1, 10, "15.00", "750"), (1, 11, "8.00", "Unknown"), (2, 12, "30.00", "1000"), (2, 13, "5.00", "50"),
          (3, 14, "20.00", "375")]
PURCHASES = [(1, "Acme  ", 10, "Gin", "10.00", 6, "60.00"), (1, "Acme  ", 10, "Gin", "10.00", 4, "40.00"),
             (1, "Acme  ", 11, "Rum", "5.00", 8, "40.00"), (2, "Birch, Ltd", 12, "Port ", "20.00", 2, "40.00"),
             (2, "Birch, Ltd", 13, "Sample", "0.00", 5, "0.00"), (2, "Birch, Ltd", 99, "Unlisted", "7.00", 1, "7.00"),
             (3, "Cedar", 14, "Gin", "10.00", 3, "30.00"), (3, "Cedar Group", 14, "Gin", "10.00", 1, "10.00")]
SALES = [(1, 10, 5, "75.00", "15.00", "0.50"), (1, 10, 3, "45.00", "15.00", "0.30"),
         (2, 12, 4, "120.00", "30.00", "0.40"), (3, 14, 2, "40.00", "20.00", "0.20"), (9, 77, 1, "9.00", "9.00", "0.10")]
INVOICES = [(1, "3.00"), (1, "2.00"), (3, "1.50")]
INVENTORY = [(10, "Gin", 2, "15.00"), (11, "Rum", 8, "8.00"), (12, "Port ", 1, "30.00"), (14, "Gin", 2, "20.00")]


def _frame(spark, table, names, rows):
    schema = RAW_SCHEMAS[table]
    text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                                 ", ".join(f"{n} string" for n in names))
    return conform(text, schema)


@pytest.fixture()
def tables(spark):
    def build(prices=PRICES, purchases=PURCHASES, sales=SALES):
        return {
            "purchase_prices": _frame(spark, "purchase_prices", ["VendorNumber", "Brand", "Price", "Volume"], prices),
            "purchases": _frame(spark, "purchases", ["VendorNumber", "VendorName", "Brand", "Description",
                                                     "PurchasePrice", "Quantity", "Dollars"], purchases),
            "store_sales": _frame(spark, "store_sales", ["VendorNo", "Brand", "SalesQuantity", "SalesDollars",
                                                         "SalesPrice", "ExciseTax"], sales),
            "vendor_invoice": _frame(spark, "vendor_invoice", ["VendorNumber", "Freight"], INVOICES),
            "end_inventory": _frame(spark, "end_inventory", ["Brand", "Description", "onHand", "Price"], INVENTORY),
        }
    return build


def _summary(t):
    return S.vendor_sales_summary(t["purchases"], t["purchase_prices"], t["store_sales"], t["vendor_invoice"])


def _by_name_brand(df):
    return {(r.VendorName, r.Brand): r for r in df.collect()}


def test_summary_rules(tables):
    rows = _by_name_brand(_summary(tables()))
    assert set(rows) == {("Acme", 10), ("Acme", 11), ("Birch, Ltd", 12), ("Cedar", 14), ("Cedar Group", 14)}
    acme10 = rows[("Acme", 10)]
    assert (acme10.TotalPurchaseQuantity, acme10.TotalPurchaseDollars) == (10, Decimal("100.00"))
    assert (acme10.TotalSalesQuantity, acme10.TotalSalesDollars, acme10.TotalSalesPrice) == (8, Decimal("120.00"),
                                                                                            Decimal("30.00"))
    assert acme10.FreightCost == Decimal("5.00") and acme10.GrossProfit == Decimal("20.00")
    assert acme10.ProfitMargin == pytest.approx(16.666666, rel=1e-6)
    assert acme10.StockTurnover == pytest.approx(0.8) and acme10.SalesToPurchaseRatio == pytest.approx(1.2)
    acme11 = rows[("Acme", 11)]
    assert acme11.Volume == 0.0 and acme11.TotalSalesQuantity == 0 and acme11.ProfitMargin == 0.0
    assert acme11.FreightCost == Decimal("5.00") and acme11.GrossProfit == Decimal("-40.00")
    birch = rows[("Birch, Ltd", 12)]
    assert birch.Description == "Port" and birch.FreightCost == Decimal("0.00") and birch.StockTurnover == 2.0
    for name, profit in (("Cedar", "10.00"), ("Cedar Group", "30.00")):
        r = rows[(name, 14)]
        assert r.TotalSalesDollars == Decimal("40.00") and r.GrossProfit == Decimal(profit)
        assert r.FreightCost == Decimal("1.50")


def test_raw_summary_keeps_nulls(tables):
    raw = {(r.VendorName, r.Brand): r for r in S.raw_vendor_summary(
        *(tables()[k] for k in ("purchases", "purchase_prices", "store_sales", "vendor_invoice"))).collect()}
    assert raw[("Acme  ", 11)].TotalSalesDollars is None
    assert raw[("Birch, Ltd", 12)].FreightCost is None
    assert raw[("Acme  ", 11)].Volume == "Unknown"


def test_kpis_and_vendor_unsold_capital(tables):
    t = tables()
    inventory = D.inventory_summary(t["end_inventory"])
    dash = D.dashboard_table(_summary(t), inventory)
    k = D.kpi_summary(dash, inventory).collect()[0]
    assert (k.TotalSales, k.TotalPurchase, k.GrossProfit) == (Decimal("320.00"), Decimal("180.00"), Decimal("140.00"))
    assert k.UnsoldCapital == Decimal("164.00")
    assert k.AverageProfitMargin == pytest.approx(45.833333, rel=1e-6)
    assert k.AverageStockTurnover == pytest.approx(1.366667, rel=1e-5)
    assert (k.VendorCount, k.BrandCount) == (4, 2)
    vendors = {r.VendorName: r for r in D.vendor_summary(dash).collect()}
    assert {n: vendors[n].UnsoldCapital for n in vendors} == {
        "Acme": Decimal("30.00"), "Birch, Ltd": Decimal("0.00"), "Cedar": Decimal("40.00"),
        "Cedar Group": Decimal("40.00")}
    assert sum(r.PurchaseContributionPct for r in vendors.values()) == pytest.approx(100.0)
    assert sum(r.TotalSalesDollars for r in vendors.values()) == k.TotalSales


def test_brand_listed_twice_counts_twice(tables):
    rows = _by_name_brand(_summary(tables(prices=PRICES + [PRICES[0]])))
    assert rows[("Acme", 10)].TotalPurchaseQuantity == 20
    assert rows[("Acme", 10)].TotalPurchaseDollars == Decimal("200.00")


def test_missing_vendor_name_becomes_text_zero(tables):
    purchases = [(v, None if n == "Birch, Ltd" else n, *rest) for v, n, *rest in PURCHASES]
    rows = _by_name_brand(_summary(tables(purchases=purchases)))
    assert ("0", 12) in rows


def test_markup_is_null_for_zero_divisor(spark, tables):
    m = S.markup_summary(_summary(tables())).collect()
    assert all(r.Markup is not None for r in m)
    zero = spark.createDataFrame([(Decimal("5.00"), Decimal("0.00"), 3, 0, Decimal("5.00"))],
                                 "GrossProfit decimal(29,2), TotalPurchaseDollars decimal(28,2), "
                                 "TotalSalesQuantity bigint, TotalPurchaseQuantity bigint, "
                                 "TotalSalesDollars decimal(28,2)")
    for c in S.SUMMARY_KEYS:
        zero = zero.withColumn(c, F.lit(None).cast("string"))
    r = S.markup_summary(zero).collect()[0]
    assert r.Markup is None and r.StockTurnover is None and r.TotalPurchaseRatio is None
