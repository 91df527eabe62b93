"""Declared schemas of the raw tables and column orders of the main outputs."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_L, _S, _D, _F = T.LongType(), T.StringType(), T.DateType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchases": _schema(
        ("InventoryId", _S), ("Store", _L), ("Brand", _L), ("Description", _S), ("Size", _S),
        ("VendorNumber", _L), ("VendorName", _S), ("PONumber", _L), ("PODate", _D),
        ("ReceivingDate", _D), ("InvoiceDate", _D), ("PayDate", _D), ("PurchasePrice", MONEY),
        ("Quantity", _L), ("Dollars", MONEY), ("Classification", _L),
    ),
    "purchase_prices": _schema(
        ("Brand", _L), ("Description", _S), ("Price", MONEY), ("Size", _S), ("Volume", _S),
        ("Classification", _L), ("PurchasePrice", MONEY), ("VendorNumber", _L), ("VendorName", _S),
    ),
    "vendor_invoice": _schema(
        ("VendorNumber", _L), ("VendorName", _S), ("InvoiceDate", _D), ("PONumber", _L),
        ("PODate", _D), ("PayDate", _D), ("Quantity", _L), ("Dollars", MONEY), ("Freight", MONEY),
        ("Approval", _S),
    ),
    "store_sales": _schema(
        ("InventoryId", _S), ("Store", _L), ("Brand", _L), ("Description", _S), ("Size", _S),
        ("SalesQuantity", _L), ("SalesDollars", MONEY), ("SalesPrice", MONEY), ("SalesDate", _D),
        ("Volume", _F), ("Classification", _L), ("ExciseTax", MONEY), ("VendorNo", _L),
        ("VendorName", _S),
    ),
    "end_inventory": _schema(
        ("InventoryId", _S), ("Store", _L), ("City", _S), ("Brand", _L), ("Description", _S),
        ("Size", _S), ("onHand", _L), ("Price", MONEY), ("endDate", _D),
    ),
    "begin_inventory": _schema(
        ("InventoryId", _S), ("Store", _L), ("City", _S), ("Brand", _L), ("Description", _S),
        ("Size", _S), ("onHand", _L), ("Price", MONEY), ("startDate", _D),
    ),
}

# The six raw tables in the order the census and ingest report them.
RAW_TABLES: tuple[str, ...] = (
    "purchases", "purchase_prices", "vendor_invoice", "store_sales", "end_inventory", "begin_inventory",
)

# Group keys of one raw summary row.
SUMMARY_KEYS = [
    "VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "ActualPrice", "Volume",
]

RAW_SUMMARY_COLUMNS = SUMMARY_KEYS + [
    "TotalPurchaseQuantity", "TotalPurchaseDollars", "TotalSalesQuantity", "TotalSalesDollars",
    "TotalSalesPrice", "TotalExciseTax", "FreightCost",
]

SUMMARY_COLUMNS = RAW_SUMMARY_COLUMNS + [
    "GrossProfit", "ProfitMargin", "StockTurnover", "SalesToPurchaseRatio",
]

DASHBOARD_COLUMNS = SUMMARY_COLUMNS + ["EndingInventoryUnits", "UnsoldCapital"]

# Numeric columns of the cleaned summary (ids included), in column order.
SUMMARY_NUMERIC_COLUMNS = [c for c in SUMMARY_COLUMNS if c not in ("VendorName", "Description")]

# Declared types of the dashboard CSV extract when it is loaded back.
DASHBOARD_LOAD_TYPES: dict[str, T.DataType] = {
    c: (_L if c in ("VendorNumber", "Brand", "TotalPurchaseQuantity", "TotalSalesQuantity",
                    "EndingInventoryUnits")
        else _S if c in ("VendorName", "Description") else _F)
    for c in DASHBOARD_COLUMNS
}
