"""Vendor segments against their definition, worked out with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from shelfwise.operators.segments import vendor_segments

SCHEMA = ("VendorNumber long, VendorName string, ProfitMargin double, TotalSalesDollars double, "
          "TotalPurchaseDollars double, StockTurnover double, VendorCategory string")


def spread(points: np.ndarray, groups: np.ndarray) -> float:
    return sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in set(groups))


def test_no_vendors(spark):
    found = vendor_segments(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and found.columns[-1] == "segment"
