"""Student's t distribution as vectorized Column functions.

Statistical tests reduce the data to a few moments in Spark; what is left is
one distribution lookup per result row.  These Pandas UDFs evaluate it with
NumPy: the CDF by integrating the density numerically, and the quantile by
bisection on the CDF.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship these helpers by value with the UDFs, so Python workers need no
    # installed copy of this package.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

# Points and weights of the substitution s = exp(pi/2 sinh(u)), which turns an
# integral from 0 to infinity into a sum over evenly spaced u.
_STEP = 1 / 64
_U = np.arange(-4.5, 4.5 + _STEP, _STEP)
_POINTS = np.exp(np.pi / 2 * np.sinh(_U))
_WEIGHTS = _STEP * np.pi / 2 * np.cosh(_U) * _POINTS


def _tail(t: float, dof: float) -> float:
    """Integral of the density from ``t`` to infinity, up to a constant factor."""
    return float(np.sum(_WEIGHTS * np.exp(-(dof + 1) / 2 * np.log1p((t + _POINTS) ** 2 / dof))))


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom: the part
    of the area under the density that lies beyond |t|."""
    if t is None or dof is None or not np.isfinite(t) or not (dof > 0):
        return float("nan")
    return min(1.0, _tail(abs(t), dof) / _tail(0.0, dof))


def t_cdf(t: float, dof: float) -> float:
    tail = 0.5 * t_two_sided_p(t, dof)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, dof: float) -> float:
    """The t value with CDF ``p`` (bisection to double precision)."""
    if p is None or dof is None or not (0.0 < p < 1.0) or not (dof > 0):
        return float("nan")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    target = p if upper else 1.0 - p
    lo, hi = 0.0, 1.0
    while t_cdf(hi, dof) < target:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, dof) < target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    value = 0.5 * (lo + hi)
    return value if upper else -value


@F.pandas_udf(DoubleType())
def _t_quantile_udf(p: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_quantile(a, b) if pd.notna(a) and pd.notna(b) else np.nan for a, b in zip(p, dof)],
                     dtype="float64")


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else np.nan for a, b in zip(t, dof)],
                     dtype="float64")


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def t_quantile_col(p, dof) -> Column:
    """Column: Student t quantile at probability ``p`` (NULL where undefined)."""
    return _nan_to_null(_t_quantile_udf(F.lit(p).cast("double") if not isinstance(p, Column) else p.cast("double"),
                                        dof.cast("double")))


def t_two_sided_p_col(t: Column, dof: Column) -> Column:
    """Column: two-sided p-value of ``t`` at ``dof`` degrees of freedom."""
    return _nan_to_null(_t_two_sided_udf(t.cast("double"), dof.cast("double")))
