"""Column builders shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode space separators and the ASCII
# information separators included (the characters Python's str.strip removes).
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"

# Text that denotes a plain decimal number: optional sign, digits, optional point.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c) -> Column:
    return col_(c).cast("double")


def guarded_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; 0 when the divisor is 0 or missing."""
    return F.coalesce(F.try_divide(as_double(numerator), as_double(denominator)), F.lit(0.0))


def unguarded_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; NULL (never infinite) for a 0 divisor."""
    den = as_double(denominator)
    return F.when(den != 0, as_double(numerator) / den)


def gross_profit(sales="TotalSalesDollars", purchases="TotalPurchaseDollars") -> Column:
    """Sales dollars minus purchase dollars; freight and tax are not deducted."""
    return col_(sales) - col_(purchases)


def profit_margin(profit="GrossProfit", sales="TotalSalesDollars") -> Column:
    """Profit as a percent of sales, 0 when there are no sales."""
    return guarded_ratio(profit, sales) * F.lit(100.0)


def stock_turnover(sold="TotalSalesQuantity", bought="TotalPurchaseQuantity") -> Column:
    """Units sold per unit bought; may exceed 1; 0 when nothing was bought."""
    return guarded_ratio(sold, bought)


def sales_to_purchase_ratio(sales="TotalSalesDollars", purchases="TotalPurchaseDollars") -> Column:
    return guarded_ratio(sales, purchases)


def numeric_text(c) -> Column:
    """The number a text denotes (plain decimal digits, optional sign and
    point), else NULL.  Strings such as ``'750d'`` or ``'NaN'`` are not numbers."""
    s = col_(c)
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double"))


def strip_text(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def round9(c) -> Column:
    """Round a mean of doubles to 9 places before it is compared or ranked,
    so that summation-order noise cannot decide a tie."""
    return F.round(as_double(c), 9)


def millions_half_even(amount) -> Column:
    """A money amount in millions, rounded to 2 places with halves to even,
    computed on the exact decimal value."""
    return (F.bround(col_(amount).cast("decimal(38,2)"), -4) / F.lit(1000000)).cast("double")


def _fixed2(c) -> Column:
    """Render a value already rounded to 2 places with exactly 2 decimals."""
    return col_(c).cast("decimal(38,2)").cast("string")


def compact_amount(amount) -> Column:
    """Display text: ``1.23M`` from one million, ``1.23K`` from one thousand,
    else the plain amount with 2 decimals.  Negatives are never shortened.
    Two-place rounding is half to even on the exact decimal value."""
    a = col_(amount).cast("decimal(38,2)")
    return (
        F.when(a >= 1000000, F.concat(_fixed2(F.bround(a, -4) / F.lit(1000000)), F.lit("M")))
        .when(a >= 1000, F.concat(_fixed2(F.bround(a, -1) / F.lit(1000)), F.lit("K")))
        .otherwise(_fixed2(a))
    )


def money_label(amount) -> Column:
    """``$12.35M``: an amount in millions with 2 decimals, halves away from zero;
    a missing amount shows as 0."""
    a = F.coalesce(col_(amount).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    return F.concat(F.lit("$"), _fixed2(F.round(a, -4) / F.lit(1000000)), F.lit("M"))


def fixed_label(value, suffix: str = "") -> Column:
    """A double with 2 decimals (halves away from zero) and an optional suffix;
    a missing value shows as 0."""
    v = F.coalesce(as_double(value), F.lit(0.0))
    return F.concat(_fixed2(F.round(v, 2)), F.lit(suffix))
