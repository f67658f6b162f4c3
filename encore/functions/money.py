"""Exact money arithmetic.

Money is DECIMAL(10,2).  Sums are reported as DECIMAL(38,2), and every ratio
is computed in integers and rounded half away from zero, so results never
depend on floating point and a zero divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,2)"
# Inputs to exact_ratio may carry at most this many decimal places.
_INPUT_PLACES = 2


def line_revenue(unit_price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """``unit_price x quantity`` as DECIMAL(21,2); NULL when the price is NULL."""
    price = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * qty


def money_sum(col: str | Column) -> Column:
    """``sum`` of a money column, typed DECIMAL(38,2); NULL when all inputs are NULL."""
    return F.sum(col).cast(SUM_TYPE)


def money_sum_or_zero(col: str | Column) -> Column:
    """``sum`` of a money column, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_TYPE)


def _as_hundredths(col: Column) -> Column:
    return (col.cast("decimal(38,2)") * F.lit(10 ** _INPUT_PLACES)).cast("decimal(38,0)")


def exact_ratio(num: str | Column, den: str | Column, places: int = 2, times: int = 1) -> Column:
    """``times x num / den`` rounded half away from zero to ``places`` decimals.

    Both operands are scaled to integers and divided with integral division,
    so the rounding is exact.  The scaled quotient ``ratio x 10^places`` must
    fit in a BIGINT (about 9.2e18), which ANSI mode enforces with an error
    rather than a wrong value.  NULL when either operand is NULL or the divisor
    is zero.  The result is DECIMAL(38, places).
    """
    if not 0 <= places <= 6:
        raise ValueError("places must lie between 0 and 6")
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    a = _as_hundredths(n) * F.lit(times)
    b = _as_hundredths(d)
    two_b = F.abs(b) * F.lit(2)
    q = F.call_function("div", F.abs(a) * F.lit(2 * 10 ** places) + F.abs(b), two_b)
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -q).otherwise(q).cast("decimal(38,0)")
    value = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(b != 0, value)


def percent(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``100 x num / den``, exact, rounded half up to ``places``."""
    return exact_ratio(num, den, places, times=100)


def exact_mean(col: str | Column, places: int = 2) -> Column:
    """Mean of the non-NULL values, exact, rounded half up (aggregate expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_ratio(F.sum(c), F.count(c), places)
