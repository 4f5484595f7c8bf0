"""Exact sums and ratios of counts.

Published figures must be free of floating-point error: 201 / 200 rounds to 1.01, although the
nearest double is below 1.005. Flooring and rounding therefore use integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dosetally.functions.columns import ColumnOrName, as_column

_HALF_WORD = 2**32


def wide(value: ColumnOrName) -> Column:
    """Cast to ``decimal(38,0)`` so that products of counts cannot overflow."""
    return as_column(value).cast("decimal(38,0)")


def overflow_safe_sum(value: ColumnOrName) -> Column:
    """Return a group's sum as ``decimal(38,0)`` so that extreme values cannot overflow it.

    The high and low 32-bit halves are summed separately as longs, which is much cheaper per row
    than summing decimals.
    """
    value = as_column(value)
    high_sum = F.sum(F.call_function("div", value, F.lit(_HALF_WORD)))
    return wide(high_sum) * _HALF_WORD + F.sum(value % _HALF_WORD)


def floor_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Floor-divide integers, returning ``decimal(38,0)``. The divisor must be positive."""
    dividend, divisor = wide(dividend), wide(divisor)
    return wide((dividend - F.pmod(dividend, divisor)) / divisor)


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName, places: int) -> Column:
    """Return an integer ratio as a decimal with up to six places, rounding half away from zero.

    The divisor must be positive.
    """
    if not 0 <= places <= 6:
        raise ValueError(f"places must be between 0 and 6, not {places}")
    dividend = wide(dividend)
    divisor = wide(divisor)
    factor = 10**places
    scaled = floor_divide(F.abs(dividend) * (2 * factor) + divisor, divisor * 2)
    return (scaled * F.signum(dividend).cast("int") / factor).cast(
        f"decimal(38,{places})"
    )


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` as a two-place decimal, rounding half away from zero."""
    return rounded_ratio(wide(part) * 100, total, 2)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` as an unrounded double."""
    return as_column(part) * 100.0 / as_column(total)


def share_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total`` as an unrounded double, or null if the total is not positive."""
    total = as_column(total)
    return F.when(total > 0, as_column(part).cast("double") / total.cast("double"))
