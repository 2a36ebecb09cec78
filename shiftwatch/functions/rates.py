"""Exact shares, ratios and money rounding as Spark column expressions.

Shares are reported to two decimals, rounded half away from zero.  Rounding a
double quotient can land on the wrong side of a tie, and rounding a decimal
quotient after Spark has already rounded it to six places can too, so shares
are computed from integers: ``round(n / d, 2)`` equals
``floor((200 * n + d) / (2 * d)) / 100`` for ``n >= 0`` and ``d > 0``, and the
floor division is done exactly with ``pmod`` on 38-digit decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
# Money is held as a decimal so sums do not depend on partition order.
MONEY = "decimal(38,8)"


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of integral values, ``b > 0``."""
    a = a.cast(_INT)
    b = b.cast(_INT)
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def ratio(num, den, digits: int = 2) -> Column:
    """``num / den`` of non-negative integers, rounded half up to ``digits``; NULL if ``den`` is 0 or NULL."""
    num = _col(num).cast(_INT)
    den = _col(den).cast(_INT)
    scale = 10**digits
    units = floor_div(num * (2 * scale) + den, den * 2)
    return F.when(den > 0, units.cast("double") / scale)


def pct(n, d) -> Column:
    """``n * 100 / d`` rounded half away from zero to 2 decimals, exactly; NULL when ``d`` is 0."""
    return ratio(_col(n).cast(_INT) * 100, d)


# Means are taken over decimals so they do not depend on the order rows are summed in.
MEAN = "decimal(38,12)"


def mean(c) -> Column:
    """Mean of the non-null values as a decimal, independent of partitioning; NULL if none."""
    return F.avg(_col(c).cast(MEAN))


def round2(c) -> Column:
    """Round a double or decimal half away from zero to 2 decimals, as a double."""
    return F.round(_col(c), 2).cast("double")


def shift_value(charge="charge", hours="shift_hours") -> Column:
    """Value of a shift, ``charge * hours``, as a decimal; NULL if either is NULL."""
    return (_col(charge) * _col(hours)).cast(MONEY)


def money(c) -> Column:
    """A decimal amount rounded half away from zero to cents, as a double."""
    return F.round(_col(c), 2).cast("double")
