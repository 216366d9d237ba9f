"""Exact monetary arithmetic. Sums use decimals, so results are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.columns import MONEY_TYPE


def money_sum(amounts: Column | str) -> Column:
    """Sum amounts or subtotals as ``MONEY_TYPE``; return null if there are no non-null values."""
    return F.sum(amounts).cast(MONEY_TYPE)


def money_sum_or_zero(amounts: Column | str) -> Column:
    """Sum amounts like :func:`money_sum`, but return 0.00 instead of null."""
    return zero_if_null(money_sum(amounts))


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or zero if it is null."""
    return F.coalesce(value, F.lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide amounts or counts without rounding; return null if the divisor is zero.

    Both operands are converted to whole cents, which doubles represent exactly. Equal ratios such
    as 0.10 / 1 and 0.30 / 3 therefore produce the same double and tie in a ranking.
    """
    return F.try_divide(_to_cents(dividend), _to_cents(divisor))


def _to_cents(amount: Column) -> Column:
    return (amount.cast(MONEY_TYPE) * 100).cast("double")
