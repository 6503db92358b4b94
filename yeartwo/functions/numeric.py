"""Column expressions for rounding, clamping, ratios and proportions."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    exp,
    greatest,
    isnan,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    try_divide,
    when,
)


def _round_with(
    round_to_integer: Callable[[Column], Column], value: Column, digits: int
) -> Column:
    # Spark's ``round(x, d)`` uses a double's decimal representation, so it rounds 1.005 to 1.01.
    # Published figures scale the double itself, which gives 1.0.
    scale = 10.0 ** abs(digits)
    return (
        round_to_integer(value * scale) / scale
        if digits >= 0
        else round_to_integer(value / scale) * scale
    )


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero, the mode used for reports."""
    return _round_with(F.round, value, digits)


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even, the mode used for scores. ``digits`` may be negative."""
    return _round_with(rint, value, digits)


def percent(fraction: Column, digits: int = 1) -> Column:
    return round_half_away(fraction * 100, digits)


def to_scaled_integer(value: Column, digits: int) -> Column:
    """Convert a value with ``digits`` decimal places to a fixed-point integer, so that sums are exact."""
    return rint(value * 10.0**digits).cast("bigint")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def ratio_or_zero(count: Column, total: Column) -> Column:
    """Return the ratio of a count to its total, or 0 when both are zero."""
    return count / greatest(total, lit(1))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def share(condition: Column) -> Column:
    """Aggregate: return the fraction of rows that meet the condition, treating null as false."""
    return avg(indicator(condition))


def correlation(left: Column, right: Column) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs; null, not an error, if either is constant."""
    denominator = sqrt(regr_sxx(left, right) * regr_syy(left, right))
    return try_divide(regr_sxy(left, right), denominator)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, because Spark sorts NaN above every number rather than treating it as missing."""
    return when(~isnan(value), value)


def to_exact_fraction(number: float) -> Fraction:
    """Convert a decimal parameter to its intended fraction: 0.85 becomes 17/20, not the nearest double."""
    return Fraction(number).limit_denominator(1_000_000)
