"""Banding and binning expressions. The two banding functions differ in their inclusive edge and null handling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, floor, lit, nullif, when

from yeartwo.functions.numeric import round_half_even


def band_left_closed(
    value: Column, cut_points: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label ``[a, b)`` bands defined by interior cut points. The last band is the default, including for nulls."""
    band = lit(labels[-1])
    for cut_point, label in reversed(list(zip(cut_points, labels[:-1], strict=True))):
        band = when(value < cut_point, label).otherwise(band)
    return band


def band_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label ``(a, b]`` bands. Return null for null or out-of-range values."""
    band = when(value <= edges[0], lit(None).cast("string"))
    for edge, label in zip(edges[1:], labels, strict=True):
        band = band.when(value <= edge, label)
    return band


def ordinal(label: Column, labels: Sequence[str]) -> Column:
    """Return the one-based position of ``label`` in ``labels``, or null if it is not found."""
    return nullif(array_position(lit(list(labels)), label), lit(0)).cast("int")


def fixed_width_bin(value: Column, width: float) -> Column:
    """Return the index ``k`` of the ``[k * width, (k + 1) * width)`` bin containing the value.

    The quotient is rounded before it is floored, because 0.3 / 0.1 is just under 3 as a double.
    """
    return floor(round_half_even(value / width, 12)).cast("int")


def threshold_flag(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (probability >= threshold).cast("int")
