"""Lenient number parsing, clipping and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Theta sketches are exact up to 2^14 distinct values and have a standard error of 0.8% above that.
_HLL_LG_CONFIG_K = 14

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to `[low, high]`. Unlike `greatest` and `least`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def coerce_int(text: Column, low: int, high: int) -> Column:
    """Parse a decimal string, clip it and truncate it to an int. Null, invalid or non-finite input is treated as 0."""
    parsed = F.regexp_substr(text, F.lit(_DECIMAL_PATTERN)).try_cast("double")
    finite_value = F.when(F.abs(parsed) < float("inf"), parsed).otherwise(0.0)
    return F.least(F.greatest(finite_value, F.lit(low)), F.lit(high)).cast("int")


def plain_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Other strings, such as `12.0` or `+7`, return null."""
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def round_half_even(value: Column, places: int) -> Column:
    """Round the scaled double with ties to even, matching NumPy. `bround` rounds the decimal representation instead."""
    scale = 10.0**places
    return F.rint(value * scale) / scale


def rounded_ratio(
    numerator: Column, denominator: Column, factor: float, places: int
) -> Column:
    """Return `numerator / denominator * factor` rounded half to even, or null if the denominator is 0."""
    return round_half_even(F.try_divide(numerator, denominator) * factor, places)


def is_below(value: Column, limit: Column | float) -> Column:
    """Return `value < limit`, or false if either operand is null."""
    return F.coalesce(value < limit, F.lit(False))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def distinct_sketch(value: Column) -> Column:
    """Aggregate distinct values into a bounded-size Theta sketch. Duplicates and row order do not affect it."""
    return F.theta_sketch_agg(value, _HLL_LG_CONFIG_K)


def merged_distinct_count(sketch: Column) -> Column:
    """Union the Theta sketches in a group and return the approximate distinct count."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _HLL_LG_CONFIG_K))
