"""Column expressions for sensor measures, units and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel texts of the station feed: 'M' is missing, 'T' is a trace amount.
SENTINELS = ("M", "T")

# Unit conversions applied to the repaired station measures.
KNOTS_TO_KMH = 1.852
INCHES_TO_CM = 2.54
MILES_TO_KM = 1.609344


def parse_measure(text: Column, sentinels=SENTINELS) -> Column:
    """A measure as a double: sentinels and any non-numeric text become NULL."""
    return F.when(~text.isin(*sentinels), text).try_cast("double")


def is_missing(text: Column, sentinels=SENTINELS) -> Column:
    """True when the measure is NULL, a sentinel or not a number."""
    return parse_measure(text, sentinels).isNull()


def fahrenheit_to_celsius(c: Column) -> Column:
    return (c - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den``; NULL when the divisor is zero or missing."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if scale == 1.0 else ratio * F.lit(float(scale))


def within(value: Column, lo: float, hi: float) -> Column:
    """The value when it lies in ``[lo, hi]``, else NULL."""
    return F.when(value.between(lo, hi), value)
