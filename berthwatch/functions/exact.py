"""Exact decimal arithmetic on integer columns.

Scores, durations and means are specified with rounding half away from zero
on exact values.  Doubles round some half-cent ties the wrong way, and
Spark's decimal division keeps a limited number of places, so these helpers
work on scaled integers (hundredths, tenths, microseconds) and only turn the
final quotient into a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def round_div(numerator: Column, denominator: Column | int) -> Column:
    """round(n / d) half away from zero, for integral n and positive integral d.

    Uses sign(n) * floor((2|n| + d) / 2d), which never leaves integer
    arithmetic.  Works on long and on decimal(p, 0) columns.
    """
    d = denominator if isinstance(denominator, Column) else F.lit(denominator)
    q = int_div(F.abs(numerator) * 2 + d, d * 2)
    return F.when(numerator < 0, -q).otherwise(q)


def int_div(a: Column, b: Column) -> Column:
    """SQL `div`: integral division, exact for long and decimal(p, 0) inputs."""
    return F.call_function("div", a, b)


def scaled(value: Column, scale: int, precision: int = 12) -> Column:
    """Turn an integer count of 10^-scale units into decimal(precision, scale)."""
    unit = F.lit(10**scale).cast(f"decimal({scale + 1},0)")
    return (value.cast("decimal(38,0)") / unit).cast(f"decimal({precision},{scale})")


def unscaled(value: Column, scale: int) -> Column:
    """Integer count of 10^-scale units in a decimal column with at most that scale."""
    return (value * F.lit(10**scale)).cast("long")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Exact microseconds from start to end, negative when end is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_hundredths_of_hour(micros: Column) -> Column:
    """Hours to two places, rounded half away from zero."""
    return round_div(micros, MICROS_PER_HOUR // 100)


def micros_to_tenths_of_hour(micros: Column) -> Column:
    """Hours to one place, rounded half away from zero."""
    return round_div(micros, MICROS_PER_HOUR // 10)
