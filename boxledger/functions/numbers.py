"""Exact arithmetic on distances.

Distances are decimals inside the library, so that sums don't depend on the order in which tasks
finish and threshold checks are free of floating-point error. They are cast to double on output.
"""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

# Holds the sum of ten counters of up to a billion km each, and still fits a long inside Spark.
KM = "decimal(14,2)"


def sum_columns(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(add, map(col, columns))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def exact_reading(value: Column) -> Column:
    """Round a double's printed value to a two-place decimal. Null for NaN or magnitudes >= 1e9."""
    return when(F.abs(value) < 1e9, value.cast(KM))


def divide_rounded(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two exact numbers, rounding half away from zero to ``places`` decimals.

    Decimal division would round once at its own scale before ``round`` did so again; integer
    division avoids this double rounding. ``denominator`` must be positive.
    """
    scaled_numerator = F.abs(numerator) * (2 * 10**places) + denominator
    magnitude = call_function("div", scaled_numerator, denominator * 2)
    signed = when(numerator < 0, -magnitude).otherwise(magnitude)
    return (signed.cast("decimal(19,0)") / 10**places).cast(f"decimal(19,{places})")
