"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    extract,
    format_string,
    lit,
    month,
    trunc,
    weekofyear,
    year,
)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(day) * 12 + month(day) - 1


def iso_week(day: Column | str) -> Column:
    """Format a date as its ISO week-year and week, e.g. 2025-W07."""
    return format_string("%04d-W%02d", extract(lit("yearofweek"), day), weekofyear(day))


def epoch_seconds(moment: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to exact decimal seconds since 1970-01-01 00:00."""
    return (moment - expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("decimal(18,6)")
