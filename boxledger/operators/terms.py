"""Operators for fixed-length terms that an event can terminate early."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, least, when


def is_nominal_term(
    start_col: Column | str, end_col: Column | str, allowed_days: Sequence[int]
) -> Column:
    """Check whether the term length is one of ``allowed_days``."""
    return datediff(end_col, start_col).isin(*allowed_days)


def filter_valid_terms(
    df: DataFrame,
    join_date_col: str,
    start_col: str,
    end_col: str,
    allowed_days: Sequence[int],
) -> DataFrame:
    """Keep terms of an allowed length that start on or after the join date."""
    return df.where(
        is_nominal_term(start_col, end_col, allowed_days)
        & (col(join_date_col) <= col(start_col))
    )


def term_days(start_col: str, end_col: str, allowed_days: Sequence[int]) -> Column:
    """Return the term length in days, or null if it is not one of ``allowed_days``."""
    return when(
        is_nominal_term(start_col, end_col, allowed_days), datediff(end_col, start_col)
    )


def service_days(
    start_col: str, end_col: str, event_col: str, next_start_col: str
) -> Column:
    """Return the number of confirmed service days in a term.

    If there is an event, count the days up to it. An event after the end counts as the full term,
    and one before the start gives a negative count. With no event, return the full term if the next
    term starts after this one ends, and 0 otherwise.
    """
    term_length = datediff(end_col, start_col)
    return (
        when(
            col(event_col).isNotNull(),
            least(datediff(event_col, start_col), term_length),
        )
        .when(col(next_start_col) > col(end_col), term_length)
        .otherwise(0)
        .cast("long")
    )


def completion_ratio(days_served: Column, term_length: Column) -> Column:
    """Return service days as a fraction of the term, rounded to two decimal places."""
    return F.round(days_served / term_length, 2)


def merge_term_rows(
    df: DataFrame, keys: Sequence[str], service_days_col: str
) -> DataFrame:
    """Aggregate to one row per term with its service days.

    All rows of a term have the same value, except that unconfirmed rows have 0. Taking the maximum
    is safe: a negative value comes from an event, which is part of the key, so it is never grouped
    with such a 0.
    """
    return df.groupBy(*keys).agg(F.max(service_days_col).alias(service_days_col))


def count_terms(
    df: DataFrame,
    keys: Sequence[str],
    term_cols: Sequence[str],
    event_col: str,
    output_col: str,
) -> DataFrame:
    """Count the distinct terms seen without an event per key, omitting keys that have none."""
    no_event_df = df.where(col(event_col).isNull())
    return no_event_df.groupBy(*keys).agg(
        count_distinct(*term_cols).cast("int").alias(output_col)
    )
