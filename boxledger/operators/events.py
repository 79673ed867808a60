"""Clean and count dated device events, which are often duplicated or spurious.

An event is a nullable date column. ``tiebreakers`` are the columns that order rows with equal
dates. They should define a total order, or the result depends on the order Spark reads the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    nullif,
    when,
)

from boxledger.operators.measures import NextRow, PreviousRow, RunningMin
from boxledger.operators.series import SkewedKeys, add_window_measures

# Values of the ``cleared_by`` column added by :func:`clear_spurious_events`.
REPEATED = "repeated"
COUNTER_ROSE = "counter_rose"


def null_if_equal(df: DataFrame, event_col: str, other_col: str) -> DataFrame:
    """Set ``event_col`` to null where it equals ``other_col``."""
    return df.withColumn(event_col, nullif(event_col, other_col))


def is_reversed(event_col: str, reversal_col: str, max_days: Column | int) -> Column:
    """Return whether ``reversal_col`` is 0 to ``max_days`` days after the event. Never null."""
    return datediff(reversal_col, event_col).between(0, max_days).eqNullSafe(True)


def clear_reversed_event(
    df: DataFrame, event_col: str, reversal_col: str, max_days: Column | int
) -> DataFrame:
    """Set ``event_col`` to null where ``reversal_col`` reverses it within ``max_days``."""
    return df.withColumn(
        event_col, when(~is_reversed(event_col, reversal_col, max_days), col(event_col))
    )


def flag_event(df: DataFrame, event_col: str, output_col: str) -> DataFrame:
    """Add an indicator column that is 1 where ``event_col`` is non-null and 0 otherwise."""
    return df.withColumn(output_col, col(event_col).isNotNull().cast("int"))


def clear_spurious_events(
    df: DataFrame,
    keys: Sequence[str],
    event_col: str,
    tiebreakers: Sequence[str],
    within_days: Column | int | None = None,
    counter: str | None = None,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Null out spurious events by comparing each row with the previous one in ``event_col`` order.

    With ``within_days``, an event at most that many days after the previous one is a duplicate.
    With ``counter``, an event is a false positive if the counter increased since the previous row,
    because activity continued. Both rules use the previous row's original values, so clearing does
    not cascade. The added ``cleared_by`` column records the first rule that matched.
    """
    lag_cols = [event_col, counter] if counter else [event_col]
    with_previous = add_window_measures(
        df, keys, [event_col, *tiebreakers], crowded, previous=PreviousRow(*lag_cols)
    )
    previous = col("previous")
    is_duplicate = datediff(event_col, previous[event_col]) <= lit(within_days)
    counter_increased = col(counter) > previous[counter] if counter else lit(False)
    reason = when(is_duplicate, REPEATED).when(
        col(event_col).isNotNull() & counter_increased, COUNTER_ROSE
    )
    return with_previous.withColumns(
        {"cleared_by": reason, event_col: when(reason.isNull(), col(event_col))}
    ).drop("previous")


def apply_running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column: str,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Replace ``column`` with its running minimum per key by ``order_col`` (nulls first, with ties)."""
    return add_window_measures(
        df, keys, [order_col], crowded, **{column: RunningMin(column, by=[order_col])}
    )


def add_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    column: str,
    output_col: str,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Add the next value of ``column`` per key, ordered by ``order_cols``; null on the last row."""
    with_next = add_window_measures(
        df, keys, order_cols, crowded, **{output_col: NextRow(column)}
    )
    return with_next.withColumn(output_col, col(output_col)[column])


def null_if_equals_next(
    df: DataFrame,
    keys: Sequence[str],
    event_col: str,
    start_col: str,
    tiebreakers: Sequence[str],
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Null out events equal to the next row's ``start_col``, ordered by start and event date."""
    with_next = add_next_value(
        df,
        keys,
        [start_col, event_col, *tiebreakers],
        start_col,
        "_next_start",
        crowded,
    )
    return null_if_equal(with_next, event_col, "_next_start").drop("_next_start")


def count_events(
    df: DataFrame, keys: Sequence[str], event_col: str, output_col: str
) -> DataFrame:
    """Count distinct event dates per key, omitting keys with no events."""
    events = df.where(col(event_col).isNotNull())
    return events.groupBy(*keys).agg(count_distinct(event_col).alias(output_col))


def count_spaced_events(
    df: DataFrame, keys: Sequence[str], event_col: str, within_days: int
) -> DataFrame:
    """Count events per key, before and after deduplication.

    An event at most ``within_days`` after the previous one is a duplicate. Only one event per day
    can be kept, so pre-aggregating by date limits each window partition to one row per day.
    """
    daily_counts = (
        df.where(col(event_col).isNotNull()).groupBy(*keys, event_col).count()
    )
    gap_days = datediff(
        event_col, lag(event_col).over(Window.partitionBy(*keys).orderBy(event_col))
    )
    marked = daily_counts.withColumn(
        "kept", when(gap_days <= within_days, None).otherwise(col(event_col))
    )
    return marked.groupBy(*keys).agg(
        F.sum("count").alias("n_events"),
        count("kept").alias("n_kept"),
        F.min("kept").alias("first_kept"),
        F.max("kept").alias("last_kept"),
    )
