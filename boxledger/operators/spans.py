"""Operators for time spans, consecutive runs and gaps.

These operators process each key's distinct rows in a single task. Inputs should have only a few
distinct rows per key and day, so that the date range bounds the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lag,
    least,
    lit,
    sort_array,
    struct,
)

from boxledger.operators.joins import join_null_safe


def cumulative_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window over each key's rows up to and including the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def to_span_boundaries(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Emit two rows per span: ``change`` +1 on its start ``day`` and -1 on its exclusive end."""
    boundaries = [
        struct(col(day_col).alias("day"), lit(change).alias("change"))
        for day_col, change in ((start_col, 1), (end_col, -1))
    ]
    return spans.select(*keys, inline(array(*boundaries)))


def merge_span_boundaries(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the boundaries of each key's merged spans: +1 where one starts and -1 where it ends."""
    daily_changes = boundaries.groupBy(*keys, "day").agg(
        F.sum("change").alias("change")
    )
    open_after = F.sum("change").over(cumulative_window(keys, "day"))
    open_before = open_after - col("change")
    transition = (open_after > 0).cast("int") - (open_before > 0).cast("int")
    return daily_changes.withColumn("change", transition).where(col("change") != 0)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each key's runs of consecutive equal ``value_cols`` from 1, using null-safe equality."""
    current = struct(*value_cols)
    is_same_run = current.eqNullSafe(
        lag(current).over(Window.partitionBy(*keys).orderBy(order_by))
    )
    flagged = df.withColumn(output_col, ~is_same_run)
    return flagged.withColumn(
        output_col,
        count_if(output_col).over(cumulative_window(keys, order_by)).cast("int"),
    )


def sessionize_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column,
    output_col: str,
) -> DataFrame:
    """Assign session IDs per key, grouping spans that overlap or are at most ``max_gap`` apart."""
    preceding = cumulative_window(keys, start_col, end_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = spans.withColumn(
        output_col, col(start_col) > F.max(end_col).over(preceding) + max_gap
    )
    return flagged.withColumn(
        output_col,
        count_if(output_col).over(Window.partitionBy(*keys).orderBy(start_col)),
    )


def find_gaps(
    expected: DataFrame,
    observed: DataFrame,
    keys: Sequence[str],
    day_col: str,
    min_days: int = 1,
) -> DataFrame:
    """Find the maximal runs of expected days with no observation. Key matching is null-safe.

    ``expected`` has one row per key, with an inclusive ``first_day`` and ``last_day``. Rows of
    ``observed`` with the same key and day must be identical. Each result row has a gap's bounds and
    ``n_days``, and the nearest observations on either side as the structs ``before`` and ``after``.
    No date spine is generated, so long periods add no cost.
    """
    observation = struct(
        day_col, *(name for name in observed.columns if name not in (*keys, day_col))
    )
    observed_days = observed.groupBy(*keys).agg(
        sort_array(collect_set(observation)).alias("after")
    )
    shifted = observed_days.withColumn("before", array_insert("after", 1, lit(None)))
    prev_day = col("before")[day_col]
    next_day = col("after")[day_col]
    candidate_gaps = shifted.select(*keys, inline(arrays_zip("before", "after"))).where(
        coalesce(datediff(next_day, prev_day) > min_days, lit(True))
    )
    gaps = join_null_safe(expected, candidate_gaps, keys, "left").withColumns(
        {
            "first_day": greatest("first_day", date_add(prev_day, 1)),
            "last_day": least("last_day", date_sub(next_day, 1)),
        }
    )
    n_days = datediff("last_day", "first_day") + 1
    return gaps.withColumn("n_days", n_days).where(n_days >= min_days)
