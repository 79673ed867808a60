"""Compute deltas and running totals from cumulative counters that can reset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from boxledger.functions.numbers import coalesce_zero
from boxledger.operators.measures import PreviousRow, RowNumber, RunningSum
from boxledger.operators.series import (
    SkewedKeys,
    SeriesSpec,
    add_window_measures,
    apply_per_series,
)
from boxledger.scheme import COUNTER_NOISE_KM


def counter_change(value_col: str) -> Column:
    """Return ``value_col`` minus the same field of the ``previous`` struct (0 if null)."""
    return col(value_col) - coalesce_zero(col("previous")[value_col])


def is_restart(value_col: str, noise: float = COUNTER_NOISE_KM) -> Column:
    """Return whether the counter dropped by more than ``noise``; null with no previous reading."""
    return col("previous")[value_col] - col(value_col) > noise


def counter_step(
    value_col: str, noise: float = COUNTER_NOISE_KM, part: str | None = None
) -> Column:
    """Return a row's delta: the increase, the full reading after a drop beyond ``noise``, or 0.

    If ``part`` names one of the columns that sum to ``value_col``, return its share of the delta.
    """
    part = part or value_col
    return (
        when(counter_change(value_col) > 0, counter_change(part))
        .when(counter_change(value_col) < -noise, col(part))
        .otherwise(0)
    )


def add_ledger_columns(
    df: DataFrame,
    series: SeriesSpec,
    value_col: str,
    noise: float = COUNTER_NOISE_KM,
    delta: str = "delta",
    total: str = "running_total",
) -> DataFrame:
    """Add each row's ``position`` in its series, its delta and the running total of the deltas.

    The first ordering column is the time axis: rows that tie on it get the same total.
    """
    with_previous = series.add(
        df, previous=PreviousRow(value_col), position=RowNumber()
    )
    with_delta = with_previous.withColumn(delta, counter_step(value_col, noise)).drop(
        "previous"
    )
    return series.add(with_delta, **{total: RunningSum(delta, by=series.order[:1])})


def add_counter_delta(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    noise: float = COUNTER_NOISE_KM,
    output_col: str = "delta",
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Add the counter delta since the previous row, per key and ordered by ``order_cols``."""
    with_previous = add_window_measures(
        df, keys, order_cols, crowded, previous=PreviousRow(value_col)
    )
    return with_previous.withColumn(output_col, counter_step(value_col, noise)).drop(
        "previous"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str = "running_total",
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, ordered by ``time_col`` and including ties."""
    return add_window_measures(
        df,
        keys,
        [time_col],
        crowded,
        **{output_col: RunningSum(value_col, by=[time_col])}
    )


def build_counter_ledger(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    noise: float = COUNTER_NOISE_KM,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Add ``delta`` and ``running_total`` to any table of keyed readings, in one shuffle."""

    def compute_ledger(part: DataFrame, series: SeriesSpec) -> DataFrame:
        return add_ledger_columns(part, series, value_col, noise).drop("position")

    return apply_per_series(df, keys, order_cols, compute_ledger, crowded)
