"""Example-based tests for the counter, event and term operators on generic, non-vehicle tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col, year

from boxledger.operators import columns, counters, events, terms
from tests.builders import collect_column, day


def make_dates_df(spark, **offsets):
    """Build a single-key DataFrame with a zero-based index ``n`` and a date column per offset list."""
    rows = [("key", n, *map(day, row)) for n, row in enumerate(zip(*offsets.values()))]
    date_fields = ", ".join(f"{name} date" for name in offsets)
    return spark.createDataFrame(rows, f"key string, n int, {date_fields}")


def make_readings_df(spark, readings):
    """Build a single-key DataFrame from pairs of time ``n`` and value ``v``."""
    return spark.createDataFrame(
        [("key", *pair) for pair in readings], "key string, n int, v int"
    )


def test_counter_deltas_distinguish_noise_from_resets(spark, either_way):
    readings = [100, 150, 150, 140, 40, 1000, 899]
    df = make_readings_df(spark, enumerate(readings))
    ledger = (
        counters.build_counter_ledger(df, ["key"], ["n"], "v").orderBy("n").collect()
    )
    assert [row.delta for row in ledger] == [100, 50, 0, 0, 0, 960, 899]
    assert [row.running_total for row in ledger] == [
        100,
        150,
        150,
        150,
        150,
        1110,
        2009,
    ]


def test_noise_threshold_is_configurable(spark):
    df = make_readings_df(spark, enumerate([20, 15, 9]))
    deltas_df = counters.add_counter_delta(df, ["key"], ["n"], "v", noise=5)
    assert collect_column(deltas_df, "delta", "n") == [20, 0, 9]


def test_rows_tied_on_time_share_running_total(spark, either_way):
    df = make_readings_df(spark, [(n, 10) for n in (1, 2, 2, 2, 3)])
    totals_df = counters.running_total(df, ["key"], "n", "v")
    assert collect_column(totals_df, "running_total", "n") == [10, 40, 40, 40, 50]


def test_reversal_window_bounds_are_inclusive(spark):
    df = make_dates_df(
        spark, event=[10, 10, 10, 10, 10, None], heal=[9, 10, 100, 101, None, 10]
    )
    result_df = events.clear_reversed_event(df, "event", "heal", max_days=90)
    assert collect_column(result_df, "event", "n") == [
        day(10),
        None,
        None,
        day(10),
        day(10),
        None,
    ]


def test_event_equal_to_other_date_is_nulled_and_not_flagged(spark):
    df = events.null_if_equal(
        make_dates_df(spark, event=[1, 2, 3], start=[1, 1, None]), "event", "start"
    )
    assert collect_column(events.flag_event(df, "event", "flag"), "flag", "n") == [
        0,
        1,
        1,
    ]


def test_repeat_detection_uses_previous_event_even_if_cleared(spark, either_way):
    df = make_dates_df(spark, event=[None, 0, 0, 90, 180, 271])
    result_df = events.clear_spurious_events(
        df, ["key"], "event", ["n"], within_days=90
    )
    assert collect_column(result_df, "event", "n") == [
        None,
        day(0),
        None,
        None,
        None,
        day(271),
    ]


@pytest.mark.parametrize(("rise", "verdict"), [(0, None), (1, events.COUNTER_ROSE)])
def test_event_is_spurious_if_counter_increased(spark, rise, verdict):
    df = make_dates_df(spark, event=[None, 5]).withColumn(
        "total", 500 + col("n") * rise
    )
    result_df = events.clear_spurious_events(
        df, ["key"], "event", ["n"], counter="total"
    )
    assert collect_column(result_df, "cleared_by", "n") == [None, verdict]


def test_running_min_for_null_events_uses_only_null_event_rows(spark, either_way):
    df = make_dates_df(spark, event=[None, None, 200, 300], joined=[50, 30, 10, 20])
    result_df = events.apply_running_min(df, ["key"], "event", "joined")
    assert collect_column(result_df, "joined", "n") == [
        day(30),
        day(30),
        day(10),
        day(10),
    ]


def test_event_equal_to_next_start_date_is_nulled(spark, either_way):
    df = make_dates_df(spark, start=[0, 100, 200], event=[100, 201, 300])
    result_df = events.null_if_equals_next(df, ["key"], "event", "start", ["n"])
    assert collect_column(result_df, "event", "n") == [None, day(201), day(300)]


def test_event_and_term_counts_ignore_duplicates(spark):
    df = make_dates_df(
        spark, start=[0, 0, 1, 2, 2, 3], event=[None, None, None, 7, 7, 8]
    )
    assert events.count_events(df, ["key"], "event", "n").collect() == [("key", 2)]
    assert terms.count_terms(df, ["key"], ["start"], "event", "n").collect() == [
        ("key", 2)
    ]


def test_count_spaced_events(spark):
    df = make_dates_df(spark, event=[0, 0, 90, 180, 271, None])
    counts_df = events.count_spaced_events(df, ["key"], "event", within_days=90)
    assert counts_df.collect() == [("key", 5, 2, day(0), day(271))]


def test_filter_valid_terms(spark):
    df = make_dates_df(
        spark,
        joined=[0, -1, 0, 0, 1, None, 0],
        start=[0] * 7,
        end=[365, 366, 364, 367, 365, 365, None],
    )
    assert collect_column(
        terms.filter_valid_terms(df, "joined", "start", "end", (365, 366)), "n", "n"
    ) == [0, 1]


def test_service_days_and_completion_ratio(spark):
    # (end, event, next start) -> (service days, completion ratio) for a term starting on day 0.
    cases = {
        (365, None, 366): (365, 1.0),
        (365, None, 365): (0, 0.0),
        (365, None, None): (0, 0.0),
        (365, 100, 366): (100, 0.27),
        (365, 400, None): (365, 1.0),
        (366, 365, None): (365, 1.0),
        (365, -5, None): (-5, -0.01),
    }
    end, event, next_start = zip(*cases)
    df = make_dates_df(
        spark, start=[0] * len(cases), end=end, event=event, following=next_start
    )
    service_days = terms.service_days("start", "end", "event", "following")
    ratio = terms.completion_ratio(
        service_days, terms.term_days("start", "end", (365, 366))
    )
    assert df.select(service_days, ratio).collect() == list(cases.values())


def test_null_round_trips_through_sentinel_date(spark):
    sentinel = date(1979, 1, 1)
    encoded_df = columns.encode_null(
        make_dates_df(spark, event=[None, 5]), "event", sentinel
    )
    assert collect_column(encoded_df, "event", "n") == [sentinel, day(5)]
    assert collect_column(
        columns.decode_null(encoded_df, "event", sentinel), "event", "n"
    ) == [None, day(5)]


def test_with_columns_once_matches_with_columns(spark):
    df = make_dates_df(spark, event=[None, 5])
    exprs = {"n": col("n") + 1, "year": year("event")}
    actual_df = columns.with_columns_once(df, exprs)
    expected_df = df.withColumns(exprs)
    assert (actual_df.columns, actual_df.collect()) == (
        expected_df.columns,
        expected_df.collect(),
    )
