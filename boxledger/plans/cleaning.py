"""Row-level cleaning at the start of the daily job. Supports batch and streaming input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from boxledger.functions.text import parse_date
from boxledger.jobs import job
from boxledger.operators import columns, events
from boxledger.operators.terms import filter_valid_terms, is_nominal_term
from boxledger.schema import (
    COUNTERS,
    KM_COUNTERS,
    KM_SUBTOTALS,
    LIMIT_COLUMNS,
    OPTIONAL_DATES,
    REQUIRED_DATES,
    REQUIRED_FIELDS,
)
from boxledger.scheme import REVOCATION_WINDOW_DAYS, RUN_DATE, TERM_DAYS
from boxledger.sources.stages import write_stage
from boxledger.sources.tables import read_snapshots, repartition_for_parsing


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a valid one-year term, with dates parsed and revocations as reported."""
    complete = repartition_for_parsing(
        columns.filter_not_null(snapshots, REQUIRED_FIELDS)
    )
    parsed = columns.with_columns_once(
        complete, {c: parse_date(col(c)) for c in REQUIRED_DATES}
    )
    return columns.parse_dates(
        filter_valid_terms(parsed, *REQUIRED_DATES, TERM_DAYS), OPTIONAL_DATES
    )


def add_rejection_reason(snapshots: DataFrame) -> DataFrame:
    """Add the ``reason`` why :func:`valid_snapshots` rejects a raw snapshot; null if it is valid."""
    parsed_dates = {f"{name}_parsed": parse_date(col(name)) for name in REQUIRED_DATES}
    join_date, start_date, end_date = map(col, parsed_dates)
    missing_required = expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS))
    reason = (
        when(missing_required, "missing_required")
        .when(join_date.isNull() | start_date.isNull() | end_date.isNull(), "bad_date")
        .when(~is_nominal_term(start_date, end_date, TERM_DAYS), "term_length")
        .when(join_date > start_date, "joined_after_activation")
    )
    return (
        columns.with_columns_once(snapshots, parsed_dates)
        .withColumn("reason", reason)
        .drop(*parsed_dates)
    )


def stamp_run_date(rows: DataFrame, run_date: date) -> DataFrame:
    """Set ``data_oggi`` to the run date on every row."""
    return rows.withColumn("data_oggi", lit(run_date.isoformat()).cast("date"))


def clean_snapshots(snapshots: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Return valid snapshots, clearing revocations that fail row-level checks.

    These are revocations on the activation date, and those reversed by a prompt reactivation.
    """
    df = events.null_if_equal(
        valid_snapshots(snapshots), "data_revoca", "data_attivazione"
    )
    df = events.clear_reversed_event(
        df, "data_revoca", "data_riattivazione", REVOCATION_WINDOW_DAYS
    )
    return stamp_run_date(df, run_date)


def get_revocation_rows(snapshots: DataFrame) -> DataFrame:
    """Return cleaned snapshots with a revocation. The not-null filter is pushed down to the scan."""
    has_revocation = col("data_revoca").isNotNull()
    return clean_snapshots(snapshots.where(has_revocation)).where(has_revocation)


def rename_counters(rows: DataFrame) -> DataFrame:
    """Prefix the ten counter columns with ``km_``."""
    return rows.withColumnsRenamed(dict(zip(COUNTERS, KM_COUNTERS)))


def parse_counters(rows: DataFrame) -> DataFrame:
    """Parse the ten string counters as numbers; unparseable values become 0."""
    return rename_counters(columns.parse_decimal_comma(rows, COUNTERS))


def total_counters(rows: DataFrame) -> DataFrame:
    """Add the subtotals by area, road and band, and ``km_tot``. Missing limits become 0."""
    return columns.sum_buckets(rows, {**KM_SUBTOTALS, "km_tot": KM_COUNTERS}).fillna(
        0, LIMIT_COLUMNS
    )


def get_counter_readings(snapshots: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Return cleaned snapshots with their counters and totals as exact decimals."""
    return total_counters(parse_counters(clean_snapshots(snapshots, run_date)))


@job
def clean_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the snapshots that have a valid term, with dates parsed and obvious errors cleared."""
    cleaned = clean_snapshots(read_snapshots(spark, data_dir), run_date)
    return write_stage(cleaned, "clean_history", target)


@job
def km_totals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the cleaned snapshots with numeric counters and their totals by area, road and band."""
    readings = get_counter_readings(read_snapshots(spark, data_dir), run_date)
    return write_stage(columns.cast_decimals_to_double(readings), "km_totals", target)
