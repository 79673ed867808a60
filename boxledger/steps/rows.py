"""Row-level transformations that process each snapshot independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxledger.jobs import job
from boxledger.operators import columns, events, terms
from boxledger.plans import cleaning
from boxledger.schema import (
    COUNTERS,
    PARSED_DATES,
    REQUIRED_FIELDS,
    TERM_KEY,
    TERM_SPAN,
)
from boxledger.scheme import REVOCATION_WINDOW_DAYS, RUN_DATE, TERM_DAYS
from boxledger.sources.tables import (
    read_snapshots,
    read_source,
    repartition_for_parsing,
    table_path,
)


@job
def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots, failing unless they exactly match the declared schema."""
    return read_source(spark, table_path(data_dir, "box_snapshots"))


@job
def gate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to snapshots whose membership type and three term dates are not null."""
    return columns.filter_not_null(read_snapshots(spark, data_dir), REQUIRED_FIELDS)


@job
def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five lifecycle dates of each snapshot. Unparseable values become null."""
    return columns.parse_dates(read_snapshots(spark, data_dir), PARSED_DATES)


@job
def nominal_term_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to snapshots with a one-year term that starts on or after the enrolment date."""
    return cleaning.valid_snapshots(read_snapshots(spark, data_dir))


@job
def term_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct term with its length in days, or null if the length is not a year."""
    term_length = terms.term_days(*TERM_SPAN, TERM_DAYS).alias("giorni_anno")
    return parse_dates(spark, data_dir).select(*TERM_KEY, term_length).distinct()


@job
def null_event_equal_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out the revocation date of valid snapshots where it equals the activation date."""
    valid_df = nominal_term_gate(spark, data_dir)
    return events.null_if_equal(valid_df, "data_revoca", "data_attivazione")


@job
def heal_event_by_reactivation(
    spark: SparkSession, data_dir: str, within_days: int = REVOCATION_WINDOW_DAYS
) -> DataFrame:
    """Null out the revocation date of valid snapshots reactivated within ``within_days`` days."""
    valid_df = nominal_term_gate(spark, data_dir)
    return events.clear_reversed_event(
        valid_df, "data_revoca", "data_riattivazione", within_days
    )


@job
def flag_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cleaned snapshots that have a revocation."""
    cleaned_df = cleaning.clean_snapshots(read_snapshots(spark, data_dir))
    return events.flag_event(cleaned_df, "data_revoca", "numero_revoche")


@job
def stamp_run_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add the run date to each snapshot."""
    return cleaning.stamp_run_date(read_snapshots(spark, data_dir), run_date)


@job
def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ten decimal-comma counters of each snapshot. Unparseable values become 0."""
    snapshots_df = repartition_for_parsing(read_snapshots(spark, data_dir))
    return columns.cast_decimals_to_double(
        columns.parse_decimal_comma(snapshots_df, COUNTERS)
    )


@job
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the snapshot counter columns to the names used in the report."""
    return cleaning.rename_counters(read_snapshots(spark, data_dir))


@job
def fill_numeric_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in numeric snapshot columns with 0. String and date columns are unchanged."""
    return read_snapshots(spark, data_dir).fillna(0)


@job
def sum_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each snapshot's counters by area, road and band, including rejected snapshots."""
    snapshots_df = repartition_for_parsing(read_snapshots(spark, data_dir))
    return columns.cast_decimals_to_double(
        cleaning.total_counters(cleaning.parse_counters(snapshots_df))
    )


@job
def lifecycle_clean(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply all row-level transformations without persisting the result."""
    return columns.cast_decimals_to_double(
        cleaning.get_counter_readings(read_snapshots(spark, data_dir), run_date)
    )
