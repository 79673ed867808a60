"""Data quality checks for duplicate, late and missing deliveries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from boxledger.functions.numbers import coalesce_zero
from boxledger.jobs import job
from boxledger.membership.terms import line_up_terms
from boxledger.operators.joins import broadcast_if_small
from boxledger.operators.spans import find_gaps
from boxledger.plans.cleaning import add_rejection_reason, valid_snapshots
from boxledger.schema import PROVIDER_SCHEMA, SNAPSHOT_KEY, SNAPSHOT_SCHEMA, TERM_KEY
from boxledger.scheme import REPORTING_START, RUN_DATE
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots, read_table

_LONG_SILENCE_DAYS = 30
_DELAY_PERCENTILE = 95


def classify_duplicates(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot delivered more than once, with the ``kind`` of duplicate.

    *copy* means identical content within one load run, and *resent* identical content across runs.
    *conflict* means differing content within a run; *corrected* means it changed only between runs.

    Most snapshots are unique, so they are prefiltered by counting key hashes and only the remaining
    candidates are compared in full.
    """
    hashed = snapshots.withColumn("key_hash", xxhash64(*SNAPSHOT_KEY))
    duplicate_hashes = checkpoint(
        hashed.groupBy("key_hash").count().where("count > 1").drop("count")
    )
    candidates = hashed.join(
        broadcast_if_small(duplicate_hashes), "key_hash", "left_semi"
    )
    content = struct(
        *(name for name in PROVIDER_SCHEMA.names if name not in SNAPSHOT_KEY)
    )
    versions = candidates.groupBy(
        *SNAPSHOT_KEY, "di_run", content.alias("content")
    ).agg(count("*").alias("copies"), F.max("di_date").alias("loaded"))
    n_runs = count_distinct("di_run")
    n_versions = count_distinct("content")
    kind = (
        when((n_versions == 1) & (n_runs == 1), "copy")
        .when(n_versions == 1, "resent")
        .when(count("*") > n_runs, "conflict")
        .otherwise("corrected")
    )
    return (
        versions.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            n_runs.alias("n_runs"),
            n_versions.alias("n_versions"),
            kind.alias("kind"),
            F.max("loaded").alias("last_loaded"),
        )
        .where(col("n_rows") > 1)
    )


def score_feeds(snapshots: DataFrame, providers: DataFrame) -> DataFrame:
    """Count rejected, duplicate, late and unaccredited rows per provider and week.

    Rows are pre-aggregated by file date and delay before the window and the provider join.
    """
    week_keys = ("tsp", "di_week")
    distinct_rows = add_rejection_reason(
        snapshots.groupBy(*SNAPSHOT_SCHEMA.names).count()
    )
    delay = datediff("di_date", "di_datafile").alias("delay")
    daily_counts = distinct_rows.groupBy(*week_keys, "di_datafile", delay).agg(
        F.sum("count").alias("rows"),
        F.sum(when(col("reason").isNotNull(), col("count"))).alias("rejected"),
        F.sum(col("count") - 1).alias("copies"),
    )
    week_window = Window.partitionBy(*week_keys)
    cumulative, total = (
        F.sum("rows").over(w) for w in (week_window.orderBy("delay"), week_window)
    )
    ranked = daily_counts.withColumn(
        "covers_most", cumulative * 100 >= total * _DELAY_PERCENTILE
    )

    file_date = col("di_datafile")
    row_count = col("rows")
    is_accredited = file_date.between(
        col("accredited_from"), coalesce("accredited_to", file_date)
    )
    is_late = col("delay") > col("max_delay_days")
    grouped = ranked.join(providers, "tsp", "left").groupBy(*week_keys, "provider_name")
    return grouped.agg(
        F.sum(row_count).alias("n_rows"),
        coalesce_zero(F.sum("rejected")).alias("n_rejected"),
        F.sum("copies").alias("n_copies"),
        F.sum(row_count * is_late.cast("int")).alias("n_late"),
        F.sum(when(is_accredited, 0).otherwise(row_count)).alias("n_unaccredited"),
        F.min(when(col("covers_most"), col("delay"))).alias("p95_delay_days"),
    )


def find_missing_files(
    snapshots: DataFrame, providers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find date ranges within the period in which an accredited provider delivered no rows."""
    expected = providers.select(
        "tsp",
        greatest("accredited_from", lit(first_day)).alias("first_day"),
        least("accredited_to", lit(last_day)).alias("last_day"),
    )
    plate_count = count_distinct("targa_hmac").alias("plates")
    delivered = snapshots.groupBy("tsp", "di_datafile").agg(plate_count)
    gaps = find_gaps(expected, delivered, ["tsp"], "di_datafile")
    prev_day_plates = when(
        datediff("first_day", "before.di_datafile") == 1, col("before.plates")
    )
    return gaps.select(
        *expected.columns,
        "n_days",
        coalesce_zero(prev_day_plates).alias("plates_day_before"),
    )


def find_silences(snapshots: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Find long gaps within the period in which an active term has no valid snapshots."""
    expected = line_up_terms(snapshots).select(
        *TERM_KEY,
        greatest("data_attivazione", lit(first_day)).alias("first_day"),
        least(date_sub("ended_on", 1), lit(last_day)).alias("last_day"),
    )
    reported = valid_snapshots(snapshots).select(*TERM_KEY, "di_datafile")
    gaps = find_gaps(expected, reported, TERM_KEY, "di_datafile", _LONG_SILENCE_DAYS)
    resumed = col("after").isNotNull().alias("resumed")
    return gaps.select(*expected.columns, "n_days", resumed)


@job
def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate snapshots as copies, resends, corrections or conflicts."""
    return classify_duplicates(read_snapshots(spark, data_dir))


@job
def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider's weekly feed: rejected, duplicate, late and unaccredited rows."""
    return score_feeds(
        read_snapshots(spark, data_dir), read_table(spark, data_dir, "providers")
    )


@job
def missing_provider_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the date ranges in which an accredited provider delivered no data."""
    snapshots = read_snapshots(spark, data_dir)
    providers = read_table(spark, data_dir, "providers")
    return find_missing_files(
        snapshots, providers, REPORTING_START, run_date - timedelta(days=1)
    )


@job
def reporting_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find reporting gaps of 30 days or more for boxes with an active term."""
    last_day = run_date - timedelta(days=1)
    return find_silences(read_snapshots(spark, data_dir), REPORTING_START, last_day)
