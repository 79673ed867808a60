"""Live tables that evaluate each snapshot independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from boxledger.jobs import job
from boxledger.loading.quarantine import get_rejected_snapshots
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.latest import get_max_row_per_key
from boxledger.plans.cleaning import get_counter_readings
from boxledger.plans.distance import get_ledger_order
from boxledger.schema import CONTRACT_KEY, TERM_KEY
from boxledger.scheme import RUN_DATE
from boxledger.sources.folders import Folder
from boxledger.streaming.live import LiveTable, append_to_files, upsert_updates
from boxledger.streaming.replay import replay

ALERT_LEVELS = (80, 100)

_LATEST_READING_ORDER = (
    *get_ledger_order("km_tot"),
    "data_fine_adesione",
    "data_revoca",
    "km_max_percorribili",
)


def live_readings(
    snapshots: DataFrame, folder: Folder, run_date: date = RUN_DATE
) -> LiveTable:
    """Append cleaned snapshots with counter totals, routing rejected ones to a quarantine table."""
    cleaned_df = cast_decimals_to_double(get_counter_readings(snapshots, run_date))
    readings_table = append_to_files(cleaned_df, folder / "cleaned")
    quarantine_table = append_to_files(
        get_rejected_snapshots(snapshots), folder / "quarantine"
    )
    return LiveTable(
        [*readings_table.writers, *quarantine_table.writers], readings_table.read
    )


def live_latest_snapshots(snapshots: DataFrame, folder: Folder) -> LiveTable:
    """Maintain the latest valid snapshot per contract. Late data never overwrites a newer row.

    The state is one row per contract.
    """
    latest_df = get_max_row_per_key(
        get_counter_readings(snapshots),
        CONTRACT_KEY,
        _LATEST_READING_ORDER,
        F.min("di_datafile").alias("first_file_day"),
        count("*").alias("n_rows"),
    )
    return upsert_updates(cast_decimals_to_double(latest_df), CONTRACT_KEY, folder)


def live_allowance_alerts(snapshots: DataFrame, folder: Folder) -> LiveTable:
    """Maintain one alert per term and distance threshold, from the earliest row that reaches it.

    A later decrease in distance does not retract an alert, but a late-arriving row with an earlier
    file date updates it. The state is one row per alert.
    """
    km = col("km_tot")
    km_limit = col("km_max_percorribili")
    reached_levels = F.filter(
        lit(list(ALERT_LEVELS)), lambda pct: km * 100 >= km_limit.cast("long") * pct
    )
    readings_df = get_counter_readings(snapshots.where(km_limit > 0))
    breaches_df = readings_df.withColumn("level_pct", explode(reached_levels))
    first_breach = F.min(
        struct(col("di_datafile").alias("reached_on"), km, km_limit.alias("km_limit"))
    )
    keys = (*TERM_KEY, "level_pct")
    alerts_df = (
        breaches_df.groupBy(*keys)
        .agg(first_breach.alias("first"))
        .select(*keys, "first.*")
    )
    return upsert_updates(cast_decimals_to_double(alerts_df), keys, folder)


@job
def stream_clean_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean snapshots and sum their counters as files arrive, appending each exactly once."""
    return replay(spark, data_dir, ["box_snapshots"], live_readings, target)


@job
def stream_latest_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a live table of the latest valid snapshot per contract."""
    return replay(spark, data_dir, ["box_snapshots"], live_latest_snapshots, target)


@job
def stream_allowance_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Alert once per term and threshold when distance reaches 80 and 100 percent of the limit."""
    return replay(spark, data_dir, ["box_snapshots"], live_allowance_alerts, target)
