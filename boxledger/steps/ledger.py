"""Steps that compare each row with adjacent rows.

The revocation rules return one row per reading, identified by its ``position`` in the vehicle's
ledger.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxledger.jobs import job
from boxledger.operators import counters, events
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.series import SkewedKeys, SeriesSpec, find_skewed_keys
from boxledger.plans import revocations
from boxledger.plans.cleaning import get_counter_readings
from boxledger.plans.distance import add_distance, get_ledger_order, apply_per_vehicle
from boxledger.plans.terms import add_next_activation
from boxledger.schema import CONTRACT_KEY, LIFECYCLE_DATES, VEHICLE_KEY
from boxledger.scheme import REVOCATION_WINDOW_DAYS
from boxledger.sources.tables import read_snapshots


def load_lifecycle_rows(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
) -> tuple[DataFrame, SkewedKeys]:
    """Build the ledger with ``transform``; return its lifecycle columns and skewed vehicle keys."""
    snapshots_df = read_snapshots(spark, data_dir)
    skewed_keys = find_skewed_keys(snapshots_df, VEHICLE_KEY)
    ledger_df = apply_per_vehicle(
        snapshots_df, transform, through="data_revoca", crowded=skewed_keys
    )
    columns = (
        *CONTRACT_KEY,
        "position",
        "di_datafile",
        *LIFECYCLE_DATES,
        "km_tot_cumulati",
    )
    return cast_decimals_to_double(ledger_df.select(*columns)), skewed_keys


@job
def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each reading and the vehicle's previous reading."""
    snapshots_df = read_snapshots(spark, data_dir)
    order_by = get_ledger_order("km_tot")
    readings_df = get_counter_readings(snapshots_df).select(*VEHICLE_KEY, *order_by)
    skewed_keys = find_skewed_keys(snapshots_df, VEHICLE_KEY)
    deltas_df = counters.add_counter_delta(
        readings_df, VEHICLE_KEY, order_by, "km_tot", crowded=skewed_keys
    )
    return cast_decimals_to_double(
        deltas_df.withColumnRenamed("delta", "diff_km_prev_day")
    )


@job
def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle's cumulative distance up to and including each reading's file date."""
    ledger_df = apply_per_vehicle(
        read_snapshots(spark, data_dir), add_distance, through="km_tot"
    )
    return cast_decimals_to_double(ledger_df.drop("position"))


@job
def dedupe_events_within(
    spark: SparkSession, data_dir: str, within_days: int = REVOCATION_WINDOW_DAYS
) -> DataFrame:
    """Null out only the revocations that closely follow another for the same contract."""
    df, skewed_keys = load_lifecycle_rows(spark, data_dir, add_distance)
    return events.clear_spurious_events(
        df,
        CONTRACT_KEY,
        "data_revoca",
        ["position"],
        within_days=within_days,
        crowded=skewed_keys,
    )


@job
def drop_event_if_counter_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out only the revocations that occur while cumulative distance is still increasing."""
    df, skewed_keys = load_lifecycle_rows(spark, data_dir, add_distance)
    return events.clear_spurious_events(
        df,
        CONTRACT_KEY,
        "data_revoca",
        ["position"],
        counter="km_tot_cumulati",
        crowded=skewed_keys,
    )


@job
def running_min_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's running minimum join date, without clearing any revocations."""
    return revocations.backdate_join_day(
        *load_lifecycle_rows(spark, data_dir, add_distance)
    )


@job
def null_event_equal_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out only the revocations whose date equals the contract's next activation date."""
    return revocations.clear_at_next_activation(
        *load_lifecycle_rows(spark, data_dir, add_distance)
    )


@job
def next_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the activation date of the contract's next row to each settled row."""
    return add_next_activation(
        *load_lifecycle_rows(spark, data_dir, revocations.settle_readings)
    )
