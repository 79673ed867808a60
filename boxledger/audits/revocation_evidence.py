"""Cross-check revocations against distance and box events around the revocation date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from boxledger.feeds.boxes import deduplicate_events, is_fault
from boxledger.functions.numbers import coalesce_zero
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.joins import broadcast_if_small, join_within_days
from boxledger.plans.distance import add_distance, apply_per_vehicle, sum_plate_days
from boxledger.plans.outline import build_outline
from boxledger.plans.revocations import settle, build_settled_outline
from boxledger.schema import CONTRACT_KEY
from boxledger.scheme import REMOVAL_WINDOW_DAYS, REVOCATION_WINDOW_DAYS
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots, read_table

_FAULT_DAYS_BEFORE = 10


def filter_revoked_plate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep all snapshots of plates that ever reported a revocation; no others can affect one."""
    revoked_plates = (
        snapshots.where(col("data_revoca").isNotNull()).select("targa_hmac").distinct()
    )
    return snapshots.join(
        broadcast_if_small(checkpoint(revoked_plates)), "targa_hmac", "left_semi"
    )


def add_driving_after(revocations: DataFrame, plate_days: DataFrame) -> DataFrame:
    """Add the plate's activity in the post-revocation window, from :func:`build_plate_days`."""
    offset_range = (1, REVOCATION_WINDOW_DAYS)
    joined = join_within_days(
        revocations,
        plate_days,
        ["targa_hmac"],
        "data_revoca",
        "di_datafile",
        offset_range,
        "left",
    )
    return joined.groupBy(*revocations.columns).agg(
        coalesce_zero(F.sum("km_day")).alias("km_after"),
        count("di_datafile").cast("int").alias("days_reported"),
        F.min(when(col("driven"), col("di_datafile"))).alias("first_driven_on"),
    )


def add_box_messages(revocations: DataFrame, events: DataFrame) -> DataFrame:
    """Add the number of faults just before each revocation, and the nearest box removal event.

    Events are pre-aggregated to one row per plate and day, so the join cost for a high-volume
    plate is bounded by its number of days.
    """
    is_removal = col("event_type") == "REMOVE"
    relevant_events = events.where(is_fault() | is_removal)
    deduplicated = deduplicate_events(
        relevant_events, "targa_hmac", "event_ts", "event_type"
    )
    daily_events = deduplicated.groupBy(
        "targa_hmac", col("event_ts").cast("date").alias("day")
    ).agg(
        count_if(is_fault()).alias("faults"),
        F.min(when(is_removal, struct("event_ts", "event_id"))).alias("removal"),
    )

    offset_range = (-max(_FAULT_DAYS_BEFORE, REMOVAL_WINDOW_DAYS), REMOVAL_WINDOW_DAYS)
    joined = join_within_days(
        revocations,
        daily_events,
        ["targa_hmac"],
        "data_revoca",
        "day",
        offset_range,
        "left",
    )
    offset = col("offset_days")
    faults = when(offset.between(-_FAULT_DAYS_BEFORE, 0), col("faults"))
    is_removal_in_window = col("removal").isNotNull() & (
        F.abs(offset) <= REMOVAL_WINDOW_DAYS
    )
    nearest_removal = F.min(
        when(is_removal_in_window, struct(F.abs(offset), "removal", offset))
    )
    return joined.groupBy(*revocations.columns).agg(
        coalesce_zero(F.sum(faults)).alias("n_faults"),
        nearest_removal["removal"]["event_id"].alias("removal_event_id"),
        nearest_removal["offset_days"].alias("removal_offset_days"),
    )


def measure_driving_after(snapshots: DataFrame) -> DataFrame:
    """Measure the distance a plate reported on any contract after each upheld revocation."""
    revoked_snapshots = filter_revoked_plate_snapshots(snapshots)
    ledger = checkpoint(
        apply_per_vehicle(revoked_snapshots, add_distance, "data_revoca")
    )
    upheld = settle(build_outline(ledger)).where(col("data_revoca").isNotNull())
    return add_driving_after(
        upheld.select(*CONTRACT_KEY, "data_revoca"), sum_plate_days(ledger)
    )


def gather_box_evidence(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Return each plate's revocation dates, whether they were upheld, and the related box events.

    Faults suggest a box error, while a removal suggests a genuine revocation.
    """
    settled = build_settled_outline(filter_revoked_plate_snapshots(snapshots))
    reported = settled.where(col("reported").isNotNull())
    revocations = reported.groupBy(
        "targa_hmac", col("reported").alias("data_revoca")
    ).agg((count("data_revoca") > 0).alias("stands"))
    return add_box_messages(revocations, events)


@job
def driving_after_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upheld revocation for distance that the same plate reported afterwards."""
    return cast_decimals_to_double(
        measure_driving_after(read_snapshots(spark, data_dir))
    )


@job
def revocation_fault_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every reported revocation to the box's fault and removal events."""
    events = read_table(spark, data_dir, "box_events")
    return gather_box_evidence(read_snapshots(spark, data_dir), events)
