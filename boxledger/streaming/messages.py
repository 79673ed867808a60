"""Live tables over the boxes' diagnostic messages.

A message can be redelivered at any time, so these queries keep the id of every message they use
in deduplication state. That state is evenly partitioned by id and stored in RocksDB.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
)

from boxledger.feeds.boxes import is_fault
from boxledger.functions.dates import epoch_seconds
from boxledger.jobs import job
from boxledger.operators.joins import (
    build_range_filter,
    broadcast_if_small,
    join_within_days,
)
from boxledger.operators.spans import sessionize_spans
from boxledger.plans.cleaning import get_revocation_rows
from boxledger.scheme import REMOVAL_WINDOW_DAYS
from boxledger.sources.batches import KeyedTable
from boxledger.sources.folders import Folder, checkpoint
from boxledger.streaming import live
from boxledger.streaming.live import LiveTable
from boxledger.streaming.replay import replay

_SESSION_GAP_SECONDS = 30 * 60

# Number of salt values used to spread one plate's removals across the join state.
REMOVAL_SALTS = 16


def live_fault_windows(events: DataFrame, folder: Folder) -> LiveTable:
    """Count messages, faults and tamper alerts per provider in 7-day windows starting each midnight."""
    sliding_window = F.window("event_ts", "7 days", "1 day")
    grouped = events.dropDuplicates(["event_id"]).groupBy(sliding_window, "tsp")
    counts_df = grouped.agg(
        count("*").alias("n_events"),
        count_if(is_fault()).alias("n_faults"),
        count_if(col("event_type") == "TAMPER").alias("n_tamper"),
    )
    window_start = col("window.start").cast("date").alias("window_start")
    window_counts_df = counts_df.select(window_start, *counts_df.columns[1:])
    return live.upsert_updates(window_counts_df, ["window_start", "tsp"], folder)


def live_incidents(events: DataFrame, folder: Folder) -> LiveTable:
    """Sessionize each box's fault and tamper messages into incidents, split on gaps over 30 minutes.

    Spark's session windows require a watermark and would drop late messages. Instead, each
    micro-batch is merged with the stored incidents of the same boxes that it could affect.
    """
    is_tamper = col("event_type") == "TAMPER"
    messages_df = events.where(is_fault() | is_tamper).dropDuplicates(["event_id"])
    event_spans_df = messages_df.select(
        "box_id",
        col("event_ts").alias("first_ts"),
        col("event_ts").alias("last_ts"),
        lit(1).cast("long").alias("n_events"),
        is_tamper.alias("tampered"),
    )
    table = KeyedTable(folder / "table", event_spans_df.schema, ["box_id", "last_ts"])
    session_gap = expr(f"INTERVAL {_SESSION_GAP_SECONDS} SECONDS")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Messages in the same 30-minute bucket always share a session, so pre-aggregating
        # reduces even a high-volume box to a few rows.
        time_bucket = floor(epoch_seconds(col("first_ts")) / _SESSION_GAP_SECONDS)
        new_spans_df = checkpoint(_merge(batch_df.withColumn("incident", time_bucket)))
        boxes_df = checkpoint(
            new_spans_df.groupBy("box_id").agg(
                (F.min("first_ts") - session_gap).alias("since")
            )
        )
        lookup_df = broadcast_if_small(boxes_df)
        range_filter = build_range_filter(boxes_df, "box_id")

        def filter_merge_candidates(incidents_df: DataFrame) -> DataFrame:
            return (
                incidents_df.where(range_filter)
                .join(lookup_df, "box_id")
                .where("last_ts >= since")
            )

        candidates_df = table.read(filter_merge_candidates)
        spans_df = candidates_df.unionByName(new_spans_df)
        sessionized_df = sessionize_spans(
            spans_df, ["box_id"], "first_ts", "last_ts", session_gap, "incident"
        )
        table.upsert(_merge(sessionized_df), batch_id, removed=candidates_df)

    return LiveTable(
        [live.for_each_batch(event_spans_df, folder, process_batch)], table.read
    )


def _merge(spans_df: DataFrame) -> DataFrame:
    incidents_df = spans_df.groupBy("box_id", "incident").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_events").alias("n_events"),
        bool_or("tampered").alias("tampered"),
    )
    return incidents_df.drop("incident")


def live_confirmations(
    snapshots: DataFrame, events: DataFrame, folder: Folder
) -> LiveTable:
    """Join each reported revocation to the box removals within a week of it.

    Both streams are deduplicated before the join, so a match is appended once, when its second
    side arrives. A running stream cannot split a skewed key, so removals are salted by event id
    and each distinct revocation is replicated across all salt values.
    """
    enrolment_keys = ["targa_hmac", "tsp"]
    revocations_df = (
        get_revocation_rows(snapshots).select(*enrolment_keys, "data_revoca").distinct()
    )
    removals_df = events.where(col("event_type") == "REMOVE").dropDuplicates(
        ["event_id"]
    )
    salt = pmod(xxhash64("event_id"), REMOVAL_SALTS).cast("int")
    salted_df = removals_df.withColumns(
        {"day": col("event_ts").cast("date"), "salt": salt}
    )
    replicated_df = revocations_df.withColumn(
        "salt", explode(lit(list(range(REMOVAL_SALTS))))
    )
    window = (-REMOVAL_WINDOW_DAYS, REMOVAL_WINDOW_DAYS)
    matches_df = join_within_days(
        replicated_df,
        salted_df,
        [*enrolment_keys, "salt"],
        "data_revoca",
        "day",
        window,
    )
    return live.append_to_files(
        matches_df.select(
            *revocations_df.columns, "event_id", "box_id", "event_ts", "offset_days"
        ),
        folder,
    )


@job
def stream_fault_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count deduplicated box faults per provider over sliding 7-day windows."""
    return replay(spark, data_dir, ["box_events"], live_fault_windows, target)


@job
def stream_fault_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each box's streamed fault messages into incidents using a 30-minute gap."""
    return replay(spark, data_dir, ["box_events"], live_incidents, target)


@job
def stream_confirmed_revocations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join reported revocations to box removals, regardless of arrival order."""
    return replay(
        spark, data_dir, ["box_snapshots", "box_events"], live_confirmations, target
    )
