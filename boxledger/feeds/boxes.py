"""Power outage and firmware fault metrics derived from box diagnostic events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    lit,
    schema_of_variant,
    sha2,
    struct,
    when,
)

from boxledger.jobs import job
from boxledger.operators.columns import with_columns_once
from boxledger.operators.measures import RunningSum
from boxledger.operators.series import add_window_measures, find_skewed_keys
from boxledger.operators.tasks import repartition_by_keys
from boxledger.scheme import FAULT_TYPES
from boxledger.sources.tables import read_table

_SEALED_DETAIL = "array<struct<firmware: variant, volts: variant, seal: variant>>"


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and ``columns``, one row per event. Redeliveries are exact duplicates."""
    return events.select("event_id", *columns).distinct()


def is_fault() -> Column:
    return col("event_type").isin(*FAULT_TYPES)


def pair_outages(events: DataFrame) -> DataFrame:
    """Return one row per outage, from a box's first POWER_LOST to the next POWER_BACK, if any.

    Events are sessionized by the number of preceding POWER_BACK events, so a session holds a run
    of losses and the restoration that ends it. Sessions without a loss are dropped.
    """
    power_events = events.where(col("event_type").isin("POWER_LOST", "POWER_BACK"))
    is_restored = (col("event_type") == "POWER_BACK").cast("int").alias("back")
    keys = ["box_id"]
    order_by = ["event_ts", "event_id"]
    skew = find_skewed_keys(power_events, keys)
    repartitioned = repartition_by_keys(
        power_events, ["event_id"], skew.ordinary_rows + skew.crowded_rows
    )
    deduplicated = deduplicate_events(
        repartitioned, "box_id", "targa_hmac", "event_ts", is_restored
    )
    windowed = add_window_measures(
        deduplicated, keys, order_by, skew, returns=RunningSum("back", by=order_by)
    )

    is_loss = col("back") == 0
    sessions = windowed.groupBy(*keys, col("returns") - col("back")).agg(
        F.min(when(is_loss, struct(*order_by, "targa_hmac"))).alias("start"),
        F.max(when(~is_loss, col("event_ts"))).alias("back_at"),
        count_if(is_loss).alias("n_losses"),
    )
    return sessions.where(col("n_losses") > 0).select(
        col("start.event_id").alias("start_event_id"),
        *keys,
        "start.targa_hmac",
        col("start.event_ts").alias("lost_at"),
        "back_at",
        (col("back_at") - col("start.event_ts")).cast("long").alias("outage_seconds"),
        "n_losses",
    )


def _parse_detail_fields() -> Column:
    """Parse ``firmware`` and ``volts`` from ``detail`` if it is exactly one valid JSON object."""
    # Spark's parser ignores trailing content. To detect it, wrap the text in an array followed by
    # its own checksum, which is the second element only if the text is exactly one complete value.
    checksum = sha2("detail", 256)
    wrapped_json = concat(lit("["), "detail", lit(',{"seal":"'), checksum, lit('"}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(wrapped_json, _SEALED_DETAIL, strict_options)
    return when(get(parsed, 1)["seal"].try_cast("string") == checksum, get(parsed, 0))


def _get_typed_field(name: str, type_pattern: str, data_type: str) -> Column:
    """Cast a ``members`` field to ``data_type``; null unless its type matches ``type_pattern``."""
    field = col("members")[name]
    return when(schema_of_variant(field).rlike(type_pattern), field.try_cast(data_type))


def rate_firmware(events: DataFrame) -> DataFrame:
    """Compute faults per box and mean supply voltage by provider and firmware version."""
    deduplicated = deduplicate_events(
        with_columns_once(events, {"members": _parse_detail_fields()}),
        "tsp",
        "box_id",
        is_fault().alias("fault"),
        _get_typed_field("firmware", "^STRING", "string").alias("firmware"),
        _get_typed_field("volts", "^(BIGINT|DECIMAL|DOUBLE)", "double").alias("volts"),
    )
    n_boxes = count_distinct("box_id")
    n_faults = count_if("fault")
    return deduplicated.groupBy("tsp", "firmware").agg(
        count("*").alias("n_events"),
        n_boxes.alias("n_boxes"),
        n_faults.alias("n_faults"),
        (n_faults / n_boxes).alias("faults_per_box"),
        avg("volts").alias("mean_volts"),
    )


@job
def box_power_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each box's power loss and restoration events into outages."""
    return pair_outages(read_table(spark, data_dir, "box_events"))


@job
def firmware_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fault rates across providers and firmware versions."""
    return rate_firmware(read_table(spark, data_dir, "box_events"))
