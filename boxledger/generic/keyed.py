"""Counter ledger and event deduplication jobs for generic keyed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxledger.functions.numbers import exact_reading, coalesce_zero
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double, filter_not_null
from boxledger.operators.counters import build_counter_ledger
from boxledger.operators.events import count_spaced_events
from boxledger.scheme import COUNTER_NOISE_KM, REVOCATION_WINDOW_DAYS
from boxledger.sources.tables import read_table


@job
def generic_counter_ledger(
    spark: SparkSession, data_dir: str, noise: float = COUNTER_NOISE_KM
) -> DataFrame:
    """Treat each user's event values as a resettable counter and sum its deltas."""
    events = filter_not_null(read_table(spark, data_dir, "events"), ["ts"])
    reading = coalesce_zero(exact_reading(col("value"))).alias("reading")
    readings = events.select("event_id", "user_id", "ts", reading)
    order_by = ["ts", "event_id", "reading"]
    return cast_decimals_to_double(
        build_counter_ledger(readings, ["user_id"], order_by, "reading", noise)
    )


@job
def generic_event_dedupe(
    spark: SparkSession, data_dir: str, within_days: int = REVOCATION_WINDOW_DAYS
) -> DataFrame:
    """Count each customer's orders before and after time-window deduplication."""
    orders = read_table(spark, data_dir, "orders").select(
        col("o_custkey").alias("c_custkey"),
        col("o_orderdate").cast("date").alias("day"),
    )
    counts = count_spaced_events(orders, ["c_custkey"], "day", within_days)
    customers = read_table(spark, data_dir, "customer")
    return customers.join(counts, "c_custkey", "left").fillna(0, ["n_events", "n_kept"])
