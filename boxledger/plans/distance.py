"""The distance ledger: the incremental distance each report adds for its vehicle.

Each vehicle has a single counter series, regardless of which provider reports it.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, lit, nullif, struct

from boxledger.jobs import job
from boxledger.operators.columns import (
    cast_decimals_to_double,
    parse_dates,
    sum_buckets,
)
from boxledger.operators.counters import add_ledger_columns, counter_step
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.measures import PreviousRow
from boxledger.operators.series import (
    SkewedKeys,
    SeriesSpec,
    StoredSeries,
    find_skewed_keys,
    apply_per_series,
    store_series,
)
from boxledger.plans.cleaning import get_counter_readings, stamp_run_date
from boxledger.schema import (
    KM_COUNTERS,
    KM_SUBTOTALS,
    LIMIT_COLUMNS,
    TERM_KEY,
    TERM_SPAN,
    VEHICLE_KEY,
)
from boxledger.scheme import RUN_DATE
from boxledger.sources.stages import write_stage
from boxledger.sources.tables import read_snapshots

# Sort order of a vehicle's rows. The first five columns are the business order; the rest are
# tie-breakers that keep results independent of the input order.
LEDGER_ORDER = (
    "di_datafile",
    "di_run",
    "di_filename",
    "data_attivazione",
    "km_tot",
    "targa",
    "tsp",
    "data_adesione",
    "data_fine_adesione",
    "data_revoca",
    "data_riattivazione",
    "data_raggiungimento_km_max",
    *LIMIT_COLUMNS,
    *KM_COUNTERS,
    "di_week",
    "di_date",
)


def get_ledger_order(through: str) -> tuple[str, ...]:
    """Return the sort columns up to and including ``through``, for results that use no later ones."""
    return LEDGER_ORDER[: LEDGER_ORDER.index(through) + 1]


def apply_per_vehicle(
    snapshots: DataFrame,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    through: str,
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` to each vehicle's readings in ledger order, handling skewed vehicles.

    Only the vehicle key and the sort columns up to ``through`` are read and shuffled.
    """
    order_by = get_ledger_order(through)
    readings = get_counter_readings(snapshots).select(*VEHICLE_KEY, *order_by)
    crowded = crowded or find_skewed_keys(snapshots, VEHICLE_KEY)
    return apply_per_series(readings, VEHICLE_KEY, order_by, transform, crowded)


def _pack_details(readings: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Pack columns no rule uses into a ``details`` struct; return the result and its sort columns."""
    rule_cols = get_ledger_order("data_revoca")
    details = struct(*LEDGER_ORDER[len(rule_cols) :]).alias("details")
    return readings.select(*VEHICLE_KEY, *rule_cols, details), (*rule_cols, "details")


def store_readings(snapshots: DataFrame, table_prefix: str) -> StoredSeries:
    """Parse and shuffle the snapshots once, for reuse across :func:`build_full_ledger` calls."""
    packed, order_by = _pack_details(get_counter_readings(snapshots))
    return store_series(
        packed,
        VEHICLE_KEY,
        order_by,
        find_skewed_keys(snapshots, VEHICLE_KEY),
        table_prefix,
    )


def get_readings_as_of(stored_readings: StoredSeries, as_of_date: date) -> StoredSeries:
    """Return the stored readings that were visible to a run on ``as_of_date``."""
    return stored_readings.where(col("details.di_date") <= as_of_date)


def build_full_ledger(
    snapshots: DataFrame,
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    run_date: date,
    stored_readings: StoredSeries | None = None,
) -> DataFrame:
    """Like :func:`apply_per_vehicle`, but keep every column of the readings in the result.

    Columns that no rule uses are packed into one struct, which each sort and window copies as a
    unit. Subtotals are added only at the end. If ``stored_readings`` is given for these snapshots,
    the snapshots themselves are not read again.
    """
    readings = get_counter_readings(snapshots)
    if stored_readings:
        ledger = stored_readings.apply(transform)
    else:
        packed, order_by = _pack_details(readings)
        ledger = apply_per_series(
            packed,
            VEHICLE_KEY,
            order_by,
            transform,
            find_skewed_keys(snapshots, VEHICLE_KEY),
        )
    unpacked = stamp_run_date(
        sum_buckets(ledger.select("*", "details.*"), KM_SUBTOTALS), run_date
    )
    output_cols = dict.fromkeys([*readings.columns, *ledger.columns])
    return unpacked.select(*output_cols).drop("details", "position")


def add_distance(readings: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``position`` in the vehicle's ledger, ``diff_km_prev_day`` and ``km_tot_cumulati``."""
    return add_ledger_columns(
        readings, series, "km_tot", delta="diff_km_prev_day", total="km_tot_cumulati"
    )


def vehicle_days(snapshots: DataFrame) -> DataFrame:
    """Return one row per vehicle and file date, with that day's distance as ``km_day``.

    ``days_covered`` is the number of days since the vehicle's previous file date, or null for its
    first. Even the placeholder plate has only one row per day in the result, so regular per-vehicle
    windows are safe from skew.
    """

    def sum_daily_distance(readings: DataFrame, series: SeriesSpec) -> DataFrame:
        with_previous = series.add(
            readings, previous=PreviousRow("km_tot", "di_datafile")
        )
        km_day = F.sum(counter_step("km_tot")).alias("km_day")
        # Only a day's first reading follows one from an earlier day, so no second sort is needed.
        gap = nullif(datediff("di_datafile", "previous.di_datafile"), lit(0))
        return with_previous.groupBy(*VEHICLE_KEY, "di_datafile").agg(
            km_day, F.max(gap).alias("days_covered")
        )

    return apply_per_vehicle(snapshots, sum_daily_distance, through="km_tot")


def build_plate_days(snapshots: DataFrame) -> DataFrame:
    """Return ``km_day`` per plate and file date, and whether any report added distance."""
    return sum_plate_days(apply_per_vehicle(snapshots, add_distance, through="km_tot"))


def sum_plate_days(ledger: DataFrame) -> DataFrame:
    """Like :func:`build_plate_days`, but reuse an existing ledger."""
    return ledger.groupBy("targa_hmac", "di_datafile").agg(
        F.sum("diff_km_prev_day").alias("km_day"),
        bool_or(col("diff_km_prev_day") > 0).alias("driven"),
    )


def find_skewed_terms(snapshots: DataFrame) -> SkewedKeys:
    """Detect skew for per-term operations, which spread even a skewed vehicle's rows across tasks."""
    return find_skewed_keys(parse_dates(snapshots, TERM_SPAN), TERM_KEY)


def aggregate_term_days(readings: DataFrame) -> DataFrame:
    """Return the maximum ``km_tot`` and a revocation flag per term and file date."""
    return readings.groupBy(*TERM_KEY, "di_datafile").agg(
        F.max("km_tot").alias("km_tot"),
        bool_or(col("data_revoca").isNotNull()).alias("revocation_seen"),
    )


def last_readings(readings: DataFrame, through: str, *aggregates: Column) -> DataFrame:
    """Return each term's latest reading (sort columns up to ``through``) and its ``aggregates``."""
    order_by = [name for name in get_ledger_order(through) if name not in TERM_KEY]
    return get_max_row_per_key(readings, TERM_KEY, order_by, *aggregates)


@job
def distance_ledger(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write every reading with the distance since the previous one and the cumulative distance."""
    ledger = build_full_ledger(read_snapshots(spark, data_dir), add_distance, run_date)
    return write_stage(cast_decimals_to_double(ledger), "distance_ledger", target)
