"""Counter audits: restarts, frozen readings, distance outliers and odometer reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, lag, median, when

from boxledger.functions.numbers import divide_rounded, coalesce_zero
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.counters import counter_change
from boxledger.operators.joins import join_as_of
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.measures import PreviousRow, RowNumber
from boxledger.operators.series import SeriesSpec, apply_per_key
from boxledger.operators.spans import number_runs, cumulative_window
from boxledger.plans.cleaning import get_counter_readings
from boxledger.plans.distance import (
    find_skewed_terms,
    aggregate_term_days,
    apply_per_vehicle,
    build_plate_days,
    vehicle_days,
)
from boxledger.schema import TERM_KEY, VEHICLE_KEY
from boxledger.scheme import COUNTER_NOISE_KM
from boxledger.sources.tables import read_snapshots, read_table

_RESTART_CONTEXT_COLUMNS = ("km_tot", "di_datafile", "tsp", "data_attivazione")
_TERM_START_CAUSES = ("first_reading", "provider_change", "new_term")

_MIN_FROZEN_DAYS = 30

# A day is an outlier if it exceeds the vehicle's median by this many deviations and this many km.
_OUTLIER_DEVIATIONS = 10
_OUTLIER_KM = 100
_MIN_BASELINE_DAYS = 10


def _restart_cause() -> Column:
    """Infer a restart's cause from the ``previous`` struct of ``_RESTART_CONTEXT_COLUMNS``."""
    previous = col("previous")
    return (
        when(previous["di_datafile"].isNull(), "first_reading")
        .when(~col("tsp").eqNullSafe(previous["tsp"]), "provider_change")
        .when(col("data_attivazione") != previous["data_attivazione"], "new_term")
        .when(col("km_tot") == 0, "zero_reading")
        .when(datediff("di_datafile", previous["di_datafile"]) > 1, "missing_days")
        .otherwise("unexplained")
    )


def list_restarts(snapshots: DataFrame) -> DataFrame:
    """List the decreases the ledger treated as restarts, numbered per vehicle, with likely causes."""

    def number_restarts(readings: DataFrame, series: SeriesSpec) -> DataFrame:
        with_previous = series.add(
            readings, previous=PreviousRow(*_RESTART_CONTEXT_COLUMNS)
        )
        restarts = with_previous.where(counter_change("km_tot") < -COUNTER_NOISE_KM)
        return series.add(restarts, reset_no=RowNumber())

    return apply_per_vehicle(snapshots, number_restarts, through="tsp").select(
        *VEHICLE_KEY,
        "reset_no",
        "di_datafile",
        col("previous.di_datafile").alias("prev_day"),
        "tsp",
        "km_tot",
        coalesce_zero("previous.km_tot").alias("prev_km_tot"),
        _restart_cause().alias("cause"),
    )


def match_box_swaps(restarts: DataFrame, events: DataFrame) -> DataFrame:
    """Count the restarts explained by a box swap, per provider and cause.

    Takes the output of :func:`list_restarts` and considers only mid-term restarts. A restart is a
    box swap if the plate has an install event between the previous and current file dates,
    inclusive. The distance credited at any other restart is suspect.
    """
    plate_key = ["targa_hmac"]
    mid_term_restarts = restarts.where(~col("cause").isin(*_TERM_START_CAUSES))
    daily_restarts = mid_term_restarts.groupBy(
        *plate_key, "tsp", "cause", "prev_day", "di_datafile"
    ).agg(count("*").alias("restarts"), F.sum("km_tot").alias("km"))
    installs = events.where(
        (col("event_type") == "INSTALL") & col("targa_hmac").isNotNull()
    )
    install_dates = installs.select(
        *plate_key, col("event_ts").cast("date").alias("installed_on")
    )
    matched = join_as_of(
        daily_restarts,
        install_dates.distinct(),
        plate_key,
        "di_datafile",
        "installed_on",
    )
    is_box_swap = col("installed_on") >= col("prev_day")
    return matched.groupBy("tsp", "cause").agg(
        F.sum("restarts").alias("restarts"),
        F.sum(when(is_box_swap, col("restarts")).otherwise(0)).alias("box_swaps"),
        F.sum(when(is_box_swap, 0).otherwise(col("km"))).alias("km_without_swap"),
    )


def find_frozen_periods(term_days: DataFrame) -> DataFrame:
    """Find long runs of unchanged readings in the output of :func:`aggregate_term_days`."""
    runs = number_runs(term_days, TERM_KEY, "di_datafile", ["km_tot"], "spell")
    periods = runs.groupBy(*TERM_KEY, "spell").agg(
        F.min("di_datafile").alias("first_day"),
        F.max("di_datafile").alias("last_day"),
        F.max("km_tot").alias("km_tot"),
        count("*").cast("int").alias("days_reported"),
        bool_or("revocation_seen").alias("revocation_seen"),
    )
    return periods.where(datediff("last_day", "first_day") >= _MIN_FROZEN_DAYS).drop(
        "spell"
    )


def list_frozen_spells(snapshots: DataFrame) -> DataFrame:
    """List each term's frozen counter periods, using the readings as reported."""

    def find_periods(readings: DataFrame) -> DataFrame:
        return find_frozen_periods(aggregate_term_days(readings))

    return apply_per_key(
        get_counter_readings(snapshots), find_periods, find_skewed_terms(snapshots)
    )


def find_outliers(daily_distances: DataFrame) -> DataFrame:
    """Find days far above the vehicle's median daily distance.

    Takes the output of :func:`vehicle_days`. The threshold uses the median absolute deviation
    (MAD), which is robust to outliers.
    """
    km_per_day = divide_rounded(col("km_day"), col("days_covered"), places=2)
    rates = daily_distances.where(col("days_covered").isNotNull()).withColumn(
        "km_per_day", km_per_day
    )

    # Scale to whole hundredths so the medians are multiples of 0.25, which are exact as doubles.
    vehicle_window = Window.partitionBy(*VEHICLE_KEY)
    hundredths = (col("km_per_day") * 100).cast("double")
    with_median = rates.withColumns(
        {
            "median": median(hundredths).over(vehicle_window),
            "n_days": count("*").over(vehicle_window),
        }
    ).where(col("n_days") >= _MIN_BASELINE_DAYS)
    excess = hundredths - col("median")
    with_mad = with_median.withColumn(
        "deviation", median(F.abs(excess)).over(vehicle_window)
    )
    is_outlier = (excess > col("deviation") * _OUTLIER_DEVIATIONS) & (
        excess > _OUTLIER_KM * 100
    )
    return with_mad.where(is_outlier).select(
        *VEHICLE_KEY,
        "di_datafile",
        "km_per_day",
        (col("median") / 100).alias("median_km"),
        (col("deviation") / 100).alias("mad_km"),
    )


def get_latest_valid_checks(checks: DataFrame) -> DataFrame:
    """Return the last entered odometer check with a positive reading for each plate and day."""
    valid_checks = checks.where(
        col("targa_hmac").isNotNull() & (col("odometer_km") > 0)
    )
    return get_max_row_per_key(
        valid_checks, ["targa_hmac", "checked_on"], ["check_id", "odometer_km"]
    )


def reconcile_odometers(plate_days: DataFrame, checks: DataFrame) -> DataFrame:
    """Compare box distance with odometer distance between consecutive inspections.

    Takes the output of :func:`build_plate_days`. Each check is as-of joined to the plate's running
    totals, and each interval is the difference between the totals at two consecutive checks.
    """
    plate_key = ["targa_hmac"]
    running_totals = plate_days.select(
        *plate_key,
        "di_datafile",
        F.sum("km_day").over(cumulative_window(plate_key, "di_datafile")).alias("km"),
        count("*").over(cumulative_window(plate_key, "di_datafile")).alias("days"),
    )
    joined = join_as_of(
        get_latest_valid_checks(checks),
        running_totals,
        plate_key,
        "checked_on",
        "di_datafile",
    )

    plate_window = Window.partitionBy(*plate_key).orderBy("checked_on")
    odometer_diff, box_km, days_reported = (
        coalesce_zero(name) - lag(coalesce_zero(name)).over(plate_window)
        for name in ("odometer_km", "km", "days")
    )
    intervals = joined.select(
        "check_id",
        *plate_key,
        lag("checked_on").over(plate_window).alias("from_day"),
        col("checked_on").alias("to_day"),
        odometer_diff.cast("long").alias("odometer_diff"),
        box_km.alias("box_km"),
        days_reported.cast("int").alias("days_reported"),
    )
    finding = (
        when(col("odometer_diff") < 0, "wound_back")
        .when(col("days_reported") == 0, "no_box_data")
        .when(col("box_km") * 2 < col("odometer_diff"), "under_recorded")
        .otherwise("ok")
    )
    return intervals.where(col("from_day").isNotNull()).withColumn("finding", finding)


@job
def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every counter restart that the ledger assumed, with its likely cause."""
    return cast_decimals_to_double(list_restarts(read_snapshots(spark, data_dir)))


@job
def restart_box_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mid-term restarts explained by a new box installation, per provider."""
    events = read_table(spark, data_dir, "box_events")
    return cast_decimals_to_double(
        match_box_swaps(list_restarts(read_snapshots(spark, data_dir)), events)
    )


@job
def frozen_counter_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of 30 days or more in which a box reported unchanged counters."""
    return cast_decimals_to_double(list_frozen_spells(read_snapshots(spark, data_dir)))


@job
def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reported days whose distance is far above the vehicle's median."""
    return cast_decimals_to_double(
        find_outliers(vehicle_days(read_snapshots(spark, data_dir)))
    )


@job
def odometer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare box distance with odometer readings to find boxes that under-record."""
    checks = read_table(spark, data_dir, "odometer_checks")
    return cast_decimals_to_double(
        reconcile_odometers(build_plate_days(read_snapshots(spark, data_dir)), checks)
    )
