"""Reconstruct a plausible counter series for each term.

The ledger treats every large decrease as a restart, so a single dropout or spike double-counts the
term's distance. This module validates each reading against the readings before and after it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from boxledger.functions.numbers import sum_columns, coalesce_zero
from boxledger.functions.text import parse_decimal_comma
from boxledger.jobs import job
from boxledger.operators.columns import (
    cast_decimals_to_double,
    with_columns_once,
    sum_buckets,
)
from boxledger.operators.counters import counter_step
from boxledger.operators.joins import hint_lookup_join, join_null_safe
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.measures import PreviousRow
from boxledger.operators.series import (
    SkewedKeys,
    add_window_measures,
    find_skewed_keys,
    apply_per_key,
)
from boxledger.operators.spans import cumulative_window
from boxledger.plans.cleaning import clean_snapshots
from boxledger.plans.distance import find_skewed_terms, get_ledger_order
from boxledger.schema import COUNTERS, TERM_KEY, VEHICLE_KEY
from boxledger.scheme import COUNTER_NOISE_KM
from boxledger.sources.folders import store
from boxledger.sources.tables import read_snapshots

# Statuses of readings that are accepted as reported.
TRUSTED_STATUSES = ("ok", "restart", "setback")

_MAX_KM_PER_DAY = 1500
# Maximum plausible distance between two reports, as a multiple of the vehicle's average.
_MAX_PACE_FACTOR = 3


def repair_series(snapshots: DataFrame) -> DataFrame:
    """Return one row per term and file date with the reported and repaired readings.

    ``status`` is *unreadable*, *dropout* or *spike* for a replaced reading. A sustained decrease is
    a *restart* if the new reading could have been driven since the last report and the series
    continues from it, as after a box swap. Otherwise it is a *setback*, which adds no distance.
    All other readings are *ok*. ``km_repaired`` is the term's cumulative distance: it never
    decreases, accumulates across restarts, and is interpolated where a reading is replaced.
    """
    repaired = _repair_daily_readings(
        _read_counters(snapshots), find_skewed_terms(snapshots)
    )
    return repaired.drop("km_stand_in")


def measure_overcount(snapshots: DataFrame) -> DataFrame:
    """Compare the distance the ledger credits for reported and repaired readings, per term.

    The repaired readings differ only on the ``n_replaced`` days, which are imputed from the term's
    nearest trusted reading. A vehicle without such days therefore has no overcount.
    """
    order_columns = get_ledger_order("data_revoca")
    day_key = [*TERM_KEY, "di_datafile"]
    skewed_keys = find_skewed_keys(snapshots, VEHICLE_KEY)
    readings = store(
        _read_counters(snapshots).select(*VEHICLE_KEY, *order_columns, "readable")
    )
    repaired = _repair_daily_readings(readings, find_skewed_terms(snapshots))
    untrusted = repaired.where(~col("status").isin(*TRUSTED_STATUSES))
    replacements = hint_lookup_join(store(untrusted.select(*day_key, "km_stand_in")))
    joined = join_null_safe(readings, replacements, day_key, "left")
    imputed = joined.withColumn("km_mended", coalesce("km_stand_in", "km_tot"))
    with_previous = add_window_measures(
        imputed,
        VEHICLE_KEY,
        order_columns,
        skewed_keys,
        previous=PreviousRow("km_tot", "km_mended"),
    )
    replaced_day = when(col("km_stand_in").isNotNull(), col("di_datafile"))
    term_totals = with_previous.groupBy(*TERM_KEY).agg(
        F.sum(counter_step("km_tot")).alias("km_ledger"),
        F.sum(counter_step("km_mended")).alias("km_repaired"),
        count_distinct(replaced_day).alias("n_replaced"),
    )
    return term_totals.withColumn(
        "km_overcounted", col("km_ledger") - col("km_repaired")
    )


def _repair_daily_readings(readings: DataFrame, crowded: SkewedKeys) -> DataFrame:
    def repair(df: DataFrame) -> DataFrame:
        # Run two passes, because a large outlier can mask a smaller one next to it.
        flagged = _flag_outliers(_flag_outliers(_get_latest_daily_readings(df)))
        repaired = _interpolate(_accumulate(flagged))
        output_columns = (
            "revocation_seen",
            "km_reported",
            "status",
            "km_repaired",
            "km_stand_in",
        )
        return repaired.select(*TERM_KEY, "di_datafile", *output_columns)

    return apply_per_key(
        readings.withColumnRenamed("km_tot", "km_reported"), repair, crowded
    )


def _read_counters(snapshots: DataFrame) -> DataFrame:
    """Add the ledger's ``km_tot`` and a ``readable`` flag, true if all ten counters are valid."""
    parsed_counters = {name: parse_decimal_comma(col(name)) for name in COUNTERS}
    is_readable = sum_columns(COUNTERS).isNotNull() & (least(*COUNTERS) >= 0)
    readings = with_columns_once(
        clean_snapshots(snapshots), parsed_counters
    ).withColumn("readable", is_readable)
    return sum_buckets(readings.fillna(0, COUNTERS), {"km_tot": COUNTERS})


def _days_between(start: Column, end: Column) -> Column:
    return greatest(datediff(end, start), lit(1)).cast("long")


def _get_latest_daily_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest reading per term and day, preferring readable ones, and set its ``flaw``."""
    daily_readings = get_max_row_per_key(
        readings,
        [*TERM_KEY, "di_datafile"],
        ["readable", "di_run", "di_filename", "km_reported"],
        bool_or(col("data_revoca").isNotNull()).alias("revocation_seen"),
    )
    has_driven = (
        F.max("km_reported").over(cumulative_window(TERM_KEY, "di_datafile")) > 0
    )
    flaw = when(~col("readable"), "unreadable")
    return daily_readings.withColumn(
        "flaw", flaw.when((col("km_reported") == 0) & has_driven, "dropout")
    )


def _flag_outliers(daily_readings: DataFrame) -> DataFrame:
    """Flag transient spikes and dropouts in the counter series."""
    term_window = Window.partitionBy(*TERM_KEY, "flaw").orderBy("di_datafile")
    km = col("km_reported")

    def get_neighbour_median(shift: Callable[[Column, int], Column]) -> Column:
        """Return the median of three readings on one side, filling missing ones with the nearest."""
        near, *others = (shift(km, offset).over(term_window) for offset in (1, 2, 3))
        middle, far = (coalesce(other, near) for other in others)
        return greatest(least(near, middle), least(greatest(near, middle), far))

    with_neighbours = daily_readings.withColumns(
        {
            "before": coalesce_zero(get_neighbour_median(lag)),
            "after": get_neighbour_median(lead),
            "around": array(
                *(lead(km, offset).over(term_window) for offset in (-2, -1, 1, 2))
            ),
            "since": coalesce(lag("di_datafile").over(term_window), "data_attivazione"),
        }
    )
    median_before = col("before")
    median_after = col("after")
    tolerance = COUNTER_NOISE_KM
    lag_2, lag_1, lead_1, lead_2 = (col("around")[i] for i in range(4))
    is_isolated_spike = _identify_decrease_outlier(lag_1, km, lead_1, lead_2) == "high"
    is_isolated_dropout = _identify_decrease_outlier(lag_2, lag_1, km, lead_1) == "low"

    # When outliers are clustered, the medians on both sides still track the underlying series.
    series_continues = median_after >= median_before - tolerance
    is_dropout = (
        series_continues & (km < median_before - tolerance) & (km <= lag_1 + tolerance)
    )
    is_spike = (
        series_continues
        & (km > greatest(median_after, lead_2) + tolerance)
        & (km >= lead_1 - tolerance)
    )
    # If the series ends or restarts right after a spike, only the daily distance limit detects it.
    max_increase = _days_between(col("since"), col("di_datafile")) * _MAX_KM_PER_DAY
    exceeds_limit = (km - greatest(lag_1, median_before) > max_increase) & (
        km > coalesce_zero(median_after) + tolerance
    )
    flaw = when(is_isolated_dropout | is_dropout, "dropout").when(
        is_isolated_spike | is_spike | exceeds_limit, "spike"
    )
    return with_neighbours.withColumn("flaw", coalesce("flaw", flaw)).select(
        *daily_readings.columns
    )


def _identify_decrease_outlier(
    before: Column, high: Column, low: Column, after: Column
) -> Column:
    """Given four consecutive readings, identify which of the middle two causes a decrease, if any.

    A reading is the outlier if its neighbours are consistent without it. If that holds for both,
    the outlier is the one further from the line between the outer two.
    """
    tolerance = COUNTER_NOISE_KM
    valid_without_high = low >= coalesce_zero(before) - tolerance
    valid_without_low = after >= high - tolerance
    high_is_further = valid_without_high & (high + low > before + after)
    outlier = when(high_is_further, "high").when(valid_without_low, "low")
    return when(high - low > tolerance, outlier.when(valid_without_high, "high"))


def _accumulate(daily_readings: DataFrame) -> DataFrame:
    """Accumulate trusted readings across restarts, clamping other decreases to the running max."""
    partition_columns = [*TERM_KEY, "flaw"]
    term_window = Window.partitionBy(*partition_columns).orderBy("di_datafile")
    km = col("km_reported")
    file_date = col("di_datafile")
    previous_km = coalesce_zero(lag(km).over(term_window))
    previous_date = lag(file_date).over(term_window)

    elapsed_days = _days_between(previous_date, file_date)
    expected_km = (
        previous_km
        * elapsed_days
        / _days_between(col("data_attivazione"), previous_date)
    )
    is_low = (km * 2 < previous_km) | (km <= expected_km * _MAX_PACE_FACTOR)
    is_plausible = is_low & (km <= elapsed_days * _MAX_KM_PER_DAY)
    max_increase = (
        _days_between(file_date, lead(file_date).over(term_window)) * _MAX_KM_PER_DAY
    )
    series_continues = coalesce_zero(lead(km).over(term_window) - km).between(
        -COUNTER_NOISE_KM, max_increase
    )

    status = when(km >= previous_km - COUNTER_NOISE_KM, "ok").when(
        is_plausible & series_continues, "restart"
    )
    classified = daily_readings.withColumns(
        {
            "status": coalesce("flaw", status.otherwise("setback")),
            "change": km - previous_km,
        }
    )
    increment = when(col("status") == "restart", km).when(
        col("flaw").isNull(), col("change")
    )
    with_total = classified.withColumn(
        "total",
        F.sum(increment).over(cumulative_window(partition_columns, "di_datafile")),
    )
    return with_total.withColumn(
        "total",
        F.max("total").over(cumulative_window(partition_columns, "di_datafile")),
    )


def _interpolate(daily_readings: DataFrame) -> DataFrame:
    """Interpolate gaps linearly, starting each term at 0 and forward-filling its last total."""
    trusted_reading = when(
        col("total").isNotNull(), struct("di_datafile", "total", "km_reported")
    )
    with_bounds = daily_readings.withColumns(
        {
            "left": last(trusted_reading, ignorenulls=True).over(
                cumulative_window(TERM_KEY, "di_datafile")
            ),
            "right": last(trusted_reading, ignorenulls=True).over(
                cumulative_window(TERM_KEY, desc("di_datafile"))
            ),
        }
    )
    start_date = coalesce("left.di_datafile", "data_attivazione")
    start_km = coalesce_zero("left.total")
    elapsed_days = greatest(datediff("di_datafile", start_date), lit(0))
    gap_days = datediff("right.di_datafile", start_date)
    increment = try_divide((col("right.total") - start_km) * elapsed_days, gap_days)
    return with_bounds.withColumns(
        {
            "km_repaired": F.round(start_km + coalesce_zero(increment), 2),
            "km_stand_in": coalesce(
                "left.km_reported", "right.km_reported", "km_reported"
            ),
        }
    )


@job
def counter_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each term's counter series without spikes, dropouts and unreadable values."""
    return cast_decimals_to_double(repair_series(read_snapshots(spark, data_dir)))


@job
def ledger_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance the ledger overcounts per term due to spikes and dropouts."""
    return cast_decimals_to_double(measure_overcount(read_snapshots(spark, data_dir)))
