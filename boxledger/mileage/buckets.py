"""Distance by area, road type and driving band, and the resulting emission estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, split, when

from boxledger.functions.dates import month_start
from boxledger.functions.numbers import coalesce_zero
from boxledger.functions.text import fold_code
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.counters import counter_step
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.measures import PreviousRow
from boxledger.operators.series import SeriesSpec
from boxledger.plans.distance import apply_per_vehicle
from boxledger.schema import KM_COUNTERS, VEHICLE_TYPE_COLUMNS
from boxledger.sources.tables import read_snapshots, read_table


def sum_monthly_distance_by_counter(
    snapshots: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum distance for each of the ten counters by month and the vehicle columns ``group_cols``.

    As in the ledger, ``km_tot`` determines whether a row is an increase, noise or a reset, so the
    ten totals reconcile with the ledger. An individual counter's delta can therefore be negative.
    """

    def add_previous(readings: DataFrame, series: SeriesSpec) -> DataFrame:
        return series.add(readings, previous=PreviousRow("km_tot", *KM_COUNTERS))

    with_previous = apply_per_vehicle(snapshots, add_previous, through=KM_COUNTERS[-1])
    monthly = with_previous.groupBy(
        month_start("di_datafile").alias("month_start"), *group_cols
    ).agg(
        *(F.sum(counter_step("km_tot", part=name)).alias(name) for name in KM_COUNTERS)
    )
    name_parts = split("counter", "_")
    return monthly.unpivot(
        ["month_start", *group_cols], list(KM_COUNTERS), "counter", "km"
    ).select(
        "month_start",
        *group_cols,
        name_parts[1].alias("area"),
        name_parts[2].alias("road"),
        coalesce(get(name_parts, 3), lit("none")).alias("band"),
        "km",
    )


def estimate_emissions(snapshots: DataFrame, factors: DataFrame) -> DataFrame:
    """Estimate NOx and particulate matter emissions per month, area and emission class.

    Distance is pre-aggregated to avoid joining the factors at snapshot granularity. If a vehicle
    type and road type have several factors, the latest revision is used.
    """
    join_keys = {
        f"{name}_code": fold_code(col(name)) for name in (*VEHICLE_TYPE_COLUMNS, "road")
    }
    order_cols = ["factor_id", "nox_g_km", "pm_g_km"]
    latest_factors = get_max_row_per_key(
        factors.withColumns(join_keys), [*join_keys], order_cols
    )
    buckets = sum_monthly_distance_by_counter(
        snapshots, VEHICLE_TYPE_COLUMNS
    ).withColumns(join_keys)
    km = col("km")
    grouped = buckets.join(latest_factors, [*join_keys], "left").groupBy(
        "month_start", "area", "classe_ambientale"
    )
    return grouped.agg(
        F.sum(km).alias("km"),
        coalesce_zero(F.sum(when(col("factor_id").isNull(), km))).alias(
            "km_without_factor"
        ),
        coalesce_zero(F.sum(km * col("nox_g_km")) / 1000).alias("nox_kg"),
        coalesce_zero(F.sum(km * col("pm_g_km")) / 1000).alias("pm_kg"),
    )


@job
def bucket_distance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly distance by area, road type and driving band."""
    return cast_decimals_to_double(
        sum_monthly_distance_by_counter(read_snapshots(spark, data_dir))
    )


@job
def emission_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate NOx and particulate matter emissions by month, area and emission class."""
    factors = read_table(spark, data_dir, "emission_factors")
    return cast_decimals_to_double(
        estimate_emissions(read_snapshots(spark, data_dir), factors)
    )
