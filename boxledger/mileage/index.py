"""Monthly driving index, adjusted for changes in fleet composition."""

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    unix_date,
)

from boxledger.functions.dates import month_start
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.plans.distance import vehicle_days
from boxledger.schema import VEHICLE_KEY
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots

# A monthly distance above this threshold indicates a counter error or a placeholder plate.
_MAX_PLAUSIBLE_KM = 10_000
_ITERATIONS = 10


def fit_driving_index(daily_km: DataFrame, iterations: int = _ITERATIONS) -> DataFrame:
    """Fit the multiplicative model: monthly distance = vehicle effect * monthly index.

    Vehicle effects and indexes are updated alternately, and the indexes are normalised to a mean
    of 1. Only per-month aggregates are collected to the driver. A vehicle's effect is linear in its
    distance, so vehicles observed in the same months are pre-aggregated and iterations need no join.
    """
    vehicle_months = daily_km.groupBy(
        *VEHICLE_KEY, unix_date(month_start("di_datafile")).alias("month")
    ).agg(F.sum("km_day").alias("km"))
    plausible = vehicle_months.where((col("km") > 0) & (col("km") <= _MAX_PLAUSIBLE_KM))
    monthly_series = sort_array(collect_list(struct("month", "km"))).alias("cells")
    vehicles = checkpoint(
        plausible.groupBy(*VEHICLE_KEY).agg(monthly_series).select("cells")
    )

    by_month = vehicles.select(inline("cells")).groupBy("month")
    monthly_totals = by_month.agg(count("*").alias("vehicles"), F.sum("km").alias("km"))
    with_pattern = vehicles.select(col("cells.month").alias("months"), inline("cells"))
    pattern_totals = checkpoint(
        with_pattern.groupBy("months").agg(F.sum("km").cast("double").alias("km"))
    )

    km_by_month = {row.month: float(row.km) for row in monthly_totals.collect()}
    index = dict.fromkeys(km_by_month, 1.0)
    for _ in range(iterations):
        index = {
            month: km_by_month[month] / effect_sum
            for month, effect_sum in _sum_levels(pattern_totals, index)
        }
    mean_index = fmean(index.values() or [1.0])
    return monthly_totals.select(
        date_from_unix_date("month").alias("month_start"),
        "vehicles",
        "km",
        (_to_map_column(index)[col("month")] / mean_index).alias("driving_index"),
    )


def _sum_levels(
    pattern_totals: DataFrame, index: dict[int, float]
) -> list[tuple[int, float]]:
    """Estimate the vehicle effects (``level``) given ``index`` and sum them per month."""
    index_map = _to_map_column(index)
    exposure = aggregate("months", lit(0.0), lambda acc, month: acc + index_map[month])
    effects = pattern_totals.select("months", (col("km") / exposure).alias("level"))
    by_month = effects.select(explode("months").alias("month"), "level").groupBy(
        "month"
    )
    return by_month.sum("level").collect()


def _to_map_column(index: dict[int, float]) -> Column:
    entries = ", ".join(f"{month}, {value!r}D" for month, value in index.items())
    return expr(f"map({entries})").cast("map<int,double>")


@job
def monthly_driving_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a monthly driving index adjusted for fleet composition."""
    return cast_decimals_to_double(
        fit_driving_index(vehicle_days(read_snapshots(spark, data_dir)))
    )
