"""Fleet distance by vehicle type and owner residence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    trunc,
    when,
    year,
)

from boxledger.identity.register import join_registry_as_of
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.plans.distance import build_plate_days, vehicle_days
from boxledger.schema import VEHICLE_KEY, VEHICLE_TYPE_COLUMNS
from boxledger.sources.tables import read_snapshots, read_table


def build_distance_cube(daily_km: DataFrame) -> DataFrame:
    """Build a cube of distance and vehicle counts by category, fuel, emission class and year.

    ``rolled_up`` is the grouping ID bitmask (8, 4, 2 and 1 for the rolled-up dimensions), which
    distinguishes subtotals from actual nulls. Each vehicle has one type, so counts are additive
    across types; across years, a vehicle is counted in its first year only. The cube therefore
    needs no distinct count and runs on a few hundred pre-aggregated rows.
    """
    vehicle_years = daily_km.groupBy(
        *VEHICLE_KEY, year("di_datafile").alias("file_year")
    ).agg(F.sum("km_day").alias("km"))
    is_first_year = col("file_year") == F.min("file_year").over(
        Window.partitionBy(*VEHICLE_KEY)
    )
    dimensions = (*VEHICLE_TYPE_COLUMNS, "file_year")
    grouped = vehicle_years.withColumn("is_new", is_first_year).groupBy(*dimensions)
    pre_aggregated = grouped.agg(
        count("*").alias("present"),
        count_if("is_new").alias("new"),
        F.sum("km").alias("km"),
    )
    n_vehicles = when(grouping("file_year") == 1, F.sum("new")).otherwise(
        F.sum("present")
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        n_vehicles.alias("vehicles"),
        F.sum("km").alias("km"),
    )
    return totals.withColumn(
        "km_per_vehicle", col("km").cast("double") / col("vehicles")
    )


def sum_by_residence(daily_km: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum plate distance by quarter and the owner's town of residence as of the file date.

    Distance from unregistered plates is retained with a null town.
    """
    with_residence = join_registry_as_of(
        daily_km, "di_datafile", registry, ["province", "town", "owner_id"]
    )
    quarter = trunc("di_datafile", "quarter").alias("quarter_start")
    keys = ("quarter_start", "province", "town")
    plate_totals = with_residence.groupBy(
        quarter, *keys[1:], "targa_hmac", "owner_id"
    ).agg(F.sum("km_day").alias("km"))
    return plate_totals.groupBy(*keys).agg(
        count_distinct("targa_hmac").alias("plates"),
        count_distinct("owner_id").alias("owners"),
        F.sum("km").alias("km"),
    )


@job
def fleet_distance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and vehicles by category, fuel, emission class and year, with subtotals."""
    return cast_decimals_to_double(
        build_distance_cube(vehicle_days(read_snapshots(spark, data_dir)))
    )


@job
def distance_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute distance to the town where each vehicle's owner lived at the time, by quarter."""
    registry = read_table(spark, data_dir, "vehicle_registry")
    return cast_decimals_to_double(
        sum_by_residence(build_plate_days(read_snapshots(spark, data_dir)), registry)
    )
