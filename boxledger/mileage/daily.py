"""Daily distance: rolling sums per vehicle, prorated totals per calendar day, and quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    when,
)

from boxledger.functions.numbers import coalesce_zero
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.spans import cumulative_window
from boxledger.plans.distance import vehicle_days
from boxledger.schema import VEHICLE_KEY
from boxledger.sources.tables import read_snapshots

# Use decimals so that shares added to a running sum cancel exactly when later subtracted.
_SHARE_TYPE = "decimal(38,16)"

_QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
_QUANTILE_ACCURACY = 10_000


def add_rolling_sums(daily_km: DataFrame) -> DataFrame:
    """Add each vehicle's distance over the last 7, 30 and 365 calendar days, current day included."""
    vehicle_window = Window.partitionBy(*VEHICLE_KEY).orderBy("day_number")

    def rolling(agg_expr: Column, n_days: int) -> Column:
        # Subtracting two cumulative frames costs the same for any window length, whereas a sliding
        # frame would be recomputed for every row.
        preceding_window = vehicle_window.rangeBetween(
            Window.unboundedPreceding, -n_days
        )
        return agg_expr.over(vehicle_window) - coalesce_zero(
            agg_expr.over(preceding_window)
        )

    return daily_km.withColumn("day_number", unix_date("di_datafile")).select(
        *VEHICLE_KEY,
        "di_datafile",
        "km_day",
        *(
            rolling(F.sum("km_day"), n_days).alias(f"km_{n_days}d")
            for n_days in (7, 30, 365)
        ),
        rolling(count("*"), 30).cast("int").alias("days_reported_30d"),
    )


def prorate_daily_distance(daily_km: DataFrame) -> DataFrame:
    """Prorate each report's distance over the days it covers, and sum by emission class and day.

    To avoid exploding each vehicle's gaps into days, a report emits a positive delta on its first
    covered day and a negative delta after its file date. Deltas are aggregated per emission class,
    and only their running totals are forward-filled.
    """
    days_covered = coalesce("days_covered", lit(1))
    share = (
        col("km_day").cast("decimal(31,13)") / days_covered.cast("decimal(7,0)")
    ).cast(_SHARE_TYPE)
    reports = daily_km.groupBy(
        "classe_ambientale", "di_datafile", days_covered.alias("covered")
    ).agg(count("*").alias("n"), F.sum(share).alias("share"))
    events = reports.selectExpr(
        "classe_ambientale",
        """stack(3, date_sub(di_datafile, covered - 1), n, share, NULL,
                    di_datafile, NULL, NULL, n,
                    date_add(di_datafile, 1), -n, -share, NULL)
           AS (day, vehicles, km, reporting)""",
    )
    deltas = events.groupBy("classe_ambientale", "day").agg(
        *(F.sum(name).alias(name) for name in ("vehicles", "km", "reporting"))
    )
    running_window = cumulative_window(["classe_ambientale"], "day")
    running_totals = deltas.withColumns(
        {
            "vehicles": F.sum("vehicles").over(running_window),
            "km": F.sum("km").over(running_window),
            "until": lead("day").over(
                Window.partitionBy("classe_ambientale").orderBy("day")
            ),
        }
    ).where(col("vehicles") > 0)
    date_range = sequence("day", date_sub("until", 1))
    calendar = running_totals.withColumn("calendar_day", explode(date_range))
    n_reporting = coalesce_zero(
        when(col("calendar_day") == col("day"), col("reporting"))
    )
    n_filled = (col("vehicles") - n_reporting).alias("vehicles_filled")
    return calendar.select(
        "classe_ambientale", "calendar_day", "vehicles", n_filled, "km"
    )


def estimate_daily_quantiles(daily_km: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of km per day, by category and emission class.

    A vehicle's first report is excluded because it covers an unknown period. The quantiles come
    from a mergeable sketch with a relative rank error of at most 1/10,000.
    """
    keys = ("categoria_veicolo", "classe_ambientale")
    km_per_day = col("km_day").cast("double") / col("days_covered")
    grouped = daily_km.where(col("days_covered").isNotNull()).groupBy(*keys)
    stats = grouped.agg(
        count("*").alias("n_values"),
        percentile_approx(km_per_day, [*_QUANTILES.values()], _QUANTILE_ACCURACY).alias(
            "km"
        ),
        F.max(km_per_day).alias("max_km"),
    )
    quantiles = (col("km")[index].alias(name) for index, name in enumerate(_QUANTILES))
    return stats.select(*keys, "n_values", *quantiles, "max_km")


@job
def rolling_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's distance per reported day and its rolling 7, 30 and 365-day sums."""
    return cast_decimals_to_double(
        add_rolling_sums(vehicle_days(read_snapshots(spark, data_dir)))
    )


@job
def daily_distance_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance per calendar day by prorating each report over the days it covers."""
    return cast_decimals_to_double(
        prorate_daily_distance(vehicle_days(read_snapshots(spark, data_dir)))
    )


@job
def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distance quantiles per vehicle category and emission class."""
    return estimate_daily_quantiles(vehicle_days(read_snapshots(spark, data_dir)))
