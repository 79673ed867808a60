"""Forecast a term's final distance from its first four months."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    datediff,
    dayofyear,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sin,
    struct,
    when,
)

from boxledger.jobs import job
from boxledger.models.training import (
    add_median_estimate,
    build_feature_vector,
    split_by_time,
)
from boxledger.plans.cleaning import get_counter_readings
from boxledger.schema import TERM_KEY
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots

EARLY_DAYS = (30, 120)
FINAL_DAYS = (0, 30)

# Very few vehicles sustain a higher rate for a month, so anything above is treated as a counter spike.
_MAX_KM_PER_DAY = 200.0

# Maximum absolute correction the model can apply to a forecast, on the natural log scale.
_MAX_CORRECTION = 10.0


def forecast_terms(snapshots: DataFrame) -> DataFrame:
    """Return the forecast and, if known, actual final distance of each term with an early reading.

    The baseline extrapolates the median early km per day over the full term, which is robust to a
    single bad reading. A model learns a multiplicative correction from the baseline's magnitude,
    the term's limit and the season in which the rate was measured. Without training data, the
    forecast falls back to linear extrapolation from the latest early reading.
    """
    term_days = datediff("data_fine_adesione", "data_attivazione")
    linear_forecast = greatest("early_km", lit(0)) * term_days / col("early_days")
    log_baseline = log1p(_clip(col("pace"), 0, _MAX_KM_PER_DAY) * term_days)
    has_limit = col("km_limit") > 0
    season_angle = (dayofyear("data_attivazione") + col("early_days") / 2) * (
        2 * math.pi / 365
    )
    features = [
        log_baseline,
        log_baseline * log_baseline,
        _clip(log1p(linear_forecast) - log_baseline, -1, 1),
        when(has_limit, log("km_limit")),
        has_limit,
        sin(season_angle),
        cos(season_angle),
    ]
    dataset = _summarise_terms(snapshots).withColumns(
        {
            "split": split_by_time("final_km", "data_fine_adesione", unlabelled="open"),
            "features": build_feature_vector(features),
            "error": log1p(greatest("final_km", lit(0))) - log_baseline,
        }
    )
    predictions = add_median_estimate(checkpoint(dataset), "error", "correction")
    correction = _clip(col("correction"), -_MAX_CORRECTION, _MAX_CORRECTION)
    model_forecast = F.round(expm1(greatest(log_baseline + correction, lit(0))), 2)
    forecast = (
        when(col("correction").isNull(), linear_forecast)
        .otherwise(model_forecast)
        .alias("forecast_km")
    )
    return predictions.select(
        *TERM_KEY, "early_days", "early_km", "final_km", "split", forecast
    )


def _summarise_terms(snapshots: DataFrame) -> DataFrame:
    age_days = datediff("di_datafile", "data_attivazione")
    km = col("km_tot").cast("double")
    is_early = age_days.between(*EARLY_DAYS)
    is_final = datediff("data_fine_adesione", "di_datafile").between(*FINAL_DAYS)
    reading = struct(age_days.alias("age"), km.alias("km"))
    early_reading, final_reading = (
        F.max(when(in_period, reading)) for in_period in (is_early, is_final)
    )
    grouped = (
        get_counter_readings(snapshots).where(is_early | is_final).groupBy(*TERM_KEY)
    )
    terms = grouped.agg(
        early_reading["age"].alias("early_days"),
        early_reading["km"].alias("early_km"),
        final_reading["km"].alias("final_km"),
        percentile_approx(when(is_early, km / age_days), 0.5).alias("pace"),
        F.max(when(is_early, col("km_max_percorribili"))).alias("km_limit"),
    )
    return terms.where(col("early_days").isNotNull())


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


@job
def term_distance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each term's final distance, to warn owners likely to exceed their allowance."""
    return forecast_terms(read_snapshots(spark, data_dir))
