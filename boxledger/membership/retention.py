"""Cohort retention, survival analysis and changes in distance after renewal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    lit,
    product,
    when,
)

from boxledger.functions.dates import month_number, month_start
from boxledger.jobs import job
from boxledger.membership.terms import line_up_terms, of_next_term
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.joins import join_null_safe
from boxledger.operators.ranks import exact_median
from boxledger.operators.spans import cumulative_window
from boxledger.plans.cleaning import valid_snapshots
from boxledger.schema import VEHICLE_KEY
from boxledger.scheme import RUN_DATE
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute monthly retention of reporting vehicles, with cohorts by first activation month.

    ``on_later_term`` counts the vehicles reporting under a term other than their first.
    """
    month = month_number("di_datafile").alias("month")
    by_vehicle_month = valid_snapshots(snapshots).groupBy(*VEHICLE_KEY, month)
    activations = by_vehicle_month.agg(
        F.min("data_attivazione").alias("earliest"),
        F.max("data_attivazione").alias("latest"),
    )
    vehicle_window = Window.partitionBy(*VEHICLE_KEY)
    first_activation = F.min("earliest").over(vehicle_window)
    vehicle_months = activations.select(
        month_start(first_activation).alias("cohort_month"),
        (col("month") - month_number(first_activation)).alias("months_since"),
        (col("latest") > first_activation).alias("on_later_term"),
        (col("month") == F.min("month").over(vehicle_window)).alias("first_seen"),
    )
    counts = vehicle_months.groupBy("cohort_month", "months_since").agg(
        count_if("first_seen").alias("cohort_size"),
        count("*").alias("reporting"),
        count_if("on_later_term").alias("on_later_term"),
    )
    cohort_size = F.sum("cohort_size").over(Window.partitionBy("cohort_month"))
    cohorts = counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("reporting") / cohort_size}
    )
    return cohorts.where(col("months_since") >= 0)


def estimate_survival(terms: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per emission class, with revocation as the event.

    Terms that reach their end date or are still active on the run date are right-censored.
    """
    revoked_on = col("revoked_on")
    duration = datediff(least("ended_on", lit(run_date)), "data_attivazione")
    is_revoked_early = (revoked_on < col("data_fine_adesione")) & (
        revoked_on <= run_date
    )
    started_terms = terms.where(col("data_attivazione") <= run_date)
    durations = started_terms.groupBy(
        "classe_ambientale", duration.alias("duration_days")
    ).agg(count("*").alias("at_risk"), count_if(is_revoked_early).alias("revoked"))
    at_risk_window = Window.partitionBy("classe_ambientale").orderBy(
        desc("duration_days")
    )
    risk_table = durations.withColumn("at_risk", F.sum("at_risk").over(at_risk_window))
    survival = product(1 - col("revoked") / col("at_risk"))
    return risk_table.where(col("revoked") > 0).withColumn(
        "survival",
        survival.over(cumulative_window(["classe_ambientale"], "duration_days")),
    )


def compare_renewed_terms(terms: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Compare distance in renewed terms with the next term, if that term completed unrevoked."""
    keys = ["classe_ambientale", "term_no"]
    is_completed = col("revoked_on").isNull() & (col("data_fine_adesione") <= run_date)
    with_next_km = terms.withColumn(
        "next_km", of_next_term(when(is_completed, col("km")))
    )
    comparable = with_next_km.where(
        (col("outcome") == "renewed") & col("next_km").isNotNull()
    )
    change = (col("next_km") - col("km")).alias("change")
    pairs = checkpoint(comparable.select(*keys, "km", "next_km", change))
    totals = pairs.groupBy(*keys).agg(
        count("*").alias("pairs"),
        count_if(col("change") < 0).alias("drove_less"),
        F.sum("km").alias("km_before"),
        F.sum("next_km").alias("km_after"),
    )
    return join_null_safe(
        totals, exact_median(pairs, keys, "change", "median_change_km"), keys
    )


@job
def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles still reporting in each monthly cohort, and those on a later term."""
    return compute_cohort_retention(read_snapshots(spark, data_dir))


@job
def revocation_survival(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the probability that a term survives unrevoked, by duration and emission class."""
    return estimate_survival(
        line_up_terms(read_snapshots(spark, data_dir), run_date), run_date
    )


@job
def renewal_distance_change(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure whether owners drive less after renewing, by emission class and term number."""
    terms = line_up_terms(read_snapshots(spark, data_dir), run_date)
    return cast_decimals_to_double(compare_renewed_terms(terms, run_date))
