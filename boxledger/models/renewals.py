"""Predict whether an owner will renew, one month before the term ends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_sub,
    datediff,
    least,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from boxledger.identity.register import join_registry_as_of
from boxledger.jobs import job
from boxledger.membership.terms import line_up_terms
from boxledger.models.training import (
    add_probability,
    build_feature_vector,
    split_by_time,
)
from boxledger.operators.joins import join_null_safe
from boxledger.plans.cleaning import get_counter_readings
from boxledger.schema import TERM_KEY, VEHICLE_KEY, VEHICLE_TYPE_COLUMNS
from boxledger.scheme import RUN_DATE
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots, read_table

NOTICE_DAYS = 30

# Cap features so that counter spikes and long reporting gaps do not dominate the linear model.
_MAX_USED_SHARE = 2.0
_MAX_SILENT_DAYS = 180


def build_renewal_features(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per term, with ``features`` as of ``NOTICE_DAYS`` before its end date."""
    cutoff = date_sub("data_fine_adesione", NOTICE_DAYS)
    known_at_cutoff = col("di_datafile") <= cutoff
    reading = struct("di_datafile", "km_tot", "km_max_percorribili")
    terms = (
        get_counter_readings(snapshots)
        .groupBy(*TERM_KEY)
        .agg(
            F.max(when(known_at_cutoff, reading)).alias("latest"),
            bool_or(known_at_cutoff & col("data_revoca").isNotNull()).alias(
                "revocation_seen"
            ),
            F.min("di_datafile").alias("first_report"),
        )
    )
    # No data leakage: a report that predates activation is well before the cutoff.
    first_report = F.min("first_report").over(Window.partitionBy(*VEHICLE_KEY))
    is_returning = first_report < col("data_attivazione")
    terms = checkpoint(terms.withColumns({"returning": is_returning, "cutoff": cutoff}))

    join_keys = ["targa_hmac", "cutoff"]
    registry_with_type = registry.withColumn(
        "registered_type", struct(*VEHICLE_TYPE_COLUMNS)
    )
    registry_at_cutoff = join_registry_as_of(
        terms.select(join_keys).distinct(),
        "cutoff",
        registry_with_type,
        ["built_year", "registered_type"],
    )
    used_share = try_divide("latest.km_tot", "latest.km_max_percorribili")
    features = [
        when(used_share > _MAX_USED_SHARE, _MAX_USED_SHARE).when(
            used_share > 0, used_share
        ),
        used_share >= 1,
        used_share.isNull(),
        least(datediff("cutoff", "latest.di_datafile"), lit(_MAX_SILENT_DAYS)),
        col("revocation_seen"),
        col("returning"),
        year("cutoff") - col("built_year").cast("long"),
        col("built_year").isNull(),
        col("registered_type") != struct(*VEHICLE_TYPE_COLUMNS),
    ]
    return terms.join(registry_at_cutoff, join_keys).select(
        *TERM_KEY, build_feature_vector(features)
    )


def score_renewals(
    snapshots: DataFrame, registry: DataFrame, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the outcome and renewal probability for each unrevoked term of a registered plate."""
    outcome = col("outcome")
    terms = line_up_terms(snapshots, run_date).where(outcome != "revoked")
    renewed = when(outcome != "open", outcome == "renewed").alias("renewed")
    registered_plates = registry.select("targa_hmac").distinct()
    labelled = terms.join(registered_plates, "targa_hmac", "left_semi").select(
        *TERM_KEY, renewed
    )
    split = split_by_time("renewed", "data_fine_adesione", unlabelled="open")
    dataset = join_null_safe(
        labelled.select("*", split),
        build_renewal_features(snapshots, registry),
        TERM_KEY,
    )
    return add_probability(checkpoint(dataset), "renewed", "p_renew").drop("features")


@job
def renewal_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict, a month before a term ends, whether the owner will renew."""
    registry = read_table(spark, data_dir, "vehicle_registry")
    return score_renewals(read_snapshots(spark, data_dir), registry, run_date)
