"""Classify reported revocations as genuine or false, using clerks' verdicts as labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    log1p,
)

from boxledger.audits import revocation_evidence as evidence
from boxledger.audits.revocation_rules import REVOCATION_KEY, get_latest_verdicts
from boxledger.jobs import job
from boxledger.models.training import (
    add_probability,
    build_feature_vector,
    split_by_time,
)
from boxledger.operators.events import is_reversed
from boxledger.plans.cleaning import valid_snapshots
from boxledger.plans.distance import build_plate_days
from boxledger.scheme import REVOCATION_WINDOW_DAYS
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots, read_table


def build_claim_features(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per plate and reported revocation date, with its ``features``.

    The features cover how the date was reported, proximity to other revocation dates, box
    messages, and driving activity after the revocation.
    """
    revocation_date = col("data_revoca")
    revoked = valid_snapshots(snapshots.where(revocation_date.isNotNull())).dropna(
        subset=REVOCATION_KEY
    )
    is_reactivated = is_reversed(
        "data_revoca", "data_riattivazione", REVOCATION_WINDOW_DAYS
    )
    plate_window = Window.partitionBy("targa_hmac").orderBy(revocation_date)
    claims = revoked.groupBy(*REVOCATION_KEY).agg(
        count("*").alias("n_rows"),
        datediff(F.max("di_datafile"), revocation_date).alias("repeated_for"),
        bool_or(revocation_date <= col("data_attivazione")).alias("before_term"),
        bool_or(revocation_date >= col("data_fine_adesione")).alias("after_term"),
        bool_or(is_reactivated).alias("healed"),
        datediff(revocation_date, lag(revocation_date).over(plate_window)).alias(
            "since_previous"
        ),
        datediff(lead(revocation_date).over(plate_window), revocation_date).alias(
            "until_next"
        ),
    )
    plate_days = build_plate_days(evidence.filter_revoked_plate_snapshots(snapshots))
    enriched_claims = evidence.add_box_messages(
        evidence.add_driving_after(claims, plate_days), events
    )
    features = [
        log1p("n_rows"),
        log1p(greatest("repeated_for", lit(0))),
        col("before_term"),
        col("after_term"),
        col("healed"),
        col("since_previous") <= REVOCATION_WINDOW_DAYS,
        col("until_next") <= REVOCATION_WINDOW_DAYS,
        log1p(greatest("km_after", lit(0))),
        log1p("days_reported"),
        log1p("n_faults"),
        col("removal_event_id").isNotNull(),
    ]
    return enriched_claims.select(*REVOCATION_KEY, build_feature_vector(features))


def score_claims(
    snapshots: DataFrame, events: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each reported revocation's latest verdict, if any, and probability of being genuine."""
    split = split_by_time("genuine", "data_revoca", unlabelled="unlabelled")
    labelled = build_claim_features(snapshots, events).join(
        get_latest_verdicts(reviews), REVOCATION_KEY, "left"
    )
    dataset = checkpoint(labelled.select(*REVOCATION_KEY, "genuine", split, "features"))
    return add_probability(dataset, "genuine", "p_genuine").drop("features")


@job
def false_revocation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which reported revocations are genuine, using clerks' verdicts as labels."""
    return score_claims(
        read_snapshots(spark, data_dir),
        read_table(spark, data_dir, "box_events"),
        read_table(spark, data_dir, "revocation_reviews"),
    )
