"""Train a tampering classifier on risk signals, using inspection results as labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxledger.audits.tampering import RISK_SIGNALS, score_signal, tamper_risk_scores
from boxledger.jobs import job
from boxledger.models.training import (
    add_probability,
    build_feature_vector,
    split_by_time,
)
from boxledger.operators.latest import get_max_row_per_key
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_table


def predict_tampering(scores: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one row per scored plate with its latest inspection result, if any, and ``p_tampered``.

    ``scores`` holds each vehicle's risk signals and rule-based ``risk_score``; each plate takes the
    maximum across its vehicles. Inspections follow tip-offs, which introduces selection bias:
    ``p_tampered`` is conditional on being inspected and overstates the fleet-wide probability.
    """
    plate_features = scores.groupBy("targa_hmac").agg(
        F.max("risk_score").alias("risk_score"),
        build_feature_vector([F.max(score_signal(signal)) for signal in RISK_SIGNALS]),
    )
    conclusive = inspections.where(col("tampered").isNotNull())
    labels = get_max_row_per_key(
        conclusive, ["targa_hmac"], ["inspected_on", "inspection_id", "tampered"]
    )
    split = split_by_time("tampered", "inspected_on", unlabelled="unlabelled")
    labelled = plate_features.join(labels, "targa_hmac", "left")
    dataset = checkpoint(
        labelled.select("targa_hmac", "tampered", split, "risk_score", "features")
    )
    return add_probability(dataset, "tampered", "p_tampered").drop("features")


@job
def tampering_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on inspection results and predict the probability of box tampering for each plate."""
    inspections = read_table(spark, data_dir, "box_inspections")
    return predict_tampering(tamper_risk_scores(spark, data_dir), inspections)
