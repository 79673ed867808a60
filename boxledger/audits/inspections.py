"""Stratified sampling of vehicles for physical box inspections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, concat, lit, sha2, substring

from boxledger.jobs import job
from boxledger.operators.ranks import take_smallest
from boxledger.plans.cleaning import valid_snapshots
from boxledger.scheme import RUN_DATE
from boxledger.sources.tables import read_snapshots

_SAMPLE_PERCENT = 5

# The leading hex digits of the sampling hash split a stratum into 4,096 uniform buckets.
_BAND_DIGITS = 3


def draw_sample(
    snapshots: DataFrame, run_date: date, percent: int = _SAMPLE_PERCENT
) -> DataFrame:
    """Sample ``percent`` of the plates, rounded up, from each provider and emission class.

    Selects the plates with the smallest ``ticket``, the SHA-256 of the run date and plate hash.
    This makes the sample reproducible and independent of how often a plate reports.
    """
    stratum_key = ["tsp", "classe_ambientale"]
    valid_rows = valid_snapshots(snapshots.where(col("targa_hmac").isNotNull()))
    sample_hash = sha2(concat(lit(f"{run_date}|"), "targa_hmac"), 256)
    candidates = (
        valid_rows.select(*stratum_key, "targa_hmac")
        .distinct()
        .withColumn("ticket", sample_hash)
    )
    stratum_size = col("group_size")
    sample_size = ceil(stratum_size * percent / 100)
    bucket = substring("ticket", 1, _BAND_DIGITS)
    sampled = take_smallest(candidates, stratum_key, "ticket", bucket, sample_size)
    return sampled.select(
        *candidates.columns,
        stratum_size.alias("stratum_size"),
        sample_size.alias("sample_size"),
        (stratum_size / sample_size).alias("weight"),
    )


@job
def inspection_sample(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Draw a reproducible sample of plates, stratified by provider and emission class."""
    return draw_sample(read_snapshots(spark, data_dir), run_date)
