"""Approximate plate counts per provider, using sketches to avoid shuffling individual plates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from boxledger.functions.dates import month_start
from boxledger.jobs import job
from boxledger.plans.cleaning import valid_snapshots
from boxledger.sources.stages import write_stage
from boxledger.sources.tables import read_snapshots

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_REGISTER_BITS = 14

# A frequent-items sketch of this size has an error below 0.05 percent of the row count.
_TRACKED_PLATES = 10_000
_HEAVY_SHARE = 0.0175


def sketch_months(snapshots: DataFrame) -> DataFrame:
    """Compute the valid row count and a mergeable HLL sketch of plates per provider and month."""
    valid = valid_snapshots(snapshots.where(col("targa_hmac").isNotNull()))
    # Hash first so that empty strings, which the sketch would skip, are counted.
    plate_sketch = hll_sketch_agg(xxhash64("targa_hmac"), _REGISTER_BITS)
    return valid.groupBy("tsp", month_start("di_datafile").alias("month_start")).agg(
        count("*").alias("n_rows"), plate_sketch.alias("sketch")
    )


def estimate_plates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates by month, by year and overall, per provider and across providers."""
    labels = (date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy"))
    periods = sketches.withColumn("period", explode(array(*labels, lit("all"))))
    return periods.groupingSets([["period", "tsp"], ["period"]], "period", "tsp").agg(
        (grouping("tsp") == 1).alias("all_providers"),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("plates"),
    )


def find_heavy_plates(
    snapshots: DataFrame, min_share: float = _HEAVY_SHARE
) -> DataFrame:
    """Find heavy hitters: plates with an estimated ``min_share`` or more of a provider's rows."""
    k = lit(int(1 / min_share) + 1)
    top_k = call_function("approx_top_k", col("targa_hmac"), k, lit(_TRACKED_PLATES))
    with_plate = snapshots.where(col("targa_hmac").isNotNull())
    provider_stats = with_plate.groupBy("tsp").agg(
        top_k.alias("top"), count("*").alias("provider_rows")
    )
    exploded = inline("top").alias("targa_hmac", "est_rows")
    plate_counts = provider_stats.select("tsp", exploded, "provider_rows")
    return plate_counts.where(col("est_rows") >= col("provider_rows") * min_share)


@job
def approx_reporting_plates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate reporting plates per provider and period from small stored monthly sketches."""
    sketches = sketch_months(read_snapshots(spark, data_dir))
    return estimate_plates(write_stage(sketches, "plate_sketches", target))


@job
def approx_heavy_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter plates in each provider's feed, such as placeholders."""
    return find_heavy_plates(read_snapshots(spark, data_dir))
