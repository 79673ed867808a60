"""Identity resolution for plate hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, replace

from boxledger.functions.text import fold_code
from boxledger.jobs import job
from boxledger.operators.graphs import find_connected_components
from boxledger.operators.joins import join_aggregate
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots


def group_hashes(snapshots: DataFrame) -> DataFrame:
    """Label each hash with the minimum hash connected to it through shared number plates.

    A group of several hashes is one history split by rehashing, or several merged by wrong plates.
    Each hash is linked only to the minimum hash of each of its plates, so the edge count stays
    linear even when many hashes share a plate.
    """
    plate = nullif(fold_code(replace("targa", lit(" "))), lit("")).alias("plate")
    raw_pairs = snapshots.where(col("targa_hmac").isNotNull()).select(
        "targa_hmac", "targa"
    )
    pairs = checkpoint(raw_pairs.distinct().select("targa_hmac", plate))

    with_plate = pairs.where(col("plate").isNotNull())
    min_hashes = with_plate.groupBy("plate").agg(F.min("targa_hmac").alias("anchor"))
    components = find_connected_components(
        join_aggregate(with_plate, min_hashes, "plate"), "targa_hmac", "anchor"
    )

    # Attribute each plate to its minimum hash (``anchor``) so that it is counted exactly once.
    plate_flags = pairs.selectExpr("targa_hmac", "0 AS plates").union(
        min_hashes.selectExpr("anchor", "1")
    )
    plate_counts = plate_flags.groupBy("targa_hmac").agg(
        F.sum("plates").alias("plates")
    )
    members = plate_counts.join(
        components.toDF("targa_hmac", "least"), "targa_hmac", "left"
    ).select(
        "targa_hmac", coalesce("least", "targa_hmac").alias("group_hmac"), "plates"
    )
    group_sizes = members.groupBy("group_hmac").agg(
        count("*").alias("n_hashes"), F.sum("plates").alias("n_plates")
    )
    return join_aggregate(members, group_sizes, "group_hmac").select(
        "targa_hmac", *group_sizes.columns
    )


@job
def plate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plate hashes that are connected through shared plaintext number plates."""
    return group_hashes(read_snapshots(spark, data_dir))
