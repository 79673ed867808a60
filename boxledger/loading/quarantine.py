"""Quarantine snapshots rejected by the daily job so that providers can correct them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from boxledger.jobs import job
from boxledger.plans.cleaning import add_rejection_reason
from boxledger.sources.folders import read_parquet, resolve_target_folder
from boxledger.sources.tables import read_snapshots, repartition_for_parsing


class RowCountMismatchError(RuntimeError):
    """Raised when the written row count does not match the input row count."""


def get_rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the raw snapshots that have no valid term, each with its rejection ``reason``."""
    return add_rejection_reason(snapshots).where(col("reason").isNotNull())


def write_accepted_and_quarantined(snapshots: DataFrame, target: str) -> DataFrame:
    """Write accepted and quarantined snapshots to separate partitions and return the latter.

    Both partitions are written in one pass, then the row count is reconciled against the input.
    """
    outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    validated = add_rejection_reason(repartition_for_parsing(snapshots)).withColumn(
        "outcome", outcome
    )
    path = f"{target}/sorted_snapshots"
    validated.write.mode("overwrite").partitionBy("outcome").parquet(path)

    stored = read_parquet(snapshots.sparkSession, validated.schema, path)
    counts = dict(stored.groupBy("outcome").count().collect())
    input_count = snapshots.count()
    if sum(counts.values()) != input_count:
        raise RowCountMismatchError(
            f"{input_count} snapshots came in, but {path} holds {counts}"
        )
    return stored.where(col("outcome") == "quarantined").drop("outcome")


@job
def snapshot_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the snapshots rejected by the daily job, each with its rejection reason."""
    return write_accepted_and_quarantined(
        read_snapshots(spark, data_dir), resolve_target_folder(spark, target)
    )
