"""Steps that aggregate settled rows per term and contract, and join the aggregates back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxledger.jobs import job
from boxledger.operators.columns import decode_null, encode_null
from boxledger.operators.series import NO_SKEWED_KEYS
from boxledger.plans import terms
from boxledger.plans.cleaning import clean_snapshots
from boxledger.plans.revocations import settle_readings, build_settled_outline
from boxledger.schema import CONTRACT_KEY, LIFECYCLE_DATES
from boxledger.scheme import NO_REVOCATION_SENTINEL
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots
from boxledger.steps.ledger import load_lifecycle_rows


@job
def distinct_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lifecycle date combinations in each contract's cleaned snapshots."""
    cleaned_df = clean_snapshots(read_snapshots(spark, data_dir))
    return cleaned_df.select(*CONTRACT_KEY, *LIFECYCLE_DATES).distinct()


@job
def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count effective revocations per contract, omitting contracts with none."""
    return terms.count_revocations(
        build_settled_outline(read_snapshots(spark, data_dir))
    )


@job
def count_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms reported without a revocation per contract, omitting contracts with none."""
    return terms.count_renewals(build_settled_outline(read_snapshots(spark, data_dir)))


@job
def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the days served in the term, as implied by each settled row."""
    return terms.add_days_served(*load_lifecycle_rows(spark, data_dir, settle_readings))


@job
def completion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each settled row's completion ratio: its days served as a fraction of the term."""
    return terms.add_completion(service_days(spark, data_dir))


@job
def merge_term_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row-level days served into a single value per term."""
    settled_df = build_settled_outline(read_snapshots(spark, data_dir))
    return terms.merge_served_days(terms.add_days_served(settled_df, NO_SKEWED_KEYS))


@job
def join_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join contract-level renewal and revocation counts onto each settled row."""
    settled_df, _ = load_lifecycle_rows(spark, data_dir, settle_readings)
    return terms.join_totals(checkpoint(settled_df))


@job
def join_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the term-level completion ratio onto each settled row."""
    served_df = checkpoint(service_days(spark, data_dir))
    return terms.join_completion(served_df, served_df)


@job
def sentinel_encode(
    spark: SparkSession, data_dir: str, stand_in: date = NO_REVOCATION_SENTINEL
) -> DataFrame:
    """Return terms with a sentinel for null revocation dates, for tools without null-safe joins."""
    served_terms_df = terms.list_served_terms(read_snapshots(spark, data_dir))
    return encode_null(served_terms_df, "data_revoca", stand_in)


@job
def sentinel_decode(
    spark: SparkSession, data_dir: str, stand_in: date = NO_REVOCATION_SENTINEL
) -> DataFrame:
    """Equi-join the completion ratio on sentinel-encoded keys, then decode the sentinel to null."""
    served_df = checkpoint(
        encode_null(service_days(spark, data_dir), "data_revoca", stand_in)
    )
    join_keys = [*CONTRACT_KEY, *LIFECYCLE_DATES]
    completion_df = checkpoint(
        terms.compute_term_completion(served_df).select(
            *join_keys, terms.COMPLETION_COLUMN
        )
    )
    joined_df = served_df.join(completion_df, join_keys, "left").select(
        *served_df.columns, terms.COMPLETION_COLUMN
    )
    return decode_null(joined_df, "data_revoca", stand_in)
