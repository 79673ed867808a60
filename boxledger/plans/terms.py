"""Term-level and contract-level metrics, computed from settled ledger rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number, struct, when

from boxledger.jobs import job
from boxledger.operators import events, terms
from boxledger.operators.series import NO_SKEWED_KEYS, SkewedKeys
from boxledger.plans.revocations import build_settled_outline
from boxledger.schema import CONTRACT_KEY, LIFECYCLE_DATES, REQUIRED_DATES, TERM_SPAN
from boxledger.scheme import TERM_DAYS
from boxledger.sources.tables import read_snapshots

TOTAL_COLUMNS = ("totale_rinnovi", "totale_revoche")
COMPLETION_COLUMN = "perc_compl_del_serv_da_rinnovo"

# Hook applied to an aggregate before it is joined back, e.g. to check its size for a broadcast.
_PrepareFn = Callable[[DataFrame], DataFrame]


def has_complete_contract_key() -> Column:
    """Return a predicate that is true when all six contract key columns are non-null.

    Rows with an incomplete key may belong to multiple contracts, so get no totals or completion.
    """
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in CONTRACT_KEY))


def add_next_activation(settled: DataFrame, crowded: SkewedKeys) -> DataFrame:
    """Add the activation date of the contract's next row, ordering revoked rows last."""
    order_by = ["data_revoca", "data_attivazione", "position"]
    return events.add_next_value(
        settled, CONTRACT_KEY, order_by, "data_attivazione", "next_activation", crowded
    )


def add_days_served(settled: DataFrame, crowded: SkewedKeys) -> DataFrame:
    """Add the term length (``giorni_anno``) and each row's days served (``giorni_diff``)."""
    return add_next_activation(settled, crowded).select(
        *settled.columns,
        terms.term_days(*TERM_SPAN, TERM_DAYS).alias("giorni_anno"),
        terms.service_days(*TERM_SPAN, "data_revoca", "next_activation").alias(
            "giorni_diff"
        ),
    )


def merge_served_days(served_df: DataFrame) -> DataFrame:
    """Aggregate term length and days served to one row per contract and set of lifecycle dates."""
    keys = [*CONTRACT_KEY, *LIFECYCLE_DATES, "giorni_anno"]
    return terms.merge_term_rows(served_df, keys, "giorni_diff")


def add_completion(served_df: DataFrame) -> DataFrame:
    """Add the completion ratio: days served as a fraction of the term length."""
    ratio = terms.completion_ratio(col("giorni_diff"), col("giorni_anno"))
    return served_df.withColumn(COMPLETION_COLUMN, ratio)


def compute_term_completion(served_df: DataFrame) -> DataFrame:
    """Compute days served and the completion ratio per contract and set of lifecycle dates."""
    return add_completion(merge_served_days(served_df))


def count_renewals(settled: DataFrame) -> DataFrame:
    """Count terms with an unrevoked row per contract, including the first term. Omit zero counts."""
    return terms.count_terms(
        settled, CONTRACT_KEY, REQUIRED_DATES, "data_revoca", "totale_rinnovi"
    )


def count_revocations(settled: DataFrame) -> DataFrame:
    """Count valid revocations per contract. Omit zero counts."""
    return events.count_events(settled, CONTRACT_KEY, "data_revoca", "totale_revoche")


def join_totals(
    settled: DataFrame,
    prepare: _PrepareFn = lambda df: df,
    merged_df: DataFrame | None = None,
) -> DataFrame:
    """Add contract totals by aggregating and joining back, which scales to any number of rows.

    Only distinct dates are counted, so callers that already have the output of
    :func:`merge_served_days` can pass it as ``merged_df`` to compute the totals from it.
    """
    source_df = settled if merged_df is None else merged_df
    totals_df = count_renewals(source_df).join(
        count_revocations(source_df), list(CONTRACT_KEY), "full"
    )
    return settled.join(prepare(totals_df), list(CONTRACT_KEY), "left").fillna(
        0, TOTAL_COLUMNS
    )


def join_completion(
    df: DataFrame, served_df: DataFrame, prepare: _PrepareFn = lambda df: df
) -> DataFrame:
    """Add the completion ratio by aggregating and joining back, which scales to any row count."""
    # The struct makes the date comparison null-safe; top-level contract keys allow a bucketed join.
    dates = struct(*LIFECYCLE_DATES).alias("dates")
    completion_df = compute_term_completion(
        served_df.where(has_complete_contract_key())
    ).select(*CONTRACT_KEY, dates, COMPLETION_COLUMN)
    joined_df = df.select("*", dates).join(
        prepare(completion_df), [*CONTRACT_KEY, "dates"], "left"
    )
    return joined_df.select(*df.columns, COMPLETION_COLUMN)


def add_totals_by_window(
    settled: DataFrame, contract_key: Sequence[str] = CONTRACT_KEY
) -> DataFrame:
    """Add the totals of :func:`join_totals` using windows, for outlines and non-skewed vehicles.

    Each set of lifecycle dates is counted on its first row. A revocation appears on only one row.
    """
    dates_window = Window.partitionBy(*contract_key, *LIFECYCLE_DATES).orderBy(
        "position"
    )
    flagged_df = settled.withColumn(
        "counts", has_complete_contract_key() & (row_number().over(dates_window) == 1)
    )

    def count_per_contract(condition: Column) -> Column:
        return count_if(col("counts") & condition).over(
            Window.partitionBy(*contract_key)
        )

    is_revoked = col("data_revoca").isNotNull()
    totals = {
        "totale_rinnovi": count_per_contract(~is_revoked).cast("int"),
        "totale_revoche": count_per_contract(is_revoked),
    }
    return flagged_df.withColumns(totals).drop("counts")


def add_completion_by_window(served_df: DataFrame) -> DataFrame:
    """Add the ratio of :func:`join_completion` via a window, for outlines and non-skewed vehicles."""
    days_served = F.max("giorni_diff").over(
        Window.partitionBy(*CONTRACT_KEY, *LIFECYCLE_DATES)
    )
    ratio = terms.completion_ratio(days_served, col("giorni_anno"))
    return served_df.withColumn(
        COMPLETION_COLUMN, when(has_complete_contract_key(), ratio)
    )


def count_contract_totals(snapshots: DataFrame) -> DataFrame:
    """Count valid revocations and renewals per contract.

    A renewal is any term with an unrevoked row, so the first term counts as well.
    """
    return (
        add_totals_by_window(build_settled_outline(snapshots))
        .select(*CONTRACT_KEY, *TOTAL_COLUMNS)
        .distinct()
    )


def list_served_terms(snapshots: DataFrame) -> DataFrame:
    """Return days served and completion. A term seen both revoked and unrevoked has two rows."""
    return compute_term_completion(
        add_days_served(build_settled_outline(snapshots), NO_SKEWED_KEYS)
    )


@job
def contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the renewals and valid revocations of every contract."""
    return count_contract_totals(read_snapshots(spark, data_dir))


@job
def term_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days served and completion ratio of every term."""
    return list_served_terms(read_snapshots(spark, data_dir))
