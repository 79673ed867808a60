"""The event ledger: validate and deduplicate reported revocations.

Boxes repeat a revocation on every later report, let its date drift, and report some by mistake.
Three sequential passes per contract leave each valid revocation on exactly one row.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from boxledger.jobs import job
from boxledger.operators import events
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.series import NO_SKEWED_KEYS, SkewedKeys, SeriesSpec
from boxledger.plans.distance import add_distance, build_full_ledger, apply_per_vehicle
from boxledger.plans.outline import apply_to_bundles, propagate_outcomes, build_outline
from boxledger.schema import CONTRACT_KEY
from boxledger.scheme import REVOCATION_WINDOW_DAYS, RUN_DATE
from boxledger.sources.stages import write_stage
from boxledger.sources.tables import read_snapshots


def clear_box_errors(
    ledger: DataFrame,
    crowded: SkewedKeys,
    contract: Sequence[str] = CONTRACT_KEY,
    window_days: Column | int = REVOCATION_WINDOW_DAYS,
) -> DataFrame:
    """Clear revocations that closely follow another, or occur while the vehicle keeps driving."""
    return events.clear_spurious_events(
        ledger,
        contract,
        "data_revoca",
        ["position"],
        window_days,
        "km_tot_cumulati",
        crowded,
    )


def backdate_join_day(
    ledger: DataFrame, crowded: SkewedKeys, contract: Sequence[str] = CONTRACT_KEY
) -> DataFrame:
    """Set the join date to its running minimum per contract, as providers restate it at renewal."""
    return events.apply_running_min(
        ledger, contract, "data_revoca", "data_adesione", crowded
    )


def clear_at_next_activation(
    ledger: DataFrame, crowded: SkewedKeys, contract: Sequence[str] = CONTRACT_KEY
) -> DataFrame:
    """Clear a revocation on the next term's start date, as it only marks the change of term."""
    return events.null_if_equals_next(
        ledger, contract, "data_revoca", "data_attivazione", ["position"], crowded
    )


def settle(
    rows: DataFrame,
    contract: Sequence[str] = CONTRACT_KEY,
    window_days: Column | int = REVOCATION_WINDOW_DAYS,
) -> DataFrame:
    """Apply all three lifecycle rules to an outline or to the ledger of non-skewed vehicles.

    ``reported`` holds the original revocation date, and ``cleared_by`` the first pass's result.
    """
    rows = rows.withColumn("reported", col("data_revoca"))
    rows = clear_box_errors(rows, NO_SKEWED_KEYS, contract, window_days)
    rows = backdate_join_day(rows, NO_SKEWED_KEYS, contract)
    return clear_at_next_activation(rows, NO_SKEWED_KEYS, contract)


def outline_readings(readings: DataFrame, series: SeriesSpec) -> DataFrame:
    """Build the distance ledger for the given readings and reduce it to its outline."""
    return build_outline(add_distance(readings, series))


def build_settled_outline(snapshots: DataFrame) -> DataFrame:
    """Apply the lifecycle rules to each contract's outline; enough for term or contract results."""
    return settle(apply_per_vehicle(snapshots, outline_readings, through="data_revoca"))


def settle_readings(
    readings: DataFrame,
    series: SeriesSpec,
    rules: Callable[[DataFrame], DataFrame] = settle,
) -> DataFrame:
    """Return every ledger row for the readings, with the dates and new columns set by ``rules``.

    Non-skewed vehicles are processed in bundles, reusing the distance window's partitioning to
    avoid another shuffle. For skewed vehicles, the rules run on the outline and the outcomes are
    joined back.
    """
    ledger = add_distance(readings, series)
    audit_cols = ("reported", "cleared_by")
    if not series.in_pieces:
        return apply_to_bundles(ledger, rules).drop(*audit_cols)
    outline = build_outline(ledger)
    settled_outline = rules(outline)
    added_cols = [
        name
        for name in settled_outline.columns
        if name not in (*outline.columns, *audit_cols)
    ]
    return propagate_outcomes(
        ledger, settled_outline, ["data_adesione", "data_revoca", *added_cols]
    )


@job
def event_ledger(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Write the distance ledger with only valid revocations and the earliest join dates."""
    ledger = build_full_ledger(
        read_snapshots(spark, data_dir), settle_readings, run_date
    )
    return write_stage(cast_decimals_to_double(ledger), "event_ledger", target)
