"""Audit the revocation rules' outcomes and their sensitivity to the 90-day window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    element_at,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from boxledger.functions.numbers import sum_columns
from boxledger.jobs import job
from boxledger.operators import events
from boxledger.operators.joins import join_null_safe
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.series import SeriesSpec, find_skewed_keys, apply_per_series
from boxledger.plans import cleaning
from boxledger.plans.distance import add_distance, get_ledger_order
from boxledger.plans.outline import get_first_and_last_rows, build_outline
from boxledger.plans.revocations import settle, build_settled_outline
from boxledger.schema import CONTRACT_KEY, PARSED_DATES, VEHICLE_KEY
from boxledger.scheme import REVOCATION_WINDOW_DAYS
from boxledger.sources.tables import read_snapshots, read_table

# Columns that identify a revocation in manual reviews.
REVOCATION_KEY = ["targa_hmac", "data_revoca"]

_CLEARING_RULES = (
    "on_activation",
    "healed",
    "repeated",
    "still_driving",
    "next_activation",
)
_CANDIDATE_WINDOWS = (30, 60, 90, 120, 180)


def explain_revocations(snapshots: DataFrame) -> DataFrame:
    """Count the rows cleared by each rule, per contract and reported revocation date.

    The first two rules are row-level checks. Of the rows that pass them, all but the first are
    duplicates, and the outline provides the outcome for that first row.
    """
    group_key = [*CONTRACT_KEY, "data_revoca"]
    has_revocation = col("data_revoca").isNotNull()
    is_on_activation = col("data_revoca") == col("data_attivazione")
    is_reversed = events.is_reversed(
        "data_revoca", "data_riattivazione", REVOCATION_WINDOW_DAYS
    )
    revocation_rows = cleaning.valid_snapshots(snapshots.where(has_revocation)).where(
        has_revocation
    )
    reported = revocation_rows.groupBy(*group_key).agg(
        F.min("di_datafile").alias("first_seen"),
        F.max("di_datafile").alias("last_seen"),
        count_if(is_on_activation).alias("n_on_activation"),
        count_if(is_reversed & ~is_on_activation).alias("n_healed"),
        count("*").alias("n_rows"),
    )

    settled = build_settled_outline(snapshots).where(col("reported").isNotNull())
    outcomes = settled.groupBy(*CONTRACT_KEY, col("reported").alias("data_revoca")).agg(
        count_if(col("cleared_by") == events.COUNTER_ROSE).alias("n_still_driving"),
        count_if(col("cleared_by").isNull() & ~has_revocation).alias(
            "n_next_activation"
        ),
        count_if(has_revocation).alias("n_standing"),
    )

    row_rule_columns = ("n_on_activation", "n_healed")
    outline_rule_columns = ("n_still_driving", "n_next_activation")
    n_repeated = col("n_rows") - sum_columns(
        [*row_rule_columns, *outline_rule_columns, "n_standing"]
    )
    rule_counts = join_null_safe(reported, outcomes, group_key, "left").fillna(0)
    return rule_counts.select(
        *group_key,
        "first_seen",
        "last_seen",
        *row_rule_columns,
        n_repeated.alias("n_repeated"),
        *outline_rule_columns,
        (col("n_standing") > 0).alias("stands"),
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``genuine`` verdict for each plate and revocation date."""
    completed_reviews = reviews.where(col("genuine").isNotNull())
    latest = get_max_row_per_key(
        completed_reviews, REVOCATION_KEY, ["reviewed_on", "review_id", "genuine"]
    )
    return latest.select(*REVOCATION_KEY, "genuine")


def score_rules(rule_counts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the share of reviewed revocations found genuine, per rule outcome.

    Takes the output of :func:`explain_revocations`. Each plate and revocation date is attributed
    to the last rule that any of its rows reached. A high share for a clearing rule means that the
    rule discards genuine revocations.
    """
    outcome = when(bool_or("stands"), "stands")
    for rule in reversed(_CLEARING_RULES):
        outcome = outcome.when(F.sum(f"n_{rule}") > 0, rule)
    with_plate = rule_counts.where(col("targa_hmac").isNotNull())
    revocations = with_plate.groupBy(*REVOCATION_KEY).agg(outcome.alias("outcome"))
    n_reviewed = count("genuine")
    n_genuine = count_if("genuine")
    return (
        revocations.join(get_latest_verdicts(reviews), REVOCATION_KEY, "left")
        .groupBy("outcome")
        .agg(
            count("*").alias("n_claims"),
            n_reviewed.alias("n_reviewed"),
            n_genuine.alias("n_genuine"),
            try_divide(n_genuine, n_reviewed).alias("genuine_share"),
        )
    )


def try_windows(
    snapshots: DataFrame, window_sizes: Sequence[int] = _CANDIDATE_WINDOWS
) -> DataFrame:
    """Count the revocations that would be upheld for each window size in days, per provider.

    The window applies both after a reactivation and between revocations. Distance doesn't depend on
    it, so the ledger is built once and only its boundary rows are replicated for each window size.
    """
    valid_rows = cleaning.valid_snapshots(snapshots)
    cleaned = events.null_if_equal(valid_rows, "data_revoca", "data_attivazione")
    order_columns = get_ledger_order("data_riattivazione")
    readings = cleaning.total_counters(cleaning.parse_counters(cleaned)).select(
        *VEHICLE_KEY, *order_columns
    )

    def get_boundary_rows(df: DataFrame, series: SeriesSpec) -> DataFrame:
        return get_first_and_last_rows(
            add_distance(df, series), [*CONTRACT_KEY, *PARSED_DATES]
        )

    boundary_rows = apply_per_series(
        readings,
        VEHICLE_KEY,
        order_columns,
        get_boundary_rows,
        find_skewed_keys(snapshots, VEHICLE_KEY),
    )
    window_days = col("window_days")
    scenario_key = [*CONTRACT_KEY, "window_days"]
    exploded = boundary_rows.withColumn(
        "window_days", explode(lit(sorted(set(window_sizes))))
    )
    reversals_cleared = events.clear_reversed_event(
        exploded, "data_revoca", "data_riattivazione", window_days
    )
    settled = settle(
        build_outline(reversals_cleared, scenario_key, km=lit(0)),
        scenario_key,
        window_days,
    )
    contracts = settled.groupBy(*scenario_key).agg(
        count("data_revoca").alias("standing")
    )
    return contracts.groupBy("window_days", "tsp").agg(
        count("*").alias("contracts"),
        count_if(col("standing") > 0).alias("revoked_contracts"),
        F.sum("standing").alias("revocations"),
    )


def group_episodes(
    snapshots: DataFrame, window_days: int = REVOCATION_WINDOW_DAYS
) -> DataFrame:
    """Group each contract's revocation dates into episodes of ``window_days`` from their first date.

    Unlike in the daily job's rule, a date that drifts forward daily does not extend an episode
    indefinitely. Each start depends on the previous one, so this folds over the contract's sorted
    distinct dates. The array is bounded, with at most one element per calendar day.
    """

    def add_episode_start(acc: Column, day: Column) -> Column:
        in_current_episode = datediff(day, element_at(acc, -1)) <= window_days
        return when(in_current_episode, acc).otherwise(array_append(acc, day))

    grouped = cleaning.get_revocation_rows(snapshots).groupBy(*CONTRACT_KEY)
    contracts = grouped.agg(sort_array(collect_set("data_revoca")).alias("dates"))
    start_dates = aggregate("dates", F.slice("dates", 1, 1), add_episode_start)
    episodes = contracts.select(
        "*", posexplode(start_dates).alias("index", "first_date")
    )
    episode_dates = F.filter(
        "dates", lambda day: datediff(day, "first_date").between(0, window_days)
    )
    return episodes.select(
        *CONTRACT_KEY,
        (col("index") + 1).alias("episode_no"),
        "first_date",
        array_max(episode_dates).alias("last_date"),
        size(episode_dates).alias("n_dates"),
    )


@job
def revocation_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each reported revocation was upheld, or which rule cleared it."""
    return explain_revocations(read_snapshots(spark, data_dir))


@job
def revocation_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each revocation rule's decisions against manual review verdicts."""
    reviews = read_table(spark, data_dir, "revocation_reviews")
    return score_rules(explain_revocations(read_snapshots(spark, data_dir)), reviews)


@job
def revocation_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the number of upheld revocations would change with a shorter or longer window."""
    return try_windows(read_snapshots(spark, data_dir))


@job
def revocation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each contract's drifting revocation dates into 90-day episodes."""
    return group_episodes(read_snapshots(spark, data_dir))
