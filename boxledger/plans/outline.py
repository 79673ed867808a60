"""Reduce a ledger to its outline: the subset of rows that determines each contract's lifecycle.

The lifecycle rules compare adjacent rows, sorted first by revocation or activation date. A row in
the middle of a run of equal dates never changes an outcome, so the rules give the same results on
the following rows as on the full ledger:

* for each reported revocation date, the first row (the only one that can keep it) and the last;
* the last row without a revocation;
* among each term's other rows, the last one and one with the earliest join date.

That is at most two rows per revocation date and two per term, however many rows the contract has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    inline,
    map_from_entries,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from boxledger.operators.joins import hint_lookup_join, join_null_safe
from boxledger.schema import CONTRACT_KEY, LIFECYCLE_DATES, TERM_KEY, TERM_SPAN
from boxledger.sources.folders import checkpoint

# Maximum number of ledger rows collected into one array.
_BUNDLE_ROWS = 1_000


def get_first_and_last_rows(
    ledger: DataFrame, keys: Sequence[str], **sum_cols: Column | str
) -> DataFrame:
    """Return each key's first and last ledger row, with the totals of ``sum_cols`` on the last."""
    value_cols = ("position", "di_datafile", "km_tot_cumulati")
    aggregated = ledger.groupBy(*keys).agg(
        struct(*(min_by(name, "position").alias(name) for name in value_cols)).alias(
            "first"
        ),
        struct(*(max_by(name, "position").alias(name) for name in value_cols)).alias(
            "last"
        ),
        *(F.sum(value).alias(name) for name, value in sum_cols.items()),
    )
    boundary_rows = aggregated.select(
        "*", inline(array_distinct(array("first", "last")))
    )
    is_last = col("position") == col("last.position")
    totals = (when(is_last, col(name)).otherwise(0).alias(name) for name in sum_cols)
    return boundary_rows.select(*keys, *value_cols, *totals)


def build_outline(
    ledger: DataFrame,
    contract_key: Sequence[str] = CONTRACT_KEY,
    km: Column | str = "diff_km_prev_day",
) -> DataFrame:
    """Return each contract's outline rows, with ``km`` summed over the whole term as ``term_km``."""
    position = col("position")
    revocation_window = Window.partitionBy(*contract_key, "data_revoca")
    first_position, last_position = (
        agg(position).over(revocation_window) for agg in (F.min, F.max)
    )
    boundary_rows = get_first_and_last_rows(
        ledger, [*contract_key, *LIFECYCLE_DATES], km=km
    ).withColumns(
        {
            "opens": col("data_revoca").isNotNull() & (position == first_position),
            "closes": position == last_position,
        }
    )

    term_window = Window.partitionBy(*contract_key, *TERM_SPAN)
    last_non_opening = F.max(when(~col("opens"), position)).over(term_window)
    earliest_join = F.min(when(~col("opens"), struct("data_adesione", "position")))
    is_term_representative = position.isin(
        last_non_opening, earliest_join.over(term_window)["position"]
    )
    flagged = boundary_rows.withColumns(
        {
            "needed": col("opens") | col("closes") | is_term_representative,
            "term_km": F.sum("km").over(term_window),
        }
    )
    return flagged.where("needed").drop("opens", "closes", "needed", "km")


def propagate_outcomes(
    ledger: DataFrame, settled_outline: DataFrame, outcome_cols: Sequence[str]
) -> DataFrame:
    """Join the ``outcome_cols`` computed on the outline back to every ledger row.

    All rows of a term share one outcome, except those whose revocation passed the box error checks.
    These are more than a revocation window apart, so a term has only a few.
    """
    outcome = struct(*outcome_cols)
    passed_checks = col("reported").isNotNull() & col("cleared_by").isNull()
    row_overrides = collect_list(when(passed_checks, struct("position", outcome)))
    term_outcomes = settled_outline.groupBy(*TERM_KEY).agg(
        F.max(when(~passed_checks, outcome)).alias("shared"),
        map_from_entries(row_overrides).alias("own"),
    )
    row_outcome = coalesce(try_element_at("own", "position"), "shared")
    joined = join_null_safe(
        ledger, hint_lookup_join(checkpoint(term_outcomes)), TERM_KEY, "left"
    )
    with_outcomes = joined.withColumn("outcome", row_outcome).withColumns(
        {name: col("outcome")[name] for name in outcome_cols}
    )
    return with_outcomes.drop("shared", "own", "outcome")


def apply_to_bundles(
    ledger: DataFrame, rules: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the lifecycle ``rules`` to every ledger row, with no join and few rows to sort.

    Among rows with equal dates, only the first can keep its revocation, and the rest share the
    outcome of the last. They are therefore packed into an array on that last row while the rules
    run. No shuffle is needed if each contract's rows are already in one partition.
    """
    keys = [*CONTRACT_KEY, *LIFECYCLE_DATES]
    payload_cols = [
        "position",
        *(name for name in ledger.columns if name not in (*keys, "position")),
    ]
    bundle_id = expr(f"position div {_BUNDLE_ROWS}").alias("stretch")
    packed = ledger.select(*keys, bundle_id, struct(*payload_cols).alias("row"))
    grouped = packed.groupBy(*keys, "stretch").agg(
        sort_array(collect_list("row")).alias("rows")
    )
    head_and_tail = array(F.slice("rows", 1, 1), F.slice("rows", 2, size("rows")))
    bundles = grouped.select(*keys, explode(head_and_tail).alias("rows")).where(
        size("rows") > 0
    )
    last_rows = bundles.withColumn("last", element_at("rows", -1)).select(
        *keys, "last.*", "rows"
    )
    evaluated = rules(last_rows)
    added_cols = [name for name in evaluated.columns if name not in last_rows.columns]
    return evaluated.select(*keys, *added_cols, inline("rows")).select(
        *ledger.columns, *added_cols
    )


def apply_to_ends(
    ledger: DataFrame, rule: Callable[[DataFrame], DataFrame], looks_back: bool = False
) -> DataFrame:
    """Evaluate ``rule`` on each date group's first and last row, and join the outcomes to all rows.

    Among rows with equal dates, a rule that ``looks_back`` at the previous row gives the same
    outcome for all but the first, and one that looks ahead does so for all but the last.
    """
    keys = [*CONTRACT_KEY, *LIFECYCLE_DATES]
    boundary_rows = get_first_and_last_rows(ledger, keys).withColumn(
        "dates", struct(*keys)
    )
    evaluated = rule(boundary_rows)
    outcome_cols = [
        *LIFECYCLE_DATES,
        *(name for name in evaluated.columns if name not in boundary_rows.columns),
    ]
    outcome = struct("position", *outcome_cols)
    boundary_agg, shared_agg = (F.min, F.max) if looks_back else (F.max, F.min)
    grouped = evaluated.groupBy("dates").agg(
        boundary_agg(outcome).alias("own"), shared_agg(outcome).alias("shared")
    )
    lookup = hint_lookup_join(checkpoint(grouped.select("dates.*", "own", "shared")))
    is_boundary = col("position") == col("own.position")
    row_outcome = when(is_boundary, col("own")).otherwise(col("shared"))
    joined = join_null_safe(ledger, lookup, keys, "left")
    return joined.withColumns({name: row_outcome[name] for name in outcome_cols}).drop(
        "own", "shared"
    )
