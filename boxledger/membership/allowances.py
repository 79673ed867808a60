"""Allowance audits, allowance usage and eco-driving rankings for bonuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from boxledger.functions.numbers import divide_rounded, coalesce_zero
from boxledger.functions.text import fold_code, parse_date
from boxledger.identity.register import join_registry_as_of
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double, sum_buckets
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.ranks import rank_descending
from boxledger.plans.cleaning import get_counter_readings, valid_snapshots
from boxledger.plans.distance import last_readings
from boxledger.schema import KM_COUNTERS, KM_SUBTOTALS, TERM_KEY, VEHICLE_TYPE_COLUMNS
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots, read_table

# Minimum distance on roads with a driving band for a term's eco share to be meaningful.
_MIN_RANKED_KM = 100


def compute_allowance_usage(snapshots: DataFrame) -> DataFrame:
    """Compare each term's last reading with its limit and find when the limit was reached.

    ``reached_on`` is derived from the counters; ``declared_on`` is reported by the provider.
    """
    km = col("km_tot")
    limit = col("km_max_percorribili")
    terms = last_readings(
        get_counter_readings(snapshots),
        "km_max_percorribili",
        F.min(when((limit > 0) & (km >= limit), col("di_datafile"))).alias(
            "reached_on"
        ),
        F.min(parse_date(col("data_raggiungimento_km_max"))).alias("declared_on"),
    )
    is_reached = col("reached_on").isNotNull()
    is_declared = col("declared_on").isNotNull()
    finding = (
        when(is_reached & is_declared, "confirmed")
        .when(is_reached, "undeclared")
        .when(is_declared, "unsupported")
        .otherwise("within_limit")
    )
    return terms.select(
        *TERM_KEY,
        km.alias("km_used"),
        limit.alias("km_limit"),
        when(limit > 0, km.cast("double") / limit).alias("used_share"),
        when(limit > 0, greatest(km - limit, lit(0))).alias("km_over"),
        "reached_on",
        "declared_on",
        finding.alias("finding"),
    )


def aggregate_usage_by_owner(usage: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_allowance_usage` by owner and activation year.

    Each term is attributed to the plate's owner at activation. Terms with no known owner are dropped.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("terms", "km_limit", "km_used", "km_over")
    ]
    term_metrics = usage.withColumns(
        {"terms": lit(1), "km_over": coalesce_zero("km_over")}
    )
    activation_totals = term_metrics.groupBy("targa_hmac", "data_attivazione").agg(
        *sum_exprs
    )
    with_owner = join_registry_as_of(
        activation_totals, "data_attivazione", registry, ["owner_id"]
    )
    year = F.year("data_attivazione").alias("activation_year")
    grouped = with_owner.where(col("owner_id").isNotNull()).groupBy("owner_id", year)
    return grouped.agg(count_distinct("targa_hmac").alias("plates"), *sum_exprs)


def audit_allowances(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Check each term's latest reported base allowance against the rule in effect at activation.

    If rules overlap, the latest ``valid_from`` takes precedence, then the rule entered last.
    """
    allowance = col("soglia")
    report = when(allowance.isNotNull(), struct("di_datafile", "di_run", "soglia"))
    terms = (
        valid_snapshots(snapshots)
        .groupBy(*TERM_KEY)
        .agg(F.max(report)["soglia"].alias("soglia"))
    )

    activation = col("data_attivazione")
    candidate_rules = rules.withColumnsRenamed(
        {name: f"rule_{name}" for name in VEHICLE_TYPE_COLUMNS}
    )
    join_conditions = [
        fold_code(col(name)) == fold_code(col(f"rule_{name}"))
        for name in VEHICLE_TYPE_COLUMNS
    ]
    join_conditions.append(
        activation.between(col("valid_from"), coalesce("valid_to", activation))
    )
    joined = terms.join(candidate_rules, join_conditions, "left")
    with_rule = get_max_row_per_key(
        joined, [*TERM_KEY, "soglia"], ["valid_from", "rule_id", "km_per_year"]
    )

    finding = (
        when(col("rule_id").isNull(), "no_rule")
        .when(allowance.isNull(), "not_reported")
        .when(allowance > col("km_per_year"), "too_high")
        .when(allowance < col("km_per_year"), "too_low")
        .otherwise("ok")
    )
    return with_rule.drop("valid_from").withColumn("finding", finding)


def rank_eco_driving(snapshots: DataFrame) -> DataFrame:
    """Rank terms by their share of eco-driving km within each vehicle category and activation year."""
    bands = {
        "km_eco": KM_SUBTOTALS["km_tot_eco"],
        "km_noeco": KM_SUBTOTALS["km_tot_noeco"],
    }
    terms = sum_buckets(
        last_readings(get_counter_readings(snapshots), KM_COUNTERS[-1]), bands
    )
    eco, noeco = map(col, bands)
    eligible = terms.where(
        (eco >= 0) & (noeco >= 0) & (eco + noeco >= _MIN_RANKED_KM)
    ).select(
        *TERM_KEY,
        *bands,
        divide_rounded(eco, eco + noeco, places=4).alias("eco_share"),
        F.year("data_attivazione").alias("year"),
    )
    group_keys = ["categoria_veicolo", "year"]
    ranked = rank_descending(checkpoint(eligible), group_keys, "eco_share", "eco_rank")
    return ranked.drop("year").withColumnRenamed("group_size", "n_peers")


@job
def allowance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each term's distance against its limit and verify the provider's declaration."""
    return cast_decimals_to_double(
        compute_allowance_usage(read_snapshots(spark, data_dir))
    )


@job
def owner_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each owner's yearly allowances and distance across all their enrolled vehicles."""
    registry = read_table(spark, data_dir, "vehicle_registry")
    return cast_decimals_to_double(
        aggregate_usage_by_owner(
            compute_allowance_usage(read_snapshots(spark, data_dir)), registry
        )
    )


@job
def allowance_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each term's base allowance against the rule in effect at activation."""
    rules = read_table(spark, data_dir, "allowance_rules")
    return audit_allowances(read_snapshots(spark, data_dir), rules)


@job
def eco_driving_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terms by their eco-driving share, as a basis for bonuses."""
    return cast_decimals_to_double(rank_eco_driving(read_snapshots(spark, data_dir)))
