"""Reconciliation of snapshots against the vehicle registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from boxledger.functions.numbers import coalesce_zero
from boxledger.functions.text import fold_code
from boxledger.jobs import job
from boxledger.operators.columns import cast_decimals_to_double
from boxledger.operators.graphs import find_roots
from boxledger.operators.joins import join_as_of
from boxledger.operators.latest import get_max_row_per_key
from boxledger.plans.cleaning import valid_snapshots
from boxledger.plans.distance import vehicle_days
from boxledger.schema import TERM_KEY, VEHICLE_TYPE_COLUMNS
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots, read_table


def join_registry_as_of(
    df: DataFrame, date_col: str, registry: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add ``record_id`` and ``fields`` from each plate's registry record as of ``date_col``.

    Ties on ``valid_from`` go to the highest ``record_id``. ``df`` must have no more than a few rows
    per plate and date.
    """
    records = get_max_row_per_key(
        registry, ["targa_hmac", "valid_from"], ["record_id", *fields]
    )
    return join_as_of(df, records, ["targa_hmac"], date_col, "valid_from").drop(
        "valid_from"
    )


def find_mismatches(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per term and field where provider and registry values differ at activation.

    Case and surrounding spaces are ignored. A plate that was not registered by then gives a single
    row with the field ``unregistered``.
    """
    valid = valid_snapshots(snapshots.where(col("targa_hmac").isNotNull()))
    terms = checkpoint(valid.select(*TERM_KEY).distinct())
    join_keys = ["targa_hmac", "data_attivazione"]
    registry_structs = registry.withColumn("record", struct(*VEHICLE_TYPE_COLUMNS))
    records = join_registry_as_of(
        terms.select(join_keys).distinct(),
        "data_attivazione",
        registry_structs,
        ["record"],
    )

    comparisons = [
        struct(
            lit(name).alias("field"),
            col(name).alias("declared"),
            col("record")[name].alias("registered"),
        )
        for name in VEHICLE_TYPE_COLUMNS
    ]
    mismatched_fields = F.filter(
        array(*comparisons),
        lambda field: ~fold_code(field["declared"]).eqNullSafe(
            fold_code(field["registered"])
        ),
    )
    unregistered = expr(
        "array(struct('unregistered' AS field, NULL AS declared, NULL AS registered))"
    )
    findings = when(col("record_id").isNull(), unregistered).otherwise(
        mismatched_fields
    )
    mismatches = terms.join(records, join_keys).select(
        *TERM_KEY, "record_id", inline(findings)
    )
    return mismatches.select(*TERM_KEY, "field", "record_id", "declared", "registered")


def trace_replacements(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the root vehicle and cumulative km of each registered plate's replacement chain.

    A plate's predecessor is its latest non-null ``replaces_hmac``. A chain that reaches a cycle
    has no root and is flagged as ``looped``.
    """
    replacements = registry.where(col("replaces_hmac").isNotNull())
    edges = get_max_row_per_key(
        replacements, ["targa_hmac"], ["valid_from", "record_id", "replaces_hmac"]
    )
    by_plate = vehicle_days(snapshots).groupBy("targa_hmac")
    plate_km = checkpoint(by_plate.agg(F.sum("km_day").alias("own_km")))

    weighted_edges = edges.join(plate_km, "targa_hmac", "left").withColumn(
        "own_km", coalesce_zero("own_km")
    )
    chains = find_roots(weighted_edges, "targa_hmac", "replaces_hmac", "own_km")
    plates = (
        registry.select("targa_hmac").distinct().join(plate_km, "targa_hmac", "left")
    )
    with_chains = plates.join(
        chains.withColumnRenamed("node", "targa_hmac"), "targa_hmac", "left"
    )

    is_root = col("looped").isNull()
    with_roots = with_chains.withColumns(
        {
            "root_hmac": when(is_root, col("targa_hmac")).otherwise(col("root")),
            "depth": when(is_root, 0).otherwise(col("depth")).cast("int"),
            "weight": when(is_root, 0).otherwise(col("weight")),
        }
    )
    return with_roots.join(
        plate_km.toDF("root_hmac", "root_km"), "root_hmac", "left"
    ).select(
        "targa_hmac",
        "root_hmac",
        "depth",
        coalesce_zero("own_km").alias("own_km"),
        (col("weight") + coalesce_zero("root_km")).alias("chain_km"),
        col("looped").eqNullSafe(True).alias("looped"),
    )


@job
def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms whose category, fuel or emission class does not match the vehicle registry."""
    registry = read_table(spark, data_dir, "vehicle_registry")
    return find_mismatches(read_snapshots(spark, data_dir), registry)


@job
def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each vehicle's replacement chain to its root and sum the distance along it."""
    registry = read_table(spark, data_dir, "vehicle_registry")
    return cast_decimals_to_double(
        trace_replacements(read_snapshots(spark, data_dir), registry)
    )
