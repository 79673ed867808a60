"""Maintain a table with the latest version of each snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from boxledger.jobs import job
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.tasks import repartition_by_keys
from boxledger.schema import SNAPSHOT_KEY, SNAPSHOT_SCHEMA
from boxledger.sources.batches import KeyedTable, matching
from boxledger.sources.folders import Folder, checkpoint, resolve_target_folder
from boxledger.sources.tables import read_snapshots

# Prefer the latest run, then the greatest file name. The remaining columns are tie-breakers.
_LINEAGE_COLUMNS = ("di_run", "di_filename")
_PRECEDENCE_COLUMNS = (
    *_LINEAGE_COLUMNS,
    *(c for c in SNAPSHOT_SCHEMA.names if c not in (*SNAPSHOT_KEY, *_LINEAGE_COLUMNS)),
)

# Each file covers one provider and day. This key has low cardinality regardless of fleet size.
_PROVIDER_DAY_KEY = ("di_datafile", "tsp")


def split_by_load_date(
    snapshots: DataFrame, borders: Sequence[date]
) -> list[DataFrame]:
    """Split snapshots into batches by load date; each date in ``borders`` starts a new batch."""
    batches, remaining = [], snapshots
    for cutoff in sorted(borders):
        batches.append(remaining.where(col("di_date") < cutoff))
        remaining = snapshots.where(col("di_date") >= cutoff)
    return [*batches, remaining]


def get_snapshot_table(folder: Folder) -> KeyedTable:
    """Return the table of latest snapshots, which is stored sorted by file date."""
    keys = list(dict.fromkeys(["di_datafile", *SNAPSHOT_KEY]))
    return KeyedTable(folder / "latest_snapshots", SNAPSHOT_SCHEMA, keys)


def upsert_snapshots(table: KeyedTable, batch: DataFrame) -> None:
    """Insert new snapshots and replace superseded ones, writing only the keys in the batch.

    The same precedence applies to existing and incoming rows, so the upsert is idempotent and
    independent of batch order. Only existing rows for the batch's providers and days are
    shuffled, and only once.
    """
    provider_days = checkpoint(batch.select(*_PROVIDER_DAY_KEY).distinct())
    filter_to_batch = matching(provider_days, _PROVIDER_DAY_KEY, "di_datafile")
    n_rows = batch.count() + filter_to_batch(table.log.read()).count()
    existing = table.read(
        lambda df: repartition_by_keys(filter_to_batch(df), SNAPSHOT_KEY, n_rows)
    )
    incoming = repartition_by_keys(batch, SNAPSHOT_KEY, n_rows).withColumn(
        "delivered", lit(True)
    )
    combined = existing.withColumn("delivered", lit(False)).unionByName(incoming)
    latest = get_max_row_per_key(
        combined,
        SNAPSHOT_KEY,
        _PRECEDENCE_COLUMNS,
        bool_or("delivered").alias("touched"),
    )
    table.upsert(latest.where("touched"))


@job
def snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    borders: tuple[date, date] = (date(2025, 1, 1), date(2025, 6, 1)),
    target: str | None = None,
) -> DataFrame:
    """Upsert snapshots into a table of latest versions in three batches, then replay the second."""
    table = get_snapshot_table(Folder(spark, resolve_target_folder(spark, target)))
    first, second, third = split_by_load_date(read_snapshots(spark, data_dir), borders)
    for batch in (first, second, third, second):
        upsert_snapshots(table, batch)
    return table.read()
