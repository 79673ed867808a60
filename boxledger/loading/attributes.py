"""SCD Type 2 history of each plate's category, membership, fuel, emission class and provider."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lead

from boxledger.jobs import job
from boxledger.loading.upsert import split_by_load_date
from boxledger.operators.joins import build_range_filter, broadcast_if_small
from boxledger.operators.latest import get_max_row_per_key
from boxledger.operators.spans import number_runs
from boxledger.plans.cleaning import valid_snapshots
from boxledger.schema import CONTRACT_KEY, SNAPSHOT_SCHEMA
from boxledger.sources.batches import KeyedTable, matching
from boxledger.sources.folders import (
    Folder,
    checkpoint,
    read_parquet,
    resolve_target_folder,
)
from boxledger.sources.tables import read_snapshots

_PLATE = CONTRACT_KEY[0]
_ATTRIBUTES = CONTRACT_KEY[1:]
_DAY_KEY = (_PLATE, "di_datafile")
_PRECEDENCE = ("di_run", "di_filename", "data_attivazione", *_ATTRIBUTES)


def daily_attributes(snapshots: DataFrame) -> DataFrame:
    """Return the attributes of the most recently delivered valid row per plate and file date."""
    valid_rows = valid_snapshots(snapshots.where(col(_PLATE).isNotNull()))
    return get_max_row_per_key(valid_rows, _DAY_KEY, _PRECEDENCE)


def attribute_versions(daily_rows: DataFrame) -> DataFrame:
    """Build one version for each run of a plate's reported days with unchanged attributes.

    A version is valid until the day before the next one starts, so there are no gaps or overlaps.
    """
    runs = number_runs(daily_rows, [_PLATE], "di_datafile", _ATTRIBUTES, "version_no")
    first_day = F.min("di_datafile").alias("valid_from")
    versions = runs.groupBy(_PLATE, "version_no", *_ATTRIBUTES).agg(first_day)
    next_start = lead("valid_from").over(
        Window.partitionBy(_PLATE).orderBy("version_no")
    )
    return versions.withColumn("valid_to", date_sub(next_start, 1))


class AttributeHistory:
    """Stored versions, plus the daily attributes needed to split them on late-arriving data."""

    def __init__(self, folder: Folder):
        daily_rows = daily_attributes(read_parquet(folder.spark, SNAPSHOT_SCHEMA))
        self.days = KeyedTable(folder / "days", daily_rows.schema, _DAY_KEY)
        self.versions = KeyedTable(
            folder / "versions", attribute_versions(daily_rows).schema, [_PLATE]
        )

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert a batch and rebuild the versions of the affected plates. This is idempotent."""
        incoming = checkpoint(daily_attributes(snapshots))
        existing = self.days.read(matching(incoming, _DAY_KEY, *_DAY_KEY))
        self.days.upsert(
            get_max_row_per_key(existing.unionByName(incoming), _DAY_KEY, _PRECEDENCE)
        )
        plates = checkpoint(
            incoming.groupBy(_PLATE).agg(F.min("di_datafile").alias("since"))
        )
        self.versions.upsert(attribute_versions(self._days_of(plates)))

    def _days_of(self, plates: DataFrame) -> DataFrame:
        """Return each plate's daily rows from ``since`` on and each earlier version's first day."""
        lookup = broadcast_if_small(plates)
        in_range = build_range_filter(plates, _PLATE)

        def with_since(df: DataFrame) -> DataFrame:
            return df.where(in_range).join(lookup, _PLATE)

        recent_days = self.days.read(
            lambda df: with_since(df).where("di_datafile >= since")
        )
        earlier_versions = with_since(self.versions.read(with_since)).where(
            "valid_from < since"
        )
        first_days = earlier_versions.select(
            *CONTRACT_KEY, col("valid_from").alias("di_datafile")
        )
        return first_days.union(recent_days.select(first_days.columns))


@job
def vehicle_attribute_history(
    spark: SparkSession,
    data_dir: str,
    borders: Sequence[date] = (date(2025, 1, 1),),
    target: str | None = None,
) -> DataFrame:
    """Build the attribute history of all plates incrementally, one batch at a time."""
    history = AttributeHistory(
        Folder(spark, resolve_target_folder(spark, target)) / "attribute_history"
    )
    for batch in split_by_load_date(read_snapshots(spark, data_dir), borders):
        history.merge(batch)
    return history.versions.read()
