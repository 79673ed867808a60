"""Erase plates that left the scheme before a retention cutoff from stored tables and the report.

Each table is rewritten without them, and its superseded versions are removed. The snapshots are
processed last, so an interrupted run finds the same plates on restart without persisting a list.
"""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from boxledger.functions.text import parse_date
from boxledger.jobs import job
from boxledger.operators.joins import hint_lookup_join
from boxledger.plans.report import run_daily_job
from boxledger.scheme import RUN_DATE
from boxledger.session import map_concurrently
from boxledger.sources.folders import Folder, store, resolve_target_folder
from boxledger.sources.reports import ReportTables
from boxledger.sources.tables import read_table
from boxledger.sources.versions import VersionedTable

_REPORT = "lifecycle_report"
_SNAPSHOTS = "box_snapshots"
_COPIED_TABLES = (
    "box_events",
    "vehicle_registry",
    "odometer_checks",
    "revocation_reviews",
    "box_inspections",
    _SNAPSHOTS,
)
_ERASURE_SUMMARY_SCHEMA = "table_name string, rows_erased long, rows_kept long, plates_erased long, links_cleared long"


class ErasureIncomplete(RuntimeError):
    """Raised when an expired plate may still be stored."""


class SimulatedInterruption(RuntimeError):
    """Raised to interrupt the erasure deliberately when testing restarts."""


def find_expired_plates(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Return plates whose file dates and membership end dates are all before ``cutoff``.

    Rejected rows are also taken into account.
    """
    last_day = greatest("di_datafile", parse_date(col("data_fine_adesione")))
    plates = snapshots.groupBy("targa_hmac").agg(F.max(last_day).alias("last_day"))
    expired = plates.where(col("targa_hmac").isNotNull() & (col("last_day") < cutoff))
    return expired.select("targa_hmac")


def erase_expired(
    tables: Mapping[str, VersionedTable], cutoff: date, stop_after: int | None = None
) -> list[tuple]:
    """Erase plates that the stored snapshots show as expired, and return a summary per table.

    A table already processed for this cutoff is only verified and yields the same summary. Older
    versions written by another run of the program are never removed here: they are reported in an
    :class:`ErasureIncomplete` until removed manually. ``stop_after`` is for testing restarts.
    """
    expired = hint_lookup_join(
        store(find_expired_plates(tables[_SNAPSHOTS].read(), cutoff))
    )
    summaries, stale_versions = [], []
    for name in sorted(tables, key=lambda name: name == _SNAPSHOTS):
        if len(summaries) == stop_after:
            raise SimulatedInterruption(name)
        rows_erased, plates_erased, links_cleared = _erase(
            tables[name], expired, cutoff
        )
        read_back = _flag_expired_rows(tables[name].read(), expired)
        rows_kept, remaining = read_back.selectExpr(
            "count(*)", "count_if(_erased OR _linked)"
        ).first()
        if remaining:
            raise ErasureIncomplete(
                f"{remaining} rows of {name} still name an expired plate"
            )
        stale_versions += tables[name].remove_superseded()
        summaries.append((name, rows_erased, rows_kept, plates_erased, links_cleared))
    if stale_versions:
        paths = ", ".join(folder.path for folder in stale_versions)
        raise ErasureIncomplete(
            f"remove these versions of earlier runs, then run again: {paths}"
        )
    return summaries


def _flag_expired_rows(df: DataFrame, expired: DataFrame) -> DataFrame:
    """Flag rows that belong to an expired plate (``_erased``) or replace one (``_linked``)."""
    for name, flag in (("targa_hmac", "_erased"), ("replaces_hmac", "_linked")):
        if name in df.columns:
            joined = df.join(expired.toDF(flag), col(name) == col(flag), "left")
            df = joined.withColumn(flag, col(flag).isNotNull())
        else:
            df = df.withColumn(flag, lit(False))
    return df


def _erase(table: VersionedTable, expired: DataFrame, cutoff: date) -> list[int]:
    """Erase expired plates and return the counts of erased rows, erased plates and cleared links.

    The counts are also saved in the new version's note.
    """
    existing = table.read()
    flagged = _flag_expired_rows(existing, expired)
    counts = flagged.selectExpr(
        "count_if(_erased)",
        "count(DISTINCT if(_erased, targa_hmac, NULL))",
        "count_if(_linked AND NOT _erased)",
    ).first()
    if not any(counts):
        metadata = json.loads(table.current().note() or "{}")
        return (
            metadata["counts"]
            if metadata.get("erased_before") == str(cutoff)
            else list(counts)
        )
    retained = flagged.where("NOT _erased")
    if "replaces_hmac" in existing.columns:
        retained = retained.withColumn(
            "replaces_hmac", expr("if(_linked, NULL, replaces_hmac)")
        )
    note = json.dumps({"erased_before": str(cutoff), "counts": counts})
    table.replace(retained.select(existing.columns), note)
    return list(counts)


def store_copies(
    data_dir: str, reports: ReportTables, run_date: date
) -> dict[str, VersionedTable]:
    """Copy the tables that reference plates and publish the report, skipping any that exist."""
    spark = reports.spark
    copies = {
        name: VersionedTable(Folder(spark, reports.folder) / name)
        for name in _COPIED_TABLES
    }

    def copy_if_missing(name: str) -> None:
        if not copies[name].exists():
            copies[name].replace(read_table(spark, data_dir, name))

    map_concurrently(spark, copy_if_missing, copies)
    if not reports.stored(run_date).exists():
        run_daily_job(copies[_SNAPSHOTS].current().path, reports, run_date)
    return {_REPORT: reports.stored(run_date), **copies}


@job
def expired_plate_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Erase long-expired plates from stored copies of the tables and from the report."""
    reports = ReportTables(
        spark, resolve_target_folder(spark, target), "retained_report"
    )
    tables = store_copies(data_dir, reports, run_date)
    try:
        return spark.createDataFrame(
            erase_expired(tables, cutoff), _ERASURE_SUMMARY_SCHEMA
        )
    finally:
        reports.register(run_date)
