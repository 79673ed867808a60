"""The nightly pipeline: ingest new provider files and publish a report to the catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxledger.jobs import job
from boxledger.loading.landing import LandingStore
from boxledger.plans.staged import run_in_stages
from boxledger.sources.folders import Folder, resolve_target_folder
from boxledger.sources.reports import ReportTables
from boxledger.sources.tables import read_snapshots, read_table

SOURCE_VIEW = "snapshots_with_loaded_files"


def run_nightly(
    history: DataFrame, landing_lines: DataFrame, target: ReportTables, run_date: date
) -> DataFrame:
    """Load new lines, build the report from them and the history, and return the published table.

    Loaded rows are appended to the history and never replace it. Every step is idempotent: lines
    are loaded once, completed stages are reused while the input is unchanged, and the published
    table changes only when a run succeeds.
    """
    store = LandingStore(Folder(target.spark, target.folder))
    store.load(landing_lines)
    history.unionByName(store.loaded.read().drop("line_no")).createOrReplaceTempView(
        SOURCE_VIEW
    )
    run_in_stages(SOURCE_VIEW, target, run_date)
    return target.spark.table(target.table_name(run_date))


@job
def landing_to_catalog(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2025, 8, 1),
    target: str | None = None,
) -> DataFrame:
    """Load new provider files, report on all history, and publish the table in the catalog."""
    tables = ReportTables(spark, resolve_target_folder(spark, target), "nightly_report")
    landing_lines = read_table(spark, data_dir, "landing_lines")
    return run_nightly(read_snapshots(spark, data_dir), landing_lines, tables, run_date)
