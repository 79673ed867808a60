"""Steps that format and write results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxledger.jobs import job
from boxledger.plans import report
from boxledger.plans.cleaning import valid_snapshots
from boxledger.plans.distance import build_full_ledger
from boxledger.scheme import RUN_DATE
from boxledger.sources.folders import resolve_target_folder
from boxledger.sources.reports import publish_partition
from boxledger.sources.stages import write_stage
from boxledger.sources.tables import read_snapshots


@job
def stage_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the valid snapshots, with revocations as reported, to a stage and read them back."""
    return write_stage(
        valid_snapshots(read_snapshots(spark, data_dir)), "valid_snapshots", target
    )


@job
def project_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project every reading onto the report's 47 columns, before deduplication."""
    ledger_df = build_full_ledger(
        read_snapshots(spark, data_dir), report.report_rows, run_date
    )
    return report.project_report(ledger_df)


@job
def sort_output(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report sorted by file date in descending order."""
    return report.newest_first(
        report.build_report(read_snapshots(spark, data_dir), run_date)
    )


@job
def present_dates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the report with its term and run dates formatted as day-first strings."""
    return report.day_first(
        report.build_report(read_snapshots(spark, data_dir), run_date)
    )


@job
def publish_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Publish the report to its run date partition of the report history table."""
    report_df = report.build_report(read_snapshots(spark, data_dir), run_date)
    return publish_partition(
        report_df, f"{resolve_target_folder(spark, target)}/report_history", run_date
    )
