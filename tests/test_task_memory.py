"""Verify that the number of rows each task sorts or hashes stays bounded as the table grows."""

import re
from pathlib import Path

import pyarrow.orc as orc
import pytest
from pyspark.sql.functions import spark_partition_id

from boxledger.audits import tampering
from boxledger.jobs import all_jobs
from boxledger.operators import series
from boxledger.operators.tasks import TASK_ROWS_SETTING
from boxledger.sources.folders import store
from tests.builders import (
    make_dataframe,
    make_message,
    make_timestamp,
    make_snapshot,
    write_tables,
)
from tests.comparison import (
    assert_matches_statement,
    assert_same_rows,
    get_physical_plan,
)

TASK_ROWS = 100


@pytest.fixture
def fleet(tmp_path, configure) -> str:
    """Write a dataset where a placeholder plate has over three tasks' rows but under one core's share."""
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    regular_rows = [
        make_snapshot(day, 10 * day + n, plate=f"car{n}")
        for n in range(200)
        for day in range(5)
    ]
    skewed_rows = [
        make_snapshot(box + day, 7 * day + box, plate="unpaired", activated=box)
        for box in range(70)
        for day in range(5)
    ]
    return write_tables(tmp_path / "data", box_snapshots=regular_rows + skewed_rows)


@pytest.fixture
def run(spark, fleet):
    return lambda job_name, **options: all_jobs()[job_name](spark, fleet, **options)


def max_partition_rows(df) -> int:
    return (
        df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_series_repair_bounds_partition_size_for_skewed_vehicle(run, configure):
    configure(series.CHUNK_ROWS_SETTING, TASK_ROWS)
    repaired_df = run("counter_series_repair")
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(repaired_df)
    assert max_partition_rows(repaired_df) < 2 * TASK_ROWS
    configure(series.CHUNK_ROWS_SETTING, 2)
    assert_same_rows(repaired_df, run("counter_series_repair"))


def test_message_deduplication_partitions_scale_with_row_count(spark, configure):
    configure(series.CHUNK_ROWS_SETTING, TASK_ROWS)
    configure(TASK_ROWS_SETTING, TASK_ROWS)
    event_types = ("POWER_LOST", "TAMPER", "POWER_BACK")
    events = [
        make_message(n, event_types[n % 3], make_timestamp(n), box_id=n // 3)
        for n in range(900)
    ]
    signals_df = tampering._compute_event_signals(
        make_dataframe(spark, events * 2, "box_events")
    )
    partition_counts = re.findall(
        r"\(event_id#\d+L, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(signals_df)
    )
    assert partition_counts == ["12", "6"]
    assert signals_df.collect() == [("car", 300, 300)]


@pytest.fixture
def stored_tasks(monkeypatch) -> list[int]:
    """Record the largest task's row count for each table materialized before a global sort."""
    max_row_counts = []

    def store_spy(df):
        stored_df = store(df)
        max_row_counts.append(
            stored_df.select("_metadata.file_path").toPandas().value_counts().max()
        )
        return stored_df

    monkeypatch.setattr(series, "store", store_spy)
    return max_row_counts


def max_file_rows(folder: Path) -> int:
    return max(orc.ORCFile(path).nrows for path in folder.rglob("*.orc"))


def test_sorted_report_has_bounded_partition_size(run, stored_tasks):
    report_pdf = (
        run("sort_output")
        .select("di_datafile", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert max(stored_tasks[0], report_pdf.task.value_counts().max()) < 2 * TASK_ROWS
    assert len(report_pdf) == 1350 and report_pdf.di_datafile.is_monotonic_decreasing


def test_distance_quantiles_sort_readings_once(run, configure):
    configure(TASK_ROWS_SETTING, 1000)
    assert get_plan_operators(run("approx_distance_quantiles")).count("Sort") == 1


def test_daily_distance_fill_chunks_vehicle_exceeding_task_size(run, fleet):
    filled_df = run("daily_distance_fill")
    assert "_piece" in get_physical_plan(filled_df)
    assert_matches_statement(filled_df, "daily_distance_fill", fleet)


def test_projected_report_has_bounded_partition_size(run, fleet):
    projected_df = run("project_report").localCheckpoint()
    assert max_partition_rows(projected_df) < 2 * TASK_ROWS
    assert_matches_statement(projected_df, "project_report", fleet)
