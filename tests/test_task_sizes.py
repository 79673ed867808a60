"""Verify that the task count scales with the row count and does not affect results."""

import re
from pathlib import Path

import pytest

from boxledger.audits import tampering
from boxledger.jobs import all_jobs
from boxledger.models.profiles import compute_counter_shares
from boxledger.operators.series import CHUNK_ROWS_SETTING
from boxledger.operators.tasks import TASK_ROWS_SETTING
from boxledger.sources.folders import checkpoint
from boxledger.sources.tables import read_snapshots
from tests.builders import make_snapshot, write_tables
from tests.comparison import assert_same_rows, get_physical_plan

NUM_TASKS = 12


@pytest.fixture
def fleet(tmp_path, configure) -> str:
    """Write enough rows for four times the session's shuffle partitions, some loaded years late."""
    configure(CHUNK_ROWS_SETTING, 100)
    configure(TASK_ROWS_SETTING, 100)
    rows = [
        make_snapshot(
            day,
            10 * day + plate,
            plate=f"car{plate}",
            delay=870 + plate // 3 if day == 5 else 1,
        )
        for plate in range(100)
        for day in range(NUM_TASKS)
    ]
    return write_tables(tmp_path / "data", box_snapshots=rows)


@pytest.fixture
def run(spark, fleet):
    return lambda job_name, **options: all_jobs()[job_name](spark, fleet, **options)


def get_repartition_counts(df) -> list[int]:
    return [
        int(n)
        for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", get_physical_plan(df))
    ]


def count_files(folder: Path, pattern: str) -> int:
    return len(list(folder.glob(f"{pattern}/part-*")))


def test_skew_handling_does_not_change_stage_results(
    spark, messy_dir, tmp_path, configure
):
    all_jobs()["staged_report_restart"](
        spark, messy_dir, target=str(tmp_path / "whole")
    )
    configure(CHUNK_ROWS_SETTING, 2)
    all_jobs()["staged_report_restart"](spark, messy_dir, target=str(tmp_path / "cut"))
    baseline_dirs, chunked_dirs = (
        sorted(tmp_path.glob(f"{name}/stages_*/[0-9]*")) for name in ("whole", "cut")
    )
    assert len(baseline_dirs) == len(chunked_dirs) == 9
    for baseline_dir, chunked_dir in zip(baseline_dirs, chunked_dirs):
        stage_df = spark.read.parquet(str(chunked_dir))
        assert not stage_df.where("keys = 'crowded'").isEmpty()
        assert_same_rows(
            stage_df.drop("keys"), spark.read.parquet(str(baseline_dir)).drop("keys")
        )
    assert spark.sql("SHOW TABLES LIKE '*_stage_*'").isEmpty()


def test_frozen_spells_partitions_scale_with_row_count(run):
    assert get_repartition_counts(run("frozen_counter_spells")) == [NUM_TASKS]


def test_series_repair_partitions_scale_with_row_count(run):
    assert get_repartition_counts(run("counter_series_repair")) == [NUM_TASKS]


def test_tampering_signals_partitions_scale_with_row_count(run):
    repaired_df = checkpoint(run("counter_series_repair"))
    assert get_repartition_counts(tampering._compute_counter_signals(repaired_df)) == [
        NUM_TASKS
    ]


def test_tampering_model_input_partitions_scale_with_row_count(run, monkeypatch):
    partition_counts = []

    def record_and_abort(df):
        partition_counts.append(get_repartition_counts(df))
        raise InterruptedError

    monkeypatch.setattr(tampering, "checkpoint", record_and_abort)
    with pytest.raises(InterruptedError):
        run("tampering_model")
    assert partition_counts == [[NUM_TASKS]]


def test_overcount_repartitions_readings_and_avoids_sort_merge_join(run, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    overcount_df = run("ledger_overcount")
    assert get_repartition_counts(overcount_df) == [NUM_TASKS]
    assert "SortMergeJoin" not in get_physical_plan(overcount_df)


def test_report_partition_file_count_scales_with_row_count(run, tmp_path):
    run("publish_report", target=str(tmp_path))
    assert count_files(tmp_path, "report_history/*") == NUM_TASKS


def test_present_dates_partitions_scale_with_row_count(run):
    assert get_repartition_counts(run("present_dates")) == [NUM_TASKS]


def test_report_is_sorted_by_date_descending_across_partitions(run):
    report_df = run("sort_output")
    file_dates = [row.di_datafile for row in report_df.collect()]
    assert set(get_repartition_counts(report_df)) == {NUM_TASKS}
    assert len(file_dates) == 1200 and file_dates == sorted(file_dates, reverse=True)


def test_distance_quantiles_partitions_scale_with_row_count(run):
    assert get_repartition_counts(run("approx_distance_quantiles")) == [NUM_TASKS]


def test_daily_distance_fill_partitions_scale_with_row_count(run):
    assert get_repartition_counts(run("daily_distance_fill")) == [NUM_TASKS]


def test_projected_report_partitions_scale_with_row_count(run):
    assert get_repartition_counts(run("project_report")) == [NUM_TASKS]


def test_counter_shares_partitions_scale_with_row_count(spark, fleet):
    shares_df = compute_counter_shares(read_snapshots(spark, fleet))
    assert get_repartition_counts(shares_df) == [NUM_TASKS]
    assert sorted(row.total_km for row in shares_df.collect()) == list(range(110, 210))


def test_small_input_is_partially_aggregated_before_shuffle(spark, fleet, configure):
    configure(TASK_ROWS_SETTING, 2000)
    assert "REPARTITION" not in get_physical_plan(
        compute_counter_shares(read_snapshots(spark, fleet))
    )
