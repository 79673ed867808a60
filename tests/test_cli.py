"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from boxledger.cli import main
from boxledger.jobs import all_jobs
from boxledger.sources.tables import table_path
from tests.builders import collect_column, day, make_snapshot, write_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        box_snapshots=[make_snapshot(1, km=5), make_snapshot(20, km=9)],
    )


def test_list_prints_every_job_with_its_documented_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert all(
        f"`{name}`" in job_docs and description in job_docs
        for name, description in lines
    )


@pytest.mark.parametrize("how", [[], ["--staged"], ["--refresh", "2023-01-10"]])
def test_report_prints_published_table_path(spark, data_dir, tmp_path, capsys, how):
    path_args = [table_path(data_dir, "box_snapshots"), str(tmp_path / "reports")]
    if "--refresh" in how:
        main(["backfill", *path_args, "2023-01-10"])
    main(["report", *path_args, "2023-01-31", *how])
    path = capsys.readouterr().out.splitlines()[-1]
    assert path.endswith("reports/lifecycle_report_2023_01_31/version-1")
    assert collect_column(spark.read.orc(path), "diff_km_prev_day", "di_datafile") == [
        5,
        4,
    ]


def test_conf_applies_to_session_and_register_restores_dropped_table(
    spark, data_dir, tmp_path, configure
):
    conf_key = "spark.sql.orc.compression.codec"
    output_dir = str(tmp_path / "reports")
    configure(conf_key, "snappy")
    args = [table_path(data_dir, "box_snapshots"), output_dir, "2023-02-01", data_dir]
    main(["nightly", *args, "--conf", f"{conf_key}=zlib"])
    assert list(Path(output_dir).rglob("*.zlib.orc"))

    spark.sql("DROP TABLE lifecycle_report_2023_02_01")
    main(["register", output_dir, "2023-02-01"])
    assert spark.table("lifecycle_report_2023_02_01").count() == 2


def test_run_writes_job_output(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "stamp_run_date",
            data_dir,
            "--run-date",
            "2023-01-31",
            "--output",
            output_dir,
        ]
    )
    assert collect_column(spark.read.parquet(output_dir), "data_oggi") == [day(30)] * 2


def test_run_rejects_unsupported_job_option(data_dir):
    with pytest.raises(SystemExit, match="term_ledger takes no run_date"):
        main(["run", "term_ledger", data_dir, "--run-date", "2023-01-31"])
