"""Tests for live tables with late-arriving files, duplicates, restarts and batch replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boxledger.jobs import all_jobs
from boxledger.session import map_concurrently
from boxledger.sources.folders import Folder
from boxledger.streaming import messages, snapshots
from boxledger.streaming.live import STATE_PARTITIONS_SETTING, read_table_stream
from tests.builders import (
    make_arrow_table,
    collect_column,
    day,
    make_message,
    make_timestamp,
    make_snapshot,
    write_tables,
)
from tests.comparison import assert_matches_statement

EVENT_TYPES = ("REBOOT", "REMOVE")


class StreamHarness:
    """Write source files for a live table and restart its queries after each file."""

    def __init__(self, spark, root: Path, build, table_names=("box_snapshots",)):
        self.spark, self.build = spark, build
        self.folder = Folder(spark, str(root / "live"))
        self.inboxes = {name: root / name for name in table_names}
        for source_dir in self.inboxes.values():
            source_dir.mkdir()

    def deliver(self, *rows: dict, table: str | None = None):
        table = table or next(iter(self.inboxes))
        source_dir = self.inboxes[table]
        pq.write_table(
            make_arrow_table(table, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return self.resume()

    def resume(self):
        streams = (
            read_table_stream(self.spark, str(path), name)
            for name, path in self.inboxes.items()
        )
        live_table = self.build(*streams, self.folder)
        live_table.catch_up()
        return live_table.read()

    def written_by(self, batch_id: int, column: str) -> set:
        """Return the distinct values of ``column`` across all files written by a batch."""
        paths = Path(self.folder.path).glob(f"*/batch={batch_id}/*/*.parquet")
        return {
            value for path in paths for value in pq.read_table(path)[column].to_pylist()
        }

    def crash_before_commit(self, batch_id: int):
        """Simulate a crash after ``batch_id`` is written but before it is committed, then restart."""
        commit_files = list(
            Path(self.folder.path).rglob(f"progress/commits/{batch_id}")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
            commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)
        return self.resume()


def test_each_row_is_cleaned_or_quarantined_exactly_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, snapshots.live_readings)
    harness.deliver(make_snapshot(5, km=7), make_snapshot(6, length=30))
    harness.deliver(
        make_snapshot(5, km=7),
        make_snapshot(1, km=2, delay=379),
        make_snapshot(2, joined=1),
    )
    assert collect_column(harness.crash_before_commit(1), "km_tot", "di_datafile") == [
        2,
        7,
        7,
    ]
    quarantine_df = spark.read.parquet(f"{harness.folder.path}/quarantine/table")
    assert collect_column(quarantine_df, "reason", "di_datafile") == [
        "joined_after_activation",
        "term_length",
    ]


def test_late_file_does_not_overwrite_latest_snapshot(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, snapshots.live_latest_snapshots)
    harness.deliver(make_snapshot(50, km=500, tsp=None))
    harness.deliver(make_snapshot(10, km=900, tsp=None, delay=100))
    latest_df = harness.crash_before_commit(1).select(
        "di_datafile", "km_tot", "first_file_day", "n_rows"
    )
    assert latest_df.collect() == [(day(50), 500, day(10), 2)]


def test_alert_is_updated_but_never_retracted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, snapshots.live_allowance_alerts)
    alerts_df = harness.deliver(
        make_snapshot(10, km=799.99), make_snapshot(50, km=1000)
    )
    assert collect_column(alerts_df, "reached_on", "level_pct") == [day(50), day(50)]
    alerts_df = harness.deliver(
        make_snapshot(60, km=0), make_snapshot(30, km=800, delay=99)
    )
    assert collect_column(alerts_df, "reached_on", "level_pct") == [day(30), day(50)]


def test_state_uses_configured_partitions_and_rocksdb_in_isolated_session(
    spark, tmp_path, configure
):
    configure(STATE_PARTITIONS_SETTING, 2)
    original_conf = spark.conf.getAll
    events = [make_message(n, "REBOOT", make_timestamp(n)) for n in (1, 2, 1)]
    data_dir = write_tables(tmp_path / "data", box_events=events)
    target = tmp_path / "live"
    for _ in range(2):
        windows_df = messages.stream_fault_windows(spark, data_dir, str(target))
        assert_matches_statement(windows_df, "stream_fault_windows", data_dir)
    assert len(list(target.glob("*/progress/commits/[0-9]*"))) == 3
    assert len(list(target.glob("*/progress/state/0/[0-9]*"))) == 2
    assert (
        "RocksDBStateStoreProvider"
        in next(target.glob("*/progress/offsets/0")).read_text()
    )
    assert spark.conf.getAll == original_conf


def test_all_streaming_jobs_ingest_new_source_rows(spark, tmp_path):
    def make_tables(*indices: int) -> dict:
        events = [
            (10 * n + offset, n, event_type)
            for n in indices
            for offset, event_type in enumerate(EVENT_TYPES)
        ]
        return {
            "box_snapshots": [
                make_snapshot(50 - n, 900, plate=str(n % 2), revoked=9) for n in indices
            ],
            "box_events": [
                make_message(id_, event_type, make_timestamp(n), targa_hmac="0")
                for id_, n, event_type in events
            ],
        }

    def run_and_compare(job_name: str) -> None:
        result_df = all_jobs()[job_name](spark, data_dir, str(tmp_path / job_name))
        assert_matches_statement(result_df, job_name, data_dir)

    streaming_jobs = [name for name in all_jobs() if name.startswith("stream_")]
    for indices in ([2], [2, 2, 3, 4]):
        data_dir = write_tables(tmp_path / "data", **make_tables(*indices))
        map_concurrently(
            spark, run_and_compare, streaming_jobs, at_once=len(streaming_jobs)
        )


@pytest.mark.parametrize(
    "build",
    [
        snapshots.live_latest_snapshots,
        snapshots.live_allowance_alerts,
    ],
)
def test_late_row_updates_only_affected_vehicle(spark, tmp_path, build):
    harness = StreamHarness(spark, tmp_path, build)
    harness.deliver(
        *(
            make_snapshot(offset, 900 + offset, plate=str(n))
            for n in range(50)
            for offset in (5, 200, 360)
        )
    )
    harness.deliver(make_snapshot(1, 850, plate="7", delay=379))
    assert harness.written_by(1, "targa_hmac") == {"7"}


def test_late_message_updates_only_affected_box(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, messages.live_incidents, ["box_events"])
    harness.deliver(
        *(
            make_message(n, "REBOOT", make_timestamp(n), box_id=n % 20)
            for n in range(100)
        )
    )
    assert (
        harness.deliver(
            make_message(100, "TAMPER", make_timestamp(0), box_id=7)
        ).count()
        == 101
    )
    assert harness.written_by(1, "box_id") == {7}


def test_removals_for_one_plate_are_distributed_across_state_partitions(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, messages.live_confirmations, ["box_snapshots", "box_events"]
    )
    harness.deliver(
        *(make_message(n, "REMOVE", make_timestamp()) for n in range(90)),
        table="box_events",
    )
    reader = spark.read.format("statestore").option("joinSide", "right")
    partition_counts = (
        reader.load(f"{harness.folder.path}/progress")
        .groupBy("partition_id")
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 90
        and len(partition_counts) == 3
    )


def test_message_is_counted_once_in_each_of_seven_sliding_windows(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, messages.live_fault_windows, ["box_events"]
    )
    reboot = make_message(1, "REBOOT", make_timestamp(3))
    harness.deliver(reboot)
    windows_df = harness.deliver(
        reboot, make_message(2, None, make_timestamp(3, seconds=-1))
    )
    assert [
        (w.window_start, w.n_events, w.n_faults) for w in sorted(windows_df.collect())
    ] == [
        (day(-4), 1, 0),
        *((day(start), 2, 1) for start in range(-3, 3)),
        (day(3), 1, 1),
    ]


def test_late_message_merges_incidents_across_month_boundary(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, messages.live_incidents, ["box_events"])
    start_ts = make_timestamp(31, minutes=-30)
    end_ts = make_timestamp(31, minutes=30)
    assert (
        harness.deliver(
            make_message(1, "REBOOT", start_ts), make_message(2, "GPS_LOST", end_ts)
        ).count()
        == 2
    )
    harness.deliver(
        make_message(3, "TAMPER", make_timestamp(31)),
        make_message(1, "REBOOT", start_ts),
    )
    assert harness.crash_before_commit(1).collect() == [(1, start_ts, end_ts, 3, True)]


@pytest.mark.parametrize("step", [1, -1], ids=["revocation_first", "removal_first"])
def test_revocation_joins_removal_regardless_of_arrival_order(spark, tmp_path, step):
    rows_by_table = {
        "box_snapshots": [make_snapshot(50, revoked=45), make_snapshot(51, revoked=45)],
        "box_events": [
            make_message(n, "REMOVE", make_timestamp(n, hours=23))
            for n in (37, 52, 52, 53)
        ],
    }
    harness = StreamHarness(spark, tmp_path, messages.live_confirmations, rows_by_table)
    for table in list(rows_by_table)[::step]:
        matches_df = harness.deliver(*rows_by_table[table], table=table)
    assert matches_df.select("event_id", "offset_days").collect() == [(52, 7)]
