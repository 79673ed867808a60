"""Tests for loading provider files and upserting batches. The malformed lines are synthetic."""

import pytest

from boxledger.loading.attributes import AttributeHistory
from boxledger.loading.landing import LandingStore
from boxledger.loading.quarantine import (
    RowCountMismatchError,
    write_accepted_and_quarantined,
)
from boxledger.loading.upsert import upsert_snapshots, get_snapshot_table
from boxledger.schema import PROVIDER_SCHEMA
from boxledger.sources.folders import Folder
from tests.builders import (
    collect_column,
    day,
    make_dataframe,
    make_timestamp,
    make_snapshot,
)


def to_csv_line(row: dict) -> str:
    return ";".join(
        "" if row[name] is None else str(row[name]) for name in PROVIDER_SCHEMA.names
    )


def make_landing_lines(
    *texts: str | None, name: str = "TSP01_20230106_00.csv"
) -> list[dict]:
    file_metadata = {
        "di_filename": name,
        "di_run": 6,
        "received_at": make_timestamp(6, hours=23),
    }
    return [
        {**file_metadata, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, start=1)
    ]


def test_every_line_is_skipped_quarantined_or_loaded_once(spark, tmp_path):
    valid_row = make_snapshot(5, km=12.5, targa=" padded ")
    lines = [
        *make_landing_lines(
            "\ufeffTARGA_HMAC;TARGA",
            f"{to_csv_line(valid_row)}\r",
            "  ",
            None,
            "cut;short",
            to_csv_line({**valid_row, "soglia": "1,5"}),
        ),
        *make_landing_lines("cut;short", name="TSP01_20230231_00.csv"),
    ]
    store = LandingStore(Folder(spark, str(tmp_path)))
    for batch in (lines[:5], lines * 2, lines):
        store.load(make_dataframe(spark, batch, "landing_lines"))
    assert [row.asDict() for row in store.loaded.read().collect()] == [
        {**valid_row, "line_no": 2}
    ]
    reasons = collect_column(store.quarantine.read(), "reason", "line_no")
    assert reasons == ["bad_name", "field_count", "bad_integer"]


def test_invalid_rows_are_quarantined_with_first_failure_reason(spark, tmp_path):
    rows = [
        make_snapshot(0, a1_e="n.d.", data_revoca="never", tipo_adesione=""),
        make_snapshot(1, tipo_adesione=None, length=10),
        make_snapshot(2, data_adesione="", length=10),
        make_snapshot(3, length=364, joined=1),
        make_snapshot(4, joined=1),
    ]
    reasons = collect_column(
        write_accepted_and_quarantined(make_dataframe(spark, rows), str(tmp_path)),
        "reason",
        "di_datafile",
    )
    assert reasons == [
        "missing_required",
        "bad_date",
        "term_length",
        "joined_after_activation",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/sorted_snapshots/outcome=accepted").count() == 1
    )


def test_quarantine_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    snapshots_df = make_dataframe(spark, [make_snapshot(0)])
    monkeypatch.setattr(snapshots_df, "count", lambda: 2)
    with pytest.raises(RowCountMismatchError):
        write_accepted_and_quarantined(snapshots_df, str(tmp_path))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_upsert_keeps_latest_run_regardless_of_batch_order(spark, tmp_path, order):
    batches = [
        [make_snapshot(1, km=9, tsp=None), make_snapshot(40, km=3)],
        [make_snapshot(1, km=2, tsp=None, delay=5)],
    ]
    table = get_snapshot_table(Folder(spark, str(tmp_path)))
    for index in order:
        upsert_snapshots(table, make_dataframe(spark, batches[index]))
    assert collect_column(table.read(), "a1_e", "di_datafile") == ["2,00", "3,00"]


def test_incremental_merge_writes_only_late_arriving_row(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    initial_batch = [
        make_snapshot(offset, plate=str(n)) for n in range(50) for offset in (1, 200)
    ]
    for batch in (initial_batch, [make_snapshot(1, 5, plate="7", delay=379)]):
        upsert_snapshots(get_snapshot_table(folder), make_dataframe(spark, batch))
        AttributeHistory(folder).merge(make_dataframe(spark, batch))
    for table in ("latest_snapshots", "days", "versions"):
        assert collect_column(
            spark.read.parquet(f"{tmp_path}/{table}/batch=1/*/"), "targa_hmac"
        ) == ["7"]


def test_late_arriving_file_splits_existing_version(spark, tmp_path):
    history = AttributeHistory(Folder(spark, str(tmp_path)))
    history.merge(
        make_dataframe(
            spark,
            [make_snapshot(1), make_snapshot(90), make_snapshot(1, plate="other")],
        )
    )
    history.merge(make_dataframe(spark, [make_snapshot(40, tsp=None, delay=100)]))
    versions_df = history.versions.read().select(
        "targa_hmac", "version_no", "tsp", "valid_to"
    )
    assert sorted(versions_df.collect()) == [
        ("car", 1, "TSP01", day(39)),
        ("car", 2, None, day(89)),
        ("car", 3, "TSP01", None),
        ("other", 1, "TSP01", None),
    ]
