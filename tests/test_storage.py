"""Tests for stages, exports and incrementally loaded tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from boxledger.session import create_scratch_session
from boxledger.sources.folders import (
    SHARED_FOLDER_SETTING,
    Folder,
    store,
    resolve_target_folder,
)
from boxledger.sources.stages import write_stage

# Synthetic strings that exercise quoting, whitespace trimming and null markers.
EDGE_CASE_TEXTS = [
    *(None, "", " ", " padded ", "\t", '"', '""', 'say "a;b"', ";", "#comment", "null"),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "\\",
        "\\N",
        "\\\\N",
        '\\"',
        "é😀",
        "\ufeff",
    ),
]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


def test_write_stage_overwrites_only_its_previous_output(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    write_stage(spark.range(5), "stage", str(tmp_path))
    assert write_stage(spark.range(2), "stage", str(tmp_path)).count() == 2
    assert unrelated_file.exists()


def test_default_target_is_unique_subfolder_of_shared_folder(spark):
    first, second = (Path(resolve_target_folder(spark)) for _ in range(2))
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.parent == second.parent == Path(shared_dir)


def test_cluster_requires_shared_folder_setting():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        resolve_target_folder(Mock(sparkContext=spark_context, conf={}))


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


def test_removes_only_folders_created_by_current_run(folder, tmp_path):
    (tmp_path / "given").mkdir()
    (folder / "own").create()
    with pytest.raises(FileExistsError):
        (folder / "given").create()
    assert [(folder / name).remove_if_own() for name in ("given", "own")] == [
        False,
        True,
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["given"]


def test_shuffle_cleanup_is_enabled_only_in_scratch_session(spark, configure):
    configure("spark.sql.shuffle.partitions", 5)
    stored_df = store(spark.range(10), reader=create_scratch_session(spark))
    scratch_conf = stored_df.sparkSession.conf
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert (scratch_conf.get(cleanup_key), spark.conf.get(cleanup_key)) == (
        "true",
        "false",
    )
    assert scratch_conf.get("spark.sql.shuffle.partitions") == "5"
    assert sorted(store(stored_df.groupBy(col("id") < 3).count()).collect()) == [
        (0, 7),
        (1, 3),
    ]
