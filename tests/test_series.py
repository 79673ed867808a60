"""Verify that window measures give the same results regardless of how series are chunked."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from boxledger.operators.measures import (
    NextRow,
    PreviousRow,
    RowNumber,
    RunningMin,
    RunningSum,
)
from boxledger.operators.series import (
    CHUNK_ROWS_SETTING,
    add_window_measures,
    find_skewed_keys,
    apply_per_series,
    sort_balanced,
)


def nulls_first(values) -> list:
    return [(value is not None, value) for value in values]


def reference_measures(rows: list[tuple]) -> list[tuple]:
    rows_by_key, results = defaultdict(list), []
    for row in sorted(rows, key=nulls_first):
        rows_by_key[row[:2]].append(row)
    for series_rows in rows_by_key.values():
        values = [None, *(value for *_, value in series_rows), None]
        for row_number, row in enumerate(series_rows, start=1):
            frame_values = [
                value
                for *_, time, value in series_rows
                if value is not None and nulls_first([time]) <= nulls_first([row[2]])
            ]
            running_aggs = (
                (sum(frame_values), min(frame_values)) if frame_values else (None, None)
            )
            results.append(
                (
                    *row,
                    row_number,
                    values[row_number - 1],
                    values[row_number + 1],
                    *running_aggs,
                )
            )
    return results


@pytest.mark.parametrize("piece_rows", [1, 3, 25, 1000])
def test_window_measures_match_reference_implementation(spark, configure, piece_rows):
    configure(CHUNK_ROWS_SETTING, piece_rows)
    rng = Random(piece_rows)
    # Spark's hash functions skip nulls, so ("a", None) and (None, "a") collide.
    keys = [*[("a", "a")] * 4, ("a", None), (None, "a"), (None, None), ("b", "")]
    times = [None, 1, 2, 2, 2, 2, 3, 4, 5]
    values = [None, -3, 1, 1, 2, 7]
    rows = [
        (*rng.choice(keys), rng.choice(times), rng.choice(values)) for _ in range(150)
    ]
    result_df = add_window_measures(
        spark.createDataFrame(rows, "k1 string, k2 string, time int, value int"),
        ["k1", "k2"],
        ["time", "value"],
        number=RowNumber(),
        previous=PreviousRow("value"),
        next=NextRow("value"),
        total=RunningSum("value", by=["time"]),
        least=RunningMin("value", by=["time"]),
    ).withColumns({name: col(name)["value"] for name in ("previous", "next")})
    expected = sorted(reference_measures(rows), key=nulls_first)
    assert sorted(map(tuple, result_df.collect()), key=nulls_first) == expected


def test_key_with_one_third_of_rows_is_skewed(spark):
    df = spark.range(4_500_000).selectExpr("if(id < 1500000, -1, id div 100) AS key")
    skewed_keys = find_skewed_keys(df, ["key"])
    assert skewed_keys.split(df)[1].distinct().collect() == [(-1,)]


def test_skewed_key_count_is_not_capped(spark, configure):
    configure(CHUNK_ROWS_SETTING, 2)
    df = spark.range(90_002).selectExpr("nullif(id div 3, 7) AS key")
    assert [
        split_df.count() for split_df in find_skewed_keys(df, ["key"]).split(df)
    ] == [2, 90_000]


def test_small_table_has_no_skewed_keys(spark):
    assert (
        find_skewed_keys(spark.range(10_000).selectExpr("0 AS key"), ["key"]).hashes
        is None
    )


def test_duplicate_rows_of_skewed_key_are_distributed_across_tasks(spark, configure):
    configure(CHUNK_ROWS_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(40_000, numPartitions=8).selectExpr(
        "'hot' AS key", "1 AS time"
    )

    def add_row_numbers(df, series):
        return series.add(df, number=RowNumber()).withColumn(
            "task", spark_partition_id()
        )

    numbered_pdf = apply_per_series(
        duplicates_df, ["key"], ["time"], add_row_numbers
    ).toPandas()
    assert sorted(numbered_pdf.number) == list(range(1, 40_001))
    assert numbered_pdf.task.value_counts().max() < 40_000 / 3


def test_sort_balanced_splits_ties_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(8_000, numPartitions=8).selectExpr("if(id < 7000, 1, 0) AS value")
    sorted_pdf = (
        sort_balanced(df, "value").withColumn("task", spark_partition_id()).toPandas()
    )
    assert sorted_pdf.value.is_monotonic_increasing
    assert sorted_pdf.task.nunique() >= 4
