"""Tests for temporal joins, ranks, medians and graph traversals against brute-force results."""

import math
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor

from boxledger.operators import graphs, joins, ranks
from tests.builders import day
from tests.comparison import get_physical_plan


def random_days(seed: int, size: int) -> list[tuple]:
    rng = Random(seed)
    # The dates span the Unix epoch to cover both negative and positive day numbers.
    rows = ((rng.choice("ab"), day(rng.randrange(-19380, -19340))) for _ in range(size))
    return sorted(set(rows))


def test_as_of_join_matches_latest_record_on_or_before_date(spark):
    left = random_days(1, 30)
    right = random_days(2, 10)
    joined_df = joins.join_as_of(
        spark.createDataFrame(left, "key string, asked date"),
        spark.createDataFrame(right, "key string, since date"),
        ["key"],
        "asked",
        "since",
    )
    assert sorted(joined_df.collect()) == [
        (
            key,
            as_of_date,
            max((d for k, d in right if k == key and d <= as_of_date), default=None),
        )
        for key, as_of_date in left
    ]


@pytest.mark.parametrize("offsets", [(0, 0), (1, 9), (-7, 7)])
def test_join_within_days_finds_each_pair_once(spark, offsets):
    left = random_days(3, 20)
    right = random_days(4, 40)
    joined_df = joins.join_within_days(
        spark.createDataFrame(left, "key string, start date"),
        spark.createDataFrame(right, "key string, seen date"),
        ["key"],
        "start",
        "seen",
        offsets,
    )
    assert sorted(joined_df.collect()) == [
        (left_key, left_date, right_date, (right_date - left_date).days)
        for left_key, left_date in left
        for right_key, right_date in right
        if left_key == right_key
        and offsets[0] <= (right_date - left_date).days <= offsets[1]
    ]


def test_null_safe_join_matches_null_but_not_empty_string(spark):
    left_df = spark.createDataFrame([(None,), ("",)], "key string")
    right_df = spark.createDataFrame([(None, 1)], "key string, n int")
    assert joins.join_null_safe(left_df, right_df, ["key"]).collect() == [(None, 1)]


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(1_000_000, True), (100, False)])
def test_broadcasts_only_within_size_threshold(spark, configure, max_bytes, broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = joins.broadcast_if_small(spark.range(100), max_bytes)
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(spark.range(1000).join(lookup_df, "id"))
    ) == broadcast


def test_join_aggregate_splits_skewed_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(90_000, numPartitions=6).selectExpr(
        "if(id < 300, id, 0) AS key", "id"
    )
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("least"))

    def uses_skew_join(joined_df) -> bool:
        assert len(joined_df.collect()) == 90_000
        return "skew=true" in get_physical_plan(joined_df)

    assert uses_skew_join(joins.join_aggregate(df, min_ids_df, "key"))
    assert not uses_skew_join(df.join(min_ids_df, "key"))


@pytest.fixture
def groups():
    rng = Random(5)
    sizes = {"odd": 41, "even": 40, "single": 1, None: 2}
    return {
        key: [rng.randrange(-12, 12) / 4 for _ in range(n)] for key, n in sizes.items()
    }


def make_grouped_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "key string, value double").withColumn(
        "value", col("value").cast("decimal(9,2)")
    )


def test_ties_share_a_rank(spark, groups):
    ranked = ranks.rank_descending(
        make_grouped_df(spark, groups), ["key"], "value", "rank"
    ).collect()
    assert len(ranked) == sum(map(len, groups.values()))
    for key, value, rank, size in ranked:
        assert (rank, size) == (
            1 + sum(v > value for v in groups[key]),
            len(groups[key]),
        )


def test_exact_medians(spark, groups):
    medians_df = ranks.exact_median(
        make_grouped_df(spark, groups), ["key"], "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: median(values) for key, values in groups.items()
    }


def test_take_smallest_fills_quota_per_group(spark, groups):
    quota = ceil(col("group_size") / 4)
    result_df = ranks.take_smallest(
        make_grouped_df(spark, groups), ["key"], "value", floor("value"), quota
    )
    rows = result_df.collect()
    for key, values in groups.items():
        expected = sorted(values)[: math.ceil(len(values) / 4)]
        assert sorted(row.value for row in rows if row.key == key) == expected


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = Random(6).sample(range(260), 260)
    chain = nodes[:200]
    star = nodes[200:250]
    cycle = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    components_df = graphs.find_connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    expected = {
        n: min(component)
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_find_roots_resolves_chains_and_detects_cycles(spark):
    chain = [(node, node - 1, 10) for node in range(1, 71)]
    cycles = [(100, 100, 1), (101, 102, 1), (102, 103, 1), (103, 101, 1), (104, 101, 1)]
    edges_df = spark.createDataFrame(chain + cycles, "node int, parent int, km long")
    assert sorted(graphs.find_roots(edges_df, "node", "parent", "km").collect()) == [
        *((node, 0, node, 10 * node, False) for node, *_ in chain),
        *((node, None, None, None, True) for node, *_ in cycles),
    ]


def test_lookup_join_strategy_depends_on_total_and_partition_size(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for max_bytes, strategy in [
        (100, "BroadcastHash"),
        (40, "ShuffledHash"),
        (10, "SortMerge"),
    ]:
        joined_df = spark.range(100).join(
            joins.hint_lookup_join(spark.range(10), max_bytes), "id", "semi"
        )
        assert (
            f"{strategy}Join" in get_physical_plan(joined_df)
            and joined_df.count() == 10
        )
