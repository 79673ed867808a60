from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from boxledger.llm import embedding_dedup
from boxledger.llm.arrays import to_matrix
from boxledger.llm.cluster_shards import assign_shards
from boxledger.llm.embedding_dedup import GraphSearch, RecallTooLow, embedding_groups
from boxledger.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    find_medoids,
    range_search,
    robust_prune,
    normalize_rows,
)
from boxledger.llm.shard_cores import find_cores, expand_cell_assignments, with_cells
from boxledger.llm.vector_codes import quantize_int8, max_quantization_angles
from tests.comparison import get_physical_plan
from tests.llm.corpus import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def random_unit_vectors(count: int, seed: int, dimension: int = 48) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, dimension)))


def vectors_at_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Return, for each input vector, a random vector with exactly the given cosine similarity."""
    noise = random_unit_vectors(len(vectors), seed, vectors.shape[1])
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_groups(spark, vectors: np.ndarray, search: GraphSearch):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return embedding_groups(df, search).toArrow().sort_by("vec_id")


def encode_vectors(spark, vectors: np.ndarray):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return df.select(
        col("vec_id").alias("node"), quantize_int8("embedding").alias("vector")
    )


def test_quantization_angle_error_is_within_bound(spark):
    vectors = random_unit_vectors(200, 1) * np.logspace(-300, 300, 200)[:, None]
    vectors[::2, 0] *= 100
    codes = to_matrix(
        encode_vectors(spark, vectors).toArrow().sort_by("node")["vector"]
    )
    angles = np.arccos((normalize_rows(codes) * normalize_rows(vectors)).sum(axis=1))
    assert (angles <= max_quantization_angles(codes)).all() and max_quantization_angles(
        codes
    ).max() < 0.03


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.radians([0, 1, 10, 20, -30])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    candidates = np.array([[3, 2, 1, 1, 4, 0, NO_NODE]])
    assert robust_prune(vectors, np.array([0]), candidates, 3, 1.2).tolist() == [
        [1, 4, 2]
    ]
    assert robust_prune(vectors, np.array([0]), candidates, 3, 1.0).tolist() == [
        [1, 4, NO_NODE]
    ]


def test_range_search_finds_neighbours_at_threshold():
    vectors = random_unit_vectors(2000, 1, 64).astype(np.float32)
    graph = build_graph(
        vectors, find_medoids(vectors, 0.9), degree=16, beam=16, alpha=1.2
    )
    queries = vectors_at_cosine(vectors, 0.9, 2).astype(np.float32)
    matches = range_search(vectors, graph, queries, np.full(2000, NO_NODE), 16, 0.9)
    assert (
        sum((query_ids == node_ids).sum() for query_ids, node_ids in matches)
        > 0.9 * 2000
    )


def test_links_have_no_false_positives_and_high_recall(spark):
    base = random_unit_vectors(1200, 1)
    cluster = vectors_at_cosine(np.tile(random_unit_vectors(1, 2), (500, 1)), 0.99, 3)
    near = vectors_at_cosine(base[:300], 0.901, 4)
    far = vectors_at_cosine(base[300:500], 0.899, 5)
    vectors = np.concatenate([base, cluster, near, far, base[:20], 3 * base[10:30]])
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), zip(*adjacency.nonzero())
    )
    true_groups = np.array(list(components.values()))

    result = collect_embedding_groups(
        spark, vectors, GraphSearch(shard_size=128, fanout=16)
    )
    n_links = result["n_links"].to_numpy()
    groups = result["component_id"].to_numpy()
    true_n_links = adjacency.sum(axis=1)
    assert (n_links <= true_n_links).all() and n_links.sum() % 2 == 0
    assert (n_links[1200:1700] == 499).all()
    assert (true_groups[groups] == true_groups).all()
    assert ((np.bincount(groups)[groups] > 1) == (n_links > 0)).all()
    assert (groups[1700:2000] == np.arange(300)).mean() > 0.9
    true_recall = (n_links[true_n_links > 0] / true_n_links[true_n_links > 0]).mean()
    assert result["recall"][0].as_py() == pytest.approx(true_recall, abs=0.01)


def test_link_counts_are_exact_for_dense_cluster_and_border_points(spark):
    centre = np.tile(random_unit_vectors(1, 2), (700, 1))
    rings = [
        vectors_at_cosine(centre[:n], cosine, n)
        for n, cosine in ((700, 0.99), (90, 0.976), (60, 0.91))
    ]
    vectors = np.concatenate([*rings, rings[0][:30], random_unit_vectors(400, 1)])
    true_n_links = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9).sum(
        axis=1
    ) - 1
    result = collect_embedding_groups(
        spark, vectors, GraphSearch(shard_size=128, fanout=32)
    )
    assert result["n_links"].to_pylist() == true_n_links.tolist()
    assert result["component_id"].to_pylist() == [0] * 880 + list(range(880, 1280))


def test_cell_assignments_are_bounded_for_near_duplicate_cluster(spark):
    cluster = vectors_at_cosine(np.tile(random_unit_vectors(1, 2), (3000, 1)), 0.99, 3)
    codes_df = encode_vectors(
        spark, np.concatenate([cluster, random_unit_vectors(100, 1)])
    )
    sharded_df = assign_shards(
        codes_df, shard_size=50, fanout=256, homes=2, probes=4, threshold=0.9
    )
    expanded_df = expand_cell_assignments(
        with_cells(sharded_df, find_cores(sharded_df, min_size=12), capacity=100)
    )
    assert expanded_df.where("node < 3000").count() <= 2 * 4 * 3000


def test_audit_widens_search_when_recall_is_low(spark):
    base = random_unit_vectors(300, 1)
    vectors = np.concatenate([base, vectors_at_cosine(base, 0.91, 2)])
    narrow_search = GraphSearch(shard_size=100, homes=1, probes=1, min_recall=0.9)
    with pytest.raises(RecallTooLow):
        collect_embedding_groups(spark, vectors, replace(narrow_search, attempts=1))
    assert (
        collect_embedding_groups(spark, vectors, narrow_search)["n_links"]
        .to_numpy()
        .mean()
        >= 0.9
    )


def test_dense_cluster_does_not_mask_low_recall_on_isolated_pairs(spark):
    base = random_unit_vectors(600, 1)
    cluster = vectors_at_cosine(np.tile(random_unit_vectors(1, 2), (1200, 1)), 0.995, 3)
    vectors = np.concatenate([vectors_at_cosine(base[:40], 0.91, 4), base, cluster])
    result = collect_embedding_groups(
        spark, vectors, GraphSearch(shard_size=100, homes=1, probes=1)
    )
    pair_recall = result["n_links"].to_numpy()[:80].mean()
    assert pair_recall >= 0.95 and result["recall"][0].as_py() == pytest.approx(
        pair_recall
    )


def test_audit_keeps_sampling_when_links_are_sparse(spark):
    base = random_unit_vectors(1500, 1)
    vectors = np.concatenate([vectors_at_cosine(base[:12], 0.901, 2), base])
    narrow_search = GraphSearch(
        shard_size=50, homes=1, probes=1, audit_size=20, attempts=1
    )
    with pytest.raises(RecallTooLow):
        collect_embedding_groups(spark, vectors, narrow_search)


def test_probed_shard_count_scales_with_levels(spark, monkeypatch):
    assignments = []

    def spy_assign_shards(*args):
        assignments.append(assign_shards(*args))
        return assignments[-1]

    monkeypatch.setattr(embedding_dedup, "assign_shards", spy_assign_shards)
    collect_embedding_groups(
        spark, random_unit_vectors(500, 1), GraphSearch(shard_size=40, fanout=8)
    )
    assert {count for _, count in assignments[0].groupBy("node").count().collect()} == {
        2 * 4
    }


def test_extra_levels_do_not_increase_shards_per_vector(spark):
    vectors = random_unit_vectors(600, 3, dimension=8).tolist()
    points_df = spark.createDataFrame(
        list(enumerate(vectors)), "node long, vector array<double>"
    )
    sharded_df = assign_shards(
        points_df, shard_size=30, fanout=4, homes=2, probes=3, threshold=0.9
    )
    node_counts = (
        sharded_df.groupBy("node").agg(F.count("*"), count_if("home")).collect()
    )
    assert sorted(node_counts) == [(node, 3, 2) for node in range(600)]
    shard_sizes = [
        size for _, size in sharded_df.where("home").groupBy("shard").count().collect()
    ]
    assert len(shard_sizes) > 4**2 and max(shard_sizes) <= 60


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    inf, nan = float("inf"), float("nan")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(1, [1e300, 0.0]), (2, [1e-300, 0.0]), (2, [1e-300, 0.0]), (3, [3.0, 1.0])]
    rows += [
        (4, [4.0, 3.0]),
        (5, [1.0, 0.0, 0.0]),
        (6, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    colliding_columns = {
        name: lit("mine") for name in ("id", "vector", "n_links", "node")
    }
    result = [
        tuple(row[:4])
        for row in embedding_groups(df.withColumns(colliding_columns)).collect()
    ]
    expected = [
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
        (3, 3, 1, False),
        (4, 1, 1, False),
    ]
    expected += [(key, 0, key, True) for key in (5, 6, None, *range(10, 22))]
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_duplicate_key_links_using_only_one_of_its_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    expected_match = (
        df.where("vec_id > 1").orderBy(xxhash64(lit(0), "embedding").desc()).first()
    )
    linked_df = embedding_groups(df).where("n_links = 1 AND component_id = 1")
    assert sorted(row.vec_id for row in linked_df.collect()) == [
        1,
        1,
        expected_match.vec_id,
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_node_tables_are_not_auto_broadcast_despite_small_files(spark, monkeypatch):
    plans, original_store = [], embedding_dedup.store

    def spy_store(df, **options):
        plans.append(get_physical_plan(df))
        return original_store(df, **options)

    monkeypatch.setattr(embedding_dedup, "store", spy_store)
    vectors = random_unit_vectors(20, 1)
    groups = collect_embedding_groups(
        spark,
        np.concatenate([vectors, vectors_at_cosine(vectors, 0.95, 2)]),
        GraphSearch(),
    )
    assert groups["component_id"].to_pylist() == [*range(20)] * 2
    assert not [plan for plan in plans if "BroadcastExchange" in plan]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
