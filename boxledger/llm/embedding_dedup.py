"""Group near-duplicate embeddings by cosine similarity, using range search on a proximity graph.

1. Deduplicate identical vectors into nodes and assign them to overlapping shards of bounded size.
2. Build a robust-pruned graph per shard, then merge each node's adjacency lists.
3. Search each node's nearest shards. Vectors are shuffled as int8 codes up to this point.
4. Join the full vectors only for nodes that have a candidate, and verify the candidates in double
   precision.
5. Stratify nodes by group size and compare a sample of each stratum against all nodes. If recall
   is too low in any stratum, widen the search and retry.

Pairs are never shuffled. Each pair is counted by one of the shards that contain both nodes, and a
task emits one row per linked node. Links within a large group of near-duplicates follow from the
triangle inequality and are counted without a search (see ``shard_cores``).
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    exists,
    flatten,
    floor,
    forall,
    least,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from boxledger.llm.arrays import (
    merge_labels,
    lengths_to_offsets,
    to_lists,
    to_matrix,
    nonzero_indices,
)
from boxledger.llm.cells import with_salt
from boxledger.llm.cluster_shards import assign_shards, count_shard_levels
from boxledger.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    cosine_similarities,
    find_medoids,
    range_search,
    normalize_rows,
)
from boxledger.llm.shard_cores import (
    find_cores,
    count_core_links,
    expand_cell_assignments,
    with_cells,
)
from boxledger.llm.vector_codes import quantize_int8
from boxledger.llm.workers import apply_to_cells
from boxledger.operators.graphs import find_connected_components
from boxledger.operators.joins import join_aggregate
from boxledger.session import bind_to_session, create_scratch_session
from boxledger.sources.folders import store

_NO_SHARD = np.iinfo(np.int64).max
_PAIR_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 512
_SAMPLE_BATCH_SIZE = 1 << 13
_ADAPTIVE_BROADCAST_BYTES = 1 << 18
_CELL_ASSIGNMENT_COLUMNS = ["cell", "lane", "shard", "node", "resident", "open"]
_CANDIDATE_NODE_SCHEMA = "cell long, lane long, shard long, node long, resident boolean, open boolean, root long"


class RecallTooLow(RuntimeError):
    """Raised when the estimated recall is still below ``min_recall`` after the last attempt."""


@dataclass(frozen=True)
class GraphSearch:
    """Similarity threshold and tuning parameters for the graph search.

    Each node is indexed in ``homes`` shards of about ``shard_size`` nodes. It searches ``probes``
    shards per clustering level, since each level can separate it from a neighbour. ``degree`` and
    ``alpha`` control graph construction, and ``beam`` is the beam width of the greedy search.

    Recall is estimated on about ``audit_size`` nodes per stratum. The sample grows until it has
    ``audit_linked`` nodes with a true link or the stratum is exhausted. If any stratum is below
    ``min_recall``, ``probes`` and ``beam`` are doubled, for at most ``attempts`` searches in total.
    """

    threshold: float = 0.9
    shard_size: int = 1024
    fanout: int = 256
    homes: int = 2
    probes: int = 4
    degree: int = 16
    alpha: float = 1.2
    beam: int = 16
    audit_size: int = 2000
    min_recall: float = 0.95
    attempts: int = 4
    audit_linked: int = 500

    def __post_init__(self):
        if not 0 < self.homes <= self.probes or self.fanout <= self.homes:
            raise ValueError(
                "homes must be positive, at most probes, and less than fanout"
            )
        if min(self.audit_size, self.audit_linked) < 1:
            raise ValueError("audit_size and audit_linked must be positive")


def embedding_groups(
    embeddings: DataFrame,
    search: GraphSearch = GraphSearch(),
    key: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id``, ``kept`` and ``recall``.

    ``n_links`` counts the other vectors found at or above the threshold. ``component_id`` is the
    minimum key in the connected component, and the row with that key is kept. ``recall`` is the
    estimate for the worst stratum. If no links exist, all pairs are compared and recall is 1.

    A vector has no links if it is null, empty or zero, has a null or non-finite component, or has a
    null key. Such a row is kept, with its own key as ``component_id``. Vectors of different
    dimensions are never linked. Rows with a duplicate key count as one, using the valid vector with
    the highest hash. Other columns are ignored, and empty input returns an empty result.
    """
    caller_session = embeddings.sparkSession
    embeddings = bind_to_session(_create_search_session(caller_session), embeddings)
    df = embeddings.select(
        col(key).cast("long").alias("id"), col(embedding).alias("vector")
    )
    if df.dtypes[1] != ("vector", "array<float>"):
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )
    digest = struct(*(xxhash64(lit(seed), "vector") for seed in range(2))).alias(
        "digest"
    )
    digests = store(valid.groupBy("id").agg(F.max(digest).alias("digest")))
    node_ids = digests.groupBy("digest").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    distinct = valid.select(digest, "vector").dropDuplicates(["digest"])
    points = store(
        node_ids.join(distinct, "digest").withColumn("code", quantize_int8("vector"))
    )

    levels = count_shard_levels(
        points.count(), search.shard_size, search.fanout, search.homes
    )
    search = replace(search, probes=search.probes * max(levels, 1))
    for _ in range(search.attempts):
        matches = store(_search(points, search))
        counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked = store(
            counts.join(
                find_connected_components(matches, "node", "root"), "node", "left"
            )
        )
        recall = _estimate_recall(points, linked, search)
        if recall >= search.min_recall:
            break
        search = replace(search, probes=2 * search.probes, beam=2 * search.beam)
    else:
        raise RecallTooLow(
            f"found {recall:.3f} of the audited links in the worst stratum"
        )

    nodes = digests.join(points.select("node", "copies", "digest"), "digest")
    node_stats = nodes.join(linked, "node", "left")
    n_links = coalesce("n_links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component = coalesce("least", "node", "id")
    groups = df.join(node_stats, "id", "left").select(
        col("id").alias(key),
        n_links.alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
        lit(recall).alias("recall"),
    )
    return store(groups, reader=caller_session)


def _create_search_session(spark: SparkSession) -> SparkSession:
    """Create a scratch session that only broadcasts tables that AQE measures as small at runtime.

    Spark would otherwise estimate from file sizes. Tables of node IDs compress so well that several
    with one row per node would be collected and hashed in a single process at the same time.
    """
    session = create_scratch_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", _ADAPTIVE_BROADCAST_BYTES
    )
    return session


def _search(points: DataFrame, search: GraphSearch) -> DataFrame:
    """Run one search and return rows of ``node``, partial ``n_links`` and a connected ``root``."""
    codes = points.select("node", col("code").alias("vector"))
    shard_assignments = assign_shards(
        codes,
        search.shard_size,
        search.fanout,
        search.homes,
        search.probes,
        search.threshold,
    )
    cores = find_cores(shard_assignments, search.shard_size // 4)
    cell_assignments = with_cells(shard_assignments, cores, 2 * search.shard_size)

    build = partial(_build_cell_graph, search)
    members = cell_assignments.where("home").select("cell", "node").join(codes, "node")
    adjacency_lists = apply_to_cells(
        members, ["cell"], build, "node long, neighbours array<long>"
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    graph = store(
        adjacency_lists.groupBy("node").agg(merged_neighbours.alias("neighbours"))
    )
    node_shards = shard_assignments.groupBy("node").agg(
        collect_list(when(col("home"), col("shard"))).alias("homes"),
        collect_list("shard").alias("probes"),
    )

    salted = with_salt(
        expand_cell_assignments(cell_assignments), "cell", lit(1), 2 * search.shard_size
    )
    cells = salted.join(codes, "node").join(node_shards, "node").join(graph, "node")
    cells = cells.withColumn("neighbours", when(col("resident"), col("neighbours")))
    candidates = apply_to_cells(
        cells, ["cell", "lane"], partial(_search_cell, search), _CANDIDATE_NODE_SCHEMA
    )

    vectors = store(candidates).join(points.select("node", "copies", "vector"), "node")
    verify = partial(_verify_cell, search.threshold)
    schema = "node long, n_links long, root long"
    verified = apply_to_cells(
        vectors.join(node_shards, "node"), ["cell", "lane"], verify, schema
    )
    return verified.union(count_core_links(cores, points))


def _build_cell_graph(search: GraphSearch, cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("node")
    vectors = normalize_rows(to_matrix(cell["vector"])).astype(np.float32)
    entry_points = find_medoids(vectors, search.threshold)
    graph = build_graph(vectors, entry_points, search.degree, search.beam, search.alpha)
    is_edge = graph != NO_NODE
    neighbours = to_lists(
        cell["node"].to_numpy()[graph[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
    )
    return pa.table({"node": cell["node"], "neighbours": neighbours})


def _search_cell(search: GraphSearch, cell: pa.Table) -> pa.Table:
    """Return the nodes with a candidate in this cell. Connected candidates share a ``root``."""
    cell = _sort_residents_first(cell)
    vectors = normalize_rows(to_matrix(cell["vector"])).astype(np.float32)
    roots = np.arange(len(cell))
    for left, right in _filter_owned_pairs(
        cell, _generate_candidate_pairs(search, cell, vectors)
    ):
        roots = merge_labels(roots, left, right)
    has_candidate = np.bincount(roots)[roots] > 1
    return (
        cell.select(list(_CELL_ASSIGNMENT_COLUMNS))
        .append_column("root", [roots])
        .filter(has_candidate)
    )


def _verify_cell(threshold: float, cell: pa.Table) -> pa.Table:
    cell = _sort_residents_first(cell)
    nodes = cell["node"].to_numpy()
    copies = cell["copies"].to_numpy()
    vectors = normalize_rows(to_matrix(cell["vector"]))
    n_links = np.zeros(len(cell), np.int64)
    roots = np.arange(len(cell))
    for left, right in _filter_owned_pairs(cell, _connected_candidates(cell)):
        is_match = cosine_similarities(vectors, left, vectors, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = merge_labels(roots, left, right)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _sort_residents_first(cell: pa.Table) -> pa.Table:
    return cell.sort_by([("resident", "descending"), ("node", "ascending")])


def _should_compare_residents(cell: pa.Table) -> bool:
    """Return whether to compare resident nodes with each other in this group.

    Residents are replicated to every salt value (``lane``), so only salt 0 compares them.
    """
    return cell["open"][0].as_py() and cell["lane"][0].as_py() == 0


def _connected_candidates(cell: pa.Table) -> Iterator[tuple]:
    """Yield indices pairing each row with the preceding residents that share its root."""
    n_residents = int(cell["resident"].to_numpy().sum())
    roots = cell["root"].to_numpy()
    for start in range(
        0 if _should_compare_residents(cell) else n_residents,
        len(cell),
        _ROW_BATCH_SIZE,
    ):
        same_root = roots[start : start + _ROW_BATCH_SIZE, None] == roots[:n_residents]
        row_idx, resident_idx = np.nonzero(np.tril(same_root, start - 1))
        yield start + row_idx, resident_idx


def _generate_candidate_pairs(
    search: GraphSearch, cell: pa.Table, vectors: np.ndarray
) -> Iterator[tuple]:
    """Yield distinct pairs of row indices. Residents must come first in the cell, sorted by node."""
    n_residents = int(cell["resident"].to_numpy().sum())
    if not n_residents:
        return
    nodes = cell["node"].to_numpy()[:n_residents]
    # Padding with the first node is harmless: it only adds that node as a candidate again.
    neighbours = to_matrix(cell["neighbours"][:n_residents], nodes[0])
    graph = np.minimum(np.searchsorted(nodes, neighbours), n_residents - 1)
    graph = -np.sort(-np.where(nodes[graph] == neighbours, graph, NO_NODE), axis=1)
    graph[:, 1:][graph[:, 1:] == graph[:, :-1]] = NO_NODE
    graph = -np.sort(-graph, axis=1)[:, : (graph != NO_NODE).sum(axis=1).max()]
    search_graph = partial(
        range_search,
        vectors[:n_residents],
        graph,
        beam=search.beam,
        threshold=search.threshold,
    )

    for query_idx, resident_idx in search_graph(
        vectors[n_residents:], np.full(len(cell) - n_residents, NO_NODE)
    ):
        yield n_residents + query_idx, resident_idx
    if _should_compare_residents(cell):
        is_candidate = np.zeros((n_residents, n_residents), bool)
        for left, right in search_graph(vectors[:n_residents], np.arange(n_residents)):
            is_candidate[np.minimum(left, right), np.maximum(left, right)] = (
                left != right
            )
        yield nonzero_indices(is_candidate)


def _filter_owned_pairs(cell: pa.Table, pairs: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the row index pairs owned by this shard, in batches of bounded size."""
    homes = to_matrix(cell["homes"], _NO_SHARD)
    probes = to_matrix(cell["probes"], _NO_SHARD)
    for pair_batch in pairs:
        for start in range(0, len(pair_batch[0]), _PAIR_BATCH_SIZE):
            left, right = (
                indices[start : start + _PAIR_BATCH_SIZE] for indices in pair_batch
            )
            is_owned = (
                _get_owner_shard(homes, probes, left, right) == cell["shard"][0].as_py()
            )
            yield left[is_owned], right[is_owned]


def _get_owner_shard(
    homes: np.ndarray, probes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest common home shard of each pair.

    Falls back to the lowest home shard of either node that the other node probes.
    """

    def min_common_shard(
        left_shards: np.ndarray, right_shards: np.ndarray
    ) -> np.ndarray:
        is_common = (left_shards[:, :, None] == right_shards[:, None, :]).any(axis=2)
        return np.where(is_common, left_shards, _NO_SHARD).min(axis=1)

    shards = min_common_shard(homes[left], homes[right])
    no_common_home = shards == _NO_SHARD
    left = left[no_common_home]
    right = right[no_common_home]
    probed = min_common_shard(homes[left], probes[right]), min_common_shard(
        homes[right], probes[left]
    )
    shards[no_common_home] = np.minimum(*probed)
    return shards


def _estimate_recall(
    points: DataFrame, linked: DataFrame, search: GraphSearch
) -> float:
    """Estimate recall from a stratified sample of nodes and return the minimum across strata.

    Each stratum uses the lower of its micro-average (over links) and macro-average (over nodes).
    More nodes are sampled when links are rare, so a stratum is only treated as having no links once
    all of its nodes have been checked.
    """
    strata = store(_assign_strata(points, linked))
    pending = dict(strata.groupBy("stratum").count().collect())
    totals = {stratum: Counter() for stratum in pending}
    start, end = 0, search.audit_size
    while pending:
        sizes = create_map(
            *(lit(n).cast("long") for pair in pending.items() for n in pair)
        )
        hash_bucket = pmod(xxhash64("node"), try_element_at(sizes, "stratum"))
        sampled = strata.where(hash_bucket.between(start, end - 1))
        for stratum, sums in _compare_with_exact_links(
            points, sampled, search.threshold
        ).collect():
            totals[stratum].update(sums.asDict())
        pending = {
            stratum: size
            for stratum, size in pending.items()
            if end < size and totals[stratum]["nodes"] < search.audit_linked
        }
        start, end = end, end + min(3 * end, _SAMPLE_BATCH_SIZE)
    recalls = (
        min(s["found"] / s["due"], s["shares"] / s["nodes"])
        for s in totals.values()
        if s
    )
    return min(recalls, default=1.0)


def _assign_strata(points: DataFrame, linked: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``n_links`` and a ``stratum`` by group size: 1-3, 4-15, etc.

    Large groups are easy to find, so an unstratified sample would mask low recall on small ones.
    """
    grouped = linked.withColumn("least", coalesce("least", "node"))
    with_sizes = join_aggregate(grouped, grouped.groupBy("least").count(), "least")
    nodes = (
        points.select("node")
        .join(with_sizes, "node", "left")
        .fillna({"n_links": 0, "count": 1})
    )
    return nodes.select("node", "n_links", floor(log2("count") / 2).alias("stratum"))


def _compare_with_exact_links(
    points: DataFrame, sampled: DataFrame, threshold: float
) -> DataFrame:
    """Aggregate recall statistics per ``stratum`` over the sampled nodes that have true links."""
    # The sample size is bounded, so it is safe to broadcast and collect.
    sampled_points = points.join(broadcast(sampled.select("node")), "node", "left_semi")
    sample = sampled_points.select("node", "vector").toArrow()
    count_links = partial(_count_links, sample, threshold)
    all_points = points.select("node", "copies", "vector")
    partial_counts = all_points.mapInArrow(count_links, "node long, due long")
    exact_counts = partial_counts.groupBy("node").agg(F.sum("due").alias("due"))
    n_found = least("n_links", "due")
    sums = struct(
        count("*").alias("nodes"),
        F.sum("due").alias("due"),
        F.sum(n_found).alias("found"),
        F.sum(n_found / col("due")).alias("shares"),
    )
    return exact_counts.join(sampled, "node").groupBy("stratum").agg(sums.alias("sums"))


def _count_links(
    sample: pa.Table, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each sampled node's links into one partition by brute force."""
    dimensions = pc.list_value_length(sample["vector"]).to_numpy()
    nodes = sample["node"].to_numpy()
    counts = np.zeros(len(sample), np.int64)
    for batch in batches:
        for dimension in np.unique(dimensions):
            query_idx = np.flatnonzero(dimensions == dimension)
            queries = normalize_rows(to_matrix(sample["vector"].take(query_idx)))
            same_dim = batch.filter(
                pc.list_value_length(batch["vector"]).to_numpy() == dimension
            )
            for start in range(0, len(same_dim), _ROW_BATCH_SIZE):
                block = same_dim.slice(start, _ROW_BATCH_SIZE)
                rows, cols = nonzero_indices(
                    queries @ normalize_rows(to_matrix(block["vector"])).T >= threshold
                )
                not_self = nodes[query_idx[rows]] != block["node"].to_numpy()[cols]
                np.add.at(
                    counts,
                    query_idx[rows[not_self]],
                    block["copies"].to_numpy()[cols[not_self]],
                )
    yield pa.record_batch({"node": nodes, "due": counts}).filter(counts > 0)
