"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is indexed by its (coordinate, value) pairs, called *keys*. Candidates
must collide in ``min_matches`` posting lists and are then verified on their full shingle sets.

* **Prefix filtering.** With a document's keys ordered from rare to common, a candidate must match
  before the last ``min_matches - 1``. Most documents share no prefix key and need no further work.
* **Skip merging.** Only the short posting lists of the prefix are merged to count collisions. The
  long ones are only checked for the candidates already found, and documents that are already
  connected are skipped entirely (based on Li, Lu and Lu, "Efficient Merging and Filtering
  Algorithms for Approximate String Searches", 2008).
* **Blocking.** Documents that share posting lists are co-located in blocks of bounded size and are
  first joined within their block. A document then probes another block only if one of its keys
  occurs there in a different, larger group. No candidate is lost, a huge group of duplicates takes
  linear work, and tasks emit one edge per document instead of all pairs.
* **Upper-bound pruning.** Many documents can share a long passage without being near duplicates.
  One with too many unique shingles cannot reach the threshold and skips the cross-block join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boxledger.llm.arrays import from_lists, concat_ranges, to_lists, to_matrix
from boxledger.llm.cells import with_salt, with_subpartitions
from boxledger.llm.shingles import MinHash, set_digest
from boxledger.llm.workers import apply_to_cells, make_text_udf
from boxledger.operators.graphs import find_connected_components
from boxledger.operators.joins import join_aggregate
from boxledger.sources.folders import store

BLOCK_DOCUMENTS = 128

# A document with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 4096
# When a group spans several blocks, one in N documents is also replicated to a neighbouring block.
_REPRESENTATIVE_ODDS = 8
_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, signature: array<long>, shingles: array<long>>"
_HASH_LIST_TYPE = pa.list_(pa.int64())


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest key in the connected component; the row with that key is kept.
    Texts that are null or have no words match nothing. Rows with a null key also match nothing, and
    are kept with a null ``component_id``. Rows that share a key count as one document with the
    matches of all their texts. Other columns are ignored, and empty input gives empty output. The
    result does not depend on ``block_documents``.
    """
    texts = documents.select(
        col(key).cast("long").alias("doc_id"), col(text).alias("text")
    )
    sketched = texts.select(
        "doc_id", _compute_sketch(texts, minhash, keep_sets=False).alias("sketch")
    )
    sketches = store(
        sketched.select(
            monotonically_increasing_id().alias("node"), "doc_id", "sketch.*"
        )
    )
    eligible = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))

    # Deduplicate identical shingle sets, using the lowest doc_id as the representative.
    first = F.min(struct("doc_id", "node", "n_shingles", "signature")).alias("first")
    distinct = store(eligible.groupBy("digest").agg(first).select("digest", "first.*"))
    representatives = distinct.select("digest", col("doc_id").alias("other"))
    exact_edges = eligible.join(representatives, "digest").select("doc_id", "other")

    prefixed = _compute_prefixes(distinct, minhash).join(
        distinct.drop("signature"), "node"
    )
    assignments = _assign_home_blocks(prefixed, block_documents)
    members = store(_with_shingle_sets(assignments, texts, minhash))
    intra_block_edges = store(_find_links(_build_home_cells(members), minhash))
    groups = find_connected_components(
        exact_edges.union(intra_block_edges), "doc_id", "other"
    )
    candidates = _prune_by_upper_bound(
        _find_cross_group_candidates(members, groups), minhash
    )
    cross_block_edges = store(
        _find_links(_visited_cells(candidates, block_documents), minhash)
    )
    if not cross_block_edges.isEmpty():
        groups = find_connected_components(
            cross_block_edges.union(groups), "doc_id", "other"
        )

    component = coalesce("least", "doc_id")
    return sketches.join(groups.toDF("doc_id", "least"), "doc_id", "left").select(
        col("doc_id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, unchanged.

    Rows that share a non-null key are deduplicated, keeping the one whose text sorts last.
    """
    groups = near_duplicate_groups(documents, minhash, key, text)
    duplicate_ids = groups.where(~col("kept")).select(col(key).alias("id"))
    rows = documents.select(col(key).cast("long").alias("id"), struct("*").alias("row"))
    retained = rows.where(col("id").isNotNull()).join(duplicate_ids, "id", "anti")
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(col("row")[text].desc())
    )
    deduplicated = (
        retained.withColumn("place", row_number).where("place = 1").select("row.*")
    )
    return deduplicated.union(documents.where(col(key).isNull()))


def _compute_sketch(texts: DataFrame, minhash: MinHash, keep_sets: bool) -> Column:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch)
        offsets = np.arange(len(sets) + 1) * minhash.coordinates
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(set_digest, sets), pa.binary()),
            "signature": to_lists(minhash.signatures(sets).ravel(), offsets),
            "shingles": pa.array(
                [s.view(np.int64) if keep_sets else None for s in sets], _HASH_LIST_TYPE
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return make_text_udf(texts.sparkSession, sketch_batch, _SKETCH_SCHEMA)("text")


def _compute_prefixes(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the ``prefix`` of each node that can have a candidate, excluding its unique keys.

    ``centrality`` measures the node's collisions with all other nodes.
    """
    postings = sketches.select("node", explode("signature").alias("key"))
    shared_keys = store(postings.groupBy("key").count().where("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "key")))["key"]
    node_keys = (
        postings.join(shared_keys, "key")
        .groupBy("node")
        .agg(rarest_first.alias("keys"), F.sum("count").alias("centrality"))
    )
    length = F.size("keys") - minhash.min_matches + 1
    return (
        node_keys.where(length > 0)
        .withColumn("prefix", F.slice("keys", 1, length))
        .drop("keys")
    )


def _required_slots() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_SLOT)


def _assign_home_blocks(prefixed: DataFrame, block_documents: int) -> DataFrame:
    """Assign a ``home`` and a ``part`` to each node that shares a prefix key with another.

    ``home`` is the blocking key: the id of the *hub*, the most central node in those posting lists.
    """
    nodes = store(prefixed)
    postings = nodes.withColumn("key", explode("prefix")).drop("prefix")
    hub = F.max(struct("centrality", "node")).alias("hub")
    key_stats = postings.groupBy("key").agg(hub, count("*").alias("size"))
    shared_postings = join_aggregate(postings, key_stats.where("size > 1"), "key")
    assignments = shared_postings.groupBy("node", "doc_id", "digest", "n_shingles").agg(
        F.max("hub")["node"].alias("home"), collect_list("key").alias("prefix")
    )
    return with_subpartitions(
        store(assignments), "home", _required_slots(), block_documents
    )


def _with_shingle_sets(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute shingle sets only for documents in a block, since sets are larger than texts."""
    joined = assignments.join(texts, "doc_id")
    sketched = joined.withColumn(
        "sketch", explode(array(_compute_sketch(joined, minhash, True)))
    )
    matched = sketched.where(col("digest") == col("sketch.digest"))
    return matched.dropDuplicates(["doc_id", "node"]).select(
        "node",
        "doc_id",
        "n_shingles",
        "home",
        "part",
        "parts",
        xxhash64("home", "part").alias("block"),
        "prefix",
        "sketch.signature",
        "sketch.shingles",
    )


def _build_home_cells(members: DataFrame) -> DataFrame:
    """Build one cell per block, replicating sampled nodes to connect blocks that share a ``home``.

    The hub goes to all of them, as duplicates may resemble their original more than each other.
    """
    is_representative = pmod(xxhash64("node"), lit(_REPRESENTATIVE_ODDS)) == 0
    target_parts = (
        when(col("node") == col("home"), sequence(lit(0), col("parts") - 1))
        .when(is_representative, array_distinct(array("part", shiftright("part", 1))))
        .otherwise(array("part"))
    )
    return members.withColumn("stay", explode(target_parts)).select(
        xxhash64("home", "stay").alias("block"),
        lit(0).alias("lane"),
        (col("stay") == col("part")).alias("resident"),
        lit(True).alias("probes"),
        col("doc_id").alias("group"),
        "prefix",
        "signature",
        "shingles",
    )


def _find_cross_group_candidates(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return nodes that share a key with another ``group``. ``standing`` orders groups by size."""
    grouped = members.join(groups.toDF("doc_id", "least"), "doc_id", "left")
    nodes = store(
        grouped.select("node", "prefix", coalesce("least", "doc_id").alias("group"))
    )
    postings = nodes.select("node", "group", explode("prefix").alias("key"))
    key_stats = postings.groupBy("key").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    candidates = (
        join_aggregate(postings, key_stats.where("mixed"), "key")
        .select("node", "group")
        .distinct()
    )
    with_sizes = join_aggregate(candidates, nodes.groupBy("group").count(), "group")
    ranked = with_sizes.select(
        "node", "group", struct("count", "group").alias("standing")
    )
    return store(members.join(ranked, "node"))


def _prune_by_upper_bound(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop nodes that would miss the threshold even if all their non-unique shingles matched."""
    shingles = nodes.select("node", explode("shingles").alias("shingle"))
    doc_freqs = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("n")
    )
    unique_counts = (
        doc_freqs.where("n = 1").groupBy("node").agg(count("*").alias("n_private"))
    )
    size = col("n_shingles")
    shared = size - coalesce("n_private", lit(0))
    return store(
        nodes.join(unique_counts, "node", "left").where(
            minhash.confirms(shared, size, shared)
        )
    )


def _visited_cells(nodes: DataFrame, block_documents: int) -> DataFrame:
    """Build cells pairing each block with external probes from smaller groups that share a key."""
    columns = "node", "n_shingles"
    probe_columns = (*columns, "block", "standing")
    postings = nodes.select(*probe_columns, "home", explode("prefix").alias("key"))

    # The largest group in a posting list never probes, so filter it out before joining to blocks.
    largest = F.max("standing").alias("largest")
    is_smaller = col("standing") < col("largest")
    probe_postings = join_aggregate(
        postings, postings.groupBy("key").agg(largest), "key"
    ).where(is_smaller)

    # Join each key to a ``home`` once, however many blocks that spans. Each probe is then paired
    # with a block once, rather than once per shared key.
    home_index = postings.groupBy("key", "home").agg(largest)
    keys = collect_set("key")
    matches = (
        probe_postings.select(*probe_columns, "key")
        .join(home_index, "key")
        .where(is_smaller)
    )
    probes = matches.groupBy(*probe_columns, "home").agg(keys.alias("sought"))
    blocks = postings.groupBy("home", col("block").alias("host")).agg(
        largest, keys.alias("held")
    )
    pairs = probes.join(blocks, "home").where(arrays_overlap("sought", "held"))
    cross_block_pairs = pairs.where(is_smaller & (col("host") != col("block")))
    probe_side = store(
        cross_block_pairs.select(col("host").alias("block"), *columns).distinct()
    )

    build_side = nodes.join(probe_side, "block", "semi").select(
        "block", *columns, lit(True)
    )
    combined = probe_side.withColumn("resident", lit(False)).union(build_side)
    cells = with_salt(combined, "block", _required_slots(), block_documents)
    payloads = nodes.select("node", "group", "prefix", "signature", "shingles")
    return cells.withColumn("probes", ~col("resident")).join(payloads, "node")


def _find_links(cells: DataFrame, minhash: MinHash) -> DataFrame:
    join_fn = partial(_join_cell, minhash, minhash.min_matches)
    return apply_to_cells(cells, ["block", "lane"], join_fn, "doc_id long, other long")


def _join_cell(minhash: MinHash, min_matches: int, cell: pa.Table) -> pa.Table:
    """Probe an inverted index of the ``resident`` rows and return the edges that merge groups."""
    signatures = to_matrix(cell["signature"])
    old_groups = cell["group"].to_numpy()
    prefix_keys, prefix_offsets = from_lists(cell["prefix"])
    build_rows = np.flatnonzero(cell["resident"].to_numpy())
    order = np.argsort(signatures[build_rows], axis=None)
    keys = signatures[build_rows].ravel()[order]
    postings = build_rows[order // minhash.coordinates]

    hashes, shingle_offsets = from_lists(cell["shingles"])
    encoded = pa.array(hashes).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy().astype(np.intp), shingle_offsets[1:-1])
    in_probe = np.zeros(len(encoded.dictionary), bool)
    groups = old_groups.copy()

    for probe in np.flatnonzero(cell["probes"].to_numpy()):
        prefix = prefix_keys[prefix_offsets[probe] : prefix_offsets[probe + 1]]
        starts = np.searchsorted(keys, prefix)
        ends = np.searchsorted(keys, prefix, "right")
        collisions = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(cell)
        )
        hits = np.flatnonzero((collisions > 0) & (groups != groups[probe]))
        if not len(hits):
            continue
        skipped = (signatures[probe][:, None] != prefix).all(axis=1)
        collisions[hits] += ((signatures[hits] == signatures[probe]) & skipped).sum(
            axis=1
        )
        candidates = hits[collisions[hits] >= min_matches]

        in_probe[sets[probe]] = True
        for candidate in candidates[np.argsort(-collisions[candidates])].tolist():
            if groups[candidate] == groups[probe]:
                continue
            shared = np.count_nonzero(in_probe[sets[candidate]])
            if minhash.confirms(shared, len(sets[probe]), len(sets[candidate])):
                low, high = sorted((groups[probe], groups[candidate]))
                groups[groups == high] = low
        in_probe[sets[probe]] = False

    merged, first_indices = np.unique(
        old_groups[groups != old_groups], return_index=True
    )
    return pa.table(
        {"doc_id": merged, "other": groups[groups != old_groups][first_indices]}
    )
