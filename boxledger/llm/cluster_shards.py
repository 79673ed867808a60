"""Partition vectors into overlapping shards by hierarchical clustering.

A vector is indexed in the shards of its nearest centroids (its home shards) and probes a few more.
Oversized shards are clustered again, so that no task holds more than ``fanout`` centroids and none
are collected to the driver. At each level a vector keeps only the nearest candidate centroids
across all its shards, so its shard count does not multiply from level to level.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from boxledger.llm.arrays import mix64, to_matrix
from boxledger.llm.proximity_graph import compute_centroids, normalize_rows
from boxledger.llm.vector_codes import max_quantization_angles
from boxledger.llm.workers import apply_to_cells
from boxledger.operators.joins import broadcast_if_small
from boxledger.sources.folders import store

# Centroids are fitted on a sample of about this many vectors each. All vectors are then assigned.
SAMPLES_PER_CENTROID = 64

_ROWS_PER_SALT_BUCKET = 4096
_SHARD_CANDIDATE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "shard": pa.int64(),
        "cosine": pa.float64(),
        "central": pa.bool_(),
    }
)


def count_shard_levels(n_vectors: int, shard_size: int, fanout: int, homes: int) -> int:
    """Return the number of clustering levels needed for an expected size within ``shard_size``."""
    levels = 0
    expected_size = n_vectors
    overlap = homes
    while expected_size > shard_size:
        # Only the first level increases the number of home shards per vector.
        levels = levels + 1
        expected_size = expected_size * overlap / fanout
        overlap = 1
    return levels


def assign_shards(
    points: DataFrame,
    shard_size: int,
    fanout: int,
    homes: int,
    probes: int,
    threshold: float,
) -> DataFrame:
    """Return one row per ``node`` and probed ``shard``, with ``home`` set if it is indexed there.

    Vectors are byte-quantized, and those of different dimensions never share a shard. ``central``
    means the unquantized vector is provably within half the threshold angle of the centroid.
    """
    dimension = F.size("vector").cast("long")
    assignments = points.select(
        "node", "vector", dimension.alias("shard"), lit(True).alias("home")
    )
    sharded_vectors = assignments
    assignments = assignments.withColumn("central", lit(False))
    similarity_window = Window.partitionBy("node").orderBy(desc("cosine"), "shard")
    for level in range(count_shard_levels(points.count(), shard_size, fanout, homes)):
        candidates = _find_candidate_shards(
            sharded_vectors,
            shard_size,
            fanout,
            1 if level else homes,
            probes,
            threshold,
        )
        ranked = candidates.withColumn("rank", row_number().over(similarity_window))
        top_candidates = ranked.where(col("rank") <= probes)
        is_home = (col("rank") <= homes).alias("home")
        assignments = store(top_candidates.select("node", "shard", is_home, "central"))
        sharded_vectors = assignments.join(points.select("node", "vector"), "node")
    return assignments.drop("vector")


def _find_candidate_shards(
    sharded_vectors: DataFrame,
    shard_size: int,
    fanout: int,
    overlap: int,
    probes: int,
    threshold: float,
) -> DataFrame:
    """Cluster each shard and return the nearest child shards for each of its nodes."""
    size = count_if("home")
    n_centroids = least(ceil(size * overlap / shard_size), lit(fanout))
    shard_stats = sharded_vectors.groupBy("shard").agg(
        size.alias("size"),
        when(size > shard_size, n_centroids).otherwise(1).alias("n_centres"),
        ceil(count("*") / _ROWS_PER_SALT_BUCKET).alias("lanes"),
    )
    with_stats = sharded_vectors.join(
        broadcast_if_small(store(shard_stats.where("size > 0"))), "shard"
    )

    sample_hash = pmod(xxhash64("node", "shard"), "size")
    sample = with_stats.where(
        col("home") & (sample_hash < col("n_centres") * SAMPLES_PER_CENTROID)
    )
    fit = partial(_fit_centroids, threshold)
    centroids = store(
        apply_to_cells(sample, ["shard"], fit, "shard long, lanes long, centres binary")
    )

    replicated_centroids = centroids.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    salted = with_stats.withColumn("lane", pmod(xxhash64("node"), "lanes"))
    cogrouped = salted.groupBy("shard", "lane").cogroup(
        replicated_centroids.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        lambda bucket, centroid_table: _find_nearest_centroids(
            probes, threshold, bucket, centroid_table
        ),
        "node long, shard long, cosine double, central boolean",
    )


def _fit_centroids(threshold: float, sample: pa.Table) -> pa.Table:
    vectors = normalize_rows(to_matrix(sample.sort_by("node")["vector"]))
    centroids = compute_centroids(vectors, sample["n_centres"][0].as_py(), threshold)
    return sample.select(["shard", "lanes"])[:1].append_column(
        "centres", [[centroids.tobytes()]]
    )


def _find_nearest_centroids(
    probes: int, threshold: float, bucket: pa.Table, centroid_table: pa.Table
) -> pa.Table:
    if not len(bucket):
        return _SHARD_CANDIDATE_SCHEMA.empty_table()
    codes = to_matrix(bucket["vector"])
    centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
        -1, codes.shape[1]
    )
    cosines = normalize_rows(codes) @ centroids.T
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :probes]
    cosines = np.take_along_axis(cosines, nearest, axis=1)
    max_angles = (
        np.arccos(cosines.clip(-1, 1)) + max_quantization_angles(codes)[:, None]
    )
    shard_ids = mix64(
        mix64(bucket["shard"].to_numpy())[:, None] + nearest.astype(np.uint64)
    )
    candidates = {
        "node": bucket["node"].to_numpy().repeat(nearest.shape[1]),
        "shard": shard_ids.view(np.int64).ravel(),
        "cosine": cosines.ravel(),
        "central": (2 * max_angles < np.arccos(threshold)).ravel(),
    }
    return pa.table(candidates, _SHARD_CANDIDATE_SCHEMA)
