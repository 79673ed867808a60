"""Find connected components and roots of parent chains in a logarithmic number of iterations.

Each iteration runs joins and aggregations over an edge list, without building adjacency lists, and
ends with a checkpoint to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from boxledger.functions.numbers import coalesce_zero
from boxledger.operators.joins import join_aggregate
from boxledger.sources.folders import checkpoint


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``least``, omitting the minimum itself.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). It rewires edges towards smaller nodes, never
    increasing the edge count, until each component is a star centred on its minimum node.
    """
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges = checkpoint(
        df.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "least")


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.min("side") == 0) & (count("*") > 1)).alias("inner")
    )
    return nodes.where(col("inner")).isEmpty()


def find_roots(
    edges: DataFrame, node_col: str, parent_col: str, weight_col: str
) -> DataFrame:
    """Resolve each node's root by pointer jumping. ``edges`` has one row per node with a parent.

    Returns ``node``, ``root``, ``depth``, ``looped`` and ``weight``, which is summed along the
    path excluding the root. Paths that reach a cycle have null root, depth and weight.

    Each iteration doubles the path length covered and resolves at least the shortest open acyclic
    path. If an iteration resolves none, all remaining open paths reach a cycle.
    """
    paths = checkpoint(
        edges.select(
            col(node_col).alias("node"),
            col(parent_col).alias("root"),
            lit(1).cast("long").alias("depth"),
            col(weight_col).alias("weight"),
            lit(True).alias("open"),
        )
    )
    prev_open_count, open_count = None, paths.count()
    while open_count not in (0, prev_open_count):
        paths = checkpoint(_double_paths(paths))
        prev_open_count = open_count
        open_count = paths.where("open").count()
    resolved_cols = (
        when(~col("open"), col(c)).alias(c) for c in ("root", "depth", "weight")
    )
    return paths.select("node", *resolved_cols, col("open").alias("looped"))


def _double_paths(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.select(
        col("node").alias("root"), struct(*paths.columns).alias("onward")
    )
    extended = paths.where("open").join(ancestor_paths, "root", "left")
    return paths.where("NOT open").union(
        extended.select(
            "node",
            coalesce("onward.root", "root"),
            col("depth") + coalesce_zero("onward.depth"),
            col("weight") + coalesce_zero("onward.weight"),
            coalesce("onward.open", lit(False)),
        )
    )
