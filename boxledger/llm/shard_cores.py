"""Process large groups of near-duplicates in linear rather than quadratic time.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of
each other. A shard's central nodes therefore form a *core*: a clique whose edges are known without
any comparisons. Core members are never compared with each other, but are compared with all other
nodes as usual.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from boxledger.llm.cells import with_subpartitions
from boxledger.operators.joins import join_aggregate
from boxledger.sources.folders import store

NO_CORE = -(2**63)


def find_cores(shard_assignments: DataFrame, min_size: int) -> DataFrame:
    """Map each central ``node`` to a ``core``: its shard with the most central nodes.

    Only shards with at least ``min_size`` central nodes qualify.
    """
    central_nodes = shard_assignments.where("central").select("node", "shard")
    sizes = central_nodes.groupBy("shard").count().where(col("count") >= min_size)
    largest_core = F.max(struct("count", "shard"))["shard"].alias("core")
    return store(
        join_aggregate(central_nodes, sizes, "shard").groupBy("node").agg(largest_core)
    )


def count_core_links(cores: DataFrame, points: DataFrame) -> DataFrame:
    """Return each ``node``, its ``n_links`` to the rest of its core, and the core's ``root``."""
    members = cores.join(points.select("node", "copies"), "node")
    totals = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return join_aggregate(members, totals, "core").select("node", n_links, "root")


def with_cells(
    shard_assignments: DataFrame, cores: DataFrame, capacity: int
) -> DataFrame:
    """Add each node's ``core``, and its subpartition (``part`` and ``cell``) in a home shard.

    ``wing`` identifies a (shard, core) group; a shard's nodes without a core form one group. Each
    group is split into cells of at most roughly ``capacity`` home nodes.
    """
    with_core = shard_assignments.join(cores, "node", "left")
    with_core = with_core.withColumn("core", coalesce("core", lit(NO_CORE)))
    with_group_key = with_core.withColumn("wing", xxhash64("shard", "core"))
    partitioned = with_subpartitions(
        with_group_key, "wing", col("home").cast("int"), capacity
    )
    cell = xxhash64("wing", "part").alias("cell")
    return store(
        partitioned.select("node", "shard", "home", "core", "wing", "part", cell)
    )


def expand_cell_assignments(assignments: DataFrame) -> DataFrame:
    """Return one row for each ``cell`` that a node belongs to (``resident``) or probes.

    ``open`` marks cells without a core. When two nodes belong to different cells of a shard, the
    one with the lower (core, part) key probes the other's cell.
    """
    cell_key = struct("core", "part")
    home_nodes = assignments.where("home")
    cells = home_nodes.select("shard", "cell", cell_key.alias("host")).distinct()
    groups = assignments.select("shard", "core", "wing").distinct()
    has_no_core = col("host.core") == NO_CORE
    targets = groups.join(cells, "shard").where(
        has_no_core | (col("core") != col("host.core"))
    )
    candidates = assignments.drop("cell").join(
        store(targets.select("wing", "cell", "host")), "wing"
    )
    probes = candidates.where(~col("home") | (cell_key < col("host")))
    expanded = probes.unionByName(home_nodes.withColumn("host", cell_key))
    is_resident = (col("home") & (cell_key == col("host"))).alias("resident")
    return expanded.select(
        "node", "shard", "cell", is_resident, has_no_core.alias("open")
    )
