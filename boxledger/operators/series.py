"""Ordered per-key window operations that stay parallel under data skew.

A Spark window sorts all rows of a key in one task, and adaptive query execution cannot split it. A
cheap pass over the key columns therefore detects skewed keys first. All other keys use regular
windows. Rows of skewed keys are sorted globally and split into consecutive *chunks*, each its own
window partition. One summary row per chunk then carries the previous value, count or sum across
chunk boundaries. For n skewed rows, a chunk holds sqrt(n) rows, so there are also about sqrt(n)
summaries: a million each for a trillion rows.

Chunk boundaries only determine where rows are processed. They do not affect the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from boxledger.operators.joins import (
    hint_lookup_join,
    build_range_filter,
    broadcast_if_small,
)
from boxledger.operators.measures import WindowMeasure
from boxledger.operators.tasks import (
    repartition_by_keys,
    get_rows_per_task,
    get_task_count,
)
from boxledger.sources.folders import checkpoint, store
from boxledger.sources.stages import write_bucketed_table

# If set, any key with more rows than this is treated as skewed and split into chunks of this size.
CHUNK_ROWS_SETTING = "spark.boxledger.maxRowsPerPiece"

# Otherwise the skew threshold is one core's share of the rows, clamped to these bounds and capped
# at the number of rows one task should sort.
_FEW_ROWS, _MANY_ROWS = 50_000, 1_000_000

# Row counts are estimated from a sample in which a key at the minimum threshold has this many rows.
_SAMPLED_ROWS_PER_KEY = 100

_KEY = "_key"
_PIECE = "_piece"
_PLACE = "_place"
_HASH = "_crowded_hash"
_TASK = "_task"


@dataclass(frozen=True)
class SkewedKeys:
    """The values of ``keys`` that have too many rows for one task. There may be any number of them.

    ``hashes`` has one row per skewed key, or is None if there is no skew. ``bounds`` is a range
    filter on the first key column that covers all skewed keys and can be pushed down to a file scan.
    ``ordinary_rows`` and ``crowded_rows`` estimate the non-skewed and skewed row counts, and are
    used to size shuffles.
    """

    keys: Sequence[str] = ()
    hashes: DataFrame | None = None
    bounds: Column | None = None
    piece_rows: int = _FEW_ROWS
    ordinary_rows: int = 0
    crowded_rows: int = 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into its non-skewed and skewed rows."""
        is_skewed = xxhash64(*self.keys) == col(_HASH)
        non_skewed_df = df.join(self.hashes, is_skewed, "left_anti")
        return non_skewed_df, df.where(self.bounds).join(
            self.hashes, is_skewed, "left_semi"
        )


# For inputs that are already reduced to a bounded number of rows per key.
NO_SKEWED_KEYS = SkewedKeys()


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Detect skewed keys by sampling. This triggers a Spark job over the key columns."""
    chunk_rows = int(df.sparkSession.conf.get(CHUNK_ROWS_SETTING, "0"))
    task_rows = get_rows_per_task(df.sparkSession) or _MANY_ROWS
    min_threshold = chunk_rows or min(_FEW_ROWS, task_rows)
    max_threshold = chunk_rows or min(_MANY_ROWS, task_rows)
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / min_threshold)
    sampled = df.sample(fraction, seed=0)
    key = struct(xxhash64(*keys).alias(_HASH), keys[0]).alias("key")
    key_counts = (
        sampled.select(key).rollup("key").agg((count("*") / fraction).alias("size"))
    )
    candidates = checkpoint(key_counts.where(col("size") > min_threshold))
    is_key = col("key").isNotNull()
    total_rows, max_key_rows = candidates.agg(
        F.max("size"), F.max(when(is_key, col("size")))
    ).first()
    threshold = min(
        (total_rows or 0) / df.sparkSession.sparkContext.defaultParallelism,
        max_threshold,
    )
    if max_key_rows is None or max_key_rows <= threshold:
        return SkewedKeys(keys, ordinary_rows=int(total_rows or 0))
    skewed_counts = candidates.where(is_key & (col("size") > threshold))
    n_skewed = int(skewed_counts.agg(F.sum("size")).first()[0])
    skewed_keys = skewed_counts.select("key.*")
    hashes = broadcast_if_small(skewed_keys.select(_HASH))
    bounds = build_range_filter(skewed_keys, keys[0])
    return SkewedKeys(
        keys,
        hashes,
        bounds,
        chunk_rows or isqrt(n_skewed),
        int(total_rows) - n_skewed,
        n_skewed,
    )


def count_skewed_rows(skewed_df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Compute the sizes :func:`apply_per_skewed_series` needs for already isolated skewed rows."""
    chunk_rows = int(skewed_df.sparkSession.conf.get(CHUNK_ROWS_SETTING, "0"))
    n_skewed = skewed_df.count()
    return SkewedKeys(
        keys, piece_rows=chunk_rows or isqrt(n_skewed), crowded_rows=n_skewed
    )


@dataclass(frozen=True)
class SeriesSpec:
    """A window over ``keys``, sorted by ``order`` (ascending, nulls first), optionally chunked."""

    keys: Sequence[str]
    order: Sequence[str]
    in_pieces: bool = False
    tasks: int = 0

    def add(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure. Successive calls share one shuffle of the rows."""
        if not self.in_pieces:
            return _apply_measures(df, self.keys, self.order, measures)

        # _PLACE alone orders a chunk; putting the time column first lets running measures share the sort.
        windowed = _apply_measures(
            df, [_PIECE, _KEY], [self.order[0], _PLACE], measures
        )
        summaries = windowed.groupBy(_PIECE, _KEY).agg(
            *(m.summary(col(name), _PLACE).alias(name) for name, m in measures.items())
        )
        carry_exprs = (
            m.carry(col(name), _KEY, _PIECE).alias(name) for name, m in measures.items()
        )
        carry_df = summaries.select(_PIECE, _KEY, struct(*carry_exprs).alias("_carry"))
        joined = windowed.join(
            hint_lookup_join(checkpoint(carry_df)), [_PIECE, _KEY], "left"
        )
        merged = {
            name: m.merge(col(name), col("_carry")[name])
            for name, m in measures.items()
        }
        return joined.withColumns(merged).drop("_carry")

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate the rows. No measure can be added afterwards."""
        if not self.in_pieces:
            return df.distinct()
        # A shuffle join leaves a few large partitions. Without one, Spark skips this repartition.
        chunks = df.drop(_KEY, _PLACE).repartition(self.tasks, _PIECE)
        deduped_chunks = chunks.distinct().drop(_PIECE)
        return deduped_chunks.repartition(
            self.tasks, *deduped_chunks.columns
        ).distinct()


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    crowded: SkewedKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` to non-skewed and skewed keys separately, and union the results.

    ``transform`` receives all rows for a subset of keys, and the :class:`SeriesSpec` for adding
    measures to them. Pass ``crowded`` if skew can be detected on something cheaper than ``df``,
    such as its source table; its keys may be any subset of ``keys``.
    """
    crowded = crowded or find_skewed_keys(df, keys)
    if crowded.hashes is None:
        return transform(
            repartition_by_keys(df, crowded.keys, crowded.ordinary_rows),
            SeriesSpec(keys, order_by),
        )
    non_skewed_df, skewed_df = crowded.split(df)
    result = transform(
        repartition_by_keys(non_skewed_df, crowded.keys, crowded.ordinary_rows),
        SeriesSpec(keys, order_by),
    )
    return result.unionByName(
        apply_per_skewed_series(skewed_df, keys, order_by, transform, crowded)
    )


def apply_per_skewed_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, SeriesSpec], DataFrame],
    crowded: SkewedKeys,
) -> DataFrame:
    """Like :func:`apply_per_series`, for input that contains only skewed keys."""
    series = SeriesSpec(
        keys, order_by, True, _get_skewed_task_count(df, crowded.crowded_rows)
    )
    chunks = _split_into_chunks(df, series, crowded.piece_rows)
    return transform(chunks, series).drop(_KEY, _PIECE, _PLACE)


@dataclass(frozen=True)
class StoredSeries:
    """Non-skewed and skewed rows, partitioned and sorted once for reuse across computations."""

    parts: Sequence[tuple[DataFrame, SeriesSpec]]

    def where(self, condition: Column) -> "StoredSeries":
        """Filter the series, preserving the order of the remaining rows."""
        return StoredSeries(
            [(df.where(condition), series) for df, series in self.parts]
        )

    def apply(
        self, transform: Callable[[DataFrame, SeriesSpec], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the stored rows, as :func:`apply_per_series` would."""
        results = (transform(*part).drop(_KEY, _PIECE, _PLACE) for part in self.parts)
        return reduce(DataFrame.unionByName, results)


def store_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    crowded: SkewedKeys,
    table_prefix: str,
) -> StoredSeries:
    """Store rows as :func:`apply_per_series` partitions them, one bucket per non-skewed task."""
    spark, parts = df.sparkSession, []
    n_buckets = (
        get_task_count(spark, crowded.ordinary_rows)
        or spark.sparkContext.defaultParallelism
    )

    def store_part(part: DataFrame, series: SeriesSpec) -> DataFrame:
        # Chunked rows are already backed by a checkpoint.
        if not series.in_pieces:
            repartitioned = part.repartition(n_buckets, *crowded.keys)
            part = write_bucketed_table(
                repartitioned, crowded.keys, n_buckets, table_prefix, order_by[:1]
            )
        parts.append((part, series))
        return part

    apply_per_series(df, keys, order_by, store_part, crowded)
    return StoredSeries(parts)


def apply_per_key(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], crowded: SkewedKeys
) -> DataFrame:
    """Apply a ``transform`` that aggregates to one row per key and day before windowing by key.

    Such a transform is already safe for skewed keys, at the cost of two shuffles. Non-skewed keys
    shrink little when aggregated, so they are repartitioned first and both steps share that shuffle.
    """
    n_tasks = get_task_count(df.sparkSession, crowded.ordinary_rows)
    repartition_args = (n_tasks, *crowded.keys) if n_tasks else crowded.keys
    if crowded.hashes is None:
        return transform(df.repartition(*repartition_args))
    non_skewed_df, skewed_df = crowded.split(df)
    return transform(non_skewed_df.repartition(*repartition_args)).unionByName(
        transform(skewed_df)
    )


def add_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    crowded: SkewedKeys | None = None,
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each key's ordered rows."""
    return apply_per_series(
        df, keys, order_by, lambda part, series: series.add(part, **measures), crowded
    )


def sort_balanced(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, allowing rows with equal sort keys to span several partitions.

    The input partition ID breaks ties. A sort samples its input and then reads it again, so the
    input is materialized once, which also provides the row count.
    """
    stored = store(df.withColumn(_TASK, spark_partition_id()))
    return _sort_across_tasks(
        get_task_count(df.sparkSession, stored.count()), stored, *order_by
    )


def _apply_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*partition_by)
    return df.withColumns(
        {name: m.inside(window, order_by) for name, m in measures.items()}
    )


def _split_into_chunks(df: DataFrame, series: SeriesSpec, piece_rows: int) -> DataFrame:
    """Assign ordered row IDs and chunk by them. The checkpoint keeps the IDs stable across passes.

    Repartition first so that the sort samples shuffle output and the source is read only once.
    """
    repartitioned = df.repartition(series.tasks).withColumn(_TASK, spark_partition_id())
    ordered = _sort_across_tasks(
        series.tasks, repartitioned, *series.keys, *series.order
    )
    numbered = ordered.withColumn(_PLACE, monotonically_increasing_id())
    chunks = checkpoint(numbered).withColumn(_PIECE, expr(f"{_PLACE} div {piece_rows}"))
    return chunks.repartition(series.tasks, _PIECE).withColumn(
        _KEY, struct(*series.keys)
    )


def _sort_across_tasks(
    n_tasks: int, df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Sort into ``n_tasks`` partitions (0 lets Spark choose). The ``_TASK`` column breaks ties."""
    order_by = (*order_by, _TASK)
    if not n_tasks:
        return df.orderBy(*order_by).drop(_TASK)
    return (
        df.repartitionByRange(n_tasks, *order_by)
        .sortWithinPartitions(*order_by)
        .drop(_TASK)
    )


def _get_skewed_task_count(df: DataFrame, n_rows: int) -> int:
    """Return the task count for skewed rows, which is always set explicitly.

    Adaptive query execution coalesces partitions by compressed size, and rows of one key compress
    so well that it would put too many of them back into one partition.
    """
    spark = df.sparkSession
    return max(
        get_task_count(spark, n_rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
