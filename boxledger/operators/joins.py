"""Null-safe and temporal joins. All use an equi-join or a window, never a nested loop join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    datediff,
    explode,
    expr,
    floor,
    lag,
    last,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from boxledger.operators.tasks import repartition_by_keys

_MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size fits ``max_bytes``.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def hint_lookup_join(df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a lookup table with unique keys joined to a large table.

    Falls back to a shuffle hash join if each partition is small, to avoid sorting the large table.
    """
    size_bytes = _estimate_size_bytes(df)
    if size_bytes <= max_bytes:
        return broadcast(df)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if size_bytes <= n_partitions * max_bytes else df


def _estimate_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a min/max pushdown predicate covering all ``column`` values in a materialized ``df``."""
    value = col(column)
    data_type = df.schema[column].dataType
    # Collect the bounds as strings to support dates outside Python's range.
    bounds = (agg_func(value).cast("string") for agg_func in (F.min, F.max))
    low, high, has_null = df.agg(*bounds, bool_or(value.isNull())).first()
    in_range = value.between(lit(low).cast(data_type), lit(high).cast(data_type))
    return in_range | value.isNull() if has_null else in_range


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join without duplicating the key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Left join inputs with unique keys, null-safe. Right columns replace same-named left columns.

    Rows are matched with a window, which unlike a null-safe join needs no shuffle if both inputs
    have the same bucketing. Otherwise, pass their row count as ``n_rows`` to size the shuffle.
    """
    right_cols = [name for name in right.columns if name not in keys]
    # A union preserves its inputs' bucketing only if the key columns have no table qualifier.
    key_aliases = {key: f"_key_{key}" for key in keys}
    left_rows = left.drop(*right_cols).withColumnsRenamed(key_aliases)
    right_rows = right.select(
        *keys, struct(*right_cols).alias("_record")
    ).withColumnsRenamed(key_aliases)
    combined = left_rows.withColumn("_asks", lit(True)).unionByName(
        right_rows, allowMissingColumns=True
    )
    right_record = lag("_record").over(
        Window.partitionBy(*key_aliases.values()).orderBy("_asks")
    )
    filled = repartition_by_keys(
        combined, [*key_aliases.values()], 2 * n_rows
    ).withColumn("_record", right_record)
    joined = filled.where("_asks").select(*left_rows.columns, "_record.*")
    return joined.withColumnsRenamed({alias: key for key, alias in key_aliases.items()})


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate by ``key``, allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Adding the key's hash to the join keys stops the join from reusing the aggregation's shuffle.
    """
    left, right = (side.withColumn("_hash", xxhash64(key)) for side in (df, agg_df))
    return left.join(right, ["_hash", key], how).drop("_hash")


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key on or before its date.

    Unmatched left rows are kept with nulls. ``right`` must have one row per key and date. Both sides
    share one window partition per key, so first reduce ``left`` to a few rows per key and date.
    """
    right_cols = [name for name in right.columns if name not in keys]
    right_rows = right.select(
        *keys, col(right_date_col).alias("_day"), struct(*right_cols).alias("_record")
    )
    left_rows = left.withColumns({"_day": col(left_date_col), "_asks": lit(True)})
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("_day", "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = combined.withColumn(
        "_record", last("_record", ignorenulls=True).over(fill_window)
    )
    return filled.where("_asks").select(*left.columns, "_record.*")


def join_within_days(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
    offsets: tuple[int, int],
    how: str = "inner",
) -> DataFrame:
    """Range join rows with equal, non-null keys and a date difference within ``offsets``, inclusive.

    Adds ``offset_days``, the right date minus the left date. Dates are binned by the range width
    and the bin is added to the join key, so each left row is compared only with right rows in the
    (at most two) bins its range overlaps. In a left join, each unmatched bin produces a null-padded
    row, so aggregate the result by the left row's key.
    """
    min_offset, max_offset = offsets
    bin_width = max_offset - min_offset + 1

    def date_bin(date_col: str, offset: int = 0) -> Column:
        return floor((unix_date(date_col) + offset) / bin_width)

    bins = sequence(
        date_bin(left_date_col, min_offset), date_bin(left_date_col, max_offset)
    )
    key_aliases = {key: f"_right_{key}" for key in (*keys, "_block")}
    candidates = right.withColumn(
        "_block", date_bin(right_date_col)
    ).withColumnsRenamed(key_aliases)
    offset = datediff(right_date_col, left_date_col)
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = left.withColumn("_block", explode(bins)).join(
        candidates, [*key_conditions, offset.between(min_offset, max_offset)], how
    )
    return joined.withColumn("offset_days", offset).drop(
        "_block", *key_aliases.values()
    )
