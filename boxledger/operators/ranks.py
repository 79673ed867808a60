"""Exact ranks and medians for groups that are too large to sort in one task.

Rows are counted per *band*, an order-preserving bin of the value. The per-group window runs only
over those counts, and row positions are then derived from each band's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number

from boxledger.operators.joins import join_null_safe
from boxledger.operators.spans import cumulative_window


def _add_band_offsets(
    df: DataFrame, keys: Sequence[str], band: Column, wanted: Column
) -> DataFrame:
    """Filter to bands matching ``wanted`` and add ``_before``, ``_through`` and ``group_size``."""
    banded = df.withColumn("_band", band)
    cumulative_count = F.sum("count").over(cumulative_window(keys, "_band"))
    counts = banded.groupBy(*keys, "_band").count()
    band_offsets = counts.select(
        *keys,
        "_band",
        (cumulative_count - col("count")).alias("_before"),
        cumulative_count.alias("_through"),
        F.sum("count").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    return join_null_safe(banded, band_offsets.where(wanted), [*keys, "_band"])


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``group_size`` and the descending rank by ``value_col``. Ties get the same rank.

    ``value_col`` must have low cardinality, such as a rounded ratio.
    """
    with_offsets = _add_band_offsets(df, keys, -col(value_col), wanted=lit(True))
    return with_offsets.select(
        *df.columns, (col("_before") + 1).alias(output_col), "group_size"
    )


def take_smallest(
    df: DataFrame, keys: Sequence[str], value_col: str, band: Column, limit: Column
) -> DataFrame:
    """Return each group's ``limit`` smallest rows by ``value_col``. ``limit`` may use ``group_size``."""
    with_offsets = _add_band_offsets(df, keys, band, wanted=col("_before") < limit)
    band_row_number = row_number().over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    ranked = with_offsets.withColumn("_place", col("_before") + band_row_number)
    return ranked.where(col("_place") <= limit).select(*df.columns, "group_size")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of a decimal column, averaging the middle two for an even count."""

    def contains_median(start_offset: Column, end_offset: Column) -> Column:
        return (start_offset * 2 <= col("group_size")) & (
            end_offset * 2 >= col("group_size")
        )

    values = df.where(col(value_col).isNotNull()).select(*keys, value_col)
    is_median_band = contains_median(col("_before"), col("_through"))
    with_offsets = _add_band_offsets(values, keys, floor(value_col), is_median_band)
    counts = with_offsets.groupBy(*keys, "_before", "group_size", value_col).count()
    cumulative_count = col("_before") + F.sum("count").over(
        cumulative_window([*keys, "_before"], value_col)
    )
    flagged = counts.withColumn(
        "_middle", contains_median(cumulative_count - col("count"), cumulative_count)
    )
    median = (F.min(value_col) + F.max(value_col)) / 2
    return flagged.where("_middle").groupBy(*keys).agg(median.alias(output_col))
