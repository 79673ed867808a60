"""Select one row per key by aggregation, so that each task shuffles only one candidate per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_cols`` of each key's maximum row (nulls lowest), then ``aggregates``."""
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_row"), *aggregates
    )
    return grouped.select(*keys, "_row.*", *grouped.columns[len(keys) + 1 :])
