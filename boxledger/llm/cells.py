"""Split groups of any size into task-sized cells without losing any candidate pairs.

A group's index rows (``resident``) are split into subpartitions (``part``). Each query row must be
compared with all index rows of a subpartition, so query rows are salted (``lane``) and index rows
are replicated to every salt bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from boxledger.operators.joins import join_aggregate


def _with_bucket_count(
    df: DataFrame, group_col: str, weight: Column, capacity: int, output_col: str
) -> DataFrame:
    n_buckets = greatest(ceil(F.sum(weight) / capacity), lit(1))
    return join_aggregate(
        df, df.groupBy(group_col).agg(n_buckets.alias(output_col)), group_col
    )


def with_subpartitions(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Add ``parts``, the subpartition count for the group's weight, and each node's ``part``."""
    subpartition = pmod(xxhash64("node", lit("part")), "parts")
    return _with_bucket_count(df, group_col, weight, capacity, "parts").withColumn(
        "part", subpartition
    )


def with_salt(
    df: DataFrame, group_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Add the salt ``lane``: query rows get one of the group's salts, ``resident`` rows get all."""
    query_weight = when(~col("resident"), weight)
    query_salt = array(pmod(xxhash64("node", lit("lane")), "lanes"))
    salts = when(col("resident"), sequence(lit(0), col("lanes") - 1)).otherwise(
        query_salt
    )
    with_counts = _with_bucket_count(df, group_col, query_weight, capacity, "lanes")
    return with_counts.withColumn("lane", explode(salts)).drop("lanes")
