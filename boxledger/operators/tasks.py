"""Shuffle partition sizing based on row counts.

Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed
size. Rows of one vehicle compress so well that a task could get millions of them to sort. Deriving
the task count from the row count keeps memory per task constant regardless of table size.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Target number of rows to sort per task. 0 lets Spark choose the task count.
TASK_ROWS_SETTING = "spark.boxledger.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 125_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows to sort per task, or 0 to let Spark choose."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def get_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the task count, rounded up to a multiple of the core count; 0 lets Spark choose."""
    rows_per_task = get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * ceil(n_rows / rows_per_task / cores)
        if 0 < rows_per_task < n_rows
        else 0
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: float) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` for downstream windows and aggregations."""
    n_tasks = get_task_count(df.sparkSession, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks else df
