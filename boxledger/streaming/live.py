"""The file source and sinks shared by all live tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boxledger.schema import TABLE_SCHEMAS
from boxledger.session import copy_session
from boxledger.sources.batches import KeyedTable
from boxledger.sources.folders import Folder, read_parquet

# Number of state store partitions, fixed permanently when a stream first starts. Defaults to one
# per core, since every micro-batch commits every partition, even empty ones.
STATE_PARTITIONS_SETTING = "spark.boxledger.statePartitions"

# State is unbounded without a watermark, so keep it off-heap unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """The streaming writers that maintain a persisted table, and a function that reads it."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger_options) -> list[StreamingQuery]:
        """Start or resume the queries, e.g. with ``processingTime="10 minutes"``."""
        return [writer.trigger(**trigger_options).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def read_table_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files under ``path`` using the declared schema of ``table_name``.

    The stream runs in a copy of the session so that its state settings do not affect other jobs.
    """
    session = copy_session(spark, _STATE_SETTINGS)
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        path, recursiveFileLookup=True
    )


def append_to_files(df: DataFrame, folder: Folder) -> LiveTable:
    """Append each row exactly once using Spark's file sink."""
    path = (folder / "table").path
    writer = _create_stream_writer(df, folder).format("parquet").option("path", path)
    return LiveTable([writer], lambda: read_parquet(folder.spark, df.schema, path))


def upsert_updates(
    aggregate_df: DataFrame, keys: Sequence[str], folder: Folder
) -> LiveTable:
    """Persist a streaming aggregate by upserting only the groups each micro-batch updates."""
    table = KeyedTable(folder / "table", aggregate_df.schema, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.log.has(batch_id):
            # An already committed batch must still run so the state store catches up with the table.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)

    return LiveTable(
        [for_each_batch(aggregate_df, folder, process_batch).outputMode("update")],
        table.read,
    )


def for_each_batch(
    df: DataFrame, folder: Folder, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each micro-batch to ``process_batch``. The last one may be replayed after a restart."""
    return _create_stream_writer(df, folder).foreachBatch(process_batch)


def _create_stream_writer(df: DataFrame, folder: Folder) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", (folder / "progress").path)
