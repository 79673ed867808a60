"""Intermediate results materialized as Parquet folders."""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64
from pyspark.sql.types import DecimalType, StructType

from boxledger.functions.numbers import coalesce_zero
from boxledger.sources.folders import (
    Folder,
    read_parquet,
    create_session_folder,
    resolve_target_folder,
)

_ORDINARY = "keys=ordinary"
_CROWDED = "keys=crowded"


def write_stage(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write ``df`` as stage ``name`` under ``target`` in overwrite mode, and read it back."""
    spark = df.sparkSession
    folder = Folder(spark, resolve_target_folder(spark, target)) / name
    df.write.mode("overwrite").parquet(folder.path)
    folder.mark_finished()
    return read_parquet(spark, df.schema, folder.path)


def write_bucketed_table(
    df: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    table_prefix: str,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize ``df`` as a bucketed table that is read without a shuffle and deleted on exit.

    ``df`` should already be partitioned to match the buckets, as for a :class:`BucketedStage`.
    """
    table = _Buckets(
        create_session_folder(df.sparkSession) / "rows", keys, num_buckets, table_prefix
    )
    table.write(df, sort_by)
    return table.read(df.schema)


@dataclass(frozen=True)
class BucketedStage:
    """A bucketed Parquet stage that co-locates each key's rows, so readers avoid a shuffle.

    Skewed keys would produce oversized buckets, so they are stored in a separate partition. Spark
    keeps bucketing metadata only in its catalog, so a table prefixed with ``table_prefix`` is
    registered while the folder is written or opened. A restart needs only the folder itself.
    """

    folder: Folder
    keys: Sequence[str]
    table_prefix: str

    def write_ordinary(
        self, df: DataFrame, num_buckets: int, sort_by: Sequence[str] = ()
    ) -> None:
        """Write non-skewed rows, already partitioned by bucket so that each bucket is one file."""
        self._ordinary(num_buckets).write(df, sort_by)

    def write_crowded(self, df: DataFrame) -> None:
        _series_writer(df).save((self.folder / _CROWDED).path, "parquet", "overwrite")

    def mark_finished(self, num_buckets: int) -> None:
        self.folder.mark_finished(str(num_buckets))

    def buckets(self) -> int:
        return int(self.folder.note())

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the stage as a pair of DataFrames: non-skewed rows and skewed rows."""
        skewed_df = self.folder.spark.read.parquet((self.folder / _CROWDED).path)
        return self._ordinary(self.buckets()).read(skewed_df.schema), skewed_df

    def _ordinary(self, num_buckets: int) -> "_Buckets":
        return _Buckets(
            self.folder / _ORDINARY, self.keys, num_buckets, self.table_prefix
        )


@dataclass(frozen=True)
class _Buckets:
    folder: Folder
    keys: Sequence[str]
    number: int
    table_prefix: str

    def write(self, df: DataFrame, sort_by: Sequence[str]) -> None:
        writer = _series_writer(df).bucketBy(self.number, *self.keys)
        if sort_by:
            writer = writer.sortBy(*self.keys, *sort_by)
        with self._entry() as table:
            writer.saveAsTable(table, "parquet", "overwrite", path=self.folder.uri())

    def read(self, schema: StructType) -> DataFrame:
        spark = self.folder.spark
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.number} BUCKETS"
        )
        definition = f"({schema.toNullable().toDDL()}) USING parquet {bucket_clause}"
        with self._entry() as table:
            statement = (
                f"CREATE TABLE IDENTIFIER({{table}}) {definition} LOCATION {{uri}}"
            )
            spark.sql(statement, table=table, uri=self.folder.uri())
            return spark.table(table)

    @contextmanager
    def _entry(self) -> Iterator[str]:
        """Yield a unique external table name, then drop the table, leaving its files intact."""
        table = f"{self.table_prefix}_stage_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.folder.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER({table})", table=table
            )


def _series_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet v2 writer that delta-encodes counters by disabling their dictionaries."""
    counter_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    options = {f"parquet.enable.dictionary#{name}": False for name in counter_columns}
    return df.write.options(**options, compression="zstd").option(
        "parquet.writer.version", "v2"
    )


def get_run_folder(
    load_stats_df: DataFrame, target: str, run_date: date, version: str | None
) -> Folder:
    """Return the staging folder for a given run date and source version.

    The folder name includes a hash of ``version``, so stages are never reused for another source,
    or for the same source after a new load. If no version is given, the source is fingerprinted
    from the ``n_rows`` and :func:`sum_of_hashes` columns of ``load_stats_df``, which works for
    files, tables and views alike.
    """
    # Include the storage layout in the hash so that unbucketed stages are never reused.
    digest = hashlib.sha256(
        f"bucketed {version or _compute_fingerprint(load_stats_df)}".encode()
    ).hexdigest()[:16]
    return (
        Folder(load_stats_df.sparkSession, target)
        / f"stages_{run_date:%Y_%m_%d}_{digest}"
    )


def sum_of_hashes(df: DataFrame) -> Column:
    """Return the aggregate ``hashes``, a checksum of all values that is independent of row order."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    return F.sum(row_hash).alias("hashes")


def _compute_fingerprint(load_stats_df: DataFrame) -> str:
    row_count, checksum = load_stats_df.agg(
        coalesce_zero(F.sum("n_rows")), F.sum("hashes").cast("string")
    ).first()
    return f"{row_count} {checksum}"
