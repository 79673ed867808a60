"""Helpers for running this package's Python code on executors with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import boxledger
from boxledger.llm.arrays import lengths_to_offsets
from boxledger.sources.folders import Folder, resolve_target_folder

SLICE_BYTES = 2 << 20

_SHIPPED_APPLICATIONS: set[str] = set()
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that it does not have to be installed on them."""
    context = spark.sparkContext
    with _SHIPPING_LOCK:
        if context.applicationId not in _SHIPPED_APPLICATIONS:
            folder = Folder(spark, resolve_target_folder(spark))
            folder.write_file("boxledger-code.zip", _zip_package())
            context.addPyFile(f"{folder.uri()}/boxledger-code.zip")
            _SHIPPED_APPLICATIONS.add(context.applicationId)


def _zip_package() -> bytes:
    root = Path(boxledger.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in root.rglob("*.py"):
            archive.write(module, module.relative_to(root.parent))
    return buffer.getvalue()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = max(start + 1, end_within_limit)
        yield slice(start, end)
        start = end


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF whose first argument is a text column."""
    ship_package(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0], max_bytes)
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in slices]
        )

    udf = arrow_udf(apply_in_slices, return_type)
    return lambda text, *other_columns: udf(sanitize_text(text), *other_columns)


def apply_to_cells(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply an expensive function to groups of bounded size.

    The groups are compute-heavy for their size, so an explicit repartition prevents Spark from
    coalescing them into fewer tasks.
    """
    spark = df.sparkSession
    ship_package(spark)
    repartitioned = df.repartition(get_shuffle_partitions(spark), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(
        lambda group: function(group), schema
    )
