"""Input table readers with schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxledger.schema import SNAPSHOT_SCHEMA, TABLE_SCHEMAS

# If set, the input is repartitioned into this many partitions before parsing.
PARSE_TASKS_SETTING = "spark.boxledger.parseTasks"


class SchemaMismatchError(ValueError):
    """Raised when a source's columns or types do not match the declared schema."""


def validate_schema(
    df: DataFrame, expected_schema: StructType, source: str, exact: bool = False
) -> None:
    """Raise on missing columns and type mismatches, and on extra columns if ``exact`` is set."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.pop(field.name, None)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if exact:
        errors.extend(f"{name} is not declared" for name in actual_types)
    if errors:
        raise SchemaMismatchError(f"{source}: {'; '.join(errors)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, validate its schema and select the declared columns."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    validate_schema(df, TABLE_SCHEMAS[name], path)
    return df.select(*TABLE_SCHEMAS[name].names)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the box snapshots table from ``data_dir``."""
    return read_table(spark, data_dir, "box_snapshots")


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read snapshots for publishing from a Parquet path (contains a slash) or a catalog table.

    A new column could be a counter that the report would omit, so any schema drift fails the job
    before it writes.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    validate_schema(df, SNAPSHOT_SCHEMA, source, exact=True)
    return df.select(*SNAPSHOT_SCHEMA.names)


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the configured number of parse tasks, if set.

    This only helps when the source has fewer row groups than there are cores, since a row group
    cannot be split. Streaming DataFrames are returned unchanged.
    """
    num_partitions = int(df.sparkSession.conf.get(PARSE_TASKS_SETTING, "0"))
    return (
        df.repartition(num_partitions) if num_partitions and not df.isStreaming else df
    )
