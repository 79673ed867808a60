"""Ingest raw lines from provider files into the snapshot schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from boxledger.functions.dates import iso_week
from boxledger.functions.text import is_blank, parse_compact_date, parse_int
from boxledger.jobs import job
from boxledger.schema import (
    LIMIT_COLUMNS,
    PROVIDER_SCHEMA,
    SNAPSHOT_SCHEMA,
    TABLE_SCHEMAS,
)
from boxledger.sources.batches import AppendLog
from boxledger.sources.folders import Folder, checkpoint, resolve_target_folder
from boxledger.sources.tables import read_table

LINE_KEY = ["di_filename", "di_run", "line_no"]

_LINES_SCHEMA = TABLE_SCHEMAS["landing_lines"]
_LOADED_SCHEMA = StructType([*SNAPSHOT_SCHEMA, _LINES_SCHEMA["line_no"]])
_QUARANTINE_SCHEMA = StructType([*_LINES_SCHEMA, StructField("reason", StringType())])

_BOM_OR_CR_PATTERN = r"\A\x{FEFF}|\r\z"
_HEADER_PATTERN = r"(?i)\Atarga_hmac(;|\z)"
_FILE_DAY_PATTERN = r"\A[^_]*_([^_]*)_"


def _field(name: str) -> Column:
    return nullif(get("fields", PROVIDER_SCHEMA.names.index(name)), lit(""))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, split them into ``fields`` and set a rejection ``reason`` on invalid ones.

    Blank lines and headers are dropped. Fields are semicolon-delimited, without quoting.
    """
    text = regexp_replace("line_text", _BOM_OR_CR_PATTERN, "")
    data_lines = lines.where(~is_blank(text) & ~text.rlike(_HEADER_PATTERN)).distinct()
    split_lines = data_lines.withColumns(
        {
            "fields": split(text, ";"),
            "di_datafile": parse_compact_date(
                regexp_extract("di_filename", _FILE_DAY_PATTERN, 1)
            ),
        }
    )
    reason = when(col("di_datafile").isNull(), "bad_name")
    reason = reason.when(size("fields") != len(PROVIDER_SCHEMA), "field_count")
    for limit in map(_field, LIMIT_COLUMNS):
        reason = reason.when(
            limit.isNotNull() & parse_int(limit).isNull(), "bad_integer"
        )
    return split_lines.withColumn("reason", reason)


def parse_snapshots(validated_lines: DataFrame) -> DataFrame:
    """Parse valid lines into snapshots, including lineage columns and the line number."""
    typed_columns = {
        name: parse_int(_field(name)) if name in LIMIT_COLUMNS else _field(name)
        for name in PROVIDER_SCHEMA.names
    }
    lineage = {
        "di_week": iso_week("di_datafile"),
        "di_date": col("received_at").cast("date"),
    }
    valid_lines = validated_lines.where(col("reason").isNull())
    return valid_lines.withColumns({**typed_columns, **lineage}).select(
        *_LOADED_SCHEMA.names
    )


class LandingStore:
    """Stores loaded rows and quarantined lines as two tables under one folder."""

    def __init__(self, folder: Folder):
        self.loaded = AppendLog(folder / "loaded", _LOADED_SCHEMA)
        self.quarantine = AppendLog(folder / "quarantine", _QUARANTINE_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Append only lines not yet in either table, so loads are idempotent and resumable."""
        first_run, last_run = lines.agg(F.min("di_run"), F.max("di_run")).first()
        stored_keys = (
            self.loaded.read()
            .select(LINE_KEY)
            .union(self.quarantine.read().select(LINE_KEY))
        )
        # Parquet statistics let the scan skip files from all other load runs.
        keys_in_range = stored_keys.where(col("di_run").between(first_run, last_run))
        new_lines = checkpoint(
            validate_lines(lines.join(keys_in_range, LINE_KEY, "left_anti"))
        )
        if new_lines.isEmpty():
            return
        invalid_lines = new_lines.where(col("reason").isNotNull())
        self.quarantine.append(self.quarantine.next_batch(), invalid_lines)
        self.loaded.append(self.loaded.next_batch(), parse_snapshots(new_lines))


@job
def ingest_provider_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally load raw provider lines, quarantining invalid ones with a rejection reason."""
    store = LandingStore(Folder(spark, resolve_target_folder(spark, target)))
    store.load(read_table(spark, data_dir, "landing_lines"))
    return store.loaded.read()
