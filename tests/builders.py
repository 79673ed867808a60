"""Builders for small test input tables. All plates and providers are synthetic."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema

from boxledger.schema import COUNTERS, TABLE_SCHEMAS

START_DATE = date(2023, 1, 1)


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days after ``START_DATE``, the test vehicles' first activation."""
    return None if offset is None else START_DATE + timedelta(days=offset)


def format_day(offset: int | None) -> str | None:
    return None if offset is None else f"{day(offset):%d-%m-%Y}"


def make_timestamp(days: int = 0, **timedelta_kwargs: float) -> datetime:
    return datetime.combine(day(days), time()) + timedelta(**timedelta_kwargs)


def make_snapshot(
    file_day: int = 0,
    km: float = 0,
    *,
    plate: str | None = "car",
    activated: int = 0,
    length: int = 365,
    joined: int | None = None,
    revoked: int | None = None,
    reactivated: int | None = None,
    delay: int = 1,
    **columns,
) -> dict:
    """Build a valid snapshot for ``file_day`` with all ``km`` on one counter. Dates are day offsets."""
    return {
        "targa_hmac": plate,
        "targa": plate and plate.upper(),
        "categoria_veicolo": "M1",
        "tipo_adesione": "ORDINARIA",
        "alimentazione_veicolo": "DIESEL",
        "classe_ambientale": "EURO3",
        "tsp": "TSP01",
        "data_adesione": format_day(activated if joined is None else joined),
        "data_attivazione": format_day(activated),
        "data_fine_adesione": format_day(activated + length),
        "data_revoca": format_day(revoked),
        "data_riattivazione": format_day(reactivated),
        "data_raggiungimento_km_max": None,
        "km_max_percorribili": 1000,
        "soglia": 1000,
        **dict.fromkeys(COUNTERS, "0"),
        "a1_e": f"{km:.2f}".replace(".", ","),
        "di_datafile": day(file_day),
        "di_filename": f"TSP01_{day(file_day):%Y%m%d}_00.csv",
        "di_week": f"{day(file_day):%G-W%V}",
        "di_date": day(file_day + delay),
        "di_run": file_day + delay,
        **columns,
    }


def make_message(
    event_id: int, event_type: str | None, event_ts: datetime, **columns
) -> dict:
    """Build a diagnostic box message for the default vehicle of :func:`make_snapshot`."""
    event_fields = {
        "event_id": event_id,
        "event_type": event_type,
        "event_ts": event_ts,
    }
    return {"box_id": 1, "targa_hmac": "car", "tsp": "TSP01", **event_fields, **columns}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of ``table_name``. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_name: str = "box_snapshots"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an expression that fails the task with "lost" when evaluated."""
    return df.withColumn(column, raise_error("lost").cast(df.schema[column].dataType))


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` columns."""
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: [row[c] for c in order_by])
    ]
