"""Row-wise operators for type conversion, totals and formatting. None requires a shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    inline,
    lit,
    nullif,
    struct,
)
from pyspark.sql.types import DecimalType

from boxledger.functions import text
from boxledger.functions.numbers import KM, sum_columns, coalesce_zero


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_columns_once(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions once even if reused downstream.

    Catalyst pushes a filter below a projection by inlining the projected expressions at every
    reference. Wrapping them in a single-row generator blocks that pushdown. The generator also
    starts a new method in the generated code, keeping methods small enough for JIT compilation.
    """
    temp_names = {name: f"_new_{name}" for name in exprs}
    computed = struct(*(expr.alias(temp_names[name]) for name, expr in exprs.items()))
    output_cols = dict.fromkeys([*df.columns, *exprs])
    generated = df.select("*", inline(array(computed)))
    return generated.selectExpr(
        *(f"`{temp_names.get(name, name)}` AS `{name}`" for name in output_cols)
    )


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse dd-MM-yyyy strings as dates; invalid values become null."""
    return df.withColumns({name: text.parse_date(col(name)) for name in columns})


def present_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format dates as dd-MM-yyyy strings."""
    return df.withColumns(
        {name: date_format(name, text.DAY_FIRST_FORMAT) for name in columns}
    )


def parse_decimal_comma(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse decimal-comma strings as decimals with scale 2; null or invalid values become 0."""
    parsed_cols = {
        name: coalesce_zero(text.parse_decimal_comma(col(name))) for name in columns
    }
    return with_columns_once(df, parsed_cols)


def sum_buckets(df: DataFrame, buckets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one column per bucket containing the sum of that bucket's columns."""
    return df.withColumns(
        {name: sum_columns(columns).cast(KM) for name, columns in buckets.items()}
    )


def encode_null(df: DataFrame, column: str, sentinel: date) -> DataFrame:
    """Replace nulls with a sentinel date, for consumers that cannot join on null."""
    return df.withColumn(column, coalesce(column, lit(sentinel)))


def decode_null(df: DataFrame, column: str, sentinel: date) -> DataFrame:
    """Reverse :func:`encode_null`. A real date equal to the sentinel also becomes null."""
    return df.withColumn(column, nullif(column, lit(sentinel)))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
