"""Tests for parsing, decimal arithmetic and date functions. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from boxledger.functions import dates, numbers, text


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    results = [row[0] for row in df.select(column_fn(col("value"))).collect()]
    assert dict(zip(cases, results)) == cases


def test_parse_date_accepts_only_valid_dd_mm_yyyy(spark):
    valid = {
        "01-02-2020": date(2020, 2, 1),
        "29-02-2024": date(2024, 2, 29),
        "31-12-9999": date.max,
    }
    out_of_range = [
        "31-02-2020",
        "29-02-2023",
        "00-01-2020",
        "01-13-2020",
        "01-01-0000",
    ]
    malformed = [
        "0000-00-00",
        "2020-01-01",
        "1-1-2020",
        "01-01-20",
        "01/01/2020",
        "٠١-٠١-٢٠٢٠",
    ]
    padded_or_empty = ["01-01-2020 10:00", " 01-01-2020", "01-01-2020\n", "", None]
    assert_maps(
        spark,
        text.parse_date,
        valid | dict.fromkeys(out_of_range + malformed + padded_or_empty),
    )


def test_parse_compact_date(spark):
    invalid = dict.fromkeys(
        ["20230229", "2024022", "202402290", "00000101", "2024-2-9", None]
    )
    assert_maps(
        spark, text.parse_compact_date, {"20240229": date(2024, 2, 29)} | invalid
    )


def test_parse_decimal_comma_rounds_half_away_from_zero(spark):
    cases = {
        "12,5": "12.50",
        "12,345": "12.35",
        "-12,345": "-12.35",
        "12,3449999999999999999999999999999999999999999": "12.34",
        "7": "7",
        "7.5": "7.5",
        "  +7,5 ": "7.5",
        "0": "0",
        "0,00": "0",
        "-0,004": "0",
        "0" * 60 + "1": "1",
        "999999999,99": "999999999.99",
    }
    assert_maps(
        spark, text.parse_decimal_comma, {raw: Decimal(n) for raw, n in cases.items()}
    )


def test_parse_decimal_comma_returns_null_for_invalid_input(spark):
    non_numeric = [
        "n.d.",
        "12 km",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "",
        " ",
        ",",
        "-",
        None,
    ]
    invalid_numbers = [
        "1.234,5",
        "1e3",
        "1 2",
        "--1",
        "\t1",
        "1\n",
        "١٢",
        "1000000000",
        "9" * 3000,
    ]
    assert_maps(
        spark, text.parse_decimal_comma, dict.fromkeys(non_numeric + invalid_numbers)
    )


def test_parse_int_accepts_only_valid_32_bit_integers(spark):
    valid = {"+07": 7, "-2147483648": -(2**31)}
    assert_maps(
        spark,
        text.parse_int,
        valid | dict.fromkeys(["2147483648", " 1", "1.0", "", "-"]),
    )


def test_fold_code_normalizes_only_ascii_letters_and_spaces(spark):
    assert_maps(
        spark,
        text.fold_code,
        {" euro 3 ": "EURO 3", "é\t": "é\t", "ß": "ß", None: None},
    )


def test_doubles_are_rounded_by_decimal_representation(spark):
    cases = {1.005: Decimal("1.01"), -0.285: Decimal("-0.29"), 8.575: Decimal("8.58")}
    invalid = dict.fromkeys([float("nan"), float("-inf"), 1e9, None])
    assert_maps(spark, numbers.exact_reading, cases | invalid, "double")


def test_division_avoids_double_rounding(spark):
    cases = {"0.01": "0.00", "0.02": "0.01", "-0.02": "-0.01", "10.00": "2.50"}
    assert_maps(
        spark,
        lambda value: numbers.divide_rounded(value, lit(4), places=2),
        {Decimal(value): Decimal(expected) for value, expected in cases.items()},
        numbers.KM,
    )


def test_iso_week_uses_week_based_year(spark):
    cases = {date(2024, 12, 30): "2025-W01", date(2023, 1, 1): "2022-W52"}
    assert_maps(spark, dates.iso_week, cases, "date")


def test_epoch_seconds_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Rome")
    cases = {datetime(1970, 1, 2, 0, 0, 0, 500_000): Decimal("86400.5")}
    assert_maps(spark, dates.epoch_seconds, cases, "timestamp_ntz")
