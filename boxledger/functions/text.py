"""Strict parsers for provider text fields. Malformed input returns null and never raises."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, replace, translate, trim, when

from boxledger.functions.numbers import KM

DAY_FIRST_FORMAT = "dd-MM-yyyy"

# Spark's casts also accept padding, exponents and non-ASCII digits, so validate the format first.
_DAY_FIRST = r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"
_COMPACT_DAY = r"^(?!0000)[0-9]{8}\z"
_PLAIN_DECIMAL = r"^ *[+-]?(?:0*[0-9]{1,9}(?:[.,][0-9]*)?|[.,][0-9]+) *\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

# Fast path: many of a vehicle's counters stay at zero, and comparing is much cheaper than parsing.
_ZEROS = ("0", "0,00")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict dd-MM-yyyy format."""
    iso = concat(text.substr(7, 4), text.substr(3, 4), text.substr(1, 2))
    return when(text.rlike(_DAY_FIRST), iso.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyyMMdd format."""
    iso = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DAY), iso.try_cast("date"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a plain comma or point decimal below 1e9, rounded half away from zero to two places."""
    number = replace(text, lit(","), lit(".")).cast(KM)
    return when(text.isin(*_ZEROS), 0).when(text.rlike(_PLAIN_DECIMAL), number)


def parse_int(text: Column) -> Column:
    """Parse an int from optionally signed ASCII digits."""
    return when(text.rlike(_PLAIN_INTEGER), text.try_cast("int"))


def is_blank(text: Column) -> Column:
    """Return true for empty or space-only strings, and null for null."""
    return trim(text) == ""


def fold_code(text: Column) -> Column:
    """Normalize a code by trimming spaces and uppercasing ASCII letters only."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)
