"""PII recognizers: a regex, a validator and context words for each entity type.

The patterns use possessive quantifiers and only start at the beginning of a run of matching
characters. They match the same text as their backtracking equivalents, but in linear time and
without recursion, regardless of the run's length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substring,
    transform,
    when,
)

from boxledger.llm.expressions import let


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    A validated match has a base confidence of ``score``. Nearby context words raise it (``cues``)
    or lower it (``doubts``). ``trigger`` is a cheap prefilter regex that must match any text
    containing a match for ``pattern``.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: str
    doubts: str = "order invoice serial isbn sku tracking"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (index_from_right % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return _array_sum(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 13616 checksum.

    The first four characters are moved to the end, and letters are mapped to 10-35.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(F.length(digits).between(14, 19), passes_luhn(digits)),
    )


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_ssn(match: Column) -> Column:
    """Reject US Social Security numbers in ranges that are never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_dni(match: Column) -> Column:
    """Validate a Spanish DNI's check letter, which is determined by the number modulo 23."""
    position = substring(match, 1, 8).cast("int") % 23 + 1
    return substring(lit("TRWAGMYFPDXBNJZSQVHLCKE"), position, 1) == substring(
        match, -1, 1
    )


# European country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "UA",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_DIGIT = "[0-9]"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CARD_CUES = "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
_PHONE_CUES = "phone tel telephone call mobile fax telefon handy téléphone portable teléfono móvil"

EMAIL = Recognizer(
    "email",
    "@",
    rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda match: lit(True),
    score=0.85,
    cues="email mail contact write kontakt courriel correo contacto",
)
IP = Recognizer(
    "ip",
    _DIGIT,
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    _is_ip,
    score=0.7,
    cues="ip address host client server login adresse dirección",
    doubts="version release build section versión",
)
CARD = Recognizer(
    "card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card, score=0.8, cues=_CARD_CUES
)
PHONE = Recognizer(
    "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, score=0.75, cues=_PHONE_CUES
)
# A card number adjacent to another number, where the CARD pattern would consume both.
PAN = Recognizer(
    "pan",
    _DIGIT,
    r"(?<=[0-9][ -])[0-9]{14,19}(?![0-9])|(?<![0-9])[0-9]{14,19}(?=[ -][0-9])",
    _is_card,
    score=0.6,
    cues=_CARD_CUES,
)
IBAN = Recognizer(
    "iban",
    _DIGIT,
    rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN})\b",
    passes_mod_97,
    score=0.9,
    cues="iban account bank konto compte banque cuenta banco",
)
DNI = Recognizer(
    "dni",
    _DIGIT,
    r"(?<![\w-])[0-9]{8}-?[A-Z]\b",
    _is_dni,
    score=0.4,
    cues="dni nif identidad",
)
SSN = Recognizer(
    "ssn",
    _DIGIT,
    r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    _is_ssn,
    score=0.4,
    cues="ssn social taxpayer",
)
# A phone number without a country code.
TEL = Recognizer(
    "tel",
    _DIGIT,
    r"(?=[(0-9])(?<![\w+(-])(?<![0-9)][ .])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])",
    _is_phone,
    score=0.3,
    cues=_PHONE_CUES,
)

# These four have base scores high enough to be detected regardless of context.
CORE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (*CORE_RECOGNIZERS, PAN, IBAN, DNI, SSN, TEL)
