"""Tests for PII detection and masking. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from boxledger.llm.jobs import personal_data_spans
from boxledger.llm.personal_data import mask_personal_data, with_spans
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents_with_ids,
    prose,
)

CARD_NUMBER = "4111111111111111"


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits(text)[::-1])
    )
    return 14 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}


def core_spans(text: str) -> list[str]:
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def detect_spans(spark, texts: list[str]) -> list[list[tuple]]:
    spans = collect_by_id(with_spans(documents(spark, texts)), "spans")
    return [
        [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in doc_spans
        ]
        for text, doc_spans in zip(texts, spans)
    ]


def test_core_pii_types_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [*"  ..--@@+_(é😀\na17", "255", "256", "0001", "a@b.c", "10.0.0.1"]
    parts += [CARD_NUMBER, "+1 555 010 9999"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "😀 a@b.c 1.2.3.4," * 3000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spans_df = personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(spans_df))
    for row in spans_df.collect():
        expected = core_spans(texts[row.doc_id] or "")
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in REFERENCE_PATTERNS
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_detection_uses_checksums_and_context(spark):
    iban = "GB82 WEST 1234 5698 7654 32"
    cases = {
        f"to {iban} BIC": [("iban", iban, 0.9)],
        "IBAN BE68539007547034": [("iban", "BE68539007547034", 1.0)],
        "IBAN BE68539007547035": [],
        f"order {CARD_NUMBER}": [("card", CARD_NUMBER, 0.65)],
        f"{CARD_NUMBER} is my Visa": [("card", CARD_NUMBER, 1.0)],
        "card 4111111111111112": [],
        f"{CARD_NUMBER} {CARD_NUMBER}": [("pan", CARD_NUMBER, 0.6)] * 2,
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.55)],
        "SSN: 219-09-9999": [("ssn", "219-09-9999", 0.75)],
        "part 219-09-9999": [],
        "SSN 666-09-9999": [],
        f"SSN{' ' * 41}219-09-9999": [],
        "DNI 12345678Z, 12345678A": [("dni", "12345678Z", 0.75)],
        "Téléphone : 01 99 00 12 34.": [("tel", "01 99 00 12 34", 0.65)],
        "scores 01 99 00 12 34": [],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
    }
    assert detect_spans(spark, list(cases)) == list(cases.values())


def test_long_repetitive_inputs_take_linear_time(spark):
    texts = [
        "a" * 500_000 + "@",
        "7" * 500_000,
        "1 " * 250_000,
        "x@" + "b." * 250_000 + "c",
    ]
    kinds = [[kind for kind, *_ in spans] for spans in detect_spans(spark, texts)]
    assert kinds == [[], [], [], ["email"]]


def test_masking(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose(500, 1),
        "Version 2.0 of 2024, 4111111111111112",
    ]
    cases = {
        f"😀 a@b.c\ufeff é {CARD_NUMBER}.": "😀 <EMAIL>\ufeff é <CARD>.",
        "x@10.0.0.1 and 10.0.0.1": "<EMAIL> and <IP>",
        "+1 202.55.50.100@b.c!": "<PHONE>!",
        "é a@b.c" * 5000: "é <EMAIL>" * 5000,
        **{text: text for text in clean_texts},
    }
    assert collect_by_id(mask_personal_data(documents(spark, cases)), "text") == list(
        cases.values()
    )


def test_edge_case_rows(spark):
    df = make_documents_with_ids(
        spark, [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]
    ).withColumn("spans", lit(7))
    assert [len(row.spans) for row in with_spans(df).collect()] == [1] * 3
    assert [row[1:] for row in mask_personal_data(df).collect()] == [("<EMAIL>", 7)] * 3
    assert with_spans(mask_personal_data(documents(spark, []))).isEmpty()
