"""Randomly generated test tables with deliberately corrupted data.

Values are drawn from small sets so that ties, duplicates and each rule's boundary cases are common.
"""

from random import Random

from boxledger.schema import (
    CONTRACT_KEY,
    COUNTERS,
    PARSED_DATES,
    PROVIDER_SCHEMA,
    VEHICLE_TYPE_COLUMNS,
)
from boxledger.scheme import FAULT_TYPES
from tests.builders import day, format_day, make_message, make_timestamp, make_snapshot

PLACEHOLDER_PLATE = "placeholder"
PLATES = [PLACEHOLDER_PLATE, "", "é", "😀", "￮", *(f"car{i}" for i in range(20))]

_PROVIDERS = ["TSP01", "TSP01", "TSP02", "TSP03", "tsp01", "", None]
_ACTIVATIONS = [0, 0, 100, 365, 366, 455, 456, 731, 912, 920]
_REVOKED_AFTER = [-5, 0, 30, 31, 120, 121, 211, 212, 365, 366, 400, 455]
_INVALID_DATES = [
    "",
    " ",
    "31-02-2024",
    "0000-00-00",
    "1-1-2023",
    "01-01-2023 ",
    "٠١-٠١-٢٠٢٣",
    None,
]
_EDGE_CASE_COUNTERS = [
    None,
    "",
    " ",
    "n.d.",
    "1.234,5",
    "1 km",
    "1e3",
    " 7,5 ",
    "-3,005",
    "0.004",
    "+50",
]
_EDGE_CASE_TEXTS = [None, "", "ND", " m1", "euro3 ", "diesel", 'a;"b"\r\n', "\\N"]
_READINGS = [0, 50, 100, 100.01, 150, 200, 250, 799.99, 800, 900, 1000, 5000]
_EVENT_TYPES = [
    *FAULT_TYPES,
    "POWER_BACK",
    "TAMPER",
    "INSTALL",
    "REMOVE",
    "reboot",
    None,
]
_DETAILS = [
    '{"firmware": "1.0", "volts": 12.5}',
    '{"volts": 12, "firmware": "2.0", "dump": "]"} ',
    '{"firmware": 3, "volts": "12"}',
    '{"firmware": "", "volts": 1.2e1}',
    '{"box": {"firmware": "1.0"}, "volts": null}',
    '{"firmware": "1.0", "volts": 12',
    '{"firmware": "1.0"}, {"volts": 1}',
    '[{"firmware": "1.0"}]',
    "",
    None,
]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    snapshots = _make_snapshots(rng)
    return {
        "box_snapshots": [
            *snapshots,
            make_snapshot(km=-150, plate="starts below zero"),
        ],
        "landing_lines": _add_duplicates(
            rng, _make_landing_lines(rng, snapshots[:150])
        ),
        "box_events": _add_duplicates(rng, _make_messages(rng)),
        "vehicle_registry": [_record(rng, i) for i in range(70)],
        "odometer_checks": [_make_inspection(rng, i) for i in range(150)],
        "revocation_reviews": [_make_review(rng, i) for i in range(600)],
        "providers": _make_providers(),
        "allowance_rules": [_make_allowance_rule(rng, i) for i in range(12)],
        "emission_factors": [_make_emission_factor(rng, i) for i in range(12)],
        "events": _add_duplicates(rng, [_make_reading(rng) for _ in range(200)]),
        "orders": [_make_order(rng) for _ in range(40)],
        "customer": [{"c_custkey": i} for i in range(8)],
        "box_inspections": [
            {"inspection_id": i, "targa_hmac": plate, "inspected_on": day(i)}
            for i, plate in enumerate([*PLATES, *PLATES, None, "unknown"])
        ],
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _make_snapshots(rng: Random) -> list[dict]:
    rows = []
    for plate in [*PLATES, None, *[PLACEHOLDER_PLATE] * 12]:
        provider = rng.choice(_PROVIDERS)
        for activation_day in rng.sample(_ACTIVATIONS, rng.randint(1, 4)):
            if rng.random() < 0.2:
                provider = rng.choice(_PROVIDERS)
            rows += _make_term_snapshots(rng, plate, provider, activation_day)
    rows = [_corrupt_row(rng, row) for row in rows]
    redelivered_rows = [
        {**row, "di_run": row["di_run"] + 1} for row in rng.sample(rows, 20)
    ]
    return _add_duplicates(rng, rows + redelivered_rows)


def _make_term_snapshots(
    rng: Random, plate: str | None, provider: str | None, activation_day: int
) -> list[dict]:
    term_days = rng.choice([365, 366])
    is_parked = rng.random() < 0.4
    revocation_days = [
        activation_day + offset
        for offset in rng.sample(_REVOKED_AFTER, rng.randint(0, 3))
    ]
    rows = []
    for elapsed_days in rng.choices(
        [-1, 0, 1, 2, *range(30, 390, 30)], k=rng.randint(1, 24)
    ):
        revocation_day = rng.choice([None, *revocation_days])
        is_reactivated = revocation_day is not None and rng.random() < 0.25
        row = make_snapshot(
            activation_day + elapsed_days,
            150 if is_parked else rng.choice([elapsed_days, *_READINGS]),
            plate=plate,
            activated=activation_day,
            length=term_days if rng.random() < 0.95 else rng.choice([364, 365, 367]),
            joined=activation_day - rng.choice([0, 0, 0, 0, 3, 3, 10, 10, 500, -1]),
            revoked=revocation_day,
            reactivated=(
                revocation_day + rng.choice([-1, 0, 31, 90, 91, 181])
                if is_reactivated
                else None
            ),
            delay=rng.choice([1, 1, 1, 1, 8, 379]),
            tsp=provider,
            km_max_percorribili=rng.choice([1000, 1000, 250, 0, None]),
            soglia=rng.choice([800, 900, 1000, 1100, None, None]),
            data_raggiungimento_km_max=rng.choice(
                [*[None] * 20, "soon", format_day(elapsed_days)]
            ),
            a1_u_eco="100" if is_parked else rng.choice(["0", "0", "50", "100"]),
            a2_a_noeco="0" if is_parked else rng.choice(["0", "0", "50"]),
        )
        rows.append(row)
    return rows


def _corrupt_row(rng: Random, row: dict) -> dict:
    corruptions = [
        (0.06, PARSED_DATES, _INVALID_DATES),
        (0.10, COUNTERS, _EDGE_CASE_COUNTERS),
        (0.05, CONTRACT_KEY[1:], _EDGE_CASE_TEXTS),
        (0.01, ["targa"], [None, " ", "car 1", "CAR2", "Car3", "é"]),
    ]
    for probability, columns, values in corruptions:
        if rng.random() < probability:
            row[rng.choice(columns)] = rng.choice(values)
    return row


def _make_landing_lines(rng: Random, snapshots: list[dict]) -> list[dict]:
    header = ";".join(PROVIDER_SCHEMA.names)
    edge_case_filenames = ["A_20230101_", "A_20230229_0", "A_20230101", "A_2023_1"]
    filenames = [*["TSP01_20241230_00.csv"] * 6, *edge_case_filenames]
    lines = []
    for line_no, row in enumerate(snapshots, start=1):
        threshold = rng.choice(
            [1000, 1000, None, "+07", "-0", " 1", "1.0", 2**31, -(2**31)]
        )
        fields = [{**row, "soglia": threshold}[name] for name in PROVIDER_SCHEMA.names]
        text = ";".join("" if value is None else str(value) for value in fields)
        variants = [
            *[text] * 8,
            f"\ufeff{text}\r",
            f"{text}\r\r",
            f"{text};",
            text[:40],
        ]
        lines.append(
            {
                "di_filename": rng.choice(filenames),
                "di_run": rng.choice([1, 2]),
                "line_no": line_no,
                "received_at": make_timestamp(920, hours=23, minutes=59),
                "line_text": rng.choice(
                    [*variants, f"\ufeff{header.upper()}", " \r", None]
                ),
            }
        )
    return lines


def _make_messages(rng: Random) -> list[dict]:
    messages = []
    for _ in range(300):
        plate = rng.choice([*PLATES, None, *[PLACEHOLDER_PLATE] * 12])
        box_fields = {
            "box_id": len(plate or ""),
            "targa_hmac": plate,
            "tsp": rng.choice(_PROVIDERS),
        }
        event_day = _random_revocation_day(rng) + rng.choice(
            [-11, -10, -8, -7, 0, 1, 7, 8]
        )
        for seconds in rng.choices(
            [-1, 0, 0.5, 1800, 3600, 5400.001], k=rng.randint(1, 5)
        ):
            event_type = rng.choice(_EVENT_TYPES)
            sent_at = make_timestamp(event_day, seconds=seconds)
            detail = rng.choice(_DETAILS)
            messages.append(
                make_message(
                    len(messages), event_type, sent_at, detail=detail, **box_fields
                )
            )
    return messages


def _random_revocation_day(rng: Random) -> int:
    return rng.choice(_ACTIVATIONS) + rng.choice(_REVOKED_AFTER)


def _random_vehicle_type(rng: Random, *extra_classes: str | None) -> dict:
    variants = (
        ["M1", " m1 "],
        ["DIESEL", "Diesel"],
        ["EURO3", "EURO3", "EURO4", *extra_classes],
    )
    return dict(zip(VEHICLE_TYPE_COLUMNS, map(rng.choice, variants)))


def _record(rng: Random, record_id: int) -> dict:
    return {
        "record_id": record_id,
        "targa_hmac": rng.choice(PLATES),
        "valid_from": day(rng.choice([-100, 0, 1, 365, 600])),
        "owner_id": rng.choice([1, 2, 3, None]),
        "province": rng.choice(["P1", "P2", None]),
        "town": rng.choice(["T1", "T2", None]),
        "built_year": rng.choice([1995, 2005, None]),
        "replaces_hmac": rng.choice([*PLATES, "unknown", *[None] * 20]),
        **_random_vehicle_type(rng, None),
    }


def _make_inspection(rng: Random, check_id: int) -> dict:
    return {
        "check_id": check_id,
        "targa_hmac": rng.choice([*PLATES, None]),
        "checked_on": day(rng.choice([-30, 0, 30, 31, 365, 700, 1500])),
        "odometer_km": rng.choice([None, 0, -5, 100, 600, 9000, 2**31 - 1]),
    }


def _make_review(rng: Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "targa_hmac": rng.choice(PLATES),
        "data_revoca": day(_random_revocation_day(rng)),
        "reviewed_on": day(rng.choice([900, 901])),
        "genuine": rng.choice([True, False, None]),
    }


def _make_providers() -> list[dict]:
    periods = {
        "TSP01": (-999, None),
        "TSP02": (30, 456),
        "TSP03": (950, None),
        "TSP09": (0, 9),
    }
    return [
        {
            "tsp": tsp,
            "provider_name": tsp.title(),
            "accredited_from": day(start_day),
            "accredited_to": day(end_day),
            "max_delay_days": 8,
        }
        for tsp, (start_day, end_day) in periods.items()
    ]


def _make_allowance_rule(rng: Random, rule_id: int) -> dict:
    return {
        "rule_id": rule_id,
        "valid_from": day(rng.choice([1, 100, 365])),
        "valid_to": day(rng.choice([365, 455, None])),
        "km_per_year": rng.choice([900, 1000]),
        **_random_vehicle_type(rng),
    }


def _make_emission_factor(rng: Random, factor_id: int) -> dict:
    emission_rates = {"nox_g_km": rng.random(), "pm_g_km": rng.random() / 10}
    return {
        "factor_id": factor_id,
        "road": rng.choice("ue"),
        **emission_rates,
        **_random_vehicle_type(rng),
    }


def _make_reading(rng: Random) -> dict:
    edge_case_values = [
        None,
        float("nan"),
        float("inf"),
        1e9,
        -1e9,
        1.005,
        -0.285,
        1e-7,
    ]
    return {
        "event_id": rng.randrange(40),
        "user_id": rng.choice([1, 1, 1, 2, 3, None]),
        "ts": rng.choice([None, *(make_timestamp(microseconds=n) for n in range(12))]),
        "value": rng.choice([*map(float, _READINGS), *edge_case_values]),
    }


def _make_order(rng: Random) -> dict:
    ordered_at = make_timestamp(
        rng.choice([0, 90, 91, 181, 182, 400]), hours=rng.choice([0, 23])
    )
    return {
        "o_custkey": rng.choice([1, 2, 3, 4, 5, 6, 99, None]),
        "o_orderdate": rng.choice([ordered_at, ordered_at, ordered_at, None]),
    }
