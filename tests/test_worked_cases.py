"""Tests for the analytical jobs using small, hand-computed cases with boundary values.

Dates are day offsets from 2023-01-01: 365 is 2024-01-01, and 912 is the run date.
"""

import hashlib
from datetime import date, datetime

import pytest

from boxledger.jobs import all_jobs
from tests.builders import (
    START_DATE,
    day,
    format_day,
    make_message,
    make_timestamp,
    make_snapshot,
    write_tables,
)

VEHICLE_ATTRIBUTES = {
    "categoria_veicolo": "M1",
    "alimentazione_veicolo": "DIESEL",
    "classe_ambientale": "EURO3",
}

FLEET_SNAPSHOTS = [
    # Renews with another provider on the last day of the grace period, and later lapses.
    make_snapshot(10, 100, plate="a"),
    make_snapshot(300, 1000, plate="a"),
    make_snapshot(460, 400, plate="a", activated=455, tsp="TSP02"),
    # Misses the renewal grace period by one day; the new term's grace period ends on the run date.
    make_snapshot(10, 500, plate="b"),
    make_snapshot(500, 700, plate="b", activated=456, length=366),
    make_snapshot(40, 50, plate="c", revoked=31),
    make_snapshot(5, 0, plate="d", revoked=-3),
    # Starts with another provider five days early.
    make_snapshot(10, 300, plate="e"),
    make_snapshot(361, 900, plate="e", activated=360, tsp="TSP02"),
    # One term ends on the run date, and one starts on it.
    make_snapshot(600, 10, plate="f", activated=547),
    make_snapshot(912, 0, plate="g", activated=912),
]

# One revocation date for each invalidation rule; only the revocation on day 25 remains valid.
REVOCATION_SNAPSHOTS = [
    make_snapshot(5, 100, revoked=0),
    make_snapshot(20, 100, revoked=10, reactivated=100),
    make_snapshot(30, 100, revoked=25, reactivated=116),
    make_snapshot(31, 100, revoked=25),
    make_snapshot(120, 100, revoked=115),
    make_snapshot(210, 150, revoked=206),
    make_snapshot(366, 150, revoked=365),
    make_snapshot(370, 150, activated=365),
]

# Covers a net increase with one counter decreasing, a drop of exactly 100 km, and a counter reset.
COUNTER_STEP_SNAPSHOTS = [
    make_snapshot(0, 100, a2_u_eco="300"),
    make_snapshot(30, 90, a2_u_eco="400"),
    make_snapshot(31, 90, a2_u_eco="300"),
    make_snapshot(32, 7, a2_u_eco="20"),
]


def record(record_id: int, plate: str, valid_from: int, **overrides) -> dict:
    required_fields = {
        "record_id": record_id,
        "targa_hmac": plate,
        "valid_from": day(valid_from),
    }
    return {**VEHICLE_ATTRIBUTES, **required_fields, **overrides}


def plain(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, date) and not isinstance(value, datetime):
        return (value - START_DATE).days
    return round(value, 8) if isinstance(value, float) else value


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that selects columns, asserts the rows are unique and returns them as a set."""

    def run_job(job_name: str, columns: str = "*", snapshots=(), **tables) -> set:
        data_dir = write_tables(tmp_path, box_snapshots=list(snapshots), **tables)
        result_df = all_jobs()[job_name](spark, data_dir).select(columns.split())
        rows = plain(result_df.collect())
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_job


def test_retention_cohorts(run):
    assert run("retention_cohorts", "*", FLEET_SNAPSHOTS * 2) == {
        (0, 0, 5, 4, 0, 0.8),
        (0, 1, 5, 1, 0, 0.2),
        (0, 9, 5, 1, 0, 0.2),
        *((0, months, 5, 1, 1, 0.2) for months in (11, 15, 16)),
        (547, 1, 1, 1, 0, 1),
        (912, 0, 1, 1, 0, 1),
    }


def test_revocation_survival(run):
    expected = {("EURO3", 0, 10, 1, 0.9), ("EURO3", 31, 8, 1, 0.7875)}
    assert run("revocation_survival", "*", FLEET_SNAPSHOTS) == expected


def test_renewal_distance_change(run):
    assert run("renewal_distance_change", "*", FLEET_SNAPSHOTS) == {
        ("EURO3", 1, 2, 1, 1300, 1000, -150)
    }


def test_allowance_usage(run):
    rows = [
        make_snapshot(10, 1000, plate="a", data_raggiungimento_km_max=format_day(12)),
        make_snapshot(20, 1200, plate="a", data_raggiungimento_km_max=format_day(31)),
        make_snapshot(10, 1000, plate="b", data_raggiungimento_km_max="soon"),
        make_snapshot(20, 5, plate="b"),
        make_snapshot(10, 999.99, plate="c", data_raggiungimento_km_max=format_day(9)),
        make_snapshot(10, 5000, plate="d", km_max_percorribili=None),
    ]
    columns = "km_used km_limit used_share km_over reached_on declared_on finding"
    assert run("allowance_usage", columns, rows) == {
        (1200, 1000, 1.2, 200, 10, 12, "confirmed"),
        (5, 1000, 0.005, 0, 10, None, "undeclared"),
        (999.99, 1000, 0.99999, 0, None, 9, "unsupported"),
        (5000, 0, None, None, None, None, "within_limit"),
    }


def test_owner_allowances(run):
    rows = [
        make_snapshot(9, km, plate=plate)
        for plate, km in {"a": 1200, "b": 300, "c": 50}.items()
    ]
    owners = [("a", 0, 7), ("a", 1, 8), ("b", -9, 7), ("c", 1, 7)]
    registry = [
        record(n, *record_args, owner_id=owner)
        for n, (*record_args, owner) in enumerate(owners)
    ]
    expected = {(7, 2023, 2, 2, 2000, 1500, 200)}
    assert run("owner_allowances", "*", rows, vehicle_registry=registry) == expected


def test_allowance_rule_audit(run):
    rules = [
        {
            **VEHICLE_ATTRIBUTES,
            "rule_id": 9,
            "valid_from": day(-100),
            "valid_to": day(0),
            "km_per_year": 900,
        },
        {**VEHICLE_ATTRIBUTES, "rule_id": 2, "valid_from": day(1), "km_per_year": 800},
        {**VEHICLE_ATTRIBUTES, "rule_id": 3, "valid_from": day(1), "km_per_year": 1000},
    ]
    rows = [
        make_snapshot(activated=start_day, categoria_veicolo=" m1 ")
        for start_day in (-101, 0, 1)
    ]
    rows += [make_snapshot(activated=2, soglia=None)]
    rows += [
        make_snapshot(day_offset, activated=3, soglia=km)
        for day_offset, km in enumerate([1000, 700, None])
    ]
    columns = "data_attivazione soglia rule_id km_per_year finding"
    assert run("allowance_rule_audit", columns, rows, allowance_rules=rules) == {
        (-101, 1000, None, None, "no_rule"),
        (0, 1000, 9, 900, "too_high"),
        (1, 1000, 3, 1000, "ok"),
        (2, None, 3, 1000, "not_reported"),
        (3, 700, 3, 1000, "too_low"),
    }


def test_eco_driving_ranking(run):
    distances = [(50, 50), (100, 100), (100, 50), (1, 19_999), (50, 49.99), (-1, 200)]
    rows = [
        make_snapshot(activated=n, a1_u_eco=str(eco_km), a2_a_noeco=str(non_eco_km))
        for n, (eco_km, non_eco_km) in enumerate(distances)
    ]
    next_year = make_snapshot(activated=365, a1_u_eco="100")
    assert run(
        "eco_driving_ranking", "km_eco eco_share eco_rank n_peers", [*rows, next_year]
    ) == {
        (100, 0.6667, 1, 4),
        (50, 0.5, 2, 4),
        (100, 0.5, 2, 4),
        (1, 0.0001, 4, 4),
        (100, 1, 1, 1),
    }


def test_plate_identity_groups(run):
    plate_pairs = [
        ("h2", "ab 1"),
        ("h3", "AB1"),
        ("h3", "cd2"),
        ("h1", "CD 2"),
        (None, "AB1"),
    ]
    plate_pairs += [("h4", " "), ("h5", ""), ("h6", "é"), ("h7", "É")]
    rows = [
        make_snapshot(plate=plate, targa=plaintext, length=1)
        for plate, plaintext in plate_pairs
    ]
    assert run("plate_identity_groups", "*", rows) == {
        *((plate, "h1", 3, 2) for plate in ("h1", "h2", "h3")),
        *((plate, plate, 1, 0) for plate in ("h4", "h5")),
        *((plate, plate, 1, 1) for plate in ("h6", "h7")),
    }


def test_registry_mismatches(run):
    registry = [
        record(1, "a", 0),
        record(2, "a", 0, classe_ambientale="Euro2", alimentazione_veicolo=None),
        record(3, "b", 0, categoria_veicolo=" m1"),
        record(4, "b", 1, categoria_veicolo="N1"),
        record(5, "c", 1),
    ]
    rows = [make_snapshot(5, plate=plate) for plate in ("a", "a", "b", "c", None)]
    columns = "targa_hmac field record_id declared registered"
    assert run("registry_mismatches", columns, rows, vehicle_registry=registry) == {
        ("a", "classe_ambientale", 2, "EURO3", "Euro2"),
        ("a", "alimentazione_veicolo", 2, "DIESEL", None),
        ("c", "unregistered", None, None, None),
    }


def test_replacement_chains(run):
    links = [
        ("c", "x"),
        ("c", "b"),
        ("c", None),
        ("b", "a"),
        ("x", "x"),
        ("y", "x"),
        ("z", None),
    ]
    registry = [
        record(n, plate, 0, replaces_hmac=old_plate)
        for n, (plate, old_plate) in enumerate(links)
    ]
    rows = [
        make_snapshot(1, 100, plate="a"),
        make_snapshot(1, 5, plate="c"),
        make_snapshot(1, 9, plate="y"),
    ]
    assert run("replacement_chains", "*", rows, vehicle_registry=registry) == {
        ("b", "a", 1, 0, 100, False),
        ("c", "a", 2, 5, 105, False),
        ("x", None, None, 0, None, True),
        ("y", None, None, 9, None, True),
        ("z", "z", 0, 0, 0, False),
    }


def test_bucket_distance_monthly(run):
    buckets = run("bucket_distance_monthly", "*", COUNTER_STEP_SNAPSHOTS)
    assert len(buckets) == 20
    assert {bucket for bucket in buckets if bucket[-1]} == {
        (0, "a1", "e", "none", 90),
        (0, "a2", "u", "eco", 400),
        (31, "a1", "e", "none", 7),
        (31, "a2", "u", "eco", 20),
    }


def test_emission_estimate(run):
    urban_attributes = {
        **VEHICLE_ATTRIBUTES,
        "alimentazione_veicolo": " Diesel",
        "road": "u",
    }
    factors = [
        {**urban_attributes, "factor_id": n, "nox_g_km": n / 4, "pm_g_km": n / 40}
        for n in (2, 1)
    ]
    assert run(
        "emission_estimate", "*", COUNTER_STEP_SNAPSHOTS, emission_factors=factors
    ) == {
        (0, "a1", "EURO3", 90, 90, 0, 0),
        (0, "a2", "EURO3", 400, 0, 0.2, 0.02),
        (31, "a1", "EURO3", 7, 7, 0, 0),
        (31, "a2", "EURO3", 20, 0, 0.01, 0.001),
    }


def test_rolling_distance(run):
    readings = {0: 1, 6: 11, 7: 111, 30: 1111, 365: 11_111}
    columns = "di_datafile km_day km_7d km_30d km_365d days_reported_30d"
    assert run(
        "rolling_distance",
        columns,
        [make_snapshot(*reading) for reading in readings.items()],
    ) == {
        (0, 1, 1, 1, 1, 1),
        (6, 10, 11, 11, 11, 2),
        (7, 100, 110, 111, 111, 3),
        (30, 1000, 1000, 1110, 1111, 3),
        (365, 10_000, 10_000, 10_000, 11_110, 1),
    }


def test_daily_distance_fill(run):
    rows = [
        make_snapshot(1, 5),
        make_snapshot(4, 20),
        make_snapshot(4, 35),
        make_snapshot(3, 100, plate=None),
    ]
    assert run(
        "daily_distance_fill", "calendar_day vehicles vehicles_filled km", rows
    ) == {
        (1, 1, 0, 5),
        (2, 1, 1, 10),
        (3, 2, 1, 110),
        (4, 1, 0, 10),
    }


def test_fleet_distance_cube(run):
    rows = [
        make_snapshot(364, 10),
        make_snapshot(365, 30),
        make_snapshot(1, 5, classe_ambientale=None),
    ]
    columns = "rolled_up classe_ambientale file_year vehicles km km_per_vehicle"
    by_class_and_year = [
        (0, "EURO3", 2023, 1, 10, 10),
        (0, "EURO3", 2024, 1, 20, 20),
        (0, None, 2023, 1, 5, 5),
        (1, "EURO3", None, 1, 30, 30),
        (1, None, None, 1, 5, 5),
        (2, None, 2023, 2, 15, 7.5),
        (2, None, 2024, 1, 20, 20),
        (3, None, None, 2, 35, 17.5),
    ]
    expected = {
        (high_bits + low_bits, *row)
        for low_bits, *row in by_class_and_year
        for high_bits in (0, 4, 8, 12)
    }
    assert run("fleet_distance_cube", columns, rows) == expected


def test_distance_by_residence(run):
    residences = [(5, "first", 1), (20, "mistake", 2), (20, "second", None)]
    registry = [
        record(n, "car", valid_from, town=town, owner_id=owner)
        for n, (valid_from, town, owner) in enumerate(residences)
    ]
    rows = [
        make_snapshot(*reading) for reading in {4: 1, 5: 11, 89: 111, 90: 1111}.items()
    ]
    rows += [make_snapshot(9, 2, plate=None)]
    columns = "quarter_start town plates owners km"
    assert run("distance_by_residence", columns, rows, vehicle_registry=registry) == {
        (0, None, 1, 0, 3),
        (0, "first", 1, 1, 10),
        (0, "second", 1, 0, 100),
        (90, "second", 1, 0, 1000),
    }


def test_monthly_driving_index(run):
    # Both vehicles drive four times as far in February. Neither has a plausible distance in March.
    rows = [
        make_snapshot(*reading, plate="a")
        for reading in {0: 100, 31: 500, 59: 500}.items()
    ]
    rows += [
        make_snapshot(*reading, plate="b")
        for reading in {0: 2500, 31: 12_500, 59: 22_500.01}.items()
    ]
    assert run("monthly_driving_index", "*", rows) == {
        (0, 2, 2600, 0.4),
        (31, 2, 10_400, 1.6),
    }


def test_box_power_outages(run):
    event_types = "POWER_BACK POWER_LOST power_back POWER_LOST POWER_BACK POWER_BACK POWER_LOST".split()
    events = [
        make_message(n, event_type, make_timestamp(seconds=min(n, 5) * 0.9))
        for n, event_type in enumerate(event_types)
    ]
    assert run("box_power_outages", box_events=events[::-1] * 2) == {
        (1, 1, "car", make_timestamp(seconds=0.9), make_timestamp(seconds=3.6), 2, 2),
        (6, 1, "car", make_timestamp(seconds=4.5), None, None, 1),
    }


def test_firmware_fault_rates(run):
    # Synthetic JSON payloads; most are intentionally malformed.
    details = {
        ' {"volts": 12.5, "firmware": "a"}\n': ("a", 12.5),
        '{"firmware":"b","volts":2,"x":1,"x":2}': ("b", 2),
        '{"seal": {"firmware": "no"}, "firmware": 3, "volts": "12"}': (None, None),
        '{"firmware":"c"}] {}': (None, None),
        '{"firmware":"c"}, {"seal": ""}': (None, None),
        '{"firmware":"c", "volts": 1': (None, None),
        '{"firmware":"c", "volts": NaN}': (None, None),
        '[{"firmware":"c"}]': (None, None),
        "{'firmware': 'c'}": (None, None),
        "": (None, None),
        None: (None, None),
    }
    events = [
        make_message(
            3 * n + offset,
            event_type,
            make_timestamp(),
            tsp=detail,
            detail=detail,
            box_id=offset % 2,
        )
        for n, detail in enumerate(details)
        for offset, event_type in enumerate(["REBOOT", "reboot", "TAMPER"])
    ]
    assert run("firmware_fault_rates", box_events=events * 2) == {
        (detail, firmware, 3, 2, 1, 0.5, volts)
        for detail, (firmware, volts) in details.items()
    }


def test_duplicate_deliveries(run):
    deliveries_by_plate = {
        "single": [("1,5", 1)],
        "copy": [("1,5", 1), ("1,5", 1)],
        "resent": [("1,5", 1), ("1,5", 2)],
        "corrected": [("1,5", 1), ("1,5", 1), ("1,50", 3)],
        "conflict": [("1,5", 1), (None, 1), ("1,5", 2)],
    }
    rows = [
        make_snapshot(plate=plate, a1_e=raw_km, delay=delay)
        for plate, deliveries in deliveries_by_plate.items()
        for raw_km, delay in deliveries
    ]
    columns = "targa_hmac n_rows n_runs n_versions kind last_loaded"
    assert run("duplicate_deliveries", columns, rows) == {
        ("copy", 2, 1, 1, "copy", 1),
        ("resent", 2, 2, 1, "resent", 2),
        ("corrected", 3, 2, 2, "corrected", 3),
        ("conflict", 3, 2, 2, "conflict", 2),
    }


def make_provider(tsp: str, start_day: int, end_day: int | None) -> dict:
    accreditation = {"accredited_from": day(start_day), "accredited_to": day(end_day)}
    return {
        "tsp": tsp,
        "provider_name": tsp.lower(),
        "max_delay_days": 8,
        **accreditation,
    }


def test_provider_scorecard(run):
    rows = [make_snapshot(3)] * 16 + [
        make_snapshot(2),
        make_snapshot(4, delay=8),
        make_snapshot(5, delay=9),
    ]
    rows += [make_snapshot(3, length=364), make_snapshot(0, tsp=None, delay=50)]
    assert run(
        "provider_scorecard", "*", rows, providers=[make_provider("TSP01", 3, 4)]
    ) == {
        ("TSP01", "2023-W01", "tsp01", 20, 1, 15, 1, 2, 8),
        (None, "2022-W52", None, 1, 0, 0, None, 1, 50),
    }


def test_missing_provider_files(run):
    rows = [make_snapshot(2, plate=plate) for plate in ("a", "a", "b", None)]
    rows += [make_snapshot(4, length=1), make_snapshot(3, tsp="unknown")]
    providers = [
        make_provider("TSP01", 0, 9),
        make_provider("TSP02", -999, None),
        make_provider("X", 912, None),
    ]
    assert run("missing_provider_files", "*", rows, providers=providers) == {
        ("TSP01", 0, 1, 2, 0),
        ("TSP01", 3, 3, 1, 2),
        ("TSP01", 5, 9, 5, 1),
        ("TSP02", -184, 911, 1096, 0),
    }


def test_reporting_gaps(run):
    rows = [make_snapshot(day_offset) for day_offset in (30, 60, 334)]
    rows += [
        make_snapshot(99, plate="revoked", revoked=40),
        make_snapshot(870, plate="new", activated=870),
    ]
    assert run(
        "reporting_gaps", "targa_hmac first_day last_day n_days resumed", rows
    ) == {
        ("car", 0, 29, 30, True),
        ("car", 61, 333, 273, True),
        ("car", 335, 364, 30, False),
        ("revoked", 0, 39, 40, True),
        ("new", 871, 911, 41, False),
    }


def test_field_parse_audit(run):
    raw_numbers = [None, "", "  ", "0", "-1,5", "n.d.", "12 km"]
    raw_dates = ["29-02-2024", "29-02-2023", "1-1-2024", "29-02-2023", None, None, " "]
    rows = [
        make_snapshot(a1_e=raw_number, data_revoca=raw_date)
        for raw_number, raw_date in zip(raw_numbers, raw_dates)
    ]
    field_stats = run("field_parse_audit", "*", rows)
    assert len(field_stats) == 15
    assert field_stats >= {
        ("TSP01", "a1_e", 1, 2, 2, 2, "12 km"),
        ("TSP01", "a2_e", 0, 0, 7, 0, None),
        ("TSP01", "data_revoca", 2, 1, 1, 3, "29-02-2023"),
    }


def test_counter_resets_and_box_swaps(run):
    readings = {1: -100.01, 2: 900, 3: 800, 4: 699.99, 6: 500, 7: 0, 8: 900}
    rows = [make_snapshot(*reading) for reading in readings.items()]
    rows += [
        make_snapshot(9, 700, activated=9),
        make_snapshot(10, 5, activated=10, tsp=None),
    ]
    assert run(
        "counter_resets", "reset_no di_datafile prev_day prev_km_tot cause", rows
    ) == {
        (1, 1, None, 0, "first_reading"),
        (2, 4, 3, 800, "unexplained"),
        (3, 6, 4, 699.99, "missing_days"),
        (4, 7, 6, 500, "zero_reading"),
        (5, 9, 8, 900, "new_term"),
        (6, 10, 9, 700, "provider_change"),
    }
    assert run(
        "restart_box_swaps",
        "*",
        rows,
        box_events=[make_message(1, "INSTALL", make_timestamp(6))],
    ) == {
        ("TSP01", "unexplained", 1, 0, 699.99),
        ("TSP01", "missing_days", 1, 1, 0),
        ("TSP01", "zero_reading", 1, 1, 0),
    }


def test_frozen_counter_spells(run):
    readings = [(0, 0), (30, 0), (31, 5), (60, 5), (61, 9), (70, 9), (70, 2)]
    rows = [
        *(make_snapshot(*reading) for reading in readings),
        make_snapshot(200, 9, revoked=190),
    ]
    columns = "first_day last_day km_tot days_reported revocation_seen"
    expected = {(0, 30, 0, 2, False), (61, 200, 9, 3, True)}
    assert run("frozen_counter_spells", columns, rows) == expected


def test_distance_outliers(run):
    # Eight days of 10 km, one of 110, and 220.01 km over two days.
    readings = [
        *((day_offset, 10 * day_offset) for day_offset in range(9)),
        (9, 190),
        (11, 410.01),
    ]
    rows = [make_snapshot(*reading) for reading in readings]
    rows += [make_snapshot(*reading, plate="one day short") for reading in readings[1:]]
    columns = "targa_hmac di_datafile km_per_day median_km mad_km"
    assert run("distance_outliers", columns, rows) == {("car", 11, 110.01, 10, 0)}


def test_odometer_reconciliation(run):
    odometer_readings = [
        (0, 1000),
        (10, 9999),
        (10, 1200),
        (15, 0),
        (20, 1401),
        (30, 1500),
        (40, 1499),
    ]
    checks = [
        {
            "check_id": n,
            "targa_hmac": "car",
            "checked_on": day(day_offset),
            "odometer_km": km,
        }
        for n, (day_offset, km) in enumerate(odometer_readings)
    ]
    rows = [
        make_snapshot(0, 50),
        make_snapshot(10, 150),
        make_snapshot(11, 200),
        make_snapshot(20, 250),
    ]
    assert run("odometer_reconciliation", "*", rows, odometer_checks=checks) == {
        (2, "car", 0, 10, 200, 100, 1, "ok"),
        (4, "car", 10, 20, 201, 100, 2, "under_recorded"),
        (5, "car", 20, 30, 99, 0, 0, "no_box_data"),
        (6, "car", 30, 40, -1, 0, 0, "wound_back"),
    }


def test_inspection_sample(run):
    def compute_sample_hash(plate: str) -> str:
        return hashlib.sha256(f"2025-07-01|{plate}".encode()).hexdigest()

    plates = sorted(map(str, range(21)), key=compute_sample_hash)
    rows = [make_snapshot(plate=plate) for plate in (*plates, *plates, None)]
    rows += [make_snapshot(plate=plate, tsp=None) for plate in plates[1:]]
    assert run("inspection_sample", "*", rows) == {
        *(
            ("TSP01", "EURO3", plate, compute_sample_hash(plate), 21, 2, 10.5)
            for plate in plates[:2]
        ),
        (None, "EURO3", plates[1], compute_sample_hash(plates[1]), 20, 1, 20),
    }


def test_revocation_verdicts(run):
    assert {
        row[6:] for row in run("revocation_verdicts", "*", REVOCATION_SNAPSHOTS)
    } == {
        (0, 5, 5, 1, 0, 0, 0, 0, False),
        (10, 20, 20, 0, 1, 0, 0, 0, False),
        (25, 30, 31, 0, 0, 1, 0, 0, True),
        (115, 120, 120, 0, 0, 1, 0, 0, False),
        (206, 210, 210, 0, 0, 0, 1, 0, False),
        (365, 366, 366, 0, 0, 0, 0, 1, False),
    }


def test_revocation_rule_accuracy(run):
    verdicts = [(25, False), (25, True), (25, None), (115, False)]
    base_review = {"targa_hmac": "car", "reviewed_on": day(400)}
    reviews = [
        {
            **base_review,
            "review_id": n,
            "data_revoca": day(day_offset),
            "genuine": is_genuine,
        }
        for n, (day_offset, is_genuine) in enumerate(verdicts)
    ]
    unreviewed_outcomes = (
        "on_activation",
        "healed",
        "still_driving",
        "next_activation",
    )
    assert run(
        "revocation_rule_accuracy",
        "*",
        REVOCATION_SNAPSHOTS,
        revocation_reviews=reviews,
    ) == {
        ("stands", 1, 1, 1, 1),
        ("repeated", 1, 1, 0, 0),
        *((outcome, 1, 0, 0, None) for outcome in unreviewed_outcomes),
    }


def test_revocation_window_sensitivity(run):
    # With a window under 90 days, reactivation does not clear the day 10 revocation, and day 115 is not a repeat.
    valid_counts_by_window = {30: 2, 60: 2, 90: 1, 120: 1, 180: 1}
    expected = {
        (window, "TSP01", 2, 1, count)
        for window, count in valid_counts_by_window.items()
    }
    rows = [*REVOCATION_SNAPSHOTS, make_snapshot(plate=None)]
    assert run("revocation_window_sensitivity", "*", rows) == expected


def test_revocation_episodes(run):
    episodes = run(
        "revocation_episodes",
        "episode_no first_date last_date n_dates",
        REVOCATION_SNAPSHOTS,
    )
    assert episodes == {(1, 25, 115, 2), (2, 206, 206, 1), (3, 365, 365, 1)}


def test_driving_after_revocation(run):
    readings = {25: 7, 115: 10, 116: 99}
    same_plate_rows = [
        make_snapshot(*reading, classe_ambientale="EURO4")
        for reading in readings.items()
    ]
    columns = "data_revoca km_after days_reported first_driven_on"
    assert run(
        "driving_after_revocation", columns, REVOCATION_SNAPSHOTS + same_plate_rows
    ) == {(25, 3, 3, 115)}


def test_revocation_fault_evidence(run):
    event_specs = [("REBOOT", 14), ("REBOOT", 15), ("GPS_LOST", 25), ("POWER_LOST", 26)]
    event_specs += [("REMOVE", 32), ("REMOVE", 18), ("REMOVE", 123)]
    events = [
        make_message(n, event_type, make_timestamp(day_offset, hours=23))
        for n, (event_type, day_offset) in enumerate(event_specs)
    ]
    assert run(
        "revocation_fault_evidence", "*", REVOCATION_SNAPSHOTS, box_events=events * 2
    ) == {
        ("car", 25, True, 2, 5, -7),
        *(
            ("car", revocation_day, False, 0, None, None)
            for revocation_day in (115, 206, 365)
        ),
    }
