"""Verify that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from boxledger.feeds.sketches import approx_heavy_plates, approx_reporting_plates
from boxledger.mileage.daily import approx_distance_quantiles
from tests.builders import make_snapshot, write_tables
from tests.comparison import run_statement


@pytest.fixture(scope="module")
def large_fleet_dir(tmp_path_factory) -> str:
    """Write a dataset with more plates and values than any of the sketches can track exactly."""
    rows = [
        make_snapshot(day, km=day * n / 7, plate=f"car{n}")
        for n in range(25_000)
        for day in (1, 40)
    ]
    for plate, num_rows in {"flood": 25_000, "heavy": 1_600, "light": 1_100}.items():
        rows += [make_snapshot(1, plate=plate)] * num_rows
    return write_tables(tmp_path_factory.mktemp("large_fleet"), box_snapshots=rows)


@pytest.fixture(params=["messy_dir", "large_fleet_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reporting_plates(spark, data_dir):
    plates_by_group = defaultdict(list)
    for row in run_statement("clean_history", data_dir):
        if row["targa_hmac"] is not None:
            for period in (
                f"{row['di_datafile']:%Y-%m}",
                f"{row['di_datafile']:%Y}",
                "all",
            ):
                plates_by_group[period, row["tsp"], False].append(row["targa_hmac"])
                plates_by_group[period, None, True].append(row["targa_hmac"])

    estimates = approx_reporting_plates(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(plates_by_group))
    for row in estimates:
        assert row.n_rows == len(plates_by_group[row[:3]])
        assert row.plates == pytest.approx(len(set(plates_by_group[row[:3]])), rel=0.03)


def test_heavy_plates(spark, data_dir):
    rows = [
        row
        for row in run_statement("scan_snapshots", data_dir)
        if row["targa_hmac"] is not None
    ]
    provider_counts = Counter(row["tsp"] for row in rows)
    plate_counts = Counter((row["tsp"], row["targa_hmac"]) for row in rows)

    estimates = {row[:2]: row for row in approx_heavy_plates(spark, data_dir).collect()}
    assert {
        key
        for key, count in plate_counts.items()
        if count >= 0.02 * provider_counts[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row.provider_rows == provider_counts[row.tsp]
        assert plate_counts[key] >= 0.015 * row.provider_rows
        assert abs(row.est_rows - plate_counts[key]) <= 0.001 * row.provider_rows


def test_distance_quantiles(spark, data_dir):
    distances_by_group = defaultdict(list)
    for row in run_statement("vehicle_days", data_dir):
        if row["days_covered"]:
            km_per_day = float(row["km_day"]) / row["days_covered"]
            distances_by_group[
                row["categoria_veicolo"], row["classe_ambientale"]
            ].append(km_per_day)

    estimates = approx_distance_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(distances_by_group)
    for row in estimates:
        values = sorted(distances_by_group[row[:2]])
        assert (row.n_values, row.max_km) == (len(values), values[-1])
        tolerance = len(values) / 1000 + 1
        for quantile, estimate in {
            0.5: row.p50_km,
            0.9: row.p90_km,
            0.99: row.p99_km,
        }.items():
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
