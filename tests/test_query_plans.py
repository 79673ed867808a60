"""Verify that physical plans keep the properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, dayofmonth, desc

from boxledger.audits.counters import list_frozen_spells
from boxledger.audits.repair import repair_series
from boxledger.audits.revocation_rules import group_episodes
from boxledger.operators.series import CHUNK_ROWS_SETTING, find_skewed_keys
from boxledger.plans.cleaning import get_counter_readings, valid_snapshots
from boxledger.plans.distance import vehicle_days
from boxledger.plans.terms import count_contract_totals, list_served_terms
from boxledger.schema import COUNTERS, PARSED_DATES, TERM_KEY, VEHICLE_KEY
from boxledger.sources.tables import PARSE_TASKS_SETTING, read_snapshots
from tests.comparison import get_physical_plan


@pytest.fixture
def snapshots(spark, sample_dir):
    return read_snapshots(spark, sample_dir)


def detail(plan: str, field: str) -> str:
    return re.search(rf"^{field}: (.*)", plan, re.MULTILINE)[1]


@pytest.mark.parametrize(
    "compute",
    [
        vehicle_days,
        count_contract_totals,
        list_served_terms,
        list_frozen_spells,
        repair_series,
    ],
)
def test_non_skewed_vehicles_are_scanned_and_shuffled_once(snapshots, compute):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(compute(snapshots)), re.MULTILINE
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [name for name in operators if "Join" in name or "Python" in name]


def test_scan_is_repartitioned_only_when_configured(spark, data_root, configure):
    snapshots = read_snapshots(spark, str(data_root / "sf0.1"))
    assert "Exchange" not in get_physical_plan(get_counter_readings(snapshots))
    configure(PARSE_TASKS_SETTING, 5)
    assert "RoundRobinPartitioning(5)" in get_physical_plan(
        get_counter_readings(snapshots)
    )


def test_skewed_plate_filter_is_pushed_down(snapshots, configure):
    plate, _ = snapshots.groupBy("targa_hmac").count().orderBy(desc("count")).first()
    configure(CHUNK_ROWS_SETTING, 100)
    df = snapshots.where(
        (col("targa_hmac") == plate) | (dayofmonth("di_datafile") == 1)
    )
    _, skewed_df = find_skewed_keys(df, VEHICLE_KEY).split(snapshots)
    assert plate in detail(get_physical_plan(skewed_df), "PushedFilters")


def test_cleaning_parses_each_field_once_and_never_shuffles(snapshots):
    plan = get_physical_plan(get_counter_readings(snapshots))
    assert plan.count("RLIKE") == len(PARSED_DATES) + len(COUNTERS)
    assert "Exchange" not in plan


def test_revocation_filter_is_pushed_down(snapshots):
    assert "IsNotNull(data_revoca)" in detail(
        get_physical_plan(group_episodes(snapshots)), "PushedFilters"
    )


def test_unused_columns_are_pruned(snapshots):
    assert "a1_e" not in detail(
        get_physical_plan(valid_snapshots(snapshots).select(*TERM_KEY)), "ReadSchema"
    )
    read_schema = detail(get_physical_plan(vehicle_days(snapshots)), "ReadSchema")
    assert not re.search("targa:|tsp|data_revoca|soglia|di_week", read_schema)
