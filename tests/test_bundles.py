"""Tests that batching rows with equal dates for the lifecycle rules matches row-by-row results."""

import pytest
from boxledger.plans.distance import apply_per_vehicle
from boxledger.plans.revocations import settle, settle_readings
from tests.builders import day, make_dataframe, make_snapshot


def settle_with_rules(rules, snapshots_df):
    return apply_per_vehicle(
        snapshots_df, lambda *args: settle_readings(*args, rules), "data_revoca"
    )


@pytest.mark.parametrize(("days", "ruled_rows"), [(300, 4), (2500, 8)])
def test_rules_process_two_rows_per_run_of_equal_dates(spark, days, ruled_rows):
    row_counts = []

    def count_and_settle(df):
        row_counts.append(df.count())
        return settle(df)

    rows = [
        make_snapshot(offset, min(offset, 99), revoked=100 if offset >= 100 else None)
        for offset in range(days)
    ]
    result = settle_with_rules(
        count_and_settle, make_dataframe(spark, rows, "box_snapshots")
    ).collect()
    assert row_counts == [ruled_rows]
    assert sorted(
        (row.di_datafile, row.km_tot_cumulati, row.data_revoca) for row in result
    ) == [
        (day(offset), min(offset, 99), day(100) if offset == 100 else None)
        for offset in range(days)
    ]
