"""Tests that the models are accurate on held-out data and free of data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, greatest, lit, when

from boxledger.functions.text import parse_date
from boxledger.models import forecast, inspections, profiles, renewals, revocations
from boxledger.models.training import TEST_START_DATE
from boxledger.schema import TERM_KEY, VEHICLE_KEY
from boxledger.sources.tables import read_snapshots, read_table
from tests.builders import (
    collect_column,
    day,
    make_dataframe,
    make_snapshot,
    write_tables,
)
from tests.comparison import run_statement


@pytest.fixture
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def collect_by_key(rows, key_cols, value_col: str) -> dict:
    values_by_key = {
        tuple(row[key] for key in key_cols): row[value_col] for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_genuine_revocations_score_higher(spark, large_dir):
    scored_pdf = revocations.false_revocation_model(spark, large_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert scored_pdf.p_genuine.between(0, 1).all()
    assert area_under_roc(test_pdf.genuine, test_pdf.p_genuine) >= 0.75


def test_tampering_model_outperforms_rule_baseline(spark, large_dir):
    scored_pdf = inspections.tampering_model(spark, large_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert scored_pdf.targa_hmac.is_unique and scored_pdf.p_tampered.between(0, 1).all()
    baseline_auc = area_under_roc(test_pdf.tampered, test_pdf.risk_score)
    model_auc = area_under_roc(test_pdf.tampered, test_pdf.p_tampered)
    assert 0.7 <= baseline_auc < model_auc and model_auc >= 0.75


def test_scores_every_claim_without_test_label_leakage(spark, messy_dir):
    tables = ("box_snapshots", "box_events", "revocation_reviews")
    snapshots_df, events_df, reviews_df = (
        read_table(spark, messy_dir, name) for name in tables
    )
    flipped_df = reviews_df.withColumn(
        "genuine", col("genuine") == (col("data_revoca") < TEST_START_DATE)
    )
    claim_key = ("targa_hmac", "data_revoca")
    before, after = (
        collect_by_key(
            revocations.score_claims(snapshots_df, events_df, labels_df).collect(),
            claim_key,
            "p_genuine",
        )
        for labels_df in (reviews_df, flipped_df)
    )
    reported_keys = {
        tuple(row[c] for c in claim_key)
        for row in run_statement("valid_snapshots", messy_dir)
    }
    assert before.keys() == {key for key in reported_keys if None not in key}
    assert after == before and len(set(before.values())) > 1


def test_uses_latest_non_null_label_and_default_score_for_single_class(spark, tmp_path):
    claim = {"targa_hmac": "car", "data_revoca": day(45)}
    labels = [(9, 50, False), (1, 60, False), (2, 60, True), (3, 70, None)]
    reviews = [
        dict(claim, review_id=n, reviewed_on=day(offset), genuine=label)
        for n, offset, label in labels
    ]
    rows = [make_snapshot(50, revoked=45), make_snapshot(60, revoked=0)]
    data_dir = write_tables(tmp_path, box_snapshots=rows, revocation_reviews=reviews)
    assert sorted(revocations.false_revocation_model(spark, data_dir).collect()) == [
        ("car", day(0), None, "unlabelled", 0.5),
        ("car", day(45), True, "train", 0.5),
    ]


def test_renewed_terms_score_higher(spark, large_dir):
    scored_pdf = renewals.renewal_model(spark, large_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert scored_pdf.p_renew.between(0, 1).all()
    assert area_under_roc(test_pdf.renewed, test_pdf.p_renew) >= 0.57


def test_renewal_features_exclude_data_from_final_month_onward(spark):
    def get_features(rows, records):
        registry_df = make_dataframe(spark, records, "vehicle_registry")
        features_df = renewals.build_renewal_features(
            make_dataframe(spark, rows), registry_df
        )
        return collect_column(features_df, "features", "data_attivazione")[0]

    rows = [make_snapshot(100, km=200), make_snapshot(335, km=700)]
    records = [
        {
            "record_id": 1,
            "targa_hmac": "car",
            "valid_from": day(335),
            "built_year": 2000,
        }
    ]
    later_rows = [
        make_snapshot(336, km=5000, revoked=300),
        make_snapshot(400, activated=366),
    ]
    later_record = {
        **records[0],
        "record_id": 2,
        "valid_from": day(336),
        "built_year": 1980,
    }
    assert get_features(rows + later_rows, [*records, later_record]) == get_features(
        rows, records
    )
    assert get_features(rows[:1], records) != get_features(rows, records)


def test_forecast_outperforms_linear_extrapolation(spark, large_dir):
    forecast_df = forecast.term_distance_forecast(spark, large_dir)
    term_days = datediff("data_fine_adesione", "data_attivazione")
    baseline_km = greatest("early_km", lit(0)) * term_days / col("early_days")
    forecast_pdf = forecast_df.withColumn("line", baseline_km).toPandas()
    assert (
        np.isfinite(forecast_pdf.forecast_km).all()
        and (forecast_pdf.forecast_km >= 0).all()
    )
    test_pdf = forecast_pdf[forecast_pdf.split == "test"]
    mae = test_pdf[["forecast_km", "line"]].sub(test_pdf.final_km, axis=0).abs().mean()
    assert mae.forecast_km < mae.line


def test_forecast_ignores_late_term_readings_outside_training_period(spark, messy_dir):
    snapshots_df = read_snapshots(spark, messy_dir)
    start, end = (
        parse_date(col(name)) for name in ("data_attivazione", "data_fine_adesione")
    )
    is_held_out = (datediff("di_datafile", start) > 120) & (end >= date(2024, 7, 1))
    perturbed_df = snapshots_df.withColumn(
        "a1_e", when(is_held_out, "77777").otherwise(col("a1_e"))
    )
    before, after = (
        collect_by_key(forecast.forecast_terms(df).collect(), TERM_KEY, "forecast_km")
        for df in (snapshots_df, perturbed_df)
    )
    assert after == pytest.approx(before, abs=0.01)


def test_forecast_falls_back_to_linear_extrapolation_without_training_data(spark):
    rows = [
        make_snapshot(29, km=1),
        make_snapshot(73, km=90),
        make_snapshot(73, km=100),
        make_snapshot(121, km=900),
    ]
    forecast_df = forecast.forecast_terms(make_dataframe(spark, rows)).drop(*TERM_KEY)
    assert forecast_df.collect() == [(73, 100, None, "open", 500)]


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster_ids = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[cluster_ids == n].mean(axis=0) for n in np.unique(cluster_ids)]
        )
    return squared_distances.min(axis=1).sum()


def test_profile_cost_is_close_to_best_of_ten_reference_k_means_fits(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    km_cols = [share_col.replace("share", "km") for share_col in profiles.SHARE_COLUMNS]
    ledger_pdf = pd.DataFrame(run_statement("ledger_rows", data_dir)).sort_values(
        "place"
    )
    terms_pdf = ledger_pdf.drop_duplicates(list(TERM_KEY), keep="last").set_index(
        list(VEHICLE_KEY)
    )[km_cols]
    totals_pdf = (
        terms_pdf.astype(float)
        .clip(lower=0)
        .groupby(list(VEHICLE_KEY), dropna=False)
        .sum()
    )
    expected_pdf = totals_pdf[totals_pdf.sum(axis=1) >= 100].reset_index()

    assignments_pdf = profiles.driving_profiles(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    vehicles_pdf = assignments_pdf.merge(expected_pdf, on=list(VEHICLE_KEY))
    assert len(vehicles_pdf) == len(assignments_pdf) == len(expected_pdf)
    points = vehicles_pdf[km_cols].div(vehicles_pdf.total_km, axis=0).to_numpy()
    assert points.sum(axis=1) == pytest.approx(1)
    centroids = np.array(
        [points[vehicles_pdf.profile == n].mean(axis=0) for n in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(vehicles_pdf.distance) == pytest.approx(
        distances[vehicles_pdf.index, vehicles_pdf.profile]
    )
    assert (distances.argmin(axis=1) == vehicles_pdf.profile).mean() >= 0.98
    assert (vehicles_pdf.distance**2).sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(10)
    )
    stored_means_df = spark.read.parquet(f"{tmp_path}/profile_means")
    assert collect_column(stored_means_df, "vehicles", "profile") == list(
        np.bincount(vehicles_pdf.profile)
    )


@pytest.mark.parametrize("mixes", [1, 3])
def test_each_distinct_point_gets_own_profile_when_fewer_than_k(spark, mixes):
    rows = [
        make_snapshot(
            km=100 * scale, a2_e=str(100 * scale * ratio), plate=f"car{ratio}-{scale}"
        )
        for ratio in range(mixes)
        for scale in (1, 3)
    ]
    assignments = profiles.profile_vehicles(
        make_dataframe(spark, [*rows, make_snapshot(km=99.99)])
    ).collect()
    assert sorted(row.profile for row in assignments) == sorted([*range(mixes)] * 2)
    assert [row.distance for row in assignments] == pytest.approx([0] * len(rows))
