from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, translate, when

from boxledger.llm.jobs import (
    fit_corpus_quality_model,
    document_quality,
    is_held_out,
    read_corpus_table,
)
from boxledger.llm.line_crf import LineCrf, negative_log_likelihood
from boxledger.llm.line_features import FEATURES, extract_line_features
from boxledger.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    line_marginals,
    with_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_documents_with_ids,
    prose,
)

OFFSETS = np.array([0, 1, 6, 8])
LABEL_SCHEMA = "doc_id long, quality int"


def junk(count: int, seed: int) -> str:
    """Generate low-quality text by inserting symbols between words."""
    return prose(count, seed).replace(" ", "$$$ ")


def test_marginals_match_brute_force_enumeration():
    sample_normal = np.random.default_rng(1).normal
    model = LineCrf(sample_normal(size=(3, 3)), sample_normal(size=(2, 2)))
    features = sample_normal(size=(8, 3))
    expected = []
    for start, end in pairwise(OFFSETS):
        padded = np.pad(features[start:end], ((1, 1), (0, 0)), "edge") @ model.weights
        emission_scores = padded[1:-1, 0] + padded[:-2, 1] + padded[2:, 2]
        labellings = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = model.transitions[
            labellings[:, :-1], labellings[:, 1:]
        ].sum(axis=1)
        weights = np.exp(labellings @ emission_scores + transition_scores)
        expected.extend(weights @ labellings / weights.sum())
    assert model.marginals(features, OFFSETS) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    sample_normal = np.random.default_rng(2).normal
    point = sample_normal(size=13)
    batch = (sample_normal(size=(8, 3)), OFFSETS, np.array([1, 0, 0, 1, 1, 0, 1, 1]))

    def loss(parameters: np.ndarray) -> float:
        return negative_log_likelihood(parameters, *batch)[0]

    numerical_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(13) * 1e-6
    ]
    assert negative_log_likelihood(point, *batch)[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_line_features_on_known_example():
    features, lengths, offsets = extract_line_features(
        pa.array(["Éa go go go. \n\n12 #", "", "x\nx"])
    )
    columns = dict(zip(FEATURES, features.T))
    assert (list(lengths), list(offsets)) == ([12, 0, 4, 0, 1, 1], [0, 3, 4, 6])
    assert columns["capitals"] ** 2 == pytest.approx([1 / 12, 0, 0, 0, 0, 0])
    assert columns["symbols"] ** 2 == pytest.approx([0, 0, 1 / 4, 0, 0, 0])
    assert columns["stuttered_words"] == pytest.approx([1 / 4, 0, 0, 0, 0, 0])
    assert columns["stops"] ** 2 == pytest.approx([1 / 12, 0, 0, 0, 0, 0])
    assert list(columns["repeats_a_line"]) == [0, 0, 0, 0, 1, 1]


@pytest.fixture(scope="module")
def model(spark):
    texts = [(prose if n % 3 else junk)(10 * (n % 17 + 1), n) for n in range(300)]
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (1, 0),
        (2, None),
        (4, 7),
        (300, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)
    return fit_quality_model(
        documents(spark, [*texts, None]), labels_df, max_documents=250
    )


def test_score_is_fraction_of_text_in_good_lines(spark, model):
    good, bad = prose(120, 1000), junk(90, 1001)
    scored_df = with_quality(documents(spark, [good, bad, f"{good}\n{bad}"]), model)
    assert collect_by_id(scored_df, "score") == pytest.approx(
        [1, 0, len(good) / len(good + bad)], abs=0.05
    )
    marginals = collect_by_id(
        scored_df.withColumn("lines", line_marginals(spark, model, "text")), "lines"
    )
    assert [round(marginal) for marginal in marginals[2]] == [1, 1, 1, 1, 0, 0, 0]


def test_edge_case_texts_and_rows(spark, model):
    scores = collect_by_id(
        with_quality(documents(spark, [*EDGE_CASE_TEXTS, prose(150_000, 1)]), model),
        "score",
    )
    assert scores[:3] == [0, 0, 0] and scores[-1] > 0.9
    assert all(0 <= score <= 1 for score in scores)

    good = prose(50, 7)
    docs_df = make_documents_with_ids(
        spark, [(None, good), (1, good), (1, good), (2, junk(50, 7)), (3, None)]
    )
    filtered = drop_low_quality(docs_df.withColumn("score", lit(-1)), model).collect()
    assert filtered == [(None, good, -1), (1, good, -1), (1, good, -1)]


def test_empty_input(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_by_id(
        with_quality(documents(spark, ["a\nb"]), untrained_model), "score"
    ) == [0.5]
    assert with_quality(documents(spark, []), untrained_model).isEmpty()


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    predictions_df = (
        document_quality(spark, data_dir).where("held_out").join(labels_df, "doc_id")
    )
    acceptance_rates = dict(
        predictions_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.05


def test_predictions_are_robust_to_removing_line_breaks(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    model = fit_corpus_quality_model(spark, data_dir)
    scored_df = with_quality(read_corpus_table(spark, data_dir, "documents"), model)
    single_line_df = scored_df.select("score", translate("text", "\n", " ")).toDF(
        "own", "text"
    )
    same_prediction = (col("own") >= 0.3) == (col("score") >= 0.3)
    assert (
        with_quality(single_line_df, model)
        .agg(avg(same_prediction.cast("int")))
        .first()[0]
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    baseline_model, flipped_model = (
        fit_corpus_quality_model(spark, path) for path in (sample_dir, str(tmp_path))
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)
