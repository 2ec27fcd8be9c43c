"""Test that the quality classifier matches regularized discriminant analysis and is accurate on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagetide.llm import queries
from pagetide.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    statistics,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, generate_text
from tests.support import collect_sorted_rows, sample_folder

LABEL_SCHEMA = pa.schema({"doc_id": pa.int32(), "quality": pa.int32()})
# Every third text is corrupted on purpose.
TEXTS = [
    generate_text(seed, 40 + seed).replace(" ", "$$ " if seed % 3 == 0 else " ")
    for seed in range(90)
]
LABELS = [(seed, int(seed % 3 > 0)) for seed in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 0), (1, None), (2, 7), (500, 0)]
    return fit_quality(
        frame(spark, enumerate(TEXTS)),
        frame(spark, LABELS * 2 + invalid_labels, LABEL_SCHEMA),
        0.25,
        0.5,
    )


def test_scores_match_reference_formula(model):
    features = np.array([statistics(text) for text in TEXTS])
    labels = np.array([label for _, label in LABELS])
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_covariance = np.average(covariances, axis=0, weights=np.bincount(labels))
    test_points = np.linspace(features[0], features[1], 400)

    def log_density(label):
        covariance = 0.5 * (
            0.75 * covariances[label] + 0.25 * pooled_covariance
        ) + 0.5 * np.diag(features.var(axis=0).clip(1e-6))
        offsets = test_points - features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
        )
        return (
            np.log(np.mean(labels == label))
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    expected = 1 / (1 + np.exp(log_density(0) - log_density(1)))
    assert ((0.1 < expected) & (expected < 0.9)).any()
    assert model.probabilities(test_points) == pytest.approx(expected, abs=1e-6)


def test_scoring_and_filtering_agree_on_edge_cases(odd, empty, model):
    scored_rows = score_quality(odd, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[2] == pytest.approx(scores[3])

    filtered_df = drop_low_quality(odd, model)
    assert (
        filtered_df.columns == odd.columns
        and filtered_df.count() == sum(row.predicted for row in scored_rows) >= 5
    )
    assert score_quality(empty, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "scores"),
    [([], [1, 1]), ([(0, 0)], [0, 0]), ([(0, 1), (0, 0), (1, 1)], [0, 1])],
    ids=["none", "bad", "one each"],
)
def test_handles_insufficient_labels(spark, labels, scores):
    docs = frame(spark, enumerate(TEXTS[:2]))
    scored_df = score_quality(
        docs, fit_quality(docs, frame(spark, labels, LABEL_SCHEMA))
    )
    assert [score for _, score, _ in collect_sorted_rows(scored_df)] == pytest.approx(
        scores, abs=1e-6
    )


@pytest.mark.samples
def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    labels = pq.read_table(f"{sample_folder('sf0.1')}/labels.parquet").to_pandas()
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels.doc_id]
    )
    labels.assign(quality=labels.quality ^ is_held_out.astype("int32")).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{sample_folder('sf0.1')}/documents.parquet"
    )

    results, flipped_label_results = (
        queries.quality_scores(spark, folder)
        .toPandas()
        .merge(labels)
        .sort_values("doc_id")
        for folder in (sample_folder("sf0.1"), str(tmp_path))
    )
    assert list(results.score) == pytest.approx(list(flipped_label_results.score))
    assert set(results.doc_id[results.held_out]) == set(labels.doc_id[is_held_out])
    is_correct = (results.predicted == results.quality)[results.held_out]
    assert (is_correct.groupby(results.quality).mean() >= 0.97).all()
