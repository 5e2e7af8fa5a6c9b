"""Tests for the additive model on known functions and the quality classifier on held-out labels."""

import zlib

import numpy as np
import pytest

from duebook.llm.additive_model import AdditiveModel
from duebook.llm.jobs import train_and_classify_quality, quality_scores
from duebook.llm.quality_classifier import QualityClassifier
from tests.books import make_df
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_low_quality_text,
    make_documents_from_texts,
    make_edge_case_documents,
    collect_edge_case_results,
    make_prose,
    read_parquet_records,
)

LABEL_SCHEMA = "doc_id BIGINT, quality INT"
TEXTS = [*map(make_prose, range(60)), *map(make_low_quality_text, range(30))]
LABEL_ROWS = [(doc_id, int(doc_id < 60)) for doc_id in range(90)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).integers(0, 8, (6000, 5)).astype(float)
    labels = ((features[:, 1] > 3) ^ (features[:, 3] > 3)).astype(float)

    def compute_accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = AdditiveModel.fit(features[:4000], labels[:4000], pairs=1)
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.99
    )
    assert (
        compute_accuracy(AdditiveModel.fit(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )


def test_probabilities_match_nonlinear_additive_function():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 3))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1 - np.sin(2 * features[:, 1])))
    model = AdditiveModel.fit(
        features, (rng.random(len(features)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.04


def test_per_class_recall_on_held_out_documents(spark, corpus_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(quality_scores(spark, corpus_dir))
    }
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows_by_id.values())
    labels = [
        label
        for label in read_parquet_records(corpus_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    for quality in (0, 1):
        class_rows = [
            rows_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        assert np.mean([row["predicted"] == quality for row in class_rows]) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    def train_and_score(
        name: str, label_rows: list[tuple], partitions: int
    ) -> list[float]:
        make_df(spark, LABEL_SCHEMA, label_rows).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        docs = make_documents_from_texts(spark, TEXTS).repartition(partitions)
        return [
            row["score"]
            for row in collect_sorted_by_id(
                train_and_classify_quality(spark, docs, tmp_path / name)
            )
        ]

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in LABEL_ROWS
    ]
    assert train_and_score("true", LABEL_ROWS, 1) == train_and_score(
        "flipped", flipped_labels, 3
    )


def test_handles_edge_case_documents_and_labels(spark):
    labels = make_df(
        spark, LABEL_SCHEMA, [*LABEL_ROWS, (0, 0), (1, None), (None, 0), (999, 0)]
    )
    classifier = QualityClassifier.fit(
        make_documents_from_texts(spark, TEXTS), labels, max_documents=70
    )
    assert len(classifier.model.terms[1].table) <= 70
    rows = collect_edge_case_results(
        classifier.classify(make_edge_case_documents(spark)), replaced=["score"]
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert rows[0]["score"] == rows[1]["score"] > 0.5
    assert rows[3]["score"] == rows[4]["score"] == rows[5]["score"]
    assert classifier.classify(make_documents_from_texts(spark, [])).isEmpty()


@pytest.mark.parametrize("marks, predicted", [([], 1), ([(1, 0), (2, 0), (10, 0)], 0)])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, marks, predicted):
    docs = make_edge_case_documents(spark)
    scored_df = QualityClassifier.fit(
        docs, make_df(spark, LABEL_SCHEMA, marks)
    ).classify(docs)
    assert {row["predicted"] for row in collect_sorted_by_id(scored_df)} == {predicted}
