"""Tests for language identification: finite-difference gradient checks and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from duebook.llm.byte_network import ByteNetwork
from duebook.llm.jobs import document_languages
from duebook.llm.language_id import LanguageIdentifier
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    make_documents_from_texts,
    make_edge_case_documents,
    collect_edge_case_results,
    make_prose,
    read_parquet_records,
)


def make_greek_text(seed: int, num_words: int = 60) -> str:
    """Generate text of random five-letter words in the Greek alphabet."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("αβγδεκλμνοσ", k=5)) for _ in range(num_words))


LABELLED_ROWS = [
    (n, make_prose(n), "en") if n % 10 else (n, make_greek_text(n), "el")
    for n in range(100)
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        make_documents(spark, LABELLED_ROWS), max_documents=16, steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = vars(ByteNetwork.random(3, rng))
    network = ByteNetwork(
        **{name: values.astype(float) for name, values in weights.items()}
    )
    windows = rng.integers(0, 256, (6, 20))
    labels = np.array([0, 1, 2, 0, 1, 2])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        vars(network)[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    pairs = list(
        zip(
            collect_sorted_by_id(document_languages(spark, corpus_dir)),
            read_parquet_records(corpus_dir, "documents"),
        )
    )
    for row, doc in pairs:
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
    is_correct = [
        row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_prediction_uses_full_text_not_just_prefix(spark, identifier):
    texts = [
        f"{make_prose(1, 2000)} {make_greek_text(1, 4000)}",
        f"{make_greek_text(1, 300)} {make_prose(1, 2000)}",
    ]
    rows = collect_sorted_by_id(
        identifier.identify(make_documents_from_texts(spark, texts))
    )
    assert [row["lang_pred"] for row in rows] == ["el", "en"]
    assert all(0.6 < row["score"] < 0.9 for row in rows)


def test_training_is_independent_of_partitioning(spark, identifier):
    repartitioned_df = make_documents(spark, LABELLED_ROWS[::-1]).repartition(5)
    retrained = LanguageIdentifier.fit(repartitioned_df, max_documents=16, steps=60)
    assert np.array_equal(retrained.network.filters, identifier.network.filters)


def test_handles_edge_cases(spark, identifier):
    rows = collect_edge_case_results(
        identifier.identify(make_edge_case_documents(spark)), replaced=["score"]
    )
    undetermined = [
        (row["place"], row["score"]) for row in rows if row["lang_pred"] == "und"
    ]
    assert undetermined == [(position, 0) for position in (3, 4, 5, 8, 12)]
    assert rows[0]["score"] == rows[1]["score"] and rows[-1]["lang_pred"] == "en"
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert LanguageIdentifier.fit(
        make_edge_case_documents(spark), steps=2
    ).languages == ["el", "en", "fr"]


def test_fit_and_identify_handle_empty_input(spark, identifier):
    untrained = LanguageIdentifier.fit(make_documents_from_texts(spark, []))
    assert (
        untrained.identify(make_documents_from_texts(spark, [make_prose(1)]))
        .first()
        .lang_pred
        == "und"
    )
    assert identifier.identify(make_documents_from_texts(spark, [])).isEmpty()
