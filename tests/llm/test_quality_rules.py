"""Tests for text statistics against a Python reference and the label model against known accuracies."""

import random

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.jobs import rule_quality_labels
from duebook.llm.quality_rules import RULES, LabelModel, Rule, classify_by_rules
from duebook.llm.text_statistics import compute_statistics
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_low_quality_text,
    make_documents_from_texts,
    make_edge_case_documents,
    collect_edge_case_results,
    make_prose,
    read_parquet_records,
)

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def extract_base_statistics(rows: list[dict]) -> list[tuple]:
    return [tuple(row[name] for name in BASE_STAT_COLUMNS) for row in rows]


def test_statistics_match_hand_computed_values():
    stats = compute_statistics(pa.array(["The cat sat.\n\nThe cat sat.\nBUY 4$ é!"]))
    assert {name: values.item() for name, values in stats.items()} == {
        "n_words": 9,
        "word_chars": 27,
        "n_symbols": 1,
        "n_dup_lines": 1,
        "n_repeat_words": 6,
        "n_lines": 3,
        "n_ended_lines": 3,
        "n_distinct_words": 6,
        "n_top_word": 2,
        "n_stop_words": 2,
        "n_letter_words": 8,
        "n_upper_words": 1,
        "n_digit_words": 1,
        "n_full_stops": 2,
        "n_exclamations": 1,
    }


def test_repeats_are_not_counted_across_documents():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aa#é  \n\r\xa0", k=rng.randrange(25))) for _ in range(3000)
    ]
    stats = compute_statistics(pa.array(texts)[5:])
    actual = list(zip(*(stats[name].tolist() for name in BASE_STAT_COLUMNS)))
    assert actual == [plain.compute_base_statistics(text) for text in texts[5:]]


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    true_labels = np.where(rng.random(30_000) < 0.7, 1, -1)
    votes = {
        f"v{i}": np.where(
            rng.random(len(true_labels)) < accuracy, true_labels, -true_labels
        )
        * (rng.random(len(true_labels)) < 0.8)
        for i, accuracy in enumerate(accuracies)
    }
    stats_df = spark.createDataFrame(
        pa.table({**votes, "n_words": np.full(len(true_labels), 100)})
    )
    model = LabelModel.fit(
        stats_df, [Rule(name, f"{name} = 1", f"{name} = -1") for name in votes]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)
    with pytest.raises(ValueError, match="12 rules"):
        LabelModel.fit(stats_df, RULES * 2)


def test_single_negative_vote_does_not_reject_document(spark):
    unpunctuated_texts = [
        make_prose(seed).replace(".\n", "\n") + " ba" for seed in range(20)
    ]
    texts = [
        *unpunctuated_texts,
        *map(make_prose, range(20, 200)),
        *map(make_low_quality_text, range(45)),
    ]
    rows = collect_sorted_by_id(
        classify_by_rules(make_documents_from_texts(spark, texts))
    )
    assert all(row["votes"]["line_ends"] == -1 for row in rows[:20])
    assert [row["kept"] for row in rows] == [True] * 200 + [False] * 45


def test_base_rules_at_threshold_boundaries(spark):
    repeated_passage = " ".join(f"r{i}" for i in range(25))
    texts = [make_prose(1, 49), make_prose(1, 50)]
    texts += [
        f"{repeated_passage} {make_prose(2, num_words)} {repeated_passage}"
        for num_words in (50, 49)
    ]
    rows = collect_sorted_by_id(
        classify_by_rules(make_documents_from_texts(spark, texts))
    )
    assert [row["base_failed"] for row in rows] == [True, False, False, True]
    assert not (rows[0]["kept"] or rows[3]["kept"])


def test_handles_edge_cases_and_empty_input(spark):
    rows = collect_edge_case_results(
        classify_by_rules(make_edge_case_documents(spark)), replaced=["kept", "n_words"]
    )
    assert extract_base_statistics(rows) == [
        plain.compute_base_statistics(text) for text in EDGE_CASE_TEXTS
    ]
    assert [row["place"] for row in rows if row["kept"]] == [0, 1, 2, 6, 7, 14]
    assert set(rows[3]["votes"].values()) == {0}
    assert classify_by_rules(make_documents_from_texts(spark, [])).isEmpty()


def test_predictions_match_unseen_labels(spark, corpus_dir):
    rows = collect_sorted_by_id(rule_quality_labels(spark, corpus_dir))
    docs = read_parquet_records(corpus_dir, "documents")
    assert extract_base_statistics(rows) == [
        plain.compute_base_statistics(doc["text"]) for doc in docs
    ]
    predictions = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    labels = [
        label
        for label in read_parquet_records(corpus_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[label["doc_id"]] == label["quality"] for label in labels])
        > 0.99
    )
