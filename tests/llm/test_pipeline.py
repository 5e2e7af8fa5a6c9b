"""Tests for the corpus pipeline, validating each stage's output against its own input."""

from collections import Counter

import pytest

import corpus_pipeline
from duebook.llm.jobs import DOCUMENT_COLUMNS, TOKENIZER_FILE
from duebook.storage import materialize
from tests.books import make_df
from tests.compare import assert_tables_equal
from tests.llm import plain
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    make_low_quality_text,
    make_edge_case_documents,
    make_prose,
)
from tests.llm.test_tokenization import run_reference_tokenizer

NOTICE = "The use of this site is free for all."
CLEAN = range(60)
JUNK = range(60, 90)
COPIES = range(90, 105)
TEXTS = [
    *(f"{make_prose(doc_id)}\n{NOTICE}" for doc_id in CLEAN),
    *map(make_low_quality_text, JUNK),
    *(f"{make_prose(99, 3000)} {doc_id}." for doc_id in COPIES),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en", f"site{i % 12}", len(text)) for i, text in enumerate(TEXTS)]
    make_documents(spark, rows).write.parquet(f"{corpus_path}/documents.parquet")
    label_rows = [(i, int(i not in JUNK)) for i in range(len(TEXTS))]
    make_df(spark, "doc_id BIGINT, quality INT", label_rows).write.parquet(
        f"{corpus_path}/labels.parquet"
    )
    return str(corpus_path)


def run_stages_separately(spark, docs, data_dir: str) -> list:
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, data_dir)))
    assert all(tuple(output.columns) == DOCUMENT_COLUMNS for output in outputs[:-1])
    return outputs


def test_each_stage_produces_expected_output(spark, data_dir):
    outputs = run_stages_separately(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    filtered, stripped, deduplicated, mixed, tokenized = map(
        collect_sorted_by_id, outputs
    )
    assert [doc["doc_id"] for doc in filtered] == [*CLEAN, *COPIES]

    assert [doc["text"] for doc in stripped] == [
        *map(make_prose, CLEAN),
        *TEXTS[COPIES.start :],
    ]
    assert all(doc["n_chars"] == len(doc["text"]) for doc in stripped)

    component_roots = plain.find_connected_components(
        [plain.compute_simhash(doc["text"]) for doc in stripped]
    )
    assert (
        deduplicated == [stripped[i] for i in sorted(set(component_roots))]
        and len(deduplicated) == len(CLEAN) + 1
    )

    copy_counts = Counter(doc["doc_id"] for doc in mixed)
    assert all(doc in deduplicated for doc in mixed)
    assert len(copy_counts) < len(deduplicated) and 1 < max(copy_counts.values()) <= 3

    expected = run_reference_tokenizer(TOKENIZER_FILE, [doc["text"] for doc in mixed])
    assert [doc["token_ids"] for doc in tokenized] == [ids for ids, _ in expected]
    assert_tables_equal(corpus_pipeline.run(spark, data_dir), outputs[-1])


def test_removes_footer_longer_than_document_body(spark, data_dir):
    footer = make_prose(99, 60).replace("\n", " ")
    bodies = [make_prose(seed, 20) for seed in range(12)]
    rows = [(i, f"{body}\n{footer}", "en", f"site{i}") for i, body in enumerate(bodies)]
    stripped = collect_sorted_by_id(
        corpus_pipeline.strip_boilerplate(spark, make_documents(spark, rows), data_dir)
    )
    assert [doc["text"] for doc in stripped] == bodies


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, tmp_path, name, stage):
    make_df(spark, "doc_id BIGINT, quality INT", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected_count = {
        "simhash_near_dedup": 10,
        "source_mixing": pytest.approx(28.5, abs=0.5),
    }.get(name, 15)
    assert (
        len(stage(spark, make_edge_case_documents(spark), str(tmp_path)).toArrow())
        == expected_count
    )


def test_empty_corpus_produces_empty_output(spark, data_dir):
    assert run_stages_separately(spark, make_documents(spark, []), data_dir)[
        -1
    ].isEmpty()
