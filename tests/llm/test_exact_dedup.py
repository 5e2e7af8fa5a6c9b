"""Tests for exact deduplication, covering the reference SQL and each candidate refinement step."""

from duebook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from duebook.llm.jobs import exact_copy_groups
from tests.compare import assert_tables_equal, collect_columns, run_reference_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_from_texts,
    make_edge_case_documents,
    collect_edge_case_results,
)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_tables_equal(
        exact_copy_groups(spark, corpus_dir),
        run_reference_sql("exact_copy_groups", corpus_dir),
    )


def test_distinguishes_texts_by_length_prefix_or_last_character(unbroadcast):
    hot_key_texts = ["a\tb", "a \r\n b", "a b"] * 200
    texts = [
        "alone",
        "ab ",
        " ab",
        "a\xa0b",
        *(LONG_TEXT + suffix for suffix in "xyx"),
        *hot_key_texts,
    ]
    result = find_exact_duplicates(
        make_documents_from_texts(unbroadcast, texts).repartition(4)
    )
    assert collect_columns(result, "doc_id", "keep_id", "group_size", "kept") == [
        *((doc_id, doc_id, 1, True) for doc_id in range(4)),
        *((4, 4, 2, True), (5, 5, 1, True), (6, 4, 2, False)),
        *((doc_id, 7, 600, doc_id == 7) for doc_id in range(7, 607)),
    ]


def test_handles_edge_case_rows(spark):
    rows = collect_edge_case_results(
        find_exact_duplicates(make_edge_case_documents(spark)), replaced=["kept"]
    )
    groups = [(row["keep_id"], row["group_size"]) for row in rows[:9]]
    assert groups == [
        (1, 3),
        (1, 3),
        (1, 1),
        (2, 3),
        (2, 3),
        (4, 1),
        (1, 3),
        (None, 1),
        (2, 3),
    ]
    assert [row["place"] for row in rows if not row["kept"]] == [1, 4, 6, 8]


def test_dropping_duplicates_leaves_retained_rows_unchanged(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [row for row in enumerate(EDGE_CASE_TEXTS) if row[0] not in (1, 4, 6, 8)]
    assert collect_columns(deduplicated, "place", "text") == expected


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_from_texts(spark, [])).isEmpty()
