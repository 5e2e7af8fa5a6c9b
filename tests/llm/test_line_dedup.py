"""Tests for boilerplate removal: reference SQL parity, threshold cases and both join strategies."""

import pytest

from duebook.llm.jobs import documents_without_boilerplate
from duebook.llm.line_dedup import remove_boilerplate, find_frequent_lines
from tests.compare import assert_tables_equal, collect_columns, run_reference_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    make_prose,
)

parametrize_join_strategy = pytest.mark.parametrize(
    "most", [1000, -1], ids=["broadcast", "join"]
)


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_reference_sql("documents_without_boilerplate", corpus_dir)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_tables_equal(documents_without_boilerplate(spark, corpus_dir), expected)


def test_uses_exact_counts_near_threshold(unbroadcast):
    site_counts = ", ".join(map(str, [1000, *range(2995, 3006), 6000]))
    text_expr = f"concat_ws('\n', filter(array({site_counts}), n -> id < n)::array<string>) AS text"
    docs = unbroadcast.range(6000, numPartitions=5).selectExpr(
        "id AS source", text_expr
    )
    *near_threshold, (estimate, is_exact) = collect_columns(
        find_frequent_lines(docs, min_sites=3000), "sites", "exact"
    )
    assert near_threshold == [(num_sites, True) for num_sites in range(3000, 3006)]
    assert estimate == pytest.approx(6000, rel=0.15) and not is_exact


@parametrize_join_strategy
def test_removes_lines_by_distinct_sites_not_occurrences(unbroadcast, most):
    rows = [
        (1, "Accept cookies\nfirst\n\n  Accept cookies\r\ntwo sites\n", "en", "a"),
        (2, "Accept cookies", "en", "b"),
        (
            3,
            "two sites\n\n" + "Accept cookies\n" * 50_000 + "accept cookies",
            "en",
            None,
        ),
        *[(4, "our own motto", "en", "a")] * 50,
    ]
    cleaned_df = remove_boilerplate(
        make_documents(unbroadcast, rows), 3, most_broadcast_lines=most
    )
    assert collect_columns(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == [
        (1, "first\n\ntwo sites\n", 6, 2),
        (2, "", 1, 1),
        (3, "two sites\n\naccept cookies", 50_003, 50_000),
        *[(4, "our own motto", 1, 0)] * 50,
    ]


def test_default_threshold_is_five_sites(spark):
    rows = [
        (i, "All rights reserved.\non four sites", "en", f"site{i}") for i in range(4)
    ]
    rows.append((4, "All rights reserved.\non one site", "en", "site4"))
    cleaned_rows = collect_sorted_by_id(remove_boilerplate(make_documents(spark, rows)))
    assert [row["text"] for row in cleaned_rows] == ["on four sites"] * 4 + [
        "on one site"
    ]


def test_spare_copies_keeps_duplicate_articles_and_removes_notices(spark):
    texts = [f"{make_prose(1)}\nAccept cookies", "Hi\nAccept cookies"]
    rows = [
        (i, f"{site}\n{text}", "en", site)
        for i, text in enumerate(texts)
        for site in "ab"
    ]
    cleaned_df = remove_boilerplate(
        make_documents(spark, rows), min_sites=2, spare_copies=True
    )
    articles = [(0, f"{site}\n{make_prose(1)}") for site in "ab"]
    assert collect_columns(cleaned_df, "doc_id", "text") == [
        *articles,
        (1, "a"),
        (1, "b"),
    ]


@parametrize_join_strategy
def test_duplicate_documents_count_as_one_site(unbroadcast, most):
    motto_pages = [(f"{make_prose(seed)}\nour own motto", "a") for seed in range(4)]
    motto_pages += [(motto_pages[0][0], site) for site in "bc"]
    duplicates = [(make_prose(seed), site) for seed in range(4, 7) for site in "abc"]
    duplicates += [
        (make_prose(7).replace(". ", f" {site}. ", 6), site) for site in "abc"
    ]
    pages = [
        *motto_pages,
        *((f"{text}\nAccept cookies", site) for text, site in duplicates),
    ]
    docs = make_documents(
        unbroadcast, [(None, text, "en", site) for text, site in pages]
    )
    cleaned_df = remove_boilerplate(
        docs, min_sites=3, spare_copies=True, most_broadcast_lines=most
    )
    assert sorted(collect_columns(cleaned_df, "text", "source")) == sorted(
        [*motto_pages, *duplicates]
    )


@parametrize_join_strategy
def test_handles_edge_cases_and_empty_input(spark, most):
    docs = make_edge_case_documents(spark)
    rows = collect_edge_case_results(
        remove_boilerplate(docs, min_sites=2, most_broadcast_lines=most)
    )
    assert [row["text"] for row in rows] == EDGE_CASE_TEXTS
    assert [row["n_lines"] for row in rows[2:6]] == [3, 0, 0, 2]
    stripped_rows = collect_sorted_by_id(
        remove_boilerplate(docs, min_sites=1, most_broadcast_lines=most)
    )
    assert [row["text"] for row in stripped_rows[2:7]] == [
        "",
        None,
        "",
        EDGE_CASE_TEXTS[5],
        "",
    ]
    assert remove_boilerplate(
        make_documents(spark, []), most_broadcast_lines=most
    ).isEmpty()
