"""Tests for suffix sorting, anchors and substring deduplication against brute force."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm.anchors import split_into_chunks
from duebook.llm.jobs import repeated_passages
from duebook.llm.substring_dedup import remove_repeated_passages
from duebook.llm.suffix_sort import sort_suffixes
from tests.compare import to_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_from_texts,
    make_edge_case_documents,
    collect_edge_case_results,
    make_prose,
    read_parquet_records,
)


def extract_dedup_results(rows: list[dict]) -> list[tuple]:
    return [
        ([tuple(span.values()) for span in row["removed"]], row["kept"]) for row in rows
    ]


@pytest.mark.parametrize("depth", [8, 13, 32, 100])
@pytest.mark.parametrize("rare", [0.02, 0.5])
def test_sorts_suffixes_within_buckets_and_flags_ties(depth, rare):
    rng = np.random.default_rng(0)
    data = rng.choice(
        np.array([7, 0, 255], np.uint8), 3000, p=[1 - rare, rare / 2, rare / 2]
    )
    starts = rng.permutation(2900)
    bucket_sizes = np.array([1, 2, 2, 95, 2800])
    order, ties = sort_suffixes(data, starts, bucket_sizes, depth)
    buckets = (
        np.split(values, np.cumsum(bucket_sizes)[:-1])
        for values in (starts, order, ties)
    )
    for input_starts, sorted_starts, tie_flags in zip(*buckets):
        windows = [data[start : start + depth].tobytes() for start in sorted_starts]
        assert sorted(sorted_starts) == sorted(input_starts) and windows == sorted(
            windows
        )
        assert list(tie_flags) == [
            previous == current for previous, current in zip([None, *windows], windows)
        ]


@pytest.mark.parametrize("anchor", [8, 19, 20])
def test_chunks_cover_each_window_once_and_equal_windows_share_anchor(anchor):
    rng = random.Random(anchor)
    texts = [
        bytes(rng.choices(b"aaab", k=rng.choice([0, 19, 20, 21, 900])))
        for _ in range(400)
    ]
    texts += [b"abc" * 100, b"c" * 50, b"c" * 50]
    chunks = pa.table(split_into_chunks(pa.array(texts), 20, anchor))
    anchor_by_window = {}
    positions = []
    for chunk in chunks.to_pylist():
        for offset in range(
            chunk["start"], chunk["start"] + chunk["windows"] * chunk["repeats"]
        ):
            window = texts[chunk["owner"]][offset : offset + 20]
            assert (
                anchor_by_window.setdefault(window, chunk["anchor"]) == chunk["anchor"]
            )
            positions.append((chunk["owner"], offset))
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 19)
    ]


def test_duplicate_span_boundaries(spark):
    at_threshold, below_threshold, split_passage = (
        make_prose(seed)[:size] for seed, size in [(1, 200), (2, 199), (3, 300)]
    )
    texts = [
        f"<{at_threshold}>{below_threshold}(",
        f"[{at_threshold}]{below_threshold})",
        split_passage,
        split_passage[:150],
        split_passage[150:],
    ]
    texts += ["x" * 200, "y" * 201, "é" + "z" * 199 + "1", "©" + "z" * 199 + "2"]
    actual = extract_dedup_results(
        collect_sorted_by_id(
            remove_repeated_passages(make_documents_from_texts(spark, texts))
        )
    )
    assert actual == plain.remove_duplicate_substrings(texts, 200)
    assert [spans for spans, _ in actual[1:7]] == [
        [(1, 201)],
        [],
        [],
        [],
        [],
        [(0, 201)],
    ]
    assert actual[7][1] == b"\xc31"


def test_splits_oversized_buckets_without_missing_duplicates(unbroadcast):
    rng, passage = random.Random(0), make_prose(1, 30)

    def make_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(30)))

    texts = [
        make_noise() + passage[: rng.choice([25, 39, 200])] + make_noise()
        for _ in range(300)
    ]
    texts += [
        *[make_prose(2)] * 150,
        *("ab" * rng.randrange(40) + make_noise() for _ in range(30)),
    ]
    docs = make_documents_from_texts(unbroadcast, texts).repartition(4)
    cleaned_df = remove_repeated_passages(docs, min_bytes=40, largest_bucket=3)
    assert extract_dedup_results(
        collect_sorted_by_id(cleaned_df)
    ) == plain.remove_duplicate_substrings(texts, 40)


def test_handles_edge_cases_and_empty_input(spark):
    cleaned_df = remove_repeated_passages(make_edge_case_documents(spark))
    rows = collect_edge_case_results(cleaned_df, replaced=["removed", "kept"])
    assert extract_dedup_results(rows) == plain.remove_duplicate_substrings(
        EDGE_CASE_TEXTS, 200
    )
    assert remove_repeated_passages(make_documents_from_texts(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_book):
    docs = read_parquet_records(small_book, "documents")
    expected = []
    for doc, (spans, retained_bytes) in zip(
        docs, plain.remove_duplicate_substrings([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        digest = sha256(retained_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(retained_bytes), len(spans), digest)
        )
    assert to_sorted_tuples(repeated_passages(spark, small_book)) == expected
