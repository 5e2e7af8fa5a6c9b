"""Tests for SimHash fingerprints, Golay keys and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import golay
from duebook.llm.hamming_join import find_spanning_edges
from duebook.llm.jobs import near_duplicate_groups
from duebook.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.compare import to_sorted_tuples, collect_columns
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
from tests.metering import capture_metrics


def collect_links(spark, fingerprints: list[int], **options) -> list[tuple[int, int]]:
    """Return the distinct spanning edges as pairs of unsigned fingerprints."""
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), **options
    )
    return [
        (src % 2**64, dst % 2**64) for src, dst in to_sorted_tuples(edges_df.distinct())
    ]


def test_nearby_codewords_returns_all_within_four_bits():
    indices = np.arange(1 << golay.INDEX_BITS) << golay.CHECK_BITS
    codewords = indices | golay.syndromes(indices)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(0, 1 << golay.WORD_BITS, 500)
    expected = np.nonzero(np.bitwise_count(words[:, None] ^ codewords) <= 4)
    assert sorted(zip(*golay.nearby_codewords(words))) == sorted(zip(*expected))


def test_matches_all_pairs_within_hamming_distance_three_but_not_four(spark):
    rng = random.Random(0)
    bit_flips = [
        bits for distance in (1, 2, 3) for bits in combinations(range(64), distance)
    ]
    bit_flips += [rng.sample(range(64), 4) for _ in range(1000)]
    pairs = [
        (base := rng.getrandbits(64), base ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    edges = collect_links(
        spark, [fingerprint for pair in pairs for fingerprint in pair]
    )
    assert set(map(frozenset, edges)) == set(map(frozenset, pairs[:-1000]))


@pytest.mark.parametrize("max_distance, largest_bucket", [(3, 60), (1, 2048)])
def test_bucket_splitting_preserves_components_in_dense_cluster(
    spark, max_distance, largest_bucket
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    flip_masks = [1 << bit for bit in (*range(0, 63, 3), 63)]
    fingerprints = list(
        {centre ^ sum(rng.sample(flip_masks, rng.randint(0, 9))) for _ in range(1200)}
    )
    edges = collect_links(
        spark, fingerprints, max_distance=max_distance, largest_bucket=largest_bucket
    )
    components = {fingerprint: {i} for i, fingerprint in enumerate(fingerprints)}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update({fingerprints[i]: merged for i in merged})
    assert [
        min(components[fingerprint]) for fingerprint in fingerprints
    ] == plain.find_connected_components(fingerprints, max_distance)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        collect_links(spark, [0], max_distance=4)


def test_job_matches_brute_force(spark, corpus_dir):
    docs = read_parquet_records(corpus_dir, "documents")
    fingerprints = [plain.compute_simhash(doc["text"]) for doc in docs]
    assert to_sorted_tuples(near_duplicate_groups(spark, corpus_dir)) == [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
        for doc, fingerprint, root in zip(
            docs, fingerprints, plain.find_connected_components(fingerprints)
        )
    ]


def test_keeps_one_row_per_edit_chain_and_skewed_group(unbroadcast):
    edited_texts = [make_prose(1, 1500 + 3 * step) for step in range(30)]
    texts = [
        *edited_texts,
        *[make_prose(2), make_prose(2).upper()] * 100,
        make_prose(3),
    ]
    component_roots = plain.find_connected_components(
        [plain.compute_simhash(text) for text in texts]
    )
    assert len(set(component_roots)) < 15
    deduplicated_df = drop_near_duplicates(
        make_documents_from_texts(unbroadcast, texts).repartition(4)
    )
    assert collect_columns(deduplicated_df, "doc_id", "text") == [
        (i, texts[i]) for i in sorted(set(component_roots))
    ]


def test_exact_duplicates_do_not_cause_task_skew(spark):
    docs = spark.range(3000, numPartitions=4).selectExpr(
        "id AS doc_id", "'all the same' AS text"
    )
    with capture_metrics(spark) as metrics:
        assert {
            row["component_id"]
            for row in collect_sorted_by_id(find_near_duplicates(docs))
        } == {0}
    assert metrics.most_records_in_a_task < 100


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_edge_case_results(
        find_near_duplicates(docs), replaced=["fingerprint"]
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == [
        *map(plain.compute_simhash, EDGE_CASE_TEXTS)
    ]
    assert [row["component_id"] for row in rows[:10]] == [
        1,
        1,
        1,
        2,
        2,
        2,
        1,
        None,
        2,
        -5,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["place"] for row in collect_sorted_by_id(deduplicated_df)] == [
        0,
        2,
        3,
        7,
        *range(9, 15),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_from_texts(spark, [])).isEmpty()
