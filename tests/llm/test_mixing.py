"""Tests for source mixing: hand-computed targets and weighted sampling properties."""

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from duebook.llm.jobs import assign_cyclic_weights, source_mix
from duebook.llm.mixing import mix_sources, explode_epochs, with_size_and_quality
from tests.books import make_df
from tests.compare import to_sorted_tuples, collect_columns
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    collect_edge_case_results,
    read_parquet_records,
)

DOCUMENT_METRICS_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT, quality DOUBLE"


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().sort_by("doc_id").to_pandas()


def test_iteratively_redistributes_shortfall_from_capped_sources(spark):
    counts = {"tiny": 1, "small": 9, "large": 70, None: 15, "unwanted": 5}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_df(
        spark,
        DOCUMENT_METRICS_SCHEMA,
        [(i, source, 10, 1.0) for i, source in enumerate(sources)],
    )
    mixed_df = mix_sources(
        docs, {"tiny": 1, "small": 1, "large": 1, None: 1, "absent": 5}
    )
    by_source = to_sorted_pandas(mixed_df).fillna("none").groupby("source")
    targets = {"tiny": 30, "small": 270, "large": 350, "none": 350, "unwanted": 0}
    assert (
        by_source.target.first().to_dict() == by_source.taken.sum().to_dict() == targets
    )
    assert by_source.copies.agg(set).to_dict() == {
        "tiny": {3},
        "small": {3},
        "large": {0, 1},
        "none": {2, 3},
        "unwanted": {0},
    }
    epoch_rows = collect_columns(explode_epochs(mixed_df), "doc_id", "epoch")
    assert len(epoch_rows) == 100 and epoch_rows[:3] == [(0, 0), (0, 1), (0, 2)]


def test_samples_skewed_source_by_quality_regardless_of_partitioning(unbroadcast):
    def run_mix(partitions: int, seed: int = 0) -> pd.DataFrame:
        docs = unbroadcast.range(40_000, numPartitions=partitions).selectExpr(
            "id AS doc_id",
            "'hot' AS source",
            "1 + id % 7 AS size",
            "1 + id % 2 * 2 AS quality",
        )
        return to_sorted_pandas(mix_sources(docs, {"hot": 1}, total=50_000, seed=seed))

    mixed_pdf = run_mix(partitions=7)
    assert abs(mixed_pdf.taken.sum() - 50_000) <= 3.5
    # Sampling keys are exponential with rate = quality, so the exclusion probability is p ** quality.
    exclusion_rate = 1 - mixed_pdf.groupby("quality").copies.mean()
    assert exclusion_rate[3] == pytest.approx(exclusion_rate[1] ** 3, abs=0.02)
    assert mixed_pdf.equals(run_mix(partitions=2)) and not mixed_pdf.equals(
        run_mix(partitions=7, seed=1)
    )


def test_handles_ties_and_edge_case_sizes_and_qualities(spark):
    valid_rows = [(1, "a", 10, 1.0), (1, "a", 10, 1.0), (None, "a", 10, float("inf"))]
    invalid_quality_rows = [
        (i, "a", 10, quality) for i, quality in enumerate([None, 0, -1, float("nan")])
    ]
    empty_rows = [(7, "a", None, 9.0), (8, "b", 0, 9.0)]
    docs = make_df(
        spark, DOCUMENT_METRICS_SCHEMA, valid_rows + invalid_quality_rows + empty_rows
    )
    mixed_df = mix_sources(docs, {"a": 1, "b": 1}, total=30)
    assert (
        collect_columns(
            mixed_df.where("copies > 0"), "doc_id", "source", "size", "quality"
        )
        == valid_rows
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = mix_sources(with_size_and_quality(docs), assign_cyclic_weights(docs))
    rows = collect_edge_case_results(mixed_df, replaced=["size", "copies"])
    assert [row["size"] for row in rows] == [
        plain.compute_base_statistics(text)[0] for text in EDGE_CASE_TEXTS
    ]
    assert all(row["taken"] == 3 * row["size"] for row in rows if row["source"] != "c")
    assert mix_sources(make_df(spark, DOCUMENT_METRICS_SCHEMA, []), {"a": 1}).isEmpty()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "￮", "\U0001f600", None]
    docs = make_documents(
        spark, [(1, "", "en", source) for source in sources[::-1] * 2]
    )
    assert to_sorted_tuples(assign_cyclic_weights(docs)) == list(
        zip(sources, [1, 2, 3, 1, 2, 3])
    )


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    mixed_pdf = to_sorted_pandas(source_mix(spark, corpus_dir))
    sizes = [
        len(plain.WORD_PATTERN.findall(doc["text"]))
        for doc in read_parquet_records(corpus_dir, "documents")
    ]
    by_source = mixed_pdf.groupby("source")
    assert list(mixed_pdf["size"]) == sizes
    assert by_source.target.first().sum() == pytest.approx(sum(sizes))
    assert by_source.source_size.first().equals(by_source["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (by_source.copies.max() - by_source.copies.min() <= 1).all()
