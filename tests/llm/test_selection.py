"""Tests for selecting documents by row key and by bounded sampling."""

from collections import Counter

from pyspark.sql.functions import col

from duebook.llm.sampling import bounded_sample, stratified_sample, uniform
from duebook.llm.selection import filter_by_row_keys, row_key
from duebook.storage import materialize
from tests.compare import assert_tables_equal
from tests.llm.corpora import make_documents_from_texts, make_prose
from tests.metering import capture_metrics


def test_filter_by_row_keys_shuffles_text_at_most_once(unbroadcast):
    docs = materialize(
        make_documents_from_texts(
            unbroadcast, [make_prose(seed, 2000) for seed in range(40)]
        )
    )
    keys_df = materialize(docs.where("doc_id > 0").select(row_key("doc_id", "text")))
    with capture_metrics(unbroadcast) as baseline_metrics:
        docs.repartition("doc_id").toArrow()
    with capture_metrics(unbroadcast) as metrics:
        assert_tables_equal(
            filter_by_row_keys(docs, keys_df, "doc_id", "text"),
            docs.where("doc_id > 0"),
        )
    assert metrics.shuffled_bytes < 1.2 * baseline_metrics.shuffled_bytes


def test_bounded_sample_keeps_smallest_sampling_keys(spark):
    df = spark.range(5000)
    sampling_key = uniform(col("id"))
    assert_tables_equal(
        bounded_sample(df, 1000, sampling_key), df.orderBy(sampling_key).limit(1000)
    )
    assert_tables_equal(bounded_sample(df, 9000, sampling_key), df)


def test_stratified_sample_preserves_rare_stratum(spark):
    df = spark.range(20_000).withColumn("is_rare", col("id") < 50)
    sample_df = stratified_sample(df, 1000, uniform(col("id")), col("is_rare"))
    stratum_counts = Counter(row.is_rare for row in sample_df.collect())
    assert stratum_counts[True] == 50 and 450 < stratum_counts[False] < 650
