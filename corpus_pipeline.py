"""Build a tokenized training mix from raw documents.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, data_dir)``, and all but the last preserve the document schema.
Intermediate results are materialized to shared scratch storage, so losing an executor never
requires recomputing more than part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from duebook.llm import jobs
from duebook.llm.jobs import DOCUMENT_COLUMNS
from duebook.llm.line_dedup import remove_boilerplate
from duebook.llm.mixing import mix_sources, explode_epochs, with_size_and_quality
from duebook.llm.simhash import drop_near_duplicates
from duebook.session import build_session
from duebook.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored_df = jobs.train_and_classify_quality(spark, docs, data_dir)
    return scored_df.where("predicted = 1").select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents left blank as a result.

    Near-duplicates count as a single source, so that the next stage can keep one of them.
    """
    cleaned_df = remove_boilerplate(docs, spare_copies=True)
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    filtered_df = cleaned_df.where(~is_modified | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def deduplicate_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times."""
    mixed_df = mix_sources(
        with_size_and_quality(docs), jobs.assign_cyclic_weights(docs)
    )
    return explode_epochs(mixed_df).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and add digests of its token IDs and decoded text."""
    encoded_df = jobs.load_default_tokenizer(spark).encode(docs, and_decode=True)
    return encoded_df.select(
        "doc_id", *jobs.token_digests(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", deduplicate_near_duplicates),
    ("source_mixing", resample_by_source_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``."""
    docs = jobs.read_table(spark, data_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
