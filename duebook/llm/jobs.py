"""Jobs that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents.parquet`` and, for some jobs, ``labels.parquet`` or
``pages.parquet``. Each job returns one row per input row, with digests in place of large outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
)

from duebook.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from duebook.llm.html_extraction import extract_main_text
from duebook.llm.language_id import LanguageIdentifier
from duebook.llm.line_dedup import remove_boilerplate
from duebook.llm.mixing import mix_sources, with_size_and_quality
from duebook.llm.quality_classifier import QualityClassifier
from duebook.llm.quality_rules import classify_by_rules
from duebook.llm.simhash import find_near_duplicates
from duebook.llm.substring_dedup import remove_repeated_passages
from duebook.llm.tokenization import Tokenizer
from duebook.operators.ranking import with_rank
from duebook.operators.sizing import repartition_small_input
from duebook.storage import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str, key: str = "doc_id"
) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to give every core a split."""
    return repartition_small_input(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), key
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def rule_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document using weakly supervised quality rules."""
    return classify_by_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(docs).withColumn("fingerprint", fingerprint_hex)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    identifier = LanguageIdentifier.fit(docs.where("NOT held_out"))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources, ordered by name with nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    return ranked.select("source", ((col("rank") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a source mix with cyclic weights."""
    docs = with_size_and_quality(read_table(spark, data_dir, "documents"))
    doc_stats = materialize(docs.select("doc_id", "source", "size", "quality"))
    mixed = mix_sources(doc_stats, assign_cyclic_weights(doc_stats))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer(spark, os.path.join(directory, TOKENIZER_FILE))


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and ``decoded``."""
    return [
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to token ids, decode them, and return digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    encoded = load_default_tokenizer(spark, tokenizer_dir).encode(docs, and_decode=True)
    return encoded.select("doc_id", *token_digests())


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages", key="page_id"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 200-byte passages that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(array_size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def train_and_classify_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train on the quality labels in ``data_dir``, holding out a third, and classify all ``docs``."""
    held_out = _in_fold(1, folds=3)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return (
        QualityClassifier.fit(docs, labels)
        .classify(docs)
        .withColumn("held_out", held_out)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labelled documents."""
    scored = train_and_classify_quality(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return scored.select("doc_id", "held_out", "score", "predicted")
