"""Small corpora for tests. All texts, including the low-quality ones, are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.books import make_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = "ba do fi gu ka lo mi nu pe ra si to".split()
FUNCTION_WORDS = "the of and to in is that for".split()

# Operator output and temporary column names, plus one that Spark would parse as a nested field.
CONFLICTING_COLUMN_NAMES = """row id key size kept score root count length found lines doomed digest normal
    identity copies removed fingerprint token_ids n_words high _salt _position _word a.b""".split()


def make_prose(seed: int, words: int = 120) -> str:
    """Generate prose-like text with function words, sentences and line breaks."""
    rng, parts = random.Random(seed), []
    for i in range(1, words + 1):
        content_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else content_word
        parts.append(word + (".\n" if i % 40 == 0 else ". " if i % 10 == 0 else " "))
    return "".join(parts).strip()


def make_low_quality_text(seed: int) -> str:
    """Generate prose with one of three kinds of noise, selected by ``seed``."""
    words = make_prose(seed).split()
    return ("### ".join(words), "!! ".join(words).upper(), " | ".join(words))[seed % 3]


LONG_TEXT = make_prose(0, words=150_000)

# Covers nulls in every column; empty, blank and very long texts; and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (1, make_prose(1), "en", "a"),
    (1, make_prose(1), "en", "a"),
    (1, make_prose(2), "en", "b"),
    (2, None, "en", "a"),
    (3, "", None, "b"),
    (4, " \t\n\x0b\x0c\r", "en", None),
    (None, make_prose(1).replace(" ", "  "), "en", "c"),
    (None, make_prose(3), None, None),
    (None, None, None, None),
    (-5, "One", "en", ""),
    (6, "Two WORDS", "en", "a"),
    (
        7,
        "ΟΔΟΣ é é İ ß\xa0x y\x85z\x1c \0 \U0001f600 12,5 <|endoftext|>it's",
        "el",
        "a",
    ),
    (8, "123 456 !!!", "en", "a"),
    (9, "la " * 500, "fr", "b"),
    (10, LONG_TEXT, "en", "c"),
]
EDGE_CASE_TEXTS = [row[1] for row in EDGE_CASE_ROWS]


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text, lang, source)`` tuples. Trailing fields are optional."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with a ``place`` index and a string column per conflicting name."""
    rows = [(i, *row) for i, row in enumerate(EDGE_CASE_ROWS)]
    indexed_df = make_df(spark, f"place INT, {DOCUMENT_SCHEMA}", rows)
    return indexed_df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_edge_case_results(
    result: DataFrame, replaced: Sequence[str] = ()
) -> list[dict]:
    """Collect results for ``make_edge_case_documents`` in order, verifying passthrough columns."""
    rows = result.toArrow().sort_by("place").to_pylist()
    assert len(set(result.columns)) == len(result.columns)
    assert [(row["doc_id"], row["source"]) for row in rows] == [
        row[::3] for row in EDGE_CASE_ROWS
    ]
    assert {
        row[name]
        for row in rows
        for name in set(CONFLICTING_COLUMN_NAMES) - set(replaced)
    } == {"mine"}
    return rows


def collect_sorted_by_id(rows: DataFrame | pa.Table) -> list[dict]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.sort_by(table.column_names[0]).to_pylist()


def read_parquet_records(data_dir: str, name: str) -> list[dict]:
    return collect_sorted_by_id(pq.read_table(f"{data_dir}/{name}.parquet"))
