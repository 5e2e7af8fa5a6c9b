"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by prefix hash where lengths match. Only texts that share this
blocking key with another row are reread and hashed in full. Texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from duebook.llm.columns import pack_row, text_or_empty, unpack_row
from duebook.llm.selection import filter_by_row_keys, row_key
from duebook.operators.lookup import lookup_join
from duebook.operators.rows import nulls_last, select_with_pushdown_barrier
from duebook.operators.sieve import apply_bloom_filter
from duebook.storage import materialize

PREFIX_CHARS = 64
BLOCKING_KEY = ("length", "prefix_hash")


def normalize_whitespace(text_col: str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Single spaces are not rewritten."""
    return regexp_replace(text_or_empty(text_col), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return every row with ``keep_id``, ``group_size`` and ``kept`` in place of its text.

    Texts of any length are duplicates if they are equal after ``normalize_whitespace``; null is
    treated as the empty string. Exactly one row per group is kept: the one with the smallest ID
    (nulls last), with ties broken arbitrarily. Empty input produces an empty result. Other columns
    pass through, including nulls, unless an output column has the same name.
    """
    keyed = materialize(_with_blocking_key(docs, id_col, text_col).drop("normal"))
    duplicate_lengths = _find_duplicate_keys(keyed, "length")
    candidate_keys = materialize(
        _find_duplicate_keys(
            lookup_join(keyed, duplicate_lengths, ["length"], "left_semi"),
            *BLOCKING_KEY
        )
    )
    flagged = lookup_join(
        keyed, candidate_keys.withColumn("suspect", lit(True)), BLOCKING_KEY
    )

    prefiltered = _with_blocking_key(
        apply_bloom_filter(docs, [id_col], flagged.where("suspect").select("id")),
        id_col,
        text_col,
    )
    hashed = prefiltered.withColumn("digest", unhex(sha2("normal", 256))).drop("normal")
    candidates = lookup_join(
        hashed, candidate_keys, BLOCKING_KEY, "left_semi", key_source=keyed
    )
    groups = _with_canonical_ids(candidates)

    singletons = flagged.where("suspect IS NULL").select(
        "row", col("id"), lit(1).cast("bigint"), lit(True)
    )
    results = groups.union(singletons)
    return unpack_row(results, **{name: col(name) for name in results.columns[1:]})


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged and including their text."""
    keyed = docs.select(
        row_key(id_col, text_col).alias("identity"), col(text_col).alias("text")
    )
    canonical_keys = (
        find_exact_duplicates(keyed, "identity").where("kept").select("identity")
    )
    return filter_by_row_keys(docs, canonical_keys, id_col, text_col)


def _with_blocking_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    packed_df = pack_row(
        docs, without=text_col, id=col(id_col), normal=normalize_whitespace(text_col)
    )
    return select_with_pushdown_barrier(
        packed_df, ["row", "id"], ["normal"]
    ).withColumns(
        {
            "length": octet_length("normal"),
            "prefix_hash": xxhash64(substring("normal", 1, PREFIX_CHARS)),
        }
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().where("count > 1").drop("count")


def _with_canonical_ids(candidates: DataFrame) -> DataFrame:
    """Add each duplicate group's canonical ID and size to its rows, and flag the row to keep.

    Aggregating and joining back avoids collecting an entire group in a single task.
    """
    # Once materialized, the row numbers distinguish rows with the same ID across steps and retries.
    numbered = materialize(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    canonical_rows = numbered.groupBy("digest").agg(
        F.min(struct(*nulls_last("id"), "number")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return lookup_join(numbered, canonical_rows, ["digest"], "inner").selectExpr(
        "row", "keeper.id AS keep_id", "group_size", "number = keeper.number AS kept"
    )
