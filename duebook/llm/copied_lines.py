"""Distinguish lines of widely duplicated documents from boilerplate.

Both appear on many sites, but boilerplate occurs in texts that otherwise differ. The texts that
contain a line are therefore compared with one representative, the line's reference text (``model``
in column names). The comparison is line by line, because a fingerprint or an overall similarity
score cannot distinguish a duplicate with scattered edits from a short original with a long footer.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, greatest, least

from duebook.llm.tasks import with_arrow_columns
from duebook.operators.lookup import lookup_join, prune_dimension
from duebook.storage import materialize

SHINGLE_WORDS = 3
# Maximum fraction of a duplicate's characters in lines absent from the reference, such as notices.
MAX_ADDED_FRACTION = 0.2
# Maximum fraction in added lines that are also infrequent across sites, such as a site's name.
MAX_UNIQUE_FRACTION = 0.05
# Maximum ratio of the longer to the shorter text in a near-duplicate pair.
MAX_LENGTH_RATIO = 2


def filter_by_independent_sites(docs: DataFrame, min_sites: int) -> DataFrame:
    """Return each ``line_hash`` on at least ``min_sites`` sites, counting duplicates as one site.

    ``docs`` has one row per document that contains frequent lines: its ``text`` and hashed
    ``site``, and the ``numbers``, ``line_hashes`` and ``shared_chars`` of those lines. Identical
    texts always count as duplicates, as do all near-duplicates of the line's reference text.
    """
    docs = materialize(
        docs.selectExpr("*", "md5(text) AS text_id", "length(text) AS chars")
    )
    occurrences = docs.selectExpr(
        "text_id", "site", "chars", "shared_chars", "explode(line_hashes) AS line_hash"
    )
    matched = materialize(
        lookup_join(
            occurrences, _select_reference_texts(occurrences), ["line_hash"], "inner"
        )
    )
    duplicates = _find_near_duplicate_pairs(
        matched, docs.select("text_id", "text", "numbers")
    )
    return materialize(
        lookup_join(matched, duplicates, ["text_id", "model_id"])
        .groupBy("line_hash", expr("if(is_copy, model_id, text_id) AS original"))
        .agg(
            expr("if(min(site) = max(site), string(min(site)), min(text_id)) AS origin")
        )
        .groupBy("line_hash")
        .agg(count_distinct("origin").alias("sites"))
        .where(col("sites") >= min_sites)
        .select("line_hash")
    )


def _select_reference_texts(occurrences: DataFrame) -> DataFrame:
    """For each line, select the shortest text with the most common ``shared_chars`` value."""
    return materialize(
        occurrences.groupBy("line_hash", "shared_chars")
        .agg(expr("count(*) AS n"), expr("min(struct(chars, text_id)) AS shortest"))
        .groupBy("line_hash")
        .agg(expr("max_by(shortest, struct(n, shared_chars)) AS model"))
        .selectExpr(
            "line_hash", "model.text_id AS model_id", "model.chars AS model_chars"
        )
    )


def _find_near_duplicate_pairs(matched: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the near-duplicate (``text_id``, ``model_id``) pairs, flagged with ``is_copy``."""
    length_ratio = greatest("chars", "model_chars") / least("chars", "model_chars")
    candidates = matched.where("text_id != model_id").where(
        length_ratio <= MAX_LENGTH_RATIO
    )
    pairs = materialize(candidates.select("text_id", "model_id").distinct())
    required_ids = pairs.selectExpr("explode(array(text_id, model_id)) AS text_id")
    texts = materialize(
        prune_dimension(required_ids, texts, ["text_id"]).dropDuplicates(["text_id"])
    )
    references = texts.selectExpr("text_id AS model_id", "text AS model")
    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["text_id"], "inner"),
        references,
        ["model_id"],
        "inner",
        pairs,
    )
    input_cols = map(col, ("text", "numbers", "model"))
    flagged = with_arrow_columns(
        text_pairs, _flag_near_duplicates, "is_copy BOOLEAN", *input_cols
    )
    return materialize(
        flagged.where("is_copy").select("text_id", "model_id", "is_copy")
    )


def _shingles(line: str) -> set[tuple[str, ...]]:
    words = line.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(SHINGLE_WORDS, len(words)))))
    )


def _is_near_duplicate(
    text: str, frequent_line_numbers: set[int], reference_shingles: set[tuple[str, ...]]
) -> bool:
    """Check whether the content that a text adds to its reference is within the thresholds.

    A line with at least half of its shingles in the reference counts as edited, not added.
    """
    added_chars = unique_chars = 0
    for line_number, line in enumerate(text.split("\n")):
        shingles = _shingles(line)
        if 2 * len(shingles & reference_shingles) < len(shingles):
            added_chars += len(line)
            unique_chars += 0 if line_number in frequent_line_numbers else len(line)
    return added_chars <= MAX_ADDED_FRACTION * len(
        text
    ) and unique_chars <= MAX_UNIQUE_FRACTION * len(text)


def _flag_near_duplicates(
    texts: pa.Array, numbers: pa.ListArray, models: pa.Array
) -> dict[str, list[bool]]:
    get_shingles = cache(
        lambda reference: set().union(*map(_shingles, reference.split("\n")))
    )
    rows = zip(texts.to_pylist(), numbers.to_pylist(), models.to_pylist())
    return {
        "is_copy": [
            _is_near_duplicate(text, set(line_numbers), get_shingles(reference))
            for text, line_numbers, reference in rows
        ]
    }
