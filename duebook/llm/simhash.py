"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts that share most of their shingles get fingerprints with a small Hamming distance. Fingerprints
are deduplicated before the search, so its cost does not depend on the number of exact duplicates.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64
from xxhash import xxh64_intdigest

from duebook.llm.columns import pack_row, text_or_empty, unpack_row
from duebook.llm.hamming_join import MAX_DISTANCE, find_spanning_edges
from duebook.llm.selection import filter_by_row_keys, row_key
from duebook.llm.tasks import with_arrow_columns
from duebook.operators.components import connected_components
from duebook.operators.lookup import lookup_join
from duebook.operators.sizing import task_count
from duebook.storage import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
# Hashes per batch, small enough that the per-bit counts cannot overflow a 16-bit counter.
HASH_BATCH_SIZE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compute_fingerprint_batch(
    shingle_words: int, texts: pa.Array
) -> dict[str, list[int]]:
    return {
        "fingerprint": [
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
    }


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, the bitwise strict majority of the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    batch_fn = partial(_compute_fingerprint_batch, shingle_words)
    return with_arrow_columns(
        docs, batch_fn, "fingerprint BIGINT", text_or_empty(text).cast("binary")
    )


def _with_component_roots(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the representative fingerprint of each row's connected component."""
    materialized_df = materialize(fingerprints_df)
    distinct_df = materialized_df.select("fingerprint").distinct()
    # Each fingerprint explodes into dozens of keys, so keep these small partitions from coalescing.
    repartitioned_df = distinct_df.repartition(
        task_count(materialized_df), xxhash64("fingerprint")
    )
    edges_df = find_spanning_edges(repartitioned_df, max_distance)
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    joined_df = lookup_join(materialized_df, roots_df, ["fingerprint"])
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return every row with its ``fingerprint`` and ``component_id`` in place of its text.

    Rows are connected if their full-text fingerprints have a Hamming distance of at most
    ``max_distance``. ``component_id`` is the minimum id in the row's connected component; it is
    null only if every id in the component is null. Null, empty and blank texts share fingerprint 0
    and are matched like any other. Duplicate rows are preserved, and empty input gives an empty
    result. Other columns pass through, including nulls, unless an output column has the same name.
    """
    fingerprints_df = pack_row(
        with_fingerprint(docs, shingle_words, text),
        without=text,
        id=col(doc_id),
        fingerprint=col("fingerprint"),
    )
    components_df = materialize(_with_component_roots(fingerprints_df, max_distance))
    min_ids_df = components_df.groupBy("root").agg(F.min("id").alias("smallest"))
    return unpack_row(
        lookup_join(components_df, min_ids_df, ["root"], "inner"),
        component_id=col("smallest"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row per component found by ``find_near_duplicates``.

    Keeps the row with the smallest id, nulls last, and breaks ties by text hash.
    """
    fingerprints_df = with_fingerprint(docs, shingle_words, text).select(
        row_key(doc_id, text).alias("identity"), "fingerprint"
    )
    keys_df = (
        _with_component_roots(fingerprints_df, max_distance)
        .groupBy("root")
        .agg(F.min("identity"))
        .drop("root")
    )
    return filter_by_row_keys(docs, keys_df, doc_id, text)
