"""Similarity self-join of 64-bit fingerprints within Hamming distance 3.

Each fingerprint is split into three segments. A bucket key combines a Golay codeword near one
segment, which tolerates two differing bits, with about 21 bits of the others, which must match
exactly. By the pigeonhole principle, two fingerprints within the distance always share a key:

* If any segment is identical, then some identical segment is followed, cyclically, by one with at
  most two differing bits. The first three tables pair each exact segment with the codewords of the
  next.
* Otherwise each segment differs in one bit, so one of its halves is identical. The other four
  tables pair the codewords of the first segment with one half of the second and one of the third.

This yields an average of 37 keys of 33 bits per fingerprint. Spark partitions by key, and each task
verifies its candidates and returns only a spanning forest, never all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_and, bit_or, col, count, explode, expr, xxhash64

from duebook.llm import golay
from duebook.llm.arrays import find_runs
from duebook.llm.tasks import map_batches, rebatch_by_key
from duebook.operators.lookup import lookup_join
from duebook.storage import materialize

MAX_DISTANCE = 3
# Maximum number of fingerprints that a task compares per key. Larger buckets are split.
MAX_BUCKET_SIZE = 2048

SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def _mask(bits: range) -> int:
    return sum(1 << bit for bit in bits)


def _half_masks(bits: range) -> tuple[int, int]:
    return _mask(bits[: len(bits) // 2]), _mask(bits[len(bits) // 2 :])


# One entry per table: (segment to decode, mask of the bits that must match exactly).
TABLES = (
    *((SEGMENTS[i], _mask(SEGMENTS[i - 1])) for i in range(3)),
    *(
        (SEGMENTS[0], mask_a | mask_b)
        for mask_a, mask_b in product(*map(_half_masks, SEGMENTS[1:]))
    ),
)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    largest_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning each connected component of similar fingerprints.

    An edge's endpoints are in the same component, but need not be within ``max_distance`` of each
    other. ``fingerprints`` has a single ``fingerprint`` column of distinct values. Buckets larger
    than ``largest_bucket`` are split, again by the pigeonhole principle, so no match is lost.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find distances from 0 to {MAX_DISTANCE} bits")
    if largest_bucket < 2**max_distance:
        raise ValueError(
            f"a bucket of {2**max_distance} fingerprints cannot always be split"
        )
    keyed = map_batches(
        fingerprints,
        _generate_bucket_keys,
        "fingerprint BIGINT, codeword INT, exact BIGINT",
    )
    keyed = keyed.select(xxhash64("codeword", "exact").alias("key"), "fingerprint")

    non_skewed_dfs = []
    while not (
        skewed_keys := materialize(
            _find_skewed_keys(keyed, largest_bucket, max_distance)
        )
    ).isEmpty():
        flagged = lookup_join(keyed, skewed_keys, ["key"])
        non_skewed_dfs.append(flagged.where("parts IS NULL").drop("parts"))
        keyed = materialize(
            flagged.select("*", explode("parts").alias("part")).selectExpr(
                "xxhash64(key, part, fingerprint & part) AS key", "fingerprint"
            )
        )
    # Sort in a total order so that a retried task returns the same forest.
    buckets = reduce(DataFrame.union, non_skewed_dfs, keyed).repartition("key")
    buckets = buckets.sortWithinPartitions("key", "fingerprint")
    return map_batches(
        buckets, partial(_verify_candidates, max_distance), "one BIGINT, other BIGINT"
    )


def _find_skewed_keys(
    keyed: DataFrame, largest_bucket: int, max_distance: int
) -> DataFrame:
    """Return the keys of oversized buckets, with their varying bits split into ``parts`` masks."""
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    return (
        keyed.groupBy("key")
        .agg(count("*").alias("members"), varying_bits.alias("varying"))
        .where(col("members") > largest_bucket)
        .select("key", _partition_bits("varying", max_distance + 1).alias("parts"))
    )


def _partition_bits(bits: str, num_masks: int) -> Column:
    """Distribute the set bits of a column round-robin across ``num_masks`` masks.

    With fewer differing bits than masks, at least one mask covers no differing bit.
    """
    set_positions = f"filter(sequence(0, 63), place -> getbit({bits}, place) = 1)"
    return expr(f"""transform(sequence(0, {num_masks - 1}), hand -> aggregate(
        filter({set_positions}, (place, turn) -> turn % {num_masks} = hand),
        0L, (mask, place) -> mask | shiftleft(1L, place)
    ))""")


def _generate_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for table_id, (segment, exact_mask) in enumerate(TABLES):
            words = (fingerprints >> segment.start) & ((1 << len(segment)) - 1)
            positions, indices = golay.nearby_codewords(words)
            yield {
                "fingerprint": fingerprints[positions],
                "codeword": (table_id << golay.INDEX_BITS | indices).astype(np.int32),
                "exact": fingerprints[positions]
                & np.uint64(exact_mask).astype(np.int64),
            }


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Self-join sorted rows on key, one offset at a time, and yield spanning edges for matches."""
    for batch in rebatch_by_key(batches, "key"):
        fingerprints = batch["fingerprint"].to_numpy()
        starts, lengths = find_runs(batch["key"].to_numpy())
        remaining_in_bucket = np.repeat(starts + lengths - 1, lengths) - np.arange(
            len(fingerprints)
        )
        roots = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        for offset in range(1, lengths.max()):
            left = left[remaining_in_bucket[left] >= offset]
            differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(differing_bits) <= max_distance]
            roots = _union_sets(roots, matches, matches + offset)
        non_roots = np.flatnonzero(fingerprints[roots] != fingerprints)
        yield {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each row pair with vectorized union-find and return each row's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left, right = left[disjoint], right[disjoint]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
