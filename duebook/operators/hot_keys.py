"""Detection and salting of hot keys, which have too many rows for one task."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from duebook.operators.sizing import input_bytes, shuffle_partitions

# Minimum share of rows for a key to be hot, which caps the hot key list at 20,000 hashes.
MIN_HOT_KEY_SHARE = 1e-4
# Input bytes to sample for a key at the hot threshold: on the order of a thousand rows.
SAMPLED_BYTES_PER_HOT_KEY = 64 << 10
# Salt buckets are sized so that about this many fill a shuffle partition.
PIECES_PER_PARTITION = 4

SKETCH_GROUPS = 256


def with_sketch_group(df: DataFrame) -> DataFrame:
    """Add ``sketch_group`` for a two-stage merge, so no task merges one sketch per input split."""
    return df.withColumn("sketch_group", spark_partition_id() % SKETCH_GROUPS)


def find_frequent_keys(df: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Find the keys in at least ``min_share`` of the rows with a non-null key, in one pass.

    Returns at most ``2 / min_share`` rows of ``key``, ``approx_rows`` and ``total_rows``. The
    counts come from a mergeable frequent-items sketch. It never underestimates, and overestimates
    by less than a fifth of ``min_share`` times the total.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = 8 * top_k
    return (
        with_sketch_group(df.select(key.alias("key")).where("key IS NOT NULL"))
        .groupBy("sketch_group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {max_tracked}) AS sketch"),
            expr("count(*) AS n"),
        )
        # An ungrouped aggregate would also run on empty partitions, where combining fails.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(n) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key, approx_rows)",
            "total_rows",
        )
        .where(col("approx_rows") / col("total_rows") >= min_share)
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys, null included, that each fill more than half a shuffle partition.

    Keys are stored as hashes, grouped by their number of salt buckets. A key whose hash collides
    with a hot key's is also treated as hot, which does not affect results.
    """

    keys: Sequence[str]
    hashes_by_ways: dict[int, list[int]]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample of ``df``, scanning its key columns once.

        Sampling affects only how rows are distributed across tasks, never the result.
        """
        num_partitions = shuffle_partitions(df)
        min_share = max(0.5 / num_partitions, MIN_HOT_KEY_SHARE)
        fraction = min(
            SAMPLED_BYTES_PER_HOT_KEY / min_share / max(input_bytes(df), 1), 1.0
        )
        sample = df.select(*keys).sample(fraction, seed=0)
        hashes_by_num_salts = defaultdict(list)
        for key_hash, count, total in find_frequent_keys(
            sample, xxhash64(*keys), min_share
        ).collect():
            num_salts = math.ceil(PIECES_PER_PARTITION * num_partitions * count / total)
            hashes_by_num_salts[
                min(1 << (num_salts - 1).bit_length(), num_partitions)
            ].append(key_hash)
        return cls(keys, dict(hashes_by_num_salts))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_ways)

    @property
    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin([*chain(*self.hashes_by_ways.values())])

    @property
    def _ways(self) -> Column:
        key_hash = xxhash64(*self.keys)
        cases = (
            when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in self.hashes_by_ways.items()
        )
        return coalesce(*cases, lit(1))

    @property
    def salt(self) -> Column:
        """The salt bucket. Hot keys get buckets in proportion to their row count; others get 0.

        It is derived from the input partition id, so it is stable across task retries regardless
        of row order.
        """
        return spark_partition_id() % self._ways

    @property
    def all_salts(self) -> Column:
        """An array of all possible ``salt`` values for the row's key."""
        return sequence(lit(0), self._ways - 1)
