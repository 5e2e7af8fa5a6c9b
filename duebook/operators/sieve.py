"""Bloom filters that prefilter a large table by the keys of a small one, before any shuffle."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows in the filter. At two longs per row, this is 16 MB.
BLOOM_FILTER_WORDS = 1 << 20


def _word_index(key_hash: Column) -> Column:
    return pmod(key_hash, BLOOM_FILTER_WORDS)


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (40, 46, 52)
    )
    first, second, third = (
        call_function("shiftleft", expr("1L"), position) for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[Column | str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may match a row of ``keys_df``, and all other rows.

    Probes a bounded-size Bloom filter while scanning ``df``. The false positive rate climbs beyond
    tens of millions of keys, but there are no false negatives. Key types must be the same on both
    sides, and null is treated as a key value.
    """
    build_hash = xxhash64(*keys_df.columns)
    probe_hash = xxhash64(*keys)
    words = keys_df.groupBy(_word_index(build_hash).alias("_word")).agg(
        bit_or(_bit_mask(build_hash)).alias("_bits")
    )
    may_match = (words["_word"] == _word_index(probe_hash)) & (
        words["_bits"].bitwiseAND(_bit_mask(probe_hash)) == _bit_mask(probe_hash)
    )
    join_filter = partial(df.join, broadcast(words), may_match)
    return join_filter("left_semi"), join_filter("left_anti")


def apply_bloom_filter(
    df: DataFrame, keys: Sequence[Column | str], keys_df: DataFrame
) -> DataFrame:
    """Return rows matching ``keys_df``, plus some false positives. See ``split_by_bloom_filter``."""
    return split_by_bloom_filter(df, keys, keys_df)[0]
