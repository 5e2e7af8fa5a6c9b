"""Skew-aware joins to dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode

from duebook.operators.hot_keys import HotKeys
from duebook.operators.sieve import apply_bloom_filter
from duebook.operators.sizing import estimate_size_bytes, fits_broadcast, is_small


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``dimension`` with one row per key, avoiding stragglers on hot keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A dimension within the
    session's broadcast threshold is broadcast. Otherwise, hot keys are salted and their dimension
    rows are replicated for each salt value.

    Hot keys are detected from ``key_source`` if given: a DataFrame with similar keys that is
    cheaper to scan than ``df``. It affects only partition balance, never the result.
    """
    keys = list(keys)
    if any(df.schema[key].dataType != dimension.schema[key].dataType for key in keys):
        raise TypeError(f"both sides of a lookup need the same types for {keys}")
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), keys, how)

    hot_keys = HotKeys.of(df if key_source is None else key_source, keys)
    if not hot_keys:
        return df.join(dimension, keys, how)
    salted = df.withColumn("_salt", hot_keys.salt)
    replicated_dimension = dimension.withColumn("_salt", explode(hot_keys.all_salts))
    return salted.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def prune_dimension(
    batch: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter a dimension by the batch's join keys, if ``lookup_join`` would shuffle it.

    Pruning is skipped for a large batch whose key columns alone are larger than the dimension,
    since it is not worth the extra scan.
    """
    if fits_broadcast(dimension):
        return dimension
    batch_keys = batch.select(*keys)
    if not is_small(batch_keys) and estimate_size_bytes(
        batch_keys
    ) > estimate_size_bytes(dimension):
        return dimension
    return apply_bloom_filter(dimension, keys, batch_keys)
