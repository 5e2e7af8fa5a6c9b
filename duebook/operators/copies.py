"""Skew-aware deduplication by key. Null is treated as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, first, struct

from duebook.operators.hot_keys import HotKeys
from duebook.operators.sieve import split_by_bloom_filter
from duebook.operators.sizing import is_small


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    Spark plans this as a group limit on both sides of the shuffle, so at most one row per key and
    input partition is shuffled, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where("_position = 1")
        .drop("_position")
    )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row. No other column is shuffled."""
    return rows.groupBy(*keys).count().where("count > 1").select(*keys)


def keep_first_wide(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Apply ``keep_first`` to wide rows, using two extra scans to avoid shuffling unique rows."""
    if is_small(rows):
        return keep_first(rows, keys, order)
    candidates, unique_rows = split_by_bloom_filter(
        rows, keys, find_duplicate_keys(rows, keys)
    )
    return keep_first(candidates, keys, order).unionByName(unique_rows)


def with_first_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` to every row: the first ``value_col`` of its key, which must be non-null.

    For large inputs, only rows with duplicate keys are shuffled. Hot keys are salted and get their
    first value from a broadcast join with one row per hot key.
    """
    hot_keys = HotKeys.of(rows, keys)
    if is_small(rows):
        return _with_first_value_salted(rows, hot_keys, order, value_col, output_col)
    candidates, unique_rows = split_by_bloom_filter(
        rows, keys, find_duplicate_keys(rows, keys)
    )
    annotated = _with_first_value_salted(
        candidates, hot_keys, order, value_col, output_col
    )
    return annotated.unionByName(unique_rows.withColumn(output_col, col(value_col)))


def _with_first_value_salted(
    rows: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    keys = hot_keys.keys

    def first_value_over(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return first(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))

    if not hot_keys:
        return rows.withColumn(output_col, first_value_over(*keys))
    hot_first_values = keep_first(rows.where(hot_keys.is_hot), keys, order).select(
        struct(*keys).alias("_key"), col(value_col).alias("_leader")
    )
    return (
        rows.withColumn("_salt", hot_keys.salt)
        .withColumn(output_col, first_value_over(*keys, "_salt"))
        .join(broadcast(hot_first_values), struct(*keys) == col("_key"), "left")
        .select(*rows.columns, coalesce("_leader", output_col).alias(output_col))
    )
