"""Deterministic pseudo-random values and size-bounded samples for training classifiers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, shiftrightunsigned, xxhash64

from duebook.operators.lookup import lookup_join
from duebook.storage import materialize

# Oversample slightly so that a sample rarely falls short of the requested size.
OVERSAMPLING_FACTOR = 1.1


def uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, max_rows: int, sampling_key: Column) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``sampling_key``, a ``uniform`` value.

    Rows are pre-filtered during the scan, so only slightly more than ``max_rows`` reach the final
    single-partition sort.
    """
    fraction = OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    return df.where(sampling_key < fraction).orderBy(sampling_key).limit(max_rows)


def stratified_sample(
    df: DataFrame,
    max_rows: int,
    sampling_key: Column,
    stratum: Column,
    projection: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sample like ``bounded_sample``, with an equal quota for each value of ``stratum``.

    ``stratum`` must not contain nulls. A stratum smaller than its quota contributes all its rows.
    ``projection`` can replace large columns of the sampled rows with smaller ones before the rows
    are moved to a single partition.
    """
    with_stratum = df.withColumn("stratum", stratum)
    stratum_counts = materialize(
        with_stratum.groupBy("stratum").agg(count("*").alias("stratum_rows"))
    )
    quota = OVERSAMPLING_FACTOR * max_rows / max(stratum_counts.count(), 1)
    return (
        lookup_join(with_stratum, stratum_counts, ["stratum"], "inner")
        .withColumn("place", sampling_key * col("stratum_rows"))
        .where(col("place") < quota)
        .transform(projection)
        .orderBy("place")
        .limit(max_rows)
        .drop("stratum", "stratum_rows", "place")
    )
