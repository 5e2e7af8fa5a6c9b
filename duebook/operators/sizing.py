"""DataFrame size estimates, and the partitioning and broadcast decisions based on them."""

from pyspark.sql import DataFrame

# Spark's default minimum split size for a file scan.
MIN_SPLIT_BYTES = 4 << 20
# Below this compressed size, parsing the input is faster than sending it to another task.
MIN_TASK_BYTES = 256 << 10
# Compressed input size that takes a task a few seconds to process.
TARGET_TASK_BYTES = 16 << 20
# Below this compressed size, shuffling the input is faster than rescanning it.
SMALL_INPUT_BYTES = 8 << 20
# The size Spark reports for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: file sizes scaled by row width, ignoring filters."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files. Unlike an estimate, joins cannot inflate it.

    Sources of unknown size count as 0.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))
    return sum(size for size in sizes if size != UNKNOWN_BYTES)


def is_small(df: DataFrame) -> bool:
    """Return whether the input is so small that avoiding a shuffle has no benefit."""
    return input_bytes(df) < SMALL_INPUT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int:
    """Return a partition count for work that AQE must not coalesce into a few tasks.

    Large inputs get the session's shuffle partition count; small ones get one partition per core.
    """
    spark = df.sparkSession
    max_partitions = shuffle_partitions(df)
    if spark.conf.get("spark.sql.adaptive.enabled") != "true":
        return max_partitions
    return min(
        max_partitions,
        max(
            spark.sparkContext.defaultParallelism, input_bytes(df) // TARGET_TASK_BYTES
        ),
    )


def repartition_small_input(
    df: DataFrame, *key_columns: str, growth: int = 1
) -> DataFrame:
    """Repartition an input too small to give every core a split, before expensive per-row work.

    ``key_columns`` identify a row, and ``growth`` is the approximate number of output rows per
    input row. Larger inputs are returned unchanged, so this never shuffles much data.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes * growth // MIN_TASK_BYTES)
    if num_tasks < 2 or size_bytes >= num_cores * MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_tasks, *key_columns)
