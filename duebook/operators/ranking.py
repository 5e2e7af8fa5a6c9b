"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from duebook.storage import materialize

# monotonically_increasing_id stores the row index in this many low bits, the partition id above.
ROW_BITS = 33


def with_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str) -> DataFrame:
    """Add ``rank_col``, each row's 1-based rank by ``order``. The order must have no ties.

    This takes one range-partitioned sort. Each partition is then offset by the number of preceding
    rows, using a broadcast join with one row per partition.
    """
    ordered = materialize(
        df.orderBy(*order).withColumn(rank_col, monotonically_increasing_id())
    ).withColumn("_part", shiftright(rank_col, ROW_BITS))
    cumulative_count = F.sum("count").over(Window.orderBy("_part"))
    offsets = (
        ordered.groupBy("_part")
        .count()
        .select(
            "_part",
            (cumulative_count - col("count") + 1 - shiftleft("_part", ROW_BITS)).alias(
                "_offset"
            ),
        )
    )
    ranked = ordered.join(broadcast(offsets), "_part")
    return ranked.select(*df.columns, (col(rank_col) + col("_offset")).alias(rank_col))
