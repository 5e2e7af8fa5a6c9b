"""Restore archived tables as source files and deliveries.

Rebuilding a warehouse or backfilling a new incremental job replays history through the same
loaders that ingest the live feed.
"""

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from duebook.operators.sizing import estimate_size_bytes
from duebook.sources.table import Table
from duebook.storage import Folder, Journal, write_parquet

NUM_DELIVERIES = 3
# Size of the pseudo-random sample whose quantiles define the delivery boundaries.
SAMPLED_ROWS = 100

# Compressed archive bytes per restored text file.
MIN_PART_BYTES = 256 << 10
MAX_PART_BYTES = 32 << 20
# Spark pads part file numbers to five digits; beyond that, they would not sort correctly by name.
MAX_PARTS = 99_999


class ArchiveChangedError(ValueError):
    """Raised when a replay is restarted in a folder that was built from different archive data."""

    def __init__(self, folder: Folder):
        super().__init__(
            f"{folder.path} was made from other rows; replay into a new warehouse, or land the new"
            " rows as a delivery"
        )


def _repartition_by_line_no(lines: DataFrame) -> DataFrame:
    size_bytes = estimate_size_bytes(lines)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(parallelism, size_bytes // MIN_PART_BYTES), size_bytes // MAX_PART_BYTES
    )
    return lines.repartitionByRange(min(num_partitions, MAX_PARTS), "line_no")


def restore_file(lines: DataFrame, path: str) -> None:
    """Write archived lines to a new folder of text files whose names sort in ``line_no`` order."""
    _repartition_by_line_no(lines).sortWithinPartitions("line_no").select(
        "line_text"
    ).write.text(path)


def _checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(20,0)"))
    return concat_ws(":", count("*"), hash_sum).alias("checksum")


def seed_table(table: Table, seed_df: DataFrame) -> Table:
    """Write a replay's seed data, or verify that the existing table still matches it."""
    if not table.exists():
        return table.replace(seed_df)
    if (
        seed_df.agg(_checksum(seed_df)).first()
        != table.read().agg(_checksum(seed_df)).first()
    ):
        raise ArchiveChangedError(table.folder)
    return table


def _delivery_no(
    df: DataFrame, order_cols: Sequence[Column], deliveries: int
) -> Column:
    """Assign delivery numbers by bucketing the integer ``order_cols`` at approximate quantiles.

    No delivery is empty if the sample has at least ``deliveries`` distinct sort keys.
    """
    sort_key = array(*order_cols)
    sample_df = (
        df.select(sort_key.alias("at")).orderBy(xxhash64("at")).limit(SAMPLED_ROWS)
    )
    sampled_keys = sample_df.agg(sort_array(collect_set("at"))).first()[0]
    boundary_indices = {
        len(sampled_keys) * delivery_no // deliveries
        for delivery_no in range(1, deliveries)
    } - {0}
    boundaries = (
        lit(sampled_keys[index]).cast("array<bigint>") for index in boundary_indices
    )
    return sum(((sort_key >= boundary).cast("int") for boundary in boundaries), lit(0))


def _write_deliveries(
    archive_df: DataFrame, delivery_no: Column, path: str, as_text: bool
) -> str:
    """Write the archive partitioned by delivery and return its checksum."""
    deliveries_df = archive_df.withColumn("delivery", delivery_no)
    observation = Observation()
    if as_text:
        sorted_df = _repartition_by_line_no(deliveries_df).sortWithinPartitions(
            "delivery", "line_no"
        )
        lines = sorted_df.observe(observation, _checksum(archive_df)).select(
            "delivery", "line_text"
        )
        lines.write.partitionBy("delivery").text(path)
    else:
        write_parquet(
            deliveries_df.observe(observation, _checksum(archive_df)), path, "delivery"
        )
    return observation.get["checksum"]


class Replay:
    """An archive split into deliveries that are moved to the ``landing`` folder one at a time.

    The archive is split once per folder. A restarted replay reuses the same files, so loaders
    neither miss nor duplicate rows. Raises ``ArchiveChangedError`` if the archive data has changed.
    """

    def __init__(
        self,
        archive_df: DataFrame,
        folder: Folder,
        deliveries: int,
        order_cols: Sequence[Column],
        as_text: bool = False,
    ):
        journal = Journal(folder / "_cuts")
        _, manifest = journal.latest()
        if not manifest:
            outbox = f"outbox-{uuid.uuid4().hex}"
            delivery_no = _delivery_no(archive_df, order_cols, deliveries)
            checksum = _write_deliveries(
                archive_df, delivery_no, (folder / outbox).path, as_text
            )
            manifest = {
                "outbox": outbox,
                "deliveries": deliveries,
                "checksum": checksum,
            }
            journal.write(1, manifest)
        elif (
            manifest["checksum"]
            != archive_df.agg(_checksum(archive_df)).first().checksum
        ):
            raise ArchiveChangedError(folder)
        self.landing = (folder / "landing").create()
        self._outbox = folder / manifest["outbox"]
        self._deliveries = manifest["deliveries"]

    @classmethod
    def of_payments(
        cls,
        raw_payments_df: DataFrame,
        folder: Folder,
        deliveries: int = NUM_DELIVERIES,
    ) -> "Replay":
        """Create a Parquet replay of raw payments, ordered by ``received_at`` and ``line_no``."""
        received_micros = expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
        )
        return cls(
            raw_payments_df, folder, deliveries, [received_micros, col("line_no")]
        )

    @classmethod
    def of_updates(
        cls,
        loan_updates_df: DataFrame,
        folder: Folder,
        deliveries: int = NUM_DELIVERIES,
    ) -> "Replay":
        """Create a Parquet replay of loan updates in the order they were sent (``update_id``)."""
        return cls(loan_updates_df, folder, deliveries, [col("update_id")])

    @classmethod
    def of_lines(
        cls, lines: DataFrame, folder: Folder, deliveries: int = NUM_DELIVERIES
    ) -> "Replay":
        """Create a text replay whose file paths and lines are ordered by ``line_no``."""
        return cls(lines, folder, deliveries, [col("line_no")], as_text=True)

    def __iter__(self) -> Iterator[Folder]:
        """Move each delivery to ``landing`` and yield its folder (empty if it has no rows)."""
        for delivery_no in range(self._deliveries):
            source_dir = self._outbox / f"delivery={delivery_no}"
            target_dir = self.landing / f"{delivery_no:06d}"
            if source_dir.exists():
                source_dir.move_to(target_dir)
            yield target_dir.create()
