"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place destroys the old table before the new one is complete. Instead, every
write goes to a new folder, and a small JSON commit file then lists the folders that make up the
table::

    fct_payments/
        _commits/0000000002.json
        write=5f0c.../payment_month=2025-04-01/part-....parquet

A failed job leaves only uncommitted files. Readers keep the snapshot they opened, and no data is
ever deleted. ``Table.paths`` lists the current folders for external tools, and ``Table.superseded``
lists the folders that a retention job may delete.
"""

import json
import logging
import time
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from hashlib import sha256
from statistics import median_low

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count, count_if, expr, when
from pyspark.sql.types import StructType

from duebook.operators.rows import ValidatedRows, create_empty_df
from duebook.operators.sieve import apply_bloom_filter, split_by_bloom_filter
from duebook.operators.sizing import TARGET_TASK_BYTES, fits_broadcast, is_small
from duebook.session import use_default_setting
from duebook.storage import Folder, Journal, write_parquet

log = logging.getLogger(__name__)

# Partition values for an unpartitioned table and for Spark's null partition.
UNPARTITIONED = "all"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

BUCKET_BYTES = 64 << 20
MAX_BUCKETS = 4096
SAMPLED_BUCKETS = 5
# A batch with more rows than this per bucket touches practically every bucket.
MAX_ROWS_PER_BUCKET = 100
# Compact a partition's small folders once it has this many folders.
MOST_APPENDS = 32

# The guard is an invalid Parquet file in an invalid partition folder, so reading the table root
# directly fails instead of returning rows from every version.
GUARD_FOLDER = "READ=only-the-current-paths"
GUARD_FILE = "README.parquet"
GUARD_TEXT = "This folder holds every version of a table. 'duebook paths' lists the current one.\n"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec based on a SQL ``expression`` that returns a date, integer or boolean.

    ``name`` is a table column only if the written DataFrame contains it. With ``rebalance``, rows
    are first shuffled to even out file sizes: small partitions share a task, large ones are split.
    """

    name: str
    expression: str
    rebalance: bool = True
    buckets: int = 0


def hash_buckets(key: str, table_bytes: int) -> Partitioning | None:
    """Return a hash partitioning on ``key`` with buckets of about ``BUCKET_BYTES``.

    This limits the I/O for a batch with few keys. Returns None if the table fits in one bucket.
    """
    num_buckets = min(table_bytes // BUCKET_BYTES + 1, MAX_BUCKETS)
    partitioning = Partitioning(
        "bucket", f"pmod(xxhash64({key}), {num_buckets})", buckets=num_buckets
    )
    return partitioning if num_buckets > 1 else None


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    ``folders`` maps partition values to data folders. ``origin`` is the version at which the table
    was last fully replaced. ``batch`` is the last batch loaded since then, and ``batch_write`` is
    its write folder. ``write`` and ``metrics`` describe the write that produced this version.
    """

    version: int = 0
    schema: dict = field(default_factory=dict)
    partitioning: Partitioning | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    origin: int = 0
    batch: str = ""
    batch_write: str = ""
    write: str = ""
    metrics: dict = field(default_factory=dict)
    committed_at: str = ""

    @classmethod
    def parse(cls, entry: dict) -> "Commit":
        partition_spec = entry.get("partitioning")
        return cls(
            **{
                **entry,
                "partitioning": partition_spec and Partitioning(**partition_spec),
            }
        )


@dataclass(frozen=True)
class PendingWrite:
    """Data files that have been written but not yet committed."""

    name: str
    schema: StructType
    partitioning: Partitioning | None
    folders: dict[str, str]
    metrics: dict


class Table:
    """A versioned table that supports concurrent readers and a single writer.

    If ``declared_schema`` is set, such as ``id BIGINT, name STRING``, writes must match it.
    """

    def __init__(self, folder: Folder, declared_schema: str | None = None):
        self.folder = folder
        self.declared_schema = declared_schema
        self._commits = Journal(folder / "_commits")

    def latest(self) -> Commit:
        """Return the current commit, or version 0 if the table has never been written."""
        return Commit.parse(self._commits.latest()[1])

    def history(self, limit: int = 100) -> list[Commit]:
        """Return the latest ``limit`` commits, oldest first."""
        return [Commit.parse(entry) for entry in self._commits.entries(limit)]

    def exists(self) -> bool:
        return self.latest().version > 0

    def has_loaded(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed since the table was last replaced."""
        commit = self.latest()
        return (
            batch == commit.batch
            or (self.folder / _batch_marker_path(commit, batch)).exists()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partition values."""
        commit = self.latest()
        selected = commit.folders if partitions is None else partitions
        return self._scan(
            commit, [path for key in selected for path in commit.folders.get(key, ())]
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df`` on its columns, plus Bloom filter false positives.

        Only partitions that can contain a match are scanned, and table data is not shuffled.
        """
        return apply_bloom_filter(
            self.read(self.partitions_of(keys_df)), keys_df.columns, keys_df
        )

    def read_last_batch(self) -> DataFrame:
        """Read the rows added or rewritten by the latest batch. Valid only until ``tidy`` runs."""
        commit = self.latest()
        return self._scan(commit, _get_data_folders(commit, commit.batch_write))

    def read_last_write(self) -> DataFrame:
        """Read the rows added or rewritten by the latest commit."""
        commit = self.latest()
        return self._scan(commit, _get_data_folders(commit, commit.write))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        partitioning = self.latest().partitioning
        if not partitioning:
            return [UNPARTITIONED]
        partition_col = expr(partitioning.expression).cast("string")
        return [
            row[0] or NULL_PARTITION
            for row in df.select(partition_col).distinct().collect()
        ]

    def paths(self) -> list[str]:
        """Return the Parquet folders of the current version, for external tools to read."""
        return [(self.folder / path).path for path in _get_data_folders(self.latest())]

    def superseded(self) -> list[str]:
        """Return data folders not referenced by the current version, including failed writes."""
        active = set(_get_data_folders(self.latest()))
        active_parents, candidates = {
            path.split("/")[0] for path in active
        } - active, []
        for write in (
            name for name in self.folder.names() if name.startswith("write=")
        ):
            entries = (self.folder / write).names() if write in active_parents else ()
            candidates += [f"{write}/{entry}" for entry in entries if "=" in entry] or [
                write
            ]
        return [(self.folder / path).path for path in candidates if path not in active]

    def replace(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        *,
        measures: Mapping[str, Column] | None = None,
        batch: str | None = None,
        notes: Mapping | None = None,
    ) -> "Table":
        """Replace the table with ``df`` and reset its record of loaded batches."""
        return self.commit(
            self.draft(df, partitioning, measures), batch=batch, notes=notes
        )

    def rewrite(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        *,
        measures: Mapping[str, Column] | None = None,
        batch: str | None = None,
    ) -> "Table":
        """Overwrite the table with ``df``, preserving its record of loaded batches."""
        pending = self.draft(df, partitioning, measures)
        return self.commit(pending, replacing=self.latest().folders, batch=batch)

    def split(
        self,
        partitioning: Partitioning,
        df: DataFrame | None = None,
        batch: str | None = None,
    ) -> "Table":
        """Rewrite the table with a low-cardinality ``partitioning``, such as by month.

        A large table is not shuffled: each task partitions an input split that it can sort in
        memory. If ``df`` is given, it replaces the existing rows.
        """
        df = self.read() if df is None else df
        if is_small(df):
            return self.rewrite(df, partitioning, batch=batch)
        with use_default_setting(
            self.folder.spark, "spark.sql.files.maxPartitionBytes", TARGET_TASK_BYTES
        ):
            pending = self.draft(self.read(()), partitioning, unchanged=df)
        return self.commit(pending, replacing=self.latest().folders, batch=batch)

    def append(self, df: DataFrame, batch: str) -> "Table":
        """Append one batch of rows."""
        return self.commit(
            self.draft(df, self.latest().partitioning), replacing=(), batch=batch
        )

    def merge(
        self,
        df: DataFrame,
        deletes_df: DataFrame,
        keys: Sequence[str],
        batch: str | None = None,
        first_layout: Partitioning | None = None,
    ) -> "Table":
        """Delete the existing rows that match ``deletes_df`` on ``keys``, and insert ``df``.

        ``deletes_df`` must also contain the columns used by the partition expression. Only its
        partitions are rewritten; new rows for other partitions are appended. Affected partitions
        are scanned once if the delete keys can be broadcast, otherwise twice to avoid a shuffle.

        An existing unpartitioned table is partitioned by ``first_layout`` in the same write.
        """
        affected_partitions = []
        unchanged_df = None
        partitioning = self.latest().partitioning
        if self.exists() and (affected_partitions := self.partitions_of(deletes_df)):
            delete_keys = deletes_df.select(
                *(col(key).alias(f"_gone_{key}") for key in keys)
            )
            join_condition = [col(key).eqNullSafe(col(f"_gone_{key}")) for key in keys]
            if fits_broadcast(delete_keys):
                candidates_df = self.read(())
                unchanged_df = self.read(affected_partitions).join(
                    broadcast(delete_keys), join_condition, "left_anti"
                )
            else:
                candidates_df, unchanged_df = split_by_bloom_filter(
                    self.read(affected_partitions), keys, delete_keys
                )
            df = candidates_df.join(
                delete_keys, join_condition, "left_anti"
            ).unionByName(df)
            if first_layout and not partitioning:
                return self.split(first_layout, unchanged_df.unionByName(df), batch)
        pending = self.draft(df, partitioning, unchanged=unchanged_df)
        return self.commit(pending, replacing=affected_partitions, batch=batch)

    def clear(self) -> "Table":
        """Truncate the table, preserving its record of loaded batches."""
        commit = self.latest()
        if commit.folders:
            empty_write = PendingWrite(
                "none", StructType.fromJson(commit.schema), None, {}, {"row_count": 0}
            )
            self.commit(empty_write, replacing=commit.folders)
        return self

    def tidy(
        self, bucket_key: str | None = None, coming: DataFrame | None = None
    ) -> "Table":
        """Compact small files and rebucket the table as it grows. Call this between batches.

        Partitions with at least ``MOST_APPENDS`` folders have their small folders compacted. With
        a ``bucket_key``, the table is also rebucketed once its buckets have doubled in size.
        Rebucketing is deferred while the next batch, ``coming``, is too large to prune any bucket.
        """
        commit = self.latest()
        if bucket_key and commit.folders:
            sampled = list(commit.folders.values())[:SAMPLED_BUCKETS]
            median_bytes = median_low(
                sum(map(self._bytes_in, paths)) for paths in sampled
            )
            num_buckets = commit.partitioning.buckets if commit.partitioning else 1
            target = hash_buckets(bucket_key, median_bytes * len(commit.folders))
            if (
                not num_buckets
                or target
                and target.buckets > 2 * num_buckets
                and _can_prune_buckets(coming, target)
            ):
                return self.rewrite(self.read(), target)
        to_compact = [
            path
            for paths in commit.folders.values()
            for path in self._worth_merging(paths)
        ]
        if to_compact:
            self.commit(
                self.draft(self._scan(commit, to_compact), commit.partitioning),
                replacing=to_compact,
            )
        return self

    def draft(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        measures: Mapping[str, Column] | None = None,
        unchanged: DataFrame | None = None,
    ) -> PendingWrite:
        """Stage ``df`` in a new folder, collecting the row count and ``measures`` in the same pass.

        Existing rows passed as ``unchanged`` are included in the write without being shuffled.
        """
        name = f"write={uuid.uuid4().hex}"
        schema = df.schema
        start_time = time.monotonic()
        partition_cols = (
            {partitioning.name: expr(partitioning.expression)} if partitioning else {}
        )
        df = df.withColumns(partition_cols)
        if partitioning and partitioning.rebalance:
            df = df.hint("rebalance", partitioning.name)
        if unchanged is not None:
            df = df.unionByName(unchanged.withColumns(partition_cols))
        observation = Observation()
        aggregates = {"row_count": count("*"), **(measures or {})}
        observed_df = df.observe(
            observation, *(v.alias(k) for k, v in aggregates.items())
        )
        target = self.folder / name
        write_parquet(
            observed_df, target.path, partitioning and partitioning.name, portable=True
        )

        folders = {UNPARTITIONED: name}
        if partitioning:
            partition_dirs = (entry for entry in target.names() if "=" in entry)
            folders = {
                entry.split("=")[1]: f"{name}/{entry}" for entry in partition_dirs
            }
        metrics = {
            **observation.get,
            "seconds": round(time.monotonic() - start_time, 3),
        }
        return PendingWrite(name, schema, partitioning, folders, metrics)

    def commit(
        self,
        pending: PendingWrite,
        *,
        replacing: Collection[str] | None = None,
        batch: str | None = None,
        notes: Mapping | None = None,
        new_schema: bool = False,
    ) -> "Table":
        """Commit a pending write in place of the partitions or folders listed in ``replacing``.

        If ``replacing`` is None, the whole table is replaced. ``batch`` is recorded atomically with
        the data, so loaders can skip a redelivered batch. ``notes`` are stored with the write's
        metrics. With ``new_schema``, the table adopts the write's schema, and columns missing from
        existing rows read as null.
        """
        previous = self.latest()
        expected_schema = self.declared_schema
        if previous.version and replacing is not None and not new_schema:
            expected_schema = _schema_to_ddl(StructType.fromJson(previous.schema))
        if expected_schema and _schema_to_ddl(pending.schema) != expected_schema:
            raise TypeError(
                f"{self.folder.path} takes {expected_schema}; not {_schema_to_ddl(pending.schema)}"
            )

        version = previous.version + 1
        if version == 1 and not (self.folder / GUARD_FOLDER / GUARD_FILE).exists():
            (self.folder / GUARD_FOLDER).write_text(GUARD_FILE, GUARD_TEXT)
        base_commit = Commit(origin=version) if replacing is None else previous
        # A commit records only the latest batch. Earlier batches are tracked by empty marker files.
        if batch and base_commit.batch:
            (self.folder / _batch_marker_path(base_commit, base_commit.batch)).touch()

        replaced = set(replacing or ())
        folders = {
            partition: [path for path in paths if not {partition, path} & replaced]
            for partition, paths in base_commit.folders.items()
        }
        for partition, path in pending.folders.items():
            folders.setdefault(partition, []).append(path)
        new_commit = Commit(
            version=version,
            schema=pending.schema.jsonValue(),
            partitioning=pending.partitioning,
            folders={partition: paths for partition, paths in folders.items() if paths},
            origin=base_commit.origin,
            batch=batch or base_commit.batch,
            batch_write=pending.name if batch else base_commit.batch_write,
            write=pending.name,
            metrics={**pending.metrics, **(notes or {})},
            committed_at=datetime.now(UTC).isoformat(timespec="milliseconds"),
        )
        self._commits.write(new_commit.version, asdict(new_commit))
        event = {
            "time": new_commit.committed_at,
            "table": self.folder.path,
            "version": new_commit.version,
        }
        log.info(json.dumps({**event, **new_commit.metrics}))
        return self

    def _bytes_in(self, path: str) -> int:
        return (self.folder / path).size()

    def _worth_merging(self, paths: list[str]) -> list[str]:
        """Select folders to compact, skipping the largest while it exceeds the rest combined."""
        if len(paths) < MOST_APPENDS:
            return []
        by_size = sorted((self._bytes_in(path), path) for path in paths)
        while len(by_size) > 2 and by_size[-1][0] > sum(
            size for size, _ in by_size[:-1]
        ):
            by_size.pop()
        return [path for _, path in by_size]

    def _scan(self, commit: Commit, paths: list[str]) -> DataFrame:
        if not commit.version:
            raise FileNotFoundError(f"no complete table at {self.folder.path}")
        spark = self.folder.spark
        schema = StructType.fromJson(commit.schema)
        if not paths:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema)
        if commit.partitioning and commit.partitioning.name in schema.names:
            reader = reader.option("basePath", self.folder.path)
        df = reader.parquet(*((self.folder / path).path for path in paths))
        return df.select(*schema.names) if commit.partitioning else df


def store_screened(
    validated: ValidatedRows,
    table: Table,
    quarantine: Table,
    *,
    batch: str | None = None,
    notes: Mapping | None = None,
) -> Table:
    """Write accepted rows to ``table`` and rejected rows to ``quarantine`` in a single pass.

    Both tables are replaced, or appended to if ``batch`` is given. The quarantine commits first,
    so the rejected rows are always available once ``table`` has committed.
    """
    is_accepted = col("reason").isNull()
    accepted_cols = validated.accepted_columns
    rejected_cols = validated.rejected_columns
    quarantine_only_cols = (
        when(~is_accepted, col(name)).alias(name)
        for name in rejected_cols
        if name not in accepted_cols
    )
    combined_write = table.draft(
        validated.rows.select(*accepted_cols, *quarantine_only_cols),
        Partitioning("accepted", "reason IS NULL", rebalance=False),
        {"rows_out": count_if(is_accepted)},
    )
    rows_in = combined_write.metrics["row_count"]
    rows_out = combined_write.metrics["rows_out"]

    def commit_partition(
        target: Table, columns: Collection[str], path: str | None, metrics: dict
    ) -> Table:
        schema = StructType([combined_write.schema[name] for name in columns])
        pending = PendingWrite(
            combined_write.name,
            schema,
            None,
            {UNPARTITIONED: path} if path else {},
            metrics,
        )
        if batch:
            return target.tidy().commit(pending, replacing=(), batch=batch, notes=notes)
        return target.commit(pending, notes=notes)

    if not (batch and quarantine.has_loaded(batch)):
        rejected_path = combined_write.folders.get("false")
        if rejected_path:
            (table.folder / rejected_path).move_to(
                quarantine.folder.create() / combined_write.name
            )
        commit_partition(
            quarantine,
            rejected_cols,
            rejected_path and combined_write.name,
            {"row_count": rows_in - rows_out},
        )
    counts = {
        "row_count": rows_out,
        "rows_in": rows_in,
        "rows_rejected": rows_in - rows_out,
    }
    return commit_partition(
        table,
        accepted_cols,
        combined_write.folders.get("true"),
        {**combined_write.metrics, **counts},
    )


def _can_prune_buckets(batch: DataFrame | None, partitioning: Partitioning) -> bool:
    """Return True if the batch is unknown or small enough to leave some buckets untouched."""
    max_rows = MAX_ROWS_PER_BUCKET * partitioning.buckets
    return batch is None or batch.count() <= max_rows


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{column.name} {column.dataType.simpleString().upper()}" for column in schema
    )


def _get_data_folders(commit: Commit, write: str = "") -> list[str]:
    """Return a commit's data folders, optionally limited to those created by ``write``."""
    return [
        path
        for paths in commit.folders.values()
        for path in paths
        if path.startswith(write)
    ]


def _batch_marker_path(commit: Commit, batch: str) -> str:
    return f"_batches/{commit.origin}-{sha256(batch.encode()).hexdigest()}"
