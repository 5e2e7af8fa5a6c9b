"""Utilities for Hadoop-compatible file systems and shared scratch storage."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from duebook.session import use_default_setting, run_in_parallel

# A task falls back to sorting rows by partition once it has this many output files open.
MAX_OPEN_FILES = 16


class Folder:
    """A folder accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._files.createNewFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_file = self / f"_pending-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._location, False)) as stream:
            stream.write(content)
        temp_file.move_to(self / name)


class Journal:
    """An append-only log of versioned JSON entries, each superseding the previous ones."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known: tuple[int, dict] = (0, {})

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def _read(self, version: int) -> dict:
        return json.loads(self.folder.read_text(self._name(version)))

    def latest(self) -> tuple[int, dict]:
        """Return the latest entry's version and content, or ``(0, {})`` if there is none.

        Versions are contiguous, so an exponential search finds it without listing a long journal.
        """
        version, step = self._known[0], 1
        while step:
            if (self.folder / self._name(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known[0]:
            self._known = (version, self._read(version))
        return self._known

    def entries(self, limit: int) -> list[dict]:
        """Return the latest ``limit`` entries, oldest first."""
        return [
            self._read(version) for version in range(1, self.latest()[0] + 1)[-limit:]
        ]

    def write(self, version: int, entry: dict) -> None:
        """Append the next entry. Fails if another writer has already written this version."""
        self.folder.write_text(self._name(version), json.dumps(entry))
        self._known = (version, entry)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = (
        Folder(spark, _scratch_root(spark)) / f"duebook-{uuid.uuid4().hex}"
    ).create()
    folder._files.deleteOnExit(folder._location)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        folder._files.delete(folder._location, True)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    mode: str = "error",
    portable: bool = False,
) -> None:
    """Write zstd-compressed Parquet. Concurrent writers avoid a sort when there are few partitions.

    Files use Parquet v2 delta encodings unless ``portable`` is set for use with other tools.
    """
    options = {
        "compression": "zstd",
        "parquet.writer.version": "v1" if portable else "v2",
    }
    with use_default_setting(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        rows.write.options(**options).parquet(path, mode, partition_by)


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` to an empty ``folder`` (a scratch folder by default) and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream plans
    column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark)).path
    write_parquet(rows, path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
