"""Read text files, tagging each line with its source file and line number.

Files are split across tasks, and a task does not know how many lines precede its split. A first
pass therefore counts the lines in each split without parsing them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from duebook.operators.rows import create_literal_df
from duebook.session import use_default_setting

# ``line_no`` is encoded as file number * LINES_PER_FILE + line number within the file.
# File numbers are 0-based in path order; line numbers are 1-based.
LINES_PER_FILE = 10**12

ORIGIN_COLUMNS = ("file", "file_line")


def file_number(line_no_col: str = "line_no") -> Column:
    return expr(f"{line_no_col} DIV {LINES_PER_FILE}")


@dataclass(frozen=True)
class SourceFiles:
    """Ordered file paths and line counts for one source."""

    paths: Sequence[str]
    line_counts: Sequence[int]

    def describe(self, line_no: int) -> str:
        file_no, file_line = divmod(line_no, LINES_PER_FILE)
        return f"line {file_line} of {self.paths[file_no]}"

    def locate(self, df: DataFrame, line_no_col: str = "line_no") -> DataFrame:
        """Add ``file``, ``file_line`` and ``source_line`` (the line number across all files).

        The broadcast has one row per file, so it is no larger than Spark's own file listing.
        """
        line_offsets = accumulate(self.line_counts, initial=0)
        records = [
            {"_file_no": file_no, "file": path, "_before": offset}
            for file_no, (path, offset) in enumerate(zip(self.paths, line_offsets))
        ]
        files_df = create_literal_df(
            df.sparkSession, records, "_file_no LONG, file STRING, _before LONG"
        )
        file_line = col(line_no_col) % LINES_PER_FILE
        return (
            df.join(
                broadcast(files_df), file_number(line_no_col) == col("_file_no"), "left"
            )
            .withColumns(
                {"file_line": file_line, "source_line": file_line + col("_before")}
            )
            .drop("_file_no", "_before")
        )


@dataclass(frozen=True)
class Lines:
    """Numbered text lines with their source files and headers.

    ``rows`` contains ``line_no``, ``line_text``, ``received_at`` and the ``ORIGIN_COLUMNS``.
    """

    rows: DataFrame
    files: SourceFiles
    headers: Sequence[str | None]


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file and split metadata.

    ``received_at`` is the file's modification time in UTC.
    """
    modified_millis = "unix_millis(_metadata.file_modification_time)"
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        f"timestampadd(MILLISECOND, {modified_millis}, TIMESTAMP_NTZ '1970-01-01') AS received_at",
        "value AS line_text",
    )


def scan_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a file or folder as lines with file metadata, splitting on LF, CRLF or CR by default."""
    return with_file_metadata(
        spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    )


@contextmanager
def number_lines(located: DataFrame, header_with: str | None = None) -> Iterator[Lines]:
    """Assign line numbers to lines that have file metadata.

    The result must be consumed inside the ``with`` block, which keeps the input splits stable.
    A file's header is its first non-blank line, provided that it contains ``header_with``.
    One row per split is collected and broadcast, which is no more than the scan plan already holds.
    """
    spark = located.sparkSession
    indexed_df = located.withColumns(
        {
            "_split": xxhash64("file", "split", spark_partition_id()),
            "_row": monotonically_increasing_id(),
        }
    )
    # Pin minPartitionNum so the input splits do not change if executors are added or removed.
    parallelism = spark.sparkContext.defaultParallelism
    with use_default_setting(spark, "spark.sql.files.minPartitionNum", parallelism):
        paths = []
        line_counts = []
        headers = []
        offsets = []
        for path, splits in groupby(
            _count_lines_per_split(indexed_df, header_with), attrgetter("file")
        ):
            first_line_no, line_count, header = len(paths) * LINES_PER_FILE + 1, 0, None
            for split in splits:
                offsets.append(
                    {
                        "_split": split.key,
                        "_shift": first_line_no + line_count - split.first_row,
                    }
                )
                line_count, header = line_count + split.lines, (
                    header if line_count else split.header
                )
            paths.append(path)
            line_counts.append(line_count)
            headers.append(header)

        offsets_df = broadcast(
            create_literal_df(spark, offsets, "_split BIGINT, _shift BIGINT")
        )
        offset = coalesce(
            "_shift", raise_error("the files were split anew after counting")
        )
        numbered_df = indexed_df.join(offsets_df, "_split", "left").withColumn(
            "line_no", col("_row") + offset
        )
        file_line = (col("line_no") % LINES_PER_FILE).alias("file_line")
        numbered_df = numbered_df.select(
            "line_no", "line_text", "received_at", "file", file_line
        )
        yield Lines(numbered_df, SourceFiles(paths, line_counts), headers)


def _count_lines_per_split(indexed_df: DataFrame, header_with: str | None) -> list:
    """Collect each split's first row ID, line count and candidate header, in file order."""
    text, header = col("line_text"), lit(None)
    if header_with:
        non_blank_row_id = when(text.rlike(r"\S"), col("_row"))
        header = min_by(when(text.contains(header_with), text), non_blank_row_id)
    counts_df = indexed_df.groupBy("file", "split", col("_split").alias("key")).agg(
        F.min("_row").alias("first_row"),
        count("*").alias("lines"),
        header.alias("header"),
    )
    return sorted(counts_df.collect())
