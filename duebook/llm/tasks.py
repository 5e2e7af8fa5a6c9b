"""Helpers for running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.columns import temp_column_name
from duebook.storage import create_scratch_folder

# Amount of text processed per slice. Intermediate arrays use tens of times as much memory.
SLICE_LENGTH = 1 << 20
# By default Spark sends Python 64 MB batches, and each task holds several copies off-heap.
MAX_BATCH_BYTES = 4 * SLICE_LENGTH
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Arrays = Mapping[str, np.ndarray | pa.Array | list]

_shipped_to = WeakSet()
_ship_lock = threading.Lock()


def _ship_library(spark: SparkSession) -> None:
    """Ship Duebook as a zip so executors can import it without having it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        folder = create_scratch_folder(spark)
        name = f"duebook-{uuid.uuid4().hex}.zip"
        folder.write_bytes(name, archive.getvalue())
        spark.sparkContext.addPyFile((folder / name).uri)
        _shipped_to.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library, and set the Arrow batch size unless it is already configured.

    The setting must persist after this call, since Spark only reads it when an action runs.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is less than ``limit``."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def _lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy()


def with_arrow_columns(
    df: DataFrame, batch_fn: Callable[..., Arrays], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``batch_fn`` receives ``inputs`` as Arrow arrays and returns one value per row for each output
    column. The first input must contain non-null texts or lists, and is sliced to about
    ``SLICE_LENGTH`` bytes or items per call. No other column of ``df`` is serialized to Python.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(_lengths(batch.field(0)), SLICE_LENGTH):
                values = batch_fn(*batch[row_slice].flatten())
                yield pa.RecordBatch.from_pydict(values, arrow_schema).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_column = temp_column_name()
    result_df = df.withColumn(result_column, process_batches(input_struct)).drop(
        *spark_schema.names
    )
    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    return result_df.select("*", inline(array(result_column))).drop(result_column)


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows matching ``schema``."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(values, arrow_schema)
            for values in partition_fn(batches)
        )

    return df.mapInArrow(process_batches, spark_schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches.

    The caller must ensure that all rows for a single key fit in memory.
    """
    pending = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield rows[:last_key_start]
        pending = rows[last_key_start:]
    if pending is not None:
        yield pending
