"""Exact substring deduplication across a corpus, using a distributed suffix array.

A window is the first ``min_bytes`` of a suffix. Identical windows have the same anchor, so the
suffix array is built in buckets, one per anchor, and duplicates are adjacent within a bucket:

1. Split texts into chunks and shuffle only their hashes and positions. A chunk with a unique
   anchor cannot contain a duplicate and is filtered out.
2. Fetch the bytes of each remaining distinct chunk from one of its occurrences.
3. Sort the suffixes of each bucket's chunks. A skewed bucket with too many distinct chunks, such as
   at the boundary of a very common passage, is instead re-chunked with longer anchors. In the limit
   the anchor is the whole window, and its bucket has a single chunk.
4. Join each chunk's duplicate ranges back to all its occurrences.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from duebook.llm.anchors import split_into_chunks
from duebook.llm.arrays import flatten_to_bytes, concat_ranges, find_runs
from duebook.llm.columns import TEXT_HASH_COLUMNS, pack_row, hash_text, unpack_row
from duebook.llm.suffix_sort import sort_suffixes
from duebook.llm.tasks import (
    SLICE_LENGTH,
    map_batches,
    slice_by_size,
    rebatch_by_key,
    with_arrow_columns,
)
from duebook.operators.copies import keep_first
from duebook.operators.lookup import lookup_join
from duebook.operators.sieve import apply_bloom_filter
from duebook.session import use_default_setting
from duebook.storage import materialize

MIN_BYTES = 200
MIN_ANCHOR_BYTES = 8
# Maximum number of distinct chunks per anchor that are sorted together.
MAX_BUCKET_SIZE = 256
SUFFIX_BATCH_SIZE = 1 << 16
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A chunk is identified by its anchor hash and its content hash.
CHUNK_KEY = ("anchor", "piece")


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    text: str = "text",
    largest_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``removed``, the duplicate byte ranges of each full text, and ``kept``, the other bytes.

    A byte is removed if it is part of a ``min_bytes`` window of UTF-8 that also occurs elsewhere,
    in the same text or another. All occurrences are removed, including the first. ``removed`` lists
    maximal half-open ranges ``[start, end)`` in order. A range may split a multibyte character,
    which is why ``kept`` is binary.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Identical
    rows count as duplicates of each other. Every row is returned, so empty input gives an empty
    result. Other columns pass through, including nulls, unless an output column has the same name.
    """
    if min_bytes < MIN_ANCHOR_BYTES:
        raise ValueError(f"a passage has at least {MIN_ANCHOR_BYTES} bytes")
    content = coalesce(col("row")[text].cast("string"), lit("")).cast("binary")
    packed_df = pack_row(docs).select("row", *hash_text(content))
    texts = packed_df.select(
        *TEXT_HASH_COLUMNS, content.alias("bytes"), lit(False).alias("has_copy")
    )
    anchor_bytes = max(min_bytes // 5, MIN_ANCHOR_BYTES)
    # Every step is materialized to shared storage, after which its shuffle files only waste disk.
    with use_default_setting(docs.sparkSession, SHUFFLE_CLEANUP, "true"):
        ranges_df = _find_repeated_windows(
            texts, min_bytes, anchor_bytes, largest_bucket
        )
        text_ranges_df = materialize(_collect_ranges(ranges_df, TEXT_HASH_COLUMNS))

    schema = "removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
    joined_df = lookup_join(packed_df, text_ranges_df, TEXT_HASH_COLUMNS)
    deduped_df = with_arrow_columns(
        joined_df,
        partial(_remove_byte_ranges, min_bytes),
        schema,
        content,
        col("found"),
    )
    return unpack_row(deduped_df, removed=col("removed"), kept=col("kept"))


def _collect_ranges(found: DataFrame, key_columns: tuple[str, str]) -> DataFrame:
    """Collect ranges into one row per text or chunk, with at most one range per window."""
    return found.groupBy(*key_columns).agg(
        collect_set(struct("first", "end")).alias("found")
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_bytes: int, largest_bucket: int
) -> DataFrame:
    """Return the offset ranges ``[first, end)`` where duplicate windows start in each text.

    The result is keyed by ``TEXT_HASH_COLUMNS``. ``texts`` must have those columns, ``bytes``, and
    ``has_copy``, which is true if the row represents two or more occurrences.
    """
    candidates_df = materialize(_find_candidate_chunks(texts, window, anchor_bytes))
    chunks_df = _with_chunk_bytes(candidates_df, texts, window)
    if (
        anchor_bytes == window
        or (
            skewed_anchors_df := _find_skewed_anchors(candidates_df, largest_bucket)
        ).isEmpty()
    ):
        ranges_df = _find_repeats_by_bucket(chunks_df, window)
    else:
        chunks_df = materialize(chunks_df)
        skewed_chunks_df = lookup_join(
            chunks_df, skewed_anchors_df, ["anchor"], "left_semi"
        )
        skewed_chunks_df = materialize(
            skewed_chunks_df.withColumnsRenamed(dict(zip(CHUNK_KEY, TEXT_HASH_COLUMNS)))
        )
        next_anchor_bytes = window - (window - anchor_bytes) // 16
        ranges_df = _find_repeats_by_bucket(
            lookup_join(chunks_df, skewed_anchors_df, ["anchor"], "left_anti"), window
        ).union(
            _find_repeated_windows(
                skewed_chunks_df, window, next_anchor_bytes, largest_bucket
            )
        )
    joined_df = lookup_join(
        candidates_df, _collect_ranges(ranges_df, CHUNK_KEY), CHUNK_KEY, "inner"
    )
    # A consecutively repeated chunk matches in full, so its single range extends over the whole run.
    return joined_df.select(
        *TEXT_HASH_COLUMNS, "start", "repeats", inline("found")
    ).selectExpr(
        *TEXT_HASH_COLUMNS, "start + first AS first", "start + end * repeats AS end"
    )


def _find_skewed_anchors(candidates_df: DataFrame, largest_bucket: int) -> DataFrame:
    bucket_sizes_df = candidates_df.groupBy("anchor").agg(
        count_distinct("piece").alias("pieces")
    )
    return materialize(
        bucket_sizes_df.where(col("pieces") > largest_bucket).select("anchor")
    )


def _find_candidate_chunks(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the chunk occurrences whose anchor appears at least twice across all texts."""
    schema = """high BIGINT, low BIGINT, start INT, windows INT, repeats INT, anchor BIGINT,
        piece BIGINT, has_copy BOOLEAN, shared BOOLEAN, scattered BOOLEAN"""
    # Sort for determinism: a retried task must form the same batches and salt the same chunks.
    sorted_df = texts.sortWithinPartitions(*TEXT_HASH_COLUMNS)
    chunks_df = map_batches(
        sorted_df, partial(_chunk_batches, window, anchor_bytes), schema
    )
    salt = when(col("scattered"), xxhash64("high", "start", spark_partition_id()))
    anchor_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        chunks_df.withColumn("salt", salt)
        .withColumn("shared", col("shared") | (anchor_count > 1))
        .where("shared")
        .drop("shared", "scattered", "salt")
    )


def _chunk_batches(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Split texts into chunks, and flag anchors that repeat within their batch as ``shared``.

    One chunk per anchor and batch stays unsalted to detect matches across batches. The rest are
    already known to be shared, so they are flagged ``scattered`` for salting, which prevents skew
    from hot anchors.
    """
    for batch in batches:
        parts = []
        for row_slice in slice_by_size(
            pc.binary_length(batch["bytes"]).to_numpy(), SLICE_LENGTH
        ):
            parts.append(
                split_into_chunks(batch["bytes"][row_slice], window, anchor_bytes)
            )
            parts[-1]["owner"] += row_slice.start
        chunks = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        source_rows = batch.select([*TEXT_HASH_COLUMNS, "has_copy"]).take(
            chunks.pop("owner")
        )
        _, first_indices, inverse_indices, counts = np.unique_all(chunks["anchor"])
        has_duplicate = np.asarray(source_rows["has_copy"]) | (chunks["repeats"] > 1)
        yield {
            **chunks,
            **{name: source_rows[name] for name in TEXT_HASH_COLUMNS},
            "has_copy": has_duplicate,
            "shared": has_duplicate | (counts[inverse_indices] > 1),
            "scattered": first_indices[inverse_indices]
            != np.arange(len(inverse_indices)),
        }


def _with_chunk_bytes(
    candidates_df: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Fetch the bytes of each distinct chunk from a single ``source`` occurrence.

    A Bloom filter drops most texts without candidate chunks before the shuffle.
    """
    distinct_df = candidates_df.groupBy(*CHUNK_KEY).agg(
        expr("count(*) > 1 OR bool_or(has_copy) AS has_copy"),
        F.min(struct(*TEXT_HASH_COLUMNS, "start", "windows")).alias("source"),
    )
    request = struct(*CHUNK_KEY, "has_copy", "source.start", "source.windows")
    requests_df = distinct_df.groupBy(
        *(f"source.{name}" for name in TEXT_HASH_COLUMNS)
    ).agg(collect_list(request).alias("requests"))
    prefiltered_df = apply_bloom_filter(texts, ["high"], candidates_df.select("high"))
    sources_df = keep_first(prefiltered_df, TEXT_HASH_COLUMNS, [lit(0)]).join(
        requests_df.hint("merge"), list(TEXT_HASH_COLUMNS)
    )
    schema = "anchor BIGINT, piece BIGINT, bytes BINARY, has_copy BOOLEAN"
    return map_batches(
        sources_df.select("bytes", "requests"),
        partial(_extract_chunk_bytes, window),
        schema,
    )


def _extract_chunk_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        estimated_bytes = pc.list_value_length(batch["requests"]).to_numpy() * np.int64(
            window
        )
        for row_slice in slice_by_size(estimated_bytes, SLICE_LENGTH):
            data, offsets = flatten_to_bytes(batch["bytes"][row_slice])
            requests_by_text = batch["requests"][row_slice]
            requests = pa.RecordBatch.from_struct_array(requests_by_text.flatten())
            starts = np.repeat(
                offsets[:-1], pc.list_value_length(requests_by_text).to_numpy()
            )
            starts += requests["start"].to_numpy()
            ends = starts + requests["windows"].to_numpy() + window - 1
            byte_slices = map(slice, starts.tolist(), ends.tolist())
            yield {
                **{name: requests[name] for name in (*CHUNK_KEY, "has_copy")},
                "bytes": list(map(data.tobytes().__getitem__, byte_slices)),
            }


def _find_repeats_by_bucket(chunks_df: DataFrame, window: int) -> DataFrame:
    """Return the ranges of duplicate windows within each anchor bucket, keyed by ``CHUNK_KEY``."""
    partitioned_df = chunks_df.repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor BIGINT, piece BIGINT, first INT, end INT"
    return map_batches(partitioned_df, partial(_search_batches, window), schema)


def _search_batches(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in rebatch_by_key(batches, "anchor"):
        starts, sizes = find_runs(batch["anchor"].to_numpy())
        window_counts = pc.binary_length(batch["bytes"]).to_numpy() - window + 1
        for bucket_slice in slice_by_size(
            np.add.reduceat(window_counts, starts), SUFFIX_BATCH_SIZE
        ):
            yield _search_buckets(
                batch.slice(starts[bucket_slice.start], sizes[bucket_slice].sum()),
                window,
            )


def _search_buckets(chunks: pa.RecordBatch, window: int) -> dict:
    """Build a suffix array over complete buckets, and derive duplicate ranges from its ties."""
    data, offsets = flatten_to_bytes(chunks["bytes"])
    window_counts = np.diff(offsets) - window + 1
    bucket_sizes = np.add.reduceat(
        window_counts, find_runs(chunks["anchor"].to_numpy())[0]
    )
    suffix_array, ties = sort_suffixes(
        data, concat_ranges(offsets[:-1], window_counts), bucket_sizes, window
    )

    weights = np.repeat(1 + np.asarray(chunks["has_copy"]), np.diff(offsets))
    group_ids = np.cumsum(~ties)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array] = (
        np.bincount(group_ids, weights[suffix_array])[group_ids] > 1
    )

    starts, lengths = find_runs(is_duplicate)
    starts, lengths = starts[is_duplicate[starts]], lengths[is_duplicate[starts]]
    chunk_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        **{name: chunks[name].take(chunk_indices) for name in CHUNK_KEY},
        "first": (starts - offsets[chunk_indices]).astype(np.int32),
        "end": (starts + lengths - offsets[chunk_indices]).astype(np.int32),
    }


def _remove_byte_ranges(
    window: int, texts: pa.Array, found: pa.ListArray
) -> dict[str, list]:
    """Merge duplicate windows into byte ranges, and concatenate the bytes outside those ranges."""
    flat_ranges = found.flatten()
    bounds = zip(
        flat_ranges.field("first").to_numpy().tolist(),
        flat_ranges.field("end").to_numpy().tolist(),
    )
    removed_spans, deduped_texts = [], []
    for text, count in zip(
        texts.to_pylist(), pc.list_value_length(found).fill_null(0).to_pylist()
    ):
        spans = []
        for span_start, end in sorted(islice(bounds, count)):
            if spans and span_start <= spans[-1][1]:
                span_start = spans.pop()[0]
            spans.append((span_start, end + window - 1))
        split_points = [0, *chain.from_iterable(spans), len(text)]
        removed_spans.append(spans)
        deduped_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(split_points[::2], split_points[1::2])
            )
        )
    return {"removed": removed_spans, "kept": deduped_texts}
