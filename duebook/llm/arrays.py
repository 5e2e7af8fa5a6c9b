"""Flat views of Arrow string arrays and vectorized indexing helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words with their source text indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), text_indices[is_non_empty]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read eight bytes at each offset as a big-endian uint64, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
