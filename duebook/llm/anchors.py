"""Content-defined chunking in which identical windows always get the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the substring starting at the eight-byte
sequence with the smallest hash. It depends only on the window's bytes. Adjacent windows usually
share an anchor, and each such run of windows forms a chunk.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from duebook.llm.arrays import sliding_uint64, flatten_to_bytes, find_runs

# Number of windows processed per block, sized so that the arrays fit in the CPU cache.
BLOCK_WINDOWS = 1 << 15
# Fibonacci hashing constant (2**64 / golden ratio): odd, with well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _find_minimizers(data: np.ndarray, n_candidates: int) -> np.ndarray:
    """For each offset, find the first position of the minimum of the next ``n_candidates`` hashes."""
    ranks = sliding_uint64(data) * HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(data), dtype=np.uint64
    )
    span = 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        span = span + step
    return (ranks & _POSITION_MASK).view(np.int64)


def _hash_byte_ranges(
    data: memoryview, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    slices = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, slices, repeat(seed)), np.uint64).view(
        np.int64
    )


def _find_anchor_runs(
    data: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[np.ndarray]:
    """Yield, per block, the start and anchor offsets of each run of windows sharing an anchor."""
    for block_start in range(0, len(data) - window_size + 1, BLOCK_WINDOWS):
        block = data[block_start : block_start + BLOCK_WINDOWS + window_size - 1]
        anchors = _find_minimizers(block, window_size - anchor_size + 1)[
            : len(block) - window_size + 1
        ]
        starts, _ = find_runs(anchors)
        yield np.stack([starts, anchors[starts]]) + block_start


def split_into_chunks(
    texts: pa.Array, window_size: int, anchor_size: int
) -> dict[str, np.ndarray]:
    """Split the texts into chunks that cover every window exactly once. Sizes are in bytes.

    Each chunk belongs to the text at index ``owner`` and covers ``windows`` windows from offset
    ``start``. ``anchor`` and ``piece`` are the hashes of the anchor and the chunk. Consecutive
    identical chunks, as in a text that repeats one word, are run-length encoded as a single entry
    with the count in ``repeats``.
    """
    data, offsets = flatten_to_bytes(texts)
    runs = np.hstack(
        [np.zeros((2, 0), np.int64), *_find_anchor_runs(data, window_size, anchor_size)]
    )
    run_starts, run_anchors = runs[:, find_runs(runs[1])[0]]

    # Runs span the concatenated texts, so split them where each text's windows begin and end.
    first_windows = offsets[:-1]
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, first_windows, window_ends]))
    starts = boundaries[:-1]
    n_windows = np.diff(boundaries)
    text_indices = np.searchsorted(first_windows, starts, "right") - 1
    is_valid = (n_windows > 0) & (starts < window_ends[text_indices])
    starts = starts[is_valid]
    n_windows = n_windows[is_valid]
    text_indices = text_indices[is_valid]

    chunk_hashes = _hash_byte_ranges(
        data.data, starts, starts + n_windows + window_size - 1, seed=0
    )
    first_indices, repeats = find_runs(text_indices, chunk_hashes)
    starts = starts[first_indices]
    text_indices = text_indices[first_indices]
    anchors = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return {
        "owner": text_indices,
        "start": (starts - offsets[text_indices]).astype(np.int32),
        "windows": n_windows[first_indices].astype(np.int32),
        "repeats": repeats.astype(np.int32),
        "anchor": _hash_byte_ranges(data.data, anchors, anchors + anchor_size, seed=1),
        "piece": chunk_hashes[first_indices],
    }
