"""Depth-limited deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes by their first ``SHALLOW_BYTES``, which resolves most of them.
The remaining ties have long common prefixes that quicksort would rescan at every step, so each tied
group is sorted with a blind trie, which needs only one full comparison per suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.arrays import sliding_uint64, concat_ranges, find_runs

SHALLOW_BYTES = 32


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. ``starts`` holds contiguous buckets, which are
    sorted independently. Returns the suffix array and a mask of entries that tie with the previous
    entry.
    """
    suffix_array = starts.copy()
    ties = np.zeros(len(suffix_array), bool)
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    text = data.tobytes()
    for group_starts, sizes in _multikey_quicksort(
        sliding_uint64(data), suffix_array, bucket_sizes, shallow_depth
    ):
        pair_starts = group_starts[sizes == 2]
        needs_trie = sizes > 2
        (
            suffix_array[pair_starts],
            suffix_array[pair_starts + 1],
            ties[pair_starts + 1],
        ) = _sort_pairs(
            sliding_window_view(data, depth),
            suffix_array[pair_starts],
            suffix_array[pair_starts + 1],
        )
        for start, end in zip(
            group_starts[needs_trie].tolist(),
            (group_starts + sizes)[needs_trie].tolist(),
        ):
            group = suffix_array[start:end].tolist()
            suffix_array[start:end], ties[start:end] = _blind_sort(
                text, group, shallow_depth, depth
            )
    return suffix_array, ties


def _multikey_quicksort(
    words: np.ndarray, suffix_array: np.ndarray, sizes: np.ndarray, shallow_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort ``suffix_array`` in place by the first ``shallow_depth`` bytes of each suffix.

    Yields the starts and sizes of groups that are still tied. A symbol is eight bytes. Each step
    three-way partitions every active group around its pivot symbol, and only suffixes equal to the
    pivot advance to their next symbol.
    """
    starts = np.cumsum(sizes) - sizes
    depths = np.zeros_like(sizes)
    while len(sizes):
        is_deep = (sizes > 1) & (depths >= shallow_depth)
        yield starts[is_deep], sizes[is_deep]
        is_active = (sizes > 1) & ~is_deep
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        indices = concat_ranges(starts, sizes)
        suffixes = suffix_array[indices]
        symbols = words[suffixes + np.repeat(depths, sizes)]
        pivot_candidates = starts + np.stack(
            [np.zeros_like(sizes), sizes // 2, sizes - 1]
        )
        pivots = np.repeat(
            np.sort(words[suffix_array[pivot_candidates] + depths], axis=0)[1], sizes
        )
        partition_ids = np.repeat(3 * np.arange(len(sizes)), sizes)
        partition_ids += symbols >= pivots
        partition_ids += symbols > pivots
        permutation = np.argsort(partition_ids, kind="stable")
        suffix_array[indices], partition_ids = (
            suffixes[permutation],
            partition_ids[permutation],
        )

        partition_starts, sizes = find_runs(partition_ids)
        group, side = np.divmod(partition_ids[partition_starts], 3)
        starts = indices[partition_starts]
        depths = depths[group] + 8 * (side == 1)


def _sort_pairs(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the smaller and larger suffix of each pair, and whether they tie.

    Most deep groups are pairs. A pair's trie has a single branch, so this case is vectorized.
    """
    mismatches = windows[left] != windows[right]
    first_mismatch = mismatches.argmax(axis=1)
    left_byte = windows[left, first_mismatch]
    right_byte = windows[right, first_mismatch]
    return (
        np.where(left_byte > right_byte, right, left),
        np.where(left_byte > right_byte, left, right),
        left_byte == right_byte,
    )


@dataclass(slots=True)
class _Branch:
    """Internal blind trie node that stores only the branching offset and the bytes at that offset.

    A child is another branch or a leaf: a list of suffixes that are equal up to the sort depth.
    """

    offset: int
    children: dict[int, "_Branch | list[int]"]


def _blind_sort(
    text: bytes, suffixes: list[int], prefix_length: int, depth: int
) -> tuple[list[int], list[bool]]:
    """Sort suffixes sharing ``prefix_length`` leading bytes; flag ties with the previous entry."""
    root = {0: [suffixes[0]]}
    for suffix in suffixes[1:]:
        # Following only the branching bytes leads to a leaf with the longest common prefix.
        node = root[0]
        while type(node) is _Branch:
            children = node.children
            node = children.get(text[suffix + node.offset]) or next(
                iter(children.values())
            )
        nearest = node[0]
        suffix_bytes = text[suffix + prefix_length : suffix + depth]
        nearest_bytes = text[nearest + prefix_length : nearest + depth]
        if suffix_bytes == nearest_bytes:
            node.append(suffix)
            continue
        xor_bit_length = (
            int.from_bytes(suffix_bytes) ^ int.from_bytes(nearest_bytes)
        ).bit_length()
        offset = depth - (xor_bit_length + 7) // 8

        siblings, byte = root, 0
        while type(node := siblings[byte]) is _Branch and node.offset < offset:
            siblings, byte = node.children, text[suffix + node.offset]
        if type(node) is not _Branch or node.offset > offset:
            node = siblings[byte] = _Branch(offset, {text[nearest + offset]: node})
        node.children[text[suffix + offset]] = [suffix]

    suffix_array, ties, stack = [], [], [root[0]]
    while stack:
        node = stack.pop()
        if type(node) is _Branch:
            stack += (
                node.children[byte] for byte in sorted(node.children, reverse=True)
            )
        else:
            suffix_array += node
            ties += [False] + [True] * (len(node) - 1)
    return suffix_array, ties
