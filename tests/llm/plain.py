"""Naive reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def compute_base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash of the text's three-word shingles."""
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(
    fingerprints: Sequence[int], max_distance: int = 3
) -> list[int]:
    """Cluster unsigned fingerprints by Hamming distance, labeling each cluster by lowest index."""
    hashes = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for start in range(len(hashes)):
        stack = [start] if labels[start] < 0 else []
        while stack:
            is_neighbor = np.bitwise_count(hashes ^ hashes[stack.pop()]) <= max_distance
            unvisited_neighbors = np.flatnonzero(is_neighbor & (labels < 0))
            labels[unvisited_neighbors] = start
            stack += unvisited_neighbors.tolist()
    return labels.tolist()


def remove_duplicate_substrings(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list[tuple], bytes]]:
    """For each text, return the spans covered by duplicate byte windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
        for text in encoded
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    results = []
    for text, text_windows in zip(encoded, windows):
        mask = bytearray(len(text))
        for start in (i for i, window in enumerate(text_windows) if counts[window] > 1):
            mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, is_masked in zip(text, mask) if not is_masked))
        )
    return results
