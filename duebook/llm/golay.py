"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords.
A word's fuzzy hash is the set of codewords to which it and its 23 neighbors decode, and has either
one or six members. Two words that differ in one or two bits have overlapping neighborhoods, so
their hashes always share a codeword.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
MAX_CODEWORDS = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    remainders = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (shift + CHECK_BITS)) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return remainders


@cache
def _errors_by_syndrome() -> np.ndarray:
    """Build a table of all error patterns up to weight 4, indexed by syndrome, padded with -1."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    table = np.full((1 << CHECK_BITS, MAX_CODEWORDS), -1)
    for error, syndrome in zip(errors, syndromes(np.array(errors))):
        table[syndrome, table[syndrome].argmin()] = error
    return table


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' fuzzy hashes as parallel arrays of word positions and codeword indices."""
    errors = _errors_by_syndrome()[syndromes(words)]
    positions, slots = np.nonzero(errors >= 0)
    return positions, (words[positions] ^ errors[positions, slots]) >> CHECK_BITS
