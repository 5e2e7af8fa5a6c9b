"""Linear-time byte-pair encoding (BPE) that does not replay merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's text on its own yields the same two tokens. The encoder therefore picks the
longest matching token that is compatible with the previous one, and backtracks if there is none.
Each prefix of a word has a unique encoding, so no position is reached twice (van Antwerpen and
Neubeck, "So Many Tokens, So Little Time", 2024).
"""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence

import ahocorasick

# Sentinel for the vocabulary's end-of-word suffix. Byte-level symbols never include it.
WORD_END = " "
# Maximum size of the lazily populated token pair compatibility cache.
MAX_CACHED_PAIRS = 500_000

_UNMERGED = -1


class BoundedCache(dict):
    """A memoization cache that is cleared whenever it would exceed ``max_size`` entries."""

    def __init__(
        self,
        function: Callable,
        max_size: int,
        should_cache: Callable = lambda key: True,
    ):
        self._function = function
        self._most = max_size
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        result = self._function(key)
        if self._worth_keeping(key):
            if len(self) >= self._most:
                self.clear()
            self[key] = result
        return result


class BacktrackingEncoder:
    """BPE encoder for single words, given as strings of vocabulary symbols."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        suffix: str = "",
    ):
        self._ids = max(vocabulary.values()) + 1
        self._word_end = WORD_END if suffix else ""
        token_to_text = {
            token: (
                text.removesuffix(suffix) + self._word_end
                if text.endswith(suffix)
                else text
            )
            for text, token in vocabulary.items()
        }
        self._length = [len(token_to_text.get(token, "")) for token in range(self._ids)]
        self._compatible = BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, self._ids)), MAX_CACHED_PAIRS
        )

        # Lookup tables: token -> merge rank, token -> source pair, and pair -> merge rank.
        self._rank = {
            token: _UNMERGED
            for token, text in token_to_text.items()
            if len(text.removesuffix(self._word_end)) == 1
        }
        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._learn_merges(vocabulary, merges)

        reachable = {token_to_text[token]: token for token in self._rank}
        self._automaton = ahocorasick.Automaton()
        self._next_shorter: dict[int, int | None] = {}
        for text, token in reachable.items():
            self._automaton.add_word(text, (len(text) - 1, token))
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._automaton.make_automaton()

    def _learn_merges(
        self, vocabulary: Mapping[str, int], merges: Iterable[Sequence[str]]
    ) -> None:
        """Record the reachable merges, skipping any that an earlier merge always preempts."""
        used_tokens = set()
        for rank, (first, second) in enumerate(merges):
            token, pair = vocabulary[first + second], (
                vocabulary[first],
                vocabulary[second],
            )
            used_tokens.update(pair)
            if all(part in self._rank for part in pair) and self._stay_apart(*pair):
                if token in used_tokens:
                    raise ValueError(
                        f"{first + second!r} is merged further before it is made"
                    )
                self._rank[token], self._parts[token], self._merge_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, by undoing merges in reverse order."""
        rank = self._rank
        merge_rank = self._merge_rank
        rank_limit = math.inf
        while merge_rank.get((left, right), math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._parts[left][1]
            elif rank[right] != _UNMERGED:
                # If the same merge applies at two positions, the leftmost takes precedence.
                rank_limit = rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token IDs that applying the merges in rank order would produce."""
        word += self._word_end
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for end, (offset, token) in self._automaton.iter(word):
            longest_match[end - offset] = token

        compatible = self._compatible
        num_ids = self._ids
        token_lengths = self._length
        tokens, pos, candidate = [], 0, longest_match[0]
        while pos < len(word):
            if candidate is None:
                if not tokens:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                last_token = tokens.pop()
                pos -= token_lengths[last_token]
                candidate = self._next_shorter[last_token]
            elif not tokens or compatible[tokens[-1] * num_ids + candidate]:
                tokens.append(candidate)
                pos += token_lengths[candidate]
                candidate = longest_match[pos]
            else:
                candidate = self._next_shorter[candidate]
        return tokens
