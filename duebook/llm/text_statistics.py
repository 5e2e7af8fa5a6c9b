"""Text statistics used by the quality rules and the quality classifier."""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from duebook.llm.arrays import split_words
from duebook.llm.columns import text_or_empty
from duebook.llm.stop_words import PUNCTUATION, STOP_WORDS
from duebook.llm.tasks import with_arrow_columns

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in a run of three that the text holds twice or more",
    "n_lines": "lines that have a word",
    "n_ended_lines": "lines that end as a sentence does",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stop_words": "function words",
    "n_letter_words": "words of nothing but letters, apart from punctuation at their ends",
    "n_upper_words": "words of two or more characters whose letters are all capitals",
    "n_digit_words": "words with a digit",
    "n_full_stops": "words that end in a full stop",
    "n_exclamations": "words that end in an exclamation mark",
}


def with_statistics(
    docs: DataFrame, text: str = "text", stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text. All are 0 for null or blank text."""
    schema = ", ".join(f"{name} BIGINT" for name in STATISTICS)
    batch_fn = partial(compute_statistics, stop_words=stop_words)
    return with_arrow_columns(
        docs, batch_fn, schema, make_valid_utf8(text_or_empty(text))
    )


def compute_statistics(
    texts: pa.Array, stop_words: Collection[str] = STOP_WORDS
) -> dict[str, np.ndarray]:
    """Compute ``STATISTICS`` for a batch of texts, evaluating each distinct word only once."""
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    sum_per_text = partial(_sum_by_text, text_indices, len(texts))

    text_word_codes, frequencies = _factorize_pairs(text_indices, codes)
    text_index_by_code = np.zeros(len(frequencies), np.int64)
    text_index_by_code[text_word_codes] = text_indices
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_index_by_code, frequencies)
    return {
        "n_words": sum_per_text(),
        "n_distinct_words": _sum_by_text(text_index_by_code, len(texts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": sum_per_text(_in_repeated_trigram(text_word_codes)),
        **{
            name: sum_per_text(np.asarray(feature)[codes])
            for name, feature in _compute_word_features(vocabulary, stop_words).items()
        },
        **_compute_line_statistics(texts),
    }


def _sum_by_text(
    owners: np.ndarray, texts: int, values: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(owners, values, texts).astype(np.int64)


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct pair as an integer; return the codes and the count of each code."""
    pairs = first * (second.max(initial=0) + 1) + second
    return np.unique(pairs, return_inverse=True, return_counts=True)[1:]


def _in_repeated_trigram(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated trigram.

    Codes are unique to each text, so a trigram that crosses a text boundary never repeats.
    """
    bigrams, _ = _factorize_pairs(codes[:-2], codes[1:-1])
    trigrams, frequencies = _factorize_pairs(bigrams, codes[2:])
    starts = np.flatnonzero(frequencies[trigrams] > 1)
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _compute_word_features(
    words: pa.Array, stop_words: Collection[str]
) -> dict[str, pa.Array]:
    trimmed = pc.utf8_trim(words, PUNCTUATION)
    return {
        "word_chars": pc.utf8_length(words),
        "n_symbols": pc.count_substring_regex(words, "[#*$%&|<>]"),
        "n_stop_words": pc.is_in(
            pc.utf8_lower(trimmed), pa.array(list(stop_words), trimmed.type)
        ),
        "n_letter_words": pc.match_substring_regex(trimmed, r"^\pL[\pL\pM'’-]*$"),
        "n_upper_words": pc.and_(
            pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)
        ),
        "n_digit_words": pc.match_substring_regex(words, "[0-9]"),
        "n_full_stops": pc.ends_with(words, "."),
        "n_exclamations": pc.ends_with(words, "!"),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    is_nonblank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    lines = lines.filter(is_nonblank)
    text_indices = text_indices[is_nonblank]
    codes = lines.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(text_indices * len(lines) + codes, return_index=True)
    ends_sentence = pc.match_substring_regex(lines, r"[.!?…。！？][\"'’”»)]*\s*$")
    n_lines = _sum_by_text(text_indices, len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _sum_by_text(text_indices[first_indices], len(texts)),
        "n_ended_lines": _sum_by_text(
            text_indices, len(texts), np.asarray(ends_sentence)
        ),
    }
