"""Language identification with a byte-level convolutional network.

Each text is split into overlapping fixed-length windows, which the network classifies in batches.
The prediction for a text is the mean of its window probabilities, weighted by the number of text
bytes in each window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from duebook.llm.arrays import flatten_to_bytes, concat_ranges
from duebook.llm.byte_network import (
    BATCH_WINDOWS,
    PADDING,
    MAX_FILTER_WIDTH,
    ByteNetwork,
)
from duebook.llm.columns import text_or_empty
from duebook.llm.sampling import stratified_sample, uniform
from duebook.llm.tasks import with_arrow_columns

UNDETERMINED = "und"

STRIDE = 64
# Windows overlap just enough for the widest filter to cover every position in a text.
WINDOW_BYTES = STRIDE + MAX_FILTER_WIDTH - 1
TRAINING_WINDOWS_PER_TEXT = 8


@dataclass(frozen=True)
class _Windows:
    """Sliding byte windows over a batch of texts. Texts without letters have no windows."""

    data: np.ndarray
    owners: np.ndarray
    text_bytes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Windows":
        data, offsets = flatten_to_bytes(
            pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
        )
        # Treat line breaks and other control characters as spaces.
        data = np.maximum(np.pad(data, (0, WINDOW_BYTES)), PADDING)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        window_counts = -(-np.diff(offsets) // STRIDE) * has_letter
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        remaining = offsets[text_indices + 1] - starts
        windows = sliding_window_view(data, WINDOW_BYTES)[starts]
        windows[np.arange(WINDOW_BYTES) >= remaining[:, None]] = PADDING
        return cls(windows, text_indices, np.minimum(remaining, STRIDE), window_counts)


def _sample_training_windows(texts: pa.Array) -> dict[str, list[bytes]]:
    """Sample up to ``TRAINING_WINDOWS_PER_TEXT`` windows, evenly spaced across each text."""
    windows = _Windows.of(texts)
    by_text = np.split(windows.data, np.cumsum(windows.per_text)[:-1])
    steps = np.maximum(-(-windows.per_text // TRAINING_WINDOWS_PER_TEXT), 1)
    return {
        "windows": [
            text_windows[::step].tobytes() for text_windows, step in zip(by_text, steps)
        ]
    }


def _valid_text(col_name: str) -> Column:
    return make_valid_utf8(text_or_empty(col_name))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each of its output classes."""

    languages: Sequence[str]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        max_documents: int = 20_000,
        steps: int = 600,
        seed: int = 0,
        text: str = "text",
        lang: str = "lang",
        doc_id: str = "doc_id",
    ) -> "LanguageIdentifier":
        """Train on at most ``max_documents`` rows, sampled evenly across languages.

        Ids are used only for sampling. Each row contributes at most ``TRAINING_WINDOWS_PER_TEXT``
        windows, so about 11 MB is collected to the driver by default. Rows with a null language or
        no letters are ignored. Training is deterministic regardless of partitioning.
        """
        examples = labelled_docs.select(
            col(lang).cast("string").alias("lang"),
            col(text).alias("text"),
            uniform(lit(seed), col(doc_id)).alias("draw"),
        ).where("lang IS NOT NULL")
        sample = stratified_sample(
            examples, max_documents, col("draw"), col("lang"), _split_into_windows
        )
        train_table = sample.where("length(windows) > 0").toArrow()
        train_table = train_table.sort_by(
            [("lang", "ascending"), ("windows", "ascending")]
        )
        if not len(train_table):
            return cls((), None)
        data, offsets = flatten_to_bytes(train_table["windows"].combine_chunks())
        languages, classes = np.unique(
            train_table["lang"].to_numpy(), return_inverse=True
        )
        labels = np.repeat(classes, np.diff(offsets) // WINDOW_BYTES)
        network = ByteNetwork.fit(data.reshape(-1, WINDOW_BYTES), labels, steps, seed)
        return cls(languages.tolist(), network)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, the most likely language of each full text, and its ``score`` (0 to 1).

        Null texts and texts without letters get ``und`` with a score of 0, as do all texts if there
        was no training data. Ties are broken by language name. Rows are scored independently with
        no shuffle: duplicate rows get identical results, and empty input produces empty output.
        Other columns pass through, including nulls, unless an output column has the same name.
        """
        schema = "lang_pred STRING, score DOUBLE"
        return with_arrow_columns(docs, self._predict, schema, _valid_text(text))

    def _predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        # Column 0 (undetermined) stays zero, so argmax selects it only for texts with no windows.
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            windows = _Windows.of(texts)
            for start in range(0, len(windows.data), BATCH_WINDOWS):
                batch = slice(start, start + BATCH_WINDOWS)
                probs = self.network.probabilities(windows.data[batch])
                weighted_probs = probs * windows.text_bytes[batch, None]
                np.add.at(scores[:, 1:], windows.owners[batch], weighted_probs)
        return {
            "lang_pred": np.array([UNDETERMINED, *self.languages], object)[
                scores.argmax(axis=1)
            ],
            "score": scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1),
        }


def _split_into_windows(examples: DataFrame) -> DataFrame:
    windowed = with_arrow_columns(
        examples, _sample_training_windows, "windows BINARY", _valid_text("text")
    )
    return windowed.drop("text")
