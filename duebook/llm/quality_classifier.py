"""An interpretable, supervised document quality classifier.

The classifier is an additive model over ratios such as symbols per word. A score is a sum of
contributions, each from an inspectable lookup table over one or two named features.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, make_valid_utf8

from duebook.llm.additive_model import AdditiveModel
from duebook.llm.columns import text_or_empty
from duebook.llm.sampling import bounded_sample, uniform
from duebook.llm.tasks import with_arrow_columns
from duebook.llm.text_statistics import STATISTICS, compute_statistics, with_statistics
from duebook.storage import materialize

# Used as raw counts. Other line statistics are normalized by line count, and the rest by word count.
TOTALS = ("n_words", "n_lines")
FEATURES = tuple(STATISTICS)


def _features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    def compute_feature(name: str) -> np.ndarray:
        denominator = statistics["n_lines" if name.endswith("_lines") else "n_words"]
        return statistics[name] / (1 if name in TOTALS else np.maximum(denominator, 1))

    return np.stack([compute_feature(name) for name in FEATURES], axis=1)


@dataclass(frozen=True)
class QualityClassifier:
    """An additive quality model whose features are indexed in ``FEATURES`` order."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 50_000,
        seed: int = 0,
        text: str = "text",
        label: str = "quality",
        doc_id: str = "doc_id",
    ) -> "QualityClassifier":
        """Train on at most ``max_documents`` of the ``docs`` labelled 0 or 1 in ``labels``.

        Ids are used only as the join key and for sampling. Statistics are computed only for sampled
        texts, and the texts themselves are never collected. Null labels, null ids and labels with
        no matching document are ignored, and labels for duplicate ids are averaged. With no labels,
        every text scores 0.5. Training is deterministic regardless of partitioning.
        """
        texts = docs.select(col(doc_id).alias("id"), col(text).alias("text"))
        matched_labels = (
            labels.select(
                col(doc_id).alias("id"), col(label).cast("double").alias("label")
            )
            .dropna()
            .groupBy("id")
            .agg(avg("label").alias("label"))
            .join(texts.select("id").distinct(), "id", "left_semi")
        )
        sampling_key = uniform(lit(seed), col("id"))
        sample = bounded_sample(
            materialize(matched_labels), max_documents, sampling_key
        )
        examples = (
            with_statistics(texts.join(broadcast(sample), "id"))
            .drop("text")
            .distinct()
            .orderBy(sampling_key, *FEATURES)
            .limit(max_documents)
            .toArrow()
        )
        statistics = {name: examples[name].to_numpy() for name in FEATURES}
        return cls(
            AdditiveModel.fit(_features(statistics), examples["label"].to_numpy())
        )

    def classify(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability that each full text is high quality, and ``predicted``.

        ``predicted`` is 1 if the score is at least ``threshold`` and 0 otherwise. Null, empty and
        blank texts are scored with all-zero features. Rows are scored independently with no
        shuffle: duplicate rows get identical scores, and empty input produces empty output. Other
        columns pass through, including nulls, unless an output column has the same name.
        """
        scored = with_arrow_columns(
            docs, self._score, "score DOUBLE", make_valid_utf8(text_or_empty(text))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def _score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": self.model.probabilities(_features(compute_statistics(texts)))}
