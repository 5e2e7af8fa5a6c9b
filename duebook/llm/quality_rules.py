"""Quality filtering with weak supervision.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
estimates each rule's accuracy on good and bad texts using only the agreement between rules across
the corpus (Dawid and Skene, 1979). Texts are classified by their posterior probability of being
good, so a single unreliable rule cannot reject a text, as it could if every rule had to pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, struct, when

from duebook.llm.text_statistics import with_statistics
from duebook.storage import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern, so this caps the result at 3 ** 12 = 531,441 rows.
MAX_RULES = 12
# Smoothing priors, and their strength as a pseudo-count of texts.
PRIOR_ACCURACY = 0.8
PRIOR_GOOD_FRACTION = 0.8
PRIOR_TEXTS = 4


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on the text statistics. The rule abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str
    # Abstain below this word count, where ratios are too noisy to be useful.
    min_words: int = 30

    @property
    def vote(self) -> Column:
        return (
            when(col("n_words") < self.min_words, ABSTAIN)
            .when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letter_words > 0.8 * n_words", "n_letter_words < 0.7 * n_words"),
    Rule("capitals", "n_upper_words < 0.1 * n_words", "n_upper_words > 0.3 * n_words"),
    Rule(
        "exclamations",
        "n_exclamations < 0.03 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule(
        "stop_words", "n_stop_words > 0.15 * n_words", "n_stop_words < 0.08 * n_words"
    ),
    Rule(
        "full_stops", "n_full_stops > 0.03 * n_words", "n_full_stops < 0.02 * n_words"
    ),
    Rule("line_ends", "n_ended_lines > 0.7 * n_lines", "n_ended_lines < 0.3 * n_lines"),
    Rule("top_word", "n_top_word < 0.15 * n_words", "n_top_word > 0.2 * n_words"),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 8 * n_words",
    ),
)


def _build_votes_struct(rules: Sequence[Rule]) -> Column:
    return struct(*(rule.vote.alias(rule.name) for rule in rules))


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model: the fraction of good texts and each rule's per-class accuracy."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        rules: Sequence[Rule] = RULES,
        max_iterations: int = 500,
    ) -> "LabelModel":
        """Fit on all rows from ``with_statistics``, collecting only the count of each vote pattern."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
        patterns = sorted(
            doc_stats.groupBy(_build_votes_struct(rules)).count().collect()
        )
        votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(rules))
        counts = np.array([count for _, count in patterns], float)

        posterior = np.where((votes == BAD).sum(axis=1) > 1, 0.0, 1.0)
        model = cls._most_likely(
            rules, votes, counts * posterior, counts * (1 - posterior)
        )
        for _ in range(max_iterations):
            prev_posterior = posterior
            posterior = model._posterior(votes)
            model = cls._most_likely(
                rules, votes, counts * posterior, counts * (1 - posterior)
            )
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    @classmethod
    def _most_likely(
        cls,
        rules: Sequence[Rule],
        votes: np.ndarray,
        good_counts: np.ndarray,
        bad_counts: np.ndarray,
    ) -> "LabelModel":
        """Estimate parameters from the expected good and bad counts per vote pattern (M-step)."""

        def smoothed_ratio(
            count: np.ndarray, total: np.ndarray, prior: float
        ) -> np.ndarray:
            return (count + prior * PRIOR_TEXTS) / (total + PRIOR_TEXTS)

        voted = votes != ABSTAIN
        good_accuracy = smoothed_ratio(
            good_counts @ (votes == GOOD), good_counts @ voted, PRIOR_ACCURACY
        )
        bad_accuracy = smoothed_ratio(
            bad_counts @ (votes == BAD), bad_counts @ voted, PRIOR_ACCURACY
        )
        good_share = smoothed_ratio(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), PRIOR_GOOD_FRACTION
        )
        # Clamp at chance level: a rule may be uninformative, but its votes are never inverted.
        return cls(
            rules,
            float(good_share),
            good_accuracy,
            np.maximum(bad_accuracy, 1 - good_accuracy),
        )

    @property
    def _evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The prior log-odds of a good text, and each rule's good and bad log-likelihood ratios."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of a good text for each vote pattern (E-step)."""
        prior, good_weights, bad_weights = self._evidence
        return 1 / (
            1
            + np.exp(
                -(prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights)
            )
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its struct of votes."""
        prior, good_weights, bad_weights = self._evidence
        log_odds = lit(prior)
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            vote = votes[rule.name]
            log_odds += (
                when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def judge(
        self,
        doc_stats: DataFrame,
        min_probability: float = 0.5,
        min_words: int = 50,
        max_repeat_percent: int = 50,
    ) -> DataFrame:
        """Add ``base_failed``, ``kept``, ``quality_probability`` and ``votes`` to ``doc_stats``.

        Texts that are too short or too repetitive fail the base filter regardless of the votes.
        """
        n_words = col("n_words")
        probability = self.probability(_build_votes_struct(self.rules))
        base_failed = (n_words < min_words) | (
            100 * col("n_repeat_words") > max_repeat_percent * n_words
        )
        return doc_stats.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (probability >= min_probability),
                "quality_probability": probability,
                "votes": _build_votes_struct(self.rules),
            }
        )


def classify_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Fit a label model on all ``docs`` and return their classifications, dropping the text column.

    The output has the columns added by ``with_statistics`` and ``LabelModel.judge``. Texts are read
    once, in full, and never shuffled. Null and empty texts have no words, receive no votes and fail
    the base filter. Duplicate rows all count towards the fit and get the same classification.
    ``min_probability`` is inclusive. Empty input produces empty output. Other columns pass through,
    including nulls, unless an output column has the same name.
    """
    doc_stats = materialize(with_statistics(docs, text).drop(text))
    return LabelModel.fit(doc_stats, rules).judge(doc_stats, min_probability)
