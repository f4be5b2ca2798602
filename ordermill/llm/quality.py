"""Text quality filtering with weak supervision.

Each rule votes a document good or poor, or abstains. No labels are needed: expectation-maximisation
estimates each rule's accuracy on good and poor documents from the agreement between rules (Dawid
and Skene, 1979). Documents are then filtered on their posterior probability of being good, so a
single unreliable rule can't reject one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exp,
    expr,
    lit,
    struct,
    when,
)

from ordermill.llm.documents import left_join_results, document_key, keyed_texts
from ordermill.llm.tasks import make_scalar_udf
from ordermill.llm.text_measures import TextMeasures, measure_text
from ordermill.plans.reuse import materialize_as_table

# The model is fitted on counts per vote pattern, and there are up to 3 ** len(rules) patterns.
_MAX_RULES = 12

# Priors and their weight as a pseudo-count of documents. Each rule detects only one kind of defect,
# so it is expected to miss many poor documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_POOR = 0.4
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule with two SQL predicates on `TextMeasures`. Abstains if neither holds."""

    name: str
    good_if: str
    poor_if: str

    @property
    def vote(self) -> Column:
        """The rule's vote: 1 for good, -1 for poor, 0 to abstain."""
        return when(expr(self.poor_if), -1).when(expr(self.good_if), 1).otherwise(0)


# The constant terms stop a rule from flagging a short text over a single number or unusual line.
PROSE_RULES = (
    QualityRule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.2 * n_words"),
    QualityRule(
        "letters", "n_letters > 0.9 * word_chars", "n_letters < 0.8 * word_chars - 40"
    ),
    QualityRule(
        "capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.4 * n_letters"
    ),
    QualityRule(
        "digits", "n_digits < 0.05 * word_chars", "n_digits > 0.25 * word_chars + 30"
    ),
    QualityRule(
        "shouting", "n_exclamations < 0.05 * n_words", "n_exclamations > 0.3 * n_words"
    ),
    QualityRule(
        "real_words",
        "n_letter_words > 0.95 * n_words",
        "n_letter_words < 0.75 * n_words",
    ),
    QualityRule(
        "stop_words",
        "n_stop_words > 0.15 * n_words",
        "n_stop_words < 0.06 * n_words - 2",
    ),
    QualityRule(
        "word_length",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        "word_chars < 2.5 * n_words OR word_chars > 10 * n_words",
    ),
    QualityRule(
        "line_ends",
        "n_ended_lines > 0.7 * n_lines",
        "n_ended_lines < 0.3 * n_lines - 1",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "repeats", "n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.2 * n_words"
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words > 4 * sqrt(n_words)",
        "n_distinct_words < 2 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_poor: np.ndarray

    @classmethod
    def fit(cls, measures: DataFrame, rules: Sequence[QualityRule]) -> "LabelModel":
        """Fit the model to the votes on all rows. Empty input yields the priors."""
        if not 0 < len(rules) <= _MAX_RULES:
            raise ValueError(f"give 1 to {_MAX_RULES} rules")
        vote_counts = (
            measures.groupBy(array(*(rule.vote for rule in rules))).count().collect()
        )
        patterns = np.array(
            [[*votes, count] for votes, count in sorted(vote_counts)], float
        )
        patterns = patterns.reshape(-1, len(rules) + 1)
        pos_votes = patterns[:, :-1] > 0
        neg_votes = patterns[:, :-1] < 0
        counts = patterns[:, -1]

        # Halve the initial posterior per negative vote to fix which latent class means "good".
        posteriors = 0.5 ** neg_votes.sum(axis=1)
        for _ in range(1000):
            good_counts = counts * posteriors
            poor_counts = counts * (1 - posteriors)
            model = cls(
                rules,
                _smoothed_accuracy(
                    good_counts.sum(), poor_counts.sum(), _PRIOR_GOOD_SHARE
                ),
                _smoothed_accuracy(
                    good_counts @ pos_votes, good_counts @ neg_votes, _PRIOR_ON_GOOD
                ),
                _smoothed_accuracy(
                    poor_counts @ neg_votes, poor_counts @ pos_votes, _PRIOR_ON_POOR
                ),
            )
            prior, pos_weights, neg_weights = model._log_odds()
            previous = posteriors
            posteriors = 1 / (
                1 + np.exp(-prior - pos_votes @ pos_weights - neg_votes @ neg_weights)
            )
            if np.allclose(posteriors, previous, rtol=0, atol=1e-9):
                break
        return model

    @property
    def probability(self) -> Column:
        """The posterior probability that a document is good, given its text measures."""
        prior, pos_weights, neg_weights = self._log_odds()
        vote_weights = (
            lit([float(neg_weight), 0.0, float(pos_weight)])[rule.vote + 1]
            for rule, pos_weight, neg_weight in zip(
                self.rules, pos_weights, neg_weights
            )
        )
        return 1 / (1 + exp(-sum(vote_weights, lit(prior))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of "good" and per-rule positive and negative vote weights."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_poor)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_poor),
        )


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass two base checks and score at least `min_probability`.

    The base checks reject texts with fewer than `min_words` words, or with more than
    `most_repeat_percent` percent of their words in repeated n-grams. Null text is treated as empty:
    all its counts are 0 and it is rejected. Texts are measured without truncation. Rows with the
    same id and text count once when fitting the model and get identical results. Ids may be null,
    empty input yields empty output, and other columns pass through.
    """

    rules: Sequence[QualityRule] = PROSE_RULES
    min_probability: float = 0.5
    min_words: int = 10
    most_repeat_percent: int = 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def with_verdicts(self, docs: DataFrame) -> DataFrame:
        """Add the `TextMeasures`, `base_failed`, `quality_probability`, `objections` and `kept`."""
        return left_join_results(
            docs, document_key(self.id_column, self.text_column), self._verdicts(docs)
        )

    def drop_poor(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, with their columns unchanged."""
        key = document_key(self.id_column, self.text_column)
        rejected = self._verdicts(docs).filter("NOT kept").select("doc")
        keyed = docs.select(key.alias("doc"), struct("*").alias("row"))
        return keyed.join(rejected, "doc", "anti").select("row.*")

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in TextMeasures._fields)
        measure_udf = make_scalar_udf(docs.sparkSession, measure_text, schema)
        texts = keyed_texts(docs, self.id_column, self.text_column)
        measures = texts.withColumn("measures", measure_udf("text")).select(
            "doc", "measures.*"
        )
        measures = materialize_as_table(measures.distinct(), "text_measures")

        base_failed = (col("n_words") < self.min_words) | (
            100 * col("n_repeat_words") > self.most_repeat_percent * col("n_words")
        )
        failed_rules = array(*(when(rule.vote < 0, rule.name) for rule in self.rules))
        scored = measures.withColumns(
            {
                "base_failed": base_failed,
                "quality_probability": LabelModel.fit(measures, self.rules).probability,
                "objections": array_compact(failed_rules),
            }
        )
        is_good = col("quality_probability") >= self.min_probability
        return scored.withColumn("kept", ~col("base_failed") & is_good)


def _smoothed_accuracy(correct, incorrect, prior: float):
    return (correct + prior * _PRIOR_DOCUMENTS) / (
        correct + incorrect + _PRIOR_DOCUMENTS
    )
