"""Heuristic quality rules combined by weak supervision.

No rule is a hard filter. Each votes positive, votes negative or abstains. Expectation-maximisation
estimates each rule's accuracy from rule agreement across the corpus, without labels, and a text's
quality is its posterior probability of being good. See Dawid and Skene, "Maximum Likelihood
Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.arrays import to_struct_array
from rowgate.llm.batches import make_text_udf
from rowgate.llm.frames import with_struct_fields
from rowgate.llm.text_statistics import STATISTICS, text_statistics
from rowgate.llm.words import split_words

# Priors for rule accuracy and the fraction of good texts, and their weight as a pseudo-count.
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD_SHARE = 0.5
_PRIOR_TEXTS = 10.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-10


class LabelingRule(NamedTuple):
    """A rule that votes on a ratio of two `STATISTICS`: positive in `good`, negative outside `fair`.

    It abstains for any other ratio, and whenever the denominator is below `min_evidence`.
    """

    name: str
    numerator: str
    denominator: str
    fair: tuple[float, float]
    good: tuple[float, float] | None = None
    min_evidence: int = 1

    def vote(self) -> Column:
        """Return the vote as a column: 1 (positive), -1 (negative) or 0 (abstain)."""
        ratio = F.try_divide(self.numerator, self.denominator)
        vote = F.when(F.col(self.denominator) < self.min_evidence, 0)
        vote = vote.when(~ratio.between(*self.fair), -1)
        return (
            vote.when(ratio.between(*self.good), 1) if self.good else vote
        ).otherwise(0)


# The absence of one defect is weak evidence of quality, so most rules never vote positive.
DEFAULT_RULES = (
    LabelingRule("symbols", "n_symbols", "n_words", (0, 0.1)),
    LabelingRule("digits", "n_digits", "word_chars", (0, 0.3)),
    LabelingRule("letters", "n_letters", "word_chars", (0.8, 1), (0.94, 1)),
    LabelingRule("capitals", "n_capitals", "n_letters", (0, 0.4)),
    LabelingRule("exclamations", "n_exclamations", "n_words", (0, 0.25)),
    LabelingRule("word_length", "word_chars", "n_words", (2.5, 14)),
    LabelingRule("plain_words", "n_plain_words", "n_words", (0.7, 1), (0.85, 1)),
    LabelingRule("sentences", "n_sentences", "n_words", (0.005, 0.6), min_evidence=50),
    LabelingRule("variety", "n_distinct_words", "n_words", (0.15, 1), (0.6, 1)),
    LabelingRule("top_word", "n_top_word", "n_words", (0, 0.3), min_evidence=15),
    LabelingRule("doubled_words", "n_doubled_words", "n_words", (0, 0.25)),
    LabelingRule("repeated_runs", "n_repeat_words", "n_words", (0, 0.2)),
    LabelingRule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.3)),
)


@dataclass(frozen=True)
class LabelModel:
    """Each rule's estimated accuracy, excluding abstentions, and the fraction of good texts."""

    accuracies: dict[LabelingRule, float]
    good_share: float

    def quality(self) -> Column:
        """Return the posterior probability that a text is good, given its statistics."""
        weighted = (
            rule.vote() * _log_odds(accuracy)
            for rule, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(weighted, F.lit(_log_odds(self.good_share)))))


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace the `STATISTICS` columns for each full `text`. All are 0 for null text."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_struct_array(**text_statistics(split_words(texts, lower=False)))

    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return with_struct_fields(
        documents, make_text_udf(compute_statistics, schema)("text")
    )


def fit_label_model(
    stats_df: DataFrame, rules: Sequence[LabelingRule] = DEFAULT_RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows of `stats_df`, the output of `with_text_statistics`.

    Only the counts per vote pattern are collected to the driver. There are at most 3 ** len(rules)
    patterns, regardless of corpus size. A rule that never votes, as in an empty corpus, keeps its
    prior accuracy.
    """
    patterns_df = stats_df.groupBy(
        F.array(*(rule.vote() for rule in rules)).alias("votes")
    ).count()
    rows = sorted(patterns_df.collect())
    votes = np.array([row["votes"] for row in rows]).reshape(len(rows), len(rules))
    counts = np.array([row["count"] for row in rows], float)

    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    good_share = _PRIOR_GOOD_SHARE
    for _ in range(_MAX_ITERATIONS):
        log_odds = _log_odds(good_share) + votes @ np.log(accuracies / (1 - accuracies))
        num_good = counts / (1 + np.exp(-log_odds))
        num_correct = num_good @ (votes > 0) + (counts - num_good) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = (num_correct + _PRIOR_ACCURACY * _PRIOR_TEXTS) / (
            counts @ abs(votes) + _PRIOR_TEXTS
        )
        # Clamp at 0.5 so a worse-than-chance rule is ignored rather than inverted.
        accuracies = np.maximum(accuracies, 0.5)
        good_share = (num_good.sum() + _PRIOR_GOOD_SHARE * _PRIOR_TEXTS) / (
            counts.sum() + _PRIOR_TEXTS
        )
        if np.allclose(accuracies, prev_accuracies, rtol=0, atol=_TOLERANCE):
            break
    return LabelModel(
        dict(zip(rules, accuracies.tolist(), strict=True)), float(good_share)
    )


def apply_label_model(stats_df: DataFrame, model: LabelModel) -> DataFrame:
    """Add or replace `quality` (the posterior) and `objections` (the rules that voted negative).

    Every rule abstains on a text with no words, so its quality is the class prior, `good_share`.
    """
    failed_rules = (F.when(rule.vote() < 0, rule.name) for rule in model.accuracies)
    objections = F.array_compact(F.array(*failed_rules))
    return stats_df.withColumns({"quality": model.quality(), "objections": objections})


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
