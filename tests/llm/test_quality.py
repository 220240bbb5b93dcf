"""Tests for the factorisation machine classifier and the weak-supervision label model."""

from itertools import combinations

import numpy as np
import pytest

from rowgate.llm.factorisation import FactorisationMachine, SparseRows
from rowgate.llm.quality_classifier import fit_quality_classifier, score_quality
from rowgate.llm.quality_rules import (
    LabelingRule,
    fit_label_model,
    apply_label_model,
    with_text_statistics,
)
from rowgate.session import create_small_dataframe
from tests.llm.made_up import documents, sentences


def test_linear_time_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(rng.normal(size=30), rng.normal(size=(4, 30)))
    rows = SparseRows(
        rng.integers(30, size=20), rng.normal(size=20), np.array([1, 7, 12])
    )
    for row_index, actual in enumerate(model.log_odds(rows)):
        features, values, _ = rows.take(np.array([row_index]))
        pairs = combinations((model.factors[:, features] * values).T, 2)
        expected = model.linear[features] @ values + sum(a @ b for a, b in pairs)
        assert actual == pytest.approx(expected)


def test_learns_interaction_between_words_and_metadata(spark):
    rows = [
        (n, ["alpha", "beta"][n % 2], [None, "forum"][n // 2 % 2]) for n in range(240)
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, kind string"
    )
    # The label is the XOR of word and kind, so neither feature is predictive on its own.
    true_labels = [(n, (n + n // 2) % 2) for n in range(240)]
    labels_df = create_small_dataframe(
        spark, true_labels[:200], "doc_id long, quality int"
    )
    classifier = fit_quality_classifier(
        docs_df, labels_df, metadata=["kind"], max_examples=150
    )
    held_out_rows = score_quality(docs_df.filter("doc_id >= 200"), classifier).collect()
    assert [(row.doc_id, round(row.score)) for row in held_out_rows] == true_labels[
        200:
    ]


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, [None, "", "some words"])
    classifier = fit_quality_classifier(
        docs_df, create_small_dataframe(spark, [], "doc_id long, quality int")
    )
    assert [row.score for row in score_quality(docs_df, classifier).collect()] == [
        0.5
    ] * 3


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.85, 0.7, 0.6]
    true_labels = np.where(rng.random((20_000, 1)) < 0.8, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    rows = [(*row, 1) for row in votes.tolist()]
    stats_df = create_small_dataframe(
        spark, rows, "a int, b int, c int, d int, one int"
    )
    model = fit_label_model(
        stats_df, [LabelingRule(n, n, "one", (0, 1), (1, 1)) for n in "abcd"]
    )
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.8, abs=0.02)


def test_label_model_tolerates_one_negative_vote_but_rejects_noisy_text(spark):
    noisy_text = " ".join(f"{word}$$$ |" for word in sentences(1, 80).split())
    repeated_lines_text = "\nOh.\n".join(sentences(n, 20) for n in range(5))
    texts = [
        noisy_text,
        repeated_lines_text,
        None,
        *(sentences(n, 80) for n in range(40)),
    ]
    stats_df = with_text_statistics(documents(spark, texts))
    model = fit_label_model(stats_df)
    bad_row, good_row, null_row = (
        apply_label_model(stats_df, model).orderBy("doc_id").take(3)
    )
    assert bad_row.quality < 0.5 < good_row.quality and good_row.objections == [
        "repeated_lines"
    ]
    assert null_row.quality == pytest.approx(model.good_share)


@pytest.mark.parametrize("count", [5, 10_000, 25_001])
def test_training_uses_every_row(count):
    rows = SparseRows(np.arange(count), np.ones(count, np.float32), np.ones(count, int))
    labels = np.arange(count) % 2
    model = FactorisationMachine.fit(rows, labels, count, rank=2)
    assert np.count_nonzero(np.sign(model.linear) == 2 * labels - 1) == count
