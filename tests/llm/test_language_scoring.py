"""Tests for the context-mixing language model and its unigram baseline."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowgate.llm.context_mixing import ContextMixer
from rowgate.llm.language_scoring import score_language, train_language_model
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, random_words, sentences

TRAINING_TEXTS = [
    *(sentences(seed, 300) for seed in range(100)),
    *EDGE_CASE_TEXTS[:-1],
    "one",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_TEXTS))


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("max_broadcast_units", [0, 300, 10**6])
def test_counts_and_scores_match_reference_for_any_broadcast_limit(
    spark, model, max_broadcast_units
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        TRAINING_TEXTS[0],
        TRAINING_TEXTS[0],
        sentences(500, 90) + " unseen",
    ]
    train_counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    for row in score_language(
        documents(spark, texts), model, max_broadcast_units
    ).collect():
        *words, _ = tokens = tokenize(texts[row.doc_id])
        token_counts = [train_counts[token] for token in tokens]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in token_counts)
        )
        bigrams = zip([b"", *words], [*words, b"\n"])
        units = [word + b" " for word in words] + [
            a[-3:].rjust(3) + b" " + b[:1] for a, b in bigrams
        ]
        bits = model.mixer.costs(pa.array(units)).sum()
        assert row.score == pytest.approx(-bits * math.log10(2))
        assert row.bits_per_byte == pytest.approx(
            bits / (sum(map(len, words)) + len(tokens))
        )


def test_next_byte_probabilities_sum_to_one(model):
    units = [b"abc " + bytes([byte]) for byte in range(256) if byte != ord(" ")]
    assert 0.99 < np.sum(2 ** -model.mixer.costs(pa.array(units))) <= 1 + 1e-5


def test_unseen_in_domain_text_compresses_better_than_random_text(spark, model):
    scored_df = score_language(
        documents(spark, [sentences(500, 300), random_words(9, 300)]), model
    )
    in_domain_bpb, random_bpb = (
        row.bits_per_byte for row in scored_df.orderBy("doc_id").collect()
    )
    assert in_domain_bpb < 1.5 and random_bpb > 4.5


def test_online_learning_outperforms_uniform_predictor_weights(model):
    units = pa.array(
        [f"{word} ".encode() for word in sentences(500, 300).lower().split()]
    )
    untrained_mixer = ContextMixer.of(model.mixer.counts)
    assert model.mixer.costs(units).sum() < 0.9 * untrained_mixer.costs(units).sum()


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = train_language_model(documents(spark, []), table_bits=8)
    [row] = score_language(documents(spark, ["any text"]), untrained_model).collect()
    assert (row.bits_per_byte, row.n_known, row.base_score) == (pytest.approx(8), 0, 0)
