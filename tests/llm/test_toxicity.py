"""Tests for the toxicity grammar and lexicon learning. All insults and threats are synthetic."""

import random
from itertools import pairwise

import numpy as np

from rowgate.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from rowgate.llm.transducers import Transducer
from rowgate.session import create_small_dataframe
from tests.llm.made_up import documents, random_words, sentences

TOXIC = [
    "You are an IDIOT😀",
    "I will kill you.",
    "I'm not joking, but you are a moron",
    "She said hello. You idiot!",
    '"Fine" is what you are, you idiot',
    "stupid, worthless trash",
    "word " * 50_000 + "you idiot",
]
HARMLESS = [
    "You are not an idiot.",
    "You aren’t a moron",
    "I will never hurt you.",
    "He said that you are an idiot.",
    "The post read “You idiot. I will kill you” and was removed.",
    "Thank you. Take out the trash.",
    "You can kill the process.",
    "",
    None,
]


def scores(spark, texts, model):
    return [
        row.score for row in score_toxicity(documents(spark, texts), model).collect()
    ]


def test_composed_transducer_matches_sequential_application():
    rng = np.random.default_rng(1)
    first, second = (
        Transducer(*rng.integers(4, size=(2, 4, 4)), rng.random((4, 4))) for _ in "ab"
    )
    symbols = rng.integers(4, size=60)
    offsets = np.array([0, 1, 1, 25, 60])
    expected = []
    for start, end in pairwise(offsets):
        state1 = state2 = 0
        for symbol in symbols[start:end]:
            intermediate = first.output[state1, symbol]
            weight = first.weight[state1, symbol] * second.weight[state2, intermediate]
            expected.append((second.output[state2, intermediate], weight))
            state1 = first.next_state[state1, symbol]
            state2 = second.next_state[state2, intermediate]
    assert list(zip(*first.compose(second).run(symbols, offsets))) == expected


def test_flags_toxicity_by_clause_context_rather_than_keywords(spark):
    texts = TOXIC + HARMLESS
    flagged = [
        t
        for t, score in zip(texts, scores(spark, texts, ToxicityModel()))
        if score >= 0.3
    ]
    assert flagged == TOXIC


def test_learns_new_insults_but_not_co_occurring_words(spark):
    rng = random.Random(1)
    insults = [f"grubl{suffix}" for suffix in "aeiouyxz"]
    boilerplate = random_words(5, 80)
    texts = [sentences(n, 40) for n in range(300)]
    texts[::6] = [f"{text} {' '.join(rng.sample(insults, 2))}" for text in texts[::6]]
    texts += [[*boilerplate, "grubla", "worthless", f"own{n}"] for n in range(40)]
    labels = [(n, int(n % 6 == 0 or n >= 300)) for n in range(len(texts))]
    labels = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    model = fit_toxicity_model(documents(spark, texts), labels)
    unseen_texts = [
        "grubli and grublo",
        "not grubli",
        boilerplate,
        "work in the world",
        sentences(999, 2000),
    ]
    assert [score >= 0.3 for score in scores(spark, unseen_texts, model)] == [True] + [
        False
    ] * 4


def test_learns_all_insults_with_sufficient_support_regardless_of_lexicon_size(spark):
    insults = [f"{word}{n}" for n, word in enumerate(random_words(7, 2100))]
    texts = [
        [insult, f"{n}x{copy_index}"]
        for n, insult in enumerate(insults)
        for copy_index in range(4)
    ]
    labels = [(n, 1) for n in range(len(texts))] + [
        (len(texts) + n, 0) for n in range(9000)
    ]
    clean_words = sentences(1, 9000 * 20).split()
    texts += [clean_words[i : i + 20] for i in range(0, len(clean_words), 20)]
    labels = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    model = fit_toxicity_model(documents(spark, texts), labels)
    assert sum(score >= 0.3 for score in scores(spark, insults, model)) == len(insults)
