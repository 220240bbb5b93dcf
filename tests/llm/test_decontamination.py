"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowgate.llm.decontamination import ContaminationRule, mark_contamination
from rowgate.llm.words import split_words
from rowgate.llm.wu_manber import PatternSet
from rowgate.session import create_small_dataframe
from tests.llm.made_up import documents, random_words

WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=90)


def items(spark, texts):
    return create_small_dataframe(
        spark, list(enumerate(map(" ".join, texts))), "item_id long, text string"
    )


@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS, st.integers(1, 7))
def test_pattern_search_matches_brute_force(texts, item, length):
    item = item + ["a"] * length
    item_words, words = (
        split_words(pa.array(map(" ".join, t), pa.string())) for t in ([item], texts)
    )
    patterns = PatternSet(item_words, np.arange(len(item) - length + 1), length)
    pattern_ids = {
        tuple(item[i : i + length]): pattern_id
        for i, pattern_id in enumerate(patterns.pattern_of)
    }
    expected = [
        (offset + i, pattern_ids[window])
        for offset, text in zip(words.bounds, texts)
        for i in range(len(text))
        if (window := tuple(text[i : i + length])) in pattern_ids
    ]
    assert sorted(zip(*patterns.search(words))) == expected


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = random_words(1, 30)
    texts = [
        item[:13] + random_words(2, 247),
        item[:13] + random_words(2, 248),
        item[:12],
    ]
    texts.append(", ".join(item).upper())
    marked_df = mark_contamination(
        documents(spark, [*texts, None]), items(spark, [item])
    )
    assert [(len(row.hit_words), row.contaminated) for row in marked_df.collect()] == [
        *((13, True), (13, False), (0, False), (30, True), (0, False))
    ]


@pytest.mark.parametrize("shard_bytes", [700, 10**6])
def test_matches_are_independent_of_benchmark_shard_size(spark, shard_bytes):
    rng, pool = random.Random(1), random_words(1, 150)
    benchmark, texts = (
        [
            pool[(start := rng.randrange(150)) : start + rng.randint(1, 30)]
            for _ in range(12)
        ]
        for _ in range(2)
    )
    rule = ContaminationRule(shard_bytes=shard_bytes)
    for row in mark_contamination(
        documents(spark, texts), items(spark, benchmark), rule
    ).collect():
        text = texts[row.doc_id]
        expected_hits = {
            (str(item_id), word_index)
            for item_id, item in enumerate(benchmark)
            for window in (
                item[start : start + 13] for start in range(max(len(item) - 12, 1))
            )
            for i in range(len(text))
            if text[i : i + len(window)] == window
            for word_index in range(i, i + len(window))
        }
        assert row.hit_words == sorted({word_index for _, word_index in expected_hits})
        assert row.item_ids == sorted({item_id for item_id, _ in expected_hits})
