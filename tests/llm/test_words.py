"""Tests for tokenization and hashing, checked against Python's built-in string operations."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rowgate.llm.words import LOWER_CASE_OR_DIGIT, NOT_SPACE, split_words

TEXTS = st.lists(st.none() | st.text("aaaAbÉé日 \n\t\x00-", max_size=40), max_size=6)


@given(TEXTS, st.sampled_from([NOT_SPACE, LOWER_CASE_OR_DIGIT]))
def test_words_match_regex_and_hash_without_collisions(texts, char_class):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], char_class)
    expected = [
        re.findall(f"{char_class}+".encode(), (t or "").encode().lower()) for t in texts
    ]
    all_words = [word for text in expected for word in text]
    assert words.spelled().to_pylist() == all_words
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(words.hashes))
        == len(set(zip(all_words, words.hashes)))
    )


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=9), max_size=5))
def test_shingles_respect_document_boundaries_and_hash_without_collisions(texts):
    hashes, counts = split_words(pa.array(map(" ".join, texts), pa.string())).shingles(
        3
    )
    expected = [
        [tuple(t[i : i + 3]) for i in range(max(len(t) - 2, bool(t)))] for t in texts
    ]
    all_shingles = [shingle for text in expected for shingle in text]
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )
