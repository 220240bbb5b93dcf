"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowgate.llm.crowded_buckets import HotBucketIndex
from rowgate.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from rowgate.llm.prob_minhash import probability_jaccard, signatures, weighted_shingles
from rowgate.session import create_small_dataframe
from rowgate.workspace import store
from tests.comparison import to_multiset
from tests.llm.made_up import documents, replace_words, random_words

WEIGHTS = st.dictionaries(st.integers(0, 8), st.integers(1, 9), min_size=1).map(Counter)


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weights = np.array([(x[key], y[key]) for key in x.keys() | y.keys()], float)
    return sum(1 / (weights / pair).max(axis=1).sum() for pair in weights if pair.all())


def shingles_of(words):
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


@given(WEIGHTS, WEIGHTS)
def test_probability_jaccard_matches_reference(x, y):
    arrays = (
        np.array(list(part))
        for counter in (x, y)
        for part in (counter, counter.values())
    )
    assert probability_jaccard(*arrays) == pytest.approx(
        reference_probability_jaccard(x, y)
    )


@pytest.mark.parametrize(
    "pair",
    [("a a a a a a b", "a b b b"), ("a b c", "b c d"), ("a b", "b a a b"), ("a", "b")],
)
def test_signature_collision_rate_approximates_probability_jaccard(pair):
    left, right = signatures(weighted_shingles(pa.array(pair), 1), 4096)
    expected = reference_probability_jaccard(*(Counter(text.split()) for text in pair))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        [" ".join(random_words(1, 900)), "short", None, " ".join(random_words(2, 40))]
    )
    unbatched = [
        signatures(weighted_shingles(texts[i : i + 1], 5), 160)[0] for i in range(4)
    ]
    assert (signatures(weighted_shingles(texts, 5), 160) == unbatched).all()


@pytest.mark.parametrize("huge", [False, True])
def test_clusters_match_connected_components_of_similar_pairs(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(3)
    texts = [random_words(1, 100)]
    for seed in range(35):
        texts.append(
            replace_words(
                rng.choice(texts), rng.sample(range(100), rng.randrange(5)), seed
            )
        )
    texts += [
        random_words(2, 80) + random_words(10 + n, rng.randrange(4, 22))
        for n in range(20)
    ]
    texts += [
        random_words(3, 10) * rng.randint(2, 9) + random_words(40 + n, 6)
        for n in range(8)
    ]
    rng.shuffle(texts)
    expected, shingles = list(range(len(texts))), list(map(shingles_of, texts))
    for left, right in combinations(range(len(texts)), 2):
        if reference_probability_jaccard(shingles[left], shingles[right]) >= 0.8 - 1e-9:
            merged_ids = {expected[left], expected[right]}
            expected = [
                min(merged_ids) if class_id in merged_ids else class_id
                for class_id in expected
            ]
    marked_rows = (
        mark_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.class_id, row.class_size) for row in marked_rows] == [
        (class_id, expected.count(class_id)) for class_id in expected
    ]
    assert 5 < len(set(expected)) < 40


def test_hot_bucket_index_finds_all_similar_pairs_and_prunes_passage_only_overlaps(
    spark,
):
    rng = random.Random(1)
    near_duplicates = (
        {n: rng.choice([1, 1, 1, 2]) for n in rng.sample(range(24), 22)}
        for _ in range(60)
    )
    overlapping = (
        dict.fromkeys([*range(100, 180), *range(n, n + 15)], 1)
        for n in range(200, 900, 20)
    )
    multisets = [*map(Counter, near_duplicates), *map(Counter, overlapping)]
    rows = [
        (node, list(counts), list(counts.values()))
        for node, counts in enumerate(multisets)
    ]
    schema = "node long, shingles array<long>, weights array<int>"
    index = HotBucketIndex(create_small_dataframe(spark, rows, schema), 0.8)
    empty_components = store(
        create_small_dataframe(spark, [], "node long, component long"), "test"
    )
    pairs_df = index.central_pairs().union(index.open_pairs(empty_components))
    candidates = {tuple(sorted(row)) for row in pairs_df.collect()}
    all_pairs = combinations(range(60), 2)
    similar = {
        (a, b)
        for a, b in all_pairs
        if reference_probability_jaccard(multisets[a], multisets[b]) >= 0.8
    }
    assert similar and similar <= candidates and max(map(max, candidates)) < 60


def test_keeps_exactly_one_row_per_cluster(spark):
    text = " ".join(random_words(1, 60))
    other_text = " ".join(random_words(2, 60))
    rows = [(None, text), (3, text), (3, text), (4, text.upper()), (3, "same id")]
    rows += [(5, None), (6, "")]
    rows += [(None, other_text), (None, other_text), (7, " ")]
    deduped_df = drop_near_duplicates(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )
    assert to_multiset(deduped_df) == Counter(
        [(3, text), (3, "same id"), (5, None), (None, other_text), (7, " ")]
    )
