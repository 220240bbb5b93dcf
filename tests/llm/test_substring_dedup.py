"""Tests for substring deduplication, checked against a brute-force scan of 50-word windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowgate.llm import near_repeats
from rowgate.llm.arrays import counts_to_offsets
from rowgate.llm.compact_windows import compact_windows
from rowgate.llm.frames import with_group_totals
from rowgate.llm.interval_join import (
    find_any_source_overlaps,
    find_single_source_overlaps,
)
from rowgate.llm.passages import (
    PassageSearch,
    select_blocking_shingle_pairs,
    resembling,
)
from rowgate.llm.substring_dedup import cut_repeated_passages, mark_repeated_passages
from rowgate.session import create_small_dataframe
from tests.comparison import to_multiset
from tests.llm.made_up import documents, replace_words, random_words


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(1, 6)
)
def test_compact_windows_cover_each_subsequence_once_with_its_min_hash(texts, width):
    hashes = np.array(sum(texts, []), np.uint64)
    offsets = counts_to_offsets(list(map(len, texts)))
    windows = zip(*compact_windows(hashes, offsets, width))
    actual = [
        (i, min_hash)
        for min_hash, first, last in windows
        for i in range(first, last + 1)
    ]
    starts = [
        i
        for begin, end in zip(offsets, offsets[1:])
        for i in range(begin, end - width + 1)
    ]
    assert sorted(actual) == [(i, hashes[i : i + width].min()) for i in starts]


def test_removes_later_duplicate_passages_and_preserves_other_text(spark):
    passage = random_words(1, 50)
    short_passage = random_words(2, 49)
    long_passage = random_words(3, 300)
    texts = [
        ["é", *passage, "ü", *short_passage, "ö", *long_passage],
        ["日本", *map(str.upper, passage), "end"],
        [*random_words(4, 20), *short_passage, *random_words(5, 20)],
        ["near", *replace_words(long_passage, range(45, 300, 48), 1), "copy"],
        [*random_words(6, 60), "twice", *random_words(6, 60)],
        passage,
    ]
    deduped_rows = (
        cut_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    )
    expected = [texts[0], ["日本", "end"], texts[2], ["near", "copy"], texts[4], []]
    assert [row.text for row in deduped_rows] == list(map(" ".join, expected))
    assert [row.source_ids for row in deduped_rows] == [[], [0], [], [0], [], [0]]
    assert deduped_rows[5].removed == [" ".join(passage)]


@pytest.mark.parametrize("huge", [False, True])
def test_finds_exact_duplicates_despite_earlier_partial_matches(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(7)
    pool = random_words(1, 160) + ["la"] * 60
    texts = []
    for doc_id in range(90):
        length = rng.randint(20, 49) + 25 * (doc_id >= 60)
        start = rng.randrange(170)
        texts.append(
            [
                *random_words(100 + doc_id, 8),
                *pool[start : start + length],
                f"own{doc_id}",
            ]
        )
    first_doc_by_window, duplicate_count = {}, 0
    for row in (
        mark_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    ):
        words, offsets = texts[row.doc_id], [
            word.start() for word in re.finditer(r"\S+", row.text)
        ]
        is_marked = [
            any(begin <= offset < end for begin, end in row.passages)
            for offset in offsets
        ]
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + 50]), row.doc_id)
                != row.doc_id
            ):
                duplicate_count += 1
                assert all(is_marked[i : i + 50])
        assert (
            not any(is_marked[:8])
            and not is_marked[-1]
            and (len(words) >= 59 or not any(is_marked))
        )
    assert duplicate_count > 50


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    text = " ".join(random_words(1, 60))
    rows = [(None, text), (5, text), (5, text), (7, text), (7, "other"), (8, None)]
    deduped_df = cut_repeated_passages(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )
    expected = {(None, ""): 1, (5, text): 2, (7, ""): 1, (7, "other"): 1, (8, None): 1}
    assert to_multiset(deduped_df.select("doc_id", "text")) == expected


@pytest.mark.parametrize("huge", [False, True])
def test_finds_near_duplicates_despite_earlier_partial_matches(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    texts = []
    for seed in range(12):
        passage = random_words(seed, 70)
        texts += [
            [*random_words(200 + seed, 20), *passage[:40]],
            [*passage[30:], *random_words(300 + seed, 20)],
        ]
        texts += [passage, replace_words(passage, [35], seed)]
    # Forty documents partially match this passage before its first full occurrence.
    passage = random_words(50, 70)
    texts += [
        [*passage[30:], *random_words(100 + n, 60), *passage[:40]] for n in range(20)
    ]
    texts += [replace_words(passage, [25, 45], 100 + n) for n in range(20)]
    texts += [passage, replace_words(passage, [35], 50)]

    seen_windows, near_duplicate_count = [], 0
    for row in (
        mark_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    ):
        words, offsets = texts[row.doc_id], [
            word.start() for word in re.finditer(r"\S+", row.text)
        ]
        is_marked = [
            any(begin <= offset < end for begin, end in row.passages)
            for offset in offsets
        ]
        shingles = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        windows = [shingles[i : i + 46] for i in range(len(words) - 49)]
        removable_positions = set()
        for i, window in enumerate(windows):
            shingle_set = set(window)
            matches = [
                other for other in seen_windows if len(shingle_set & other) >= 41
            ]
            removable_positions.update(range(i, i + 50) if matches else ())
            if any(window[0] in other and window[-1] in other for other in matches):
                near_duplicate_count += shingle_set not in matches
                assert all(is_marked[i : i + 50]), (row.doc_id, i)
        assert set(np.flatnonzero(is_marked)) <= removable_positions
        if row.doc_id < 48:
            assert row.source_ids == [row.doc_id - 1] * (row.doc_id % 4 == 3)
        seen_windows += map(set, windows)
    assert near_duplicate_count > 250


def test_avoids_pairwise_comparison_of_dissimilar_texts_with_common_shingles(
    spark, monkeypatch
):
    # Each synthetic text has two repeated-word runs. Each run is common, but the pair is unique.
    texts = [
        [first] * 30 + [second] * 30
        for first in random_words(2, 20)
        for second in random_words(3, 20)
    ]
    texts += [texts[-1]]
    comparisons = spark.sparkContext.accumulator(0)

    def resembling_spy(*args):
        comparisons.add(1)
        return resembling(*args)

    monkeypatch.setattr(near_repeats, "resembling", resembling_spy)
    modified_rows = (
        cut_repeated_passages(documents(spark, texts))
        .filter(F.size("passages") > 0)
        .collect()
    )
    last_id = len(texts) - 1
    assert [(row.doc_id, row.text, row.source_ids) for row in modified_rows] == [
        (last_id, "", [last_id - 1])
    ]
    assert 0 < comparisons.value < len(texts)


def test_every_match_extending_removed_span_contains_a_blocking_shingle_pair():
    rng = np.random.default_rng(1)
    search = PassageSearch(12, 2, 0.6)
    match_count = 0
    for _ in range(300):
        shingles = np.repeat(rng.integers(0, 12, 10), rng.choice([1, 1, 5, 8], 10))
        doc_freqs, span_ends = rng.integers(0, 9, 12), rng.integers(0, len(shingles), 1)
        pairs = list(
            select_blocking_shingle_pairs(
                shingles, doc_freqs[shingles], np.array([0]), span_ends, search
            )
        )
        for _ in range(20):
            candidate = np.where(
                ((rng.random(12) < 0.7) & (doc_freqs > 0))[shingles], shingles, -1
            )
            if any(
                end > span_ends[0] for _, end in resembling(shingles, candidate, search)
            ):
                match_count += 1
                assert any(
                    shingles[i] in candidate and shingles[j] in candidate
                    for i, j in pairs
                )
    assert match_count > 1000


def test_blocking_skips_common_shingles_when_only_rare_ones_can_extend_removed_span():
    doc_freqs = np.array([1000] * 60 + [2] * 10 + [1000] * 30)
    removed_spans = np.array([0]), np.array([64])
    pairs = list(
        select_blocking_shingle_pairs(
            np.arange(100), doc_freqs, *removed_spans, PassageSearch()
        )
    )
    assert pairs and all(doc_freqs[i] == 2 and i == j for i, j in pairs)


@pytest.mark.parametrize("begin, overlaps", [(20, True), (21, False)])
def test_windows_overlap_only_if_they_share_a_start_position(begin, overlaps):
    fields = (
        "begin last_begin end source_id source_digest source_begin source_end".split()
    )
    windows = [(begin, 30, 80, 1, 0, 150, 180), (10, 20, 70, 1, 0, 110, 150)]
    row = {
        "id": 2,
        "digest": 0,
        "windows": [dict(zip(fields, window)) for window in windows],
    }
    batch = pa.RecordBatch.from_pylist([row])
    single_source = find_single_source_overlaps(batch, 2)
    any_source = find_any_source_overlaps(batch, 2)
    for actual in (single_source, any_source):
        assert list(zip(actual["begin"], actual["end"])) == [(10, 80)] * overlaps
    assert (
        single_source["source_spans"].to_pylist()
        == [[{"begin": 110, "end": 180}]] * overlaps
    )


def test_adds_group_totals_to_every_row_for_hot_rare_and_null_keys(spark, as_if_huge):
    keys = [0] * 2000 + [None] * 500 + list(range(1, 500))
    skewed_df = create_small_dataframe(spark, list(enumerate(keys)), "n long, key long")
    result_df = with_group_totals(
        skewed_df, "key", rows_of_key=F.count("*"), first=F.min("n")
    )
    expected = {(n, keys.count(key), keys.index(key)): 1 for n, key in enumerate(keys)}
    assert to_multiset(result_df.select("n", "rows_of_key", "first")) == expected


def test_comparison_count_is_bounded_when_all_dissimilar_texts_are_candidates(
    spark, monkeypatch
):
    # Each synthetic text has two repeated-word runs. Each run is common, but the pair is unique.
    texts = [
        [first] * 30 + [second] * 30
        for first in random_words(2, 30)
        for second in random_words(3, 30)
    ]
    comparisons = spark.sparkContext.accumulator(0)

    def resembling_spy(*args):
        comparisons.add(1)
        return resembling(*args)

    monkeypatch.setattr(near_repeats, "resembling", resembling_spy)
    marked_df = mark_repeated_passages(
        documents(spark, texts), PassageSearch(hashes=24, min_hashes=1)
    )
    assert marked_df.filter(F.size("passages") > 0).isEmpty()
    assert 0 < comparisons.value < 4 * len(texts)
