"""Detect documents that contain passages from benchmark items.

Words are runs of letters and digits, with A to Z lower-cased. A window is an n-gram of
`window_words` words from an item, or the whole item if it is shorter. Each task searches its
documents for all windows at once, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    spans_to_mask,
    parent_indices,
    concat_ranges,
)
from rowgate.llm.batches import make_text_udf
from rowgate.llm.frames import unique_column_name
from rowgate.llm.words import LOWER_CASE_OR_DIGIT, split_words
from rowgate.llm.wu_manber import PatternSet
from rowgate.workspace import materialize, store

_MATCHES_TYPE = "struct<n_words:long,hit_words:array<int>,item_ids:array<string>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has matches covering at least `min_share` of its words.

    shard_bytes: approximate limit on the benchmark text indexed and broadcast at once. A larger
        benchmark takes several passes over the corpus, with the same result.
    """

    window_words: int = 13
    min_share: Fraction = Fraction(1, 20)
    shard_bytes: int = 8 * 1024 * 1024


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Search the `text` column of `documents` for the `(item_id, text)` rows of `benchmark`.

    Adds or replaces `n_words`, `hit_words` (zero-based positions of the words covered by any
    matching window), `item_ids` (as sorted strings) and `contaminated`.

    Null and empty texts have no words in either input. Rows with the same item id form one item,
    but windows never span rows. Items with a null id contribute to `hit_words` but are omitted from
    `item_ids`. Duplicate documents each get a result, and an empty benchmark matches nothing.
    """
    matches_col = unique_column_name(documents, "_found")
    shard_col = unique_column_name(documents, "_latest")
    marked, matches = documents, F.col(matches_col)
    for shard_idx, shard in enumerate(_iter_shards(benchmark, rule.shard_bytes)):
        search_udf = make_text_udf(
            _BenchmarkIndex(shard, rule.window_words).search, _MATCHES_TYPE
        )
        if not shard_idx:
            marked = marked.withColumn(matches_col, search_udf("text"))
            continue
        # Materialize the previous pass so that executors hold only one index at a time.
        marked = materialize(marked, "searched").withColumn(
            shard_col, search_udf("text")
        )
        marked = marked.withColumn(
            matches_col, _merge_matches(matches, F.col(shard_col))
        ).drop(shard_col)

    n_hits = F.size(matches["hit_words"]).cast("long")
    min_share = rule.min_share
    meets_threshold = (
        n_hits * min_share.denominator >= matches["n_words"] * min_share.numerator
    )
    columns = {
        "n_words": matches["n_words"],
        "hit_words": matches["hit_words"],
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(matches["item_ids"]))
        ),
        "contaminated": (n_hits > 0) & meets_threshold,
    }
    return marked.withColumns(columns).drop(matches_col)


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Collect the deduplicated benchmark to the driver in shards of about `shard_bytes`."""
    items = store(
        benchmark.select(F.col("item_id").cast("string"), "text").distinct(),
        "benchmark",
    )
    n_shards = max(1, math.ceil(items.size_bytes / shard_bytes))
    for shard_idx in range(n_shards):
        yield items.frame.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_idx
        ).toArrow()


def _merge_matches(matches: Column, other: Column) -> Column:
    for field in ("hit_words", "item_ids"):
        matches = matches.withField(
            field, F.sort_array(F.array_union(matches[field], other[field]))
        )
    return matches


class _BenchmarkIndex:
    """An index of benchmark windows, with tables per length so short items don't slow the rest."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), LOWER_CASE_OR_DIGIT)
        lengths = np.minimum(words.counts, window_words)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            window_counts = np.where(lengths == length, words.counts - length + 1, 0)
            patterns = PatternSet(
                words, concat_ranges(words.bounds[:-1], window_counts), length
            )
            items_by_pattern = parent_indices(window_counts)[
                np.argsort(patterns.pattern_of)
            ]
            offsets = counts_to_offsets(np.bincount(patterns.pattern_of))
            self._tables.append((patterns, items_by_pattern, offsets))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = split_words(texts, LOWER_CASE_OR_DIGIT)
        hit_mask = np.zeros(len(words.starts), bool)
        pairs = [np.zeros(0, np.int64)]
        for patterns, items_by_pattern, offsets in self._tables:
            starts, pattern_idx = patterns.search(words)
            hit_mask |= spans_to_mask(len(hit_mask), starts, starts + patterns.length)
            text_idx, pattern_idx = np.divmod(
                np.unique(words.text_of[starts] << 32 | pattern_idx), 1 << 32
            )
            item_counts = offsets[pattern_idx + 1] - offsets[pattern_idx]
            matched_items = items_by_pattern[
                concat_ranges(offsets[pattern_idx], item_counts)
            ]
            pairs.append(np.repeat(text_idx, item_counts) << 32 | matched_items)
        text_idx, item_idx = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        hit_text_idx = words.text_of[hit_mask]
        hit_words = np.flatnonzero(hit_mask) - words.bounds[hit_text_idx]
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                np.bincount(hit_text_idx, minlength=len(texts)), hit_words
            ),
            item_ids=to_list_array(
                np.bincount(text_idx, minlength=len(texts)),
                self._item_ids.take(item_idx),
            ),
        )
