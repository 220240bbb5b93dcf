"""Score texts by how well a context-mixing model of the corpus compresses them.

Words are split on whitespace, with A to Z lowercased. Training first aggregates all texts into
distinct units with counts. That table grows with the corpus and is never collected to the driver.
Tasks then count bits and train mixers on its shards, and the per-shard results are summed.

A text's cost is the sum of its unit costs. A bounded number of the most frequent units is broadcast
with their costs and counts. Rarer units are encoded on the fly and get their counts from a join,
which has no hot keys because the frequent units are excluded.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.arrays import to_list_array, to_struct_array, parent_indices
from rowgate.llm.batches import map_texts, sum_vectors, make_text_udf
from rowgate.llm.context_mixing import PREDICTORS, ContextMixer, Units, count_bits
from rowgate.llm.frames import text_digest, unique_column_name, with_lookup_struct
from rowgate.llm.words import split_words
from rowgate.workspace import Stored, materialize, store

UNIGRAM_SMOOTHING = 0.1
MAX_BROADCAST_UNITS = 1_000_000

_COUNTING_BYTES = 4 * 1024 * 1024
_UNITS_PER_SHARD = 200_000
_SUM_COLUMNS = "n_words long, n_bytes long, bits double, n_known long, log_counts double, rare array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained mixer, plus the `key`, `unit` and `count` of every unit in the training set.

    texts, tokens, distinct_tokens: training set size. A token is a word or an end-of-text marker.
    """

    mixer: ContextMixer
    units: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def train_language_model(documents: DataFrame, table_bits: int = 19) -> LanguageModel:
    """Train on the full `text` of every row, including duplicates. Null is treated as empty.

    table_bits: each predictor has `2 ** table_bits` eight-byte slots, so the mixer's size is
        independent of the corpus. With no training texts it encodes every byte in eight bits.
    """
    if not 8 <= table_bits <= 26:
        raise ValueError("table_bits must lie in 8..26")

    def count_units(batch: pa.RecordBatch) -> dict:
        units = Units.of(split_words(batch["text"]))
        first_indices, codes = _factorize_keys(units.keys)
        return {
            "key": units.keys[first_indices],
            "unit": units.spelled(first_indices),
            "n": np.bincount(codes),
        }

    schema = "key long, unit binary, n long"
    batch_counts = map_texts(
        documents.select("text"), count_units, schema, _COUNTING_BYTES
    )
    is_word = F.endswith("unit", F.lit(b" "))
    units = store(
        batch_counts.groupBy("key", "unit").agg(F.sum("n").alias("count")),
        "units",
        words=F.sum(F.when(is_word, F.col("count"))),
        openings=F.sum(F.when(~is_word, F.col("count"))),
        distinct_words=F.count_if(is_word),
    )
    words, tokens, distinct_words = (value or 0 for value in units.metrics.values())
    mixer = _train_mixer(units, table_bits)
    return LanguageModel(
        mixer, units.frame, tokens - words, tokens, distinct_words + (tokens > 0)
    )


def score_language(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Score the full `text` of each row, drop that column, and add or replace the following.

    score, bits_per_byte: the text's log10 probability under the mixer, and its code length.
    n_tokens, n_known: the token count (words plus end-of-text), and how many were seen in training.
    base_score: baseline log10 probability under a smoothed unigram model.

    Null text is treated as empty (end-of-text only). `max_broadcast_units` affects only the plan.
    """
    sums_col, rare_col = (
        unique_column_name(documents, name) for name in ("_sums", "_rare")
    )
    scorer = _TextScorer(
        model.mixer, _collect_frequent_units(model, max_broadcast_units)
    )
    sums = make_text_udf(scorer.sums, _SUM_COLUMNS)("text")
    keyed_sums = F.struct(sums.alias("all"), text_digest().alias("of"))
    with_sums = materialize(
        documents.withColumn(sums_col, keyed_sums).drop("text"), "coded"
    )

    texts = with_sums.select(
        F.col(sums_col)["of"].alias("digest"),
        F.col(sums_col)["all"]["rare"].alias("keys"),
    )
    rare_words = texts.dropDuplicates(["digest"]).select(
        "digest", F.explode("keys").alias("key")
    )
    rare_sums = (
        rare_words.join(model.units.select("key", "count"), "key")
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_known"),
            F.sum(F.log10(1 + F.col("count") / UNIGRAM_SMOOTHING)).alias("log_counts"),
        )
    )
    joined = with_lookup_struct(
        with_sums, rare_col, rare_sums, {"digest": F.col(sums_col)["of"]}
    )

    text_sums = F.col(sums_col)["all"]
    n_known, log_counts = (
        text_sums[name] + F.coalesce(F.col(rare_col)[name], F.lit(0))
        for name in ("n_known", "log_counts")
    )
    n_tokens = text_sums["n_words"] + 1
    end_log_count = math.log10(1 + model.texts / UNIGRAM_SMOOTHING)
    unseen_log_prob = -math.log10(
        model.tokens / UNIGRAM_SMOOTHING + model.distinct_tokens + 1
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_known + int(model.texts > 0),
        "base_score": n_tokens * unseen_log_prob + log_counts + end_log_count,
        "score": -text_sums["bits"] * math.log10(2),
        "bits_per_byte": text_sums["bits"] / text_sums["n_bytes"],
    }
    return joined.withColumns(scores).drop(sums_col, rare_col)


def _train_mixer(units: Stored, table_bits: int) -> ContextMixer:
    """Train the mixer. Shards and order depend only on the units, so any cluster reproduces it."""
    n_shards = max(1, math.ceil(units.rows / _UNITS_PER_SHARD))
    key_hash = F.xxhash64("key")
    partitioned = units.frame.repartitionById(
        n_shards, F.pmod(key_hash, n_shards).cast("int")
    )
    sorted_units = partitioned.sortWithinPartitions(key_hash).select("unit", "count")
    n_counters = 2 * PREDICTORS << table_bits
    counts = np.float32(
        sum_vectors(
            sorted_units, partial(count_bits, table_bits=table_bits), n_counters
        )
    )
    state_size = ContextMixer.STATE
    state = sum_vectors(
        sorted_units, lambda batches: ContextMixer.of(counts).learn(batches), state_size
    )
    return ContextMixer.of(counts, state)


def _collect_frequent_units(model: LanguageModel, max_units: int) -> pa.Table:
    """Collect up to `max_units` of the most frequent units, using a power-of-two count cutoff."""
    count_bucket = F.floor(F.log2("count"))
    min_bucket, total_units = 64, 0
    for bucket, n_units in sorted(
        model.units.groupBy(count_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        total_units += n_units
        min_bucket = bucket if total_units <= max_units else min_bucket
    mixer = model.mixer
    cost = make_text_udf(lambda units: pa.array(mixer.costs(units)), "double")("unit")
    return (
        model.units.where(count_bucket >= min_bucket)
        .select("key", "count", cost.alias("cost"))
        .toArrow()
    )


class _TextScorer:
    """Aggregates unit costs and counts per text within a task."""

    def __init__(self, mixer: ContextMixer, frequent_units: pa.Table) -> None:
        self._mixer = mixer
        self._keys = pd.Index(frequent_units["key"].to_numpy())
        # The last entry is the default for all rare units, whose lookup index is -1.
        self._costs = np.append(frequent_units["cost"].to_numpy(), 0)
        counts = np.append(frequent_units["count"].to_numpy(), 0)
        self._log_counts = np.log10(1 + counts / UNIGRAM_SMOOTHING)

    def sums(self, texts: pa.Array) -> pa.Array:
        """Return each text's cost, the sums over its frequent words, and its `rare` word keys."""
        words = split_words(texts)
        units = Units.of(words)
        lookup_indices = self._keys.get_indexer(units.keys)
        costs = self._costs[lookup_indices]
        rare_units = np.flatnonzero(lookup_indices < 0)
        first_indices, codes = _factorize_keys(units.keys[rare_units])
        costs[rare_units] = self._mixer.costs(units.spelled(rare_units[first_indices]))[
            codes
        ]

        word_indices = lookup_indices[: len(words.starts)]
        rare_words = rare_units[rare_units < len(word_indices)]
        n_rare = np.bincount(words.text_of[rare_words], minlength=len(texts))
        word_bytes = np.bincount(words.text_of, words.ends - words.starts, len(texts))
        return to_struct_array(
            n_words=words.counts,
            n_bytes=word_bytes + words.counts + 1,
            bits=np.bincount(
                np.append(words.text_of, parent_indices(words.counts + 1)), costs
            ),
            n_known=words.counts - n_rare,
            log_counts=np.bincount(
                words.text_of, self._log_counts[word_indices], len(texts)
            ),
            rare=to_list_array(n_rare, units.keys[rare_words]),
        )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in order, and the integer code of every key."""
    codes = pd.factorize(keys)[0]
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)), codes
