"""Text quality scoring with a factorisation machine.

The features are hashed words, structural text statistics and optional caller-supplied metadata.
The model learns all pairwise feature interactions, at a cost linear in the length of the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.arrays import to_list_array, to_struct_array, salt_hashes
from rowgate.llm.batches import make_text_udf
from rowgate.llm.factorisation import FactorisationMachine, SparseRows
from rowgate.llm.frames import with_struct_fields
from rowgate.llm.labelled import sample_labelled_documents
from rowgate.llm.text_statistics import text_statistics
from rowgate.llm.words import Words, split_words
from rowgate.workspace import tidy

MAX_EXAMPLES = 10_000
WORD_FEATURES, OTHER_FEATURES = 2**16, 2**14

# Maps each denominator to the statistics that are divided by it.
_RATIO_FEATURES = {
    "word_chars": (
        "n_symbols",
        "n_letters",
        "n_capitals",
        "n_digits",
        "n_exclamations",
        "n_words",
    ),
    "n_words": (
        "n_plain_words",
        "n_sentences",
        "n_distinct_words",
        "n_top_word",
        "n_doubled_words",
        "n_repeat_words",
        "n_lines",
    ),
    "n_lines": ("n_dup_lines",),
}
_BINS, _BIN_VALUE = 8, 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the expressions for its categorical metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str] = ()


@tidy
def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[Column | str] = (),
    rank: int = 8,
    max_examples: int = MAX_EXAMPLES,
) -> QualityClassifier:
    """Fit a classifier on at most `max_examples` documents that have a 0 or 1 label in `labels`.

    Features are computed on the executors, and only they are collected, not the texts. The number
    of features per text is bounded regardless of its length. With no labelled documents, every
    text scores 0.5.
    """

    def extract_features(texts: pa.Array, categories: pa.Array) -> pa.Array:
        features, values, counts = _build_features(texts, categories)
        return to_struct_array(
            features=to_list_array(counts, features),
            values=to_list_array(counts, values),
        )

    input_df = documents.select(
        "doc_id", "text", _hash_categories(metadata).alias("categories")
    )
    train_df = sample_labelled_documents(input_df, labels, label_col, max_examples)
    features_udf = make_text_udf(
        extract_features, "features array<int>, values array<float>"
    )
    train_df = with_struct_fields(train_df, features_udf("text", "categories"))
    table = (
        train_df.select("doc_id", "label", "features", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (table[name].combine_chunks() for name in ("features", "values"))
    counts = features.value_lengths().to_numpy()
    rows = SparseRows(
        features.flatten().to_numpy(), values.flatten().to_numpy(), counts
    )
    num_features = WORD_FEATURES + OTHER_FEATURES
    model = FactorisationMachine.fit(
        rows, table["label"].to_numpy(), num_features, rank
    )
    return QualityClassifier(model, tuple(metadata))


def score_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or replace `score`, the probability of label 1 for the row's full `text`.

    Rows are scored independently, without a shuffle. Null text is treated as empty, and null
    metadata is treated as its own category.
    """
    model = classifier.machine

    def score(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_features(texts, categories)))

    score_col = make_text_udf(score, "double")(
        "text", _hash_categories(classifier.metadata)
    )
    return documents.withColumn("score", score_col)


def _hash_categories(metadata: Sequence[Column | str]) -> Column:
    hashes = (F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    return F.array(*hashes).cast("array<long>")


def _build_features(texts: pa.Array, categories: pa.Array) -> SparseRows:
    """Build a sparse row per text: L2-normalised word features, then auxiliary features."""
    words = split_words(texts, lower=False)
    buckets = (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
    keys, occurrences = np.unique(
        words.text_of * WORD_FEATURES + buckets, return_counts=True
    )
    text_idx, word_features = np.divmod(keys, WORD_FEATURES)
    word_values = np.sqrt(occurrences / words.counts[text_idx])
    counts = np.bincount(text_idx, minlength=len(texts))

    aux_features, aux_values = _build_auxiliary_features(words, categories)
    num_aux_features = aux_features.shape[1]
    insert_positions = np.repeat(np.cumsum(counts), num_aux_features)
    return SparseRows(
        np.insert(word_features, insert_positions, aux_features.ravel()),
        np.insert(word_values, insert_positions, aux_values.ravel()).astype(np.float32),
        counts + num_aux_features,
    )


def _build_auxiliary_features(
    words: Words, categories: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Build features for the bias term, numeric and binned ratios, binned length and metadata."""
    statistics = text_statistics(words)
    num_texts = len(words.counts)
    ratios = [
        np.sqrt(statistics[numerator] / np.maximum(statistics[denominator], 1))
        for denominator, numerators in _RATIO_FEATURES.items()
        for numerator in numerators
    ]
    numeric = np.column_stack([np.ones(num_texts), *ratios])
    bins = np.column_stack(
        [*(ratio * _BINS for ratio in ratios), np.log2(1 + words.counts)]
    )
    metadata = categories.flatten().to_numpy().view(np.uint64)
    metadata = metadata.reshape(num_texts, len(metadata) // max(num_texts, 1))
    levels = np.hstack(
        [np.zeros(numeric.shape, np.uint64), bins.astype(np.uint64), metadata]
    )
    features = salt_hashes(levels, np.arange(levels.shape[1])) % np.uint64(
        OTHER_FEATURES
    )
    values = np.full(levels.shape, _BIN_VALUE)
    values[:, : numeric.shape[1]] = numeric
    return WORD_FEATURES + features.astype(np.int64), values
