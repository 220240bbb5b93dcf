"""Structural text statistics. Words are whitespace-delimited and case-sensitive."""

import numpy as np

from rowgate.llm.arrays import (
    count_per_segment,
    spans_to_mask,
    parent_indices,
    salt_hashes,
)
from rowgate.llm.words import Words, byte_class, hash_spans

REPEAT_WORDS = 5

# Characters are classified by their leading UTF-8 byte. All non-ASCII characters count as letters.
_LETTER = r"[A-Za-z\xC0-\xFF]"
_CHARACTER_CLASSES = {
    "word_chars": r"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": _LETTER,
    "n_capitals": r"[A-Z]",
    "n_digits": r"[0-9]",
    "n_exclamations": r"!",
}
STATISTICS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_plain_words",
    "n_sentences",
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for each text. In addition to character counts, these include:

    n_plain_words: words that start with a letter and end with at most one non-letter.
    n_sentences: words that end in a period or a question mark.
    n_top_word: occurrences of the most frequent word.
    n_doubled_words: words equal to the previous word.
    n_repeat_words: words in a repeated n-gram of size `REPEAT_WORDS`, first occurrence included.
    n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line.
    """
    stats = {
        "n_words": words.counts,
        **_count_characters(words),
        **_word_shape_statistics(words),
    }
    stats |= _repetition_statistics(words) | _line_statistics(words)
    return {name: stats[name].astype(np.int64) for name in STATISTICS}


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    num_texts = len(words.counts)
    text_bytes = words.data[: words.offsets[-1]]
    bin_idx = parent_indices(np.diff(words.offsets)) << 8 | text_bytes
    histograms = np.bincount(bin_idx, minlength=256 * num_texts).reshape(num_texts, 256)
    return {
        name: histograms[:, byte_class(pattern)].sum(axis=1)
        for name, pattern in _CHARACTER_CLASSES.items()
    }


def _word_shape_statistics(words: Words) -> dict[str, np.ndarray]:
    first = words.data[words.starts]
    last = words.data[words.ends - 1]
    next_to_last = words.data[np.maximum(words.ends - 2, words.starts)]
    is_letter = byte_class(r"[A-Za-z\x80-\xFF]")
    is_plain = is_letter[first] & (is_letter[last] | is_letter[next_to_last])
    return {
        "n_plain_words": count_per_segment(is_plain, words.bounds),
        "n_sentences": count_per_segment(byte_class("[.?]")[last], words.bounds),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    word_keys = salt_hashes(words.hashes, words.text_of)
    occurrences = _count_occurrences(word_keys)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, words.text_of, occurrences)
    starts = words.windows(REPEAT_WORDS)
    ngram_keys = salt_hashes(
        words.hash_runs(starts, REPEAT_WORDS), words.text_of[starts]
    )
    starts = starts[_count_occurrences(ngram_keys) > 1]
    in_repeated_ngram = spans_to_mask(len(word_keys), starts, starts + REPEAT_WORDS)
    equals_previous = np.diff(word_keys, prepend=~word_keys[:1]) == 0
    return {
        "n_distinct_words": _count_distinct_per_text(
            words.text_of, occurrences, len(words.counts)
        ),
        "n_top_word": top_word_counts,
        "n_doubled_words": count_per_segment(equals_previous, words.bounds),
        "n_repeat_words": count_per_segment(in_repeated_ngram, words.bounds),
    }


def _line_statistics(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(words.offsets, starts, "right") - 1
    occurrences = _count_occurrences(
        salt_hashes(hash_spans(words.data, starts, ends), text_idx)
    )
    line_counts = np.bincount(text_idx, minlength=len(words.counts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - _count_distinct_per_text(text_idx, occurrences, len(line_counts)),
    }


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _count_distinct_per_text(
    text_idx: np.ndarray, occurrences: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.rint(np.bincount(text_idx, 1 / occurrences, num_texts))
