"""A weighted grammar for detecting abusive clauses.

A lexicon maps words to symbols, which feed a composition of five transducers: insults and threats
become attacks, negation and reported speech downweight the attacks in their scope, and a target
upweights its whole clause. The word lists are English. Insults in any language can be added to
the lexicon, as whole words or as stems with a `*` wildcard that matches one or more letters.
"""

from enum import IntEnum
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowgate.llm.arrays import counts_to_offsets
from rowgate.llm.transducers import Arc, Transducer
from rowgate.llm.words import LOWER_CASE_OR_DIGIT, Words, byte_class, split_words


class Symbol(IntEnum):
    """The grammar category of a word or punctuation mark."""

    WORD = 0
    INSULT = 1
    HARM = 2
    INTENSIFIER = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    BREAK = 9
    ATTACK = 10


# Word lists by symbol. Words split on apostrophes, so "t" comes from "isn't" and "ll" from "I'll".
WORDS = {
    Symbol.INSULT: """
        asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool fools freak
        garbage idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum
        scumbag stupid trash ugly vermin worthless""",
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture",
    Symbol.INTENSIFIER: "absolute bloody complete damn filthy fucking such total totally utter",
    Symbol.INTENT: "going gonna ll shall should wanna want will",
    Symbol.TARGET: "he her him she them they u ur you your yours yourself yourselves",
    Symbol.NEGATION: "cannot hardly neither never no nobody nor not t",
    Symbol.REPORT: """
        according alleged called claimed claims quoted reported said says shouted told tweeted
        writes wrote""",
    Symbol.BREAK: "although but however whereas",
}
_PUNCTUATION_PATTERNS = {Symbol.BREAK: r"[.!?;\n]", Symbol.QUOTE: '"'}
# Normalize non-ASCII quotes and sentence terminators, then all other non-ASCII non-word characters.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»「」]": '"',
    "[。！？；…]": ".",
    r"[^\x00-\x7F\pL\pM\pN]": " ",
}

SCOPE_WORDS = 3
STEM_LENGTHS = range(10, 2, -1)
_INTENSIFIED = 1.5
_UNINTENDED = 0.05
_TARGETED = 3.0
_NEGATED = 0.05
_REPORTED = 0.05


def _update_scope(remaining: int, symbol: int, trigger: Symbol) -> int:
    """Return how many plain words remain in the scope of `trigger` after consuming `symbol`."""
    if symbol == trigger:
        return SCOPE_WORDS
    return 0 if symbol == Symbol.BREAK else max(remaining - (symbol == Symbol.WORD), 0)


def _insult_transition(intensifier_scope: int, symbol: int) -> Arc:
    if symbol == Symbol.INSULT:
        return 0, Symbol.ATTACK, _INTENSIFIED if intensifier_scope else 1.0
    return _update_scope(intensifier_scope, symbol, Symbol.INTENSIFIER), symbol, 1.0


def _threat_transition(intent_scope: int, symbol: int) -> Arc:
    if symbol == Symbol.HARM:
        return intent_scope, Symbol.ATTACK, 1.0 if intent_scope else _UNINTENDED
    return _update_scope(intent_scope, symbol, Symbol.INTENT), symbol, 1.0


def _target_transition(has_target: int, symbol: int) -> Arc:
    if symbol == Symbol.BREAK:
        return False, symbol, _TARGETED if has_target else 1.0
    return has_target or symbol == Symbol.TARGET, symbol, 1.0


def _negation_transition(negation_scope: int, symbol: int) -> Arc:
    weight = _NEGATED if negation_scope and symbol == Symbol.ATTACK else 1.0
    return _update_scope(negation_scope, symbol, Symbol.NEGATION), symbol, weight


def _reported_speech_transition(trigger: int, symbol: int) -> Arc:
    """Downweight attacks inside a quotation, or after a reporting verb in the same clause."""
    if symbol == Symbol.QUOTE:
        trigger = 0 if trigger == Symbol.QUOTE else symbol
    elif trigger != Symbol.QUOTE and symbol in (Symbol.REPORT, Symbol.BREAK):
        trigger = symbol if symbol == Symbol.REPORT else 0
    return trigger, symbol, _REPORTED if trigger and symbol == Symbol.ATTACK else 1.0


class Vocabulary(NamedTuple):
    """Dictionary-encoded `words`, where `numbers` holds each word's index into `distinct`."""

    words: Words
    distinct: pa.Array
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Vocabulary":
        """Lowercase `texts` and tokenize them into runs of letters and digits in any script."""
        for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        words = split_words(pc.utf8_lower(texts), LOWER_CASE_OR_DIGIT, lower=False)
        encoded = words.spelled().dictionary_encode()
        return cls(
            words, encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()
        )

    def entries(self) -> tuple[np.ndarray, pa.Array]:
        """Return vocabulary IDs and their candidate lexicon entries, most specific first."""
        word_lengths = pc.utf8_length(self.distinct).to_numpy()
        vocab_ids = [np.arange(len(word_lengths))]
        entries = [self.distinct]
        for length in STEM_LENGTHS:
            vocab_ids.append(np.flatnonzero(word_lengths > length))
            stems = pc.utf8_slice_codeunits(
                self.distinct.take(vocab_ids[-1]), 0, length
            )
            entries.append(pc.binary_join_element_wise(stems, "*", ""))
        return np.concatenate(vocab_ids), pa.concat_arrays(entries)


class Matches(NamedTuple):
    """The text index, clause index, lexicon entry index and weight of each detected attack."""

    text: np.ndarray
    clause: np.ndarray
    entry: np.ndarray
    weight: np.ndarray


class AbuseGrammar:
    """An abuse grammar for a lexicon. Any `entries` not in `WORDS` are treated as insults."""

    def __init__(self, entries: list[str]) -> None:
        self._entries = pa.array(entries, pa.string())
        transitions = (
            _insult_transition,
            _threat_transition,
            _target_transition,
            _negation_transition,
            _reported_speech_transition,
        )
        transducers = (
            Transducer.of(transition, 0, len(Symbol)) for transition in transitions
        )
        self._machine = reduce(Transducer.compose, transducers)

    def match(self, texts: pa.Array) -> Matches:
        """Find the attacks in `texts`, preferring an exact lexicon match, then the longest stem."""
        vocabulary = Vocabulary.of(texts)
        vocab_ids, candidates = vocabulary.entries()
        lexicon_indices = (
            pc.index_in(candidates, self._entries).fill_null(-1).to_numpy()
        )
        matched_ids, best_matches = np.unique(
            vocab_ids[lexicon_indices >= 0], return_index=True
        )
        vocab_to_entry = np.full(len(vocabulary.distinct), -1)
        vocab_to_entry[matched_ids] = lexicon_indices[lexicon_indices >= 0][
            best_matches
        ]

        symbols, word_indices, offsets = _build_candidate_lines(
            vocabulary, _map_words_to_symbols(vocabulary, matched_ids)
        )
        output, weights = self._machine.run(symbols, offsets)
        entry_indices = vocab_to_entry[vocabulary.numbers[word_indices]]
        attacks = np.flatnonzero((output == Symbol.ATTACK) & (entry_indices >= 0))
        breaks = np.flatnonzero(output == Symbol.BREAK)
        clause_indices = np.searchsorted(breaks, attacks)
        text_indices = vocabulary.words.text_of[word_indices[attacks]]
        return Matches(
            text_indices,
            clause_indices,
            entry_indices[attacks],
            weights[attacks] * weights[breaks[clause_indices]],
        )


def _map_words_to_symbols(
    vocabulary: Vocabulary, matched_ids: np.ndarray
) -> np.ndarray:
    """Return the grammar symbol for every word in the texts."""
    symbols = np.zeros(len(vocabulary.distinct), np.int8)
    symbols[matched_ids] = Symbol.INSULT
    word_to_symbol = {
        word: symbol for symbol, words in WORDS.items() for word in words.split()
    }
    indices = (
        pc.index_in(vocabulary.distinct, pa.array(list(word_to_symbol)))
        .fill_null(-1)
        .to_numpy()
    )
    symbols[indices >= 0] = np.array(list(word_to_symbol.values()))[
        indices[indices >= 0]
    ]
    return symbols[vocabulary.numbers]


def _build_candidate_lines(
    vocabulary: Vocabulary, word_symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Interleave punctuation and word symbols, keeping only lines that could contain an attack.

    Returns the symbols, each symbol's word index, and the line offsets. Plain words outside
    every scope are dropped because they cannot change the transducer state.
    """
    words = vocabulary.words
    byte_to_symbol = sum(
        byte_class(pattern) * np.int8(symbol)
        for symbol, pattern in _PUNCTUATION_PATTERNS.items()
    )
    punct_positions = np.flatnonzero(byte_to_symbol[words.data])
    insert_indices = np.searchsorted(words.starts, punct_positions)
    symbols = np.insert(
        word_symbols, insert_indices, byte_to_symbol[words.data[punct_positions]]
    )
    word_indices = np.insert(np.arange(len(word_symbols)), insert_indices, -1)
    is_newline = np.insert(
        np.zeros(len(word_symbols), bool),
        insert_indices,
        words.data[punct_positions] == 10,
    )
    line_indices = np.cumsum(is_newline) - is_newline

    is_candidate_line = np.zeros(len(symbols), bool)
    is_candidate_line[
        line_indices[(symbols == Symbol.INSULT) | (symbols == Symbol.HARM)]
    ] = True
    positions = np.arange(len(symbols))
    plain_run_lengths = positions - np.maximum.accumulate(
        np.where(symbols == Symbol.WORD, 0, positions)
    )
    keep_mask = is_candidate_line[line_indices] & (plain_run_lengths <= SCOPE_WORDS)
    return (
        symbols[keep_mask],
        word_indices[keep_mask],
        counts_to_offsets(np.unique(line_indices[keep_mask], return_counts=True)[1]),
    )
