"""Toxicity scoring based on the clauses matched by an abuse grammar.

A clause's score is the sum of term strength times grammar weight over its matches. Clauses combine
as a noisy-OR, 1 - exp(-sum of the clause scores), so a single clause can make a text toxic.
Term strengths are learned from labels, as are insults missing from the built-in lexicon.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.abuse_grammar import (
    STEM_LENGTHS,
    WORDS,
    AbuseGrammar,
    Symbol,
    Vocabulary,
)
from rowgate.llm.arrays import to_struct_array, parent_indices
from rowgate.llm.batches import map_texts, make_text_udf
from rowgate.llm.frames import with_struct_fields
from rowgate.llm.labelled import sample_labelled_documents
from rowgate.llm.words import split_words
from rowgate.workspace import materialize, store, tidy

MAX_EXAMPLES = 20_000

# Prior strength of a lexicon term, and the prior's weight as a pseudo-count of occurrences.
_LISTED_STRENGTH, _PRIOR_OCCURRENCES = 0.25, 1.0
# Strength of a text with no matches. Capped so that noisy labels cannot make all such texts toxic.
_BACKGROUND, _MAX_BACKGROUND = 0.001, 0.05
# Minimum toxic text count and log-likelihood ratio against the base rate for a new term.
_MIN_TOXIC_TEXTS, _MIN_EVIDENCE = 3, 6.0
# Terms that reach this ratio get the lexicon prior. The rest are penalized, so they are kept only
# if they explain texts that other terms do not.
_CONVINCING_EVIDENCE, _ENTRY_COST = 8.0, 0.5
_MIN_BRANCHES = 4
_SHINGLE_WORDS = 5
_ITERATIONS = 300


def _lexicon_strengths() -> dict[str, float]:
    terms = f"{WORDS[Symbol.INSULT]} {WORDS[Symbol.HARM]}".split()
    return dict.fromkeys(terms, _LISTED_STRENGTH)


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem strengths, plus a background strength. The defaults require no training."""

    strengths: dict[str, float] = field(default_factory=_lexicon_strengths)
    background: float = _BACKGROUND


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `n_clauses` (matched clause count) for each `text`.

    Each row is scored independently on its full text, without a shuffle. Null and empty texts have
    no matches and get the background score.
    """
    grammar = AbuseGrammar(list(model.strengths))
    strengths = list(model.strengths.values())
    background = model.background

    def score(texts: pa.Array) -> pa.Array:
        matches = grammar.match(texts)
        _, first_idx, clause_idx = np.unique(
            matches.clause, return_index=True, return_inverse=True
        )
        clause_scores = np.bincount(
            clause_idx, matches.weight * np.take(strengths, matches.entry)
        )
        text_idx = matches.text[first_idx]
        total = background + np.bincount(text_idx, clause_scores, len(texts))
        return to_struct_array(
            score=-np.expm1(-total), n_clauses=np.bincount(text_idx, None, len(texts))
        )

    score_udf = make_text_udf(score, "score double, n_clauses long")
    return with_struct_fields(documents, score_udf(F.make_valid_utf8("text")))


@tidy
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents that have a 0 or 1 label in `labels`.

    Spark selects all words and stems significantly associated with toxic texts and counts their
    weighted matches. Returns the default model if no documents are labelled.
    """
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    examples = _deduplicate_examples(
        sample_labelled_documents(texts, labels, label_col, max_examples)
    )
    priors = _lexicon_strengths() | _select_candidate_terms(examples)
    terms = list(priors)
    grammar = AbuseGrammar(terms)

    def compute_exposures(batch: pa.RecordBatch) -> dict:
        # Append a bias term that matches every text, to model the background strength.
        matches = grammar.match(batch["text"])
        all_text_idx = np.arange(len(batch))
        pair_keys = np.append(
            matches.text << 32 | matches.entry, all_text_idx << 32 | len(terms)
        )
        pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
        text_idx, term_idx = np.divmod(pair_keys, 1 << 32)
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "label": batch["label"].take(text_idx),
            "entry": term_idx,
            "exposure": np.bincount(
                pair_idx, np.append(matches.weight, np.ones(len(batch)))
            ),
        }

    schema = "doc_id long, label double, entry int, exposure double"
    exposures = map_texts(examples, compute_exposures, schema).toArrow()
    if not len(exposures):
        return ToxicityModel()
    *strengths, background = _estimate_strengths(
        exposures, [*priors.values(), _BACKGROUND]
    )
    nonzero_strengths = {
        term: strength for term, strength in zip(terms, strengths) if strength > 0
    }
    return ToxicityModel(nonzero_strengths, min(background, _MAX_BACKGROUND))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and min-hash, so copies of a text don't make all its words look toxic."""

    def min_hash(texts: pa.Array) -> pa.Array:
        shingles, counts = split_words(texts).shingles(_SHINGLE_WORDS)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, parent_indices(counts), shingles.view(np.int64))
        return pa.array(min_hashes)

    hashed = examples.withColumn("min_hash", make_text_udf(min_hash, "long")("text"))
    deduped = hashed.groupBy("label", "min_hash").agg(
        F.min(F.struct("doc_id", "text")).alias("row")
    )
    return materialize(deduped.select("row.*", "label"), "examples")


def _select_candidate_terms(examples: DataFrame) -> dict[str, float]:
    """Return the words and stems significantly associated with toxic texts, with their priors."""
    counts = map_texts(examples, _word_counts, "entry string, toxic double, texts long")
    sums = {name: F.sum(name).alias(name) for name in ("toxic", "texts")}
    words = store(counts.groupBy("entry").agg(*sums.values()), "words", **sums)
    if words.metrics["toxic"] in (None, 0, words.metrics["texts"]):
        return {}
    base_rate = words.metrics["toxic"] / words.metrics["texts"]
    term_counts = words.frame.union(_branching_stems(words.frame))
    toxic_count = F.col("toxic")
    clean_count = F.col("texts") - F.col("toxic")
    toxic_rate = toxic_count / F.col("texts")
    clean_llr = F.coalesce(
        clean_count * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    llr = toxic_count * F.log(toxic_rate / base_rate) + clean_llr
    in_lexicon = F.col("entry").isin(" ".join(WORDS.values()).split())
    is_eligible = (
        (toxic_count >= _MIN_TOXIC_TEXTS)
        & (toxic_rate >= (1 + base_rate) / 2)
        & ~in_lexicon
    )
    candidates = term_counts.filter(is_eligible & (llr >= _MIN_EVIDENCE)).orderBy(
        llr.desc(), "entry"
    )
    prior = F.when(llr >= _CONVINCING_EVIDENCE, _LISTED_STRENGTH).otherwise(0.0)
    return dict(candidates.select("entry", prior).collect())


def _branching_stems(words: DataFrame) -> DataFrame:
    """Sum word counts by stem, keeping stems with enough distinct next letters in toxic texts.

    Without this filter, "worthless" would make every "wor*" word toxic.
    """
    word, length = F.col("entry"), F.col("length")
    exploded = words.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
    stem = F.concat(F.left(word, length), F.lit("*"))
    next_char = F.substr(word, length + 1, F.lit(1))
    sums = [F.sum(name).alias(name) for name in ("toxic", "texts")]
    branches = (
        exploded.filter(length < F.length(word))
        .groupBy(stem.alias("stem"), next_char)
        .agg(*sums)
    )
    stems = branches.groupBy("stem").agg(
        F.count_if(F.col("toxic") > 0).alias("ways"), *sums
    )
    return stems.filter(F.col("ways") >= _MIN_BRANCHES).drop("ways")


def _word_counts(batch: pa.RecordBatch) -> dict:
    """Compute each word's document frequency over all texts and over toxic texts."""
    vocabulary = Vocabulary.of(batch["text"])
    pair_keys = np.sort(vocabulary.words.text_of << 32 | vocabulary.numbers)
    text_idx, word_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], 1 << 32
    )
    toxic_counts = np.bincount(word_idx, batch["label"].to_numpy()[text_idx])
    return {
        "entry": vocabulary.distinct,
        "toxic": toxic_counts,
        "texts": np.bincount(word_idx),
    }


def _estimate_strengths(
    exposures: pa.Table, prior_strengths: list[float]
) -> list[float]:
    """Estimate term strengths by expectation-maximization (EM).

    Each toxic text is attributed to its terms in proportion to their contribution to its score.
    Terms without a prior incur a fixed penalty, so words that only co-occur with real insults are
    explained away and shrink to zero.
    """
    priors = np.array(prior_strengths)
    exposures = exposures.sort_by([("doc_id", "ascending"), ("entry", "ascending")])
    doc_id, label, term_idx, exposure = (
        column.to_numpy() for column in exposures.columns
    )
    occurrences = np.bincount(term_idx, exposure, len(priors)) + _PRIOR_OCCURRENCES
    pseudo_counts = np.where(priors > 0, priors * _PRIOR_OCCURRENCES, -_ENTRY_COST)
    is_toxic = label > 0
    label = label[is_toxic]
    term_idx = term_idx[is_toxic]
    exposure = exposure[is_toxic]
    text_idx = np.unique(doc_id[is_toxic], return_inverse=True)[1]
    strengths = np.where(priors > 0, priors, _LISTED_STRENGTH)
    for _ in range(_ITERATIONS):
        contributions = strengths[term_idx] * exposure
        probability = -np.expm1(-np.bincount(text_idx, contributions))
        expected_counts = np.bincount(
            term_idx, label * contributions / probability[text_idx], len(priors)
        )
        strengths = np.maximum(expected_counts + pseudo_counts, 0) / occurrences
    return strengths.tolist()
