"""Predefined jobs that each apply one corpus operator to a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import recipe
from rowgate.llm.decontamination import mark_contamination
from rowgate.llm.html_extraction import extract_main_text
from rowgate.llm.labelled import Holdout
from rowgate.llm.language_scoring import score_language, train_language_model
from rowgate.llm.near_dedup import mark_near_duplicates
from rowgate.llm.quality_classifier import fit_quality_classifier, score_quality
from rowgate.llm.quality_rules import (
    fit_label_model,
    apply_label_model,
    with_text_statistics,
)
from rowgate.llm.source_mixing import plan_mixture
from rowgate.llm.substring_dedup import cut_repeated_passages
from rowgate.llm.tables import read_corpus_table
from rowgate.llm.toxicity import score_toxicity
from rowgate.llm.url_filters import filter_urls, mine_url_rules
from rowgate.llm.urls import url_tokens
from rowgate.workspace import materialize


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document.

    Returns each document's remaining text, the removed spans and their source document IDs.
    """
    deduped_df = cut_repeated_passages(
        _read_documents(spark, data_dir, "doc_id", "text")
    )
    removed_words = recipe.word_count(F.array_join("removed", " ")).alias(
        "n_removed_words"
    )
    has_repeats = (F.size("passages") > 0).alias("has_repeats")
    return deduped_df.select(
        "doc_id", has_repeats, removed_words, "passages", "source_ids", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using the site rules and falling back to mined rules.

    Pages are unlabelled, so labels are derived from a list of hostname keywords. Rule mining then
    finds other tokens and token combinations that predict unwanted pages.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    seed_tokens = F.lit([f"host:{word}" for word in recipe.UNWANTED_HOST_WORDS])
    labelled_df = pages.withColumn(
        "unwanted", F.arrays_overlap(url_tokens("url"), seed_tokens)
    )
    verdicts_df = filter_urls(pages, mine_url_rules(labelled_df), recipe.SITE_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarise the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(
        _read_documents(spark, data_dir, "doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels.

    The only metadata feature is the order of magnitude of the recorded length.
    """
    documents = _read_documents(spark, data_dir, "doc_id", "text", "n_chars")
    labels = recipe.QUALITY_HOLDOUT.training(
        read_corpus_table(spark, data_dir, "labels")
    )
    magnitude = F.floor(F.log10(F.coalesce("n_chars", F.length("text"))))
    classifier = fit_quality_classifier(documents, labels, metadata=[magnitude])
    return _select_predictions(
        score_quality(documents, classifier), recipe.QUALITY_HOLDOUT
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` if they pass the length, repetition and label model thresholds."""
    stats_df = with_text_statistics(
        _read_documents(spark, data_dir, "doc_id", "text")
    ).drop("text")
    stats_df = materialize(stats_df, "statistics")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < recipe.MIN_WORDS) | (
        100 * n_repeated > recipe.MAX_REPEAT_PERCENT * n_words
    )
    return apply_label_model(stats_df, fit_label_model(stats_df)).select(
        "doc_id",
        n_words,
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeated,
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    documents = _read_documents(spark, data_dir, "doc_id", "text")
    holdout = recipe.LANGUAGE_HOLDOUT
    model = train_language_model(holdout.training(documents))
    return score_language(documents, model).select(
        "doc_id",
        holdout.held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each document's `class_id` to the lowest ID among its exact and near duplicates."""
    classes_df = mark_near_duplicates(
        _read_documents(spark, data_dir, "doc_id", "text")
    )
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return classes_df.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a weighted grammar trained on 75% of the labels."""
    documents = _read_documents(spark, data_dir, "doc_id", "text")
    scored_df = score_toxicity(documents, recipe.toxicity_model(spark, data_dir))
    return _select_predictions(scored_df, recipe.TOXICITY_HOLDOUT, "n_clauses")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes under the production mixture weights."""
    size = recipe.word_count("text").alias("size")
    sizes_df = materialize(
        _read_documents(spark, data_dir, "doc_id", "source", size), "sizes"
    )
    plan_df = plan_mixture(sizes_df, F.col("size"), recipe.MIXTURE)
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(*columns)


def _select_predictions(df: DataFrame, holdout: Holdout, *extra_cols: str) -> DataFrame:
    predicted = (
        (F.col("score") >= recipe.DECISION_THRESHOLD).cast("int").alias("predicted")
    )
    return df.select(
        "doc_id", holdout.held_out().alias("held_out"), "score", predicted, *extra_cols
    )
