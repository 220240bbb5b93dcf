"""Tests for queries on sample, edge-case and empty tables, and operator column name collisions."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowgate import llm
from rowgate.llm import definitions, queries, recipe
from rowgate.llm.decontamination import mark_contamination
from rowgate.llm.html_extraction import extract_main_text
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
from rowgate.llm.tables import CORPUS_COLUMNS, read_corpus_table
from rowgate.llm.toxicity import fit_toxicity_model, score_toxicity
from rowgate.llm.url_filters import filter_urls, mine_url_rules
from rowgate.session import create_small_dataframe
from tests.comparison import assert_same_rows, to_multiset
from tests.llm.made_up import sentences, write_corpus

PAGE_QUERIES = [queries.url_verdicts, queries.page_texts]
DOCUMENT_QUERIES = [
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.language_scores,
    queries.near_duplicate_classes,
    queries.toxicity_scores,
    queries.source_mixture,
]
SQL_DEFINITIONS = {
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION,
    queries.quality_verdicts: definitions.REPETITION_COUNTS,
    queries.url_verdicts: definitions.SITE_RULE_MATCHES,
}
NULLABLE_COLUMNS = {
    "doc_id",
    "page_id",
    "url",
    "source",
    "rule",
    "mined_rule",
    "held_out",
    "class_id",
}


def make_labels(df):
    return df.selectExpr("doc_id", "doc_id % 2 AS quality", "doc_id % 2 AS toxic")


OPERATORS = {
    "substring_dedup": cut_repeated_passages,
    "url_filters": lambda df: filter_urls(
        df, mine_url_rules(df.withColumn("unwanted", F.lit(True))), recipe.SITE_RULES
    ),
    "decontamination": lambda df: mark_contamination(
        df, df.withColumn("item_id", F.lit(1))
    ),
    "classifier": lambda df: score_quality(
        df, fit_quality_classifier(df, make_labels(df))
    ),
    "html_extraction": extract_main_text,
    "quality_rules": lambda df: apply_label_model(
        with_text_statistics(df), fit_label_model(with_text_statistics(df))
    ),
    "language_scoring": lambda df: score_language(df, train_language_model(df, 10)),
    "near_dedup": mark_near_duplicates,
    "toxicity": lambda df: score_toxicity(df, fit_toxicity_model(df, make_labels(df))),
    "source_mixing": lambda df: plan_mixture(
        df, recipe.word_count("text"), recipe.MIXTURE
    ),
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_exact_columns_match_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in CORPUS_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(SQL_DEFINITIONS[query]))
    assert_same_rows(query(spark, data_dir).select(expected.schema.names), expected)


@pytest.mark.parametrize("tables", ["odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("query", PAGE_QUERIES + DOCUMENT_QUERIES)
def test_returns_one_row_per_input_without_unexpected_nulls(
    spark, request, query, tables
):
    data_dir = request.getfixturevalue(tables)
    source = pq.read_table(
        f"{data_dir}/{'pages' if query in PAGE_QUERIES else 'documents'}.parquet"
    )
    result = query(spark, data_dir).toArrow()
    assert to_multiset(result.select([0])) == to_multiset(source.select([0]))
    for name in set(result.schema.names) - NULLABLE_COLUMNS:
        expected_nulls = (
            source[name].null_count
            if name == "text" and name in source.schema.names
            else 0
        )
        assert result[name].to_pandas().isna().sum() == expected_nulls, name


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_overwritten_by_output(spark, name):
    source_code = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    schema = "doc_id long, text string, source string, url string, html string"
    rows = [
        (n, f"{sentences(1, 70)} {n}", "a", "http://a.test/b", f"<p>{n}")
        for n in range(3)
    ]
    base_df = create_small_dataframe(spark, rows, schema).coalesce(1)
    colliding_names = set(re.findall(r'"([a-z_]{2,})"', source_code)) - set(
        base_df.columns
    )
    expected = OPERATORS[name](base_df).toArrow()
    actual = OPERATORS[name](
        base_df.withColumns(
            {column.upper(): F.lit("own") for column in colliding_names}
        )
    )
    actual = actual.toArrow().rename_columns(
        [column.lower() for column in actual.columns]
    )
    assert to_multiset(actual.select(expected.schema.names)) == to_multiset(expected)
    passthrough = actual.drop_columns(expected.schema.names)
    assert to_multiset(passthrough) == {
        ("own",) * len(colliding_names - set(expected.schema.names)): 3
    }


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_classifiers_predict_held_out_labels(spark, sample_dir, query, label, least):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    held_out_df = query(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= least
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory, query):
    docs = [(n, sentences(n, 30) + " grub" * (n % 2)) for n in range(60)]

    def run_query(flipped_ids):
        labels = [
            (n, (n + (n in flipped_ids)) % 2, (n + (n in flipped_ids)) % 2)
            for n in range(60)
        ]
        corpus_dir = tmp_path_factory.mktemp("corpus")
        return sorted(
            query(
                spark, write_corpus(corpus_dir, documents=docs, labels=labels)
            ).collect()
        )

    baseline = run_query(set())
    assert run_query({row.doc_id for row in baseline if row.held_out}) == baseline


def test_quality_rules_agree_with_unseen_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, sample_dir)
        .drop("quality")
        .join(labels_df, "doc_id")
    )
    assert verdicts_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.95


def test_url_verdicts_plan_avoids_python_udfs_and_prunes_html_column(
    spark, sample_dir, capsys
):
    queries.url_verdicts(spark, sample_dir).explain("formatted")
    assert not re.search("Python|Arrow|html:string", capsys.readouterr().out)
