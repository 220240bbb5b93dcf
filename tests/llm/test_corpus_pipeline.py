"""Tests for the pipeline that turns documents into a training corpus. Insults are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from rowgate.llm.tables import read_corpus_table
from rowgate.workspace import materialize
from tests.llm.made_up import replace_words, random_words, write_corpus


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, tmp_path):
    base = random_words(1, 200)
    passage = random_words(2, 60)
    benchmark_words = random_words(3, 30)
    texts = [
        base,
        random_words(4, 100) + passage,
        [*random_words(5, 50), "you", "stupid", "idiot"],
        base,
        replace_words(base, [100], 1),
        passage + random_words(6, 100),
        passage,
        random_words(7, 100) + benchmark_words,
    ]
    texts = [*map(" ".join, texts), None]
    rows = [(n, text, None, "web", len(text or "")) for n, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, " ".join(benchmark_words))]
    )
    conflicting_columns = dict.fromkeys(
        "score row passages contaminated size copies".split(), F.lit(7)
    )
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        conflicting_columns
    )
    dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in STAGES:
        ids_before = Counter(row.doc_id for row in docs.collect())
        docs = materialize(stage(spark, docs, data_dir), name)
        dropped_ids[name] = sorted(
            ids_before - Counter(row.doc_id for row in docs.collect())
        )
        assert docs.dtypes == dtypes
    assert list(dropped_ids.values()) == [[2], [0, 3, 4], [6], [7], [8]]
    remaining_text = " ".join(random_words(6, 100))
    expected = [rows[0], rows[1], (5, remaining_text, None, "web", len(remaining_text))]
    assert sorted(map(tuple, docs.collect())) == [(*row, *[7] * 6) for row in expected]


@pytest.mark.parametrize(
    ("tables", "any_rows"), [("odd_corpus_dir", True), ("empty_corpus_dir", False)]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables, any_rows):
    data_dir = request.getfixturevalue(tables)
    corpus = run(spark, data_dir)
    assert corpus.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
    text_counts = Counter(row.text for row in corpus.collect())
    assert bool(text_counts) == any_rows and all(
        text.split() and n <= 3 for text, n in text_counts.items()
    )
