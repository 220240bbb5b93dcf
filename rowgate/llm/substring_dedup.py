"""Substring deduplication: remove exact and near-duplicate passages of earlier documents.

1. Compute each text's compact windows under several hash functions using Cartesian trees.
2. Link each window to the earliest window with the same min-hash. No other pairs are generated, so
   even a passage shared by a third of the corpus costs only one link per window.
3. Use an interval join to find candidate spans where enough of a document's windows overlap and
   link to the same source.
4. Verify each candidate against an excerpt of that source.
5. The earliest document with a min-hash may contain only part of a passage, masking the document
   that contains all of it. Spans left unresolved by verification are matched by fingerprint,
   which guarantees that every exact duplicate is found.
6. Compare the remaining spans with the other documents that share their shingles. A near duplicate
   is thus found whenever enough min-hashes match its source's, wherever they first occurred.

Documents are ordered by `doc_id` (nulls last), then by text hash. Rows that match on both are
treated as one document and get the same result. Null and empty texts have no passages, and
passages repeated only within a single document are kept.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.batches import map_batches, map_texts
from rowgate.llm.frames import (
    NULL_ID_SENTINEL,
    doc_id_sort_key,
    filter_duplicate_keys,
    partition_salted_join,
    unique_column_name,
    with_lookup_struct,
    with_group_totals,
)
from rowgate.llm.interval_join import (
    find_any_source_overlaps,
    find_single_source_overlaps,
)
from rowgate.llm.near_repeats import near_repeats
from rowgate.llm.passages import (
    CANDIDATE_COLUMNS,
    FINDING_COLUMNS,
    SPANS,
    WINDOW_COLUMNS,
    PassageSearch,
    verify,
    windows_of,
)
from rowgate.session import default_settings
from rowgate.workspace import Stored, materialize, store, tidy

_DOCUMENT = ["id", "digest"]
_SOURCE = ["source_id", "source_digest"]
# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def mark_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Add or replace two columns that describe duplicate passages. Requires `doc_id` and `text`.

    passages: sorted UTF-8 byte spans where the text duplicates earlier documents. Each span covers
        whole words and their trailing whitespace.
    source_ids: IDs of the documents in which those passages were found.
    """
    join_keys = {"id": doc_id_sort_key(), "digest": F.xxhash64("text")}
    texts = documents.select(*join_keys.values(), F.col("text").cast("binary")).toDF(
        *join_keys, "text"
    )
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        by_document = _passages_by_document(texts, search)
    lookup_col = unique_column_name(documents, "_found")
    output_cols = {
        "passages": F.coalesce(F.col(lookup_col)["passages"], F.array().cast(SPANS)),
        "source_ids": F.coalesce(
            F.col(lookup_col)["source_ids"], F.array().cast("array<long>")
        ),
    }
    return (
        with_lookup_struct(documents, lookup_col, by_document, join_keys)
        .withColumns(output_cols)
        .drop(lookup_col)
    )


def cut_repeated_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Mark duplicate passages, remove them from `text`, and list them in the `removed` column.

    All rows are returned. A fully duplicated text becomes an empty string.
    """
    spans = F.col("passages")
    text_bytes = F.col("text").cast("binary")
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["begin"], F.array(F.length(text_bytes))),
        _span,
    )
    deduped_text = F.when(
        F.size(spans) > 0, F.array_join(_extract_excerpts(text_bytes, gaps), "")
    )
    marked = mark_repeated_passages(documents, search)
    with_removed = marked.withColumn("removed", _extract_excerpts(text_bytes, spans))
    return with_removed.withColumn("text", F.coalesce(deduped_text, "text"))


@tidy
def _passages_by_document(texts: DataFrame, search: PassageSearch) -> Stored:
    findings = _materialize_verified_matches(
        _find_candidates(texts, search), texts, search
    )
    unresolved = findings.filter(F.col("shingles").isNotNull()).drop(
        "source_id", "fingerprints"
    )
    exact_matches = _find_exact_duplicates(findings, search)
    passages = (
        findings.filter(F.col("source_id").isNotNull())
        .select(exact_matches.columns)
        .union(exact_matches)
    )
    source_id = F.nullif("source_id", F.lit(NULL_ID_SENTINEL))
    by_document = passages.groupBy(_DOCUMENT).agg(
        _merge_spans(F.collect_list(F.struct("begin", "end"))).alias("passages"),
        F.sort_array(F.collect_set(source_id)).alias("source_ids"),
    )
    confirmed = store(by_document, "passages")
    near_matches = [
        df.select(*_DOCUMENT, "passages", F.array_compact(F.array(source_id)))
        for df in near_repeats(unresolved, confirmed.frame, search)
    ]
    if not near_matches:
        return confirmed
    spans, source_ids = (
        F.flatten(F.collect_list(name)) for name in ("passages", "source_ids")
    )
    all_matches = reduce(DataFrame.union, near_matches, confirmed.frame)
    by_document = all_matches.groupBy(_DOCUMENT).agg(
        _merge_spans(spans).alias("passages"),
        F.sort_array(F.array_distinct(source_ids)).alias("source_ids"),
    )
    return store(by_document, "passages")


@tidy
def _find_candidates(texts: DataFrame, search: PassageSearch) -> DataFrame:
    windows = map_texts(texts, partial(windows_of, search=search), WINDOW_COLUMNS)
    return materialize(_interval_join(_link_to_earliest(windows), search), "candidates")


@tidy
def _materialize_verified_matches(
    candidates: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    return materialize(
        _verify_candidates(
            candidates, _fetch_candidate_texts(candidates, texts), search
        ),
        "findings",
    )


def _link_to_earliest(windows: DataFrame) -> DataFrame:
    """Keep windows that share a min-hash, and set the earliest in each group as their source."""
    location_cols = [*_DOCUMENT, "begin", "end"]
    aggs = {"holders": F.count("*"), "source": F.min(F.struct(*location_cols))}
    with_totals = with_group_totals(materialize(windows, "windows"), "min_hash", **aggs)
    source_cols = dict(
        zip(
            _add_source_prefix(location_cols),
            (F.col("source")[name] for name in location_cols),
            strict=True,
        )
    )
    return with_totals.filter(F.col("holders") > 1).withColumns(source_cols).drop(*aggs)


def _interval_join(linked_windows: DataFrame, search: PassageSearch) -> DataFrame:
    """Return candidate spans where enough windows overlap, per source or across all sources."""

    def find_overlaps(documents: pa.RecordBatch) -> Iterator[dict]:
        yield find_single_source_overlaps(documents, search.min_hashes)
        yield find_any_source_overlaps(documents, search.min_hashes)

    windows = F.collect_set(F.struct(*linked_windows.drop(*_DOCUMENT).columns)).alias(
        "windows"
    )
    return map_batches(
        linked_windows.groupBy(_DOCUMENT).agg(windows), find_overlaps, CANDIDATE_COLUMNS
    )


def _fetch_candidate_texts(candidates: DataFrame, texts: DataFrame) -> Stored:
    """Fetch the target and source texts of all candidates in a single scan of the corpus."""
    target_keys = candidates.select(*_DOCUMENT, F.lit(False).alias("is_source"))
    all_keys = target_keys.union(candidates.select(*_SOURCE, F.lit(True)).dropna())
    distinct_keys = all_keys.groupBy(_DOCUMENT).agg(
        F.max("is_source").alias("is_source")
    )
    return store(partition_salted_join(texts, distinct_keys, _DOCUMENT), "texts")


def _verify_candidates(
    candidates: DataFrame, texts: Stored, search: PassageSearch
) -> DataFrame:
    target_texts, source_texts = (
        df.select(*_DOCUMENT, "text").dropDuplicates(_DOCUMENT)
        for df in (texts.frame, texts.frame.filter("is_source"))
    )
    sources = texts.viewed_as(source_texts.toDF(*_SOURCE, "source_text"))
    excerpt = F.array_join(
        _extract_excerpts(F.col("source_text"), F.col("source_spans")), " "
    )
    candidate = F.struct(
        "begin", "end", "source_id", excerpt.cast("binary").alias("excerpt")
    )
    by_document = (
        partition_salted_join(candidates, sources, _SOURCE, "left")
        .select(*_DOCUMENT, candidate.alias("candidate"))
        .groupBy(_DOCUMENT)
        .agg(F.collect_list("candidate").alias("candidates"))
    )
    with_text = by_document.join(target_texts, _DOCUMENT)
    return map_texts(with_text, partial(verify, search=search), FINDING_COLUMNS)


def _find_exact_duplicates(findings: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the unresolved spans whose fingerprint also occurs in an earlier document."""
    boundaries = (
        F.slice("places", start, F.size("fingerprints"))
        for start in (1, search.min_words + 1)
    )
    exploded = F.inline(F.arrays_zip(*boundaries, "fingerprints")).alias(
        "begin", "end", "fingerprint"
    )
    spans = findings.filter(F.col("fingerprints").isNotNull()).select(
        *_DOCUMENT, exploded
    )
    shared_spans = filter_duplicate_keys(spans, "fingerprint")
    doc_key = F.struct(*_DOCUMENT)
    with_first_doc = with_group_totals(
        shared_spans, "fingerprint", first=F.min(doc_key)
    )
    duplicates = with_first_doc.filter(F.col("first") != doc_key)
    return duplicates.select(
        *_DOCUMENT, "begin", "end", F.col("first.id").alias("source_id")
    )


def _add_source_prefix(names: list[str]) -> list[str]:
    return [f"source_{name}" for name in names]


def _span(begin: Column, end: Column) -> Column:
    return F.struct(begin.alias("begin"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Sort `spans` and merge overlapping or adjacent ones."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = _span(last["begin"], F.greatest(last["end"], span["end"]))
        extended = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(merged_span))
        appended = F.concat(acc, F.array(span))
        return F.when(span["begin"] <= last["end"], extended).otherwise(appended)

    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS), merge_or_append)


def _extract_excerpts(text_bytes: Column, spans: Column) -> Column:
    def extract_excerpt(span: Column) -> Column:
        return F.substr(
            text_bytes, span["begin"] + 1, span["end"] - span["begin"]
        ).cast("string")

    return F.transform(spans, extract_excerpt)
