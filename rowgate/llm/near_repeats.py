"""Find near-duplicate passages in spans left unresolved by their min-hashes' earliest occurrences.

The spans arrive as short chunks, which go into an inverted index on all their shingles. A chunk is
looked up only while shingles from earlier documents could still remove more of its words, and only
by rare blocking shingles. Any match must contain at least one of those, so no match is missed.

Each shingle's posting list is scanned in growing batches until the chunk is resolved or the list is
exhausted. Near duplicates of one passage thus resolve early, without an all-pairs comparison.

A chunk still unresolved after the first batch may have no match at all, and proving that must not
scan a common shingle's entire posting list. Later rounds therefore block on the shingles that
determine whether more is removed, or on pairs of them where they merely repeat within the chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.frames import partition_salted_join, with_group_totals
from rowgate.llm.passages import (
    SPANS,
    PassageSearch,
    select_blocking_shingle_pairs,
    resembling,
    select_blocking_shingles,
)
from rowgate.workspace import Stored, materialize, store, tidy

_DOCUMENT = ["id", "digest"]
_SOURCE = ["source_id", "source_digest"]
_PIECE = [*_DOCUMENT, "begin", "end"]
_SOURCE_PIECE = [*_SOURCE, "source_begin", "source_end"]
_PROBES_TYPE = "array<struct<shingle:long,companion:long,holders:long>>"
_GROWTH_FACTOR = 16


def near_repeats(
    chunks: DataFrame, known: DataFrame, search: PassageSearch
) -> Iterator[DataFrame]:
    """Yield DataFrames of document keys, `passages` beyond those `known`, and their `source_id`.

    A chunk is a document's byte range `begin` to `end`, with `shingles` and word offsets (`places`).
    """
    postings = _index_shared_shingles(chunks)
    shared_shingles = (
        postings.filter(~F.col("is_first"))
        .groupBy(_PIECE)
        .agg(F.collect_list(F.struct("at", "holders")).alias("held"))
        .filter(F.size("held") >= search.min_shared)
    )
    removed_spans = F.filter(
        F.coalesce("passages", F.array().cast(SPANS)),
        lambda span: (span["begin"] < F.col("end")) & (span["end"] > F.col("begin")),
    )
    unresolved = chunks.join(shared_shingles, _PIECE).join(known, _DOCUMENT, "left")
    unresolved = unresolved.select(*chunks.columns, "held", removed_spans.alias("cut"))
    pending = _select_pending_chunks(unresolved, search, is_first_try=True)
    limit = _GROWTH_FACTOR
    while pending.rows:
        matches = _verify_candidates(pending, postings, limit, chunks, search)
        yield matches.drop("begin", "end")
        if limit >= pending.metrics["most_holders"]:
            break
        unresolved = _filter_unresolved_chunks(pending.frame, matches, limit)
        pending = _select_pending_chunks(unresolved, search, is_first_try=False)
        limit = limit * _GROWTH_FACTOR


def _index_shared_shingles(chunks: DataFrame) -> DataFrame:
    """Index shingles shared across documents. `turn` is a scan rank below the posting count."""
    postings = chunks.select(*_PIECE, F.posexplode("shingles").alias("at", "shingle"))
    doc_key = F.struct(*_DOCUMENT)
    shared = with_group_totals(
        postings,
        "shingle",
        holders=F.count("*"),
        first=F.min(doc_key),
        last=F.max(doc_key),
    ).filter(F.col("first") != F.col("last"))
    is_first = doc_key == F.col("first")
    hash_fraction = F.pmod(F.xxhash64(*_PIECE), F.lit(2**32)) / 2**32
    scan_rank = F.when(is_first, 0).otherwise(F.floor(hash_fraction * F.col("holders")))
    indexed = shared.withColumns({"is_first": is_first, "turn": scan_rank})
    return materialize(indexed.drop("first", "last"), "postings")


def _select_pending_chunks(
    chunks: DataFrame, search: PassageSearch, is_first_try: bool
) -> Stored:
    """Keep chunks with `probes`. Any match contains both `shingle` and `companion` of some probe."""
    fields = dict.fromkeys(("shingle", "companion", "holders"), pa.int64())

    def select_probes(word_offsets: pa.Array, *columns: pa.Array) -> pa.Array:
        chunk_probes = []
        for offsets, shingles, positions, counts, *bounds in zip(
            *map(_to_numpy_arrays, (word_offsets, *columns)), strict=True
        ):
            frequencies = np.zeros(len(shingles), np.int64)
            frequencies[positions] = counts
            removed_spans = np.searchsorted(offsets[:-1], bounds)
            if is_first_try:
                index_pairs = (
                    (i, i)
                    for i in np.flatnonzero(
                        select_blocking_shingles(frequencies, *removed_spans, search)
                    )
                )
            else:
                index_pairs = select_blocking_shingle_pairs(
                    shingles, frequencies, *removed_spans, search
                )
            chunk_probes.append(
                sorted(
                    {(shingles[i], shingles[j], frequencies[i]) for i, j in index_pairs}
                )
            )
        return pa.array(chunk_probes, pa.list_(pa.struct(fields)))

    probes_udf = F.arrow_udf(select_probes, _PROBES_TYPE).asNondeterministic()
    probes = probes_udf(
        "places", "shingles", "held.at", "held.holders", "cut.begin", "cut.end"
    )
    return store(
        chunks.withColumn("probes", probes).filter(F.size("probes") > 0),
        "unsettled",
        most_holders=F.max(F.array_max("probes.holders")),
        has_companions=F.bool_or(F.col("probes.shingle") != F.col("probes.companion")),
    )


def _filter_unresolved_chunks(
    chunks: DataFrame, matches: DataFrame, limit: int
) -> DataFrame:
    """Keep chunks with unscanned postings, and drop fully scanned shingles from `held`."""
    new_spans = matches.groupBy(_PIECE).agg(
        F.flatten(F.collect_list("passages")).alias("more")
    )
    unresolved = chunks.filter(F.array_max("probes.holders") > limit).join(
        new_spans, _PIECE, "left"
    )
    exhausted = F.filter("probes", lambda probe: probe["holders"] <= limit)["shingle"]
    remaining = F.filter(
        "held",
        lambda entry: ~F.array_contains(exhausted, F.col("shingles")[entry["at"]]),
    )
    removed_spans = F.coalesce(F.concat("cut", "more"), "cut")
    return unresolved.withColumns({"held": remaining, "cut": removed_spans}).drop(
        "more", "probes"
    )


def _generate_candidate_pairs(
    pending: Stored, postings: DataFrame, limit: int
) -> DataFrame:
    """Pair pending chunks with earlier chunks that match a probe and have `turn` below `limit`."""

    def lookup_postings(index: DataFrame, keys: DataFrame) -> DataFrame:
        sources = index.select("shingle", *_PIECE).toDF(*keys.columns, *_SOURCE_PIECE)
        return partition_salted_join(
            sources, keys.distinct(), keys.columns, "left_semi"
        ).distinct()

    probes = pending.frame.select(*_PIECE, F.inline("probes")).drop("holders")
    batch = lookup_postings(
        postings.filter(F.col("turn") < limit), probes.select("shingle")
    )
    candidates = batch.withColumn("companion", F.col("shingle"))
    if pending.metrics["has_companions"]:
        has_companion = F.col("shingle") != F.col("companion")
        companions = lookup_postings(
            postings, probes.filter(has_companion).select("companion")
        )
        candidates = candidates.unionByName(
            batch.join(companions, _SOURCE_PIECE).filter(has_companion)
        )
    pairs = partition_salted_join(candidates, probes, ["shingle", "companion"]).drop(
        "shingle", "companion"
    )
    return pairs.filter(F.array(*_SOURCE) < F.array(*_DOCUMENT)).distinct()


@tidy
def _verify_candidates(
    pending: Stored,
    postings: DataFrame,
    limit: int,
    chunks: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Verify pending chunks against the earlier chunks that their probes find in `postings`."""
    pairs = _generate_candidate_pairs(pending, postings, limit)
    sources = chunks.select(*_PIECE, "shingles").toDF(*_SOURCE_PIECE, "source_shingles")
    targets = pending.frame.select(chunks.columns)
    joined = (
        partition_salted_join(sources, pairs, _SOURCE_PIECE)
        .repartition(*_PIECE)
        .join(targets, _PIECE)
    )
    spans_type = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))

    def find_similar_spans(
        word_offsets: pa.Array, shingles: pa.Array, source_shingles: pa.Array
    ) -> pa.Array:
        rows = zip(
            *map(_to_numpy_arrays, (word_offsets, shingles, source_shingles)),
            strict=True
        )
        spans = [
            [tuple(offsets[word_span]) for word_span in resembling(*pair, search)]
            for offsets, *pair in rows
        ]
        return pa.array(spans, spans_type)

    passages_udf = F.arrow_udf(find_similar_spans, SPANS).asNondeterministic()
    compared = joined.withColumn(
        "passages", passages_udf("places", "shingles", "source_shingles")
    )
    matches = compared.filter(F.size("passages") > 0).groupBy(*_PIECE, "passages")
    return materialize(
        matches.agg(F.min("source_id").alias("source_id")), "near-repeats"
    )


def _to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    )[:-1]
