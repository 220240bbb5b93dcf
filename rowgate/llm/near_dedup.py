"""Cluster near-duplicate documents by the similarity of their weighted shingles.

1. Identical texts collapse into one node, so exact duplicates add no further work.
2. ProbMinHash signatures are split into LSH bands, and texts that match in a band share a bucket.
3. Each text is verified against one representative of each of its buckets, using the exact
   probability Jaccard index. This resolves buckets whose members all match the representative.
4. Texts in the unresolved buckets go to `HotBucketIndex`, which finds their remaining edges.
5. Each connected component of the verified edges is a cluster (`class_id` in the output).

Null is treated as empty text. Texts without words share a cluster only if they are identical.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.arrays import to_list_array, to_struct_array
from rowgate.llm.batches import make_text_udf
from rowgate.llm.crowded_buckets import HotBucketIndex
from rowgate.llm.frames import (
    NULL_ID_SENTINEL,
    doc_id_sort_key,
    filter_duplicate_keys,
    partition_salted_join,
    text_digest,
    unique_column_name,
    with_lookup_struct,
    with_struct_fields,
)
from rowgate.llm.prob_minhash import (
    band_keys,
    probability_jaccard,
    signatures,
    weighted_shingles,
)
from rowgate.operators.graphs import connected_components
from rowgate.workspace import Stored, materialize, store, tidy

_PAIR = ["node", "other_node"]


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Two texts match if the probability Jaccard index of their shingles is at least `similarity`.

    Words are split on whitespace, with A to Z lowercased, and shingles are weighted by frequency.
    With the default bands, three in a million pairs at the threshold share no bucket.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 32
    band_registers: int = 5

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.bands, self.band_registers)
        if min(sizes) < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Sizes must be positive, and similarity must lie in (0, 1]"
            )


def mark_near_duplicates(
    documents: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Add or replace two cluster columns on rows with a `doc_id` and a `text`.

    class_id: the lowest `doc_id` in the row's cluster. Null only if all of its ids are null.
    class_size: the number of rows in the cluster, including duplicate rows.
    """
    member_col = unique_column_name(documents, "_member")
    member = F.col(member_col)
    cluster_columns = {
        "class_id": F.nullif(
            F.coalesce(member["class_id"], doc_id_sort_key()), F.lit(NULL_ID_SENTINEL)
        ),
        "class_size": F.coalesce(member["class_size"], F.lit(1)),
    }
    marked = with_lookup_struct(
        documents, member_col, _members(documents, search), _keys()
    )
    return marked.withColumns(cluster_columns).drop(member_col)


def drop_near_duplicates(
    documents: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the lowest `doc_id`, nulls last.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    member_col = unique_column_name(documents, "_member")
    members = _members(documents, search)
    member = F.col(member_col)
    marked = with_lookup_struct(documents, member_col, members, _keys())
    deduplicated = marked.filter(
        member.isNull() | member["first"] & (member["rows"] == 1)
    )
    if members.metrics["repeated_firsts"]:
        tied_rows = marked.filter(member["first"] & (member["rows"] > 1))
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["doc_id", "text"]))
    return deduplicated.drop(member_col)


def _keys() -> dict:
    return {"id": doc_id_sort_key(), "node": text_digest()}


@tidy
def _members(documents: DataFrame, search: NearDuplicateSearch) -> Stored:
    """Return the cluster membership of each distinct (id, text) in a multi-row cluster."""
    texts = documents.select(*_keys().values(), "text").toDF("id", "node", "text")

    def compute_buckets(batch: pa.Array) -> pa.Array:
        shingles = weighted_shingles(batch, search.shingle_words)
        keys = band_keys(
            signatures(shingles, search.bands * search.band_registers), search.bands
        )
        has_words = shingles.counts > 0
        return to_list_array(has_words * search.bands, keys[has_words].ravel())

    buckets = make_text_udf(compute_buckets, "array<long>")("text").alias("buckets")
    hashed = materialize(texts.select("id", "node", buckets), "signatures")
    nodes = hashed.dropDuplicates(["node"]).select(
        "node", F.explode("buckets").alias("bucket")
    )
    components = _find_duplicate_clusters(
        filter_duplicate_keys(nodes, "bucket"), texts, search
    )

    row_counts = hashed.groupBy("id", "node").agg(F.count("*").alias("rows"))
    clustered = partition_salted_join(
        row_counts, components, ["node"], "left", like=hashed
    )
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "node")), "classes"
    )
    min_member = F.min(F.struct("id", "node"))
    clusters = clustered.groupBy("component").agg(
        min_member["id"].alias("class_id"),
        min_member["node"].alias("class_node"),
        F.sum("rows").alias("class_size"),
    )
    is_first = (F.col("id") == F.col("class_id")) & (
        F.col("node") == F.col("class_node")
    )
    members = partition_salted_join(
        clustered, clusters.filter(F.col("class_size") > 1), ["component"]
    )
    members = members.select(
        "id", "node", "rows", "class_id", "class_size", is_first.alias("first")
    )
    repeated_firsts = F.count_if(F.col("first") & (F.col("rows") > 1))
    return store(members, "members", repeated_firsts=repeated_firsts)


def _find_duplicate_clusters(
    bucket_members: DataFrame, texts: DataFrame, search: NearDuplicateSearch
) -> Stored:
    """Return the connected components of similar nodes among those that share a bucket."""
    profiles = _build_shingle_profiles(
        bucket_members.select("node").distinct(), texts, search
    )
    representatives = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("other_node"), F.count("*").alias("members")
    )
    candidates = partition_salted_join(bucket_members, representatives, ["bucket"])
    compared = _compare_pairs(candidates, profiles, search)

    dissimilar = partition_salted_join(
        candidates, compared.filter(~F.col("similar")), _PAIR, "left_semi"
    )
    hot_buckets = dissimilar.filter(F.col("members") > 2).select("bucket").distinct()
    unresolved = (
        partition_salted_join(bucket_members, hot_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    unresolved = store(unresolved, "crowded")
    if not unresolved.rows:
        return _cluster_similar_pairs(compared)

    hot_profiles = partition_salted_join(
        profiles.frame, unresolved, ["node"], "left_semi"
    )
    hot_index = HotBucketIndex(hot_profiles, search.similarity)
    compared = compared.union(
        _compare_pairs(hot_index.central_pairs(), profiles, search)
    )
    components = _cluster_similar_pairs(compared)
    remaining_edges = _compare_pairs(
        hot_index.open_pairs(components), profiles, search
    ).filter("similar")
    if remaining_edges.isEmpty():
        return components
    return connected_components(components.frame.union(remaining_edges.select(_PAIR)))


def _cluster_similar_pairs(compared: DataFrame) -> Stored:
    return connected_components(compared.filter("similar").select(_PAIR))


def _build_shingle_profiles(
    nodes: DataFrame, texts: DataFrame, search: NearDuplicateSearch
) -> Stored:
    """Compute the `shingles` and `weights` of the given nodes in one pass over the corpus."""

    def compute_profiles(batch: pa.Array) -> pa.Array:
        shingles, weights, counts = weighted_shingles(batch, search.shingle_words)
        return to_struct_array(
            shingles=to_list_array(counts, shingles.view(np.int64)),
            weights=to_list_array(counts, weights),
        )

    node_texts = partition_salted_join(
        texts.drop("id"), nodes, ["node"], "left_semi"
    ).dropDuplicates(["node"])
    profile_udf = make_text_udf(
        compute_profiles, "shingles array<long>, weights array<int>"
    )
    return store(
        with_struct_fields(node_texts, profile_udf("text")).drop("text"), "profiles"
    )


def _compare_pairs(
    pairs: DataFrame, profiles: Stored, search: NearDuplicateSearch
) -> DataFrame:
    """Return each distinct pair, higher node first, with a `similar` flag for its texts."""

    @F.arrow_udf("double")
    def compute_similarity(*columns: pa.Array) -> pa.Array:
        rows = zip(
            *(column.to_numpy(zero_copy_only=False) for column in columns), strict=True
        )
        return pa.array([probability_jaccard(*row) for row in rows], pa.float64())

    ordered = pairs.select(F.greatest(*_PAIR), F.least(*_PAIR)).toDF(*_PAIR)
    distinct = materialize(
        ordered.filter(F.col("node") != F.col("other_node")).distinct(), "pairs"
    )
    joined = distinct
    for prefix in ("", "other_"):
        prefixed = profiles.frame.toDF(
            *(prefix + name for name in profiles.frame.columns)
        )
        joined = partition_salted_join(
            joined, profiles.viewed_as(prefixed), [f"{prefix}node"], like=distinct
        )
    similarity = compute_similarity(
        "shingles", "weights", "other_shingles", "other_weights"
    )
    is_similar = (similarity >= search.similarity - 1e-9).alias("similar")
    return materialize(joined.select(*_PAIR, is_similar), "compared")
