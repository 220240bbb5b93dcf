"""Candidate pair generation for hot buckets of partially overlapping texts.

Texts that share a long passage land in the same buckets without being near duplicates, and an
all-pairs comparison would take quadratic time. With shingles sorted by ascending document
frequency, the first common shingle of two similar texts must be in a short prefix of both. Each
text is therefore indexed only by its prefix shingles, and the weight preceding a shingle bounds the
text's similarity to others in that posting list. This is a weighted version of the prefix and
positional filters of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008). It has no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.frames import partition_salted_join
from rowgate.workspace import Stored, materialize

# Posting columns: the text's node id, total weight and shingle count; the weight before this
# shingle, the number of remaining shingles (including this one), and the previous shingle.
_POSTING = ["node", "weight", "size", "skipped", "remaining", "previous"]


class HotBucketIndex:
    """An inverted index of the prefix shingles of `(node, shingles, weights)` rows."""

    def __init__(self, profiles: DataFrame, min_similarity: float) -> None:
        self._most_slack = 1 / min_similarity - 1 + 1e-9
        postings = materialize(self._rare_ends(profiles), "postings")
        centre = F.min(
            F.struct(_unshared_ratio(F.col("skipped"), F.col("weight")), *_POSTING)
        )
        shingle_stats = postings.groupBy("shingle").agg(
            *(centre[name].alias(f"other_{name}") for name in _POSTING),
            F.min("size").alias("least_size"),
            F.max("remaining").alias("most_remaining"),
            F.max(F.col("weight") - F.col("size")).alias("most_repeats"),
            F.count("*").alias("members"),
        )
        joined = partition_salted_join(
            postings, shingle_stats.filter(F.col("members") > 1), ["shingle"]
        )
        self._postings = materialize(
            joined.filter(self._may_have_a_partner()), "postings"
        )

    def central_pairs(self) -> DataFrame:
        """Return candidate pairs between each text and the centres of its posting lists.

        The centre of a posting list is the text with the lowest unshared ratio.
        """
        is_candidate = (F.col("node") != F.col("other_node")) & self._may_be_similar()
        return self._postings.filter(is_candidate).select("node", "other_node")

    def open_pairs(self, components: Stored) -> DataFrame:
        """Return the remaining candidate pairs that span different connected `components`."""
        labelled = self._postings
        for prefix in ("", "other_"):
            node_col = f"{prefix}node"
            component_col = f"{prefix}component"
            assignments = components.viewed_as(
                components.frame.toDF(node_col, component_col)
            )
            labelled = partition_salted_join(
                labelled, assignments, [node_col], "left", like=self._postings
            )
            labelled = labelled.withColumn(
                component_col, F.coalesce(component_col, node_col)
            )
        member_cols = [*_POSTING, "component"]
        members = labelled.filter(F.col("node") != F.col("other_node"))
        # If two texts are in different components, at least one is outside the centre's component.
        unmerged = members.filter(F.col("component") != F.col("other_component"))
        unmerged = unmerged.select(
            "shingle", *(F.col(name).alias(f"other_{name}") for name in member_cols)
        )
        pairs = partition_salted_join(
            members.select("shingle", *member_cols), unmerged, ["shingle"]
        )
        spans_components = F.col("component") != F.col("other_component")
        return pairs.filter(spans_components & self._may_be_similar()).select(
            "node", "other_node"
        )

    def _rare_ends(self, profiles: DataFrame) -> DataFrame:
        """Build postings for each text's prefix shingles, skipping those unique to one text."""
        exploded = profiles.select(
            "node", F.inline(F.arrays_zip("shingles", "weights"))
        )
        exploded = exploded.toDF("node", "shingle", "count")
        doc_freqs = exploded.groupBy("shingle").agg(F.count("*").alias("holders"))
        with_freqs = partition_salted_join(
            exploded, doc_freqs.filter(F.col("holders") > 1), ["shingle"], "left"
        )
        rarest_first = Window.partitionBy("node").orderBy("holders", "shingle")
        full_window = rarest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = rarest_first.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        size = F.count("*").over(full_window)
        postings = with_freqs.withColumns(
            {
                "weight": F.sum("count").over(full_window),
                "size": size,
                "skipped": F.sum("count").over(running_window) - F.col("count"),
                "remaining": size - F.row_number().over(rarest_first) + 1,
                "previous": F.lag("shingle").over(rarest_first),
            }
        )
        in_prefix = (
            _unshared_ratio(F.col("skipped"), F.col("weight")) <= self._most_slack
        )
        return postings.filter(F.col("holders").isNotNull() & in_prefix).select(
            "shingle", *_POSTING
        )

    def _may_be_similar(self) -> Column:
        """Check whether a pair can meet the threshold with this as its first common shingle."""
        max_overlap = F.least("remaining", "other_remaining")
        shares_previous = F.coalesce(
            F.col("previous") == F.col("other_previous"), F.lit(False)
        )
        total_ratio = _min_unshared_ratio(max_overlap) + _min_unshared_ratio(
            max_overlap, "other_"
        )
        return ~shares_previous & (total_ratio <= self._most_slack)

    def _may_have_a_partner(self) -> Column:
        """Check whether a text can meet the threshold given its posting list's best-case stats."""
        max_overlap = F.least("remaining", "most_remaining")
        min_other_ratio = F.greatest(
            _unshared_ratio(F.col("other_skipped"), F.col("other_weight")),
            (F.col("least_size") - max_overlap) / (F.col("most_repeats") + max_overlap),
        )
        return _min_unshared_ratio(max_overlap) + min_other_ratio <= self._most_slack


def _unshared_ratio(unshared_weight: Column, total_weight: Column) -> Column:
    """Return unshared / shared weight. Pair similarity is at most 1 / (1 + sum of both ratios)."""
    return unshared_weight / (total_weight - unshared_weight)


def _min_unshared_ratio(max_overlap: Column, prefix: str = "") -> Column:
    """Return a lower bound on the unshared ratio if at most `max_overlap` remaining shingles match."""
    unshared_weight = (
        F.col(f"{prefix}skipped") + F.col(f"{prefix}remaining") - max_overlap
    )
    return _unshared_ratio(unshared_weight, F.col(f"{prefix}weight"))
