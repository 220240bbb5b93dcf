"""Traverse graphs of arbitrary depth in O(log depth) passes.

Each pass is materialized in the workspace to truncate lineage, so losing an executor requires
recomputing only one pass.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.operators.skew import lookup
from rowgate.workspace import Stored, store

# Repeated joins against the same broadcast table need no shuffle, so one pass can run several.
_BROADCAST_JUMPS = 7


def resolve_links(links_df: DataFrame) -> DataFrame:
    """Resolve `(node, target)` links, at most one per node, to their terminal nodes.

    Returns `node`, `end` and `hops` for every linked node, plus any other columns of `links_df`.
    `end` and `hops` are null for nodes in or leading into a cycle.

    Uses pointer jumping: each jump replaces a node's target with that target's target, so every
    pass multiplies `depth`. After a pass, exactly the nodes fewer than `depth` hops from their
    terminal node are resolved. If none is `depth - 1` hops away, no longer chain exists and all
    unresolved nodes must lead into a cycle.
    """
    initial_df = links_df.withColumns(
        {"hops": F.lit(1).cast("long"), "settled": F.lit(False)}
    )
    all_links = store(initial_df, "links")
    num_jumps = _jumps_per_pass(all_links)
    resolved = F.col("settled")
    jump_cols = {
        "target": F.coalesce("onward.target", "target"),
        "hops": F.col("hops") + F.coalesce("onward.hops", F.lit(0)),
        "settled": F.coalesce("onward.settled", F.lit(True)),
    }
    pending_df = all_links.frame
    resolved_dfs = []
    depth = 1
    while True:
        next_hop_df = reduce(DataFrame.unionByName, resolved_dfs, pending_df).select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "settled").alias("onward"),
        )
        for _ in range(num_jumps):
            pending_df = lookup(
                pending_df, all_links.viewed_as(next_hop_df), ["target"], ["node"]
            )
            pending_df = pending_df.withColumns(jump_cols).drop("onward")
        depth *= num_jumps + 1
        checkpoint = store(
            pending_df, "links", furthest=F.max(F.when(resolved, F.col("hops")))
        )
        if checkpoint.metrics["furthest"] != depth - 1:
            break
        resolved_dfs.append(checkpoint.frame.filter(resolved))
        pending_df = checkpoint.frame.filter(~resolved)

    end_cols = {
        "end": F.when(resolved, F.col("target")),
        "hops": F.when(resolved, F.col("hops")),
    }
    all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs, checkpoint.frame)
    return all_nodes_df.withColumns(end_cols).drop("target", "settled")


def reachable(nodes_df: DataFrame) -> Stored:
    """Return each `node` of a hierarchy with its `path`: itself and all nodes reachable from it.

    `nodes_df` has one `(node, target)` row per node. A null or unknown target ends the path, and
    nodes in a cycle appear in it only once.
    """
    paths = store(
        nodes_df.select("node", "target", F.array("node").alias("path")), "paths"
    )
    jump_cols = (
        F.col("next_target").alias("target"),
        F.array_union("path", F.coalesce("next_path", F.array())).alias("path"),
    )
    has_unvisited_target = ~F.array_contains("path", F.col("target"))
    while True:
        next_hops = paths.viewed_as(
            paths.frame.toDF("target", "next_target", "next_path")
        )
        paths_df = paths.frame
        for _ in range(_jumps_per_pass(paths)):
            paths_df = lookup(paths_df, next_hops, ["target"], ["node"]).select(
                "node", *jump_cols
            )
        paths = store(paths_df, "paths", unfinished=F.count_if(has_unvisited_target))
        if not paths.metrics["unfinished"]:
            return paths.viewed_as(paths.frame.drop("target"))


def connected_components(pairs_df: DataFrame) -> Stored:
    """Return `(node, component)` for a two-column edge list, omitting each component's lowest node.

    `component` is the lowest node connected to `node`. In each pass, a node takes its lowest
    neighbour as its parent and is linked to its grandparent, while its other edges are rewired to
    the parents of their endpoints. Based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms
    for Connected Components" (2019). Never adds edges or collects a node's neighbours in one task.
    """
    high, low = F.col("high"), F.col("low")
    edges = store(
        pairs_df.select(*_canonical_edge(*pairs_df.columns))
        .filter(high != low)
        .distinct(),
        "edges",
    )
    new_high = F.when(low == F.col("parent_of_high"), high).otherwise(
        F.col("parent_of_high")
    )
    new_low = F.coalesce("parent_of_low", low)
    edge_changed = ((new_high != high) | (new_low != low)).alias("moved")
    while True:
        edges_df = edges.frame.select(high, low)
        parents_df = edges_df.groupBy(high).agg(F.min(low))
        joined_df = edges_df
        for endpoint, other_endpoint in (("high", "low"), ("low", "high")):
            parent_table = edges.viewed_as(
                parents_df.toDF(endpoint, f"parent_of_{endpoint}")
            )
            joined_df = lookup(
                joined_df, parent_table, [endpoint], [other_endpoint], like=edges_df
            )
        updated_edges_df = (
            joined_df.select(*_canonical_edge(new_high, new_low), edge_changed)
            .filter(high != low)
            .groupBy(high, low)
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges = store(updated_edges_df, "edges", moved=F.count_if("moved"))
        if not edges.metrics["moved"]:
            return edges.viewed_as(
                edges.frame.select(high.alias("node"), low.alias("component"))
            )


def _canonical_edge(src: Column | str, dst: Column | str) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")


def _jumps_per_pass(links: Stored) -> int:
    return _BROADCAST_JUMPS if links.fits_broadcast else 1
