"""Relationships between records: retry chains, manager hierarchies and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.functions.conditions import values_where
from rowgate.functions.text import ascii_lower
from rowgate.jobs.persons.current import latest_per_person
from rowgate.operators.graphs import connected_components, resolve_links
from rowgate.operators.skew import lookup
from rowgate.person_feed import distinct_events, is_rejected
from rowgate.workspace import store

MAX_IDS_PER_IDENTIFIER = 5


def trace_retries(events: DataFrame) -> DataFrame:
    """Return each event's root event, attempt number, and retry chain size and outcome.

    A retry of an unknown event starts a new chain. All four values are null for events in or
    leading into a cycle. Only retries, which are few, take part in the iterative traversal.
    """
    attempts = store(
        distinct_events(events, "retry_of", is_rejected(events)), "attempts"
    )
    known_ids = attempts.viewed_as(
        attempts.frame.select(F.col("event_id").alias("target"))
    )
    retries = attempts.frame.toDF("node", "target", "rejected").filter(
        F.col("target").isNotNull()
    )
    resolved = resolve_links(
        lookup(retries, known_ids, ["target"], ["node"], "left_semi")
    )

    retry_stats = resolved.groupBy("end").agg(
        F.count("*").alias("retries"), F.bool_or(~F.col("rejected")).alias("mended")
    )
    chains = (
        attempts.frame.withColumnRenamed("event_id", "end")
        .join(resolved.select(F.col("node").alias("end")), "end", "left_anti")
        .join(retry_stats, "end", "left")
        .withColumn("chain_events", F.coalesce("retries", F.lit(0)) + 1)
        .withColumn(
            "chain_accepted", ~F.col("rejected") | F.col("mended").eqNullSafe(True)
        )
    )
    chain_cols = ["chain_events", "chain_accepted"]
    retried_chains = chains.filter(F.col("retries").isNotNull()).select(
        "end", *chain_cols
    )
    first_attempts = chains.select("end", "end", F.lit(1), *chain_cols)
    retry_attempts = lookup(
        resolved, retried_chains, ["end"], spread_by=["node"]
    ).select("node", "end", (F.col("hops") + 1).cast("int"), *chain_cols)
    output_cols = ["event_id", "root_event_id", "attempt", *chain_cols]
    return first_attempts.toDF(*output_cols).union(retry_attempts)


def trace_managers(events: DataFrame) -> DataFrame:
    """Follow the manager chain from each person's latest event and report where and why it ends.

    Traversal stops at a rejected record ("blocked"), a person without a manager ("loadable") or
    a person whose manager is unknown ("orphan"). A chain that enters a cycle is a "loop".
    """
    records = events.filter(F.col("person_id").isNotNull()).select(
        "person_id", "received_at", "event_id", "manager_id", is_rejected(events)
    )
    stop_reason = (
        F.when(F.col("rejected"), "blocked")
        .when(F.col("manager_id").isNull(), "loadable")
        .otherwise("orphan")
    )
    persons = store(
        latest_per_person(records, "received_at").select(
            F.col("person_id").alias("node"),
            F.when(~F.col("rejected"), F.col("manager_id")).alias("target"),
            stop_reason.alias("status"),
        ),
        "persons",
    )
    known_ids = persons.viewed_as(persons.frame.select(F.col("node").alias("target")))
    manager_edges = persons.frame.select("node", "target").filter(
        F.col("target").isNotNull()
    )
    resolved = resolve_links(
        lookup(manager_edges, known_ids, ["target"], ["node"], "left_semi")
    )

    statuses = persons.viewed_as(
        persons.frame.select(F.col("node").alias("end"), "status")
    )
    non_roots = lookup(resolved, statuses, ["end"], spread_by=["node"]).select(
        F.col("node").alias("person_id"),
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.col("end").alias("stop_person_id"),
        F.col("hops").cast("int"),
    )
    roots = persons.frame.join(resolved, "node", "left_anti")
    return non_roots.union(
        roots.select("node", "status", F.col("node").alias("end"), F.lit(0))
    )


def cluster_persons(
    events: DataFrame, max_ids: int = MAX_IDS_PER_IDENTIFIER
) -> DataFrame:
    """Cluster person IDs that are transitively connected by shared emails or badges.

    An email or badge used by more than `max_ids` IDs is treated as a placeholder and ignored.
    """
    events = events.filter(F.col("person_id").isNotNull())
    members = connected_components(_shared_identifiers(events, max_ids)).frame
    sizes = store(
        members.groupBy("component").agg((F.count("*") + 1).alias("size")), "clusters"
    )
    clustered = lookup(members, sizes, ["component"], spread_by=["node"]).unionByName(
        sizes.frame.withColumn("node", F.col("component"))
    )
    return (
        events.select("person_id")
        .distinct()
        .join(clustered.withColumnRenamed("node", "person_id"), "person_id", "left")
        .select(
            "person_id",
            F.coalesce("component", "person_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def _shared_identifiers(events: DataFrame, max_ids: int) -> DataFrame:
    """Return edges linking each person ID to the lowest ID with the same email or badge."""
    email = ascii_lower(F.trim("email"))
    badge = F.col("badge")
    identifiers = values_where(
        [
            (
                F.col("email").contains("@"),
                F.concat(F.lit(b"email:"), email.cast("binary")),
            ),
            (F.length(badge) > 0, F.concat(F.lit(b"badge:"), badge)),
        ]
    )
    # Keeping max_ids + 1 IDs is enough to detect a placeholder. The rank filter runs in each task
    # before the shuffle, so a placeholder shared by millions of IDs cannot skew a partition.
    rank = F.row_number().over(Window.partitionBy("identifier").orderBy("person_id"))
    return (
        events.select("person_id", F.explode(identifiers).alias("identifier"))
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_ids + 1)
        .groupBy("identifier")
        .agg(F.collect_list("person_id").alias("ids"))
        .filter(F.size("ids").between(2, max_ids))
        .select(
            F.array_min("ids").alias("lowest_id"), F.explode("ids").alias("person_id")
        )
    )
