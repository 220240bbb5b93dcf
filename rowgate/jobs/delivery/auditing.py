"""Reconcile topic contents against source events and republish missing events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.enrichment import stamp
from rowgate.operators.parsing import record_fields, with_object
from rowgate.operators.skew import broadcast_if_small, deduplicate_within_batches
from rowgate.operators.stacking import union_with_label
from rowgate.operators.validation import accepted
from rowgate.person_feed import INTAKE_RULES, is_rejected
from rowgate.sources.brokers import Broker, publish_rows
from rowgate.workspace import materialize, store


def reconcile(events: DataFrame, messages: DataFrame, topic: str) -> DataFrame:
    """Assign a delivery `status` to every event that is expected or present in `topic`.

    Uses a union and a single aggregation instead of a join, so partial aggregation reduces a
    heavily duplicated event to one row per task before the shuffle on `event_id`.
    """
    published = (
        _extract_event_fields(messages.filter(F.col("topic") == topic))
        .drop("topic")
        .distinct()
    )
    rejected = F.col("rejected")
    message_count = F.col("messages")
    status = (
        F.when(rejected.isNull(), "unknown_event")
        .when(rejected, "published_reject")
        .when(message_count == 0, "missing")
        .when(message_count == 1, "delivered")
        .otherwise("repeated")
    )
    return (
        events.select("event_id", "sender", is_rejected(events))
        .unionByName(published, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.max("sender").alias("sender"),
            F.max("rejected").alias("rejected"),
            F.count("offset_no").alias("messages"),
        )
        .filter((message_count > 0) | ~rejected)
        .select("event_id", "sender", "messages", status.alias("status"))
    )


def republish_missing(
    events: DataFrame, messages: DataFrame, broker: Broker, topic: str
) -> DataFrame:
    """Timestamp and publish each accepted event missing from `topic` once, and return those sent.

    Checks both the `messages` snapshot and the broker's current contents, so reruns are idempotent.
    """
    snapshot = messages.filter(F.col("topic") == topic).select("value")
    existing = snapshot.union(broker.read(events.sparkSession, [topic]).select("value"))
    published = record_fields(
        with_object(existing, "value", "event_id bigint")
    ).dropna()
    expected = accepted(events, INTAKE_RULES)
    # Compare ids only, then fetch full rows for the few missing events.
    missing_ids = store(
        union_with_label(
            "side", {"wanted": expected.select("event_id"), "published": published}
        )
        .groupBy("event_id")
        .agg(F.bool_and(F.col("side") == "wanted").alias("missing"))
        .filter("missing"),
        "missing",
    )
    candidates = (
        expected
        if missing_ids.fits_broadcast
        else deduplicate_within_batches(expected, ["event_id"])
    )
    missing_events = candidates.join(
        broadcast_if_small(missing_ids), "event_id", "left_semi"
    )
    republished = materialize(missing_events.distinct(), "republished")
    publish_rows(stamp(republished), broker, [topic])
    return republished


def audit_runs(messages: DataFrame) -> DataFrame:
    """Summarize each publishing run, identified by its topic and `dt` timestamp.

    `new_events` counts events not published by a run with an earlier timestamp, so it is zero for
    a rerun. `rule_breaking` counts invalid messages, which indicate a run that skipped validation.
    """
    timestamped = _extract_event_fields(messages, "dt", "age", "office").filter(
        F.col("dt").isNotNull()
    )
    validated = timestamped.select("*", is_rejected(timestamped)).drop("age", "office")
    published = materialize(validated.distinct(), "messages")
    runs = published.groupBy("topic", "dt").agg(
        F.count("*").alias("messages"), F.count_if("rejected").alias("rule_breaking")
    )
    first_runs = published.groupBy("topic", "event_id").agg(F.min("dt").alias("dt"))
    new_event_counts = first_runs.groupBy("topic", "dt").agg(
        F.count("*").alias("new_events")
    )
    return runs.join(new_event_counts, ["topic", "dt"], "left").fillna(0)


def _extract_event_fields(messages: DataFrame, *keys: str) -> DataFrame:
    """Return each message's position, `event_id` and `keys` (as strings), dropping null ids."""
    schema = ", ".join(["event_id bigint", *(f"{key} string" for key in keys)])
    parsed = with_object(messages, "value", schema)
    records = record_fields(parsed, "topic", "partition_no", "offset_no")
    return records.filter(F.col("event_id").isNotNull())
