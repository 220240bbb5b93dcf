"""Apply data stewards' corrections to rejected events and track the remaining backlog."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.times import MICROSECOND, micros_between, time_literal
from rowgate.operators.enrichment import stamp
from rowgate.operators.ordering import exact_median
from rowgate.operators.validation import Split, accepted, split
from rowgate.person_feed import INTAKE_RULES, PERSON_TOPIC, distinct_events, is_rejected
from rowgate.plans.storage import Storage
from rowgate.session import run_concurrently
from rowgate.sources.brokers import Broker, publish_rows
from rowgate.workspace import materialize

CORRECTABLE_FIELDS = ("age", "office")
_MICROS_PER_HOUR = timedelta(hours=1) // MICROSECOND


def apply_corrections(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per rejected event with corrections, applying the latest one to each field.

    Corrections are aggregated to one row per event first, so the join cannot duplicate events.
    """
    sort_key = F.struct("submitted_at", "correction_id")

    def get_latest_value(field: str) -> Column:
        return F.max_by(field, F.when(F.col(field).isNotNull(), sort_key)).alias(field)

    latest_values = F.struct(*map(get_latest_value, CORRECTABLE_FIELDS)).alias("fix")
    return (
        events.filter(is_rejected(events))
        .dropDuplicates(["event_id"])
        .join(corrections.groupBy("event_id").agg(latest_values), "event_id")
        .withColumns(
            {field: F.coalesce(f"fix.{field}", field) for field in CORRECTABLE_FIELDS}
        )
        .drop("fix")
    )


def replay(
    events: DataFrame, corrections: DataFrame, storage: Storage, broker: Broker
) -> Split:
    """Publish corrected events that now pass validation, and write the rest to `still_rejected`."""
    corrected = materialize(apply_corrections(events, corrections), "corrected")
    result = split(corrected, INTAKE_RULES)
    run_concurrently(
        storage.spark,
        lambda: publish_rows(stamp(result.accepted), broker, [PERSON_TOPIC]),
        lambda: storage.write(result.rejected, ["still_rejected"]),
    )
    return result


def summarize_backlog(
    events: DataFrame, corrections: DataFrame, report_time: datetime
) -> DataFrame:
    """Report rejection counts, median response time and backlog age per sender at `report_time`.

    A rejected event counts as `answered` at its first correction or first accepted retry.
    """
    as_of = time_literal(report_time)
    events = events.filter(F.col("received_at") < as_of)
    retries = accepted(events, INTAKE_RULES).select("retry_of", "received_at")
    first_responses = (
        corrections.filter(F.col("submitted_at") < as_of)
        .select("event_id", "submitted_at")
        .union(retries)
        .groupBy("event_id")
        .agg(F.min("submitted_at").alias("answered_at"))
    )
    received_at = F.col("received_at")
    answered_at = F.col("answered_at")
    latency = F.when(answered_at < received_at, 0).otherwise(
        micros_between(received_at, answered_at)
    )
    rejected = materialize(
        distinct_events(events.filter(is_rejected(events)), "sender", "received_at")
        .join(first_responses, "event_id", "left")
        .select("sender", "received_at", latency.alias("wait")),
        "discards",
    )

    backlog_age = F.when(F.col("wait").isNull(), as_of - received_at)
    day = F.lit(timedelta(days=1))
    week = F.lit(timedelta(days=7))
    counts = rejected.groupBy("sender").agg(
        F.count("*").alias("rejected"),
        F.count("wait").alias("answered"),
        F.count_if(backlog_age < day).alias("open_under_1d"),
        F.count_if(backlog_age.between(day, week)).alias("open_1d_to_7d"),
        F.count_if(backlog_age > week).alias("open_over_7d"),
    )
    median_hours = (F.col("median") / _MICROS_PER_HOUR).alias("median_hours")
    medians = exact_median(rejected, "sender", "wait").select("sender", median_hours)
    return counts.join(medians, "sender", "left")
