"""Streaming detection of rejection bursts and inactive senders from stored activity spans."""

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.operators.spans import merge_spans, aggregate_slot_spans
from rowgate.person_feed import is_rejected
from rowgate.sources.merged_table import MergedTable
from rowgate.streaming.job import StreamingJob

_SPAN_COLUMNS = "sender string, first_at timestamp_ntz, last_at timestamp_ntz"


class RejectBurstDetector(StreamingJob):
    """Detects bursts of rejected events for the same person, which indicate a stuck sender.

    Spans are stored per person, sender and day, then merged across senders and day boundaries
    on read.
    """

    MAX_GAP = timedelta(minutes=30)
    MIN_EVENTS = 3
    _KEYS = ("person_id", "sender", "day")

    def prepare(self, events_df: DataFrame) -> DataFrame:
        """Filter to rejected events with a `person_id` and deduplicate by `event_id`."""
        rejected_df = events_df.filter(
            is_rejected(events_df) & F.col("person_id").isNotNull()
        )
        projected_df = rejected_df.select(
            "event_id", "person_id", "sender", "received_at"
        )
        return self.once_per(projected_df, ["event_id"], "received_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's spans into the stored spans."""
        events_df = batch_df.withColumns(
            {"day": F.to_date("received_at"), "events": F.lit(1)}
        )
        spans_df = aggregate_slot_spans(
            events_df, self._KEYS, "received_at", self.MAX_GAP, _events()
        )
        self._spans.merge(batch_id, spans_df)

    def bursts(self) -> DataFrame:
        """Return all bursts detected so far, including any that may be ongoing."""
        aggregations = (_events(), F.count_distinct("sender").alias("senders"))
        spans_df = merge_spans(
            self._spans.read(), ["person_id"], self.MAX_GAP, *aggregations
        )
        return spans_df.filter(F.col("events") >= self.MIN_EVENTS)

    @cached_property
    def _spans(self) -> MergedTable:
        ddl = f"person_id bigint, day date, {_SPAN_COLUMNS}, events bigint"
        return self.table(
            "spans",
            ddl,
            lambda df: merge_spans(df, self._KEYS, self.MAX_GAP, _events()),
        )


class InactiveSenderDetector(StreamingJob):
    """Detects inactive senders using stream time (latest `received_at`), not wall-clock time."""

    MAX_GAP = timedelta(hours=6)

    caches_batches = False

    def prepare(self, events_df: DataFrame) -> DataFrame:
        """Select `sender` and `received_at`. Duplicates are kept since they do not affect spans."""
        return events_df.select("sender", "received_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's spans into each sender's stored spans."""
        self._spans.merge(
            batch_id,
            aggregate_slot_spans(batch_df, ["sender"], "received_at", self.MAX_GAP),
        )

    def silences(self) -> DataFrame:
        """Return inactivity gaps over `MAX_GAP`. `resumed_at` is null while a gap is ongoing."""
        spans_df = self._spans.read()
        stream_time = spans_df.select(F.max("last_at")).scalar()
        sender_window = Window.partitionBy("sender").orderBy("first_at")
        gaps_df = spans_df.select(
            "sender",
            F.col("last_at").alias("last_seen_at"),
            F.lead("first_at").over(sender_window).alias("resumed_at"),
        )
        gap_duration = F.coalesce("resumed_at", stream_time) - F.col("last_seen_at")
        return gaps_df.filter(gap_duration > F.lit(self.MAX_GAP))

    @cached_property
    def _spans(self) -> MergedTable:
        merge_sender_spans = partial(merge_spans, keys=["sender"], max_gap=self.MAX_GAP)
        return self.table("spans", _SPAN_COLUMNS, merge_sender_spans)


def _events() -> Column:
    return F.sum("events").alias("events")
