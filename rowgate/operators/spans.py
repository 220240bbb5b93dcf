"""Sessionize events into `first_at` to `last_at` spans that can be merged in any order.

A late event can extend a span or bridge two, so streaming jobs can store spans instead of events
without dropping late data.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.functions.times import time_bucket_index


def aggregate_slot_spans(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    *aggs: Column
) -> DataFrame:
    """Aggregate events into one span per key and time bucket of length `max_gap`.

    No gap within a bucket can exceed `max_gap`. This is a plain aggregation, so a hot key produces
    one row per bucket regardless of its event count.
    """
    grouped = events_df.groupBy(
        *keys, time_bucket_index(F.col(time_col), max_gap).alias("_slot")
    )
    return grouped.agg(*_bounds(time_col, time_col), *aggs).drop("_slot")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_gap", F.col("first_at") - max_previous_end > F.lit(max_gap)
        )
        .withColumn("_span_no", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_span_no")
        .agg(*_bounds("first_at", "last_at"), *aggs)
        .drop("_span_no")
    )


def _bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_at"), F.max(end_col).alias("last_at")]
