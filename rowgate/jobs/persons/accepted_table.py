"""The accepted events table, partitioned by day so that days can be backfilled independently."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowgate.functions.rules import Rule
from rowgate.functions.times import time_literal
from rowgate.operators.enrichment import stamp
from rowgate.operators.validation import accepted
from rowgate.sources import filesystem


def rebuild(
    events: DataFrame,
    rules: Sequence[Rule],
    table_path: str,
    run_time: datetime | None = None,
) -> None:
    """Overwrite the whole Parquet table with the events that pass `rules`, adding a timestamp."""
    _write(_prepare_accepted_events(events, rules, run_time), table_path, "static")


def backfill(
    events: DataFrame,
    rules: Sequence[Rule],
    table_path: str,
    first_day: date,
    last_day: date,
    run_time: datetime | None = None,
) -> None:
    """Overwrite the partitions from `first_day` to `last_day` inclusive, without reading others."""
    start = datetime.combine(first_day, time())
    end = datetime.combine(last_day, time()) + timedelta(days=1)
    received_at = F.col("received_at")
    in_range = events.filter(
        (received_at >= time_literal(start)) & (received_at < time_literal(end))
    )
    df = _prepare_accepted_events(in_range, rules, run_time)
    observation = Observation()
    _write(
        df.observe(observation, F.collect_set("day").alias("days")),
        table_path,
        "dynamic",
    )

    # Dynamic partition overwrite skips days with no new rows, so clear those explicitly.
    days = {first_day + timedelta(days=offset) for offset in range((end - start).days)}
    for day in sorted(days.difference(observation.get.get("days", []))):
        empty_df = df.drop("day").limit(0)
        empty_df.write.mode("overwrite").parquet(
            filesystem.join(table_path, f"day={day}")
        )


def _prepare_accepted_events(
    events: DataFrame, rules: Sequence[Rule], run_time: datetime | None
) -> DataFrame:
    return stamp(accepted(events, rules), run_time).withColumn(
        "day", F.to_date("received_at")
    )


def _write(df: DataFrame, table_path: str, overwrite_mode: str) -> None:
    """Write partitioned by day without a shuffle, so a large day keeps its read parallelism."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy("day").parquet(table_path)
