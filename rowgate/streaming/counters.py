"""Streaming aggregates in stored tables. Each batch merges a delta, with no full recomputation."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState

from rowgate.functions.json_writing import row_as_json
from rowgate.functions.times import micros_between, time_bucket_start, time_literal
from rowgate.operators.validation import accepted
from rowgate.person_feed import INTAKE_RULES, changed_at, is_delete, is_rejected
from rowgate.sources.merged_table import MergedTable
from rowgate.streaming.job import StreamingJob

_HEADCOUNT_COLUMNS = "office string, persons bigint, age_sum bigint"
# State is keyed by hash bucket, so a job cannot resume from its checkpoint if this count changes.
_PERSON_GROUPS = 8192
_LATEST_FIRST = [
    ("person_id", "ascending"),
    ("time", "descending"),
    ("event_id", "descending"),
]


class HourlyRejectRates(StreamingJob):
    """Counts accepted and rejected events per sender and hour of event time.

    Lateness is based on `received_at - event_time` rather than a watermark, so it is independent
    of arrival order. Events that are too late or lack a timestamp go to the `set_aside` folder.
    """

    MAX_DELAY = timedelta(hours=24)

    def prepare(self, events: DataFrame) -> DataFrame:
        """Deduplicate events. Only late events keep their full payload, in `late_event`."""
        on_time = F.col("received_at") - F.col("event_time") <= F.lit(self.MAX_DELAY)
        projected_df = events.select(
            "event_id",
            "received_at",
            "sender",
            time_bucket_start(F.col("event_time"), timedelta(hours=1)).alias(
                "window_start"
            ),
            is_rejected(events).cast("int").alias("rejected"),
            F.when(~on_time.eqNullSafe(True), row_as_json()).alias("late_event"),
        )
        return self.once_per(projected_df, ["event_id"], "received_at")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write late events to `set_aside` and merge the rest into the counts."""
        is_late = F.col("late_event").isNotNull()
        keys = ("sender", "window_start")
        self.add_to_folder(
            "set_aside", batch_df.where(is_late).select("late_event"), batch_id
        )
        deltas = batch_df.where(~is_late).select(
            *keys, F.lit(1).alias("events"), "rejected"
        )
        self._counts.merge(batch_id, deltas)

    def rates(self) -> DataFrame:
        """Return the current counts and reject rates."""
        events = F.col("events")
        rejected = F.col("rejected")
        return self._counts.read().select(
            "sender",
            "window_start",
            events,
            (events - rejected).alias("accepted"),
            rejected,
            (rejected / events).alias("reject_rate"),
        )

    @cached_property
    def _counts(self) -> MergedTable:
        schema = (
            "sender string, window_start timestamp_ntz, events bigint, rejected bigint"
        )
        return self.table(
            "counts", schema, lambda df: _sum_by_keys(df, "sender", "window_start")
        )


class OfficeHeadcount(StreamingJob):
    """Maintains the headcount of each office as people join, move and leave.

    Each person's latest event is stored in keyed state. Every key in a batch costs a Python call,
    so people are hashed into buckets, and a batch only touches the buckets it has rows for. A move
    emits a positive delta for the new office and a negative one for the old; the deltas are summed.
    """

    def prepare(self, events: DataFrame) -> DataFrame:
        """Convert accepted events into headcount deltas."""
        valid_df = accepted(events, INTAKE_RULES).where(F.col("person_id").isNotNull())
        assignments = valid_df.select(
            "person_id",
            micros_between(time_literal(datetime(1970, 1, 1)), changed_at()).alias(
                "time"
            ),
            "event_id",
            F.when(~is_delete(), F.col("office")).alias("office"),
            "age",
        )
        return _headcount_changes(_latest_per_person_in_batch(assignments))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the deltas into the headcounts."""
        self._headcounts.merge(batch_id, batch_df)

    def headcounts(self, offices: DataFrame) -> DataFrame:
        """Return the current headcount and mean age of each office, with its city if known."""
        mean_age = (F.col("age_sum") / F.col("persons")).alias("mean_age")
        joined_df = self._headcounts.read().join(offices, "office", "left")
        return joined_df.select("office", "city", "persons", mean_age)

    @cached_property
    def _headcounts(self) -> MergedTable:
        is_nonzero = (F.col("persons") != 0) | (F.col("age_sum") != 0)
        return self.table(
            "headcounts",
            _HEADCOUNT_COLUMNS,
            lambda df: _sum_by_keys(df, "office").where(is_nonzero),
        )


def _latest_per_person_in_batch(assignments: DataFrame) -> DataFrame:
    """Keep the latest row per person in each Arrow batch to reduce shuffle skew from hot keys."""

    def deduplicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(["time", "event_id"]).drop_duplicates(
                "person_id", keep="last"
            )

    return assignments.mapInPandas(deduplicate, assignments.schema)


def _headcount_changes(assignments: DataFrame) -> DataFrame:
    schema = to_arrow_schema(assignments.schema)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current = pa.RecordBatch.from_pylist([], schema)
        if state.exists:
            current = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), schema)
        for batch in batches:
            arrays = [pa.array(batch[field.name], field.type) for field in schema]
            combined = pa.concat_batches(
                [current, pa.record_batch(arrays, schema=schema)]
            )
            is_latest = _is_latest(combined)
            signs = is_latest.astype(np.int64) - (
                np.arange(len(combined)) < len(current)
            )
            if signs.any():
                current = combined.filter(is_latest)
                state.update((current.serialize().to_pybytes(),))
                yield _aggregate_headcounts(combined, signs)

    bucket = F.pmod(F.xxhash64("person_id"), F.lit(_PERSON_GROUPS))
    grouped = assignments.withColumn("group", bucket).groupBy("group")
    return grouped.applyInPandasWithState(
        update_state, _HEADCOUNT_COLUMNS, "placements binary", "append", "NoTimeout"
    )


def _is_latest(assignments: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of each person's latest row, keeping the first on ties."""
    order = pc.sort_indices(assignments, _LATEST_FIRST).to_numpy()
    _, first_indices = np.unique(
        assignments["person_id"].to_numpy()[order], return_index=True
    )
    is_latest = np.zeros(len(assignments), bool)
    is_latest[order[first_indices]] = True
    return is_latest


def _aggregate_headcounts(
    assignments: pa.RecordBatch, signs: np.ndarray
) -> pd.DataFrame:
    """Return signed headcount and age deltas, skipping rows with a zero sign or null office."""
    mask = (signs != 0) & assignments["office"].is_valid().to_numpy(
        zero_copy_only=False
    )
    offices = assignments["office"].filter(mask).to_numpy(zero_copy_only=False)
    age_deltas = signs * assignments["age"].to_numpy()
    return pd.DataFrame(
        {"office": offices, "persons": signs[mask], "age_sum": age_deltas[mask]}
    )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sum_exprs)
