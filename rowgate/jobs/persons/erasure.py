"""Erasure of deleted persons' data from all archived tables."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json_reading import record_texts
from rowgate.jobs.persons.current import latest_per_person
from rowgate.operators.parsing import RECORD, with_object
from rowgate.operators.skew import lookup
from rowgate.operators.stacking import union_with_label
from rowgate.operators.validation import accepted
from rowgate.person_feed import INTAKE_RULES, changed_at, is_delete
from rowgate.plans.storage import Storage
from rowgate.session import run_concurrently
from rowgate.sources import filesystem
from rowgate.workspace import Stored, materialize, store, tidy


class _StoreConfig(NamedTuple):
    """A store's timestamp column, erasure key, and the JSON column containing the key, if any."""

    time: str
    key: str
    json: str | None = None


EVENTS = "person_events"
STORES = {
    "person_lines": _StoreConfig("landed_at", "person_id", json="record"),
    "corrections": _StoreConfig("submitted_at", "event_id"),
    "topic_messages": _StoreConfig("appended_at", "event_id", json="value"),
    EVENTS: _StoreConfig("received_at", "person_id"),
}


@dataclass(frozen=True)
class Archive:
    """The tables in `STORES`, kept as Parquet directories under a storage root."""

    storage: Storage

    def fill(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the stores with `tables`, exploding raw lines into one row per record."""
        lines = tables["person_lines"]
        records = lines.select(
            "*", F.explode(record_texts("line")).alias("record")
        ).drop("line")
        copies = {**tables, "person_lines": records}
        run_concurrently(
            self.storage.spark, *(partial(self._replace, n, copies[n]) for n in STORES)
        )

    @tidy
    def erase_leavers(self) -> DataFrame:
        """Erase persons whose latest accepted event is a delete, and rows referencing their events.

        Returns `erased`, `kept` and `unreadable` (a subset of `kept`) row counts per store and day.
        Events identify the deleted persons, so they are erased last to make a failed run retryable.
        """
        valid_events = accepted(self.read(EVENTS), INTAKE_RULES)
        changes = valid_events.select(
            "person_id", changed_at(), "event_id", is_delete()
        )
        deleted_persons = latest_per_person(changes.dropna(subset="person_id")).filter(
            "deleted"
        )
        person_ids = store(
            deleted_persons.select(F.col("person_id").alias("id")), "leavers"
        )
        event_ids = self._matching(EVENTS, person_ids, "left_semi").select(
            F.col("event_id").alias("id")
        )
        ids_to_erase = {
            "person_id": person_ids,
            "event_id": store(event_ids.distinct(), "erased-events"),
        }

        counts_before = materialize(self._tally().drop("unreadable"), "held")
        for name, config in STORES.items():
            retained = self._matching(name, ids_to_erase[config.key], "left_anti")
            self._rewrite(name, retained.select(self.read(name).columns))
        counts_after = self._tally().withColumnRenamed("rows", "kept")
        counts = counts_before.join(counts_after, ["store", "day"], "left").fillna(0)
        erased_count = (F.col("rows") - F.col("kept")).alias("erased")
        return counts.select("store", "day", erased_count, "kept", "unreadable")

    def read(self, name: str) -> DataFrame:
        """Return the rows of one store."""
        return self.storage.spark.read.parquet(self.storage.locate(name))

    def _identified(self, name: str) -> DataFrame:
        """Read a store and add `id` and `unreadable`. IDs in JSON must be unquoted integers."""
        df, (_, key, json_col) = self.read(name), STORES[name]
        if json_col is None:
            return df.withColumns({"id": F.col(key), "unreadable": F.lit(False)})
        parsed_cols = {"id": F.col(RECORD)[key], "unreadable": F.isnull(RECORD)}
        return (
            with_object(df, json_col, f"{key} bigint")
            .withColumns(parsed_cols)
            .drop(RECORD)
        )

    def _matching(self, name: str, ids: Stored, how: str) -> DataFrame:
        return lookup(
            self._identified(name), ids, ["id"], [F.spark_partition_id()], how
        )

    def _tally(self) -> DataFrame:
        rows_by_store = {
            name: self._identified(name).select(
                F.to_date(config.time).alias("day"), "unreadable"
            )
            for name, config in STORES.items()
        }
        counts = F.count("*").alias("rows"), F.count_if("unreadable").alias(
            "unreadable"
        )
        return (
            union_with_label("store", rows_by_store)
            .groupBy("store", "day")
            .agg(*counts)
        )

    def _rewrite(self, name: str, retained: DataFrame) -> None:
        """Overwrite a store via a staging copy, which survives a failure and has no erased rows."""
        spark = self.storage.spark
        staging_path = self.storage.locate(f"{name}-{uuid.uuid4().hex}")
        retained.write.parquet(staging_path)
        self._replace(name, spark.read.parquet(staging_path))
        filesystem.remove_folder(spark, staging_path)

    def _replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.storage.locate(name))
