"""The current persons table, maintained with batch upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.validation import split
from rowgate.person_feed import INTAKE_RULES, changed_at, is_delete
from rowgate.plans.storage import Storage
from rowgate.session import run_concurrently
from rowgate.sources.merged_table import MergedTable

_COLUMNS = (
    "person_id bigint, event_id bigint, name string, age int, office string, email string, "
    "changed_at timestamp_ntz, deleted boolean"
)


def latest_per_person(rows: DataFrame, time: str = "changed_at") -> DataFrame:
    """Return each person's latest row by `time`, breaking ties by the highest `event_id`.

    Uses an aggregation instead of a window so rows are partially aggregated before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in ("person_id", time, "event_id")
    ]
    latest = F.max(F.struct(time, "event_id", *value_cols)).alias("latest")
    return rows.groupBy("person_id").agg(latest).select("person_id", "latest.*")


class CurrentPersons:
    """Each person's latest accepted event, stored in `persons` under the storage root.

    Deletes are kept as tombstones so that a late-arriving older event cannot restore a deleted
    person. Merges are therefore idempotent and independent of batch order.
    """

    def __init__(self, storage: Storage) -> None:
        self._storage = storage
        table_path = storage.locate("persons")
        self.table = MergedTable(storage.spark, table_path, _COLUMNS, latest_per_person)

    def absorb(self, batch_no: int, events: DataFrame) -> None:
        """Validate a batch, write its rejected events, and upsert its accepted events."""
        accepted, rejected = split(events, INTAKE_RULES)
        changes = accepted.filter(F.col("person_id").isNotNull()).select(
            "person_id",
            "event_id",
            "name",
            "age",
            "office",
            "email",
            changed_at(),
            is_delete(),
        )
        run_concurrently(
            self._storage.spark,
            lambda: self._storage.write(rejected, [f"discards/batch={batch_no}"]),
            lambda: self.table.merge(batch_no, changes),
        )

    def read(self) -> DataFrame:
        """Return the persons whose latest event is not a delete."""
        return self.table.read().filter(~F.col("deleted")).drop("deleted")
