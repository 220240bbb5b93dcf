"""Match a stream of rejected events with their subsequent corrections."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.skew import lookup
from rowgate.person_feed import is_rejected
from rowgate.streaming.job import WATERMARK, StreamingJob, batch_path

_LOGS = {
    "discards": "event_id bigint, sender string, received_at timestamp_ntz",
    "corrections": "event_id bigint, correction_id bigint, submitted_at timestamp_ntz",
    "matches": (
        "event_id bigint, correction_id bigint, sender string, received_at timestamp_ntz, "
        "submitted_at timestamp_ntz"
    ),
}


@dataclass
class CorrectionMatcher(StreamingJob):
    """Joins rejected events with corrections submitted at most `within` after their arrival.

    Each side is appended once to a Parquet log, and each batch is joined with the other side's
    log. Either side can therefore arrive first, with any delay, and the join is stateless. A
    discard is reported as unmatched until a match arrives, with no timeout to wait for.
    """

    within: timedelta = timedelta(hours=48)

    def prepare(self, events: DataFrame, corrections: DataFrame) -> DataFrame:
        """Union the deduplicated discards and the corrections into one stream."""
        rejected_df = events.filter(is_rejected(events)).select(
            "event_id", "sender", "received_at"
        )
        discards = self.once_per(rejected_df, ["event_id"], "received_at").drop(
            WATERMARK
        )
        submissions = corrections.select("event_id", "correction_id", "submitted_at")
        return discards.unionByName(
            submissions.dropna(subset="event_id"), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append both sides to their logs, then append matches where at least one side is new."""
        is_correction = F.col("correction_id").isNotNull()
        self._append("discards", batch_df.filter(~is_correction), batch_id)
        self._append("corrections", batch_df.filter(is_correction), batch_id)
        discards = self._log("discards")
        corrections = self._log("corrections")
        is_new = F.col("batch") == batch_id
        is_old = F.col("batch") < batch_id

        corrected_ids = corrections.filter(is_new).select("event_id").distinct()
        corrected_discards = lookup(
            discards.filter(is_old), corrected_ids, ["event_id"], ["batch"], "left_semi"
        )
        old_discard_matches = self._matched(
            corrections.filter(is_new), corrected_discards
        )
        new_discard_matches = self._matched(corrections, discards.filter(is_new))
        self._append(
            "matches", old_discard_matches.union(new_discard_matches), batch_id
        )

    def matches(self) -> DataFrame:
        """Return all matches, plus one row for each discard that is still unmatched."""
        matched, discards = (
            self._log(name).drop("batch") for name in ("matches", "discards")
        )
        unmatched = discards.join(
            matched.select("event_id").distinct(), "event_id", "left_anti"
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)

    def _matched(self, corrections: DataFrame, discards: DataFrame) -> DataFrame:
        pairs = lookup(
            corrections,
            discards.drop("batch"),
            ["event_id"],
            ["correction_id"],
            "inner",
        )
        received_at = F.col("received_at")
        return pairs.filter(
            F.col("submitted_at").between(received_at, received_at + F.lit(self.within))
        )

    def _append(self, name: str, df: DataFrame, batch_id: int) -> None:
        columns = [column.split()[0] for column in _LOGS[name].split(",")]
        folder = self.storage.locate(batch_path(name, batch_id))
        df.select(columns).write.mode("overwrite").parquet(folder)

    def _log(self, name: str) -> DataFrame:
        reader = self.storage.spark.read.schema(f"{_LOGS[name]}, batch bigint")
        return reader.parquet(self.folder(name))
