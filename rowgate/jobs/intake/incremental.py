"""Incremental ingestion in numbered runs, each skipping files processed by a committed run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.skew import lookup
from rowgate.operators.validation import split
from rowgate.person_feed import (
    CORE_FIELDS,
    FAILURES_COLUMN,
    INTAKE_RULES,
    person_records,
)
from rowgate.plans.storage import Storage
from rowgate.session import create_small_dataframe
from rowgate.sources import filesystem
from rowgate.workspace import store

_FINISHED = "_FINISHED"
_RECORD_COLUMNS = f"file_id bigint, line_no bigint, record string, {CORE_FIELDS}"


@dataclass(frozen=True)
class IncrementalIntake:
    """Manage the Parquet tables `accepted`, `discards` and `handled_files`, partitioned by run.

    A run writes a commit marker as its final step, and only committed runs are read. An
    interrupted run can be safely retried, as it overwrites its own partial output.
    """

    storage: Storage

    def run(self, run_no: int, lines: DataFrame) -> int:
        """Validate and write the unprocessed files in `lines`, and return the new file count."""
        input_files = lines.select("file_id").distinct()
        unprocessed = input_files.join(self.handled_files(), "file_id", "left_anti")
        new_files = store(
            unprocessed, "new-files", low=F.min("file_id"), high=F.max("file_id")
        )
        if not new_files.rows:
            return 0
        if run_no in self.finished_runs():
            raise ValueError(
                f"Run {run_no} has finished; new files need a new run number"
            )

        # The range predicate is pushed down, so the scan can skip the row groups of older files.
        in_range = F.col("file_id").between(
            new_files.metrics["low"], new_files.metrics["high"]
        )
        new_lines = lookup(
            lines.filter(in_range), new_files, ["file_id"], ["line_no"], "left_semi"
        )
        accepted, rejected = split(person_records(new_lines), INTAKE_RULES)
        self.write_part("accepted", run_no, accepted)
        self.write_part("discards", run_no, rejected)
        self.write_part("handled_files", run_no, new_files.frame)
        filesystem.write_marker(
            self.storage.spark, self._part("handled_files", run_no), _FINISHED
        )
        return new_files.rows

    def write_part(self, table: str, run_no: int, df: DataFrame) -> None:
        """Overwrite the `run_no` partition of `table`."""
        df.write.mode("overwrite").parquet(self._part(table, run_no))

    def finished_runs(self) -> list[int]:
        """Return the committed run numbers in ascending order."""
        pattern = filesystem.join(self._part("handled_files", "*"), _FINISHED)
        markers = filesystem.expand_glob(self.storage.spark, pattern)
        return sorted(
            int(marker.split("/")[-2].removeprefix("run_no=")) for marker in markers
        )

    def handled_files(self) -> DataFrame:
        """Return each processed `file_id` with its `run_no`."""
        return self._read("handled_files", "file_id bigint")

    def records(self) -> DataFrame:
        """Return all accepted and rejected records, with `run_no` and `outcome`."""
        accepted = self._read("accepted", _RECORD_COLUMNS).withColumn(
            "outcome", F.lit("accepted")
        )
        discards = self._read("discards", f"{_RECORD_COLUMNS}, {FAILURES_COLUMN}")
        rejected = discards.withColumn("outcome", F.lit("rejected"))
        return accepted.unionByName(rejected, allowMissingColumns=True)

    def _read(self, table: str, data_schema: str) -> DataFrame:
        spark = self.storage.spark
        schema = f"{data_schema}, run_no int"
        partition_paths = [self._part(table, run_no) for run_no in self.finished_runs()]
        if not partition_paths:
            return create_small_dataframe(spark, [], schema)
        reader = spark.read.schema(schema).option(
            "basePath", self.storage.locate(table)
        )
        return reader.parquet(*partition_paths)

    def _part(self, table: str, run_no: int | str) -> str:
        return filesystem.join(self.storage.locate(table), f"run_no={run_no}")
