"""Write rejected records to storage and revalidate previously stored ones."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowgate.functions.rules import Rule
from rowgate.operators.enrichment import AddedField
from rowgate.person_feed import FAILURES_COLUMN
from rowgate.plans.runner import JobReport, run_job
from rowgate.plans.spec import JSON, AddFields, Flow, Sink, Validate
from rowgate.plans.storage import Storage


def write_discards(
    df: DataFrame,
    rules: Sequence[Rule],
    storage: Storage,
    paths: Sequence[str],
    run_time: datetime | None = None,
) -> JobReport:
    """Overwrite each of `paths` with the timestamped rows that fail `rules`, even if none do."""
    flow = Flow(
        "write-discards",
        steps=(
            Validate("checked", "rows", tuple(rules)),
            AddFields("stamped", "checked_ko", (AddedField("dt"),)),
        ),
        sinks=(Sink("stamped", JSON, tuple(paths)),),
    )
    return run_job(
        storage.spark, [flow], storage, datasets={"rows": df}, run_time=run_time
    )


def revalidate(
    storage: Storage,
    path: str,
    schema: StructType,
    rules: Sequence[Rule],
    recovered_path: str,
    rejected_path: str,
) -> JobReport:
    """Read the rejected records at `path` with `schema` and validate them against new `rules`.

    Previous failure reasons are dropped.
    """
    for output_path in (recovered_path, rejected_path):
        storage.refuse_overlap(path, output_path)
    flow = Flow(
        "revalidate",
        steps=(Validate("checked", "discards", tuple(rules)),),
        sinks=(
            Sink("checked_ok", JSON, (recovered_path,)),
            Sink("checked_ko", JSON, (rejected_path,)),
        ),
    )
    rejected = storage.read_back(path, f"{schema.toDDL()}, {FAILURES_COLUMN}")
    return run_job(storage.spark, [flow], storage, datasets={"discards": rejected})
