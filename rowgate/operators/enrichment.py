"""Enrich records with fields derived from run metadata."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.errors import SpecError

CURRENT_TIMESTAMP = "current_timestamp"


def _timestamp_literal(run_time: datetime) -> Column:
    return F.lit(run_time if run_time.tzinfo else run_time.replace(tzinfo=UTC))


FUNCTIONS: dict[str, Callable[[datetime], Column]] = {
    CURRENT_TIMESTAMP: _timestamp_literal
}


@dataclass(frozen=True)
class AddedField:
    """A top-level column and the name of the function that populates it."""

    name: str
    function: str = CURRENT_TIMESTAMP

    def __post_init__(self) -> None:
        if self.function not in FUNCTIONS:
            raise SpecError(
                f"Unknown function '{self.function}' for field '{self.name}'"
            )


def add_fields(
    df: DataFrame, fields: Sequence[AddedField], run_time: datetime | None = None
) -> DataFrame:
    """Append each field, or replace the column of the same name (case-insensitive) in place.

    `run_time` defaults to the current time, evaluated once on the driver, so every row, destination
    and task retry gets the same timestamp. A naive `run_time` is treated as UTC.
    """
    run_time = run_time or datetime.now(UTC)
    deduplicated_fields = {field.name.lower(): field for field in fields}.values()
    exprs = {
        field.name: FUNCTIONS[field.function](run_time) for field in deduplicated_fields
    }
    # Replacing columns whose names differ only by case would create duplicates, so drop them first.
    name_counts = Counter(column.lower() for column in df.columns)
    df = df.drop(*(name for name in exprs if name_counts[name.lower()] > 1))
    return df.withColumns(exprs) if exprs else df


def stamp(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a `dt` column containing the run timestamp."""
    return add_fields(df, [AddedField("dt")], run_time)
