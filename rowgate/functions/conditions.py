"""Helpers for combining many conditions with low planning and execution overhead."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine `conditions` with OR. A balanced tree keeps the optimizer's recursion shallow."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def values_where(candidates: Iterable[tuple[Column, Column]]) -> Column:
    """Return an array of the values whose condition is true, preserving order.

    Concatenating arrays of at most one element supports codegen, whereas `filter` does not.
    """
    empty = F.array()
    parts = [
        F.when(condition, F.array(value)).otherwise(empty)
        for condition, value in candidates
    ]
    return F.concat(*parts) if parts else empty
