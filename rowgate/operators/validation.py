"""Annotate rows with validation failures and split them into accepted and rejected datasets.

All operators are lazy, require no shuffle, and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json_reading import CORRUPT_RECORD_COLUMN
from rowgate.functions.rules import FAILURES, Rule, fails_any, collect_failures


class Split(NamedTuple):
    """Two datasets that together contain every input row exactly once."""

    accepted: DataFrame
    rejected: DataFrame


def annotate(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `failed_validations` column, overwriting the results of any earlier validation."""
    return rows.withColumn(FAILURES, collect_failures(rows.schema, rules))


def accepted(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, without the failures column."""
    return rows.filter(~_violates_any_rule(rows, rules)).drop(FAILURES)


def rejected(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with all their failures in rule order."""
    return annotate(rows.filter(_violates_any_rule(rows, rules)), rules)


def split(rows: DataFrame, rules: Sequence[Rule]) -> Split:
    """Return the accepted and rejected rows. Persist `rows` first if it is nondeterministic.

    If `rows` comes from `spark.read.json` with an explicit schema, include `_corrupt_record` in it.
    """
    return Split(accepted(rows, rules), rejected(rows, rules))


def _violates_any_rule(rows: DataFrame, rules: Sequence[Rule]) -> Column:
    """Build the failure predicate, blocking pushdown if the input may contain malformed lines.

    Spark's JSON scan would evaluate a pushed-down predicate on a partially parsed line that later
    proves malformed, dropping it from both sides of the split. Wrapping the predicate in an array
    prevents pushdown.
    """
    invalid = fails_any(rows.schema, rules)
    return (
        F.array_contains(F.array(invalid), True)
        if CORRUPT_RECORD_COLUMN in rows.columns
        else invalid
    )
