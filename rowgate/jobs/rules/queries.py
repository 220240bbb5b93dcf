"""Validations and rule reports over the tables in `data_dir`. None of them writes output."""

from pyspark.sql import DataFrame, SparkSession

from rowgate.functions.rules import FAILURES, not_empty, not_null
from rowgate.jobs.rules.analysis import (
    compare_rules,
    find_blind_spots,
    group_by_failures,
)
from rowgate.jobs.rules.rule_sets import (
    count_failures,
    load_rule_catalog,
    find_rejects_by_rule_set,
)
from rowgate.jobs.rules.suggestions import suggest
from rowgate.operators.enrichment import AddedField, add_fields
from rowgate.operators.validation import accepted, annotate, rejected
from rowgate.person_feed import AGE_RULE, HISTORY_END, INTAKE_RULES, OFFICE_RULE
from rowgate.sources.tables import read_events, read_table

PLACEMENT_RULES = (not_null("age"), not_empty("office"), not_null("office"))
PROPOSED_RULES = (
    not_empty("name"),
    not_null("name"),
    not_empty("office"),
    not_null("office"),
)
COMPLETENESS_RULES = (
    not_empty("name"),
    not_null("name"),
    *INTAKE_RULES,
    not_empty("email"),
    not_null("email"),
    not_null("address.city"),
)
DETAIL_RULES = (
    not_null("address"),
    not_empty("address.city"),
    not_null("address.city"),
    not_null("tags"),
    not_empty("fte"),
    not_null("fte"),
    not_empty("active"),
    not_null("active"),
    not_empty("hired_on"),
    not_empty("badge"),
    not_empty("age"),
)
_TEXT_FIELDS = ("op", "name", "office", "email", "address.city", "address.zip")
CANDIDATE_RULES = (
    *map(not_null, (*_TEXT_FIELDS, "person_id", "age", "hired_on")),
    *map(not_empty, _TEXT_FIELDS),
)


def rule_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events rejected for a null age. Zero and negative ages pass."""
    rejected_events = rejected(read_events(spark, data_dir), [AGE_RULE])
    return rejected_events.select("event_id", "sender", FAILURES)


def rule_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events rejected for an empty office. Null and whitespace-only values pass."""
    rejected_events = rejected(read_events(spark, data_dir), [OFFICE_RULE])
    return rejected_events.select("event_id", "sender", FAILURES)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have an age and an office, with all columns."""
    return accepted(read_events(spark, data_dir), PLACEMENT_RULES)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events missing an age or an office, with all columns and failure reasons."""
    return rejected(read_events(spark, data_dir), PLACEMENT_RULES)


def validate_nested_and_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate every event with its failures on nested, array, numeric, date and binary fields."""
    return annotate(read_events(spark, data_dir), DETAIL_RULES).select(
        "event_id", FAILURES
    )


def add_run_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current timestamp as `dt` and overwrite `received_at` with it."""
    events = read_events(spark, data_dir).select(
        "event_id", "received_at", "name", "age", "office"
    )
    return add_fields(events, [AddedField("dt"), AddedField("received_at")])


def validate_by_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures of every event under each stored rule set."""
    events = read_events(spark, data_dir)
    catalog = load_rule_catalog(
        read_table(spark, data_dir, "field_rules"), events.schema
    )
    return find_rejects_by_rule_set(events, catalog).select(
        "rule_set", "event_id", FAILURES
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored rule's failures and the rejected events that would pass without it."""
    events = read_events(spark, data_dir)
    catalog = load_rule_catalog(
        read_table(spark, data_dir, "field_rules"), events.schema
    )
    return count_failures(events, catalog)


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rule failures occur together in incomplete events."""
    return group_by_failures(read_events(spark, data_dir), COMPLETENESS_RULES)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose outcome would change if name and office were required instead."""
    return compare_rules(read_events(spark, data_dir), INTAKE_RULES, PROPOSED_RULES)


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass the intake rules but still have data quality issues."""
    return find_blind_spots(read_events(spark, data_dir))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules from each sender's history and evaluate them on its later events."""
    return suggest(read_events(spark, data_dir), CANDIDATE_RULES, HISTORY_END)
