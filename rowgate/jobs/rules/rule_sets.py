"""Table-driven rule sets, so rules can be updated without code changes."""

import json
import logging
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgate.errors import FieldError
from rowgate.functions.conditions import any_of, values_where
from rowgate.functions.rules import FAILURES, FAILURES_TYPE, Rule, parse_rule_entry
from rowgate.person_feed import distinct_events
from rowgate.session import create_small_dataframe

log = logging.getLogger(__name__)

_RULE_METADATA_TYPE = (
    "array<struct<rule_set:string, entry_no:bigint, rule_name:string, field:string, "
    "rule_no:int, other_rules:array<int>>>"
)


class StoredRule(NamedTuple):
    """A rule and its entry number in the rules table."""

    entry_no: int
    rule: Rule


@dataclass(frozen=True)
class RuleCatalog:
    """The rule sets compatible with a schema, and the rejection reason for each of the others."""

    sets: dict[str, list[StoredRule]]
    refused: dict[str, str]

    def distinct_rules(self) -> list[Rule]:
        """Return the rules, deduplicated across sets and entries."""
        return list(
            dict.fromkeys(
                rule for stored_rules in self.sets.values() for _, rule in stored_rules
            )
        )


def load_rule_catalog(field_rules: DataFrame, schema: StructType) -> RuleCatalog:
    """Load all rule sets, rejecting any set that references a missing or incompatible field."""
    entries = field_rules.select(
        "rule_set", "entry_no", "field", "validations"
    ).collect()
    rule_sets, errors = defaultdict(list), {}
    for rule_set, entry_no, field, rule_names in sorted(
        entries, key=lambda entry: entry[:2]
    ):
        for rule in parse_rule_entry(field, rule_names):
            try:
                rule.fails(schema)
            except FieldError as error:
                errors.setdefault(rule_set, f"Entry {entry_no}: {error}")
            rule_sets[rule_set].append(StoredRule(entry_no, rule))
    for rule_set, reason in errors.items():
        log.warning("Refusing rule set '%s'. %s", rule_set, reason)
    return RuleCatalog(
        {name: rules for name, rules in rule_sets.items() if name not in errors}, errors
    )


def find_rejects_by_rule_set(df: DataFrame, catalog: RuleCatalog) -> DataFrame:
    """Return one row per input row and failed `rule_set`, with its failures, in a single scan.

    Each distinct rule is evaluated once. Failure arrays are built only for failed rule sets.
    """
    flag_columns = {
        rule: f"_breaks_{index}" for index, rule in enumerate(catalog.distinct_rules())
    }
    flagged_df = df.withColumns(
        {flag: rule.fails(df.schema) for rule, flag in flag_columns.items()}
    )
    failed_sets = []
    failures = F.lit(None).cast(FAILURES_TYPE)
    for name, stored_rules in catalog.sets.items():
        checks = [
            (F.col(flag_columns[rule]), rule.failure()) for _, rule in stored_rules
        ]
        failed_sets.append((any_of([failed for failed, _ in checks]), F.lit(name)))
        failures = F.when(F.col("rule_set") == name, values_where(checks)).otherwise(
            failures
        )
    return (
        flagged_df.withColumn(
            "rule_set", F.explode(values_where(failed_sets).cast("array<string>"))
        )
        .withColumn(FAILURES, failures)
        .drop(*flag_columns.values())
    )


def count_failures(events: DataFrame, catalog: RuleCatalog) -> DataFrame:
    """Count the events that fail each stored rule, and those that fail only that rule in its set.

    Events are pre-aggregated by failure pattern. Patterns have low cardinality, so the
    per-rule work runs on a few rows rather than on every event.
    """
    rules = catalog.distinct_rules()
    failed_rule_indices = values_where(
        (rule.fails(events.schema), F.lit(i)) for i, rule in enumerate(rules)
    )
    patterns = distinct_events(
        events, failed_rule_indices.cast("array<int>").alias("broken")
    )
    # A zero-count placeholder row ensures every rule is listed, even when the input is empty.
    placeholder_df = create_small_dataframe(
        events.sparkSession, [([], 0)], "broken array<int>, count bigint"
    )
    fails = F.array_contains("broken", F.col("rule_no"))
    is_only_failure = fails & ~F.arrays_overlap("broken", "other_rules")
    failure_count = F.sum(F.when(fails, F.col("count")).otherwise(0))
    return (
        patterns.groupBy("broken")
        .count()
        .union(placeholder_df)
        .select("*", F.inline(_rule_metadata_literal(catalog)))
        .groupBy("rule_set", "entry_no", "rule_name", "field")
        .agg(
            failure_count.alias("failed"),
            F.sum(F.when(is_only_failure, F.col("count")).otherwise(0)).alias(
                "only_failure"
            ),
            F.try_divide(failure_count, F.sum("count")).alias("failure_rate"),
        )
    )


def _rule_metadata_literal(catalog: RuleCatalog) -> Column:
    """Build an array literal of stored rules, each with its index and its set's other indices."""
    rule_indices = {rule: index for index, rule in enumerate(catalog.distinct_rules())}
    metadata = [
        {
            "rule_set": name,
            "entry_no": stored_rule.entry_no,
            "rule_name": stored_rule.rule.name,
            "field": stored_rule.rule.field,
            "rule_no": rule_indices[stored_rule.rule],
            "other_rules": [
                rule_indices[other.rule]
                for other in stored_rules
                if other != stored_rule
            ],
        }
        for name, stored_rules in catalog.sets.items()
        for stored_rule in stored_rules
    ]
    return F.from_json(F.lit(json.dumps(metadata)), _RULE_METADATA_TYPE)
