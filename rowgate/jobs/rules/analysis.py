"""Rule analysis: failure patterns, coverage gaps and the impact of rule changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.conditions import values_where
from rowgate.functions.rules import FAILURES, Rule, fails_any, collect_failures
from rowgate.functions.text import consists_of
from rowgate.operators.validation import accepted, rejected
from rowgate.person_feed import INTAKE_RULES, OLDEST, YOUNGEST, distinct_events
from rowgate.workspace import store

_BLANKS = " \t\r\n\N{NO-BREAK SPACE}"


def group_by_failures(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rejected events and their senders by `pattern`, the full list of failed rules."""
    failed_rules = values_where(
        (rule.fails(events.schema), F.lit(f"{rule.field}:{rule.name}"))
        for rule in rules
    )
    pattern = F.array_join(failed_rules, "|").alias("pattern")
    patterns = store(
        distinct_events(rejected(events, rules), "sender", pattern)
        .groupBy("pattern")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("sender").alias("senders"),
            F.min("event_id").alias("example_event_id"),
        ),
        "patterns",
        total=F.sum("events"),
    )
    share = (F.col("events") / F.lit(patterns.metrics["total"])).alias("share")
    return patterns.frame.select(
        "pattern", "events", "senders", share, "example_event_id"
    )


def compare_rules(
    events: DataFrame, current: Sequence[Rule], proposed: Sequence[Rule]
) -> DataFrame:
    """Return the events rejected by exactly one of two rule lists, with that list's failures."""
    schema = events.schema
    fails_proposed = fails_any(schema, proposed)
    return distinct_events(
        events.filter(fails_proposed != fails_any(schema, current)),
        "sender",
        F.when(fails_proposed, "newly_rejected")
        .otherwise("newly_accepted")
        .alias("effect"),
        F.concat(
            collect_failures(schema, proposed), collect_failures(schema, current)
        ).alias(FAILURES),
    )


def find_blind_spots(
    events: DataFrame, rules: Sequence[Rule] = INTAKE_RULES
) -> DataFrame:
    """Return events that pass `rules` but are still unusable, one row per event and `finding`."""
    checks = {
        "null_office": F.col("office").isNull(),
        "blank_office": consists_of("office", _BLANKS),
        "no_name": F.col("name").isNull() | consists_of("name", _BLANKS),
        "implausible_age": ~F.col("age").between(YOUNGEST, OLDEST),
    }
    findings = values_where(
        (condition, F.lit(name)) for name, condition in checks.items()
    )
    return distinct_events(
        accepted(events, rules), F.explode(findings).alias("finding"), "sender"
    )
