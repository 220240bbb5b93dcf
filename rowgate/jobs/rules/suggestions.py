"""Per-sender rule suggestions based on historical failure rates."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.rules import Rule
from rowgate.functions.times import time_literal
from rowgate.person_feed import distinct_events


def suggest(
    events: DataFrame,
    candidates: Sequence[Rule],
    cutoff: datetime,
    min_events: int = 20,
    max_failure_rate: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Return the `candidates` that stay within `max_failure_rate` on each sender's history.

    Each is then evaluated on the events received at or after `cutoff`: `holds` indicates whether
    it stays within that rate, and is null if the sender has no such events.
    """
    is_later = F.col("later")
    fails = F.col("fails")
    rule_no = F.col("rule_no")
    flagged_events = distinct_events(
        events,
        "sender",
        (F.col("received_at") >= time_literal(cutoff)).alias("later"),
        F.array(*(rule.fails(events.schema) for rule in candidates)).alias("pattern"),
    )

    def count_events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def is_within_threshold(period: str) -> Column:
        failed = F.col(f"{period}_failures")
        total = F.col(f"{period}_events")
        return (
            failed * max_failure_rate.denominator <= total * max_failure_rate.numerator
        )

    # Pre-aggregate to the few distinct failure patterns before exploding to one row per candidate.
    return (
        flagged_events.groupBy("sender", "later", "pattern")
        .count()
        .select("*", F.posexplode("pattern").alias("rule_no", "fails"))
        .groupBy(
            "sender",
            F.lit([rule.field for rule in candidates])[rule_no].alias("field"),
            F.lit([rule.name for rule in candidates])[rule_no].alias("rule_name"),
        )
        .agg(
            count_events_where(~is_later).alias("history_events"),
            count_events_where(~is_later & fails).alias("history_failures"),
            count_events_where(is_later).alias("later_events"),
            count_events_where(is_later & fails).alias("later_failures"),
        )
        .filter(
            (F.col("history_events") >= min_events) & is_within_threshold("history")
        )
        .withColumn(
            "holds", F.when(F.col("later_events") > 0, is_within_threshold("later"))
        )
    )
