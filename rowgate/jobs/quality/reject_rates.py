"""Reject rates by sender, office and day. Window functions run on aggregates, never raw events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.person_feed import AGE_RULE, OFFICE_RULE, distinct_events, is_rejected

_GRAINS = ["sender_office", "sender", "office", "total"]


def build_scorecard(events: DataFrame) -> DataFrame:
    """Count events and failures per sender and office, with both subtotals and a grand total."""
    failure_conditions = {
        "rejected": is_rejected(events),
        "empty_office": OFFICE_RULE.fails(events.schema),
        "null_age": AGE_RULE.fails(events.schema),
    }
    affected_person_id = F.when(
        failure_conditions["rejected"], F.col("person_id")
    ).alias("affected")
    flags = (condition.alias(name) for name, condition in failure_conditions.items())
    # Pre-aggregate to the finest grain so the cube expands groups rather than raw events.
    pre_aggregated = (
        distinct_events(events, "sender", "office", affected_person_id, *flags)
        .groupBy("sender", "office", "affected")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(name).alias(name) for name in failure_conditions),
        )
    )
    count_columns = ["events", *failure_conditions]
    return (
        pre_aggregated.cube("sender", "office")
        .agg(
            F.lit(_GRAINS)[F.grouping_id().cast("int")].alias("grain"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_distinct("affected").alias("persons_affected"),
        )
        .select("grain", "sender", "office", *count_columns, "persons_affected")
        .withColumn("reject_rate", F.col("rejected") / F.col("events"))
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Count `events` and `rejected` events per sender and day of arrival."""
    day = F.to_date("received_at").alias("day")
    return (
        distinct_events(events, "sender", day, is_rejected(events))
        .groupBy("sender", "day")
        .agg(F.count("*").alias("events"), F.count_if("rejected").alias("rejected"))
    )


def compute_daily_trend(events: DataFrame) -> DataFrame:
    """Compute each sender's daily and rolling 7-day reject rates and daily rank by reject count."""
    rolling_window = (
        Window.partitionBy("sender").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    rank_window = Window.partitionBy("day").orderBy(F.desc("rejected"))
    return daily_counts(events).withColumns(
        {
            "reject_rate": F.col("rejected") / F.col("events"),
            "reject_rate_7d": F.sum("rejected").over(rolling_window)
            / F.sum("events").over(rolling_window),
            "day_rank": F.rank().over(rank_window),
        }
    )


def detect_daily_spikes(
    events: DataFrame, z_threshold: float = 3.09, min_rejected: int = 3
) -> DataFrame:
    """Flag spikes by z-testing daily rejects against the sender's smoothed rate on all prior days.

    The default threshold corresponds to a false positive rate of one in a thousand days.
    """
    history_window = (
        Window.partitionBy("sender")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = (F.sum("rejected").over(history_window) + 1) / (
        F.sum("events").over(history_window) + 2
    )
    rate = F.col("baseline_rate")
    rejected = F.col("rejected")
    expected = F.col("events") * rate
    return (
        daily_counts(events)
        .withColumn("baseline_rate", baseline)
        .filter(rate.isNotNull())
        .withColumn("z_score", (rejected - expected) / F.sqrt(expected * (1 - rate)))
        .withColumn(
            "spike", (F.col("z_score") > z_threshold) & (rejected >= min_rejected)
        )
    )
