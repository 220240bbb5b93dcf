"""Data quality reports by office: unknown codes, closed offices and hierarchy rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.fuzzy import fuzzy_join_codes
from rowgate.operators.graphs import reachable
from rowgate.operators.skew import lookup
from rowgate.operators.validation import accepted
from rowgate.person_feed import INTAKE_RULES, distinct_events, is_rejected
from rowgate.workspace import materialize


def validate_office_codes(
    events: DataFrame, offices: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Classify each office in accepted events as "known", "near" (a fuzzy match) or "unknown".

    `after_closing` counts the events received after the matched office closed. Events are
    pre-aggregated by office and day, and each distinct value is matched only once.
    """
    with_office = accepted(events, INTAKE_RULES).filter(F.col("office").isNotNull())
    deduplicated = distinct_events(
        with_office, "office", F.to_date("received_at").alias("day")
    )
    daily_counts = materialize(
        deduplicated.groupBy("office", "day").count(), "office-usage"
    )
    known_codes = offices.select(F.col("office").alias("code"), "closed_on")
    raw_codes = daily_counts.select(F.col("office").alias("value")).distinct()
    matches = fuzzy_join_codes(raw_codes, known_codes, max_edits).withColumnRenamed(
        "value", "office"
    )
    office, code = F.col("office"), F.col("code")
    status = (
        F.when(code == office, "known")
        .when(code.isNotNull(), "near")
        .otherwise("unknown")
    )
    count_after_closing = F.when(
        F.col("day") > F.col("closed_on"), F.col("count")
    ).otherwise(0)
    return (
        daily_counts.join(matches, "office", "left")
        .groupBy("office", "code")
        .agg(
            F.sum("count").alias("events"),
            F.sum(count_after_closing).alias("after_closing"),
        )
        .withColumns({"status": status, "matched_office": code})
        .select("office", "events", "status", "matched_office", "after_closing")
    )


def roll_up_office_counts(events: DataFrame, offices: DataFrame) -> DataFrame:
    """Count events, rejects and distinct persons for each office, including its descendants."""
    edges = offices.select(
        F.col("office").alias("node"), F.col("parent_office").alias("target")
    )
    ancestors = reachable(edges)
    direct_counts = (
        distinct_events(
            events, F.col("office").alias("node"), "person_id", is_rejected(events)
        )
        .groupBy("node", "person_id")
        .agg(F.count("*").alias("events"), F.count_if("rejected").alias("rejected"))
    )
    totals = (
        lookup(direct_counts, ancestors, ["node"], spread_by=["person_id"], how="inner")
        .withColumn("reached", F.explode("path"))
        .groupBy("reached")
        .agg(
            F.sum("events").alias("events"),
            F.sum("rejected").alias("rejected"),
            F.count_distinct("person_id").alias("persons"),
        )
    )
    return (
        ancestors.frame.select(F.explode("path").alias("reached"))
        .groupBy("reached")
        .agg(F.count("*").alias("offices_covered"))
        .join(totals, "reached", "left")
        .fillna(0)
        .withColumnRenamed("reached", "office")
        .withColumn("reject_rate", F.try_divide("rejected", "events"))
    )
