"""Each person's history of office assignments (SCD Type 2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.operators.ordering import KeyedOrder, lead_struct, previous, running_sum
from rowgate.operators.validation import accepted
from rowgate.person_feed import INTAKE_RULES, changed_at, is_delete


def build_office_history(events: DataFrame) -> DataFrame:
    """Return one row per run of consecutive accepted events with the same person and office.

    A period is valid from its first event until the person's next office change or delete. The
    first pass keeps only the first and last event of each run. Their positions give the run
    length, which avoids a groupBy and a second shuffle.
    """
    timeline = (
        accepted(events, INTAKE_RULES)
        .filter(F.col("person_id").isNotNull())
        .select("person_id", changed_at(), "event_id", "office", is_delete())
    )
    order = KeyedOrder(timeline, "person_id", ["changed_at", "event_id"])
    boundaries = (
        order.annotate(
            timeline.distinct(),
            before=previous("office", "deleted"),
            after=lead_struct("office", "deleted", "changed_at"),
            position=running_sum(F.lit(1)),
        )
        .filter(~F.col("deleted"))
        .withColumns(
            {"opens": ~_is_same_run("before"), "closes": ~_is_same_run("after")}
        )
        .filter(F.col("opens") | F.col("closes"))
    )
    end_cols = ["position", F.col("after.changed_at").alias("valid_to")]
    numbered = order.annotate(
        boundaries,
        next_edge=lead_struct(*end_cols),
        period_no=running_sum(F.col("opens").cast("int")),
    )
    last_event = F.when(F.col("closes"), F.struct(*end_cols)).otherwise(
        F.col("next_edge")
    )
    return numbered.filter("opens").select(
        "person_id",
        F.col("period_no").cast("int"),
        "office",
        F.col("changed_at").alias("valid_from"),
        last_event["valid_to"].alias("valid_to"),
        (last_event["position"] - F.col("position") + 1).alias("events"),
    )


def _is_same_run(adjacent_col: str) -> Column:
    event = F.col(adjacent_col)
    return (
        event.isNotNull()
        & ~event["deleted"]
        & event["office"].eqNullSafe(F.col("office"))
    )
