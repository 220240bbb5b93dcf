"""Repair rejected events by forward-filling values from the same person's earlier events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.ordering import KeyedOrder, last_non_null
from rowgate.operators.skew import lookup
from rowgate.person_feed import OFFICE_RULE, OLDEST, YOUNGEST, is_rejected


def forward_fill_discards(events: DataFrame, offices: DataFrame) -> DataFrame:
    """Forward-fill each invalid field of a rejected event with the person's last valid value.

    A value is valid if it comes from an accepted event and is a plausible age or an office listed
    in `offices`. `age_event_id` and `office_event_id` identify the source event of a filled value.
    Events that cannot be fully repaired are dropped.
    """
    history = events.filter(F.col("person_id").isNotNull()).select(
        "person_id", "received_at", "event_id", "age", "office", is_rejected(events)
    )
    office_lookup = offices.select("office", F.lit(True).alias("listed"))
    enriched = lookup(
        history, office_lookup, ["office"], spread_by=["event_id"]
    ).distinct()
    validity_checks = {
        "age": F.col("age").between(YOUNGEST, OLDEST),
        "office": F.col("listed"),
    }
    failure_checks = {
        "age": F.col("age").isNull(),
        "office": OFFICE_RULE.fails(history.schema),
    }
    last_valid_values = {
        f"last_{name}": last_non_null(
            F.when(~F.col("rejected") & is_valid, F.struct("event_id", name))
        )
        for name, is_valid in validity_checks.items()
    }
    ordering = KeyedOrder(history, "person_id", ["received_at", "event_id"])
    rejected = ordering.annotate(enriched, **last_valid_values).filter("rejected")
    for name, needs_fill in failure_checks.items():
        source = F.col(f"last_{name}")
        filled_columns = {
            name: F.when(needs_fill, source[name]).otherwise(F.col(name)),
            f"{name}_event_id": F.when(needs_fill, source["event_id"]),
        }
        rejected = rejected.filter(~needs_fill | source.isNotNull()).withColumns(
            filled_columns
        )
    lineage_columns = ("age_event_id", "office_event_id")
    return rejected.select("event_id", "person_id", "age", "office", *lineage_columns)
