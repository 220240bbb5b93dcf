"""Triage rejected events with stratified samples and frequent-value estimates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.operators.skew import merge_group
from rowgate.person_feed import AGE_RULE, OFFICE_RULE, distinct_events, is_rejected

# With this many counters, a frequent-items sketch has an error below 0.1% of its input rows.
_COUNTERS = 3000


def sample_for_review(events: DataFrame, size: int = 10) -> DataFrame:
    """Deterministically sample up to `size` rejected events per sender and reason.

    The rank filter is applied within each task before the shuffle, so even a skewed group shuffles
    only `size` rows per task.
    """
    no_office = OFFICE_RULE.fails(events.schema)
    no_age = AGE_RULE.fails(events.schema)
    reason = (
        F.when(no_office & no_age, "both").when(no_office, "office").otherwise("age")
    )
    rejected = distinct_events(
        events.filter(is_rejected(events)),
        "sender",
        reason.alias("reason"),
        "name",
        "age",
        "office",
    )
    group_keys = ["sender", "reason"]
    window = Window.partitionBy(*group_keys).orderBy(
        F.sha2(F.col("event_id").cast("string"), 256)
    )
    sample = rejected.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= size
    )
    group_counts = rejected.groupBy(*group_keys).agg(F.count("*").alias("group_events"))
    return sample.join(group_counts, group_keys).select(
        *rejected.columns, "group_events"
    )


def estimate_frequent_values(
    events: DataFrame, fields: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Estimate which values of `fields` occur in at least a `min_support` fraction of rejections.

    The count error is below 0.1% of the rejected events. The threshold is lowered by that margin
    to avoid false negatives. Memory use is constant regardless of cardinality.
    """
    threshold = min_support - 0.001
    if threshold <= 0:
        raise ValueError("The share must exceed 0.1%, the error of the sketch")
    rejected = distinct_events(
        events.filter(is_rejected(events)),
        F.array(*(F.col(field).cast("string") for field in fields)).alias("values"),
    )
    num_counters = F.lit(_COUNTERS)
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(1 / threshold) + 1)
    )
    return (
        rejected.select("values", merge_group())
        .select("merge_group", F.posexplode("values").alias("field_no", "value"))
        .groupBy("field_no", "merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", "value", num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("discards"),
        )
        .groupBy("field_no")
        .agg(
            F.call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
            F.sum("discards").alias("discards"),
        )
        .select("field_no", "discards", F.inline(top_k))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("discards") * threshold)
        )
        .select(
            F.lit(list(fields))[F.col("field_no")].alias("field"),
            F.col("item").alias("value"),
            F.col("count").alias("estimated_events"),
        )
    )
