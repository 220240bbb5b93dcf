"""Field profiling: completeness, cardinality, distribution drift and arrival delay."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowgate.functions.fields import find_field
from rowgate.functions.text import consists_of
from rowgate.functions.times import micros_between, time_literal
from rowgate.operators.skew import merge_group
from rowgate.person_feed import OLDEST, YOUNGEST, distinct_events

AGE_BIN_STARTS = (YOUNGEST, 30, 40, 50, 60, OLDEST + 1)
# HyperLogLog with 2**14 buckets has a standard error of 0.8%.
_HLL_BUCKET_BITS = 14
# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
_KLL_SIZE = 8192


def profile_fields(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute exact null, empty, blank and distinct value counts per sender and field.

    Pre-aggregating by value spreads a skewed sender across tasks.
    """
    string_fields = [
        f
        for f in fields
        if isinstance(find_field(events.schema, f).data_type, StringType)
    ]
    values = F.array(*(F.col(field).cast("string") for field in fields)).alias("values")
    text = F.when(F.col("field").isin(string_fields), F.col("value"))

    def count_events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        distinct_events(events, "sender", values)
        .select("sender", F.posexplode("values").alias("field_no", "value"))
        .groupBy("sender", "field_no", "value")
        .count()
        .withColumn("field", F.lit(list(fields))[F.col("field_no")])
        .groupBy("sender", "field")
        .agg(
            F.sum("count").alias("events"),
            count_events_where(F.col("value").isNull()).alias("null_values"),
            count_events_where(text == "").alias("empty_values"),
            count_events_where((text != "") & consists_of(text, " \t")).alias(
                "blank_values"
            ),
            F.count("value").alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def estimate_cardinality(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Estimate the daily and cumulative distinct count of each field.

    Only daily sketches are shuffled. They ignore duplicates and merge into the running total.
    """

    def build_sketch(field: str) -> Column:
        # Hash first to support every data type and to count "", which the sketch would skip.
        hashed = F.when(F.col(field).isNotNull(), F.xxhash64(field))
        sketch = F.hll_sketch_agg(hashed, _HLL_BUCKET_BITS)
        return F.struct(F.lit(field).alias("field"), sketch.alias("sketch"))

    cumulative_window = (
        Window.partitionBy("field")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.select("*", merge_group())
        .groupBy(F.to_date("received_at").alias("day"), "merge_group")
        .agg(F.array(*map(build_sketch, fields)).alias("sketches"))
        .select("day", F.inline_outer("sketches"))
        .groupBy("day", "field")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "day",
            "field",
            F.hll_sketch_estimate("sketch").alias("distinct_day"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("distinct_to_date"),
        )
    )


def estimate_delays(events: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Estimate the named `quantiles` of arrival delay per sender, in microseconds.

    The sketch stores 64-bit integers, so each estimate is an observed delay.
    """
    timestamped_events = events.filter(F.col("event_time").isNotNull())
    delay = micros_between(F.col("event_time"), F.col("received_at")).alias("delay")
    sketch = F.kll_sketch_agg_bigint("delay", _KLL_SIZE).alias("sketch")
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch")
    estimates = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    )
    return (
        distinct_events(timestamped_events, "sender", delay)
        .select("*", merge_group())
        .groupBy("sender", "merge_group")
        .agg(F.count("*").alias("events"), sketch)
        .groupBy("sender")
        .agg(F.sum("events").alias("events"), merged_sketch)
        .select("sender", "events", *estimates)
    )


def compute_age_drift(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each sender's population stability index (PSI) for age, before vs. after `cutoff`.

    Add-one smoothing keeps the result finite when a bin is empty.
    """
    bins = range(len(AGE_BIN_STARTS) + 1)
    is_later = F.col("later")
    binned_events = distinct_events(
        events.filter(F.col("age").isNotNull()),
        "sender",
        (F.col("received_at") >= time_literal(cutoff)).alias("later"),
        sum((F.col("age") >= start).cast("int") for start in AGE_BIN_STARTS).alias(
            "bin"
        ),
    )

    def compute_bin_psi(bin_index: int) -> Column:
        before, after = (
            (F.count_if(period & (F.col("bin") == bin_index)) + 1)
            / (F.count_if(period) + len(bins))
            for period in (~is_later, is_later)
        )
        return (after - before) * F.log(after / before)

    return (
        binned_events.groupBy("sender")
        .agg(
            F.count_if(~is_later).alias("earlier_events"),
            F.count_if(is_later).alias("later_events"),
            sum(map(compute_bin_psi, bins)).alias("drift"),
        )
        .filter((F.col("earlier_events") > 0) & (F.col("later_events") > 0))
    )
