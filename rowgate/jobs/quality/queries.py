"""Data quality reports over the tables in `data_dir`. All count redelivered events only once."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowgate.jobs.quality.offices import validate_office_codes, roll_up_office_counts
from rowgate.jobs.quality.profiles import (
    compute_age_drift,
    estimate_cardinality,
    estimate_delays,
    profile_fields,
)
from rowgate.jobs.quality.reject_rates import (
    detect_daily_spikes,
    compute_daily_trend,
    build_scorecard,
)
from rowgate.sources.tables import read_events, read_table

MID_MONTH = datetime(2025, 3, 15)
KEY_FIELDS = ("person_id", "name", "email", "office", "address.zip")
PROFILED_FIELDS = (*KEY_FIELDS, "op", "age", "address.city", "hired_on")
DELAY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def sender_office_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score data quality by sender and office, with subtotals and a grand total."""
    return build_scorecard(read_events(spark, data_dir))


def daily_reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's daily and rolling 7-day reject rates, and rank senders per day."""
    return compute_daily_trend(read_events(spark, data_dir))


def reject_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a sender's reject rate spikes above its historical baseline."""
    return detect_daily_spikes(read_events(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sender's fields for nulls, empty values, blanks and cardinality."""
    return profile_fields(read_events(spark, data_dir), PROFILED_FIELDS)


def age_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sender's age distribution drift between the two halves of the month."""
    return compute_age_drift(read_events(spark, data_dir), MID_MONTH)


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct counts of the key fields."""
    return estimate_cardinality(read_events(spark, data_dir), KEY_FIELDS)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay per sender, to choose how long runs should wait for late data."""
    return estimate_delays(read_events(spark, data_dir), DELAY_QUANTILES)


def office_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check accepted offices against the reference table, fix typos and count closed-office use."""
    offices = read_table(spark, data_dir, "offices")
    return validate_office_codes(read_events(spark, data_dir), offices)


def office_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll event and reject counts up the office hierarchy."""
    return roll_up_office_counts(
        read_events(spark, data_dir), read_table(spark, data_dir, "offices")
    )
