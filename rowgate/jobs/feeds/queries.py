"""Audits of the raw feeds in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from rowgate.jobs.feeds.files import (
    find_duplicate_files,
    measure_overlap,
    reconcile_manifests,
)
from rowgate.jobs.feeds.lines import audit_files, estimate_reject_rate, malformed_lines
from rowgate.jobs.feeds.schemas import describe_feeds, key_usage
from rowgate.operators.stacking import union_with_label
from rowgate.plans.storage import Storage
from rowgate.sources.tables import read_table

FEED_TABLES = {"person": "person_lines", "office": "office_lines"}


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's fields and their inferred types."""
    return describe_feeds(_read_feeds(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a sender started or stopped using a key or type, which schema inference hides."""
    return key_usage(read_table(spark, data_dir, "person_lines"))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all feeds' malformed lines, with location and cause, to `quarantine` under `root`."""
    storage = Storage.at(spark, root)
    malformed = malformed_lines(
        union_with_label("feed", _read_feeds(spark, data_dir)).drop("landed_at")
    )
    storage.write(malformed, ["quarantine"])
    return storage.read_back("quarantine", malformed.schema)


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person file's lines and records by outcome."""
    return audit_files(read_table(spark, data_dir, "person_lines"))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person files that are missing, truncated or not listed in a manifest."""
    lines = read_table(spark, data_dir, "person_lines")
    return reconcile_manifests(lines, read_table(spark, data_dir, "file_manifests"))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect person files that were uploaded again under a new id."""
    return find_duplicate_files(read_table(spark, data_dir, "person_lines"))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each person file's overlap with earlier files to detect partial resends."""
    return measure_overlap(read_table(spark, data_dir, "person_lines"))


def sampled_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sender's line reject rate from a 10% sample, ahead of a full run."""
    return estimate_reject_rate(read_table(spark, data_dir, "person_lines"))


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed: read_table(spark, data_dir, table) for feed, table in FEED_TABLES.items()
    }
