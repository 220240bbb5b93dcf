"""File-level checks on landed data: manifest reconciliation, duplicates and overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.functions.text import consists_of
from rowgate.operators.skew import lookup
from rowgate.workspace import materialize


def reconcile_manifests(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each file's landed line count with the count declared in its manifest."""
    declared = F.col("declared_lines")
    landed = F.coalesce("count", F.lit(0))
    status = (
        F.when(F.col("announced").isNull(), "unannounced")
        .when(declared == landed, "complete")
        .when(landed == 0, "missing")
        .when(declared.isNull(), "uncounted")
        .when(landed < declared, "short")
        .otherwise("long")
    )
    return (
        manifests.select("file_id", declared, F.lit(True).alias("announced"))
        .join(lines.groupBy("file_id").count(), "file_id", "full")
        .select(
            "file_id", declared, landed.alias("landed_lines"), status.alias("status")
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the earliest file that contains the same lines in any order.

    A file's fingerprint is its line count and the sums of two independent 64-bit hashes of each
    full line. Sums are order-independent and allow partial aggregation, so no text is shuffled.
    """
    hashes = _line_hashes()
    hash_sums = (
        F.sum(value.cast("decimal(20,0)")).alias(name) for name, value in hashes.items()
    )
    aggs = (
        F.count("*").alias("lines"),
        *hash_sums,
        F.min("landed_at").alias("landed_at"),
    )
    files = materialize(lines.groupBy("file_id").agg(*aggs), "files")
    fingerprint = ["lines", *hashes]
    originals = files.groupBy(*fingerprint).agg(
        _earliest_file().alias("original_file_id")
    )
    return lookup(files, originals, fingerprint, spread_by=["file_id"]).select(
        "file_id",
        "lines",
        "original_file_id",
        (F.col("original_file_id") != F.col("file_id")).alias("resent"),
    )


def measure_overlap(lines: DataFrame) -> DataFrame:
    """Count each file's total lines, blank lines, and non-blank lines seen in an earlier file.

    `overlap` is the fraction of non-blank lines seen before. Each line is attributed to the first
    file that contained it, which avoids pairwise file comparisons.
    """
    hashes = _line_hashes()
    line_counts = materialize(
        lines.withColumns(hashes | {"blank": consists_of("line", " \t")})
        .groupBy("file_id", "blank", *hashes)
        .agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("lines")),
        "sightings",
    )
    first = F.min(F.struct("landed_at", "file_id", "lines")).alias("first")
    first_seen = (
        line_counts.filter(~F.col("blank"))
        .groupBy(*hashes)
        .agg(first)
        .select("first.*")
    )
    blank_lines = F.sum(F.when(F.col("blank"), F.col("lines")).otherwise(0)).alias(
        "blank_lines"
    )
    non_blank_lines = F.col("lines") - F.col("blank_lines")
    return (
        line_counts.groupBy("file_id")
        .agg(F.sum("lines").alias("lines"), blank_lines)
        .join(
            first_seen.groupBy("file_id").agg(F.sum("lines").alias("new")),
            "file_id",
            "left",
        )
        .withColumn("seen_before", non_blank_lines - F.coalesce("new", F.lit(0)))
        .withColumn(
            "overlap", F.col("seen_before") / F.greatest(non_blank_lines, F.lit(1))
        )
        .drop("new")
    )


def _line_hashes() -> dict[str, Column]:
    return {f"hash_{seed}": F.xxhash64(F.lit(seed), "line") for seed in (1, 2)}


def _earliest_file() -> Column:
    return F.min_by("file_id", F.struct("landed_at", "file_id"))
