"""Mitigate shuffle skew when a single key accounts for a large share of the rows.

Hot keys are detected from a bounded sample. The sample only affects how work is distributed across
tasks; every row is still joined, and the result never depends on the sample.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.session import int_setting, parallelism
from rowgate.workspace import Stored, store

MIN_SLICE_SETTING = "spark.rowgate.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

# Slices are hash-partitioned, so each task needs several to balance the load.
_SLICES_PER_TASK = 8
_MERGE_GROUPS = 256
_KEY_HASH = "_key_hash"
_LANES = "_lanes"
_LANE = "_lane"


def planning_sample(df: DataFrame) -> DataFrame | None:
    """Sample about `SAMPLES_PER_SLICE` rows per slice, or return None if `df` fits in one slice.

    A slice is the largest group of one key's rows that is processed together. There are at most
    `MAX_SLICES` slices, which bounds the size of the sample and everything derived from it.
    """
    spark, row_count = df.sparkSession, df.count()
    min_slice_rows = int_setting(spark, MIN_SLICE_SETTING, DEFAULT_MIN_SLICE_ROWS)
    num_slices = min(MAX_SLICES, _SLICES_PER_TASK * parallelism(spark))
    rows_per_slice = max(
        min_slice_rows, SAMPLES_PER_SLICE, math.ceil(row_count / num_slices)
    )
    if row_count <= rows_per_slice:
        return None
    return df.sample(fraction=SAMPLES_PER_SLICE / rows_per_slice, seed=1)


def broadcast_if_small(stored: Stored) -> DataFrame:
    """Return the stored DataFrame, with a broadcast hint if its measured size is small enough."""
    return F.broadcast(stored.frame) if stored.fits_broadcast else stored.frame


def lookup(
    df: DataFrame,
    table: DataFrame | Stored,
    join_keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup `table` that has one or a few rows per join key.

    The table is broadcast if its measured size allows. Otherwise each hot key of `df` is salted
    across as many tasks as it needs, and only the table's rows for those keys are replicated.

    spread_by: columns of `df` that are hashed to compute the salt.
    how: "left", "inner", "left_semi" or "left_anti".
    like: DataFrame to sample if `df` is expensive to compute. Must have the same hot keys.
    """
    table = table if isinstance(table, Stored) else store(table, "lookup")
    if table.fits_broadcast:
        return df.join(F.broadcast(table.frame), list(join_keys), how)
    hot_keys_df = _plan_hot_key_salts(df if like is None else like, join_keys)
    if hot_keys_df is None:
        return df.join(table.frame, list(join_keys), how)

    # Equal numbers of different widths hash differently, so cast both sides to the same types.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            F.broadcast(hot_keys_df), key_hash == F.col(_KEY_HASH), "left"
        )
        return joined_df.withColumn(_LANE, salt).drop(_KEY_HASH, _LANES)

    num_salts = F.coalesce(F.col(_LANES), F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = add_salt(
        table.frame, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _LANE], how).drop(_LANE)


def merge_group() -> Column:
    """Return the `merge_group` column, used to pre-aggregate sketches before merging them per key.

    Partitions map to a fixed number of groups, so no task receives a key's sketch from all of them.
    """
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, ahead of an exact deduplication by `keys`.

    Batch queries deduplicate map-side automatically. A streaming query would otherwise shuffle all
    duplicates of a key to one task.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def _plan_hot_key_salts(df: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of keys larger than a slice (at most about `MAX_SLICES`)."""
    sample_df = planning_sample(df.select(F.xxhash64(*join_keys).alias(_KEY_HASH)))
    if sample_df is None:
        return None
    salts_df = sample_df.groupBy(_KEY_HASH).agg(
        F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias(_LANES)
    )
    hot_keys = store(salts_df.filter(F.col(_LANES) > 1), "hot-keys")
    return hot_keys.frame if hot_keys.rows else None
