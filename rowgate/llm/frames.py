"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.operators.skew import lookup, planning_sample
from rowgate.workspace import Stored, materialize, store

NULL_ID_SENTINEL = 2**63 - 1


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a join and sort key, with null mapped to the highest id."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def text_digest() -> Column:
    """Return a 16-byte hash of `text`, treating null as the empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that collides with no column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    fields = {
        field: F.col(struct_col)[field]
        for field in df.schema[struct_col].dataType.names
    }
    return df.withColumns(fields).drop(struct_col)


def partition_salted_join(
    rows: DataFrame,
    table: DataFrame | Stored,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join via `lookup`, salting hot keys by partition id so even identical rows are spread out."""
    return lookup(rows, table, on, [F.spark_partition_id()], how, like)


def with_lookup_struct(
    df: DataFrame,
    output_col: str,
    table: DataFrame | Stored,
    keys: dict[str, Column],
    like: DataFrame | None = None,
) -> DataFrame:
    """Left join `table` on `keys`, adding the match as the struct `output_col` (null if unmatched).

    The columns of `df` are packed into a struct during the join to avoid name collisions.
    """
    table = table if isinstance(table, Stored) else store(table, "entries")
    entries = table.frame.select(
        *keys, F.struct(*table.frame.drop(*keys).columns).alias("entry")
    )
    packed = df.select(F.struct("*"), *keys.values()).toDF("row", *keys)
    joined = partition_salted_join(
        packed, table.viewed_as(entries), list(keys), "left", like
    )
    return joined.select("row.*", F.col("entry").alias(output_col))


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` occurs more than once. Only the keys are shuffled to count them."""
    duplicate_keys = rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    return materialize(
        partition_salted_join(rows, duplicate_keys, [key], "left_semi"), "shared-keys"
    )


def with_group_totals(rows: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add the aggregates `aggs`, computed per `key`, as columns, shuffling the rows only once.

    Hot keys are pre-aggregated, and their rows are salted to spread them across tasks. Hot keys
    are detected from a bounded sample, which does not affect the result.
    """
    sample = planning_sample(rows.select(key))
    if sample is None:
        key_window = Window.partitionBy(key)
        return rows.withColumns(
            {name: agg.over(key_window) for name, agg in aggs.items()}
        )
    hot_keys = sample.groupBy(key).count().filter(F.col("count") > 1).select(key)
    hot_rows = rows.join(
        F.broadcast(materialize(hot_keys, "frequent-keys")), key, "left_semi"
    )
    agg_struct = F.struct(*(agg.alias(name) for name, agg in aggs.items()))
    hot_totals = materialize(
        hot_rows.groupBy(key).agg(agg_struct.alias("_totals")), "totals"
    )
    precomputed = F.col("_totals")
    salted_window = Window.partitionBy(key, "_lane")
    salt = F.when(precomputed.isNotNull(), F.spark_partition_id())
    salted = rows.join(F.broadcast(hot_totals), key, "left").withColumn("_lane", salt)
    columns = {
        name: F.coalesce(precomputed[name], agg.over(salted_window))
        for name, agg in aggs.items()
    }
    return salted.withColumns(columns).drop("_totals", "_lane")
