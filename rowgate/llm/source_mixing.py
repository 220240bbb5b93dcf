"""Mix sources to target weights by sampling each document an integer number of times.

A source's sampling rate is its target divided by its size. The integer part gives each document's
guaranteed copies. Fractions are rounded by the pivotal method of Deville and Tillé, "Unequal
Probability Sampling Without Replacement Through a Splitting Method" (1998): mass (in words) moves
randomly between two documents, preserving its sum and expected values, until one is fully rounded.
Each node of a reduction tree processes about `fan_in` documents and passes the one remaining
fractional document to its parent. The root rounds to the nearest integer, so a source deviates from
its target by at most half a document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rowgate.llm.frames import partition_salted_join, unique_column_name
from rowgate.operators.ordering import KeyedOrder, running_sum
from rowgate.workspace import materialize, store

_ROWS_PER_BLOCK = 10_000
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Mixture:
    """Settings for mixing sources by weight.

    `weights` are assigned round-robin to the sources in code point order, nulls last. The target
    size is `total_share` of the corpus size, split by weight. No document is sampled more than
    `max_copies` times, and a source's shortfall is redistributed to the others by weight. The
    result is deterministic for the same rows and `seed`, regardless of partitioning.
    """

    weights: Sequence[float]
    total_share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 128

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(*self.weights, self.total_share, self.max_copies) < 0
        ):
            raise ValueError("Give at least one weight, and no negative numbers")
        if self.fan_in < 2:
            raise ValueError("A node of the tree must combine at least two others")


class _Allocation(NamedTuple):
    """The `mass` allocated to a sampling `unit` of `size`, at a tree level with `width` nodes."""

    tree: int
    node: int
    width: int
    unit: bytes
    size: int
    mass: float
    draw: float


def plan_mixture(df: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Add or replace `source_size`, `target` and `copies` on a DataFrame with a `source` column.

    Null is treated as a separate source. Rows with a null or non-positive size count as zero and
    are never sampled. Identical rows are planned as one unit and split its copies evenly, so heavy
    duplication neither skews a task nor distorts the total.
    """
    plan_col = unique_column_name(df, "_plan")
    fields = {
        field: F.col(plan_col)[field] for field in ("source_size", "target", "copies")
    }
    plan_df = _build_mixture_plan(df, size, mixture).select(
        *_positional_column_names(df), F.struct(*fields)
    )
    return plan_df.toDF(*df.columns, plan_col).withColumns(fields).drop(plan_col)


def mix_sources(df: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Return each row unchanged, repeated by the number of copies `plan_mixture` assigns it."""
    sampled_df = _build_mixture_plan(df, size, mixture).where(F.col("copies") > 0)
    return (
        _replicate_rows(sampled_df, "copies", "number")
        .select(_positional_column_names(df))
        .toDF(*df.columns)
    )


def _positional_column_names(df: DataFrame) -> list[str]:
    """Return positional aliases for the columns of `df` that cannot collide with plan columns."""
    return [f"column_{index}" for index in range(len(df.columns))]


def _build_mixture_plan(df: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Return the input rows, with positional column names, joined to their sampling plan."""
    row_hash = F.unhex(F.md5(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)))
    # The prefix gives the null source a non-null key that sorts last.
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    sizes_df = df.select(row_hash, source_key, F.greatest(size.cast("long"), F.lit(0)))
    units_df = (
        sizes_df.toDF("unit", "source", "size")
        .groupBy("unit", "source", "size")
        .count()
    )
    plan_df = _plan(materialize(units_df, "units"), mixture)

    distinct_df = (
        df.select(row_hash, "*")
        .toDF("unit", *_positional_column_names(df))
        .dropDuplicates(["unit"])
    )
    expanded_df = _replicate_rows(distinct_df.join(plan_df, "unit"), "count", "number")
    total, count = F.col("total"), F.col("count")
    copies = F.floor(total / count) + (F.col("number") < total % count).cast("int")
    return expanded_df.withColumn("copies", copies.cast("int"))


def _plan(units_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the `total` number of copies for each unit of `count` identical rows."""
    joined_df = partition_salted_join(
        units_df, _compute_source_targets(units_df, mixture), ["source"]
    )
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(mixture.max_copies))
    expected = F.when(F.col("size") > 0, F.col("count") * rate).otherwise(0.0)
    fractional_df = joined_df.where(expected % 1 > 0).withColumn(
        "mass", expected % 1 * F.col("size")
    )
    rounded_up_df = _round_dependently(fractional_df, mixture).withColumn(
        "extra", F.lit(1)
    )
    total = F.floor(expected) + F.coalesce("extra", F.lit(0))
    plan_df = joined_df.join(rounded_up_df, "unit", "left")
    return plan_df.select(
        "unit", "count", "source_size", "target", total.alias("total")
    )


def _compute_source_targets(units_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target size by water-filling.

    The allocation per unit of weight is raised until the uncapped sources absorb the remainder.
    """
    sizes_df = units_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.count("*").alias("width"),
    )
    sizes_df = materialize(sizes_df.withColumn("corpus", F.lit(0)), "sources")
    ranked_df = KeyedOrder(sizes_df, "corpus", ["source"]).annotate(
        sizes_df, tree=running_sum(F.lit(1))
    )
    weights = F.lit([float(weight) for weight in mixture.weights])
    weight = weights[((F.col("tree") - 1) % len(mixture.weights)).cast("int")]
    sources = store(
        ranked_df.withColumn("weight", weight), "sources", size=F.sum("source_size")
    )

    total = mixture.total_share * (sources.metrics["size"] or 0)
    capacity = (mixture.max_copies * F.col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = capacity < level * F.col("weight")
        aggregates = F.sum(F.when(is_capped, capacity)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_size, uncapped_weight = sources.frame.agg(*aggregates).first()
        next_level = (
            (total - (capped_size or 0)) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level:
            return sources.frame.withColumn(
                "target", F.least(capacity, level * F.col("weight"))
            )
        level = next_level


def _round_dependently(fractional_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Run each source's tree reduction level by level and return the units that are rounded up."""
    width = F.ceil(F.col("width") / mixture.fan_in)
    node = F.pmod(F.xxhash64(F.lit(mixture.seed), "unit"), width)
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
    levels = []
    while not levels or levels[-1].metrics["undecided"]:
        draw = (
            F.xxhash64(F.lit(mixture.seed), F.lit(len(levels)), "unit") / 2.0**64 + 0.5
        )
        allocations_df = fractional_df.withColumns(
            {"width": width, "node": node, "draw": draw}
        )
        partitioned_df = allocations_df.select(*_Allocation._fields).repartition(
            "tree", "node"
        )
        # Sort largest first so each node's remaining fractional document tends to be small.
        sorted_df = partitioned_df.sortWithinPartitions(
            "tree", "node", F.desc("size"), "unit"
        )
        levels.append(
            store(
                _round_nodes(sorted_df), "shares", undecided=F.count_if(is_fractional)
            )
        )
        fractional_df = levels[-1].frame.where(is_fractional)
        node = F.col("node") % width
    all_levels_df = reduce(DataFrame.union, (level.frame for level in levels))
    return all_levels_df.where(F.col("mass") >= F.col("size")).select("unit")


def _round_nodes(allocations_df: DataFrame) -> DataFrame:
    schema = to_arrow_schema(allocations_df.schema)

    def round_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Allocation(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        nodes = groupby(rows, lambda allocation: (allocation.tree, allocation.node))
        rounded = (allocation for _, node in nodes for allocation in _round_node(node))
        while chunk := list(islice(rounded, _ROWS_PER_BLOCK)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=schema
            )

    return allocations_df.mapInArrow(round_partition, allocations_df.schema)


def _round_node(allocations: Iterator[_Allocation]) -> Iterator[_Allocation]:
    """Round and yield a node's allocations. The last may stay fractional, except at the root."""
    carry = next(allocations)
    for allocation in allocations:
        rounded, carry = _pivot(carry, allocation)
        yield rounded
    if carry.width == 1:
        carry = carry._replace(mass=float(carry.size * (2 * carry.mass >= carry.size)))
    yield carry


def _pivot(first: _Allocation, second: _Allocation) -> tuple[_Allocation, _Allocation]:
    """Transfer as much mass as possible in a random direction and return (rounded, remainder)."""
    to_first = min(first.size - first.mass, second.mass)
    to_second = min(second.size - second.mass, first.mass)
    first_receives = second.draw * (to_first + to_second) < to_second
    receiver, donor = (first, second) if first_receives else (second, first)
    mass = receiver.mass + donor.mass
    if mass >= receiver.size:
        return receiver._replace(mass=float(receiver.size)), donor._replace(
            mass=mass - receiver.size
        )
    return donor._replace(mass=0.0), receiver._replace(mass=mass)


def _replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, indexed from 0, in blocks to avoid one large array."""
    last_index = F.col(count_col).cast("long") - 1
    block_start = F.col("block")
    blocks = F.sequence(F.lit(0), last_index, F.lit(_ROWS_PER_BLOCK))
    indices = F.sequence(
        block_start, F.least(block_start + _ROWS_PER_BLOCK - 1, last_index)
    )
    return df.withColumn("block", F.explode(blocks)).withColumn(
        index_col, F.explode(indices)
    )
