"""Window functions for keys that are too large for one task.

A window sends all rows of a key to one task. Here a hot key's rows are cut into consecutive
slices, the window runs within each slice, and one summary row per slice carries neighbours and
sums across the cuts. Results are exact. Without hot keys this is a plain window.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowgate.operators.skew import (
    SAMPLES_PER_SLICE,
    broadcast_if_small,
    lookup,
    planning_sample,
)
from rowgate.workspace import store

_SLICE = "_slice"
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SlicedWindowFunction(NamedTuple):
    """A window function in the four parts that let it run slice by slice."""

    within_slice: Callable[[WindowSpec], Column]
    summarise_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(*columns: Column | str) -> SlicedWindowFunction:
    """A struct of `columns` from the key's previous row; null on its first row."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within_slice=F.lag(value).over,
        summarise_slice=lambda position: F.max_by(value, position),
        across_slices=lambda summary, slices: F.lag(summary).over(slices),
        combine=F.coalesce,
    )


def lead_struct(*columns: Column | str) -> SlicedWindowFunction:
    """A struct of `columns` from the key's next row; null on its last row."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within_slice=F.lead(value).over,
        summarise_slice=lambda position: F.min_by(value, position),
        across_slices=lambda summary, slices: F.lead(summary).over(slices),
        combine=F.coalesce,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """The latest `value` that is not null among the key's rows up to and including this one."""
    start = Window.unboundedPreceding
    return SlicedWindowFunction(
        within_slice=lambda rows: F.last(value, True).over(rows.rowsBetween(start, 0)),
        summarise_slice=lambda position: F.max_by(
            value, F.when(value.isNotNull(), position)
        ),
        across_slices=lambda known, slices: F.last(known, True).over(
            slices.rowsBetween(start, -1)
        ),
        combine=F.coalesce,
    )


def running_sum(amount: Column) -> SlicedWindowFunction:
    """The sum of the never-null `amount` over the key's rows up to and including this one."""
    start = Window.unboundedPreceding
    return SlicedWindowFunction(
        within_slice=lambda rows: F.sum(amount).over(rows.rowsBetween(start, 0)),
        summarise_slice=lambda position: F.sum(amount),
        across_slices=lambda summary, slices: F.sum(summary).over(
            slices.rowsBetween(start, -1)
        ),
        combine=lambda own, carried: own + F.coalesce(carried, F.lit(0)),
    )


class KeyedOrder:
    """The rows of each `key`, sorted by `order`. None of these columns may be null.

    `like` is sampled once to place the cuts. It only has to be distributed like the rows that are
    annotated later, so a cheap scan will do.
    """

    def __init__(self, like: DataFrame, key: str, order: Sequence[str]) -> None:
        self._key, self._order = key, list(order)
        self._is_hot: Column | None = None
        sample = planning_sample(like.select(key, *order))
        if sample is not None:
            self._place_cuts(sample)

    def annotate(self, rows: DataFrame, **values: SlicedWindowFunction) -> DataFrame:
        """Add each of `values` as a column. `order` must be unique within a key of `rows`.

        Annotating the result again, or a filter of it, needs no further shuffle.
        """
        if self._is_hot is None:
            whole_key = Window.partitionBy(self._key).orderBy(*self._order)
            return rows.withColumns(
                {n: v.within_slice(whole_key) for n, v in values.items()}
            )

        if _SLICE not in rows.columns:
            rows = rows.withColumn(
                _SLICE, F.when(self._is_hot, self._slice_no).otherwise(0)
            )
        one_slice = Window.partitionBy(self._key, _SLICE).orderBy(*self._order)
        return (
            rows.withColumns({n: v.within_slice(one_slice) for n, v in values.items()})
            .join(self._carried(rows, values), [self._key, _SLICE], "left")
            .withColumns(
                {n: v.combine(F.col(n), F.col(f"_{n}")) for n, v in values.items()}
            )
            .drop(*(f"_{name}" for name in values))
        )

    def _carried(
        self, rows: DataFrame, values: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """What each slice of a hot key takes over from the key's other slices."""
        position = F.struct(*self._order)
        slices = Window.partitionBy(self._key).orderBy(_SLICE)
        named = {f"_{name}": value for name, value in values.items()}
        carried = (
            rows.filter(self._is_hot)
            .groupBy(self._key, _SLICE)
            .agg(*(v.summarise_slice(position).alias(n) for n, v in named.items()))
            .withColumns(
                {n: v.across_slices(F.col(n), slices) for n, v in named.items()}
            )
        )
        return broadcast_if_small(store(carried, "carried"))

    def _place_cuts(self, sample: DataFrame) -> None:
        """Cut after every slice's worth of a key's sampled rows, so that small keys stay whole."""
        place = F.struct(self._key, *self._order)
        rank = F.row_number().over(Window.partitionBy(self._key).orderBy(*self._order))
        places = F.to_json(
            F.sort_array(F.collect_set(place)), _LOSSLESS_TIMESTAMP_OPTIONS
        )
        # The sample is bounded, so this fetches at most one place for each of `MAX_SLICES`.
        hot_keys, cuts_as_json, cut_count = (
            sample.withColumn("_rank", rank)
            .filter(F.col("_rank") % SAMPLES_PER_SLICE == 0)
            .agg(F.collect_set(self._key), places, F.count("*"))
            .first()
        )
        if not hot_keys:
            return
        # Parsing folds into one constant array, in which each row's slice is found by bisection.
        cuts = F.from_json(
            F.lit(cuts_as_json), ArrayType(sample.schema), _LOSSLESS_TIMESTAMP_OPTIONS
        )
        steps = F.lit([1 << bit for bit in reversed(range(cut_count.bit_length()))])

        def advance(passed: Column, step: Column) -> Column:
            return F.when(
                F.get(cuts, passed + step - 1) < place, passed + step
            ).otherwise(passed)

        self._is_hot = F.col(self._key).isin(hot_keys)
        self._slice_no = F.aggregate(steps, F.lit(0), advance)


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return `key` and `median` of the non-null values, without holding a key's values in a task.

    An even number of values gives the mean of the middle two. `rows` should be a stored result.
    """
    values = rows.select(key, value).filter(F.col(value).isNotNull())
    counts = values.groupBy(key, value).agg(F.count("*").alias("copies"))
    ranked = KeyedOrder(values, key, [value]).annotate(
        counts, last=running_sum(F.col("copies"))
    )
    totals = values.groupBy(key).agg(F.count("*").alias("total"))
    first = F.col("last") - F.col("copies") + 1
    last = F.col("last")
    total = F.col("total")
    holds_a_middle_rank = (2 * last >= total) & (2 * first <= total + 2)
    return (
        lookup(ranked, totals, [key], spread_by=[value], how="inner", like=values)
        .filter(holds_a_middle_rank)
        .groupBy(key)
        .agg(F.avg(value).alias("median"))
    )
