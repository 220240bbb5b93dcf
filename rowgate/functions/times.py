"""Timezone-naive timestamp arithmetic that is independent of the session time zone."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Return the naive `timestamp` as a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def period_conditions(
    time_col: str, boundaries: Sequence[datetime]
) -> Iterator[Column]:
    """Yield a condition for each period before, between and after the ascending `boundaries`."""
    for start, end in pairwise([None, *boundaries, None]):
        lower_bound = F.col(time_col) >= time_literal(start) if start else F.lit(True)
        yield (
            lower_bound & (F.col(time_col) < time_literal(end)) if end else lower_bound
        )


def micros_between(start: Column, end: Column) -> Column:
    """Return the whole microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index, from the Unix epoch, of the `width`-sized bucket containing `timestamp`."""
    micros = micros_between(time_literal(_EPOCH), timestamp)
    bucket_micros = F.lit(width // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def time_bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Return the start of the `width`-sized bucket containing `timestamp`."""
    micros = micros_between(time_literal(_EPOCH), timestamp)
    return timestamp - F.lit(MICROSECOND) * F.pmod(micros, F.lit(width // MICROSECOND))
