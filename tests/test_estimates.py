"""Tests that estimates from sketches and samples stay within their documented error bounds."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from rowgate.jobs.discards.queries import approx_frequent_rejects
from rowgate.jobs.feeds.lines import estimate_reject_rate
from rowgate.jobs.feeds.queries import sampled_reject_rate
from rowgate.jobs.quality.queries import (
    DELAY_QUANTILES,
    KEY_FIELDS,
    approx_arrival_delay,
    approx_field_cardinality,
)
from rowgate.sources.tables import read_table
from tests.brute_force import parse_all_records
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import START, make_event, make_file_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic events with high enough cardinality to put all sketches in estimation mode."""
    rng = random.Random(8)
    base_times = [START] * 9 + [datetime(1, 1, 1)]
    events = [
        make_event(
            event_id,
            rng.randrange(3 * 24 * 60),
            sender=rng.choice(["hub"] * 9 + ["hr"]),
            event_time=rng.choice(base_times) + timedelta(microseconds=event_id),
            person_id=rng.choice([int(rng.paretovariate(0.7)), rng.randrange(10**6)]),
            name=str(rng.randrange(40_000)),
            email=rng.choice([None, "", f"{event_id}@mail.example"]),
            age=None,
        )
        for event_id in range(80_000)
    ]
    lines = make_file_rows(
        1, rng.choices(["", "[{},{}]", '{"age":1}', "broken"], k=20_000)
    )
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(
        folder, person_events=events + [events[0]] * 9000, person_lines=lines
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def unique_events(data_dir):
    columns = 'address.city AS "address.city", address.zip AS "address.zip"'
    return run_sql(
        data_dir, f"SELECT DISTINCT *, {columns} FROM person_events"
    ).to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    values = defaultdict(set)
    for row in unique_events(data_dir):
        for field in KEY_FIELDS:
            values[row["received_at"].date(), field].add(row[field])
    estimates = {
        row[:2]: row for row in approx_field_cardinality(spark, data_dir).collect()
    }
    assert estimates.keys() == values.keys()
    cumulative = defaultdict(set)
    for day, field in sorted(values):
        daily = values[day, field] - {None}
        cumulative[field] |= daily
        for estimate, exact in zip(
            estimates[day, field][2:], (daily, cumulative[field]), strict=True
        ):
            assert estimate == pytest.approx(
                len(exact), rel=0.05, abs=2 if exact else 0
            )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for row in unique_events(data_dir):
        if row["event_time"]:
            delay = row["received_at"] - row["event_time"]
            delays[row["sender"]].append(delay // timedelta(microseconds=1))
    estimates = approx_arrival_delay(spark, data_dir).collect()
    assert {row.sender: row.events for row in estimates} == {
        s: len(d) for s, d in delays.items()
    }
    for row in estimates:
        sorted_delays = sorted(delays[row.sender])
        tolerance = 0.002 * row.events + 1
        for name, quantile in DELAY_QUANTILES.items():
            min_rank = bisect.bisect_left(sorted_delays, row[name]) + 1
            max_rank = bisect.bisect(sorted_delays, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.events <= max_rank + tolerance


def test_reports_all_frequent_values_and_no_rare_values(spark, data_dir):
    rejects = [
        row
        for row in unique_events(data_dir)
        if row["office"] == "" or row["age"] is None
    ]
    fields = ("sender", "person_id", "email", "address.city")
    exact = Counter(
        (f, str(row[f])) for row in rejects for f in fields if row[f] is not None
    )
    estimates = {
        row[:2]: row[2] for row in approx_frequent_rejects(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * len(rejects)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= 0.008 * len(rejects)
        assert abs(estimate - exact[key]) <= 0.002 * len(rejects)


def test_sampled_reject_rate_is_within_five_standard_errors(spark, data_dir):
    reject_flags = defaultdict(list)
    for row in run_sql(data_dir, "FROM person_lines").to_pylist():
        records = parse_all_records([row["line"]])
        is_rejected = any(
            rec.get("office") == "" or rec.get("age") is None for rec in records
        )
        reject_flags[row["sender"]].append(is_rejected)
    estimates = sampled_reject_rate(spark, data_dir).collect()
    assert {row.sender: row.lines for row in estimates} == {
        s: len(v) for s, v in reject_flags.items()
    }
    for sender, line_count, sample_size, estimate in estimates:
        rate = sum(reject_flags[sender]) / line_count
        assert abs(sample_size - line_count / 10) <= 3 + 1.5 * math.sqrt(line_count)
        assert (estimate is None) == (sample_size == 0)
        if sample_size:
            assert abs(estimate - rate) <= 5 / sample_size + 5 * math.sqrt(
                rate * (1 - rate) / sample_size
            )
    exact = estimate_reject_rate(
        read_table(spark, data_dir, "person_lines"), fraction=1.0
    ).collect()
    assert {row[0]: row[3] for row in exact} == {
        s: sum(v) / len(v) for s, v in reject_flags.items()
    }


def test_sampling_is_independent_of_partitioning(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "person_lines")
    assert_same_rows(
        estimate_reject_rate(lines_df.repartition(7)), estimate_reject_rate(lines_df)
    )
