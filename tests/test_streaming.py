"""Tests that streaming matches batch results regardless of row order, batch boundaries or crashes."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowgate.definitions import get_sql_definition
from rowgate.errors import SpecError
from rowgate.plans.spec import load_flows
from rowgate.session import BATCH_BYTES_SETTING, default_settings
from rowgate.sources.tables import TABLE_COLUMNS, read_table
from rowgate.streaming import queries
from rowgate.streaming.activity import RejectBurstDetector, InactiveSenderDetector
from rowgate.streaming.counters import HourlyRejectRates, OfficeHeadcount
from rowgate.streaming.flows import FlowStream
from rowgate.streaming.matching import CorrectionMatcher
from rowgate.streaming.routing import DeduplicatingPublisher, DeadLetterRouter
from tests import specs
from tests.comparison import assert_same_rows, to_multiset, run_sql
from tests.made_up import (
    START,
    generate_edge_case_tables,
    make_event,
    read_sorted_lines,
    table,
    write_file,
)

HOUR, DAY = 60, 24 * 60


class StreamingJobHarness:
    """Writes rows to a streaming job's input directories and runs it until all input is processed."""

    def __init__(self, job, base_dir, *table_names):
        self.job = job
        self.folders = {name: base_dir / "feed" / name for name in table_names}
        for input_dir in self.folders.values():
            input_dir.mkdir(parents=True)

    def deliver(self, *rows_per_table):
        for (name, input_dir), rows in zip(
            self.folders.items(), rows_per_table, strict=True
        ):
            pq.write_table(
                table(name, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        self.run()

    def run(self):
        reader = self.job.storage.spark.readStream
        streams = [
            reader.schema(TABLE_COLUMNS[name]).parquet(str(path))
            for name, path in self.folders.items()
        ]
        self.job.start(*streams).awaitTermination()

    def deliver_awkward_tables(self):
        """Process shuffled edge-case rows in three batches; the second fails after writing and is retried."""
        rng = random.Random(1)
        tables = generate_edge_case_tables(seed=1)
        shuffled = [
            rng.sample(tables[name], len(tables[name])) for name in self.folders
        ]
        process_batch = self.job.absorb

        def process_batch_then_fail(batch_df, batch_no):
            process_batch(batch_df, batch_no)
            raise InterruptedError

        self.deliver(*(rows[0::3] for rows in shuffled))
        self.job.absorb = process_batch_then_fail
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            self.deliver(*(rows[1::3] for rows in shuffled))
        self.job.absorb = process_batch
        self.deliver(*(rows[2::3] for rows in shuffled))


@pytest.fixture
def expected(awkward_dir):
    return lambda query: run_sql(awkward_dir, get_sql_definition(query))


def test_dead_letter_router_matches_batch(storage, tmp_path, expected):
    job = DeadLetterRouter(storage, storage.broker())
    StreamingJobHarness(job, tmp_path, "topic_messages").deliver_awkward_tables()
    assert_same_rows(job.routed(), expected(queries.stream_topic_source))


def test_deduplicating_publisher_matches_batch(storage, tmp_path, expected):
    job = DeduplicatingPublisher(storage, storage.broker())
    expected_table = expected(queries.stream_publish_once)
    StreamingJobHarness(job, tmp_path, "person_events").deliver_awkward_tables()
    routed_df = job.routed("event_id bigint, name string, age int, office string")
    assert_same_rows(routed_df.select(expected_table.schema.names), expected_table)


def test_hourly_reject_rates_match_batch(storage, tmp_path, expected):
    job = HourlyRejectRates(storage)
    expected_table = expected(queries.stream_hourly_reject_rates)
    StreamingJobHarness(job, tmp_path, "person_events").deliver_awkward_tables()
    assert_same_rows(job.rates(), expected_table)
    excluded_ids = [
        json.loads(line)["event_id"]
        for line in read_sorted_lines(tmp_path / "set_aside")
    ]
    assert (
        len(excluded_ids)
        == len(set(excluded_ids))
        == 600 - sum(expected_table["events"].to_pylist())
    )


def test_office_headcount_matches_batch(
    spark, storage, tmp_path, awkward_dir, expected
):
    job = OfficeHeadcount(storage)
    offices_df = read_table(spark, awkward_dir, "offices")
    StreamingJobHarness(job, tmp_path, "person_events").deliver_awkward_tables()
    assert_same_rows(
        job.headcounts(offices_df), expected(queries.stream_office_headcount)
    )


@pytest.mark.parametrize("horizon", [None, "60 days"])
def test_correction_matcher_matches_batch(storage, tmp_path, expected, horizon):
    job = CorrectionMatcher(storage, horizon=horizon)
    StreamingJobHarness(
        job, tmp_path, "person_events", "corrections"
    ).deliver_awkward_tables()
    assert_same_rows(job.matches(), expected(queries.stream_match_corrections))


def test_discards_are_deduplicated_and_matched_regardless_of_arrival_order(
    spark, storage, tmp_path
):
    def make_correction(correction_id, event_id):
        return {
            "correction_id": correction_id,
            "event_id": event_id,
            "submitted_at": START,
        }

    job = CorrectionMatcher(storage)
    harness = StreamingJobHarness(job, tmp_path, "person_events", "corrections")
    harness.deliver([make_event(1, age=None)] * 3, [make_correction(10, 2)])
    harness.deliver(
        [make_event(1, age=None), make_event(2, age=None)],
        [make_correction(11, 1), make_correction(12, 2)],
    )
    assert sorted(to_multiset(job.matches().select("correction_id")).elements()) == [
        (10,),
        (11,),
        (12,),
    ]
    assert spark.read.parquet(job.folder("discards")).count() == 2


def test_office_change_writes_deltas_only_for_affected_offices(
    spark, storage, tmp_path
):
    harness = StreamingJobHarness(OfficeHeadcount(storage), tmp_path, "person_events")
    harness.deliver(
        [make_event(n, person_id=n, office=f"O{n % 20}") for n in range(200)]
    )
    harness.deliver(
        [make_event(900, 5, person_id=0, office="O1"), make_event(901, -5, person_id=2)]
    )
    deltas_df = spark.read.parquet(f"{tmp_path}/headcounts/part-1-*").select(
        "office", "persons"
    )
    assert dict(deltas_df.collect()) == {"O0": -1, "O1": 1}


def test_headcount_tracks_individual_persons_with_few_state_updates(
    spark, storage, tmp_path
):
    job = OfficeHeadcount(storage)
    person_ids = range(2**60, 2**60 + 30_000)
    harness = StreamingJobHarness(job, tmp_path, "person_events")
    input_dir = harness.folders["person_events"]
    inserts = [make_event(n, person_id=n, office="A", age=30) for n in person_ids]
    pq.write_table(table("person_events", inserts), input_dir / "0.parquet")
    query = job.start(
        spark.readStream.schema(TABLE_COLUMNS["person_events"]).parquet(str(input_dir))
    )
    query.awaitTermination()
    assert 0 < query.lastProgress.stateOperators[0].numRowsUpdated < len(person_ids) / 3
    updates = [
        make_event(-n, 5, person_id=n, office="B", age=40) for n in person_ids[:100]
    ]
    deletes = [make_event(-n, 5, person_id=n, op="delete") for n in person_ids[100:150]]
    stale_updates = [
        make_event(-n, person_id=n, office="C") for n in person_ids[150:200]
    ]
    harness.deliver(updates + deletes + stale_updates + inserts[:300])
    offices_df = spark.createDataFrame([], TABLE_COLUMNS["offices"])
    assert to_multiset(job.headcounts(offices_df)) == {
        ("A", None, 29_850, 30): 1,
        ("B", None, 100, 40): 1,
    }


def test_reject_burst_detector_matches_batch(storage, tmp_path, expected):
    job = RejectBurstDetector(storage)
    StreamingJobHarness(job, tmp_path, "person_events").deliver_awkward_tables()
    assert_same_rows(job.bursts(), expected(queries.stream_reject_bursts))


def test_inactive_sender_detector_matches_batch(storage, tmp_path, expected):
    job = InactiveSenderDetector(storage)
    StreamingJobHarness(job, tmp_path, "person_events").deliver_awkward_tables()
    assert_same_rows(job.silences(), expected(queries.stream_silent_senders))


def test_inactivity_alert_opens_closes_and_is_retracted_by_late_event(
    storage, tmp_path
):
    job = InactiveSenderDetector(storage)
    harness = StreamingJobHarness(job, tmp_path, "person_events")
    harness.deliver([make_event(1, 0), make_event(2, 7 * HOUR, sender="other")])
    assert list(to_multiset(job.silences())) == [("hr", START, None)]
    harness.deliver([make_event(3, 8 * HOUR)])
    assert list(to_multiset(job.silences())) == [
        ("hr", START, START + timedelta(hours=8))
    ]
    harness.deliver([make_event(4, 6 * HOUR)])
    assert job.silences().isEmpty()


def test_late_rows_are_dropped_only_when_older_than_watermark(storage, tmp_path):
    job = DeduplicatingPublisher(storage, storage.broker(), horizon="2 days")
    harness = StreamingJobHarness(job, tmp_path, "person_events")
    harness.deliver([make_event(1, 0), make_event(2, 10 * DAY)])
    harness.deliver(
        [
            make_event(1, 0),
            make_event(2, 10 * DAY),
            make_event(3, 1 * DAY),
            make_event(4, 9 * DAY),
        ]
    )
    assert to_multiset(job.routed("event_id bigint").select("event_id")) == {
        (1,): 1,
        (2,): 1,
        (4,): 1,
    }


def test_restart_without_new_files_is_noop(spark, awkward_dir, tmp_path):
    first_result = queries.stream_person_intake(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        queries.stream_person_intake(spark, awkward_dir, str(tmp_path)), first_result
    )


def build_flow_stream(storage, checkpoint_path, *components):
    [flow] = load_flows(specs.job(specs.flow(*components)))
    return FlowStream(storage, flow, storage.broker(), progress_path=checkpoint_path)


def test_streaming_flows_chain_from_file_source_through_topic(storage, tmp_path):
    validation_job = build_flow_stream(
        storage,
        "screen",
        specs.source("raw", "/in/*", schema="n int"),
        specs.validate("checked", "raw", n="notNull"),
        specs.to_topics("checked_ok", "clean"),
        specs.to_folders("checked_ko", "/discards"),
    )
    topic_source = specs.source("clean", "clean", "KAFKA", schema="n int")
    archive_job = build_flow_stream(
        storage, "archive", topic_source, specs.to_folders("clean", "/kept")
    )
    for file_no in (1, 2):
        write_file(tmp_path / "in" / f"{file_no}.json", f'{{"n":{file_no}}}', "{}")
        for job in (validation_job, archive_job):
            job.catch_up(job.source_lines())
    assert read_sorted_lines(tmp_path / "kept") == ['{"n":1}', '{"n":2}']
    assert len(read_sorted_lines(tmp_path / "discards")) == 2


def test_streaming_flow_batch_replay_is_idempotent(spark, storage, tmp_path):
    sinks = [specs.to_topics("raw", "t")] * 2 + [specs.to_folders("raw", "/o")]
    job = build_flow_stream(
        storage, "copy", specs.source("raw", "/in", schema="id int"), *sinks
    )
    for batch_no in (0, 0, 1):
        job.absorb(spark.range(1), batch_no)
    assert (
        job.broker.read(spark, ["t"]).count(),
        len(read_sorted_lines(tmp_path / "o")),
    ) == (4, 2)


def test_backlog_is_fully_processed_in_bounded_batches(spark, storage, tmp_path):
    components = specs.source("raw", "/in", schema="n int"), specs.to_folders(
        "raw", "/out"
    )
    job = build_flow_stream(storage, "copy", *components)
    lines = [f'{{"n":{n}}}' for n in range(3)]
    for file_no, line in enumerate(lines):
        write_file(tmp_path / "in" / f"{file_no}.json", line)
    with default_settings(spark, {BATCH_BYTES_SETTING: "10"}):
        job.catch_up(job.source_lines())
    assert read_sorted_lines(tmp_path / "out") == lines
    assert len(list((tmp_path / "out").iterdir())) == 3


def test_streaming_flow_requires_declared_schema(storage):
    with pytest.raises(SpecError, match="schema"):
        build_flow_stream(storage, "inferred", specs.source("raw", "/in"))
