"""Tests for the side outputs that jobs write to storage and for rerun behavior."""

import json
from collections import Counter
from datetime import date, datetime
from itertools import permutations

import pytest

from rowgate import OverlappingPaths, not_null, rejected
from rowgate.jobs.delivery.queries import (
    consume_topic_once,
    publish_changes_only,
    republish_missing_events,
)
from rowgate.jobs.discards.queries import mend_from_history, replay_corrections
from rowgate.jobs.discards.storing import revalidate, write_discards
from rowgate.jobs.feeds.files import measure_overlap
from rowgate.jobs.intake.incremental import IncrementalIntake
from rowgate.jobs.intake.queries import declared_schema_intake, file_quality_gate
from rowgate.jobs.persons.accepted_table import backfill, rebuild
from rowgate.jobs.persons.current import CurrentPersons
from rowgate.jobs.persons.queries import erase_departed_persons, upsert_current_persons
from rowgate.person_feed import INTAKE_RULES
from rowgate.plans.storage import Storage
from rowgate.sources.brokers import read_published
from rowgate.sources.tables import read_events
from tests.comparison import assert_same_rows, to_multiset, run_sql
from tests.made_up import (
    make_event,
    make_file_rows,
    frame,
    read_sorted_lines,
    write_tables,
)

GOOD = '{"age":30,"office":"A"}'
BAD = '{"office":""}'
MINUTES_PER_DAY = 24 * 60


def read_stored_records(directory):
    return [json.loads(line) for line in read_sorted_lines(directory)]


def snapshot_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def read_person_topic(storage, schema):
    return read_published(storage.spark, storage.broker(), ["person"], schema).drop(
        "topic"
    )


def test_quality_gate_quarantines_whole_file_only_above_25_percent_rejects(
    spark, storage, tmp_path
):
    lines = make_file_rows(1, [GOOD] * 3 + [BAD, ""]) + make_file_rows(
        2, [GOOD] * 2 + [BAD]
    )
    file_quality_gate(spark, write_tables(tmp_path, person_lines=lines), storage.root)
    assert to_multiset(read_person_topic(storage, "file_id bigint")) == {(1,): 3}
    assert [record["file_id"] for record in read_stored_records(tmp_path / "held")] == [
        2,
        2,
        2,
    ]
    [discard] = read_stored_records(tmp_path / "discards")
    assert (discard["file_id"], len(discard["failed_validations"])) == (1, 2)


def test_quality_gate_preserves_original_payloads(spark, storage, tmp_path):
    record = {"age": 30, "office": "A", "new_key": {"Mixed": [1.0, "two", None]}}
    lines = make_file_rows(1, [json.dumps(record) + " "] * 3 + ["not json"])
    file_quality_gate(spark, write_tables(tmp_path, person_lines=lines), storage.root)
    messages = storage.broker().read(spark, ["person"]).collect()
    assert [json.loads(row.value).items() >= record.items() for row in messages] == [
        True
    ] * 3
    assert [
        discard["_corrupt_record"]
        for discard in read_stored_records(tmp_path / "discards")
    ] == ["not json"]


def test_declared_schema_quarantines_nonconforming_records_with_raw_line(
    spark, storage, tmp_path
):
    outcome_by_line = {'{"age":"30"}': "mistyped", '{"age":': "malformed"}
    lines = make_file_rows(1, [GOOD, BAD, *outcome_by_line])
    declared_schema_intake(
        spark, write_tables(tmp_path, person_lines=lines), storage.root
    )
    assert list(to_multiset(spark.read.parquet(storage.locate("accepted")))) == [
        (1, 1, None, 30, "A")
    ]
    assert [
        len(record["failed_validations"])
        for record in read_stored_records(tmp_path / "discards")
    ] == [2]
    assert {
        row["line"]: row["outcome"]
        for row in read_stored_records(tmp_path / "quarantine")
    } == outcome_by_line


def test_invalid_messages_are_quarantined_once_with_partition_and_offset(
    spark, storage, awkward_dir
):
    consume_topic_once(spark, awkward_dir, storage.root)
    quarantined_df = storage.read_back(
        "quarantine", "topic string, partition_no long, offset_no long"
    )
    valid_count = (
        spark.read.parquet(storage.locate("events")).groupBy().sum("copies").first()[0]
    )
    assert set(to_multiset(quarantined_df).values()) == {1}
    messages = run_sql(awkward_dir, "SELECT DISTINCT * FROM topic_messages")
    assert quarantined_df.count() + valid_count == len(messages)


def test_published_changes_match_reported_changes(spark, storage, awkward_dir):
    changes_df = publish_changes_only(spark, awkward_dir, storage.root)
    assert_same_rows(read_person_topic(storage, changes_df.schema.toDDL()), changes_df)


def test_replay_publishes_recovered_discards_and_stores_unrecovered(
    spark, storage, awkward_dir
):
    outcomes_df = replay_corrections(spark, awkward_dir, storage.root)
    recovered_df = outcomes_df.filter("outcome = 'recovered'").drop("outcome")
    rejected_df = outcomes_df.filter("outcome <> 'recovered'").drop("outcome")
    assert_same_rows(
        read_person_topic(storage, recovered_df.schema.toDDL()), recovered_df
    )
    assert_same_rows(
        storage.read_back("still_rejected", rejected_df.schema), rejected_df
    )


def test_recovered_discards_round_trip_unchanged(spark, storage, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    write_discards(events_df, INTAKE_RULES, storage, ["discards"])
    revalidate(storage, "discards", events_df.schema, [], "recovered", "rest")
    # Exclude both timestamp columns because JSON output only has millisecond precision.
    columns = events_df.drop("received_at", "event_time").columns
    recovered_df = storage.read_back("recovered", events_df.schema).select(columns)
    assert_same_rows(recovered_df, rejected(events_df, INTAKE_RULES).select(columns))
    with pytest.raises(OverlappingPaths):
        revalidate(storage, "discards", events_df.schema, [], "recovered", "discards")


@pytest.mark.parametrize("last_write", ["accepted", "discards", "handled_files"])
def test_incremental_run_recovers_from_failure_after_any_write(
    spark, storage, last_write
):
    class FailingIntake(IncrementalIntake):
        def write_part(self, name, run_no, df):
            super().write_part(name, run_no, df)
            if name == last_write:
                raise InterruptedError

    def read_committed_records():
        return to_multiset(intake.records().select("run_no", "file_id", "outcome"))

    intake = IncrementalIntake(storage)
    initial_lines = make_file_rows(5, [GOOD, GOOD, BAD])
    all_lines_df = frame(
        spark,
        "person_lines",
        initial_lines + make_file_rows(1, [GOOD]) + make_file_rows(9, [BAD]),
    )
    intake.run(1, frame(spark, "person_lines", initial_lines))
    first_run_records = Counter({(1, 5, "accepted"): 2, (1, 5, "rejected"): 1})
    with pytest.raises(InterruptedError):
        FailingIntake(storage).run(2, all_lines_df)
    assert read_committed_records() == first_run_records
    assert intake.run(2, all_lines_df) == 2
    assert read_committed_records() == first_run_records + Counter(
        [(2, 1, "accepted"), (2, 9, "rejected")]
    )


def test_incremental_run_without_new_files_is_noop(spark, storage, tmp_path):
    intake = IncrementalIntake(storage)
    lines = make_file_rows(1, [GOOD]) + make_file_rows(2, [""])
    assert intake.run(1, frame(spark, "person_lines", lines)) == 2
    original_mtimes = snapshot_mtimes(tmp_path)
    assert [
        intake.run(run_no, frame(spark, "person_lines", lines)) for run_no in (1, 2)
    ] == [0, 0]
    with pytest.raises(ValueError, match="new run number"):
        intake.run(1, frame(spark, "person_lines", make_file_rows(3, [GOOD])))
    assert snapshot_mtimes(tmp_path) == original_mtimes


def test_backfill_clears_stale_partitions_only_within_date_range(spark, tmp_path):
    rows = [
        make_event(n, n * MINUTES_PER_DAY, office=office)
        for n, office in enumerate([None, None, "A", None])
    ]
    events_df = frame(spark, "person_events", rows)
    table_path = str(tmp_path)
    rebuild(events_df, INTAKE_RULES, table_path, datetime(2025, 4, 1))
    original_mtimes = snapshot_mtimes(tmp_path / "day=2025-03-01") | snapshot_mtimes(
        tmp_path / "day=2025-03-04"
    )
    date_range = date(2025, 3, 2), date(2025, 3, 3)
    for _ in range(2):
        backfill(
            events_df,
            [not_null("office")],
            table_path,
            *date_range,
            datetime(2025, 4, 2),
        )
        load_times = sorted(
            to_multiset(
                spark.read.parquet(table_path).select("event_id", "dt")
            ).elements()
        )
        assert [(event_id, dt.day) for event_id, dt in load_times] == [
            (0, 1),
            (2, 2),
            (3, 1),
        ]
    assert original_mtimes.items() <= snapshot_mtimes(tmp_path).items()


def test_current_persons_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [make_event(1, 0, person_id=1), make_event(2, 5, person_id=2, name="old")],
        [
            make_event(3, 9, person_id=1, op="delete"),
            make_event(4, 5, person_id=2),
            make_event(5, 9, person_id=2, age=None),
        ],
    ]
    for attempt, (first, second) in enumerate(permutations(batches)):
        persons = CurrentPersons(Storage(spark, f"{tmp_path}/{attempt}"))
        for batch_no, rows in [(2, first), (1, second), (3, first), (1, second)]:
            persons.absorb(batch_no, frame(spark, "person_events", rows))
        assert to_multiset(persons.read().select("person_id", "event_id", "name")) == {
            (2, 4, None): 1
        }
        assert {
            record["event_id"]
            for record in read_stored_records(tmp_path / f"{attempt}/discards")
        } == {5}


def test_second_upsert_to_same_root_applies_new_events(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("root"))
    for events in (
        [make_event(1, person_id=1)],
        [make_event(2, 1, person_id=1), make_event(3, person_id=2)],
    ):
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), person_events=events)
        persons_df = upsert_current_persons(spark, data_dir, root)
    assert dict(persons_df.select("person_id", "event_id").collect()) == {1: 2, 2: 3}


def test_republish_is_idempotent(spark, storage, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"), person_events=[make_event(1)] * 2
    )
    published_dfs = [
        republish_missing_events(spark, data_dir, storage.root) for _ in range(2)
    ]
    assert [df.count() for df in published_dfs] == [1, 0]
    assert storage.broker().read(spark, ["person"]).count() == 1


def test_discards_are_imputed_only_from_valid_historical_values(spark, tmp_path):
    events = [
        make_event(1, 0, person_id=1, age=40, office="A"),
        make_event(2, 1, person_id=1, age=41, office=None),
        make_event(3, 2, person_id=1, age=999, office=" "),
        make_event(4, 3, person_id=1, age=None, office=""),
        make_event(5, 0, person_id=2, age=1, office="A"),
        make_event(6, 1, person_id=2, age=None),
    ]
    data_dir = write_tables(tmp_path, person_events=events, offices=[{"office": "A"}])
    assert to_multiset(mend_from_history(spark, data_dir)) == {(4, 1, 41, "A", 2, 1): 1}


def test_measure_overlap_reports_every_file_and_counts_all_lines(spark):
    lines = [
        *make_file_rows(1, [GOOD, ""]),
        *make_file_rows(2, [GOOD, GOOD, GOOD, BAD]),
        *make_file_rows(3, ["", " "]),
    ]
    actual = sorted(to_multiset(measure_overlap(frame(spark, "person_lines", lines))))
    assert actual == [(1, 2, 1, 0, 0.0), (2, 4, 0, 3, 0.75), (3, 2, 2, 0, 0.0)]


def test_erasure_purges_old_versions_and_preserves_unrelated_rows(
    spark, tmp_path, tmp_path_factory
):
    events = [
        make_event(1, person_id=7),
        make_event(2, 1, person_id=7, op="delete"),
        make_event(3, person_id=8),
    ]
    lines = make_file_rows(
        1, ['[{"person_id":7},{"person_id":"7","x":1.50}]', '{"person_id":7']
    )
    tables_dir = tmp_path_factory.mktemp("tables")
    data_dir = write_tables(tables_dir, person_events=events, person_lines=lines)
    erase_departed_persons(spark, data_dir, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 4
    retained_df = spark.read.parquet(f"{tmp_path}/person_events")
    assert_same_rows(retained_df, read_events(spark, data_dir).filter("event_id = 3"))
    records = spark.read.parquet(f"{tmp_path}/person_lines").collect()
    assert {row.record for row in records} == {
        '{"person_id":"7","x":1.50}',
        '{"person_id":7',
    }
