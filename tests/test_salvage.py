"""Tests for salvaging deliberately corrupted JSON lines, against a brute-force substring search."""

import json

from rowgate.jobs.discards.salvage import salvage_and_publish
from tests.brute_force import parse_records
from tests.made_up import EDGE_CASE_LINES, make_file_rows, frame

VALID_JSON_LINE = (
    '[{"name":"a,}","age":31,"office":"A"}, '
    '{"office":"B","age":"4","tags":[1,{"x":2}] ,"name":"b"}]'
)


def reference_salvage(line):
    while remaining := line.lstrip(" \t,[]"):
        end_offsets = range(1, len(remaining) + 1)
        record_ends = [end for end in end_offsets if parse_records(remaining[:end])]
        if not record_ends:
            repaired = [
                parse_records(remaining[:end] + "}")
                for end in end_offsets
                if remaining.startswith(",", end)
            ]
            yield from [(records[0], True) for records in repaired if records][-1:]
            return
        yield parse_records(remaining[: record_ends[0]])[0], False
        line = remaining[record_ends[0] :]


def expected_outcome(record, is_partial):
    if is_partial and not {"age", "office"} <= record.keys():
        return "incomplete"
    return (
        "rejected"
        if record.get("office") == "" or record.get("age") is None
        else "recovered"
    )


def test_salvages_all_intact_records_and_publishes_valid_ones(spark, storage):
    lines = [*EDGE_CASE_LINES, "{ ,", '{"age":null,"office":"",']
    lines += [VALID_JSON_LINE[:end] for end in range(len(VALID_JSON_LINE))]
    expected, recovered = [], []
    for line_no, line in enumerate(lines, start=1):
        salvaged = (
            list(reference_salvage(line)) if parse_records(line) is None else None
        )
        expected += [(line_no, 0, None, "lost")] * (salvaged == [])
        for record_no, (record, is_partial) in enumerate(salvaged or [], start=1):
            expected.append(
                (
                    line_no,
                    record_no,
                    record.get("name"),
                    expected_outcome(record, is_partial),
                )
            )
            recovered += [json.dumps(record)] * ("recovered" in expected[-1])

    result_df = salvage_and_publish(
        frame(spark, "person_lines", make_file_rows(1, lines)), storage.broker()
    )
    assert (
        sorted(result_df.select("line_no", "record_no", "name", "outcome").collect())
        == expected
    )
    published = storage.broker().read(spark, ["person"]).collect()
    assert sorted(json.dumps(json.loads(row.value)) for row in published) == sorted(
        recovered
    )
