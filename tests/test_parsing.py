"""Tests for strict parsing and schema inference, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowgate.jobs.feeds.schemas import describe_feeds, key_usage
from rowgate.operators.parsing import (
    RECORD,
    RECORD_TEXT,
    explode_records,
    is_malformed,
    is_mistyped,
    record_fields,
    with_object,
)
from rowgate.session import create_small_dataframe
from rowgate.sources.inference import MEMBERS, explode_members, top_level_kinds
from tests.brute_force import parse_records
from tests.comparison import to_multiset
from tests.made_up import EDGE_CASE_LINES, make_file_rows, frame


def lines_frame(spark, lines):
    return create_small_dataframe(spark, [(line,) for line in lines], "line string")


def corrupted_lines(count):
    """Yield synthetic JSON lines with random characters inserted, replaced or removed."""
    rng = random.Random(5)
    valid_lines = [
        '{"a":"x","b":[1.0,{"c":null}],"d":""}',
        '[{"a":"\\u00e9"}, {"b":-1e3,"a":"\\""}]',
    ]
    for _ in range(count):
        line = rng.choice(valid_lines)
        for _ in range(rng.randrange(1, 3)):
            position = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *"{}[]\",:\\ \t0.e-'/"])
            line = line[:position] + inserted + line[position + rng.randrange(2) :]
        yield line


@pytest.mark.parametrize(
    "schema",
    ["a string", "a string, b int", "a struct<x:int>, b array<int>", "a variant"],
)
def test_explode_records_matches_strict_parser(spark, schema):
    lines = [*EDGE_CASE_LINES, *corrupted_lines(4000)]
    expected = Counter()
    for line in lines:
        records = parse_records(line)
        expected.update(
            [(line, True)] if records is None else [(line, False)] * len(records)
        )
    parsed_df = explode_records(lines_frame(spark, lines), "line", schema)
    assert to_multiset(parsed_df.select("line", is_malformed())) == expected


def test_key_usage_counts_only_well_formed_records(spark):
    lines = [
        *EDGE_CASE_LINES,
        *corrupted_lines(4000),
        '{"a":1,"a":2}',
        '{"a":{"b":1,"b":2}}',
    ]
    usage_df = key_usage(frame(spark, "person_lines", make_file_rows(1, lines)))
    expected_counts = Counter(
        key for line in lines for record in parse_records(line) or [] for key in record
    )
    assert (
        dict(usage_df.groupBy("field_name").sum("records").collect()) == expected_counts
    )


def test_schema_inference_uses_only_well_formed_lines(spark):
    lines = [*EDGE_CASE_LINES, *corrupted_lines(1500)]
    parsed_df = explode_members(lines_frame(spark, lines), "line")
    expected_keys = {
        key for line in lines for record in parse_records(line) or [] for key in record
    }
    assert top_level_kinds(lines_frame(spark, lines), "line").keys() == expected_keys
    malformed_df = parsed_df.filter(F.isnull(MEMBERS)).select(RECORD_TEXT)
    assert to_multiset(malformed_df) == Counter(
        (line,) for line in lines if parse_records(line) is None
    )


def test_type_mismatch_does_not_affect_other_fields_or_records(spark):
    ages = ["35", 5, [1, {"b": 2}], 2**31, 1.0, "", None, 7]
    line = json.dumps([{"age": age, "name": "kept"} for age in ages])
    records_df = explode_records(
        lines_frame(spark, [line]), "line", "age int, name string"
    )
    mistyped_row = (True, None, "kept")
    assert [
        tuple(row) for row in record_fields(records_df, is_mistyped()).collect()
    ] == [
        *(
            mistyped_row,
            (False, 5, "kept"),
            mistyped_row,
            mistyped_row,
            mistyped_row,
            mistyped_row,
        ),
        *((False, None, "kept"), (False, 7, "kept")),
    ]


@pytest.mark.parametrize("schema", ["a string", "a variant"])
def test_object_with_duplicate_keys_is_well_formed(spark, schema):
    lines_df = lines_frame(spark, ['{"a":1,"a":2}', '{"a":{"b":1,"b":2}}'])
    assert (
        record_fields(explode_records(lines_df, "line", schema)).dropna().count() == 2
    )


def test_message_must_be_single_json_object(spark):
    values = ['\r\n {"a":\n1}\n', '[{"a":1}]', '{"a":1} x', "", None]
    parsed_df = with_object(lines_frame(spark, values), "line", "a int")
    assert [row[0] for row in parsed_df.select(F.col(RECORD)["a"]).collect()] == [1] + [
        None
    ] * 4


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "-9223372036854775808", "null"], {"f": "bigint"}),
        (["1", "9223372036854775808"], {"f": "decimal"}),
        (["1", "1" + "0" * 38], {"f": "double"}),
        (["1", "2.0"], {"f": "double"}),
        (["1e2"], {"f": "double"}),
        (["1", '"2"'], {"f": "string"}),
        (["1", '""'], {"f": "bigint"}),
        (["null"], {"f": "string"}),
        (['"2025-03-01"'], {"f": "string"}),
        (["true", "false"], {"f": "boolean"}),
        (["[]", '[{"a":1},null]'], {"f": "array"}),
        (["[1]", '{"a":{"b":1}}'], {"f": "string"}),
        (
            ['{"b":1}', '{"a":"x"}', '""'],
            {"f": "struct", "f.a": "string", "f.b": "bigint"},
        ),
        (['{"b":1}', '{"B":1}'], {"f": "struct", "f.B": "bigint", "f.b": "bigint"}),
        (['{"v1.0]":1.0}'], {"f": "struct", "f.v1.0]": "double"}),
        (["{}", "{ }"], {"f": "struct"}),
        (['{"{}":"{}","":{}}'], {"f": "struct", "f.": "struct", "f.{}": "string"}),
        (
            ['{"b":1,"b":2}', '{"c":1,"c":true}'],
            {"f": "struct", "f.b": "bigint", "f.c": "string"},
        ),
    ],
)
def test_inferred_types_are_compatible_with_all_values(spark, values, expected):
    lines_df = lines_frame(spark, [f'{{"f": {value}}}' for value in values])
    assert dict(describe_feeds({"feed": lines_df}).drop("feed").collect()) == expected
