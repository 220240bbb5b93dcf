"""Tests for reading, writing and copying folders of JSON Lines files."""

import json

import pytest
from pyspark.sql import functions as F

from rowgate import (
    OverlappingPaths,
    ReadOptions,
    UnreadableSource,
    copy_lines,
    not_null,
    read_json_lines,
    rejected,
)
from rowgate.session import create_small_dataframe
from rowgate.sources.tables import read_table
from tests.comparison import to_multiset
from tests.made_up import EDGE_CASE_LINES, read_sorted_lines, write_file


def test_malformed_line_populates_only_corrupt_record_column(spark, tmp_path):
    write_file(
        tmp_path / "a.json",
        '{"z":1,"a":{"b":"x"}}',
        "",
        '{"z":2,"a":',
        '[{"z":3},{"z":4}]',
    )
    df = read_json_lines(spark, str(tmp_path))
    assert df.schema.toDDL() == "_corrupt_record STRING,a VARIANT,z BIGINT"
    actual = [tuple(row) for row in df.select("_corrupt_record", "z").collect()]
    assert actual == [(None, 1), ('{"z":2,"a":', None), (None, 3), (None, 4)]


@pytest.mark.parametrize(
    ("path", "found"), [("in/*", "abs"), ("/in", "abs"), ("/in/*.json", "a")]
)
def test_only_trailing_wildcard_resolves_to_folder(
    spark, storage, tmp_path, path, found
):
    for name in ("a.json", "b.txt", "sub/c.json", "_marker", ".hidden"):
        write_file(tmp_path / "in" / name, json.dumps({"file": name[0]}))
    df = read_json_lines(spark, storage.locate(path))
    assert {row.file for row in df.collect()} == set(found)


def test_partition_keys_become_columns_and_override_record_fields(spark, tmp_path):
    write_file(tmp_path / "value=7" / "a.json", '{"value":"ignored","n":1}', "not json")
    rows = read_json_lines(spark, str(tmp_path)).select("n", "value").collect()
    assert [tuple(row) for row in rows] == [(1, 7), (None, 7)]


def test_missing_and_empty_folders_are_unreadable(spark, tmp_path):
    write_file(tmp_path / "empty" / "_SUCCESS")
    for name in ("missing", "empty"):
        with pytest.raises(UnreadableSource, match=name):
            read_json_lines(spark, str(tmp_path / name))


def test_explicit_schema_drops_extra_fields_but_expected_fields_do_not(spark, tmp_path):
    write_file(tmp_path / "a.json", '{"name":"Ana","extra":1}')
    explicit_df = read_json_lines(
        spark, str(tmp_path), ReadOptions(schema="name string, age int")
    )
    assert explicit_df.first().asDict() == {
        "_corrupt_record": None,
        "name": "Ana",
        "age": None,
    }
    inferred_df = read_json_lines(
        spark, str(tmp_path), ReadOptions(expected_fields=("age", "extra"))
    )
    assert inferred_df.first().asDict() == explicit_df.first().asDict() | {"extra": 1}


def test_type_overrides_apply_only_to_listed_columns(spark, tmp_path):
    write_file(tmp_path / "a.json", '{"tags":["a"],"n":1}', '{"tags":"[1]","n":2}')
    df = read_json_lines(spark, str(tmp_path), ReadOptions(types="tags array<string>"))
    assert [row[1:] for row in df.collect()] == [(1, ["a"]), (2, None)]


@pytest.mark.parametrize("columns", ["int", "age integral"])
def test_schema_must_be_valid_ddl_column_list(spark, tmp_path, columns):
    with pytest.raises(UnreadableSource, match=columns):
        read_json_lines(spark, str(tmp_path), ReadOptions(schema=columns))


@pytest.mark.parametrize(
    "values",
    [["30", "30.5"], ["9007199254740993", "1.5"], ["12", "12.0"], ["[1]", '""']],
)
def test_mixed_type_column_is_read_as_string(spark, tmp_path, values):
    write_file(tmp_path / "a.json", *(f'{{"v":{value}}}' for value in values))
    actual = [row.v for row in read_json_lines(spark, str(tmp_path)).collect()]
    assert actual == [value.strip('"') for value in values]


def test_ignores_corrupt_record_field_in_input(spark, tmp_path):
    write_file(tmp_path / "a.json", '{"_corrupt_record":"sound","n":1}')
    assert tuple(read_json_lines(spark, str(tmp_path)).first()) == (None, 1)


def test_rules_apply_to_nested_fields_of_variant_columns(spark, tmp_path):
    write_file(
        tmp_path / "a.json",
        '{"n":1,"a":{"b":"x"}}',
        '{"n":2,"a":{"b":null}}',
        '{"n":3}',
    )
    rejected_df = rejected(read_json_lines(spark, str(tmp_path)), [not_null("A.b")])
    assert [row.n for row in rejected_df.collect()] == [2, 3]


def test_reads_and_copies_mixed_partitioned_and_unpartitioned_files(spark, tmp_path):
    for name in (
        "top.json",
        "day=1/a.json",
        "plain/b.json",
        "plain/day=2/tag=a b%2F+/c.json",
    ):
        write_file(tmp_path / "day=9" / name, json.dumps({"file": name[-6]}))
    copy_lines(spark, str(tmp_path / "day=9"), str(tmp_path / "copy"))
    expected = [("a", 1, None), ("b", None, None), ("c", 2, "a b/+"), ("p", None, None)]
    for folder in ("day=9", "copy"):
        df = read_json_lines(spark, str(tmp_path / folder))
        assert (
            sorted(to_multiset(df.select("file", "day", "tag")).elements()) == expected
        )


def test_write_omits_nulls_and_overwrites_even_when_empty(spark, storage, tmp_path):
    df = create_small_dataframe(spark, [(None, "")], "a int, s string")
    storage.write(df, ["first", "second"])
    assert read_sorted_lines(tmp_path / "second") == ['{"s":""}']
    storage.write(df.limit(0), ["first", "second"])
    assert read_sorted_lines(tmp_path) == []


def test_outputs_match_for_nondeterministic_rows_and_special_path_chars(
    spark, storage, tmp_path
):
    df = spark.range(50).select(
        F.expr("reflect('java.util.UUID', 'randomUUID')").alias("id")
    )
    storage.write(df, ["a[1]", "a[1]", "10:00", "b", "c"])
    assert len(read_sorted_lines(tmp_path / "b")) == 50
    assert (
        read_sorted_lines(tmp_path / "a[1]")
        == read_sorted_lines(tmp_path / "b")
        == read_sorted_lines(tmp_path / "c")
    )


def test_copy_overwrites_target_with_all_lines_and_preserves_source(spark, tmp_path):
    lines = [*EDGE_CASE_LINES, *EDGE_CASE_LINES, "é" * 100_000]
    write_file(tmp_path / "drop" / "part-0", *lines)
    write_file(tmp_path / "drop-copy" / "part-old", "stale")
    copy_lines(spark, str(tmp_path / "drop"), str(tmp_path / "drop-copy"))
    assert (
        read_sorted_lines(tmp_path / "drop-copy")
        == read_sorted_lines(tmp_path / "drop")
        == sorted(lines)
    )


@pytest.mark.parametrize("subfolder", ["day=2025-03-01", "year=2025/month=03"])
def test_copy_preserves_partition_folders(spark, tmp_path, subfolder):
    write_file(tmp_path / "drop" / subfolder / "part-0", "{}")
    copy_lines(spark, str(tmp_path / "drop"), str(tmp_path / "copy"))
    assert read_sorted_lines(tmp_path / "copy" / subfolder) == ["{}"]


def test_copy_includes_files_in_non_partition_subfolders(spark, tmp_path):
    write_file(tmp_path / "drop" / "a.json", "top")
    write_file(tmp_path / "drop" / "hr" / "march" / "b.json", "nested")
    copy_lines(spark, str(tmp_path / "drop"), str(tmp_path / "copy"))
    assert read_sorted_lines(tmp_path / "copy") == ["nested", "top"]


@pytest.mark.parametrize(
    "target", ["a/drop", "a/drop/", "a", "a/drop/inner", "a/x/../drop"]
)
def test_copy_rejects_overlapping_source_and_target(spark, tmp_path, target):
    write_file(tmp_path / "a" / "drop" / "part-0", "kept")
    with pytest.raises(OverlappingPaths):
        copy_lines(spark, str(tmp_path / "a" / "drop"), f"file://{tmp_path}/{target}")
    assert read_sorted_lines(tmp_path) == ["kept"]


def test_copy_from_missing_source_leaves_target_unchanged(spark, tmp_path):
    write_file(tmp_path / "input" / "part-0", "kept")
    with pytest.raises(UnreadableSource):
        copy_lines(spark, str(tmp_path / "missing"), str(tmp_path / "input"))
    assert read_sorted_lines(tmp_path) == ["kept"]
