"""Tests for validation rules, the accepted/rejected split, and added fields."""

from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate import (
    AddedField,
    FieldError,
    Rule,
    SpecError,
    accepted,
    add_fields,
    annotate,
    not_empty,
    not_null,
    rejected,
    split,
    stamp,
)
from rowgate.functions.rules import FAILURES, FAILURES_TYPE, parse_rule_entry
from rowgate.jobs.rules.queries import add_run_time_fields
from rowgate.jobs.rules.rule_sets import count_failures, load_rule_catalog
from rowgate.session import default_settings, create_small_dataframe
from rowgate.sources.tables import read_events, read_table
from tests.comparison import to_multiset
from tests.made_up import write_file

NULL = "Field cannot be null"
EMPTY = "Field cannot be empty"


def reasons(df, *rules):
    return [
        [tuple(failure) for failure in row[FAILURES]]
        for row in annotate(df, rules).collect()
    ]


def test_not_empty_rejects_only_empty_string_and_not_null_only_null(spark):
    df = create_small_dataframe(spark, [("",), (" ",), (None,), ("x",)], "s string")
    assert reasons(df, not_empty("s")) == [[("s", EMPTY)], [], [], []]
    assert reasons(df, not_null("s")) == [[], [], [("s", NULL)], []]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_booleans_and_dates_are_never_empty(spark, ansi):
    with default_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.sql(
            "SELECT 0 n, double('NaN') f, false b, date'2025-03-01' d, x'' bytes"
        )
        rules = [rule(name) for name in df.columns for rule in (not_empty, not_null)]
        assert reasons(df, *rules) == [[("bytes", EMPTY)]]


def test_variant_columns_are_validated_by_underlying_value(spark):
    json_df = create_small_dataframe(
        spark, [('""',), ("null",), (None,), ("0",), ("[]",)], "text string"
    )
    df = json_df.selectExpr("parse_json(text) AS v")
    expected = [[("v", EMPTY)], [("v", NULL)], [("v", NULL)], [], []]
    assert reasons(df, not_empty("v"), not_null("v")) == expected


@pytest.mark.parametrize(
    "rule",
    [
        not_empty("list"),
        not_empty("pair"),
        not_null("gone"),
        not_null("n.x"),
        not_null("n."),
    ],
)
def test_missing_fields_and_unsupported_types_raise_field_error(spark, rule):
    with pytest.raises(FieldError):
        annotate(spark.sql("SELECT 1 n, array(1) list, struct(1 a) pair"), [rule])


def test_field_paths_are_case_insensitive_and_propagate_parent_nulls(spark):
    homes = [(None,), ({"city": None},), ({"city": "Aldea"},)]
    df = create_small_dataframe(spark, homes, "home struct<city:string>")
    assert reasons(df, not_null("HOME.City")) == [[("HOME.City", NULL)]] * 2 + [[]]


def test_field_paths_support_quoted_dots_and_arrays_of_structs(spark):
    df = spark.sql("SELECT '' `a.b`, cast(NULL AS array<struct<seats:int>>) rooms")
    expected = [[("`a.b`", EMPTY), ("rooms.seats", NULL)]]
    assert reasons(df, not_empty("`a.b`"), not_null("rooms.seats")) == expected


def test_column_resolution_prefers_exact_case_match(spark):
    df = spark.sql("SELECT '' Office, 'A' office")
    assert rejected(df, [not_empty("Office")]).count() == 1
    assert rejected(df, [not_empty("office"), not_empty("OFFICE")]).count() == 0


def test_rules_are_deduplicated_within_but_not_across_entries(spark):
    rules = [
        *parse_rule_entry("b", ["notNull", "notNull"]),
        not_null("a"),
        not_null("b"),
    ]
    df = create_small_dataframe(spark, [(None, None)], "a string, b string")
    assert reasons(df, *rules) == [[("b", NULL), ("a", NULL), ("b", NULL)]]


def test_unknown_rule_names_warn_by_default_and_raise_in_strict_mode(caplog):
    assert parse_rule_entry("age", ["notnull"]) == []
    assert "notnull" in caplog.text
    with pytest.raises(SpecError, match="notnull"):
        parse_rule_entry("age", ["notnull"], strict=True)


def test_all_rows_are_accepted_without_rules(spark):
    result = split(spark.range(3), [])
    assert (result.accepted.count(), result.rejected.count()) == (3, 0)
    assert result.rejected.dtypes == [("id", "bigint"), (FAILURES, FAILURES_TYPE)]


def test_revalidating_rejected_rows_clears_previous_failures(spark):
    rejected_df = stamp(
        rejected(
            create_small_dataframe(spark, [("", None)], "a string, b int"),
            [not_empty("a")],
        )
    )
    revalidated_df = rejected(rejected_df, [not_null("b")])
    assert revalidated_df.columns == ["a", "b", FAILURES, "dt"]
    assert [tuple(failure) for failure in revalidated_df.first()[FAILURES]] == [
        ("b", NULL)
    ]
    assert accepted(rejected_df, []).columns == ["a", "b", "dt"]


def test_failure_order_is_preserved_with_hundreds_of_rules(spark):
    names = [f"c{i}" for i in range(300)]
    df = create_small_dataframe(
        spark, [(None,) * 300], ", ".join(f"{name} int" for name in names)
    )
    failures = rejected(df, [not_null(name) for name in names]).first()[FAILURES]
    assert [failure.field for failure in failures] == names


@pytest.mark.parametrize(
    ("rule", "passing"), [(not_empty("office"), 4), (not_null("age"), 2)]
)
def test_split_preserves_malformed_json_records_with_filter_pushdown(
    spark, tmp_path, rule, passing
):
    # The last three lines are intentionally malformed.
    write_file(
        tmp_path / "lines.json",
        '{"office":"A","age":1,"name":"ok"}',
        '{"office":"","age":2,"name":"empty"}',
        '{"office":"A","age":3,"name":oops}',
        '{"office":"","age":4,"name":"cut',
        "{broken",
    )
    pushdown_session = spark.newSession()
    pushdown_session.conf.set("spark.sql.json.filterPushdown.enabled", "true")
    result = split(pushdown_session.read.json(str(tmp_path)), [rule])
    assert [len(df.collect()) for df in result] == [passing, 5 - passing]


texts = st.sampled_from([None, "", " ", "x"])
row_strategy = st.tuples(texts, texts, st.sampled_from([None, 0]))
rule_strategy = st.builds(
    Rule, st.sampled_from("abn"), st.sampled_from(["notNull", "notEmpty"])
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(row_strategy), st.lists(rule_strategy, max_size=4))
def test_split_preserves_all_rows_and_records_rejection_reasons(spark, values, rules):
    df = create_small_dataframe(spark, values, "a string, b string, n int")
    result = split(df, rules)
    assert to_multiset(result.accepted) + to_multiset(
        result.rejected.drop(FAILURES)
    ) == to_multiset(df)
    assert all(row[FAILURES] for row in result.rejected.collect())
    assert rejected(result.accepted, rules).isEmpty()


def test_added_fields_replace_in_place_ignoring_case_and_are_always_top_level(spark):
    fields = [AddedField("Dt"), AddedField("a.b"), AddedField("dt")]
    df = add_fields(spark.sql("SELECT 1 a, 2 DT, 3 z"), fields, datetime(2025, 4, 1))
    assert df.columns == ["a", "dt", "z", "a.b"]
    assert list(to_multiset(df)) == [(1, datetime(2025, 4, 1), 3, datetime(2025, 4, 1))]


def test_added_field_with_unknown_function_raises_spec_error():
    with pytest.raises(SpecError, match="next_monday"):
        AddedField("dt", "next_monday")


def test_run_timestamp_is_constant_across_rows_fields_and_actions(spark, awkward_dir):
    start_time = datetime.now(UTC)
    result_df = add_run_time_fields(spark, awkward_dir)
    timestamps_df = result_df.select("received_at", "dt")
    [(received_at, dt)] = to_multiset(timestamps_df) + to_multiset(timestamps_df)
    assert received_at == dt
    assert start_time <= dt.replace(tzinfo=UTC) <= datetime.now(UTC)
    unchanged_cols = ["event_id", "name", "age", "office"]
    assert to_multiset(result_df.select(unchanged_cols)) == to_multiset(
        read_events(spark, awkward_dir).select(unchanged_cols)
    )


def test_invalid_rule_sets_are_reported_with_their_cause(spark, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    catalog = load_rule_catalog(
        read_table(spark, awkward_dir, "field_rules"), events_df.schema
    )
    assert catalog.sets.keys() == {"nested", "twice"}
    assert catalog.refused.keys() == {"unfit", "unknown", "nameless"}
    assert "name.first" in catalog.refused["unknown"]
    counts_df = count_failures(events_df.limit(0), catalog).select(
        "failed", "only_failure", "failure_rate"
    )
    assert to_multiset(counts_df) == {(0, 0, None): 8}
