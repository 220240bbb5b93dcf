"""Tests that record values are preserved from source to sink. All input lines are synthetic."""

import json

import pytest
from hypothesis import strategies as st
from rowgate.jobs.feeds.queries import infer_feed_schemas
from rowgate.session import create_small_dataframe
from rowgate.sources.inference import explode_members, kinds_for_paths
from tests.made_up import make_file_rows, frame, write_tables
from tests.specs import flow, job, source, to_folders, to_topics, validate

TIMESTAMP_FIELD_JSON = '"dt":"2025-04-01T00:00:00.000Z"'
LINE_WITH_BOM = '\N{BYTE ORDER MARK}{"age":1}'


@pytest.fixture
def feed_of(tmp_path_factory):
    def write_feed(*lines, **tables):
        rows = make_file_rows(1, lines)
        folder = tmp_path_factory.mktemp("feed")
        return write_tables(folder, person_lines=rows, office_lines=rows, **tables)

    return write_feed


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (infer_feed_schemas, 2 * 603),
    ],
)
def test_deeply_nested_records_are_not_malformed(spark, feed_of, query, rows):
    arrays = "[" * 600 + "]" * 600
    objects = '{"k":' * 600 + "1" + "}" * 600
    validation = validate("checked", "people", **{"objects.k": "notNull"})
    spec = job(
        flow(
            source("people", "/landing/people"),
            validation,
            to_topics("checked_ok", "t"),
        )
    )
    lines = f'{{"age":1,"arrays":{arrays}}}', f'{{"objects":{objects}}}'
    actual = query(
        spark, feed_of(*lines, flow_specs=[{"spec_id": 1, "spec": spec}])
    ).collect()
    assert len(actual) == rows
    assert not any(
        row.asDict().get("malformed_line") or "failed" in tuple(row) for row in actual
    )


def test_fetches_only_fields_referenced_by_rules(spark):
    lines = [
        (json.dumps({f"own{n}": 1, "Extra": {f"key{n}": n}}),) for n in range(2000)
    ]
    records_df = explode_members(
        create_small_dataframe(spark, lines, "line string"), "line"
    )
    assert kinds_for_paths(records_df, [["extra", "KEY7"]]).keys() == {
        ("Extra",),
        ("Extra", "key7"),
    }


_TEXTS = st.text('"\\{}[],: nul\té', max_size=5)
_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | _TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXTS, children, max_size=3),
    max_leaves=6,
)


def without_nulls(value):
    if isinstance(value, dict):
        return {
            key: without_nulls(item) for key, item in value.items() if item is not None
        }
    return list(map(without_nulls, value)) if isinstance(value, list) else value
