"""Tests that queries match their SQL definitions on sample, edge-case and empty tables."""

import inspect
import pkgutil
from importlib import import_module

import pyarrow as pa
import pytest

from rowgate import jobs, streaming
from rowgate.definitions import get_sql_definition
from tests.comparison import assert_same_rows, run_sql

QUERIES = [
    function
    for package in (jobs, streaming)
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    if module_info.name.endswith(".queries")
    for name, function in inspect.getmembers(
        import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name and not name.startswith("_")
]
QUERIES_WITH_SQL = {
    query.__name__: query for query in QUERIES if get_sql_definition(query)
}
SIZE_DEPENDENT_QUERIES = [
    "discard_backlog",
    "duplicate_persons",
    "erase_departed_persons",
    "file_quality_gate",
    "infer_feed_schemas",
    "manager_cascade",
    "mend_from_history",
    "office_history",
    "office_reference_check",
    "office_tree_rollup",
    "publish_changes_only",
    "republish_missing_events",
    "resent_files",
    "retry_chains",
    "schema_drift",
]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, request, name, tables):
    query = QUERIES_WITH_SQL[name]
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, get_sql_definition(query))
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_sql_definition(spark, awkward_dir, as_if_huge, name):
    query = QUERIES_WITH_SQL[name]
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, get_sql_definition(query))
    )


@pytest.mark.parametrize("ids", [[0], [0, 1, 1], [0, 2], [0, None]])
def test_comparison_detects_missing_duplicate_and_changed_rows(spark, ids):
    with pytest.raises(AssertionError):
        assert_same_rows(spark.range(2), pa.table({"id": ids}))
