"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from rowgate import read_json_lines, split
from rowgate.jobs.delivery import queries as delivery
from rowgate.jobs.discards import queries as discards
from rowgate.jobs.feeds import queries as feeds
from rowgate.jobs.persons import queries as persons
from rowgate.jobs.quality import queries as quality
from rowgate.jobs.rules import queries as rules
from rowgate.person_feed import INTAKE_RULES
from rowgate.sources.brokers import to_messages
from tests.made_up import write_file


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        rules.accepted_records,
        rules.rejected_records,
        rules.validate_nested_and_typed,
        rules.validate_by_rule_sets,
        rules.add_run_time_fields,
        delivery.encode_messages,
    ],
)
def test_row_level_queries_scan_once_without_shuffle_or_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert count_nodes(plan, "Scan") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_rule_predicates_are_pushed_down_to_parquet_scans(spark, sample_dir, plan_of):
    plan = plan_of(rules.rejected_records(spark, sample_dir))
    assert re.search(r"PushedFilters: .*IsNull\(age\)", plan)


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(quality.daily_reject_trend(spark, sample_dir))
    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert scanned_columns == ["event_id", "sender", "received_at", "age", "office"]
    assert "line:string" not in plan_of(
        feeds.manifest_reconciliation(spark, sample_dir)
    )


def test_records_are_parsed_and_serialized_once_for_all_topics(
    spark, tmp_path, plan_of
):
    write_file(tmp_path / "a.json", '{"age":"1","office":"A"}')
    for output_df in split(read_json_lines(spark, str(tmp_path)), INTAKE_RULES):
        plan = plan_of(to_messages(output_df, ["a", "b", "c"]))
        assert plan.count("from_json(StructField") == 1
        assert plan.count("StructsToJsonEvaluator") == 1
        assert "Exchange" not in plan


def test_review_sample_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        discards.discard_review_sample(spark, sample_dir)
    )


def test_office_history_windows_share_one_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(persons.office_history(spark, sample_dir))
    assert (count_nodes(plan, "Window"), count_nodes(plan, "Exchange")) == (2, 2)
