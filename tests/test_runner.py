"""Tests for parsing JSON job specs and running jobs and queries from the CLI."""

import json

import pytest

from rowgate import SpecError
from rowgate.cli import main
from rowgate.plans.spec import load_flows
from tests.made_up import read_sorted_lines, write_file
from tests.specs import add_field, flow, job, source, to_folders, to_topics, validate

# Synthetic person records, in order: empty office, missing age, both problems, valid.
PERSONS = (
    '{"name": "Ada", "age": 52, "office": ""}',
    '{"name": "Bo", "office": "OSL"}',
    '{"name": "Cy", "office": ""}',
    '{"name": "Di", "age": 27, "office": "OSL"}',
)
PEOPLE = source("people", "/in/*")
ROUTING_FLOW = flow(
    PEOPLE,
    validate("checked", "people", office="notEmpty", age="notNull"),
    add_field("stamped", "checked_ok"),
    to_topics("stamped", "person"),
    to_folders("checked_ko", "/out"),
)
SNAKE_CASE_PARAMS = {"input": "b", "add_fields": []}
COPY_FLOW = flow(PEOPLE, to_folders("people", "/out"))


@pytest.fixture(autouse=True)
def landed(tmp_path):
    write_file(tmp_path / "in" / "part-0", *PERSONS)


def published(storage, *topics):
    messages_df = storage.broker().read(storage.spark, topics)
    return sorted(row.value for row in messages_df.collect())


def read_stored_records(directory):
    return [json.loads(line) for line in read_sorted_lines(directory)]


@pytest.mark.parametrize(
    "steps", [{"transformations": None}, {"transformations": []}, {}]
)
def test_transformations_are_optional_and_unknown_keys_are_ignored(steps):
    flow_spec = {
        "name": "main",
        "sources": [PEOPLE],
        "sinks": COPY_FLOW["sinks"],
        "owner": 1,
    } | steps
    assert load_flows(job(flow_spec)) == load_flows(job(COPY_FLOW))


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('{"dataflows": [', "not JSON"),
        ('{"dataflows": [], "limit": NaN}', "not JSON"),
        ("[]", "spec must be an object"),
        (job({"name": "main", "sources": []}), r"dataflows\[0\].sinks"),
        (job(COPY_FLOW | {"name": 7}), "name must be a string"),
        (job(flow(source("people", "/in", "json"))), "format must be JSON or KAFKA"),
        (job(flow(to_folders("people", "/out") | {"saveMode": "APPEND"})), "saveMode"),
        (job(flow(to_topics("people", 1))), "topics must be a list of strings"),
        (job(flow(add_field("a", "b") | {"type": "drop_fields"})), "type must be"),
        (job(flow(add_field("a", "b") | {"params": SNAKE_CASE_PARAMS})), "addFields"),
        (job(flow(add_field("a", "b", "next_monday"))), "Unknown function"),
    ],
)
def test_invalid_spec_raises_error_with_location(text, fault):
    with pytest.raises(SpecError, match=fault):
        load_flows(text)


def test_cli_stages_input_runs_job_and_exports_output(spark, tmp_path, capsys):
    write_file(tmp_path / "spec.json", job(ROUTING_FLOW))
    base_args = f"run {tmp_path}/spec.json --root {tmp_path}/lake --land /in {tmp_path}/in".split()
    assert main(base_args) == 2
    output_args = (
        f"--broker-folder {tmp_path}/broker --hand-off /out {tmp_path}/export".split()
    )
    assert main(base_args + output_args) == 0
    assert [
        json.loads(line)["records"] for line in capsys.readouterr().out.splitlines()
    ] == [1, 3]
    assert read_sorted_lines(tmp_path / "export") == read_sorted_lines(
        tmp_path / "lake" / "out"
    )


def test_cli_runs_query(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["query", "feeds.file_audit", awkward_dir, "--output", f"{tmp_path}/audit"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 60
