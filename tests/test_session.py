"""Tests that jobs leave the caller's SparkSession unchanged, regardless of its configuration."""

import pytest

from rowgate import read_json_lines
from rowgate.session import default_settings, run_concurrently
from tests.made_up import write_file

CASE_SENSITIVE_KEY = "spark.sql.caseSensitive"


def test_schema_inference_preserves_key_case_across_tasks_without_changing_config(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    for file_no, key in enumerate(["age", "Age", "AGE"]):
        write_file(tmp_path / f"{file_no}.json", f'{{"{key}":1}}')
    assert read_json_lines(spark, str(tmp_path)).columns[1:] == ["AGE", "Age", "age"]
    assert spark.conf.getAll == original_conf


def test_default_settings_do_not_override_caller_config(spark):
    time_zone_key = "spark.sql.session.timeZone"
    with default_settings(
        spark, {time_zone_key: "Asia/Tokyo", CASE_SENSITIVE_KEY: "true"}
    ):
        assert (
            spark.conf.get(time_zone_key) != "Asia/Tokyo"
            and spark.conf.get(CASE_SENSITIVE_KEY) == "true"
        )
    assert spark.conf.get(CASE_SENSITIVE_KEY) == "false"


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
