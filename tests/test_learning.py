"""Tests that evaluate models on held-out events against simple baselines."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from rowgate.jobs.learning.outliers import rank_outliers
from rowgate.jobs.learning.queries import (
    estimate_missing_ages,
    suggest_offices,
    unusual_accepted_records,
)
from rowgate.person_feed import HISTORY_END
from tests.comparison import assert_same_rows, to_multiset, run_sql
from tests.made_up import make_event, frame, write_tables

TEST_OFFSET_MINUTES = 25 * 24 * 60
DIRECTORY = [{"office": code} for code in "ABCDE"]


@pytest.fixture(scope="module")
def noisy_dir(tmp_path_factory):
    """Write synthetic events in which city and hire date are the only predictive features."""
    rng, events = random.Random(9), []
    for event_id in range(6000):
        city = rng.choice("ABCDE")
        tenure_years = rng.randrange(30)
        fields = {
            "person_id": rng.randrange(2000),
            "manager_id": rng.randrange(500),
            "address": {"city": city, "zip": str(rng.randrange(3000))},
            "office": rng.choice([city, rng.choice("ABCDE")]),
            "hired_on": date(2025, 1, 1) - timedelta(days=365 * tenure_years),
            "age": 20 + tenure_years + rng.randrange(15),
        }
        events.append(make_event(event_id, rng.randrange(28 * 24 * 60), **fields))
    return write_tables(
        tmp_path_factory.mktemp("noisy"), person_events=events, offices=DIRECTORY
    )


def split_events(data_dir, label_filter, repair_filter):
    def fetch(condition):
        sql = f"SELECT DISTINCT * FROM person_events WHERE {condition}"
        return run_sql(data_dir, sql).to_pylist()

    training = fetch(f"{label_filter} AND received_at < '{HISTORY_END}'")
    test = fetch(f"{label_filter} AND received_at >= '{HISTORY_END}'")
    roles = [(row["event_id"], "test") for row in test]
    return (
        training,
        test,
        Counter(roles + [(row["event_id"], "repair") for row in fetch(repair_filter)]),
    )


def office_events(data_dir):
    return split_events(
        data_dir, "office IN (SELECT office FROM offices)", "office = ''"
    )


def age_events(data_dir):
    return split_events(data_dir, "age BETWEEN 16 AND 100", "age IS NULL")


@pytest.mark.parametrize(("tables", "gain"), [("sample_dir", 1.5), ("noisy_dir", 0.95)])
def test_office_accuracy_against_per_city_mode_baseline(spark, request, tables, gain):
    data_dir = request.getfixturevalue(tables)
    training, test, _ = office_events(data_dir)
    by_city = defaultdict(Counter)
    overall = Counter(row["office"] for row in training)
    for row in training:
        by_city[(row["address"] or {}).get("city")][row["office"]] += 1
    by_city[None] = overall
    office_counts = [
        by_city.get((row["address"] or {}).get("city"), overall) for row in test
    ]
    baseline_preds = np.array([counts.most_common(1)[0][0] for counts in office_counts])
    baseline_accuracy = np.mean(baseline_preds == [row["office"] for row in test])
    preds = {row.event_id: row for row in suggest_offices(spark, data_dir).collect()}
    accuracy = np.mean(
        [preds[row["event_id"]].suggested_office == row["office"] for row in test]
    )
    assert accuracy >= gain * baseline_accuracy
    confidence = np.mean([preds[row["event_id"]].confidence for row in test])
    assert confidence == pytest.approx(accuracy, abs=0.1)


@pytest.mark.parametrize(
    ("tables", "error_ratio"), [("sample_dir", 0.3), ("noisy_dir", 1.03)]
)
def test_age_mae_against_hire_date_regression_baseline(
    spark, request, tables, error_ratio
):
    data_dir = request.getfixturevalue(tables)
    training, test, _ = age_events(data_dir)
    samples = [
        (row["hired_on"].toordinal(), row["age"]) for row in training if row["hired_on"]
    ]
    model = np.polynomial.Polynomial.fit(*zip(*samples, strict=True), deg=1)
    mean_age = np.mean([row["age"] for row in training])
    ages = np.array([row["age"] for row in test])
    baseline = [
        model(row["hired_on"].toordinal()) if row["hired_on"] else mean_age
        for row in test
    ]
    preds = dict(estimate_missing_ages(spark, data_dir).drop("role").collect())
    estimates = [preds[row["event_id"]] for row in test]
    assert (
        np.abs(ages - estimates).mean() <= error_ratio * np.abs(ages - baseline).mean()
    )


def test_edge_case_events_each_get_one_valid_prediction(spark, awkward_dir):
    training, _, roles = office_events(awkward_dir)
    offices = suggest_offices(spark, awkward_dir).collect()
    assert Counter(row[:2] for row in offices) == roles
    assert {row.suggested_office for row in offices} <= {
        row["office"] for row in training
    }
    assert all(0 <= row.confidence <= 1 for row in offices)
    ages = estimate_missing_ages(spark, awkward_dir).collect()
    assert Counter(row[:2] for row in ages) == age_events(awkward_dir)[2]
    assert all(16 <= row.estimated_age <= 100 for row in ages)


@pytest.mark.parametrize(
    "query", [suggest_offices, estimate_missing_ages, unusual_accepted_records]
)
def test_predictions_match_with_and_without_broadcast(
    spark, request, awkward_dir, query
):
    expected = query(spark, awkward_dir).toArrow()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(query(spark, awkward_dir), expected)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    events = [
        make_event(1),
        make_event(2, TEST_OFFSET_MINUTES, office="B", age=90),
        make_event(3, office="", age=None),
    ]
    data_dir = write_tables(tmp_path, person_events=events, offices=DIRECTORY)
    assert to_multiset(suggest_offices(spark, data_dir).select("suggested_office")) == {
        ("A",): 2
    }
    assert to_multiset(
        estimate_missing_ages(spark, data_dir).select("estimated_age")
    ) == {(30.0,): 2}


@pytest.mark.parametrize("query", [suggest_offices, estimate_missing_ages])
def test_returns_no_predictions_without_training_data(spark, tmp_path, query):
    events = [make_event(1, TEST_OFFSET_MINUTES), make_event(2, office="", age=None)]
    assert query(
        spark, write_tables(tmp_path, person_events=events, offices=DIRECTORY)
    ).isEmpty()


def test_outliers_are_scored_per_sender(spark):
    events = [make_event(n, sender="hr", name="Ana Roe") for n in range(100)]
    events += [make_event(n, sender="kiosk", name="ANA ROE") for n in range(100, 200)]
    events += [make_event(200, sender="hr", name="ANA ROE")] * 50
    events += [make_event(201, sender="hr", name=" Ana", age=999)]
    ranked = rank_outliers(frame(spark, "person_events", events)).collect()
    flagged = {
        row.event_id: (row.rank, set(row.reasons)) for row in ranked if row.score > 0
    }
    assert sorted(row.rank for row in ranked) == sorted(
        [*range(1, 103), *range(1, 101)]
    )
    assert flagged == {
        201: (1, {"name: padded", "age: 101 or more"}),
        200: (2, {"name: all capitals"}),
    }
