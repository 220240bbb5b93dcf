"""Tests for per-source target sizes and the rounding of document copy counts to meet them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowgate.llm.source_mixing import Mixture, mix_sources, plan_mixture
from rowgate.session import create_small_dataframe
from tests.comparison import to_multiset

COLUMNS = "doc_id long, source string, size long"
SIZE = "size"


def totals(plan_df):
    sampled_size = F.sum(F.col("copies") * F.col(SIZE))
    return {
        row[0]: row[1:]
        for row in plan_df.groupBy("source", "target").agg(sampled_size).collect()
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 70, "é": 420, None: 500}
    rows = [(n, source, 1) for source, size in sizes.items() for n in range(size)]
    plan_df = plan_mixture(
        create_small_dataframe(spark, rows, COLUMNS), F.col(SIZE), Mixture((5, 2, 1))
    )
    assert totals(plan_df) == {
        "B": (30, 30),
        "a": (210, 210),
        "é": (pytest.approx(760 / 6), 127),
        None: (pytest.approx(760 * 5 / 6), 633),
    }


def test_multilevel_rounding_is_within_half_a_document_regardless_of_partitioning(
    spark, request
):
    rng = random.Random(1)
    rows = [(n, rng.choice("aaabcd"), rng.randrange(200)) for n in range(600)]
    docs_df = create_small_dataframe(spark, rows, COLUMNS)
    mixture = Mixture((5, 2, 1), fan_in=8)
    plan_df = plan_mixture(docs_df, F.col(SIZE), mixture)
    assert all(
        abs(sampled_size - target) <= 100
        for target, sampled_size in totals(plan_df).values()
    )
    copies = Counter(dict(plan_df.select("doc_id", "copies").collect()))
    request.getfixturevalue("as_if_huge")
    mixed_df = mix_sources(docs_df.repartition(3), F.col(SIZE), mixture)
    assert (
        Counter(row.doc_id for row in mixed_df.collect()) == copies
        and max(copies.values()) <= 3
    )


def test_sampling_rate_is_independent_of_document_size(spark):
    rows = [(n, "a", 1000 if n % 2 else 10) for n in range(6000)]
    plan_df = plan_mixture(
        create_small_dataframe(spark, rows, COLUMNS), F.col(SIZE), Mixture((1,), 0.3)
    )
    sampling_rates = [row[1] for row in plan_df.groupBy(SIZE).avg("copies").collect()]
    assert sampling_rates == pytest.approx([0.3, 0.3], abs=0.08)


def test_distributes_copies_across_duplicate_rows_and_skips_zero_or_null_sizes(spark):
    rows = [(1, "a", 10)] * 1000 + [(2, "a", 0), (3, "a", None), (None, "b", 0)]
    plan_df = plan_mixture(
        create_small_dataframe(spark, rows, COLUMNS), F.col(SIZE), Mixture((1,), 1.25)
    )
    expected = {(1, 1): 750, (1, 2): 250, (2, 0): 1, (3, 0): 1, (None, 0): 1}
    assert to_multiset(plan_df.select("doc_id", "copies")) == expected
