"""Tests for the skew, window, graph and fuzzy join operators against native Spark or plain Python."""

import random
import statistics
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowgate.operators.fuzzy import fuzzy_join_codes
from rowgate.operators.graphs import connected_components, resolve_links, reachable
from rowgate.operators.ordering import (
    KeyedOrder,
    exact_median,
    lead_struct,
    last_non_null,
    previous,
    running_sum,
)
from rowgate.operators.skew import lookup, deduplicate_within_batches
from rowgate.session import default_settings, create_small_dataframe
from tests.brute_force import edit_distance
from tests.comparison import assert_same_rows, to_multiset
from tests.made_up import START


def largest_task_share(df):
    with default_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        row_counts = to_multiset(
            df.withColumn("task", F.spark_partition_id()).toArrow().select(["task"])
        )
    return max(row_counts.values()) / row_counts.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows have key 0 and most rows share a timestamp."""
    rng = random.Random(2)
    timestamps = [START] * 20 + [START + timedelta(microseconds=n) for n in range(1, 9)]
    rows = [
        (
            rng.choice([0, 0, 0, 1, rng.randrange(500), rng.randrange(500)]),
            rng.choice(timestamps),
            n,
        )
        for n in range(6000)
    ]
    return create_small_dataframe(
        spark, rows, "key bigint, time timestamp_ntz, id bigint"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, as_if_huge, skewed, how):
    df = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    lookup_df = create_small_dataframe(
        spark, [(0, "a"), (0, "b"), (7, "c"), (None, "d")], "key bigint, v string"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], ["id"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_matches_int_and_bigint_join_keys(spark, as_if_huge, skewed):
    lookup_df = create_small_dataframe(spark, [(0, "a")], "key int, v string")
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"], ["id"]),
        skewed.join(lookup_df, "key", "left"),
    )


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_huge, skewed):
    lookup_df = spark.range(500).select(F.col("id").alias("key"), F.lit("x").alias("v"))
    assert largest_task_share(skewed.join(lookup_df, "key")) > 0.5
    assert largest_task_share(lookup(skewed, lookup_df, ["key"], ["id"])) < 0.3


def test_keyed_order_matches_native_windows_and_reduces_skew(as_if_huge, skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    sparse_id = F.when(F.col("id").isin(*range(500, 6000, 700)), F.col("id"))
    native_df = skewed.withColumns(
        {
            "before": F.lag(F.struct("id")).over(window),
            "after": F.lead(F.struct("id")).over(window),
            "total": F.sum("id").over(window),
            "known": F.last(sparse_id, ignorenulls=True).over(window),
        }
    )
    result_df = KeyedOrder(skewed, "key", ["time", "id"]).annotate(
        skewed,
        before=previous("id"),
        after=lead_struct("id"),
        total=running_sum(F.col("id")),
        known=last_non_null(sparse_id),
    )
    assert_same_rows(result_df.select(native_df.columns), native_df)
    assert largest_task_share(result_df) < 0.3 < 0.5 < largest_task_share(native_df)


def test_deduplicate_within_batches_keeps_all_keys_and_reduces_duplicates(skewed):
    key_counts = to_multiset(
        deduplicate_within_batches(skewed.repartition(3), ["key"]).select("key")
    )
    assert key_counts.keys() == to_multiset(skewed.select("key")).keys()
    assert max(key_counts.values()) == 3


def test_medians_are_exact(spark, as_if_huge):
    rng = random.Random(3)
    groups = {
        f"k{n}": [rng.randrange(n) for _ in range(n)] for n in (1, 2, 3, 4, 999, 1000)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_small_dataframe(spark, rows, "key string, value bigint"), "key", "value"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def path_from(node, links):
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


def test_resolve_links_follows_deep_chains_and_returns_null_for_cycles(
    spark, either_plan
):
    rng = random.Random(4)
    links = {n: n - 1 for n in range(1, 700)} | {-1: -1}
    links |= {n: rng.randrange(1000, 1210) for n in range(1000, 1200)}
    links |= {2000 + n: 2000 + (n + 1) % 64 for n in range(70)}
    paths = {node: path_from(node, links) for node in links}
    expected = {
        node: (None, None) if path[-1] in links else (path[-1], len(path) - 1)
        for node, path in paths.items()
    }
    resolved_df = resolve_links(
        create_small_dataframe(spark, list(links.items()), "node bigint, target bigint")
    )
    assert {row.node: (row.end, row.hops) for row in resolved_df.collect()} == expected
    assert resolved_df.count() == len(links)


def test_reachable_lists_each_node_on_path_once(spark, either_plan):
    rng = random.Random(5)
    links = {n: n + 1 for n in range(40)} | {
        n: rng.randrange(50, 95) for n in range(50, 90)
    }
    expected = {
        (n, target): 1
        for n in links
        for target in path_from(n, links)
        if target in links
    }
    edges_df = create_small_dataframe(
        spark, list(links.items()), "node bigint, target bigint"
    )
    assert (
        to_multiset(reachable(edges_df).frame.select("node", F.explode("path")))
        == expected
    )


def test_connected_components_handles_long_chains_and_random_edges(spark, either_plan):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:], strict=False), (999, 999)]
    edges += [(rng.randrange(400, 800), rng.randrange(400, 800)) for _ in range(200)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    expected = {
        (node, min(members)): 1
        for node, members in components.items()
        if node != min(members)
    }
    result = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert to_multiset(result.frame) == expected


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_matches_brute_force_nearest_code(spark, max_edits):
    rng = random.Random(7)
    values = [
        "".join(chars)
        for length in range(8)
        for chars in product("AB😀", repeat=length)
    ]
    codes = ["", "B", *rng.sample(values, 12)]
    best_matches = {
        value: min((edit_distance(value, code), code) for code in codes)
        for value in values
    }
    matched_df = fuzzy_join_codes(
        create_small_dataframe(spark, [(value,) for value in values], "value string"),
        create_small_dataframe(spark, [(code,) for code in codes], "code string"),
        max_edits,
    )
    expected = {
        value: code
        for value, (distance, code) in best_matches.items()
        if distance <= max_edits
    }
    assert dict(matched_df.collect()) == expected
