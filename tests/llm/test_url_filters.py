"""Tests for URL rule mining, checked against brute-force itemset counts. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from rowgate.llm.recipe import SITE_RULES
from rowgate.llm.url_filters import RuleMining, filter_urls, mine_url_rules
from rowgate.session import create_small_dataframe
from tests.llm.made_up import random_words

EXAMPLE_COLUMNS = "url string, unwanted boolean"


def reference_minimal_rules(baskets, min_support):
    support, total_counts = Counter(), Counter()
    for (_, unwanted), tokens in baskets.items():
        sizes = range(1, len(tokens) + 1)
        itemsets = [
            frozenset(items) for size in sizes for items in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        support.update(itemsets * unwanted)
    rules = [
        items
        for items, count in support.items()
        if count >= max(min_support, 0.9 * total_counts[items])
    ]
    return {
        items: support[items]
        for items in rules
        if not any(other < items for other in rules)
    }


@pytest.mark.parametrize("huge", [False, True])
def test_mines_minimal_itemsets_meeting_support_and_confidence(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng, baskets = random.Random(1), {}
    for i in range(400):
        host, path = rng.choice("abcde"), rng.sample("uvwxyz", 2)
        unwanted = host == "a" or (host == "b" and "u" in path) or rng.random() < 0.1
        tokens = sorted(
            [f"host:{host}", "host:test", *(f"path:{word}" for word in path)]
        )
        baskets[f"http://{host}.test/{'/'.join(path)}/{i}", unwanted] = tokens
    expected = reference_minimal_rules(baskets, 5)

    examples_df = create_small_dataframe(
        spark, [*baskets, ("http://a.test/", None), (None, True)], EXAMPLE_COLUMNS
    )
    rules_df = mine_url_rules(examples_df, RuleMining(min_examples=5))
    assert {
        frozenset(row["items"]): row.support for row in rules_df.collect()
    } == expected
    assert {"host:b", "path:u"} in list(expected)
    blocked_df = filter_urls(examples_df.dropna(), rules_df).filter("verdict = 'block'")
    assert {row.url for row in blocked_df.collect()} == {
        url
        for (url, _), tokens in baskets.items()
        if any(items <= {*tokens} for items in expected)
    }


@pytest.mark.parametrize("tokens_per_url", [2, 5])
def test_finds_all_rules_when_urls_exceed_token_limit(spark, tokens_per_url):
    rng, baskets = random.Random(2), {}
    for i in range(300):
        path = rng.sample("stuvwxyz", rng.randint(1, 6))
        unwanted = "s" in path or {*"xyz"} <= {*path} or {*"tu"} <= {*path}
        tokens = ["host:test", *(f"path:{word}" for word in path)]
        baskets[f"http://test/{'/'.join(path)}/{i}", unwanted] = tokens
    expected = reference_minimal_rules(baskets, 3)
    assert {"path:x", "path:y", "path:z"} in list(expected)

    config = RuleMining(min_examples=3, tokens_per_url=tokens_per_url)
    rules = mine_url_rules(
        create_small_dataframe(spark, list(baskets), EXAMPLE_COLUMNS), config
    ).collect()
    assert {frozenset(row["items"]): row.support for row in rules} == expected
    assert len(rules) == len(expected)


def test_mining_terminates_without_rules_for_long_url_with_conflicting_labels(spark):
    long_url = "http://a.test/" + "/".join(random_words(1, 60))
    examples_df = create_small_dataframe(
        spark, [(long_url, True), (long_url, False)] * 9, EXAMPLE_COLUMNS
    )
    assert mine_url_rules(examples_df).isEmpty()


def test_longest_matching_site_rule_overrides_mined_rules(spark):
    long_url = "http://spam.com/fr/" + "/".join(random_words(1, 60))
    expected = {
        "https://WWW.Example.ORG/es/a": ("example.org/es/", "block"),
        "https://example.org/en/12?x=/": ("example.org/en/1", "block"),
        "https://example.org/ES/": ("org/", "allow"),
        "https://badexample.org/es/": ("org/", "allow"),
        "https://example.org?/es/": (None, "allow"),
        "http://spam.com/fr/": ("com/fr/", "allow"),
        long_url.replace("/fr/", "/x/"): (None, "block"),
        "spam.com/de/": (None, "allow"),
        None: (None, "allow"),
    }
    rules_df = mine_url_rules(
        create_small_dataframe(spark, [(long_url, True)] * 50, EXAMPLE_COLUMNS)
    )
    pages_df = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    verdicts_df = filter_urls(pages_df, rules_df, SITE_RULES)
    assert {
        row.url: (row.rule, row.verdict) for row in verdicts_df.collect()
    } == expected
