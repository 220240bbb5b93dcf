"""URL filtering with association rules mined from labelled URLs.

FP-growth finds token itemsets that are frequent among unwanted URLs. Itemsets with enough support
and confidence over all examples become rules. Each rule is keyed by its rarest token in an inverted
index, so a URL is checked against only a few candidate rules. Everything here runs in the JVM.

FP-growth enumerates every frequent itemset, and a frequent URL with n tokens has 2^n of them. Long
URLs are therefore truncated to their most predictive tokens, and a level-wise search with pruning
finds the rules that involve the remaining tokens. No rules are missed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.frames import (
    partition_salted_join,
    unique_column_name,
    with_lookup_struct,
)
from rowgate.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    match_site_rule,
    url_host,
    url_path,
    url_tokens,
)
from rowgate.session import parallelism
from rowgate.workspace import Stored, materialize, store, tidy


@dataclass(frozen=True)
class RuleMining:
    """Settings for association rule mining.

    min_support: minimum fraction of the unwanted examples that a rule must match.
    min_examples: minimum number of unwanted examples that a rule must match.
    min_confidence: minimum fraction of a rule's matches that must be unwanted.
    tokens_per_url: URLs with more than this many frequent tokens are treated as long. Affects only
        the execution plan, not the result.
    """

    min_support: float = 0.001
    min_examples: int = 2
    min_confidence: float = 0.9
    tokens_per_url: int = 8


@tidy
def mine_url_rules(examples: DataFrame, config: RuleMining = RuleMining()) -> DataFrame:
    """Mine `(url, unwanted)` examples for rules: `items`, `index_token`, `support`, `confidence`.

    A rule is dropped if a proper subset of its items is also a rule. Unlabelled examples are
    ignored and duplicates are counted separately. Returns no rules if no example is unwanted.
    """
    labelled = examples.filter(F.col("unwanted").isNotNull())
    baskets = labelled.select(url_tokens("url").alias("tokens"), "unwanted").groupBy(
        "tokens"
    )
    baskets = baskets.agg(
        F.count_if("unwanted").alias("support"), F.count("*").alias("urls")
    )
    baskets = store(baskets, "baskets", unwanted=F.sum("support"))
    num_unwanted = baskets.metrics["unwanted"] or 0
    min_support = max(
        config.min_examples, math.ceil(config.min_support * num_unwanted), 1
    )
    confidence = F.col("support") / F.col("urls")
    is_frequent = F.col("support") >= min_support
    is_confident = confidence >= config.min_confidence

    token_counts = _sum_counts(
        baskets.frame.withColumn("token", F.explode("tokens")), "token"
    )
    frequent_tokens = store(
        token_counts.filter(is_frequent).toDF("token", "token_support", "token_urls"),
        "tokens",
    )
    is_long = F.size("tokens") > config.tokens_per_url
    ranked = store(
        _rank_tokens(baskets.frame, frequent_tokens), "ranked", long=F.count_if(is_long)
    )
    transactions = _build_transactions(ranked.frame, config.tokens_per_url, min_support)
    itemsets = _frequent_itemsets(transactions, min_support)
    if ranked.metrics["long"]:
        long_baskets = ranked.frame.filter(is_long).select("tokens").distinct()
        levelwise_itemsets = _mine_rules_levelwise(
            long_baskets, baskets.frame, frequent_tokens, is_frequent, is_confident
        )
        itemsets = reduce(DataFrame.union, levelwise_itemsets, itemsets)

    matches = _join_matching_rules(
        baskets.frame, _with_index_token(itemsets, frequent_tokens)
    )
    rules = _sum_counts(matches, "items", "index_token").filter(is_confident)
    rules = materialize(rules.withColumn("confidence", confidence), "rules")
    subsets = _join_matching_rules(rules.select(F.col("items").alias("tokens")), rules)
    redundant = (
        subsets.filter(F.size("items") < F.size("tokens"))
        .select("tokens")
        .toDF("items")
    )
    return materialize(rules.join(redundant.distinct(), "items", "left_anti"), "rules")


def filter_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each `url`, adding or replacing `host`, `path`, `rule`, `verdict` and `mined_rule`.

    The longest matching site rule takes precedence and is reported in `rule`. Otherwise, a URL is
    blocked if any mined rule matches. `mined_rule` holds the best match by confidence, then
    support. A URL that is null or has no `://` gets an empty host and path, and is allowed.
    """
    baskets = pages.select(url_tokens("url").alias("tokens")).distinct()
    best_rule = F.max(F.struct("confidence", "support", "items"))["items"]
    best_matches = (
        _join_matching_rules(baskets, mined_rules)
        .groupBy("tokens")
        .agg(best_rule.alias("items"))
    )
    lookup_col = unique_column_name(pages, "_mined")
    mined_rule = F.array_join(F.col(lookup_col)["items"], " ")
    site_rule = match_site_rule(F.col("host"), F.col("path"), site_rules)
    mined_verdict = F.when(mined_rule.isNull(), ALLOW).otherwise(BLOCK)
    verdict_cols = {
        "rule": site_rule["name"],
        "verdict": F.coalesce(site_rule["verdict"], mined_verdict),
        "mined_rule": mined_rule,
    }
    joined = with_lookup_struct(
        pages, lookup_col, best_matches, {"tokens": url_tokens("url")}
    )
    url_cols = {"host": url_host("url"), "path": url_path("url")}
    return joined.withColumns(url_cols).withColumns(verdict_cols).drop(lookup_col)


def _sum_counts(baskets: DataFrame, *keys: str) -> DataFrame:
    return baskets.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("support", "urls"))
    )


def _rank_tokens(baskets: DataFrame, frequent_tokens: Stored) -> DataFrame:
    """Return each unwanted basket's `support` and frequent `tokens`, highest confidence first."""
    unwanted = baskets.filter(F.col("support") > 0)
    basket_id = F.md5(F.array_join("tokens", " ")).alias("basket")
    exploded = unwanted.select(basket_id, "support", "tokens").withColumn(
        "token", F.explode("tokens")
    )
    exploded = partition_salted_join(
        exploded.drop("tokens"), frequent_tokens, ["token"]
    )
    sort_key = F.struct(
        F.col("token_support") / F.col("token_urls"), "token_support", "token"
    )
    sorted_tokens = F.sort_array(F.collect_list(sort_key), asc=False)["token"]
    return (
        exploded.groupBy("basket", "support")
        .agg(sorted_tokens.alias("tokens"))
        .drop("basket")
    )


def _build_transactions(ranked: DataFrame, max_tokens: int, min_support: int) -> Stored:
    """Build FP-growth transactions from the top `max_tokens` tokens of each unwanted URL.

    Each token set is repeated at most `min_support` times, enough to make all its subsets frequent.
    """
    grouped = ranked.groupBy(F.slice("tokens", 1, max_tokens).alias("items"))
    repeat_count = (
        F.least(F.sum("support"), F.lit(min_support)).cast("int").alias("repeats")
    )
    repeated_items = F.explode(F.array_repeat("items", F.col("repeats"))).alias("items")
    return store(grouped.agg(repeat_count).select(repeated_items), "transactions")


def _mine_rules_levelwise(
    long_baskets: DataFrame,
    baskets: DataFrame,
    frequent_tokens: Stored,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the `items` of all rules contained in `long_baskets`, one itemset size at a time.

    An itemset is extended only if it is frequent, is not yet a rule, and matches fewer URLs than
    each of its proper subsets. A token that is redundant in an itemset is also redundant in every
    superset.
    """
    token = F.col("token")
    singletons = frequent_tokens.frame.select(
        F.array(token), token, "token_support", "token_urls"
    )
    level = singletons.toDF("items", "index_token", "support", "urls")
    while not level.isEmpty():
        yield level.filter(is_confident).select("items")
        subsets = _join_matching_rules(long_baskets, level.filter(~is_confident))
        subsets = subsets.withColumn(
            "token", F.explode(F.array_except("tokens", "items"))
        )
        rarest_subset = F.min(F.struct("urls", "index_token"))
        candidates = subsets.groupBy(
            F.sort_array(F.array_append("items", token)).alias("items")
        ).agg(
            F.size(F.collect_set(token)).alias("open_parts"),
            rarest_subset["index_token"].alias("index_token"),
            rarest_subset["urls"].alias("part_urls"),
        )
        matches = _join_matching_rules(
            baskets, candidates.filter(F.col("open_parts") == F.size("items"))
        )
        counts = _sum_counts(matches, "items", "index_token", "part_urls")
        next_level = counts.filter(is_frequent & (F.col("urls") < F.col("part_urls")))
        level = materialize(next_level.drop("part_urls"), "combinations")


def _frequent_itemsets(transactions: Stored, min_support: int) -> DataFrame:
    if transactions.rows < min_support:
        return transactions.frame.limit(0)
    support_ratio = (min_support - 0.5) / transactions.rows
    num_partitions = parallelism(transactions.frame.sparkSession)
    model = FPGrowth(minSupport=support_ratio, numPartitions=num_partitions).fit(
        transactions.frame
    )
    return model.freqItemsets.select(F.sort_array("items").alias("items"))


def _with_index_token(itemsets: DataFrame, frequent_tokens: Stored) -> DataFrame:
    """Add the rarest token of each itemset as its `index_token`."""
    exploded = partition_salted_join(
        itemsets.withColumn("token", F.explode("items")), frequent_tokens, ["token"]
    )
    rarest_token = F.min(F.struct("token_urls", "token"))["token"]
    return exploded.groupBy("items").agg(rarest_token.alias("index_token"))


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules whose `items` are a subset of its `tokens`."""
    probes = baskets.withColumn("index_token", F.explode("tokens"))
    candidates = partition_salted_join(probes, rules, ["index_token"])
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)
