"""Outlier ranking of records relative to others from the same sender.

Each record is encoded as categorical features. The model is one histogram per sender and feature,
and a record's score is the sum of its values' log rarities relative to the mode (Goldstein and
Dengel, "Histogram-based Outlier Score", 2012). This makes every score explainable by feature.
"""

import json
import math
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate.operators.ordering import KeyedOrder, running_sum
from rowgate.operators.skew import lookup
from rowgate.person_feed import DELETE, OLDEST, YOUNGEST, distinct_events
from rowgate.session import CODEGEN_SETTINGS, default_settings
from rowgate.workspace import materialize, store

# A feature is reported as a reason if its value is at least this many times rarer than the mode.
_MIN_RARITY_RATIO = 10


def _text_category_conditions(column: str) -> dict[str, str]:
    return {
        "null": f"{column} IS NULL",
        "empty": f"{column} = ''",
        "blank": f"btrim({column}, ' \t\r\n\N{NO-BREAK SPACE}') = ''",
        "control characters": rf"{column} RLIKE r'[\x00-\x1f]'",
        "padded": f"trim({column}) <> {column}",
        "no capitals": rf"{column} NOT RLIKE r'\p{{Lu}}'",
        "all capitals": rf"{column} NOT RLIKE r'\p{{Ll}}'",
        "mixed case": "true",
    }


def _bin_conditions(expr: str, *bin_edges: float) -> dict[str, str]:
    return {
        "null": f"({expr}) IS NULL",
        f"below {bin_edges[0]}": f"{expr} < {bin_edges[0]}",
        **{
            f"{low} to under {high}": f"{expr} < {high}"
            for low, high in pairwise(bin_edges)
        },
        f"{bin_edges[-1]} or more": "true",
    }


# Each feature takes the first value whose SQL condition is true.
FEATURES = {
    "name": _text_category_conditions("name"),
    "name length": _bin_conditions("length(name)", 3, 60, 500),
    "age": _bin_conditions("age", 1, YOUNGEST, 75, OLDEST + 1),
    "age when hired": _bin_conditions(
        "age - datediff(received_at, hired_on) / 365.25D", 14, 75
    ),
    "office": _text_category_conditions("office"),
    "office length": _bin_conditions("octet_length(office)", *range(1, 13)),
    "email": {"no @": "email <> '' AND NOT contains(email, '@')"}
    | _text_category_conditions("email"),
    "city": _text_category_conditions("address.city"),
    "zip length": _bin_conditions("octet_length(address.zip)", *range(1, 11)),
    "tags": _bin_conditions("array_size(tags)", 8, 30),
    "fte": {"NaN": "isnan(fte)"} | _bin_conditions("fte", 0.01, 1.01),
    "badge length": _bin_conditions("length(badge)", 1, 4, 5, 9, 17),
    "op": {"known": f"op IN ('upsert', '{DELETE}')"} | _text_category_conditions("op"),
    "person": {
        "null": "person_id IS NULL",
        "own manager": "person_id = manager_id",
        "set": "true",
    },
    "hours late": _bin_conditions(
        "timestampdiff(SECOND, event_time, received_at) / 3600", 0, 1, 24, 168
    ),
}
# Feature values are encoded as indices into this list rather than as strings.
_FEATURE_VALUES = [
    (feature, value) for feature, values in FEATURES.items() for value in values
]


def rank_outliers(events: DataFrame) -> DataFrame:
    """Return one row per event with its outlier `score`, `reasons` and `rank` within its sender.

    Rank 1 is the most anomalous, and ties go to the lowest ID. Large senders are ranked in slices.
    """
    with default_settings(events.sparkSession, CODEGEN_SETTINGS):
        features = materialize(
            distinct_events(events, "sender", _feature_value_indices()), "traits"
        )
    model = store(_compute_log_rarities(features), "rarities")
    score = sum(
        F.col("rarities")[F.col("values")[index]] for index in range(len(FEATURES))
    )
    scored = lookup(features, model, ["sender"], spread_by=["event_id"]).select(
        "sender", "event_id", score.alias("score"), _outlier_reasons()
    )
    scored = materialize(scored, "scores").withColumn("usualness", 0 - F.col("score"))
    by_score_desc = KeyedOrder(scored, "sender", ["usualness", "event_id"])
    ranked = by_score_desc.annotate(scored, rank=running_sum(F.lit(1)))
    return ranked.select("sender", "rank", "event_id", "score", "reasons")


def _feature_value_indices() -> Column:
    """Return the `values` column: the index of each feature's value in `_FEATURE_VALUES`."""
    indices = count()
    cases = (
        " ".join(
            f"WHEN {condition} THEN {next(indices)}" for condition in values.values()
        )
        for values in FEATURES.values()
    )
    return F.array(*(F.expr(f"CASE {branches} END") for branches in cases)).alias(
        "values"
    )


def _compute_log_rarities(features: DataFrame) -> DataFrame:
    """Return each sender's log rarity for every entry in `_FEATURE_VALUES`, or null if unseen."""
    max_count = F.max("count").over(Window.partitionBy("sender", "trait"))
    rarity_by_index = F.map_from_entries(F.collect_list(F.struct("value", "rarity")))
    indices = F.sequence(F.lit(0), F.lit(len(_FEATURE_VALUES) - 1))
    return (
        features.select("sender", F.posexplode("values").alias("trait", "value"))
        .groupBy("sender", "trait", "value")
        .count()
        .withColumn("rarity", F.log(max_count / F.col("count")))
        .groupBy("sender")
        .agg(
            F.transform(indices, lambda index: rarity_by_index[index]).alias("rarities")
        )
    )


def _outlier_reasons() -> Column:
    """Return the `reasons` column: readable labels for the record's rare feature values."""
    labels_json = json.dumps(
        [f"{feature}: {value}" for feature, value in _FEATURE_VALUES]
    )
    labels = F.from_json(F.lit(labels_json), "array<string>")
    rare_indices = F.filter(
        "values", lambda i: F.col("rarities")[i] >= math.log(_MIN_RARITY_RATIO)
    )
    return F.transform(rare_indices, lambda i: labels[i]).alias("reasons")
