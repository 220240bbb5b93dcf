"""Office prediction based on earlier events with the same feature values.

A feature key (the `clue` column) hashes the values of a feature set, such as person and city, or
postcode. Training finds the most frequent office and a confidence score for each key. Each event
gets the office of its highest-confidence key.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.conditions import any_of
from rowgate.jobs.learning.holdout import TRAIN, role
from rowgate.operators.skew import lookup
from rowgate.person_feed import distinct_events
from rowgate.workspace import Stored, materialize, store

_FEATURES = ("person_id", "manager_id", "address")
# The empty feature set matches every event and falls back to the most frequent office overall.
FEATURE_SETS = (
    ("person_id", "address.city"),
    ("person_id",),
    ("address.zip",),
    ("manager_id", "address.city"),
    ("address.city",),
    ("manager_id",),
    (),
)
# Weight of the prior (the feature set's reliability), as a pseudo-count of events per key.
_PRIOR_WEIGHT = 2


def predict_offices(
    events: DataFrame, offices: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Predict offices for events with an empty office and for holdout events with a known one."""
    known_offices = offices.select("office", F.lit(True).alias("known"))
    deduplicated = distinct_events(events, "received_at", "office", *_FEATURES)
    examples = materialize(
        lookup(
            deduplicated, known_offices, ["office"], spread_by=["event_id"], like=events
        )
        .withColumn("role", role(F.col("known"), F.col("office") == "", train_cutoff))
        .select("event_id", "role", "office", *_FEATURES),
        "examples",
    )
    model = _fit_office_model(examples.filter(F.col("role") == TRAIN))
    to_predict = examples.filter(F.col("role") != TRAIN).drop("office")
    return (
        lookup(
            _explode_feature_keys(to_predict),
            model,
            ["clue"],
            spread_by=["event_id"],
            how="inner",
        )
        .groupBy("event_id", "role")
        .agg(F.max(F.struct("confidence", "suggested_office")).alias("best"))
        .select("event_id", "role", "best.suggested_office", "best.confidence")
    )


def _explode_feature_keys(events: DataFrame) -> DataFrame:
    """Explode each event into one row per feature set whose fields are all non-null.

    Adds the feature set's index (`kind`) and the hashed feature key (`clue`).
    """
    feature_keys = (
        F.when(
            ~any_of([F.isnull(field) for field in fields]),
            F.xxhash64(F.lit(index), *fields),
        )
        for index, fields in enumerate(FEATURE_SETS)
    )
    exploded = events.select(
        "*", F.posexplode(F.array(*feature_keys)).alias("kind", "clue")
    )
    return exploded.filter(F.col("clue").isNotNull())


def _fit_office_model(training: DataFrame) -> Stored:
    """Return each feature key's `suggested_office` and the `confidence` of that prediction.

    The prior is the feature set's reliability: how often two events with the same key share an
    office. A key seen once gets the prior; with more events, its observed frequency dominates.
    """
    votes, total = F.col("count"), F.col("total")
    key_stats = (
        _explode_feature_keys(training)
        .groupBy("kind", "clue", "office")
        .count()
        .groupBy("kind", "clue")
        .agg(
            F.min_by("office", F.struct(-votes, "office")).alias("suggested_office"),
            F.max(votes).alias("votes"),
            F.sum(votes).alias("total"),
            F.sum(votes * (votes - 1.0)).alias("agreeing_pairs"),
        )
    )
    agreement = F.try_divide("agreeing_pairs", total * (total - 1.0))
    rates = {
        f"kind_{i}": F.when(F.col("kind") == i, agreement)
        for i in range(len(FEATURE_SETS))
    }
    reliabilities = {
        name: F.sum(rate) / (F.count(rate) + 1) for name, rate in rates.items()
    }
    model = store(key_stats, "office-model", **reliabilities)
    prior = F.lit([model.metrics[name] or 0.0 for name in reliabilities])[F.col("kind")]
    confidence = (F.col("votes") - 1 + prior * _PRIOR_WEIGHT) / (
        total - 1 + _PRIOR_WEIGHT
    )
    scored = model.frame.select(
        "clue", "suggested_office", confidence.alias("confidence")
    )
    return model.viewed_as(scored)
