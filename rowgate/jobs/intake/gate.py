"""Quality gate that holds back entire files whose reject rate suggests an upstream failure."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.operators.enrichment import stamp
from rowgate.operators.skew import lookup
from rowgate.operators.validation import annotate
from rowgate.person_feed import (
    INTAKE_RULES,
    PERSON_TOPIC,
    encode_records,
    is_rejected,
    person_records,
)
from rowgate.plans.storage import Storage
from rowgate.session import run_concurrently
from rowgate.sources.brokers import Broker, with_topics
from rowgate.sources.line_folders import write_lines
from rowgate.workspace import materialize, store

MAX_REJECT_RATE = Fraction(1, 4)


def find_held_files(
    records: DataFrame, threshold: Fraction = MAX_REJECT_RATE
) -> DataFrame:
    """Return the `file_id` of each file whose reject rate exceeds `threshold`."""
    rejected_count = F.count_if(is_rejected(records))
    total_count = F.count("*")
    is_held = rejected_count * threshold.denominator > total_count * threshold.numerator
    return (
        records.groupBy("file_id")
        .agg(is_held.alias("held"))
        .filter("held")
        .select("file_id")
    )


def route_files_by_reject_rate(
    lines: DataFrame,
    storage: Storage,
    broker: Broker,
    threshold: Fraction = MAX_REJECT_RATE,
) -> DataFrame:
    """Route records to the `held` folder, the topic or the `discards` folder, and return them.

    Lines are parsed once, and every file's reject rate is checked before anything is published.
    """
    routed = _with_destination(materialize(person_records(lines), "records"), threshold)

    def filter_by_destination(destination: str) -> DataFrame:
        return routed.filter(F.col("destination") == destination).drop("destination")

    held = encode_records(filter_by_destination("held"))
    messages = with_topics(
        encode_records(stamp(filter_by_destination("topic"))), [PERSON_TOPIC]
    )
    rejected = encode_records(annotate(filter_by_destination("discards"), INTAKE_RULES))
    run_concurrently(
        storage.spark,
        lambda: write_lines(held, storage.locate("held")),
        lambda: broker.publish(messages),
        lambda: write_lines(rejected, storage.locate("discards")),
    )
    return routed


def _with_destination(records: DataFrame, threshold: Fraction) -> DataFrame:
    held = store(
        find_held_files(records, threshold).withColumn("destination", F.lit("held")),
        "held",
    )
    default_destination = F.when(is_rejected(records), "discards").otherwise("topic")
    joined = lookup(records, held, ["file_id"], spread_by=["line_no"])
    routed = joined.withColumn(
        "destination", F.coalesce("destination", default_destination)
    )
    # A broadcast join is cheap to recompute for each destination; a shuffle join is not.
    return routed if held.fits_broadcast else materialize(routed, "routed")
