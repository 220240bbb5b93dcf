"""Recover records from malformed lines to reduce the data that senders must resend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.functions.json_members import drop_null_members
from rowgate.functions.json_reading import is_well_formed
from rowgate.functions.json_salvage import salvage_records
from rowgate.functions.json_writing import decode_json_column
from rowgate.person_feed import CORE_FIELDS, INTAKE_RULES, PERSON_TOPIC, is_rejected
from rowgate.sources.brokers import Broker, with_topics
from rowgate.workspace import materialize


def salvage_and_publish(
    lines: DataFrame, broker: Broker, topic: str = PERSON_TOPIC
) -> DataFrame:
    """Publish the salvaged records that pass validation, and return all records with an `outcome`.

    A partial record missing a required key is "incomplete", as truncation may have removed the key.
    A line with no recoverable records is "lost", with `record_no` 0. Only malformed lines leave
    the JVM.
    """
    malformed = lines.filter(~is_well_formed("line"))
    salvaged = malformed.select(
        "file_id", "line_no", F.posexplode_outer(salvage_records("line"))
    )
    record_no = F.coalesce(F.col("pos") + 1, F.lit(0)).alias("record_no")
    records = salvaged.withColumn("fields", decode_json_column("col.text", CORE_FIELDS))
    records = records.select("file_id", "line_no", record_no, "fields.*", "col.*")
    required_keys = F.lit([rule.field for rule in INTAKE_RULES])
    missing_keys = F.array_except(required_keys, F.json_object_keys("text"))
    outcome = (
        F.when(F.col("record_no") == 0, "lost")
        .when(F.col("partial") & (F.size(missing_keys) > 0), "incomplete")
        .when(is_rejected(records), "rejected")
        .otherwise("recovered")
    )
    classified = materialize(records.withColumn("outcome", outcome), "salvaged")
    recovered = classified.filter(F.col("outcome") == "recovered")
    messages = recovered.select(drop_null_members(F.col("text")).alias("value"))
    broker.publish(with_topics(messages, [topic]))
    return classified.drop("text", "partial")
