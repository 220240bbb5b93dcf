"""Tests for publishing to brokers. A file-backed data source replaces the Kafka connector."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from rowgate import FolderBroker, KafkaBroker, publish_rows
from rowgate.jobs.delivery.publishing import SizeLimitedBroker, publish_within_limit
from rowgate.jobs.delivery.queries import PERSON_TOPICS, broker_delivery
from rowgate.session import default_settings, create_small_dataframe
from rowgate.sources.brokers import KAFKA_SERVERS_SETTING
from tests.comparison import to_multiset
from tests.made_up import make_event, frame, read_sorted_lines, write_tables


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake Kafka connector that records messages in the folder given as its servers."""

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            messages = [
                json.dumps({"row": row.asDict(), "options": self.options})
                for row in rows
            ]
            if messages and "refuse" in self.options:
                raise ValueError("The broker refused a message")
            part_file = Path(
                self.options["kafka.bootstrap.servers"], f"part-{uuid.uuid4().hex}"
            )
            part_file.write_text("".join(f"{line}\n" for line in messages))
            return WriterCommitMessage()

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.topic = options["subscribe"]

        def read(self, partition):
            yield None, b'{"id":1}', self.topic, 2, 3, datetime(
                2025, 3, 1, tzinfo=UTC
            ), None

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "recording_kafka"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, headers array<struct<key:string,value:binary>>"
            )

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KafkaBroker, "connector", FakeKafkaDataSource.name())
        yield


def test_kafka_gets_one_keyless_message_per_accepted_event_and_topic(
    spark, connector, tmp_path
):
    data_dir = write_tables(
        tmp_path, person_events=[make_event(1), make_event(1), make_event(2, office="")]
    )
    with default_settings(spark, {KAFKA_SERVERS_SETTING: data_dir}):
        receipts = broker_delivery(spark, data_dir).collect()
    assert [tuple(row) for row in receipts] == [
        (topic, 2, True) for topic in PERSON_TOPICS
    ]
    messages = [json.loads(line) for line in read_sorted_lines(tmp_path)]
    assert sorted(message["row"]["topic"] for message in messages) == sorted(
        PERSON_TOPICS * 2
    )
    for message in messages:
        assert message["row"].keys() == {"topic", "value"}
        assert json.loads(message["row"]["value"]).keys() == make_event(1).keys() | {
            "dt"
        }
        assert message["options"]["kafka.acks"] == "all"


def test_kafka_messages_are_read_as_strings(spark, connector):
    assert list(to_multiset(KafkaBroker("unused").read(spark, ["t"]))) == [
        ("t", '{"id":1}', None)
    ]


def test_folder_broker_appends_and_is_idempotent_per_delivery_id(spark, tmp_path):
    broker = FolderBroker(str(tmp_path / "broker"))
    assert broker.read(spark, ["t"]).isEmpty()
    for delivery_id in (None, None, "batch-0", "batch-0"):
        publish_rows(spark.range(1), broker, ["t", "other"], delivery_id)
    assert to_multiset(broker.read(spark, ["t"])) == {("t", '{"id":0}', None): 3}


def test_size_limit_counts_bytes_and_saves_oversized_messages_intact(spark, tmp_path):
    broker = SizeLimitedBroker(
        FolderBroker(str(tmp_path / "broker")), max_message_bytes=12
    )
    df = create_small_dataframe(spark, [("éé",), ("ééx",)], "s string")
    with pytest.raises(PySparkException):
        publish_rows(df, broker, ["t"])
    publish_within_limit(df, broker, "t", 12, str(tmp_path / "long"))
    assert [row.value for row in broker.read(spark, ["t"]).collect()] == ['{"s":"éé"}']
    assert read_sorted_lines(tmp_path / "long") == ['{"s":"ééx"}']
