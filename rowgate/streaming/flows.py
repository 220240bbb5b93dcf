"""Run a job spec's flow as a streaming query over a folder or Kafka topic."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rowgate.errors import SpecError
from rowgate.plans.checks import check_job
from rowgate.plans.runner import run_job
from rowgate.plans.spec import KAFKA, Flow, Sink, Source
from rowgate.session import file_stream
from rowgate.sources.brokers import Broker
from rowgate.sources.json_folders import parse_declared_schema, parse_json_lines
from rowgate.streaming.job import StreamingJob, batch_path


@dataclass
class FlowStream(StreamingJob):
    """Runs each micro-batch from a flow's single source through the flow's steps and sinks.

    The source must declare its schema, because a batch may lack a field that a rule checks. Each
    batch overwrites only its own `batch=N` partition of a sink's paths, so output accumulates.
    """

    flow: Flow
    broker: Broker

    def __post_init__(self) -> None:
        if len(self.flow.sources) != 1 or not self._source.options.schema:
            raise SpecError(
                f"To be streamed, '{self.flow.name}' needs one source with a schema"
            )
        check_job([self.flow], has_broker=True, given=[self._source.name])

    def source_lines(self) -> DataFrame:
        """Stream text lines from the source's path, which is a folder or, for KAFKA, a topic."""
        spark, source = self.storage.spark, self._source
        if source.format == KAFKA:
            return self.broker.stream(spark, [source.path]).select("value")
        return file_stream(spark).text(self.storage.locate(source.path)).select("value")

    def prepare(self, lines: DataFrame) -> DataFrame:
        """Parse JSON from a stream with a single text column, such as `source_lines`."""
        return parse_json_lines(
            lines, parse_declared_schema(self._source.options.schema)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run the flow with the batch in place of its source."""
        sinks = tuple(_sink_for_batch(sink, batch_id) for sink in self.flow.sinks)
        run_job(
            batch_df.sparkSession,
            [replace(self.flow, sources=(), sinks=sinks)],
            self.storage,
            self.broker,
            datasets={self._source.name: batch_df},
            run_id=self.delivery_id(batch_id),
        )

    @property
    def _source(self) -> Source:
        return self.flow.sources[0]


def _sink_for_batch(sink: Sink, batch_id: int) -> Sink:
    if sink.format == KAFKA:
        return sink
    return replace(
        sink, destinations=tuple(batch_path(p, batch_id) for p in sink.destinations)
    )
