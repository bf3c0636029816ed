"""Message topics backed by Kafka or by a folder that emulates it.

Both implementations provide ``segment``, ``msg_id``, ``arrived_at`` and ``payload``. Messages with
the same key are ordered by ``segment``, then ``msg_id``.
"""

import re
import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.schemas import LONG, MESSAGE, build_schema
from candlewick.sources.folders import Folder

MESSAGE_ORDER = ("segment", "msg_id")
# A row group is read by a single task, and Parquet's default of 128 MiB takes minutes to parse.
_ROW_GROUP_BYTES = 1 << 20


class Topic(Protocol):
    def publish(self, messages: DataFrame, segment: int | None = None) -> None:
        """Publish rows with ``key``, ``msg_id``, ``arrived_at`` and ``payload`` columns."""

    def subscribe(self) -> DataFrame:
        """Return a stream of all messages, starting from the earliest."""

    def subscribe_from_end(self, state_folder: str) -> DataFrame:
        """Return a stream of the messages that arrive after the subscriber first starts."""


class FolderTopic:
    """A file-based topic that writes one numbered Parquet segment per :meth:`publish` call.

    Supports a single publisher and stores messages, or decoded rows with a custom ``schema``. A
    subscriber reads at most ``batch_limit`` files per micro-batch. Spark reads the oldest files
    first, so if an ``order`` column is given, each segment is range-partitioned by it and the
    file modification times are set in the same order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = MESSAGE,
        order: str | None = None,
        batch_limit: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = order
        self.batch_limit = batch_limit
        self._folder = Folder(spark, path)
        self._folder.create()

    def end(self) -> int:
        """Return the next segment number."""
        return max(self._folder.numbers("segment="), default=-1) + 1

    def publish(self, messages: DataFrame, segment: int | None = None) -> None:
        """Append a segment atomically. Does nothing if the given ``segment`` already exists."""
        segment = self.end() if segment is None else segment
        if self._folder.holds(f"segment={segment}"):
            return
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        df = messages.select(*self.schema.names)
        writer = (df.orderBy(self.order) if self.order else df).write
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{self.path}/{staging_dir}"
        )
        if self.order:
            previous_segment = Folder(self.spark, f"{self.path}/segment={segment - 1}")
            Folder(self.spark, f"{self.path}/{staging_dir}").date_in_order(
                previous_segment.last_modified()
            )
        self._folder.rename(staging_dir, f"segment={segment}")

    def read(self) -> DataFrame:
        """Return everything published so far as a batch DataFrame."""
        return self.spark.read.schema(build_schema(self.schema, segment=LONG)).parquet(
            self.path
        )

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.schema(build_schema(self.schema, segment=LONG))
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        return reader.parquet(self.path)

    def subscribe_from_end(self, state_folder: str) -> DataFrame:
        """Stream from the topic's end as of the first call, which is saved in ``state_folder``.

        Partition pruning skips earlier segments, so the backlog is not read.
        """
        state = Folder(self.spark, state_folder)
        if not state.numbers("first_segment="):
            state.mark(f"first_segment={self.end()}")
        return self.subscribe().filter(
            f"segment >= {min(state.numbers('first_segment='))}"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. A subscriber reads at most ``batch_limit`` messages per micro-batch.

    Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
    """

    spark: SparkSession
    servers: str
    name: str
    batch_limit: int | None = None

    def publish(self, messages: DataFrame, segment: int | None = None) -> None:
        """Publish with at-least-once delivery; consumers handle duplicates caused by retries."""
        options = {
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            "topic": self.name,
        }
        writer = to_kafka_records(messages).write.format("kafka").options(**options)
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def subscribe(self) -> DataFrame:
        return self._stream("earliest")

    def subscribe_from_end(self, state_folder: str) -> DataFrame:
        """Start at the latest offsets. The checkpoint stores them, so no extra state is needed."""
        return self._stream("latest")

    def _stream(self, starting_offsets: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        reader = reader.option("kafka.bootstrap.servers", self.servers)
        if self.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", self.batch_limit)
        return from_kafka_records(
            reader.options(subscribe=self.name, startingOffsets=starting_offsets).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka ``key`` and ``value``, partitioned to preserve per-key order."""
    sorted_df = messages.repartition("key").sortWithinPartitions("msg_id")
    return sorted_df.selectExpr(
        "CAST(key AS BINARY) AS key", "CAST(payload AS BINARY) AS value"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages: partition maps to ``segment``, offset to ``msg_id``."""
    return records.selectExpr(
        "offset AS msg_id",
        "timestamp AS arrived_at",
        "CAST(value AS STRING) AS payload",
        "CAST(partition AS BIGINT) AS segment",
    )


def open_topic(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if kafka_match := re.fullmatch(r"kafka://([^/]+)/(.+)", address):
        return KafkaTopic(
            spark, servers=kafka_match[1], name=kafka_match[2], batch_limit=batch_limit
        )
    return FolderTopic(spark, address, order="msg_id", batch_limit=batch_limit)
