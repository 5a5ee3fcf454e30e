"""Message topics, backed by directories of ``(msg_offset, sent_at, msg_key, msg_value)`` rows or by Kafka."""

import posixpath
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.settings import BATCH_BYTES
from railgauge.sources.folders import Folder
from railgauge.sources.tables import Load, Table


class Topic(Table):
    """An append-only table whose offsets increase monotonically across loads but are not consecutive.

    Consumers track their progress by file, so loads are never rolled up.
    """

    def send(self, messages: DataFrame, name: str | None = None) -> Load:
        """Append sorted ``messages`` with ``msg_key`` and ``msg_value`` columns, assigning offsets in sort order.

        The sort order must have no ties, so that a retried task assigns the same offsets.
        """
        offset = F.monotonically_increasing_id() + self._next_offset()
        return self.append(
            messages.withColumns(
                {"msg_offset": offset, "sent_at": F.current_timestamp()}
            ),
            name,
        )

    def stream(self, max_batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the topic from the beginning, in offset order and in micro-batches of about ``max_batch_bytes``."""
        return stream_parquet(
            self.spark, self.path, self.layout.schema, max_batch_bytes
        )

    def _next_number(self, last_load: Load) -> int:
        return last_load.number + 1

    def _visible_loads(self, before: str | None) -> list[Load]:
        return list(
            takewhile(lambda load: load.name != before, sorted(self.history()))
        )[::-1]

    def _save(self, rows: DataFrame, path: str, gathered: bool) -> None:
        """Write the sorted messages without repartitioning.

        File streams read by modification time, so those times are set in file name order.
        """
        rows.write.parquet(path)
        Folder(self.spark, path).date_children_by_name()

    def _next_offset(self) -> int:
        for load in self.history():
            max_offset = self.read_loads(load).agg(F.max("msg_offset")).first()[0]
            if max_offset is not None:
                return max_offset + 1
        return 0


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream.

    By default each micro-batch reads all new files, so their order does not matter. ``max_batch_bytes`` splits
    a large backlog into several batches, and requires file modification times to be in offset order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # Use a glob that matches only this path, so it can be a single file or a directory that does not exist yet.
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from the earliest offset, using the message schema. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame, partition_bits: int = 16) -> DataFrame:
    """Convert Kafka records to messages, packing the partition into the offset's low bits to keep offsets unique."""
    return records.select(
        (F.shiftleft("offset", partition_bits) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
