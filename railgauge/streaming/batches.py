"""Shared streaming helpers for processing micro-batches and deduplicating feed times across them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railgauge.plans.readings import deduplicate_by_feed_time
from railgauge.schemas import SNAPSHOT
from railgauge.session import cached, small_partitions
from railgauge.sources.inputs import stream_table
from railgauge.sources.tables import Table
from railgauge.sources.warehouse import Warehouse, filter_accepted


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, load)`` for each micro-batch.

    The query triggers at the interval ``every``, or by default processes the available data and stops.

    ``load`` is a batch name that stays the same when Spark retries after a failure. ``process_batch`` should
    write under that name and read its state as of before that load. This makes retries idempotent: they
    complete the missing writes and skip the rest.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(run_batch).trigger(**trigger).start()


def extract_valid_snapshots(decoded: DataFrame) -> DataFrame:
    """Return the snapshot and offset of each decoded message that is well-formed and has a feed time."""
    return filter_accepted(decoded).select(*SNAPSHOT.names, "msg_offset")


@contextmanager
def first_arrivals(snapshots: DataFrame, seen: Table, load: str) -> Iterator[DataFrame]:
    """Yield the first message for each feed time not seen in earlier batches, and record them in ``seen`` on exit.

    ``snapshots`` should be cached, because its feed times are scanned up front. The result and shuffles inside the
    block may use as many partitions as that cache, so a larger backlog produces more tasks rather than larger ones.
    """
    unseen = seen.unknown(
        deduplicate_by_feed_time(snapshots, "msg_offset"), load, near=snapshots
    )
    with small_partitions(
        snapshots.sparkSession, snapshots.rdd.getNumPartitions()
    ), cached(unseen) as new_snapshots:
        yield new_snapshots
        seen.append(new_snapshots, load)


def drain_raw_topic(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    output_table: str,
) -> DataFrame:
    """Run ``job`` over the entire raw topic in ``data_dir`` using a scratch warehouse, and read ``output_table``."""
    warehouse = Warehouse.scratch(spark)
    job(stream_table(spark, data_dir, "status_messages"), warehouse).awaitTermination()
    return warehouse.table(output_table).read()
