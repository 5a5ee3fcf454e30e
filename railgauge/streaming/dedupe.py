"""Streaming deduplication of the raw topic by feed time, with unbounded or watermarked state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.status import entry_count
from railgauge.plans.readings import deduplicate_by_feed_time
from railgauge.settings import PUBLISH_SECONDS
from railgauge.sources.messages import decode_snapshots
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.batches import drain_raw_topic, start, extract_valid_snapshots

# The initial watermark is the Unix epoch, so events at or before it count as late. Event times are clamped to this
# many seconds around the epoch and shifted forward by as many, so zero and negative feed times are handled normally.
_EVENT_TIME_SHIFT = 10**11


def dedupe(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the first message for each feed time to ``unique_snapshots``, however late it arrives.

    The output table also serves as the deduplication state.
    """
    table = warehouse.table("unique_snapshots")

    def process_batch(batch: DataFrame, load: str) -> None:
        table.insert_new(
            deduplicate_by_feed_time(
                extract_valid_snapshots(decode_snapshots(batch)), "msg_offset"
            ),
            load,
        )

    return start(messages, process_batch, warehouse.checkpoint("dedupe"), every)


def dedupe_recent(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    horizon_seconds: int = PUBLISH_SECONDS,
) -> StreamingQuery:
    """Append each feed time to ``timely_snapshots`` at most once, with a watermark delay of ``horizon_seconds``.

    Messages older than the watermark are dropped, because they can no longer be distinguished from replays.

    ``dropDuplicates`` would shuffle every duplicate of a stale document to one task, whereas an aggregation
    combines them map-side. It emits a feed time whenever a batch updates it, so only times first seen in the
    current batch are written. Its state is one offset and two batch timestamps per feed time. The snapshots
    bypass the state store and are matched to the ``is_new`` flags in a single per-batch aggregation, so each
    batch is read once and never cached.
    """
    snapshots = extract_valid_snapshots(decode_snapshots(messages))
    clamped = F.greatest(
        F.least("timestamp_unix", F.lit(_EVENT_TIME_SHIFT)),
        F.lit(1 - _EVENT_TIME_SHIFT),
    )
    time_cols = {
        "event_time": F.timestamp_seconds(clamped + _EVENT_TIME_SHIFT),
        "batch_time": F.current_timestamp(),
    }
    updates = (
        snapshots.select("timestamp_unix", "msg_offset")
        .withColumns(time_cols)
        .withWatermark("event_time", f"{horizon_seconds} seconds")
        .groupBy("event_time", "timestamp_unix")
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    table = warehouse.table("timely_snapshots")
    first_snapshot = F.min_by(
        F.struct(*snapshots.columns), F.when(F.isnull("is_new"), F.col("msg_offset"))
    )

    def process_batch(batch: DataFrame, load: str) -> None:
        if any(committed.name == load for committed in table.recent_loads()):
            # The state store commits only if the whole batch is evaluated, even when its rows are already written.
            batch.count()
            return
        deduped = batch.groupBy("timestamp_unix").agg(
            first_snapshot.alias("first"), F.bool_or("is_new").alias("is_new")
        )
        table.append(deduped.filter("is_new").select("first.*"), load)

    combined = snapshots.unionByName(
        updates.select("timestamp_unix", "msg_offset", "is_new"),
        allowMissingColumns=True,
    )
    return start(
        combined,
        process_batch,
        warehouse.checkpoint("dedupe-recent"),
        every,
        output_mode="update",
    )


def stream_snapshot_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw topic as a stream and return exactly one row per feed time."""
    deduped = drain_raw_topic(spark, data_dir, dedupe, "unique_snapshots")
    return deduped.select(
        "timestamp_unix",
        "msg_offset",
        "oid",
        "timestamp_text",
        entry_count().alias("entry_count"),
    )


def stream_dedupe_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw topic by feed time with a five-hour watermark and return the remaining rows."""
    deduped = drain_raw_topic(spark, data_dir, dedupe_recent, "timely_snapshots")
    return deduped.select(
        "timestamp_unix", "msg_offset", "oid", entry_count().alias("entry_count")
    )
