"""Streaming jobs that maintain tables incrementally, updating rows when late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.status import count_delayed_entries
from railgauge.functions.times import floor_to_multiple
from railgauge.plans.readings import (
    to_boards,
    build_board_readings,
    deduplicate_by_feed_time,
    keep_delay_notices,
    clear_notices,
)
from railgauge.plans.weather import (
    BUCKET_COLUMN,
    bucket_bounds,
    bucket_weather,
    earliest_in_bucket,
)
from railgauge.schemas import BUCKET_MATCH, OBSERVATION
from railgauge.session import cached
from railgauge.settings import HOUR, MINUTE, WEATHER_BUCKET_SECONDS
from railgauge.sources.inputs import stream_table
from railgauge.sources.messages import decode_snapshots
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.batches import (
    drain_raw_topic,
    first_arrivals,
    start,
    extract_valid_snapshots,
)


def keep_line_board(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per line in ``line_board`` with its latest reading and the last time it was delayed.

    Readings are ordered by feed time, so a late-arriving reading never overwrites a newer one.
    """
    seen = warehouse.state("line-board", "seen_times")
    table = warehouse.table("line_board")

    def process_batch(batch: DataFrame, load: str) -> None:
        incoming = keep_delay_notices(
            extract_valid_snapshots(decode_snapshots(batch, for_cache=True))
        )
        with cached(incoming), first_arrivals(incoming, seen, load) as snapshots:
            candidates = build_board_readings(to_boards(snapshots)).selectExpr(
                "line",
                "timestamp_unix AS as_of_unix",
                "status",
                "delay_text",
                "IF(delay = 1, timestamp_unix, NULL) AS last_delayed_unix",
            )
            by_line = candidates.unionByName(table.read(before=load)).groupBy("line")
            latest = by_line.agg(
                *[
                    F.max(name).alias(name)
                    for name in ("as_of_unix", "last_delayed_unix")
                ],
                *[
                    F.max_by(name, "as_of_unix").alias(name)
                    for name in ("status", "delay_text")
                ],
            )
            table.replace(latest, load)

    return start(messages, process_batch, warehouse.checkpoint("line-board"), every)


def keep_sliding_counts(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    window_seconds: int = HOUR,
    slide_seconds: int = 15 * MINUTE,
) -> StreamingQuery:
    """Maintain counts of readings, delays and service changes per line and sliding window in ``sliding_counts``.

    Each batch increments the stored counts of the windows it affects, however old they are.
    """
    seen = warehouse.state("sliding-counts", "seen_times")
    table = warehouse.table("sliding_counts")
    keys = list(table.layout.key)
    count_cols = ("readings", "delays", "service_changes")
    first_start = (
        floor_to_multiple(F.col("timestamp_unix") - window_seconds, slide_seconds)
        + slide_seconds
    )
    window_starts = F.sequence(
        first_start,
        floor_to_multiple("timestamp_unix", slide_seconds),
        F.lit(slide_seconds),
    )

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(keys).agg(*[F.sum(name).alias(name) for name in count_cols])

    def process_batch(batch: DataFrame, load: str) -> None:
        incoming = clear_notices(
            extract_valid_snapshots(decode_snapshots(batch, for_cache=True))
        )
        with cached(incoming), first_arrivals(incoming, seen, load) as snapshots:
            readings = build_board_readings(to_boards(snapshots)).withColumn(
                "window_start_unix", F.explode(window_starts)
            )
            counts = readings.selectExpr(
                *keys,
                "1 AS readings",
                "delay AS delays",
                "service_change AS service_changes",
            )
            with cached(sum_counts(counts)) as increments:
                existing = table.read(before=load, near=increments).join(
                    increments, keys, "left_semi"
                )
                table.revise(sum_counts(increments.unionByName(existing)), load)

    return start(messages, process_batch, warehouse.checkpoint("sliding-counts"), every)


def match_weather(
    messages: DataFrame,
    observations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``status_weather`` by joining each feed time to the earliest observation in its time bucket.

    Either stream may arrive first, and the other arbitrarily late. Spark's stream-stream outer join would require
    a watermark and cannot retract rows, so each batch instead upserts the rows of the buckets it affects.
    """
    state = warehouse.state("match-weather", "bucket_weather")
    table = warehouse.table("status_weather")
    bucket = floor_to_multiple("timestamp_unix", WEATHER_BUCKET_SECONDS)

    def upsert_buckets(incoming: DataFrame, load: str) -> DataFrame:
        candidates = earliest_in_bucket(
            bucket_weather(incoming).select(*BUCKET_MATCH.names, BUCKET_COLUMN)
        )
        with cached(candidates):
            existing = state.read(before=load, near=candidates).join(
                candidates, BUCKET_COLUMN, "left_semi"
            )
            return state.read_loads(
                state.revise(earliest_in_bucket(candidates.unionByName(existing)), load)
            )

    def process_batch(batch: DataFrame, load: str) -> None:
        updated_buckets = upsert_buckets(batch.select(OBSERVATION.names), load).select(
            BUCKET_COLUMN
        )
        existing = table.read(
            before=load, near=bucket_bounds(updated_buckets, "timestamp_unix")
        )
        stale = (
            existing.drop(*BUCKET_MATCH.names)
            .withColumn(BUCKET_COLUMN, bucket)
            .join(updated_buckets, BUCKET_COLUMN, "left_semi")
        )

        snapshots = extract_valid_snapshots(
            decode_snapshots(batch.select("msg_offset", "msg_value").dropna())
        )
        num_delayed = F.coalesce(count_delayed_entries(), F.lit(0)).alias(
            "delayed_entries"
        )
        deduped = deduplicate_by_feed_time(
            snapshots.select("timestamp_unix", "msg_offset", num_delayed), "msg_offset"
        )
        with cached(
            deduped.drop("msg_offset").withColumn(BUCKET_COLUMN, bucket)
        ) as incoming:
            affected = table.unknown(incoming, load).unionByName(stale)
            table.revise(
                affected.join(state.read(near=affected), BUCKET_COLUMN, "left").fillna(
                    {"raining": 0}
                ),
                load,
            )

    combined = messages.unionByName(observations, allowMissingColumns=True)
    return start(combined, process_batch, warehouse.checkpoint("match-weather"), every)


def stream_current_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire raw topic and return the latest status of each line."""
    return drain_raw_topic(spark, data_dir, keep_line_board, "line_board")


def stream_sliding_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire raw topic and return per-line counts over one-hour windows that slide every 15 minutes."""
    return drain_raw_topic(spark, data_dir, keep_sliding_counts, "sliding_counts")


def stream_stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw topic and weather streams, and return each feed time with its weather."""
    warehouse = Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "status_messages")
    observations = stream_table(spark, data_dir, "weather_observations")
    match_weather(messages, observations, warehouse).awaitTermination()
    return warehouse.table("status_weather").read()
