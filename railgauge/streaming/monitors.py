"""Streaming monitors for late-arriving snapshots and long-running delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.basics import total
from railgauge.functions.times import floor_to_multiple
from railgauge.operators.joins import interval_join
from railgauge.operators.sequences import with_preceding
from railgauge.plans.episodes import build_episodes
from railgauge.plans.readings import to_boards, build_board_readings, clear_notices
from railgauge.session import cached
from railgauge.settings import HOUR, MAX_GAP_SECONDS, MINUTE, PUBLISH_SECONDS
from railgauge.sources.messages import decode_snapshots
from railgauge.sources.tables import Table
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.batches import (
    drain_raw_topic,
    first_arrivals,
    start,
    extract_valid_snapshots,
)

# Offsets are unique, so this caps the messages per block. Ten billion consecutive offsets span about 150,000 blocks.
_OFFSET_BLOCK = 2**16


def flag_late(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    allowed_seconds: int = PUBLISH_SECONDS,
) -> StreamingQuery:
    """Append messages more than ``allowed_seconds`` behind the high-water mark to ``late_messages``.

    ``first_copy`` marks messages that are not replays, which deduplication with that watermark delay would drop.
    """
    seen_table = warehouse.state("flag-late", "seen_times")
    high_water_table = warehouse.state("flag-late", "high_water")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        timestamps_df = extract_valid_snapshots(decode_snapshots(batch_df)).select(
            "msg_offset", "timestamp_unix"
        )
        with cached(timestamps_df), first_arrivals(
            timestamps_df, seen_table, load_id
        ) as first_arrivals_df:
            high_water_df = _with_high_water_mark(
                timestamps_df, high_water_table, load_id
            )
            lateness_df = high_water_df.withColumn(
                "lateness_seconds", F.col("high_water_unix") - F.col("timestamp_unix")
            )
            late_df = lateness_df.filter(F.col("lateness_seconds") > allowed_seconds)
            flagged_df = late_df.join(
                first_arrivals_df.selectExpr("msg_offset", "true AS first_copy"),
                "msg_offset",
                "left",
            )
            warehouse.table("late_messages").insert_new(
                flagged_df.fillna({"first_copy": False}), load_id
            )

    return start(messages, process_batch, warehouse.checkpoint("flag-late"), every)


def alert_long_delays(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    after_seconds: int = 30 * MINUTE,
) -> StreamingQuery:
    """Append one row to ``delay_alerts`` as soon as a line has been delayed for ``after_seconds``.

    Alerts cannot be retracted, so only messages that advance the high-water mark are processed. An episode
    that is still open at the end of a batch is carried into the next as a single aggregated reading.
    """
    high_water_table = warehouse.state("alert-delays", "high_water")
    open_episodes_table = warehouse.state("alert-delays", "open_episodes")

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(
            clear_notices(
                extract_valid_snapshots(decode_snapshots(batch_df, for_cache=True))
            )
        ) as snapshots_df:
            high_water_df = _with_high_water_mark(
                snapshots_df, high_water_table, load_id
            )
            in_order_df = high_water_df.filter(
                "high_water_unix IS NULL OR timestamp_unix > high_water_unix"
            )
            new_readings_df = build_board_readings(to_boards(in_order_df)).selectExpr(
                "line",
                "timestamp_unix",
                "delay",
                "timestamp_unix AS since_unix",
                "1L AS weight",
            )
            carryover_df = open_episodes_table.read(before=load_id).selectExpr(
                "line",
                "end_unix AS timestamp_unix",
                "1 AS delay",
                "start_unix AS since_unix",
                "readings AS weight",
            )
            readings_df = new_readings_df.unionByName(carryover_df)
            with cached(
                build_episodes(readings_df, {"since_unix": F.min, "weight": F.sum})
            ) as episodes_df:
                warehouse.table("delay_alerts").append(
                    _find_new_alerts(episodes_df, readings_df, after_seconds), load_id
                )
                open_df = episodes_df.filter("next_unix IS NULL")
                open_episodes_table.replace(
                    open_df.selectExpr(
                        "line",
                        "since_unix AS start_unix",
                        "end_unix",
                        "weight AS readings",
                    ),
                    load_id,
                )

    return start(messages, process_batch, warehouse.checkpoint("alert-delays"), every)


def _with_high_water_mark(
    snapshots_df: DataFrame, high_water_table: Table, load_id: str
) -> DataFrame:
    """Add ``high_water_unix``, the maximum feed timestamp at any lower offset, and save the mark for the next batch."""
    state_row = high_water_table.read(before=load_id).first()
    previous_mark = F.lit(state_row.high_water_unix if state_row else None).cast("long")
    high_water_table.replace(
        snapshots_df.agg(
            F.greatest(F.max("timestamp_unix"), previous_mark).alias("high_water_unix")
        ),
        load_id,
    )
    block = floor_to_multiple("msg_offset", _OFFSET_BLOCK)
    high_water_df = with_preceding(
        snapshots_df,
        "high_water_unix",
        F.max,
        "timestamp_unix",
        order="msg_offset",
        block=block,
    )
    return high_water_df.withColumn(
        "high_water_unix", F.greatest("high_water_unix", previous_mark)
    )


def _find_new_alerts(
    episodes_df: DataFrame, readings_df: DataFrame, after_seconds: int
) -> DataFrame:
    """Return an alert for each episode whose duration reaches ``after_seconds`` in this batch."""
    due_time = F.col("since_unix") + after_seconds
    newly_due_df = episodes_df.filter(
        (F.col("start_unix") < due_time) & (due_time <= F.col("end_unix"))
    )
    intervals_df = newly_due_df.select(
        "line", F.col("since_unix").alias("start_unix"), due_time.alias("due_unix")
    )
    delayed_df = readings_df.filter("delay = 1").select(
        "line", "timestamp_unix", "weight"
    )
    max_alert_time = F.col("due_unix") + MAX_GAP_SECONDS
    joined_df = interval_join(
        intervals_df,
        delayed_df,
        "start_unix",
        max_alert_time,
        "timestamp_unix",
        keys=["line"],
        width=HOUR,
    )
    is_due = F.col("timestamp_unix") >= F.col("due_unix")
    return joined_df.groupBy("line", "start_unix").agg(
        F.min(F.when(is_due, F.col("timestamp_unix"))).alias("alert_unix"),
        (total("weight", where=~is_due) + 1).alias("readings"),
    )


def stream_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire raw topic and return the messages that arrived more than one publish interval late."""
    return drain_raw_topic(spark, data_dir, flag_late, "late_messages")


def stream_long_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire raw topic and return the alerts for delays lasting at least 30 minutes."""
    return drain_raw_topic(spark, data_dir, alert_long_delays, "delay_alerts")
