"""Jobs that publish new snapshots to the raw topic and validate its messages."""

from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.status import entry_count, count_text_chars
from railgauge.operators.lookup import filter_rows_after
from railgauge.session import cached, create_local_df, small_partitions
from railgauge.sources.exports import Sink
from railgauge.sources.inputs import read_table, read_tables, estimate_partition_count
from railgauge.sources.messages import decode_snapshots, encode_snapshots
from railgauge.sources.warehouse import Warehouse, clear_source_if_accepted


@dataclass(frozen=True)
class PublishReport:
    """Result of a publish run: the number of snapshots found after the cursor, the number sent, and the final cursor."""

    found: int
    sent: int
    cursor: int | None


def get_max_cursor(cursor_log: DataFrame) -> int | None:
    """Return the high-water mark across all runs, which is not necessarily the latest log entry."""
    return cursor_log.agg(F.max("last_timestamp_unix")).first()[0]


def publish(
    snapshots: DataFrame,
    cursor_log: DataFrame,
    warehouse: Warehouse,
    sink: Sink | None = None,
) -> PublishReport:
    """Publish snapshots after the cursor to the raw topic, ordered by timestamp and arrival, then advance the cursor.

    If there is no cursor, all snapshots are sent. The warehouse keeps its own copy of ``cursor_log`` and appends
    to it only once all messages have reached the topic and ``sink``. If a run is interrupted before then, the next
    run detects the messages already published and sends only the rest. A run with no new snapshots writes nothing.
    """
    log = warehouse.table("cursor_log")
    topic = warehouse.topic("status_messages")
    cursor = get_max_cursor(cursor_log.unionByName(log.read()))
    pending = filter_rows_after(snapshots, "timestamp_unix", cursor)
    found_count, new_cursor, num_partitions = (
        encode_snapshots(pending)
        .agg(F.count("*"), F.max("timestamp_unix"), estimate_partition_count())
        .first()
    )

    load_prefix = f"after-{cursor}-attempt"
    unsent_count = found_count
    if loads := sorted(
        takewhile(lambda load: load.name.startswith(load_prefix), topic.history())
    ):
        pending = pending.join(
            topic.read_loads(*loads).selectExpr("msg_key AS oid"), "oid", "left_anti"
        )
        unsent_count = pending.count()
    if unsent_count:
        with small_partitions(pending.sparkSession, num_partitions):
            loads.append(
                topic.send(
                    encode_snapshots(pending.orderBy("timestamp_unix", "oid")),
                    f"{load_prefix}-{len(loads)}",
                )
            )
    if sink:
        for load in loads:
            warehouse.deliver("status_messages", load, sink)
    if new_cursor is None:
        return PublishReport(found_count, unsent_count, cursor)

    cursor_entry = create_local_df(
        warehouse.spark, [(new_cursor, datetime.now(UTC))], log.layout.schema
    )
    log.append(cursor_log.exceptAll(log.read()).unionByName(cursor_entry))
    return PublishReport(found_count, unsent_count, new_cursor)


def check_messages(messages: DataFrame, warehouse: Warehouse) -> None:
    """Log a summary of each raw message in ``message_log`` and quarantine invalid messages."""
    summary_columns = {
        "outcome": F.coalesce("reject_reason", F.lit("ok")),
        "entry_count": entry_count(),
        "text_chars": count_text_chars(),
    }
    decoded = clear_source_if_accepted(
        decode_snapshots(messages, for_cache=True), "msg_value"
    )
    with cached(decoded.withColumns(summary_columns).drop("lines")) as summaries:
        warehouse.table("message_log").insert_new(summaries)
        warehouse.quarantine("status_messages", summaries)


def incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshots after the saved cursor and return the topic's messages with the new cursor."""
    warehouse = Warehouse.scratch(spark)
    report = publish(
        *read_tables(spark, data_dir, "status_snapshots", "cursor_log"), warehouse
    )
    content = F.from_json(
        "msg_value", "timestamp_unix BIGINT, lines ARRAY<STRUCT<line: STRING>>"
    )
    messages = warehouse.topic("status_messages").read().withColumn("content", content)
    return messages.select(
        "msg_key",
        "msg_value",
        "content.timestamp_unix",
        entry_count("content.lines").alias("entry_count"),
        F.lit(report.cursor).cast("long").alias("new_cursor"),
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw topic in batch and return the validation outcome of each message."""
    warehouse = Warehouse.scratch(spark)
    check_messages(read_table(spark, data_dir, "status_messages"), warehouse)
    return warehouse.table("message_log").read()
