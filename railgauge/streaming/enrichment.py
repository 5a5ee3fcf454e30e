"""The streaming pipeline from the raw topic through the processed topic to the fact table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railgauge.functions.times import floor_to_multiple
from railgauge.plans.facts import (
    CLASSIFICATION_COLUMNS,
    FACT_SUMMARY_COLUMNS,
    build_enriched_entries,
    extract_deduplicated_facts,
)
from railgauge.plans.readings import to_boards, keep_delay_notices
from railgauge.plans.weather import BUCKET_COLUMN, bucket_bounds, join_all_weather
from railgauge.session import cached, create_local_df
from railgauge.settings import WEATHER_BUCKET_SECONDS
from railgauge.sources.exports import Sink
from railgauge.sources.inputs import read_table, stream_table
from railgauge.sources.messages import (
    decode_enriched,
    decode_snapshots,
    encode_enriched,
    extract_enriched_fields,
)
from railgauge.sources.warehouse import Warehouse, clear_source_if_accepted
from railgauge.streaming.batches import first_arrivals, start, extract_valid_snapshots

# Boards are published in this order, preserving entry order within each board. The first message for a line and
# feed time, which is the one the consumer keeps, is therefore its first entry with its earliest observation.
_SEND_ORDER = ("timestamp_unix", "timestamp_unix_weather", "observation_id")


def enrich(
    messages: DataFrame,
    read_weather: Callable[..., DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Enrich raw messages with weather, publishing one message per entry and observation in the same time bucket.

    Only the first message for each feed time is processed, however late it arrives. Invalid messages are quarantined.
    ``read_weather(near=times)``, such as ``Table.read``, is called for each batch, so that a long-running job sees
    new observations and scans only the batch's days. Each batch's output is also written to ``sink``, if given.
    """
    seen = warehouse.state("enrich", "seen_times")
    topic = warehouse.topic("processed_messages")

    def process_batch(batch: DataFrame, load: str) -> None:
        incoming = keep_delay_notices(decode_snapshots(batch, for_cache=True))
        with cached(clear_source_if_accepted(incoming, "msg_value")) as decoded:
            warehouse.quarantine("status_messages", decoded, load)
            with first_arrivals(
                extract_valid_snapshots(decoded), seen, load
            ) as snapshots:
                if snapshots.isEmpty():
                    return
                buckets = snapshots.select(
                    floor_to_multiple("timestamp_unix", WEATHER_BUCKET_SECONDS).alias(
                        BUCKET_COLUMN
                    )
                )
                joined = join_all_weather(
                    to_boards(snapshots),
                    read_weather(near=bucket_bounds(buckets, "time_unix")),
                )
                published_load = topic.send(
                    encode_enriched(
                        build_enriched_entries(joined.orderBy(*_SEND_ORDER))
                    ),
                    load,
                )
        if sink:
            warehouse.deliver("processed_messages", published_load, sink)

    return start(messages, process_batch, warehouse.checkpoint("enrich"), every)


def consume_facts(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load processed messages into the fact table, deduplicated by line and feed time (first write wins).

    Invalid messages are quarantined. ``consume_log`` gets one row per batch with the counts of messages
    read, rejected, inserted and skipped as duplicates.
    """
    table = warehouse.table("delay_facts")
    log = warehouse.table("consume_log")

    def process_batch(batch: DataFrame, load: str) -> None:
        with cached(
            clear_source_if_accepted(decode_enriched(batch), "msg_value")
        ) as decoded:
            num_read, num_rejected = decoded.agg(
                F.count("*"), F.count("reject_reason")
            ).first()
            if num_rejected:
                warehouse.quarantine("processed_messages", decoded, load)
            num_inserted = table.read_loads(
                table.insert_new(extract_deduplicated_facts(decoded), load)
            ).count()
        log_row = (
            load,
            num_read,
            num_rejected,
            num_inserted,
            num_read - num_rejected - num_inserted,
        )
        log.append(create_local_df(warehouse.spark, [log_row], log.layout.schema), load)

    return start(messages, process_batch, warehouse.checkpoint("consume"), every)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the entire raw topic as a stream and return the decoded processed topic."""
    warehouse = Warehouse.scratch(spark)
    messages = stream_table(spark, data_dir, "status_messages")
    enrich(
        messages,
        partial(read_table, spark, data_dir, "weather_observations"),
        warehouse,
    ).awaitTermination()
    return extract_enriched_fields(
        warehouse.topic("processed_messages").read(),
        "rounded_timestamp",
        "timestamp_text",
        "timestamp_unix_status",
        "oid",
        "line",
        "status",
        "observation_id",
        "timestamp_unix_weather",
        "summary",
        "temperature",
        "ozone",
        *CLASSIFICATION_COLUMNS,
    )


def processed_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire processed topic as a stream and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    consume_facts(
        stream_table(spark, data_dir, "processed_messages"), warehouse
    ).awaitTermination()
    return warehouse.table("delay_facts").read().select(*FACT_SUMMARY_COLUMNS)
