"""Jobs that write to external systems: incremental message delivery and full exports of the serving data."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.times import local_date
from railgauge.jobs.publish import get_max_cursor, publish
from railgauge.jobs.serving import served
from railgauge.plans.facts import facts
from railgauge.schemas import MESSAGE, SNAPSHOT, TABLES
from railgauge.session import materialize, new_scratch_path
from railgauge.sources.exports import Sink
from railgauge.sources.inputs import read_table, read_tables
from railgauge.sources.messages import decode_snapshots, extract_enriched_fields
from railgauge.sources.warehouse import Warehouse, filter_accepted
from railgauge.streaming.enrichment import enrich


@dataclass(frozen=True)
class DeliveryReport:
    """Number of messages sent to each sink in one run."""

    raw: int
    processed: int


def deliver_topics(
    snapshots: DataFrame,
    read_weather: Callable[..., DataFrame],
    warehouse: Warehouse,
    raw: Sink,
    processed: Sink,
) -> DeliveryReport:
    """Publish and enrich snapshots newer than the warehouse cursor, and send the new messages to the two sinks."""

    def get_delivered_counts() -> list[int]:
        return [
            warehouse.delivered(topic)
            for topic in ("status_messages", "processed_messages")
        ]

    initial_counts = get_delivered_counts()
    publish(snapshots, warehouse.table("cursor_log").read(), warehouse, sink=raw)
    enrich(
        warehouse.topic("status_messages").stream(),
        read_weather,
        warehouse,
        sink=processed,
    ).awaitTermination()
    return DeliveryReport(
        *(
            after - before
            for after, before in zip(get_delivered_counts(), initial_counts)
        )
    )


def export_serving(facts_df: DataFrame, target: Sink) -> int:
    """Overwrite ``target`` with one document per fact and return the number of documents written."""
    return target.replace(served(facts_df))


def topic_sink_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver both topics in two runs, split at the saved cursor, and count the delivered messages per snapshot."""
    warehouse = Warehouse.scratch(spark)
    snapshots, cursor_log = read_tables(
        spark, data_dir, "status_snapshots", "cursor_log"
    )
    read_weather = partial(read_table, spark, data_dir, "weather_observations")
    raw_sink, processed_sink = (
        Sink("parquet", {"path": new_scratch_path(spark)}) for _ in range(2)
    )

    is_after_cursor = F.col("timestamp_unix") > F.lit(get_max_cursor(cursor_log)).cast(
        "long"
    )
    deliver_topics(
        snapshots.filter(~is_after_cursor.eqNullSafe(True)),
        read_weather,
        warehouse,
        raw_sink,
        processed_sink,
    )
    first_run_max_offset = (
        raw_sink.read(spark, MESSAGE).agg(F.max("msg_offset")).first()[0]
    )
    deliver_topics(snapshots, read_weather, warehouse, raw_sink, processed_sink)

    raw_counts = (
        raw_sink.read(spark, MESSAGE)
        .groupBy(F.col("msg_key").alias("oid"))
        .agg(
            F.when(F.min("msg_offset") <= F.lit(first_run_max_offset), 1)
            .otherwise(2)
            .alias("run_no"),
            F.min(
                F.from_json("msg_value", "timestamp_unix BIGINT")["timestamp_unix"]
            ).alias("timestamp_unix"),
            F.count("*").alias("raw_messages"),
        )
    )
    agg_exprs = {
        "enriched_messages": F.count("*"),
        "delayed_messages": F.sum("delay"),
        "rainy_messages": F.sum("raining"),
    }
    enriched_counts = extract_enriched_fields(
        processed_sink.read(spark, MESSAGE), "oid", "delay", "raining"
    ).groupBy("oid")
    enriched_counts = enriched_counts.agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return raw_counts.join(enriched_counts, "oid", "left").fillna(0, list(agg_exprs))


def serving_export_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export facts from stored snapshots, overwrite them with facts from the raw topic, and summarize each export."""
    snapshots, messages, weather = read_tables(
        spark, data_dir, "status_snapshots", "status_messages", "weather_observations"
    )
    published_snapshots = filter_accepted(decode_snapshots(messages)).select(
        *SNAPSHOT.names, "msg_offset"
    )
    target = Sink("parquet", {"path": f"{new_scratch_path(spark)}/serving"})

    def export_and_summarize(export_no: int, facts_df: DataFrame) -> DataFrame:
        export_serving(facts_df, target)
        group_keys = (
            F.lit(export_no).alias("export_no"),
            "line",
            local_date("timestamp_unix_status").alias("local_date"),
        )
        summary_df = (
            target.read(spark, TABLES["serving"].schema)
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("documents"),
                F.count_distinct("timestamp_unix_status").alias("feed_times"),
                F.sum("delay").alias("delays"),
                F.sum("service_change").alias("service_changes"),
                F.count("timestamp_unix_weather").alias("with_weather"),
                F.sum("raining").alias("rainy"),
            )
        )
        return materialize(summary_df)

    first_summary_df = export_and_summarize(1, facts(snapshots, weather))
    return first_summary_df.unionByName(
        export_and_summarize(2, facts(published_snapshots, weather, order="msg_offset"))
    )
