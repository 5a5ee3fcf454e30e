"""Dashboard serving tables and the scheduled cycle that refreshes them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railgauge.functions.times import epoch_to_timestamp, zoned_text
from railgauge.jobs.publish import PublishReport, publish
from railgauge.plans.facts import CLASSIFICATION_COLUMNS, load_topic_facts
from railgauge.reports.panels import build_all_panels
from railgauge.schemas import FACT_KEY
from railgauge.settings import BATCH_BYTES
from railgauge.sources.inputs import read_table, read_tables
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.enrichment import consume_facts, enrich


@dataclass(frozen=True)
class CycleReport:
    """Result of a cycle: its publish report and the final row count of the serving table."""

    published: PublishReport
    served: int


def served(facts: DataFrame) -> DataFrame:
    """Return the facts with the timestamp and local time columns that the dashboard needs."""
    time_column = "timestamp_unix_status"
    return facts.withColumns(
        {
            "formatted_ts": epoch_to_timestamp(time_column),
            "local_time": zoned_text(time_column),
        }
    )


def rebuild_serving(facts: DataFrame, warehouse: Warehouse) -> int:
    """Rebuild the serving table from all facts, adding timestamp and local time, and return the row count.

    Readers keep seeing the old version until the new one is complete.
    """
    table = warehouse.table("serving")
    return table.read_loads(table.replace(served(facts))).count()


def refresh_dashboard(facts: DataFrame, warehouse: Warehouse) -> None:
    """Replace all panel metrics atomically, so the dashboard never mixes data from two refreshes."""
    warehouse.table("dashboard").replace(build_all_panels(facts))


def run_cycle(
    snapshots: DataFrame,
    cursor_log: DataFrame,
    warehouse: Warehouse,
    read_weather: Callable[..., DataFrame],
    max_batch_bytes: int = BATCH_BYTES,
) -> CycleReport:
    """Publish new snapshots, enrich them, store the new facts and rebuild the serving table.

    Stages run sequentially and each checkpoints its progress in the warehouse, so rerunning an interrupted
    cycle completes it. A backlog is processed in micro-batches of ``max_batch_bytes``.
    """
    publish_report = publish(snapshots, cursor_log, warehouse)
    enrich(
        warehouse.topic("status_messages").stream(max_batch_bytes),
        read_weather,
        warehouse,
    ).awaitTermination()
    consume_facts(
        warehouse.topic("processed_messages").stream(max_batch_bytes), warehouse
    ).awaitTermination()
    return CycleReport(
        publish_report,
        rebuild_serving(warehouse.table("delay_facts").read(), warehouse),
    )


def serving_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the serving table from the facts in the processed topic and return it."""
    warehouse = Warehouse.scratch(spark)
    rebuild_serving(load_topic_facts(spark, data_dir), warehouse)
    serving_rows = warehouse.table("serving").read()
    return serving_rows.select(
        *FACT_KEY,
        "formatted_ts",
        "local_time",
        "status",
        "temperature",
        "ozone",
        *CLASSIFICATION_COLUMNS
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all five panels from the facts in the processed topic and return their metrics."""
    warehouse = Warehouse.scratch(spark)
    refresh_dashboard(load_topic_facts(spark, data_dir), warehouse)
    return warehouse.table("dashboard").read()


def publish_to_serving_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one end-to-end cycle from the saved cursor and return the serving table."""
    warehouse = Warehouse.scratch(spark)
    read_weather = partial(read_table, spark, data_dir, "weather_observations")
    run_cycle(
        *read_tables(spark, data_dir, "status_snapshots", "cursor_log"),
        warehouse,
        read_weather
    )
    serving_rows = warehouse.table("serving").read()
    return serving_rows.select(
        *FACT_KEY,
        "formatted_ts",
        "status",
        "timestamp_unix_weather",
        *CLASSIFICATION_COLUMNS
    )
