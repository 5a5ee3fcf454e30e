"""Delay facts: one classified row per line and feed time, enriched with weather."""

from pyspark.sql import DataFrame, SparkSession

from railgauge.operators.dedupe import first_per_key
from railgauge.plans.readings import build_boards, entries
from railgauge.plans.weather import load_stores, join_earliest_weather
from railgauge.schemas import FACT, FACT_KEY, OBSERVATION
from railgauge.session import create_local_df
from railgauge.settings import CAUSE_KEYWORDS, SCALED_MEASURES
from railgauge.sources.inputs import read_table
from railgauge.sources.messages import decode_enriched
from railgauge.sources.warehouse import filter_accepted

# Columns derived during enrichment, and the default columns for displaying a fact.
CLASSIFICATION_COLUMNS = (
    "delay_text",
    "delay",
    "service_change",
    "raining",
    *SCALED_MEASURES,
    *CAUSE_KEYWORDS,
)
FACT_SUMMARY_COLUMNS = (
    *FACT_KEY,
    "rounded_timestamp",
    "timestamp_text",
    "status",
    "timestamp_unix_weather",
    "summary",
    "temperature",
    "ozone",
    *CLASSIFICATION_COLUMNS,
)


def build_enriched_entries(boards_with_weather: DataFrame) -> DataFrame:
    """Explode boards into entries with their weather, renaming the feed time to match the fact schema."""
    return entries(boards_with_weather).withColumnRenamed(
        "timestamp_unix", "timestamp_unix_status"
    )


def build_board_facts(boards_with_weather: DataFrame) -> DataFrame:
    """Build facts from boards, which must have unique feed times and at most one observation each."""
    return (
        build_enriched_entries(boards_with_weather)
        .filter("first_of_line")
        .selectExpr(*FACT.names)
    )


def facts(
    snapshots: DataFrame, observations: DataFrame | None = None, order: str = "oid"
) -> DataFrame:
    """Build facts from snapshots, keeping the first snapshot by ``order`` for each feed time.

    This directly computes the same rows as the publish, enrich and consume pipeline. Null lines are
    treated as a single line. Without ``observations``, the facts have no weather data.
    """
    if observations is None:
        observations = create_local_df(snapshots.sparkSession, [], OBSERVATION)
    return build_board_facts(
        join_earliest_weather(build_boards(snapshots, order), observations)
    )


def extract_deduplicated_facts(decoded: DataFrame) -> DataFrame:
    """Extract facts from decoded processed messages, keeping the entire lowest-offset row per line and feed time."""
    accepted = filter_accepted(decoded).selectExpr(*FACT.names, "msg_offset")
    deduplicated = first_per_key(
        accepted, ["timestamp_unix_status", "line"], "msg_offset", all_columns_used=True
    )
    return deduplicated.drop("msg_offset")


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the snapshot and weather stores in ``data_dir``."""
    return facts(*load_stores(spark, data_dir))


def load_topic_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the processed topic in ``data_dir``."""
    return extract_deduplicated_facts(
        decode_enriched(read_table(spark, data_dir, "processed_messages"))
    )
