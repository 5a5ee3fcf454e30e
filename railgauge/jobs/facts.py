"""Batch jobs that build, backfill and repair the fact table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.operators.merge import apply_patches, merge_patches
from railgauge.plans.facts import FACT_SUMMARY_COLUMNS, build_board_facts, facts
from railgauge.plans.readings import build_boards
from railgauge.plans.weather import (
    BUCKET_COLUMN,
    bucket_bounds,
    bucket_weather,
    earliest_in_bucket,
    load_stores,
    join_earliest_weather,
)
from railgauge.schemas import FACT, FACT_KEY, SNAPSHOT
from railgauge.session import cached
from railgauge.settings import HOUR
from railgauge.sources.inputs import read_table, read_tables
from railgauge.sources.messages import PATCH, decode_snapshots, decode_updates
from railgauge.sources.tables import Load, repartition_by_time
from railgauge.sources.warehouse import (
    Warehouse,
    filter_accepted,
    clear_source_if_accepted,
)


@dataclass(frozen=True)
class InsertReport:
    """Result of a fact table load, with the number of rows inserted and skipped as already stored."""

    load: Load
    inserted: int
    skipped: int


def build_facts(
    snapshots: DataFrame, observations: DataFrame, warehouse: Warehouse
) -> None:
    """Rebuild the fact table from snapshots and weather observations, and quarantine snapshots with no timestamp.

    Boards are repartitioned for the write before being exploded into lines, so the facts are never shuffled.
    """
    boards_with_weather = repartition_by_time(
        join_earliest_weather(build_boards(snapshots), observations), "timestamp_unix"
    )
    warehouse.table("delay_facts").replace(
        build_board_facts(boards_with_weather), gathered=True
    )
    missing_timestamp = snapshots.filter("timestamp_unix IS NULL")
    warehouse.quarantine(
        "snapshots", missing_timestamp.withColumn("reject_reason", F.lit("no_time"))
    )


def insert_facts(new_facts: DataFrame, warehouse: Warehouse) -> InsertReport:
    """Insert facts with a new (line, timestamp) key. Existing rows are kept even if the incoming values differ.

    The input is not cached: counting its rows and finding its timestamps reads only a column or two, which is cheaper.
    """
    table = warehouse.table("delay_facts")
    load = table.append(table.unknown(new_facts))
    inserted_count = table.read_loads(load).count()
    return InsertReport(
        load,
        inserted_count,
        skipped=new_facts.count() - inserted_count if load.number else 0,
    )


def catch_up(
    messages: DataFrame,
    snapshots: DataFrame,
    observations: DataFrame | None,
    warehouse: Warehouse,
) -> dict[str, InsertReport]:
    """Load facts from the raw ``topic``, then backfill any missing ones from the snapshot ``store``."""
    published = filter_accepted(decode_snapshots(messages)).select(
        *SNAPSHOT.names, "msg_offset"
    )
    return {
        "topic": insert_facts(
            facts(published, observations, order="msg_offset"), warehouse
        ),
        "store": insert_facts(facts(snapshots, observations), warehouse),
    }


def filter_on_time_observations(
    observations: DataFrame, allowed_seconds: int = HOUR
) -> DataFrame:
    """Return the observations stored at most ``allowed_seconds`` after their event time."""
    deadline_micros = (
        F.col("time_unix").cast("decimal(19)") + allowed_seconds
    ) * 1_000_000
    return observations.filter(F.unix_micros("stored_at") <= deadline_micros)


def repair_weather(
    observations: DataFrame, warehouse: Warehouse, allowed_seconds: int = HOUR
) -> None:
    """Update stored facts with weather observations that arrived too late for the original enrichment.

    Affected buckets are identified from the weather data alone, and only their time ranges are read from
    the fact table. Only changed facts are written. Each observation change is logged once in
    ``weather_repair_log``, so the repair is idempotent for both tables.
    """
    table = warehouse.table("delay_facts")
    expected_weather = earliest_in_bucket(bucket_weather(observations))
    on_time_weather = earliest_in_bucket(
        bucket_weather(filter_on_time_observations(observations, allowed_seconds))
    )
    weather_columns = [
        name
        for name in FACT.names
        if name in expected_weather.columns and name != BUCKET_COLUMN
    ]
    changes = (
        expected_weather.select(
            BUCKET_COLUMN,
            F.col("observation_id").alias("new_observation_id"),
            F.struct(*weather_columns).alias("new"),
        )
        .join(
            on_time_weather.selectExpr(
                BUCKET_COLUMN,
                "observation_id AS old_observation_id",
                "raining AS old_raining",
            ),
            BUCKET_COLUMN,
            "left",
        )
        .filter("new_observation_id IS DISTINCT FROM old_observation_id")
        .withColumns(
            {
                "old_raining": F.coalesce("old_raining", F.lit(0)),
                "new_raining": F.col("new.raining"),
            }
        )
    )
    with cached(changes):
        stored_facts = table.read(near=bucket_bounds(changes, "timestamp_unix_status"))
        with cached(stored_facts.join(changes, BUCKET_COLUMN)) as affected_facts:
            stale_facts = affected_facts.filter(
                ~F.struct(*weather_columns).eqNullSafe(F.col("new"))
            )
            table.revise(stale_facts.drop(*weather_columns).select("*", "new.*"))
            warehouse.table("weather_repair_log").insert_new(affected_facts)


def merge_corrections(
    snapshots: DataFrame,
    updates: DataFrame,
    observations: DataFrame,
    warehouse: Warehouse,
) -> int:
    """Insert, update and delete the facts affected by snapshot corrections, and return the number changed.

    A correction can move a snapshot to another feed timestamp, superseding a snapshot there or exposing one at the
    old timestamp. Facts are therefore recomputed for both timestamps, and only those that differ from the stored rows
    are written and logged in ``fact_change_log``. ``snapshots`` must not already have the updates applied.
    """
    table = warehouse.table("delay_facts")
    time_column = "timestamp_unix_status"
    with cached(clear_source_if_accepted(decode_updates(updates), "body")) as decoded:
        warehouse.quarantine("snapshot_updates", decoded)
        patches = merge_patches(
            filter_accepted(decoded), "oid", "update_id", PATCH.names
        )
        original = snapshots.withColumn("old_unix", F.col("timestamp_unix"))
        corrected = apply_patches(original, patches, "oid", PATCH.names, upsert=False)
        old_and_new_times = F.explode(F.array("old_unix", "timestamp_unix")).alias(
            time_column
        )
        with cached(
            corrected.filter("updates_applied IS NOT NULL")
            .select(old_and_new_times)
            .dropna()
            .distinct()
        ) as affected_times:
            affected_snapshots = corrected.select(SNAPSHOT.names).join(
                affected_times,
                F.col("timestamp_unix") == F.col(time_column),
                "left_semi",
            )
            stored_facts = table.read(near=affected_times).join(
                affected_times, time_column, "left_semi"
            )
            with cached(
                _diff_facts(stored_facts, facts(affected_snapshots, observations))
            ) as changes:
                if change_count := changes.count():
                    # Name the log append after the latest fact load so a restarted merge does not log changes twice.
                    latest_load = max(table.recent_loads(), default=None)
                    warehouse.table("fact_change_log").append(
                        changes, f"after-{latest_load and latest_load.number}"
                    )
                    table.revise(changes, deleted=F.col("change_kind") == "deleted")
    return change_count


def _diff_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the expected facts that are new or changed, plus the keys of stored facts to delete."""
    key = F.struct(*FACT_KEY).alias("key")
    compared_fields = F.struct("timestamp_text", "status", "delay_text")
    old = stored.select(key, compared_fields.alias("old"))
    new = expected.select(key, compared_fields.alias("new"), "*").drop(*FACT_KEY)
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changes = (
        old.join(new, "key", "full")
        .filter("old IS DISTINCT FROM new")
        .withColumn("change_kind", change_kind)
    )
    return changes.selectExpr(
        "key.*", "*", "old.status AS old_status", "status AS new_status"
    ).drop("old", "new")


def delay_facts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the snapshot and weather stores and return it."""
    warehouse = Warehouse.scratch(spark)
    build_facts(*load_stores(spark, data_dir), warehouse)
    return warehouse.table("delay_facts").read().select(*FACT_SUMMARY_COLUMNS)


def fact_catch_up_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the raw topic and then from the store, and return each fact with its source."""
    warehouse = Warehouse.scratch(spark)
    messages, snapshots = read_tables(
        spark, data_dir, "status_messages", "status_snapshots"
    )
    reports = catch_up(messages, snapshots, None, warehouse)
    topic_facts, store_facts = (
        warehouse.table("delay_facts")
        .read_loads(report.load)
        .withColumn("loaded_from", F.lit(source))
        for source, report in reports.items()
    )
    all_facts = topic_facts.unionByName(store_facts)
    return all_facts.select(
        "line", "timestamp_unix_status", "status", "delay_text", "loaded_from"
    )


def late_weather_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from on-time weather, repair them with late-arriving observations, and return the repair log."""
    warehouse = Warehouse.scratch(spark)
    snapshots, observations = load_stores(spark, data_dir)
    build_facts(snapshots, filter_on_time_observations(observations), warehouse)
    repair_weather(observations, warehouse)
    return warehouse.table("weather_repair_log").read()


def fact_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the uncorrected snapshots, merge in the corrections, and return the change log."""
    warehouse = Warehouse.scratch(spark)
    snapshots, observations = load_stores(spark, data_dir)
    build_facts(snapshots, observations, warehouse)
    merge_corrections(
        snapshots,
        read_table(spark, data_dir, "snapshot_updates"),
        observations,
        warehouse,
    )
    return warehouse.table("fact_change_log").read()
