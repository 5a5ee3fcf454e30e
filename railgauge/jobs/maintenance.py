"""Snapshot store maintenance: recomputing epochs, applying corrections and archiving."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import prevent_inlining, total
from railgauge.functions.status import (
    count_delayed_entries,
    entry_count,
    normalized_lines,
    count_text_chars,
)
from railgauge.functions.times import (
    get_clock_error,
    clock_to_epoch,
    local_date,
    parse_clock,
)
from railgauge.jobs.publish import get_max_cursor
from railgauge.operators.merge import apply_patches, merge_patches
from railgauge.session import cached
from railgauge.sources.inputs import read_table, read_tables
from railgauge.sources.messages import PATCH, decode_updates
from railgauge.sources.warehouse import Warehouse, filter_accepted


def recompute_epochs(snapshots: DataFrame) -> DataFrame:
    """Recompute ``timestamp_unix`` from ``timestamp_text``, and add ``old_timestamp_unix`` and ``outcome``.

    The outcome is ``filled``, ``corrected`` or ``unchanged``. If the text does not resolve to exactly one instant,
    the row keeps its old epoch and the outcome is the error from ``get_clock_error``.
    """
    old_epoch = F.col("timestamp_unix")
    new_epoch = clock_to_epoch("_wall")
    change_kind = (
        F.when(old_epoch.isNull(), "filled")
        .when(old_epoch != new_epoch, "corrected")
        .otherwise("unchanged")
    )
    output_columns = {
        "old_timestamp_unix": old_epoch,
        "timestamp_unix": F.coalesce(new_epoch, old_epoch),
        "outcome": F.coalesce(get_clock_error("_wall"), change_kind),
    }
    parsed = snapshots.withColumn(
        "_wall", prevent_inlining(parse_clock("timestamp_text"))
    )
    return parsed.withColumns(output_columns).drop("_wall")


def backfill_epochs(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Write a new version of the store with recomputed epochs, and log rows that changed or failed to convert.

    Writing the log needs a second scan, which is comparatively cheap because it does not read the entries.
    """
    recomputed = recompute_epochs(snapshots)
    warehouse.table("backfill_log").replace(recomputed.filter("outcome != 'unchanged'"))
    warehouse.table("status_snapshots").replace(recomputed)


def update_snapshots(
    snapshots: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> None:
    """Write a new version of the store with corrections applied in the order issued. No rows are inserted."""
    _apply_corrections(snapshots, updates, warehouse, upsert=False)


def upsert_snapshots(
    snapshots: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> None:
    """Write a new version of the store with corrections upserted. Unmatched ids are inserted as new snapshots."""
    _apply_corrections(snapshots, updates, warehouse, upsert=True)


def _apply_corrections(
    snapshots: DataFrame, updates: DataFrame, warehouse: Warehouse, upsert: bool
) -> None:
    """Apply valid corrections, quarantine invalid ones, and log each patched snapshot in ``correction_log``."""
    with cached(decode_updates(updates)) as decoded:
        warehouse.quarantine("snapshot_updates", decoded)
        patches = merge_patches(
            filter_accepted(decoded), "oid", "update_id", PATCH.names
        )
        merged = apply_patches(
            snapshots,
            patches,
            "oid",
            PATCH.names,
            upsert,
            compare_as={"lines": normalized_lines},
        )
        warehouse.table("correction_log").replace(
            merged.filter("updates_applied IS NOT NULL")
        )
        warehouse.table("status_snapshots").replace(merged)


def archive_snapshots(
    snapshots: DataFrame, cursor_log: DataFrame, warehouse: Warehouse
) -> None:
    """Append published snapshots to the archive, then the rest in a second load, without deduplicating."""
    cursor = F.lit(get_max_cursor(cursor_log)).cast("long")
    is_published = F.col("timestamp_unix") <= cursor
    archive = warehouse.table("snapshot_archive")
    archive.append(snapshots.filter(is_published))
    archive.append(
        snapshots.filter(~is_published | F.isnull("timestamp_unix") | cursor.isNull())
    )


def build_daily_inventory(snapshots: DataFrame) -> DataFrame:
    """Summarize a snapshot table by local date. Snapshots with no timestamp are grouped under a null date."""
    # String min/max forces a sort-based aggregation, so reduce the entries to their sizes before the sort.
    sizes = snapshots.select(
        "timestamp_unix",
        "oid",
        entry_count().alias("entries"),
        count_text_chars().alias("text_chars"),
    )
    timestamp_stats = sizes.groupBy("timestamp_unix").agg(
        F.count("*").alias("snapshots"),
        total("entries").alias("entries"),
        total("text_chars").alias("text_chars"),
        F.min("oid").alias("first_oid"),
        F.max("oid").alias("last_oid"),
    )
    return timestamp_stats.groupBy(
        local_date("timestamp_unix").alias("local_date")
    ).agg(
        F.sum("snapshots").alias("snapshots"),
        F.count("timestamp_unix").alias("feed_times"),
        F.sum("entries").alias("entries"),
        F.sum("text_chars").alias("text_chars"),
        F.min("first_oid").alias("first_oid"),
        F.max("last_oid").alias("last_oid"),
    )


def epoch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every snapshot's epoch and return the rewritten store with each row's outcome."""
    warehouse = Warehouse.scratch(spark)
    backfill_epochs(read_table(spark, data_dir, "status_snapshots"), warehouse)
    stored_snapshots = (
        warehouse.table("status_snapshots")
        .read()
        .withColumn("entry_count", entry_count())
    )
    return stored_snapshots.join(
        warehouse.table("backfill_log").read().drop("timestamp_text"), "oid", "left"
    ).selectExpr(
        "oid",
        "timestamp_text",
        "IF(outcome IS NULL, timestamp_unix, old_timestamp_unix) AS old_timestamp_unix",
        "timestamp_unix",
        "coalesce(outcome, 'unchanged') AS outcome",
        "entry_count",
    )


def snapshot_keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to existing snapshots by id, without inserting rows, and return the new store."""
    return _build_corrected_store(spark, data_dir, update_snapshots).drop("outcome")


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into the store by id and return the new store."""
    return _build_corrected_store(spark, data_dir, upsert_snapshots)


def snapshot_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all snapshots in two loads and summarize the archive by local date."""
    warehouse = Warehouse.scratch(spark)
    archive_snapshots(
        *read_tables(spark, data_dir, "status_snapshots", "cursor_log"), warehouse
    )
    return build_daily_inventory(warehouse.table("snapshot_archive").read())


def _build_corrected_store(
    spark: SparkSession, data_dir: str, apply_updates: Callable[..., None]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    snapshots, updates = read_tables(
        spark, data_dir, "status_snapshots", "snapshot_updates"
    )
    apply_updates(snapshots, updates, warehouse)
    count_columns = {
        "entry_count": entry_count(),
        "delayed_entries": count_delayed_entries(),
    }
    stored_snapshots = (
        warehouse.table("status_snapshots")
        .read()
        .withColumns(count_columns)
        .drop("lines")
    )
    with_outcomes = stored_snapshots.join(
        warehouse.table("correction_log").read(), "oid", "left"
    )
    return with_outcomes.fillna({"updates_applied": 0, "outcome": "unchanged"})
