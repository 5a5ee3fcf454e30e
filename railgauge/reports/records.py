"""Row-level reports on the stores: status entries, lookups and snapshot-to-weather joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.status import entry_count, lines_digest
from railgauge.operators.asof import Direction, asof_join
from railgauge.operators.lookup import lookup_first_match, get_latest_row
from railgauge.operators.reshape import union_by_name
from railgauge.plans.facts import build_enriched_entries
from railgauge.plans.readings import to_boards, build_boards, entries
from railgauge.plans.weather import load_stores, weather_series, join_all_weather
from railgauge.schemas import LONG, build_struct
from railgauge.session import create_local_df
from railgauge.settings import CAUSE_KEYWORDS
from railgauge.sources.inputs import read_table

# Maps each store to its timestamp column and optional ID column.
STORE_COLUMNS = {
    "status_snapshots": ("timestamp_unix", "oid"),
    "weather_observations": ("time_unix", "observation_id"),
    "realtime_snapshots": ("timestamp_unix", "snapshot_id"),
    "cursor_log": ("last_timestamp_unix",),
}


def count_snapshot_duplicates(snapshots: DataFrame) -> DataFrame:
    """Return the first snapshot per feed time, with counts of ``copies`` and distinct ``versions``."""
    summary = F.struct("oid", "timestamp_text", entry_count().alias("entry_count"))
    versions = (
        snapshots.filter("timestamp_unix IS NOT NULL")
        .groupBy("timestamp_unix", lines_digest())
        .agg(F.min(summary).alias("first"), F.count("*").alias("copies"))
    )
    deduplicated = versions.groupBy("timestamp_unix").agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    return deduplicated.select("timestamp_unix", "first.*", "copies", "versions")


def lookup_snapshots_by_time(
    snapshots: DataFrame, lookup_times: DataFrame
) -> DataFrame:
    """Return the first snapshot whose feed time matches each ``lookup_unix``, using null-safe equality."""
    candidates = snapshots.select(
        F.col("timestamp_unix").alias("lookup_unix"),
        "oid",
        "timestamp_text",
        entry_count().alias("entry_count"),
    )
    return lookup_first_match(lookup_times, candidates, "lookup_unix", "oid")


def compute_store_freshness(stores: dict[str, DataFrame]) -> DataFrame:
    """Return each store's latest record and its lag behind the latest record across all stores.

    Store names must be keys of ``STORE_COLUMNS``.
    """

    def get_latest_record(name: str) -> DataFrame:
        time_col, *id_cols = STORE_COLUMNS[name]
        record_id = F.col(*id_cols) if id_cols else F.lit(None)
        return get_latest_row(stores[name], time_col, *id_cols).select(
            F.lit(name).alias("store"),
            F.col(time_col).alias("latest_unix"),
            record_id.cast("string").alias("record_id"),
        )

    latest_per_store = union_by_name(*map(get_latest_record, stores))
    collected = latest_per_store.agg(
        F.collect_list(F.struct("*")).alias("stores"),
        F.max("latest_unix").alias("front"),
    )
    rows = collected.select("front", F.inline("stores"))
    return rows.selectExpr(
        "store", "latest_unix", "record_id", "front - latest_unix AS lag_seconds"
    )


def join_nearest_weather(
    snapshots: DataFrame,
    observations: DataFrame,
    direction: Direction,
    strict: bool = False,
) -> DataFrame:
    """As-of join each snapshot to the nearest observation in ``direction`` and add the signed time gap.

    There is no limit on the size of the gap.
    """
    weather = weather_series(observations).select(
        "observation_id", "timestamp_unix_weather", "summary", "temperature"
    )
    snapshot_times = snapshots.select("oid", "timestamp_unix")
    matched = asof_join(
        snapshot_times,
        weather,
        "timestamp_unix",
        "timestamp_unix_weather",
        direction,
        strict=strict,
        spread_by="oid",
    )
    return matched.selectExpr(
        *snapshot_times.columns,
        "observation_id",
        "timestamp_unix_weather",
        "timestamp_unix_weather - timestamp_unix AS gap_seconds",
        "summary",
        "temperature",
    )


def line_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshot entries, including duplicates, with their status and cause flags."""
    rows = entries(to_boards(read_table(spark, data_dir, "status_snapshots")))
    flags = ("delay", "service_change", *CAUSE_KEYWORDS)
    return rows.select(
        "oid", "entry_no", "timestamp_unix", "line", "status", "delay_text", *flags
    )


def weather_bucket_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each feed time's entries to all observations in the same two-minute bucket."""
    snapshots, observations = load_stores(spark, data_dir)
    return build_enriched_entries(
        join_all_weather(build_boards(snapshots), observations)
    ).select(
        "timestamp_unix_status",
        "entry_no",
        "observation_id",
        "rounded_timestamp",
        "line",
        "status",
        "timestamp_unix_weather",
        "summary",
        "temperature",
    )


def weather_asof_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the first observation strictly after it."""
    return join_nearest_weather(*load_stores(spark, data_dir), "forward", strict=True)


def weather_asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the nearest observation, choosing the earlier one on a tie."""
    return join_nearest_weather(*load_stores(spark, data_dir), "nearest")


def snapshot_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots by feed time and report where duplicates conflict."""
    return count_snapshot_duplicates(read_table(spark, data_dir, "status_snapshots"))


def snapshot_point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the snapshot for each logged cursor value, plus one snapshot with a null timestamp."""
    cursor_times = (
        read_table(spark, data_dir, "cursor_log")
        .selectExpr("last_timestamp_unix AS lookup_unix")
        .distinct()
    )
    lookup_times = cursor_times.unionByName(
        create_local_df(spark, [(None,)], build_struct(lookup_unix=LONG))
    )
    return lookup_snapshots_by_time(
        read_table(spark, data_dir, "status_snapshots"), lookup_times
    )


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest record and lag for each store and the cursor log."""
    return compute_store_freshness(
        {name: read_table(spark, data_dir, name) for name in STORE_COLUMNS}
    )
