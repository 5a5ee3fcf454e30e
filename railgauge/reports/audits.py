"""Data quality audits for collection and publishing: missing data, duplicates and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import prevent_inlining, total
from railgauge.functions.json import json_type
from railgauge.functions.status import (
    OTHER_STATE,
    entry_count,
    lines_digest,
    service_state,
)
from railgauge.functions.times import (
    clock_to_epoch,
    floor_to_multiple,
    local_date,
    parse_clock,
)
from railgauge.operators.quantiles import describe_durations
from railgauge.operators.reshape import union_by_name
from railgauge.operators.runs import collapse_runs
from railgauge.plans.weather import load_stores
from railgauge.schemas import INT, build_struct
from railgauge.session import create_local_df, materialize
from railgauge.settings import POLL_SECONDS
from railgauge.sources.inputs import read_table, read_tables
from railgauge.sources.messages import decode_snapshots
from railgauge.sources.weather_json import parse_current_conditions


def find_collection_gaps(
    snapshots: DataFrame, observations: DataFrame, min_seconds: int = 2 * POLL_SECONDS
) -> DataFrame:
    """Find status and weather collector outages, and count how often the other collector reported during each.

    Both series are merged into one timeline. For each series, a new run starts at each of its own timestamps,
    so the remaining rows in the run are the other series' timestamps within that gap.
    """
    timestamp_counts = _count_records_by_timestamp(snapshots, observations)
    unpivoted = timestamp_counts.selectExpr(
        "time",
        "stack(2, 'status', snapshots > 0, 'weather', observations > 0) AS (series, own)",
    )
    runs = collapse_runs(
        unpivoted, ["series"], "time", starts=F.col("own"), measures={"own": F.max}
    )
    return runs.filter(f"own AND next_unix - start_unix > {min_seconds}").selectExpr(
        "series",
        "start_unix AS from_unix",
        "next_unix AS to_unix",
        "next_unix - start_unix AS gap_seconds",
        f"(next_unix - start_unix) DIV {POLL_SECONDS} - 1 AS missed_polls",
        "length - 1 AS other_series_times",
    )


def compute_bucket_coverage(
    snapshots: DataFrame,
    observations: DataFrame,
    widths: Sequence[int] = (60, 90, 120, 300, 600),
) -> DataFrame:
    """For each bucket width, count the feed timestamps that would match zero, one or multiple observations."""
    timestamp_counts = _count_records_by_timestamp(snapshots, observations).withColumn(
        "width_seconds", F.explode(F.lit(list(widths)))
    )
    buckets = timestamp_counts.groupBy(
        "width_seconds",
        floor_to_multiple("time", F.col("width_seconds")).alias("bucket"),
    ).agg(
        F.count_if(F.col("snapshots") > 0).alias("feed_times"),
        F.sum("observations").alias("matches"),
    )
    all_widths = create_local_df(
        snapshots.sparkSession, zip(widths), build_struct(width_seconds=INT)
    )
    matches = F.col("matches")
    return (
        buckets.filter("feed_times > 0")
        .unionByName(all_widths, allowMissingColumns=True)
        .groupBy("width_seconds")
        .agg(
            total("feed_times").alias("feed_times"),
            total("feed_times", where=matches == 0).alias("unmatched"),
            total("feed_times", where=matches == 1).alias("matched_once"),
            total("feed_times", where=matches > 1).alias("matched_many"),
            total(F.col("feed_times") * F.greatest(matches, F.lit(1))).alias(
                "joined_rows"
            ),
            F.coalesce(F.max(matches), F.lit(0)).alias("max_matches"),
        )
    )


def reconcile_snapshots(
    snapshots: DataFrame, messages: DataFrame, cursor_log: DataFrame
) -> DataFrame:
    """Assign the first matching reconciliation verdict to each snapshot id in the store or on the raw topic.

    In order: ``orphan`` (not in the store), ``pending`` (unpublished, after the cursor), ``missed`` (unpublished,
    not after the cursor), ``differs`` (changed since last published), ``repeated`` (published more than once), ``ok``.
    """
    content = F.struct("timestamp_unix", lines_digest().alias("lines"))
    published = (
        decode_snapshots(messages)
        .filter("oid IS NOT NULL")
        .select("oid", "msg_offset", content.alias("content"))
        .groupBy("oid")
        .agg(
            F.count("*").alias("deliveries"),
            F.max_by("content", "msg_offset").alias("sent"),
        )
    )
    cursor = cursor_log.agg(F.max("last_timestamp_unix")).scalar()
    verdict = (
        F.when(F.isnull("stored"), "orphan")
        .when(
            F.isnull("sent")
            & (cursor.isNull() | (F.col("stored.timestamp_unix") > cursor)),
            "pending",
        )
        .when(F.isnull("sent"), "missed")
        .when(~F.col("sent").eqNullSafe(F.col("stored")), "differs")
        .when(F.col("deliveries") > 1, "repeated")
        .otherwise("ok")
    )
    joined = snapshots.select("oid", content.alias("stored")).join(
        published, "oid", "full"
    )
    return joined.select(
        "oid",
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        verdict.alias("verdict"),
    )


def count_records_by_cursor_range(
    snapshots: DataFrame, messages: DataFrame, cursor_log: DataFrame
) -> DataFrame:
    """Count the snapshots and messages in the time range covered by each cursor advance.

    In descending time order, each run starts at a cursor value and ends just before the next lower one.
    """
    events = union_by_name(
        snapshots.selectExpr("-timestamp_unix AS backwards", "1 AS found"),
        decode_snapshots(messages).selectExpr(
            "-timestamp_unix AS backwards", "1 AS sent"
        ),
        cursor_log.selectExpr(
            "-last_timestamp_unix AS backwards", "1 AS logged", "run_complete_timestamp"
        ),
    ).filter("backwards IS NOT NULL")
    measures = {
        "found": total,
        "sent": total,
        "logged": total,
        "run_complete_timestamp": F.min,
    }
    by_timestamp = events.groupBy("backwards").agg(
        *[agg_func(name).alias(name) for name, agg_func in measures.items()]
    )
    runs = collapse_runs(
        by_timestamp, [], "backwards", starts=F.col("logged") > 0, measures=measures
    )
    return runs.filter("logged > 0").selectExpr(
        "-start_unix AS cursor_unix",
        "-next_unix AS previous_cursor_unix",
        "logged AS log_entries",
        "run_complete_timestamp AS first_completed",
        "found AS snapshots_found",
        "sent AS messages_sent",
    )


def compute_publish_latency(messages: DataFrame) -> DataFrame:
    """Summarize latency from feed timestamp to first delivery on the raw topic per local date, ignoring replays."""
    decoded = decode_snapshots(messages).filter("timestamp_unix IS NOT NULL")
    first_deliveries = decoded.groupBy("timestamp_unix").agg(
        F.unix_seconds(F.min("sent_at")).alias("sent_unix")
    )
    latencies = first_deliveries.select(
        local_date("timestamp_unix").alias("local_date"),
        F.expr("sent_unix - timestamp_unix AS wait"),
    )
    return describe_durations(
        latencies, ["local_date"], "wait", percents=[95]
    ).selectExpr(
        "local_date",
        "count AS feed_times",
        "median AS median_seconds",
        "p95 AS p95_seconds",
        "max AS max_seconds",
    )


def count_snapshot_defects(snapshots: DataFrame) -> DataFrame:
    """Count the stored snapshots with each defect per local date. Other reports handle these defects silently."""

    def is_misspelt(status: Column) -> Column:
        return (service_state(status) == OTHER_STATE) & (
            service_state(F.upper(F.trim(status))) != OTHER_STATE
        )

    epoch = clock_to_epoch("wall")
    defects = {
        "unusable_clock": epoch.isNull(),
        "clock_mismatch": epoch != F.col("timestamp_unix"),
        "no_entries": F.coalesce(entry_count(), F.lit(0)) == 0,
        "repeated_line": F.array_size(F.array_distinct("lines.line")) < entry_count(),
        "bad_line_name": F.exists(
            "lines.line",
            lambda line: line.isNull() | (line == "") | (line != F.trim(line)),
        ),
        "missing_status": F.exists("lines.status", F.isnull),
        "misspelt_status": F.exists("lines.status", is_misspelt),
    }
    return (
        snapshots.withColumn("wall", prevent_inlining(parse_clock("timestamp_text")))
        .groupBy(local_date("timestamp_unix").alias("local_date"))
        .agg(
            F.count("*").alias("snapshots"),
            *[F.count_if(condition).alias(name) for name, condition in defects.items()],
        )
    )


def profile_weather_schema(payloads: DataFrame) -> DataFrame:
    """Return the frequency and first and last fetch time of each field and JSON type in the ``currently`` object."""
    json_types = F.transform_values("currently", lambda _, value: json_type(value))
    fields = parse_current_conditions(payloads).select(
        "fetched_at",
        F.posexplode_outer(json_types).alias("index", "field_name", "json_type"),
    )
    profile = materialize(
        fields.groupBy("field_name", "json_type").agg(
            F.count("*").alias("payloads"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("opens_payloads"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )
    share = F.col("payloads") / profile.agg(F.sum("opens_payloads")).scalar()
    return profile.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "payloads",
        share.alias("payload_share"),
        "first_fetched",
        "last_fetched",
    )


def _count_records_by_timestamp(
    snapshots: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count ``snapshots`` and ``observations`` for each non-null ``time`` in either table."""
    events = union_by_name(
        snapshots.selectExpr("timestamp_unix AS time", "1 AS snapshots"),
        observations.selectExpr("time_unix AS time", "1 AS observations"),
    )
    counts = [F.count(name).alias(name) for name in ("snapshots", "observations")]
    return events.filter("time IS NOT NULL").groupBy("time").agg(*counts)


def poll_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages in status and weather collection, and whether the other collector kept running."""
    return find_collection_gaps(*load_stores(spark, data_dir))


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between unmatched snapshots and fan-out in the weather join for each bucket width."""
    return compute_bucket_coverage(*load_stores(spark, data_dir))


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot store with the raw topic to find skipped, duplicated or modified snapshots."""
    return reconcile_snapshots(
        *read_tables(
            spark, data_dir, "status_snapshots", "status_messages", "cursor_log"
        )
    )


def publish_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare snapshot and delivered message counts for each advance of the publish cursor."""
    return count_records_by_cursor_range(
        *read_tables(
            spark, data_dir, "status_snapshots", "status_messages", "cursor_log"
        )
    )


def weather_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the semi-structured weather payloads to detect schema drift."""
    return profile_weather_schema(read_table(spark, data_dir, "weather_payloads"))


def publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily latency of publishing snapshots to the raw topic, which limits dashboard freshness."""
    return compute_publish_latency(read_table(spark, data_dir, "status_messages"))


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of snapshots with an invalid timestamp, no entries, or invalid line names or statuses."""
    return count_snapshot_defects(read_table(spark, data_dir, "status_snapshots"))
