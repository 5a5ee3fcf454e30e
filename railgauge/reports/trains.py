"""Reports on train movements and alerts from the realtime feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.functions.realtime import entity_trip
from railgauge.functions.times import floor_to_multiple
from railgauge.operators.asof import asof_join
from railgauge.operators.dedupe import first_per_key
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.quantiles import describe_durations
from railgauge.operators.runs import collapse_runs
from railgauge.operators.sequences import with_next
from railgauge.plans.readings import load_readings
from railgauge.plans.trains import (
    STOP_VISIT_KEY,
    infer_arrivals,
    extract_predictions,
    build_route_polls,
)
from railgauge.plans.weather import join_earliest_weather
from railgauge.settings import HOUR, MAX_GAP_SECONDS, MINUTE
from railgauge.sources.inputs import read_table, read_tables
from railgauge.sources.realtime_feeds import decode_feeds
from railgauge.sources.warehouse import filter_accepted

# Exclusive upper bound on prediction lead time, in seconds, per horizon. Longer lead times fall into ``over_10``.
HORIZONS = {"under_2": 2 * MINUTE, "2_to_5": 5 * MINUTE, "5_to_10": 10 * MINUTE}


def compute_hourly_activity(payloads: DataFrame, feed_routes: DataFrame) -> DataFrame:
    """Summarize trains in service per configured route and hour, including polls with no trains."""
    feeds = filter_accepted(decode_feeds(payloads, with_stops=False)).withColumn(
        "trips", F.transform("messages", entity_trip)
    )
    polls = first_per_key(feeds, ["timestamp_unix", "feed"], "payload_id").join(
        broadcast_if_small(feed_routes), "feed"
    )
    route_trips = F.filter(
        "trips",
        lambda trip: (trip["route_id"] == F.col("route")) & trip["trip_id"].isNotNull(),
    )
    train_counts = polls.withColumn(
        "trains", F.size(F.array_distinct(route_trips["trip_id"]))
    )
    return train_counts.groupBy(
        "route", floor_to_multiple("timestamp_unix", HOUR).alias("hour_unix")
    ).agg(
        F.count("*").alias("polls"),
        F.count_if(F.col("trains") == 0).alias("idle_polls"),
        F.avg("trains").alias("avg_trains"),
        F.max("trains").alias("max_trains"),
    )


def get_latest_positions(snapshots: DataFrame) -> DataFrame:
    """Return each trip's latest vehicle report, with its first and last seen timestamps and poll count."""
    vehicles = snapshots.select(
        "*", F.posexplode("messages.vehicle").alias("index", "vehicle")
    ).drop("messages")
    reports = vehicles.select("*", "vehicle.trip.trip_id", "vehicle.*").dropna(
        subset=["trip_id", "timestamp_unix"]
    )
    deduplicated = first_per_key(
        reports, ["route", "trip_id", "timestamp_unix"], "snapshot_id", "index"
    )
    return deduplicated.groupBy("route", "trip_id").agg(
        F.min("timestamp_unix").alias("first_seen_unix"),
        F.max("timestamp_unix").alias("last_seen_unix"),
        F.count("*").alias("polls"),
        *[
            F.max_by(name, "timestamp_unix").alias(name)
            for name in ("stop_id", "current_status", "moved_at")
        ],
    )


def compute_headways(
    snapshots: DataFrame, max_headway_seconds: int = HOUR
) -> DataFrame:
    """Summarize headways (intervals between trains) per route and stop.

    Gaps longer than ``max_headway_seconds`` are treated as collection outages and excluded.

    ``expected_wait_seconds`` is the mean wait for riders arriving at random. It exceeds half the mean
    headway when trains bunch, because more riders arrive during the long gaps.
    """
    stop_keys = ["route", "stop_id"]
    arrival_counts = (
        infer_arrivals(snapshots)
        .groupBy(*stop_keys, "arrival_time")
        .agg(F.count("*").alias("trains"))
    )
    gap = F.col("next_unix") - F.col("arrival_time")
    headway_count = F.sum(F.col("trains") - 1) + F.count(gap)
    by_stop = with_next(
        arrival_counts, stop_keys, "arrival_time", max_headway_seconds
    ).groupBy(stop_keys)
    return by_stop.agg(
        headway_count.alias("headways"),
        F.try_divide(total(gap), headway_count).alias("mean_seconds"),
        F.coalesce(F.max(gap), F.lit(0)).alias("max_seconds"),
        F.try_divide(total(gap * gap), 2 * total(gap)).alias("expected_wait_seconds"),
    ).filter("headways > 0")


def compute_prediction_drift(snapshots: DataFrame) -> DataFrame:
    """Measure how far predictions differ from the final prediction for the same stop visit, by route and horizon.

    Predictions are deduplicated first. A trip is one journey on one day, so each window partition stays small.
    """
    grouped = extract_predictions(snapshots).groupBy(*STOP_VISIT_KEY, "timestamp_unix")
    predictions = grouped.agg(F.max("arrival_time").alias("arrival_time"))
    newest_first = Window.partitionBy(*STOP_VISIT_KEY).orderBy(F.desc("timestamp_unix"))
    lead_time = F.col("arrival_time") - F.col("timestamp_unix")
    horizon = F.coalesce(
        *[F.when(lead_time < limit, name) for name, limit in HORIZONS.items()],
        F.lit("over_10"),
    )
    with_drift = predictions.select(
        "route",
        horizon.alias("horizon"),
        (F.first("arrival_time").over(newest_first) - F.col("arrival_time")).alias(
            "drift"
        ),
        F.lag("timestamp_unix").over(newest_first).isNull().alias("is_final"),
    )
    return (
        with_drift.filter("NOT is_final")
        .groupBy("route", "horizon")
        .agg(
            F.count("*").alias("predictions"),
            F.avg("drift").alias("mean_drift_seconds"),
            F.avg(F.abs("drift")).alias("mean_abs_drift_seconds"),
            F.avg((F.abs("drift") <= MINUTE).cast("int")).alias("within_minute_share"),
        )
    )


def find_alert_periods(snapshots: DataFrame) -> DataFrame:
    """Return each run of consecutive route polls containing an alert, and the time it cleared, if observed.

    Each poll is annotated with the route's next poll time. A run continues only if that poll has the same alert text.
    """
    polls = build_route_polls(
        snapshots, texts=F.array_distinct(F.array_compact("messages.alert.text"))
    )
    with_next_time = with_next(polls, ["route"], "timestamp_unix", MAX_GAP_SECONDS)
    last_poll = F.struct("timestamp_unix", "next_unix").alias("last_poll")
    alerts = with_next_time.select(
        "route", "timestamp_unix", last_poll, F.explode("texts").alias("alert_text")
    )
    gap_to_next = F.coalesce(
        F.col("last_poll.next_unix") - F.col("timestamp_unix"), F.lit(0)
    )
    runs = collapse_runs(
        alerts,
        ["route", "alert_text"],
        "timestamp_unix",
        max_gap=gap_to_next,
        measures={"last_poll": F.max},
    )
    return runs.selectExpr(
        "route",
        "alert_text",
        "start_unix",
        "end_unix",
        "length AS polls",
        "last_poll.next_unix AS cleared_unix",
    )


def count_stalls_by_status(
    snapshots: DataFrame,
    feed_routes: DataFrame,
    readings: DataFrame,
    stall_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Count sightings of trains stationary for over ``stall_seconds``, by line and its board status at the time."""

    def count_trips_moved_since(cutoff: Column | None) -> Column:
        def get_trip_id_if_moved(vehicle: Column) -> Column:
            has_moved = (
                vehicle["moved_at"].isNotNull()
                if cutoff is None
                else vehicle["moved_at"] >= cutoff
            )
            return F.when(has_moved, vehicle["trip"]["trip_id"])

        return F.array_size(
            F.array_distinct(
                F.array_compact(F.transform("messages.vehicle", get_trip_id_if_moved))
            )
        )

    moving_count = count_trips_moved_since(F.col("timestamp_unix") - stall_seconds)
    polls = build_route_polls(
        snapshots, sightings=count_trips_moved_since(None), moving=moving_count
    ).filter("sightings > 0")
    line_polls = polls.join(
        broadcast_if_small(feed_routes.select("route", "line").dropna()), "route"
    )
    board = readings.selectExpr(
        "line", "timestamp_unix AS board_unix", "status AS board_status"
    )
    matched = asof_join(
        line_polls,
        board,
        "timestamp_unix",
        "board_unix",
        "backward",
        keys=["line"],
        tolerance=MAX_GAP_SECONDS,
    )
    counts = matched.groupBy("line", "board_status").agg(
        F.sum("sightings").alias("sightings"),
        F.sum(F.col("sightings") - F.col("moving")).alias("stalled"),
    )
    return counts.selectExpr("*", "stalled / sightings AS stalled_share")


def compute_running_times(snapshots: DataFrame, observations: DataFrame) -> DataFrame:
    """Summarize running times between consecutive stops, by whether it was raining at the start of the segment."""
    trip_window = Window.partitionBy("route", "trip_id").orderBy(
        "arrival_time", "stop_id"
    )
    segments = infer_arrivals(snapshots).select(
        F.col("stop_id").alias("from_stop"),
        F.lead("stop_id").over(trip_window).alias("to_stop"),
        "arrival_time",
        (F.lead("arrival_time").over(trip_window) - F.col("arrival_time")).alias(
            "seconds"
        ),
    )
    # Pre-aggregate identical segments so that a stuck arrival time cannot skew the join on one time bucket.
    runs = join_earliest_weather(
        segments.dropna().groupBy(segments.columns).count(),
        observations,
        "arrival_time",
        "inner",
    )
    keys = ["from_stop", "to_stop", "raining"]
    duration_stats = describe_durations(runs, keys, "seconds", weight="count")
    return duration_stats.selectExpr(
        *keys, "count AS runs", "mean AS mean_seconds", "median AS median_seconds"
    )


def _load_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "realtime_snapshots")


def route_activity_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly trains in service on every configured route, decoded directly from the binary feeds."""
    return compute_hourly_activity(
        *read_tables(spark, data_dir, "realtime_payloads", "feed_routes")
    )


def trip_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last reported position of every trip."""
    return get_latest_positions(_load_realtime(spark, data_dir))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headways and expected rider wait time at each stop."""
    return compute_headways(_load_realtime(spark, data_dir))


def arrival_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far arrival predictions drift before the train arrives."""
    return compute_prediction_drift(_load_realtime(spark, data_dir))


def alert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each realtime alert appeared and cleared on each route."""
    return find_alert_periods(_load_realtime(spark, data_dir))


def stalled_trains_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the status board against the realtime feeds by counting stalled trains per announced status."""
    feed_routes = read_table(spark, data_dir, "feed_routes")
    return count_stalls_by_status(
        _load_realtime(spark, data_dir), feed_routes, load_readings(spark, data_dir)
    )


def segment_times_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report running times between stops in rainy and dry weather."""
    return compute_running_times(
        _load_realtime(spark, data_dir),
        read_table(spark, data_dir, "weather_observations"),
    )
