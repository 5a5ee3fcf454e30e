"""Derive polls, predictions and arrivals from stored realtime snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.operators.dedupe import first_per_key

STOP_VISIT_KEY = ("route", "trip_id", "stop_id")


def build_route_polls(snapshots: DataFrame, **summaries: Column) -> DataFrame:
    """Return one row per route and feed time, taken from the earliest stored snapshot.

    The entity ``summaries`` are computed before deduplication to avoid shuffling the entities themselves.
    """
    with_summaries = snapshots.filter("timestamp_unix IS NOT NULL").withColumns(
        summaries
    )
    projected = with_summaries.select(
        "route", "timestamp_unix", "snapshot_id", *summaries
    )
    return first_per_key(projected, ["route", "timestamp_unix"], "snapshot_id").drop(
        "snapshot_id"
    )


def extract_predictions(snapshots: DataFrame) -> DataFrame:
    """Extract each trip's predicted ``arrival_time`` per stop as of ``timestamp_unix``, dropping rows with nulls."""
    updates = snapshots.select(
        "route", "timestamp_unix", F.explode("messages.trip_update").alias("update")
    )
    stops = updates.select(
        "route",
        "timestamp_unix",
        "update.trip.trip_id",
        F.inline("update.stop_time_update"),
    )
    return stops.select(*STOP_VISIT_KEY, "timestamp_unix", "arrival_time").dropna()


def infer_arrivals(snapshots: DataFrame) -> DataFrame:
    """Infer each trip's arrival time at each stop from its latest prediction."""
    latest_prediction = F.max(F.struct("timestamp_unix", "arrival_time"))[
        "arrival_time"
    ]
    return (
        extract_predictions(snapshots)
        .groupBy(*STOP_VISIT_KEY)
        .agg(latest_prediction.alias("arrival_time"))
    )
