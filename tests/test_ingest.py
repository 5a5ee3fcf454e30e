"""Tests comparing the jobs that read fetched XML and binary payloads with a plain Python reference implementation."""

from collections import defaultdict
from statistics import fmean

import pytest

from railgauge.jobs import ingest, realtime
from railgauge.reports.trains import route_activity_all_routes
from railgauge.schemas import TABLES
from tests import by_hand
from tests.support import assert_same_rows, read_rows


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_sorted_payloads(data_dir, table_name):
    return sorted(read_rows(data_dir, table_name), key=lambda row: row["payload_id"])


def decode_expected_feeds(data_dir):
    decoded = [
        (row, by_hand.decode_feed(row["body"]))
        for row in read_sorted_payloads(data_dir, "realtime_payloads")
    ]
    return [
        (row["payload_id"], row["feed"], *content)
        for row, content in decoded
        if content
    ]


def test_status_xml_ingest_returns_entries_and_rejects(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "status_payloads"):
        reason, timestamp_text, epoch, entries = by_hand.parse_status_body(row["body"])
        numbered_entries = list(enumerate(entries, 1)) or [(0, (None, None, None))]
        expected += [
            (row["payload_id"], entry_no, timestamp_text, epoch, *entry, reason)
            for entry_no, entry in numbered_entries
        ]
    assert_same_rows(ingest.status_xml_ingest(spark, data_dir), expected)


def test_collect_cycle_retries_once_and_skips_weather_when_status_fails(
    spark, data_dir
):
    polls = defaultdict(lambda: ([], []))
    for step, table_name in enumerate(("status_payloads", "weather_payloads")):
        for row in read_sorted_payloads(data_dir, table_name):
            polls[row["poll_id"]][step].append(row)

    def parse_with_retry(rows, parse):
        for attempt, row in enumerate(rows[:2], 1):
            if parse(row["body"]) is not None:
                return row["payload_id"], parse(row["body"]), attempt
        return None, None, len(rows[:2])

    expected = []
    for poll_id, (status_payloads, weather_payloads) in polls.items():
        status_id, epoch, status_attempts = parse_with_retry(
            status_payloads, lambda body: by_hand.parse_status_body(body)[2]
        )
        weather_id, _, weather_attempts = parse_with_retry(
            [] if status_id is None else weather_payloads, by_hand.weather
        )
        outcome = (
            "status_failed"
            if status_id is None
            else "weather_failed" if weather_id is None else "complete"
        )
        expected.append(
            (
                poll_id,
                outcome,
                status_id,
                weather_id,
                epoch,
                status_attempts + weather_attempts,
            )
        )
    assert_same_rows(ingest.collect_cycle(spark, data_dir), expected)


def test_rain_report_from_documents(spark, data_dir):
    rain_by_bucket = {}
    observations = [
        by_hand.weather(row["body"]) or {}
        for row in read_sorted_payloads(data_dir, "weather_payloads")
    ]
    for obs in sorted(
        (obs for obs in observations if isinstance(obs.get("time"), int)),
        key=lambda obs: obs["time"],
    ):
        rain_by_bucket.setdefault(
            obs["time"] // 120, int("rain" in (obs.get("summary") or "").lower())
        )
    statuses_by_epoch = {}
    for row in read_sorted_payloads(data_dir, "status_payloads"):
        _, _, epoch, entries = by_hand.parse_status_body(row["body"])
        statuses_by_epoch.setdefault(
            epoch, {line: status for line, status, _ in reversed(entries)}
        )
    groups = defaultdict(list)
    for epoch, status_by_line in statuses_by_epoch.items():
        for status in status_by_line.values():
            groups[rain_by_bucket.get(epoch // 120, 0)].append(
                (
                    1,
                    epoch // 120 in rain_by_bucket,
                    status == "DELAYS",
                    status == "SERVICE CHANGE",
                )
            )
    counts = [(raining, *map(sum, zip(*facts))) for raining, facts in groups.items()]
    assert_same_rows(
        ingest.payloads_to_rain_report(spark, data_dir),
        [(*row, row[3] / row[1]) for row in counts],
    )


def test_feed_decode_flattens_entities(spark, data_dir):
    entity_columns = TABLES["realtime_entities"].schema.names[4:]
    expected = [
        (payload_id, entity_no, feed, timestamp, *map(entity.get, entity_columns))
        for payload_id, feed, timestamp, entities in decode_expected_feeds(data_dir)
        for entity_no, entity in enumerate(entities, 1)
    ]
    assert_same_rows(realtime.realtime_feed_decode(spark, data_dir), expected)


def test_route_ingest_filters_out_trains_on_other_routes(spark, data_dir):
    expected = []
    for payload_id, feed, timestamp, entities in decode_expected_feeds(data_dir):
        if route := {"irt": "1", "ace": "A"}.get(feed):
            route_entities = [
                entity for entity in entities if entity.get("route_id", route) == route
            ]
            kinds = [entity["kind"] for entity in route_entities]
            counts = (
                kinds.count("trip_update"),
                kinds.count("vehicle"),
                kinds.count("alert") + kinds.count("other"),
            )
            entity_ids = ",".join(
                entity["entity_id"]
                for entity in route_entities
                if entity["entity_id"] is not None
            )
            expected.append(
                (
                    payload_id,
                    feed,
                    route,
                    timestamp,
                    *counts,
                    sum(entity.get("stop_updates", 0) for entity in route_entities),
                    entity_ids,
                )
            )
    assert_same_rows(realtime.realtime_route_ingest(spark, data_dir), expected)


def test_route_activity_reports_hourly_train_counts_for_all_configured_routes(
    spark, data_dir
):
    polls = {
        (feed, timestamp): entities
        for _, feed, timestamp, entities in reversed(decode_expected_feeds(data_dir))
    }
    counts_by_route_hour = defaultdict(list)
    for route_config in read_rows(data_dir, "feed_routes"):
        for (feed, timestamp), entities in polls.items():
            if feed == route_config["feed"]:
                trip_ids = {
                    entity["trip_id"]
                    for entity in entities
                    if entity.get("route_id") == route_config["route"]
                }
                counts_by_route_hour[
                    route_config["route"], timestamp // 3600 * 3600
                ].append(len(trip_ids - {None}))
    expected = [
        (*key, len(counts), counts.count(0), fmean(counts), max(counts))
        for key, counts in counts_by_route_hour.items()
    ]
    assert_same_rows(route_activity_all_routes(spark, data_dir), expected)
