"""Test job reruns after the warehouse has changed. Documents are synthetic, and some are deliberately malformed."""

import json

import pytest

from railgauge.jobs import facts, ingest, maintenance, realtime, search
from railgauge.plans import facts as fact_plans
from railgauge.sources.inputs import read_landing_files, read_tables
from tests.failures import inject_write_failure
from tests.support import (
    assert_same_rows,
    format_local_time,
    make_payload,
    make_snapshot,
    make_status_document,
    table,
    to_tuples,
    make_weather_document,
)

NOON = 1526400000
STATUS_DOCUMENT = make_status_document(
    format_local_time(NOON), ("A", "DELAYS", "stuck")
)


def test_corrected_snapshot_is_not_reingested(spark, warehouse):
    payloads_df = table(spark, "status_payloads", [make_payload(1, STATUS_DOCUMENT)])
    snapshots_table = warehouse.table("status_snapshots")
    ingest.ingest_status(payloads_df, warehouse)
    update = {
        "update_id": 1,
        "body": json.dumps(
            {
                "_id": {"$oid": snapshots_table.read().first().oid},
                "timestamp_unix": NOON + 1,
            }
        ),
    }
    maintenance.update_snapshots(
        snapshots_table.read(), table(spark, "snapshot_updates", [update]), warehouse
    )
    ingest.ingest_status(payloads_df, warehouse)
    assert to_tuples(snapshots_table.read().select("timestamp_unix")) == [(NOON + 1,)]


@pytest.mark.parametrize(
    ("module", "job", "parser", "source"),
    [
        (ingest, ingest.ingest_status, "parse_status_documents", "status_payloads"),
        (ingest, ingest.ingest_weather, "parse_weather_documents", "weather_payloads"),
        (realtime, realtime.ingest_realtime, "decode_feeds", "realtime_payloads"),
    ],
)
def test_processed_payloads_are_not_reparsed(
    spark, warehouse, awkward_dir, monkeypatch, module, job, parser, source
):
    parsed_counts = []
    original_parser = getattr(module, parser)
    monkeypatch.setattr(
        module,
        parser,
        lambda payloads_df: parsed_counts.append(payloads_df.count())
        or original_parser(payloads_df),
    )
    for _ in range(2):
        job(*read_tables(spark, awkward_dir, source), warehouse)
    assert parsed_counts[0] > 0 and parsed_counts[1] == 0


def test_collects_late_arriving_payloads_for_logged_polls(spark, warehouse):
    def run_collect(status, weather):
        ingest.collect(
            table(spark, "status_payloads", status),
            table(spark, "weather_payloads", weather),
            warehouse,
        )
        return (
            warehouse.table("poll_log").read().select("poll_id", "outcome", "attempts")
        )

    valid_weather_document = make_weather_document(time=NOON)
    status = [
        make_payload(10, STATUS_DOCUMENT, 1),
        make_payload(20, "<cut", 2),
        make_payload(30, "<cut", 3),
        make_payload(31, "<cut", 3),
    ]
    weather = [make_payload(25, valid_weather_document, 2)]
    assert_same_rows(
        run_collect(status, weather),
        [(1, "weather_failed", 1), (2, "status_failed", 1), (3, "status_failed", 2)],
    )
    status += [
        make_payload(21, STATUS_DOCUMENT, 2),
        make_payload(32, STATUS_DOCUMENT, 3),
    ]
    weather += [make_payload(15, "{cut", 1)]
    assert_same_rows(
        run_collect(status, weather),
        [(1, "weather_failed", 2), (2, "complete", 3), (3, "status_failed", 2)],
    )
    # Earlier files may already have been removed from the landing directory.
    assert_same_rows(
        run_collect([], [make_payload(16, valid_weather_document, 1)]),
        [(1, "complete", 3), (2, "complete", 3), (3, "status_failed", 2)],
    )
    assert warehouse.table("status_snapshots").read().count() == 2
    assert_same_rows(
        warehouse.table("weather_observations").read().select("observation_id"),
        [(16,), (25,)],
    )


def test_empty_file_is_quarantined(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    for name, body in (("1-10.xml", ""), ("1-11.xml", STATUS_DOCUMENT)):
        (landing_dir / name).write_text(body)
    ingest.ingest_status(
        read_landing_files(spark, str(landing_dir), "status_payloads"), warehouse
    )
    rejected_df = (
        warehouse.table("rejected_status_payloads")
        .read()
        .filter("fetched_at IS NOT NULL")
    )
    assert to_tuples(rejected_df.select("payload_id", "body", "reject_reason")) == [
        (10, "", "malformed")
    ]
    assert warehouse.table("status_snapshots").read().count() == 1


def test_rain_report_quarantines_weather_without_valid_timestamp(spark, warehouse):
    weather = [
        make_payload(1, make_weather_document(time=NOON)),
        make_payload(2, make_weather_document(time="noon")),
    ]
    ingest.build_rain_report(
        table(spark, "status_payloads", []),
        table(spark, "weather_payloads", weather),
        warehouse,
    )
    rejected_df = warehouse.table("rejected_weather_payloads").read()
    assert to_tuples(rejected_df.select("body", "reject_reason")) == [
        (weather[1]["body"], "no_time")
    ]


def test_merged_corrections_match_full_rebuild_and_are_logged_once(
    spark, warehouse, sample_dir
):
    snapshots_df, updates_df, weather_df = read_tables(
        spark,
        sample_dir,
        "status_snapshots",
        "snapshot_updates",
        "weather_observations",
    )
    facts.build_facts(snapshots_df, weather_df, warehouse)
    with inject_write_failure("delay_facts"), pytest.raises(OSError):
        facts.merge_corrections(snapshots_df, updates_df, weather_df, warehouse)
    change_counts = [
        facts.merge_corrections(snapshots_df, updates_df, weather_df, warehouse)
        for _ in range(2)
    ]
    assert change_counts == [warehouse.table("fact_change_log").read().count(), 0]
    maintenance.update_snapshots(snapshots_df, updates_df, warehouse)
    rebuilt_df = fact_plans.facts(
        warehouse.table("status_snapshots").read(), weather_df
    )
    assert_same_rows(warehouse.table("delay_facts").read(), rebuilt_df)


def test_reindexing_overwrites_previous_index(spark, warehouse):
    for notices in (["old signal"], ["<b>Signal</b>&nbsp;signal É2", "doors", "<br>"]):
        snapshots = [
            make_snapshot(str(time), time, ("A", "DELAYS", text))
            for time, text in enumerate(notices, 1)
        ]
        search.index_notices(table(spark, "status_snapshots", snapshots), warehouse)
    result_df = search.search(
        warehouse.table("notice_index").read(), ["SIGNAL signal, old", "é2", "b", ""]
    )
    # BM25: ln(1 + 2.5 / 1.5) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * 3 / (4 / 3))), for tf = 2 and tf = 1.
    expected_scores = {
        "SIGNAL signal, old": 0.98083 * 4.4 / 4.325,
        "é2": 0.98083 * 2.2 / 3.325,
    }
    assert dict(to_tuples(result_df.select("search_text", "score"))) == pytest.approx(
        expected_scores, rel=1e-5
    )
