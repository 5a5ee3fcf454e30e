"""Tests for batch job outputs, reports, idempotency and failure recovery."""

import json
from functools import partial

import pytest

from railgauge.jobs import facts, ingest, maintenance, publish, serving
from railgauge.jobs.publish import PublishReport
from railgauge.plans import facts as fact_plans
from railgauge.plans.weather import load_stores
from railgauge.schemas import FACT
from railgauge.sources.inputs import read_table
from tests.failures import inject_write_failure
from tests.support import (
    assert_same_rows,
    epoch_to_datetime,
    format_local_time,
    message,
    make_payload,
    read_rows,
    collect_dicts,
    make_snapshot,
    make_status_document,
    table,
    to_tuples,
    make_weather_document,
)


def make_cursor_log_df(spark, *cursors):
    return table(
        spark,
        "cursor_log",
        [
            {
                "last_timestamp_unix": cursor,
                "run_complete_timestamp": epoch_to_datetime(0),
            }
            for cursor in cursors
        ],
    )


def make_snapshots_df(spark, *epochs):
    return table(
        spark,
        "status_snapshots",
        [
            make_snapshot(f"s{index}", epoch, ("C", "DELAYS"))
            for index, epoch in enumerate(epochs)
        ],
    )


def column(warehouse_table, column_name):
    return sorted(
        value for (value,) in to_tuples(warehouse_table.read().select(column_name))
    )


def test_incremental_publish_emits_full_message_per_new_snapshot(spark, sample_dir):
    cursor = max(
        row["last_timestamp_unix"] for row in read_rows(sample_dir, "cursor_log")
    )
    new_snapshots = {
        row["oid"]: row
        for row in read_rows(sample_dir, "status_snapshots")
        if (row["timestamp_unix"] or cursor) > cursor
    }
    published_rows = collect_dicts(publish.incremental_publish(spark, sample_dir))
    assert sorted(row["msg_key"] for row in published_rows) == sorted(new_snapshots)
    assert {row["new_cursor"] for row in published_rows} == {
        max(row["timestamp_unix"] for row in new_snapshots.values())
    }
    for row in published_rows:
        snapshot, value = new_snapshots[row["msg_key"]], json.loads(row["msg_value"])
        lines = snapshot["lines"] and [
            {name: text for name, text in entry.items() if text is not None}
            for entry in snapshot["lines"]
        ]
        assert (value["oid"], value.get("timestamp"), value.get("lines")) == (
            snapshot["oid"],
            snapshot["timestamp_text"],
            lines,
        )
        assert (
            value["timestamp_unix"]
            == row["timestamp_unix"]
            == snapshot["timestamp_unix"]
        )
        assert row["entry_count"] == (None if lines is None else len(lines))


def test_publish_starts_after_max_cursor_and_rerun_is_noop(spark, warehouse):
    inputs = make_snapshots_df(spark, 100, 200, 300, 300, None), make_cursor_log_df(
        spark, 200, 100
    )
    cursor_log = warehouse.table("cursor_log")
    topic = warehouse.topic("status_messages")
    assert publish.publish(*inputs, warehouse) == PublishReport(
        found=2, sent=2, cursor=300
    )
    assert publish.publish(*inputs, warehouse) == PublishReport(
        found=0, sent=0, cursor=300
    )
    assert column(cursor_log, "last_timestamp_unix") == [100, 200, 300]
    assert len(cursor_log.recent_loads()) == len(topic.recent_loads()) == 1


def test_publish_without_cursor_sends_null_timestamp_snapshots_once(spark, warehouse):
    inputs = make_snapshots_df(spark, None), make_cursor_log_df(spark)
    assert [publish.publish(*inputs, warehouse).sent for _ in range(2)] == [1, 0]
    assert warehouse.table("cursor_log").recent_loads() == []


def test_publish_skips_sent_messages_after_cursor_log_failure(spark, warehouse):
    with inject_write_failure("cursor_log"), pytest.raises(OSError):
        publish.publish(
            make_snapshots_df(spark, 300), make_cursor_log_df(spark, 100), warehouse
        )
    assert publish.publish(
        make_snapshots_df(spark, 300, 200), make_cursor_log_df(spark, 100), warehouse
    ) == PublishReport(2, 1, 300)
    assert column(warehouse.topic("status_messages"), "msg_key") == ["s0", "s1"]


def test_run_cycle_recovers_from_failure_at_each_stage_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    source_dfs = load_stores(spark, awkward_dir)
    inputs = (
        source_dfs[0],
        make_cursor_log_df(spark),
        warehouse,
        partial(read_table, spark, awkward_dir, "weather_observations"),
    )
    for stage_output in (
        "cursor_log",
        "processed_messages",
        "seen_times",
        "delay_facts",
        "serving",
    ):
        with inject_write_failure(stage_output), pytest.raises(
            Exception, match="storage is down"
        ):
            serving.run_cycle(*inputs)
    expected = to_tuples(fact_plans.facts(*source_dfs))
    for _ in range(2):
        assert serving.run_cycle(*inputs).served == len(expected)
        assert_same_rows(warehouse.table("serving").read().select(FACT.names), expected)


def test_rebuild_serving_writes_all_facts_and_overwrites_previous_version(
    spark, warehouse
):
    for count in (51, 49):
        facts_df = table(
            spark,
            "delay_facts",
            [{"line": "C", "timestamp_unix_status": epoch} for epoch in range(count)],
        )
        assert (
            serving.rebuild_serving(facts_df, warehouse)
            == warehouse.table("serving").read().count()
            == count
        )


def test_collect_resumes_without_duplicates_and_quarantines_failed_attempts(
    spark, warehouse
):
    status_body = make_status_document(format_local_time(900), ("C", "DELAYS", ""))
    weather_body = make_weather_document(time=900)
    status_payloads = [
        make_payload(1, "<cut", 1),
        make_payload(2, status_body, 1),
        make_payload(3, "", 2),
        make_payload(4, "<r/>", 2),
        make_payload(5, status_body, 2),
    ]
    weather_payloads = [
        make_payload(6, weather_body, 1),
        make_payload(7, "never tried", 1),
        make_payload(8, weather_body, 2),
    ]
    inputs = table(spark, "status_payloads", status_payloads), table(
        spark, "weather_payloads", weather_payloads
    )
    with inject_write_failure("poll_log"), pytest.raises(OSError):
        ingest.collect(*inputs, warehouse)
    ingest.collect(*inputs, warehouse)

    assert_same_rows(
        warehouse.table("poll_log").read(),
        [(1, "complete", 2, 6, 900, 3), (2, "status_failed", None, None, None, 2)],
    )
    assert column(warehouse.table("status_snapshots"), "timestamp_unix") == [900]
    assert column(warehouse.table("weather_observations"), "observation_id") == [6]
    assert column(warehouse.table("rejected_weather_payloads"), "body") == []
    rejected_df = (
        warehouse.table("rejected_status_payloads")
        .read()
        .select("body", "reject_reason")
    )
    assert_same_rows(
        rejected_df,
        [("<cut", "malformed"), ("", "malformed"), ("<r/>", "missing_element")],
    )


def test_catch_up_reports_each_load_and_preserves_existing_facts(spark, warehouse):
    messages_df = table(
        spark, "status_messages", [message(1, make_snapshot("a", 100, ("C", "DELAYS")))]
    )
    snapshots_df = table(
        spark,
        "status_snapshots",
        [make_snapshot("a", 100, ("C", "GOOD SERVICE"), (None, "SUSPENDED"))],
    )
    runs = [
        facts.catch_up(messages_df, snapshots_df, None, warehouse) for _ in range(2)
    ]
    counts = [
        [(report.inserted, report.skipped) for report in run.values()] for run in runs
    ]
    assert counts == [[(1, 0), (1, 1)], [(0, 1), (0, 2)]]
    assert column(warehouse.table("delay_facts"), "status") == ["DELAYS", "SUSPENDED"]


def test_repaired_facts_equal_facts_built_with_all_weather(
    spark, warehouse, awkward_dir
):
    snapshots_df, observations_df = load_stores(spark, awkward_dir)
    fact_table = warehouse.table("delay_facts")
    repair_log = warehouse.table("weather_repair_log")
    facts.build_facts(
        snapshots_df, facts.filter_on_time_observations(observations_df), warehouse
    )
    assert (
        warehouse.table("rejected_snapshots").read().count()
        == snapshots_df.filter("timestamp_unix IS NULL").count()
        > 0
    )
    for changes_expected in (True, False):
        facts.repair_weather(observations_df, warehouse)
        changed = [
            not target.read_loads(target.recent_loads()[0]).isEmpty()
            for target in (fact_table, repair_log)
        ]
        assert changed == [changes_expected] * 2
    assert_same_rows(fact_table.read(), fact_plans.facts(snapshots_df, observations_df))


@pytest.mark.parametrize(
    "job",
    [
        maintenance.update_snapshots,
        maintenance.upsert_snapshots,
        maintenance.backfill_epochs,
    ],
)
def test_snapshot_maintenance_jobs_are_idempotent(spark, warehouse, awkward_dir, job):
    snapshot_table = warehouse.table("status_snapshots")
    update_args = (
        []
        if job is maintenance.backfill_epochs
        else [read_table(spark, awkward_dir, "snapshot_updates")]
    )
    job(read_table(spark, awkward_dir, "status_snapshots"), *update_args, warehouse)
    first_run_df = snapshot_table.read()
    job(first_run_df, *update_args, warehouse)
    assert_same_rows(snapshot_table.read(), first_run_df)


def test_run_cycle_processes_backlog_in_batches_with_same_result(
    spark, warehouse, awkward_dir
):
    snapshots_df, observations_df = load_stores(spark, awkward_dir)
    median_epoch = snapshots_df.selectExpr("median(timestamp_unix)").first()[0]
    publish.publish(
        snapshots_df.filter(snapshots_df.timestamp_unix <= median_epoch),
        make_cursor_log_df(spark),
        warehouse,
    )
    read_weather = partial(read_table, spark, awkward_dir, "weather_observations")
    serving.run_cycle(
        snapshots_df,
        make_cursor_log_df(spark),
        warehouse,
        read_weather,
        max_batch_bytes=1,
    )
    assert warehouse.table("consume_log").read().count() > 1
    assert_same_rows(
        warehouse.table("serving").read().select(FACT.names),
        fact_plans.facts(snapshots_df, observations_df),
    )
