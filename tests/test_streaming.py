"""Streaming jobs produce the same results regardless of batch boundaries, failures and restarts."""

import re
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from railgauge.session import cached, session_setting
from railgauge.sources import tables
from railgauge.sources.inputs import read_table, stream_table
from railgauge.sources.messages import decode_enriched
from railgauge.streaming import dedupe, enrichment, live_tables, monitors
from railgauge.streaming.batches import start
from tests.failures import inject_write_failure
from tests.support import (
    assert_same_rows,
    message,
    read_rows,
    make_snapshot,
    run_duckdb_sql,
    table,
    to_tuples,
    write_table,
)

ORDER_COLUMNS = {
    "status_messages": "msg_offset",
    "processed_messages": "msg_offset",
    "weather_observations": "observation_id",
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to the input tables and process all available data with a new query on the same checkpoint."""
    input_dir = tmp_path / "inbox"

    def run(job, **rows_by_table):
        for name, rows in rows_by_table.items():
            if rows:
                write_table(
                    input_dir
                    / f"{name}.parquet"
                    / f"{len(list(input_dir.glob('*/*')))}.parquet",
                    name,
                    rows,
                )
        query = job(
            *[stream_table(spark, str(input_dir), name) for name in rows_by_table],
            warehouse=warehouse,
        )
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def deliver_in_thirds(deliver, awkward_dir):
    """Run a job on its inputs in three batches. The second fails when writing to ``last_write`` and is retried."""

    def split_into_thirds(name):
        rows = sorted(
            read_rows(awkward_dir, name), key=lambda row: row[ORDER_COLUMNS[name]]
        )
        return [
            rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3][::-1]
            for part in range(3)
        ]

    def run(job, last_write, inputs=("status_messages",)):
        first, second, third = (
            dict(zip(inputs, parts)) for parts in zip(*map(split_into_thirds, inputs))
        )
        deliver(job, **first)
        with inject_write_failure(last_write), pytest.raises(
            StreamingQueryException, match="storage is down"
        ):
            deliver(job, **second)
        deliver(job, **third)

    return run


def assert_matches_reference_sql(actual, data_dir, name):
    expected = run_duckdb_sql(data_dir, name)
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "last_write", "result", "name"),
    [
        (monitors.flag_late, "seen_times", "late_messages", "stream_late_snapshots"),
        (
            monitors.alert_long_delays,
            "open_episodes",
            "delay_alerts",
            "stream_long_delay_alerts",
        ),
        (
            live_tables.keep_line_board,
            "seen_times",
            "line_board",
            "stream_current_line_status",
        ),
        (
            live_tables.keep_sliding_counts,
            "seen_times",
            "sliding_counts",
            "stream_sliding_delay_counts",
        ),
    ],
)
def test_results_are_independent_of_batching_and_restarts(
    deliver_in_thirds, warehouse, awkward_dir, job, last_write, result, name
):
    deliver_in_thirds(job, last_write)
    assert_matches_reference_sql(warehouse.table(result).read(), awkward_dir, name)


def test_dedupe_drops_duplicate_feed_times_across_all_batches(
    deliver_in_thirds, warehouse, awkward_dir
):
    deliver_in_thirds(dedupe.dedupe, "unique_snapshots")
    deduped_df = (
        warehouse.table("unique_snapshots")
        .read()
        .selectExpr("*", "array_size(lines) AS entry_count")
    )
    assert_matches_reference_sql(deduped_df, awkward_dir, "stream_snapshot_dedupe")


def test_weather_join_is_independent_of_arrival_order(
    deliver_in_thirds, warehouse, awkward_dir
):
    deliver_in_thirds(
        live_tables.match_weather,
        "status_weather",
        ("status_messages", "weather_observations"),
    )
    assert_matches_reference_sql(
        warehouse.table("status_weather").read(),
        awkward_dir,
        "stream_stream_weather_join",
    )


def test_enrichment_delivers_messages_exactly_once(
    spark, deliver_in_thirds, warehouse, awkward_dir
):
    job = partial(
        enrichment.enrich,
        read_weather=partial(read_table, spark, awkward_dir, "weather_observations"),
    )
    deliver_in_thirds(job, "seen_times")
    sent_df = warehouse.topic("processed_messages").read()
    assert_matches_reference_sql(decode_enriched(sent_df), awkward_dir, "stream_enrich")
    assert sent_df.filter("contains(msg_value, ':null')").isEmpty()
    invalid_offsets = run_duckdb_sql(
        awkward_dir,
        "raw_messages",
        "SELECT msg_offset FROM ({}) WHERE timestamp_unix IS NULL",
    )
    assert_same_rows(
        warehouse.table("rejected_status_messages").read().select("msg_offset"),
        invalid_offsets,
    )


def test_running_streams_pick_up_new_messages_and_new_weather(spark, warehouse):
    raw_topic = warehouse.topic("status_messages")
    weather_table = warehouse.table("weather_observations")
    queries = [
        enrichment.enrich(
            raw_topic.stream(), weather_table.read, warehouse, every="200 milliseconds"
        ),
        enrichment.consume_facts(
            warehouse.topic("processed_messages").stream(),
            warehouse,
            every="200 milliseconds",
        ),
    ]
    try:
        for time, summary in ((120, "Clear"), (240, "Rain")):
            observation = {
                "observation_id": time,
                "time_unix": time,
                "summary": summary,
            }
            weather_table.append(table(spark, "weather_observations", [observation]))
            raw_topic.send(
                table(
                    spark,
                    "status_messages",
                    [message(0, make_snapshot("a", time, ("C", "DELAYS")))],
                )
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    facts_df = warehouse.table("delay_facts").read()
    assert_same_rows(
        facts_df.select("timestamp_unix_status", "summary"),
        [(120, "Clear"), (240, "Rain")],
    )


def test_rate_limited_backlog_is_read_in_offset_order(spark, warehouse):
    messages_df = spark.range(0, 30, numPartitions=6).selectExpr(
        "string(id) AS msg_key", "'' AS msg_value"
    )
    warehouse.topic("status_messages").send(messages_df)
    batches = []
    keys_df = stream_table(
        spark, warehouse.root, "status_messages", max_batch_bytes=1
    ).selectExpr("int(msg_key)")
    start(
        keys_df,
        lambda batch_df, _: batches.append(to_tuples(batch_df)),
        warehouse.checkpoint("backlog"),
    ).awaitTermination()
    assert batches == [list(zip(range(first, first + 5))) for first in range(0, 30, 5)]


def test_alert_is_raised_once_per_open_episode(deliver, warehouse):
    alerts_table = warehouse.table("delay_alerts")
    for times, expected in (
        ((600, 1200, 1800), []),
        ((2400,), [("C", 600, 2400, 4)]),
        ((3000,), [("C", 600, 2400, 4)]),
    ):
        deliver(
            monitors.alert_long_delays,
            status_messages=[
                message(time, make_snapshot("a", time, ("C", "DELAYS")))
                for time in times
            ],
        )
        assert to_tuples(alerts_table.read()) == expected


def test_bounded_dedupe_evicts_old_state_without_emitting_duplicates(
    deliver, warehouse
):
    batches = (
        (-5, 100, 100, 20000),
        (100, 20000, 2001),
        (90000, 2001),
        (-5, 20000, 90000, 72001, 500),
    )
    for batch_index, times in enumerate(batches):
        messages = [
            message(10 * batch_index + index, make_snapshot("a", time))
            for index, time in enumerate(times)
        ]
        query = deliver(dedupe.dedupe_recent, status_messages=messages)
    deduped_df = (
        warehouse.table("timely_snapshots")
        .read()
        .select("timestamp_unix", "msg_offset")
    )
    assert_same_rows(
        deduped_df,
        [(-5, 0), (100, 1), (20000, 3), (2001, 12), (90000, 20), (72001, 33)],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_bounded_dedupe_recovers_state_when_batch_fails_after_write(
    deliver, warehouse, monkeypatch
):
    original_append = tables.Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(tables.Table, "append", append_then_fail)
        deliver(
            dedupe.dedupe_recent, status_messages=[message(1, make_snapshot("a", 100))]
        )
    deliver(
        dedupe.dedupe_recent,
        status_messages=[
            message(2, make_snapshot("b", 100)),
            message(3, make_snapshot("c", 200)),
        ],
    )
    deduped_df = (
        warehouse.table("timely_snapshots")
        .read()
        .select("timestamp_unix", "msg_offset", "oid")
    )
    assert_same_rows(deduped_df, [(100, 1, "a"), (200, 3, "c")])


def test_bounded_dedupe_keeps_every_feed_time_in_backlog(spark, sample_dir):
    expected = run_duckdb_sql(sample_dir, "stream_snapshot_dedupe").drop_columns(
        "timestamp_text"
    )
    assert_same_rows(dedupe.stream_dedupe_bounded_state(spark, sample_dir), expected)


def test_bounded_dedupe_excludes_notices_from_state_and_respects_shuffle_partitions(
    spark, deliver, warehouse
):
    with session_setting(spark, "spark.sql.shuffle.partitions", 3):
        query = deliver(
            dedupe.dedupe_recent,
            status_messages=[
                message(1, make_snapshot("a", 100, ("C", "DELAYS", "stuck")))
            ],
        )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    state_rows = (
        spark.read.format("statestore")
        .load(warehouse.checkpoint("dedupe-recent"))
        .collect()
    )
    assert len(state_rows) == 1 and "stuck" not in str(state_rows)


def test_stream_table_skips_roll_up_loads(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "ERA_LOADS", 2)
    for observation_id in range(3):
        warehouse.table("weather_observations").append(
            table(spark, "weather_observations", [{"observation_id": observation_id}])
        )
    streamed_rows = []
    ids_df = stream_table(spark, warehouse.root, "weather_observations").select(
        "observation_id"
    )
    start(
        ids_df,
        lambda batch_df, _: streamed_rows.extend(to_tuples(batch_df)),
        warehouse.checkpoint("ids"),
    ).awaitTermination()
    assert sorted(streamed_rows) == [(0,), (1,), (2,)]


def test_weather_partitions_are_pruned_when_batch_has_very_old_feed_time(
    spark, deliver, warehouse, capsys
):
    times = (86400, 10**9, 1526400000, 1529400000)
    weather_table = warehouse.table("weather_observations")
    weather_dfs = []
    weather_table.append(
        table(
            spark,
            "weather_observations",
            [{"observation_id": time, "time_unix": time} for time in times],
        )
    )
    job = partial(
        enrichment.enrich,
        read_weather=lambda near: weather_dfs.append(weather_table.read(near=near))
        or weather_dfs[-1],
    )
    deliver(
        job,
        status_messages=[
            message(time, make_snapshot("a", time + 5, ("C", "DELAYS")))
            for time in times[::2]
        ],
    )
    assert_same_rows(weather_dfs[0].select("time_unix"), list(zip(times[::2])))
    weather_dfs[0].explain("formatted")
    assert re.search(
        r"PartitionFilters: .*year#\d+ IN \(1970,2018\)", capsys.readouterr().out
    )


def test_raw_payload_is_cached_only_for_rejected_messages(
    deliver, warehouse, monkeypatch
):
    cached_payloads = []
    monkeypatch.setattr(
        enrichment,
        "cached",
        lambda df: cached_payloads.extend(to_tuples(df.select("msg_value")))
        or cached(df),
    )
    job = partial(
        enrichment.enrich, read_weather=warehouse.table("weather_observations").read
    )
    deliver(
        job,
        status_messages=[message(1, make_snapshot("a", 100)), message(2, "not JSON")],
    )
    assert_same_rows(cached_payloads, [(None,), ("not JSON",)])


def test_duplicate_only_batch_does_not_write_empty_load_to_topic(deliver, warehouse):
    job = partial(
        enrichment.enrich, read_weather=warehouse.table("weather_observations").read
    )
    for offset in (1, 2):
        deliver(
            job,
            status_messages=[message(offset, make_snapshot("a", 100, ("C", "DELAYS")))],
        )
    assert len(warehouse.topic("processed_messages").recent_loads()) == 1
