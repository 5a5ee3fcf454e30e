"""Per-task data volume does not grow with notice length or backlog size. The notices are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from railgauge.catalog import QUERIES
from railgauge.jobs.publish import publish
from railgauge.session import cached, session_setting
from railgauge.sources import inputs
from railgauge.sources.messages import decode_snapshots
from railgauge.streaming.batches import first_arrivals
from tests.support import (
    assert_same_rows,
    epoch_to_datetime,
    message,
    make_snapshot,
    run_duckdb_sql,
    table,
    to_tuples,
    write_table,
)

LONG_WORK_NOTICE = "Track work. " * 5000


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("wordy")
    entries = (
        ("C", "DELAYS", " Signal trouble. "),
        ("R", "PLANNED WORK", LONG_WORK_NOTICE),
        ("W", None, " Unknown. "),
    )
    snapshots = [
        make_snapshot(f"{poll:02d}", 90 * poll, *entries) for poll in range(1, 21)
    ]
    for name, rows in {
        "status_snapshots": snapshots,
        "status_messages": [
            message(offset, payload)
            for offset, payload in enumerate([*snapshots * 2, "not JSON"])
        ],
        "weather_observations": [
            {"observation_id": 1, "time_unix": 100, "summary": "Rain"}
        ],
        "cursor_log": [
            {
                "last_timestamp_unix": 900,
                "run_complete_timestamp": epoch_to_datetime(900),
            }
        ],
    }.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture
def cached_sizes(monkeypatch):
    """Record the JSON-serialized length of each cached partition when its DataFrame is unpersisted."""
    sizes = []
    original_unpersist = DataFrame.unpersist

    def record_partition_sizes(df):
        sizes_df = df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length(F.to_json(F.struct("*"))))
        )
        sizes.extend(size for _, size in sizes_df.collect())

    monkeypatch.setattr(
        DataFrame,
        "unpersist",
        lambda df: record_partition_sizes(df) or original_unpersist(df),
    )
    return sizes


@pytest.fixture
def few_tiny_partitions(spark):
    """Use four shuffle partitions with a tiny target size so that a few rows simulate a large backlog."""
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", 4),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 100),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", 100
        ),
    ):
        yield


def test_decode_partition_count_scales_with_backlog_size(spark, monkeypatch):
    monkeypatch.setattr(inputs, "TASK_TEXT_BYTES", 20_000)
    backlog_df = table(
        spark,
        "status_messages",
        [message(offset, make_snapshot("a", 100)) for offset in range(10_000)],
    )
    decoded_df = decode_snapshots(backlog_df.coalesce(1), for_cache=True)
    rows_per_partition = [
        count
        for _, count in to_tuples(decoded_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(rows_per_partition) == 10_000 and max(rows_per_partition) < 1000


def test_publish_preserves_order_and_scales_partitions_with_backlog_size(
    spark, warehouse, monkeypatch, few_tiny_partitions
):
    monkeypatch.setattr(inputs, "TASK_TEXT_BYTES", 10_000)
    backlog = [make_snapshot(f"{poll:04d}", 90 * poll) for poll in range(1, 2001)]
    publish(
        table(spark, "status_snapshots", backlog[::-1]),
        table(spark, "cursor_log", []),
        warehouse,
    )
    sent_df = warehouse.topic("status_messages").read()
    assert [
        key for _, key in sorted(to_tuples(sent_df.select("msg_offset", "msg_key")))
    ] == [row["oid"] for row in backlog]
    assert (
        max(
            count
            for _, count in to_tuples(sent_df.groupBy(F.input_file_name()).count())
        )
        < 250
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_first_arrivals_cache_preserves_batch_parallelism(
    spark, warehouse, few_tiny_partitions
):
    batch_df = spark.range(0, 4000, numPartitions=20).selectExpr(
        "id % 2000 AS timestamp_unix", "id AS msg_offset"
    )
    with cached(batch_df), first_arrivals(
        batch_df, warehouse.state("enrich", "seen_times"), "backlog"
    ) as deduped_df:
        assert_same_rows(deduped_df, [(time, time) for time in range(2000)])
        assert (
            max(
                count
                for _, count in to_tuples(
                    deduped_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 250
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_message_decode_does_not_cache_notices(spark, wordy_dir, cached_sizes):
    assert_same_rows(
        QUERIES["message_decode"](spark, wordy_dir),
        run_duckdb_sql(wordy_dir, "message_decode"),
    )
    assert max(cached_sizes) < len(LONG_WORK_NOTICE)


def test_enrichment_does_not_cache_planned_work_notices(spark, wordy_dir, cached_sizes):
    assert_same_rows(
        QUERIES["stream_enrich"](spark, wordy_dir),
        run_duckdb_sql(wordy_dir, "stream_enrich"),
    )
    assert max(cached_sizes) < len(LONG_WORK_NOTICE)


def test_line_board_does_not_cache_planned_work_notices(spark, wordy_dir, cached_sizes):
    board_df = QUERIES["stream_current_line_status"](spark, wordy_dir)
    assert_same_rows(board_df, run_duckdb_sql(wordy_dir, "stream_current_line_status"))
    assert max(cached_sizes) < len(LONG_WORK_NOTICE)


def test_topic_sink_does_not_cache_planned_work_notices(spark, wordy_dir, cached_sizes):
    assert_same_rows(
        QUERIES["topic_sink_delivery"](spark, wordy_dir),
        run_duckdb_sql(wordy_dir, "topic_sink_delivery"),
    )
    assert max(cached_sizes) < len(LONG_WORK_NOTICE)


def test_archive_inventory_excludes_lines_column_from_sort(spark, wordy_dir, capsys):
    inventory_df = QUERIES["snapshot_archive_append"](spark, wordy_dir)
    inventory_df.explain("formatted")
    sort_inputs = re.findall(r"\) Sort\nInput .*", capsys.readouterr().out)
    assert sort_inputs and "lines#" not in "".join(sort_inputs)
    assert_same_rows(inventory_df, run_duckdb_sql(wordy_dir, "snapshot_archive_append"))


def test_bounded_dedupe_caches_nothing(spark, wordy_dir, cached_sizes):
    expected = run_duckdb_sql(wordy_dir, "stream_snapshot_dedupe").drop_columns(
        "timestamp_text"
    )
    assert_same_rows(QUERIES["stream_dedupe_bounded_state"](spark, wordy_dir), expected)
    assert cached_sizes == []
