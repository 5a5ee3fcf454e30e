"""Tests that sinks receive each message once and hold a single version of the serving data."""

import json
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from railgauge import cli
from railgauge.jobs.delivery import DeliveryReport, deliver_topics, export_serving
from railgauge.plans.facts import facts
from railgauge.schemas import MESSAGE
from railgauge.sources.exports import Sink
from tests.support import read_rows, make_snapshot, table

SNAPSHOTS = [
    make_snapshot(oid, time, ("A", "DELAYS"), ("B", None))
    for oid, time in (("a", 100), ("b", 100), ("c", 200))
]


def read_json_lines(directory):
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize("broken", ["raw", "processed"])
def test_delivery_is_incremental_and_recovers_from_sink_failure(
    spark, warehouse, tmp_path, broken
):
    sinks = {
        name: Sink("json", {"path": str(tmp_path / name)})
        for name in ("raw", "processed")
    }
    deliver = partial(
        deliver_topics,
        read_weather=warehouse.table("weather_observations").read,
        warehouse=warehouse,
        **sinks
    )
    initial_df, full_df = (
        table(spark, "status_snapshots", rows) for rows in (SNAPSHOTS[:2], SNAPSHOTS)
    )
    assert deliver(initial_df) == DeliveryReport(raw=2, processed=2)

    def append_or_fail(sink, df, original_append=Sink.append):
        if sink == sinks[broken]:
            raise OSError("the broker is down")
        return original_append(sink, df)

    with patch.object(Sink, "append", append_or_fail), pytest.raises(
        (OSError, StreamingQueryException)
    ):
        deliver(full_df)
    assert warehouse.table("cursor_log").read().count() == (1 if broken == "raw" else 2)
    assert deliver(full_df) == DeliveryReport(raw=int(broken == "raw"), processed=2)
    assert deliver(full_df) == DeliveryReport(raw=0, processed=0)
    assert sorted(
        message["msg_key"] for message in read_json_lines(tmp_path / "raw")
    ) == ["a", "b", "c"]
    values = [
        json.loads(row.msg_value)
        for row in sinks["processed"].read(spark, MESSAGE).collect()
    ]
    assert sorted(value["oid"] + value["line"] for value in values) == [
        "aA",
        "aB",
        "cA",
        "cB",
    ]


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    output_dir = tmp_path / "out" / "serving"
    facts_df = facts(table(spark, "status_snapshots", SNAPSHOTS))
    sink = Sink("json", {"path": str(output_dir)})
    assert [export_serving(facts_df, sink) for _ in range(2)] == [4, 4]
    with pytest.raises(PySparkException):
        export_serving(
            facts_df.withColumn("status", F.raise_error("line").cast("string")), sink
        )
    assert [
        ("formatted_ts" in document, "oid" in document)
        for document in read_json_lines(output_dir)
    ] == [(True, False)] * 4
    assert (
        export_serving(facts_df.filter("line = 'none'"), sink) == 0
        and read_json_lines(output_dir) == []
    )


def test_publish_uses_sink_from_cli_args(spark, awkward_dir, warehouse, tmp_path):
    sink_args = ["--format", "json", "--option", "path", str(tmp_path / "raw")]
    cli.main(
        ["publish", "--data", awkward_dir, "--warehouse", warehouse.root, *sink_args]
    )
    cursor = max(
        row["last_timestamp_unix"] for row in read_rows(awkward_dir, "cursor_log")
    )
    expected_oids = [
        row["oid"]
        for row in read_rows(awkward_dir, "status_snapshots")
        if (row["timestamp_unix"] or 0) > cursor
    ]
    assert sorted(
        message["msg_key"] for message in read_json_lines(tmp_path / "raw")
    ) == sorted(expected_oids)
