"""Tests for the CLI, from ingesting landed files to writing a report."""

import inspect

import pytest

from railgauge import cli
from railgauge.catalog import QUERIES
from tests import awkward
from tests.support import (
    assert_same_rows,
    format_local_time,
    make_status_document,
    make_weather_document,
)


def test_end_to_end_from_landed_files_to_report(spark, warehouse, tmp_path, capsys):
    documents = {
        "status_payloads/1-10.xml": make_status_document(
            format_local_time(1526395379),
            ("C", "DELAYS", "Señal"),
            ("W", "GOOD SERVICE", ""),
        ),
        "weather_payloads/1-11.json": make_weather_document(
            time=1526395380, summary="Light Rain"
        ),
    }
    for name, body in documents.items():
        file = tmp_path / "landed" / name
        file.parent.mkdir(parents=True)
        file.write_text(body, encoding="utf-8")

    cli.main(
        ["collect", "--landed", str(tmp_path / "landed"), "--warehouse", warehouse.root]
    )
    for command in (
        ["publish"],
        ["enrich"],
        ["consume"],
        ["compact", "delay_facts"],
        ["rebuild-serving"],
    ):
        cli.main([*command, "--warehouse", warehouse.root])
    cli.main(
        [
            "query",
            "panel_raining",
            "--data",
            warehouse.root,
            "--output",
            str(tmp_path / "report"),
        ]
    )

    assert (
        "PublishReport(found=1, sent=1, cursor=1526395379)" in capsys.readouterr().out
    )
    serving_df = (
        warehouse.table("serving")
        .read()
        .select("line", "delay_text", "local_time", "latitude")
    )
    assert_same_rows(
        serving_df,
        [
            (line, text, "2018-05-15T10:42:59-04:00", 40.5)
            for line, text in (("C", "Señal"), ("W", None))
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")), [(1, 2, 2, 1, 0, 0.5, 0.0)]
    )


def test_exports_table_through_connector(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "routes")
    cli.main(
        [
            "export",
            "feed_routes",
            "--data",
            awkward_dir,
            "--format",
            "json",
            "--option",
            "path",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.json(output_path).select("route", "feed", "line"), awkward.ROUTES
    )


@pytest.mark.parametrize("name", cli.BATCH_JOBS)
def test_batch_job_signature_has_warehouse_after_inputs(name):
    job, *inputs = cli.BATCH_JOBS[name]
    assert list(inspect.signature(job).parameters).index("warehouse") == len(inputs)


def test_lists_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {*cli.BATCH_JOBS, *cli.STREAMING_JOBS} <= set(
        capsys.readouterr().out.split()
    )
