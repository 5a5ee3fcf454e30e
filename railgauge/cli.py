"""Command-line interface for running warehouse jobs, queries and searches, and for compacting or exporting tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railgauge.catalog import QUERIES
from railgauge.jobs import (
    facts,
    ingest,
    maintenance,
    publish,
    realtime,
    search,
    serving,
)
from railgauge.schemas import TABLES, TOPICS
from railgauge.session import build_session
from railgauge.sources.exports import Sink
from railgauge.sources.gtfs_protobuf import FeedSchema
from railgauge.sources.inputs import read_landing_files, read_table, stream_table
from railgauge.sources.topics import read_kafka_stream
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming import dedupe, enrichment, live_tables, monitors

# Job name -> (job function, *input tables). Tables are listed in the order of the function's arguments.
BATCH_JOBS = {
    "ingest-status": (ingest.ingest_status, "status_payloads"),
    "ingest-weather": (ingest.ingest_weather, "weather_payloads"),
    "ingest-realtime": (realtime.ingest_realtime, "realtime_payloads"),
    "flatten-realtime": (realtime.flatten_feeds, "realtime_payloads"),
    "archive-realtime": (realtime.archive_entities, "realtime_payloads"),
    "collect": (ingest.collect, "status_payloads", "weather_payloads"),
    "publish": (publish.publish, "status_snapshots", "cursor_log"),
    "check-messages": (publish.check_messages, "status_messages"),
    "cycle": (serving.run_cycle, "status_snapshots", "cursor_log"),
    "rebuild-serving": (serving.rebuild_serving, "delay_facts"),
    "refresh-dashboard": (serving.refresh_dashboard, "delay_facts"),
    "build-facts": (facts.build_facts, "status_snapshots", "weather_observations"),
    "catch-up": (
        facts.catch_up,
        "status_messages",
        "status_snapshots",
        "weather_observations",
    ),
    "repair-weather": (facts.repair_weather, "weather_observations"),
    "merge-corrections": (
        facts.merge_corrections,
        "status_snapshots",
        "snapshot_updates",
        "weather_observations",
    ),
    "index-notices": (search.index_notices, "status_snapshots"),
    "backfill-epochs": (maintenance.backfill_epochs, "status_snapshots"),
    "update-snapshots": (
        maintenance.update_snapshots,
        "status_snapshots",
        "snapshot_updates",
    ),
    "upsert-snapshots": (
        maintenance.upsert_snapshots,
        "status_snapshots",
        "snapshot_updates",
    ),
    "archive": (maintenance.archive_snapshots, "status_snapshots", "cursor_log"),
}
STREAMING_JOBS = {
    "enrich": (enrichment.enrich, "status_messages"),
    "consume": (enrichment.consume_facts, "processed_messages"),
    "dedupe": (dedupe.dedupe, "status_messages"),
    "dedupe-recent": (dedupe.dedupe_recent, "status_messages"),
    "flag-late": (monitors.flag_late, "status_messages"),
    "alert-delays": (monitors.alert_long_delays, "status_messages"),
    "line-board": (live_tables.keep_line_board, "status_messages"),
    "sliding-counts": (live_tables.keep_sliding_counts, "status_messages"),
    "match-weather": (
        live_tables.match_weather,
        "status_messages",
        "weather_observations",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for jobs, handler in (
        (BATCH_JOBS, _run_batch_job),
        (STREAMING_JOBS, _run_streaming_job),
    ):
        for name, (job, *inputs) in jobs.items():
            job_parser = subparsers.add_parser(
                name,
                help=_get_docstring_summary(job),
                description=f"Reads {', '.join(inputs)}.",
            )
            job_parser.set_defaults(run=handler, job=job, inputs=inputs, landed=None)
            job_parser.add_argument(
                "--warehouse", required=True, help="the folder to write to"
            )
            job_parser.add_argument(
                "--data",
                help="the folder with the input tables (default: the warehouse)",
            )
            if jobs is STREAMING_JOBS:
                job_parser.add_argument(
                    "--every",
                    help="keep running, with a batch at an interval like '90 seconds'",
                )
                job_parser.add_argument(
                    "--max-batch-bytes",
                    type=int,
                    help="work off a backlog in batches of this size",
                )
                job_parser.add_argument(
                    "--kafka",
                    nargs=2,
                    metavar=("SERVERS", "TOPIC"),
                    help="read messages from Kafka",
                )
            elif inputs[0].endswith("_payloads"):
                job_parser.add_argument(
                    "--landed",
                    help="read one document per file from LANDED/<table name>",
                )
            if _accepts_parameter(job, "sink"):
                _add_sink_arguments(job_parser, required=False)
            if _accepts_parameter(job, "schema"):
                job_parser.add_argument(
                    "--schema",
                    nargs=2,
                    metavar=("FILE", "MESSAGE"),
                    help="the feed's descriptor set",
                )

    query_parser = subparsers.add_parser(
        "query", help="Run a query by name and show or save its result."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of <table name>.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    compact_parser = subparsers.add_parser(
        "compact", help="Rewrite a warehouse table as a single load."
    )
    compact_parser.set_defaults(run=_compact)
    compact_parser.add_argument(
        "table",
        choices=[name for name in TABLES if name not in TOPICS],
        metavar="TABLE",
    )
    compact_parser.add_argument("--warehouse", required=True)
    compact_parser.add_argument(
        "--stream",
        choices=STREAMING_JOBS,
        help="the streaming job whose private table is meant",
    )

    export_parser = subparsers.add_parser(
        "export", help="Replace a copy of a table in another system."
    )
    export_parser.set_defaults(run=_export)
    export_parser.add_argument("table", choices=TABLES, metavar="TABLE")
    export_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of <table name>.parquet"
    )
    export_parser.add_argument(
        "--append",
        action="store_true",
        help="add to what is there, as a message broker needs",
    )
    _add_sink_arguments(export_parser, required=True)

    search_parser = subparsers.add_parser(
        "search", help="Show the indexed notices that best match a text."
    )
    search_parser.set_defaults(run=_search)
    search_parser.add_argument("text")
    search_parser.add_argument("--warehouse", required=True)

    subparsers.add_parser("list", help="List the queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _add_sink_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--format",
        required=required,
        help="the connector of an outside sink, such as json or kafka",
    )
    parser.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )


def _accepts_parameter(job: Callable, parameter_name: str) -> bool:
    return parameter_name in inspect.signature(job).parameters


def _configure_job(spark: SparkSession, options: argparse.Namespace) -> Callable:
    """Return the job function with all arguments bound except the input tables."""
    job = partial(options.job, warehouse=Warehouse(spark, options.warehouse))
    if _accepts_parameter(job, "read_weather"):
        data_dir = options.data or options.warehouse
        job = partial(
            job,
            read_weather=partial(read_table, spark, data_dir, "weather_observations"),
        )
    if _accepts_parameter(job, "sink") and options.format:
        job = partial(job, sink=Sink(options.format, dict(options.option)))
    if _accepts_parameter(job, "schema") and options.schema:
        job = partial(
            job,
            schema=FeedSchema(Path(options.schema[0]).read_bytes(), options.schema[1]),
        )
    return job


def _run_batch_job(options: argparse.Namespace) -> None:
    spark = _get_session()

    def read_input(table_name: str) -> DataFrame:
        if options.landed:
            return read_landing_files(
                spark, f"{options.landed}/{table_name}", table_name
            )
        return read_table(spark, options.data or options.warehouse, table_name)

    report = _configure_job(spark, options)(*map(read_input, options.inputs))
    if report is not None:
        print(report)


def _run_streaming_job(options: argparse.Namespace) -> None:
    spark = _get_session()
    data_dir = options.data or options.warehouse

    def read_input_stream(table_name: str) -> DataFrame:
        if options.kafka and table_name in TOPICS:
            return read_kafka_stream(spark, *options.kafka)
        return stream_table(spark, data_dir, table_name, options.max_batch_bytes)

    _configure_job(spark, options)(
        *map(read_input_stream, options.inputs)
    ).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](_get_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _compact(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_session(), options.warehouse)
    table = (
        warehouse.state(options.stream, options.table)
        if options.stream
        else warehouse.table(options.table)
    )
    table.compact()


def _export(options: argparse.Namespace) -> None:
    sink = Sink(options.format, dict(options.option))
    write = sink.append if options.append else sink.replace
    print(
        write(read_table(_get_session(), options.data, options.table)), "rows written"
    )


def _search(options: argparse.Namespace) -> None:
    matches_df = search.search(
        Warehouse(_get_session(), options.warehouse).table("notice_index").read(),
        [options.text],
    )
    matches_df.drop("search_text").orderBy(matches_df.score.desc()).show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(QUERIES.items()):
        print(f"{name:30}{_get_docstring_summary(query)}")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
