"""Helpers for building test data and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railgauge.schemas import TABLES
from railgauge.session import create_local_df
from railgauge.sqltext import build_duckdb_sql

NEW_YORK = ZoneInfo("America/New_York")
INPUT_TABLES = (
    "status_payloads",
    "weather_payloads",
    "realtime_payloads",
    "status_snapshots",
    "weather_observations",
    "realtime_snapshots",
    "status_messages",
    "processed_messages",
    "snapshot_updates",
    "cursor_log",
    "feed_routes",
)


def epoch_to_datetime(epoch):
    return datetime.fromtimestamp(epoch, UTC)


def format_local_time(epoch):
    return f"{epoch_to_datetime(epoch).astimezone(NEW_YORK):%m/%d/%Y %I:%M:%S %p}"


def make_snapshot(oid, epoch, *entries):
    lines = [
        dict(zip(("line", "status", "raw_text"), (*entry, None))) for entry in entries
    ]
    return {
        "oid": oid,
        "timestamp_text": epoch and format_local_time(epoch),
        "timestamp_unix": epoch,
        "lines": lines,
    }


def message(offset, content):
    """Build a topic row. A dict ``content`` (snapshot or fact) is serialized to JSON; a string is used as is."""
    if isinstance(content, dict):
        content = json.dumps(
            {
                name.replace("timestamp_text", "timestamp"): value
                for name, value in content.items()
            }
        )
    return {"msg_offset": offset, "sent_at": epoch_to_datetime(0), "msg_value": content}


def make_payload(payload_id, body, poll_id=None):
    return {
        "payload_id": payload_id,
        "poll_id": poll_id or payload_id,
        "fetched_at": epoch_to_datetime(payload_id),
        "body": body,
    }


def make_status_document(timestamp_text, *entries):
    lines = "".join(
        "<line><name>{}</name><status>{}</status><text>{}</text></line>".format(
            *[escape(field or "") for field in entry]
        )
        for entry in entries
    )
    return f"<report><timestamp>{timestamp_text}</timestamp><subway>{lines}</subway></report>"


def make_weather_document(**currently):
    location = {"latitude": 40.5, "longitude": -73, "timezone": "America/New_York"}
    return json.dumps(
        location | {"minutely": {"summary": "No change."}, "currently": currently}
    )


def encode_protobuf(*fields):
    """Encode ``(field_number, value)`` pairs in protobuf wire format. Values are integers, strings or encoded bytes."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        elif value is not None:
            content = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(content))
                + content
            )
    return encoded


def make_feed_body(timestamp, *entities):
    return encode_protobuf(
        (1, encode_protobuf((1, "2.0"), (3, timestamp))),
        *[(2, entity) for entity in entities],
    )


def trip(trip_id, route_id):
    return 1, encode_protobuf((1, trip_id), (5, route_id))


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name].schema)), path
    )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def table(spark, table_name, rows):
    """Create a DataFrame from dicts using the schema of ``table_name``. Missing fields are null."""
    schema = TABLES[table_name].schema
    return create_local_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def make_df(spark, ddl, rows):
    return create_local_df(spark, rows, StructType.fromDDL(ddl))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_tuples(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def run_duckdb_sql(data_dir, query_name, sql_template="SELECT * FROM ({})"):
    """Run the reference SQL for ``query_name`` in DuckDB, optionally as a subquery of ``sql_template``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(
            sql_template.format(build_duckdb_sql(query_name))
        ).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | datetime)
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
            if both_floats
            else left == right
        )

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
