"""Tests for parsing fetched documents and messages. The documents are synthetic, many deliberately malformed."""

import json

from railgauge.jobs.realtime import archive_entities, realtime_entity_archive
from railgauge.sources.inputs import read_table
from railgauge.sources.messages import (
    decode_enriched,
    decode_snapshots,
    decode_updates,
    encode_snapshots,
)
from railgauge.sources.realtime_feeds import decode_feeds
from railgauge.sources.status_xml import (
    oid_to_payload_id,
    parse_status_documents,
    payload_id_to_oid,
)
from railgauge.sources.topics import from_kafka_records
from railgauge.sources.weather_json import parse_weather_documents
from tests import by_hand
from tests.support import (
    assert_same_rows,
    epoch_to_datetime,
    make_feed_body,
    make_df,
    message,
    make_payload,
    encode_protobuf,
    collect_dicts,
    make_status_document,
    table,
    trip,
    to_tuples,
    make_weather_document,
    write_table,
)

TIMESTAMP_TEXT = "5/15/2018 10:42:59 AM"


def parse_bodies(spark, parse, bodies):
    payloads_df = table(
        spark,
        "status_payloads",
        [make_payload(payload_id, body) for payload_id, body in enumerate(bodies)],
    )
    return sorted(collect_dicts(parse(payloads_df)), key=lambda row: row["payload_id"])


def get_reject_reasons(spark, decode, values):
    messages_df = table(
        spark,
        "status_messages",
        [message(offset, value) for offset, value in enumerate(values)],
    )
    return dict(to_tuples(decode(messages_df).select("msg_value", "reject_reason")))


def test_status_parsing_matches_reference_parser(spark):
    valid_xml = make_status_document(
        TIMESTAMP_TEXT, ("007", " DELAYS ", "<b>a &amp; b</b>"), ("", "null", "  ")
    )

    def make_subway_xml(content):
        return (
            f"<r><timestamp> {TIMESTAMP_TEXT}</timestamp><subway>{content}</subway></r>"
        )

    bodies = [
        valid_xml,
        f'<?xml version="1.0"?>\n<!-- <copy> -->\n<!DOCTYPE report>{valid_xml}\n<!-- </report> --><?done?>\n',
        valid_xml.replace("</report>", "</report\n>"),
        valid_xml.replace("<text>", "<Text>other</Text ><TEXT/><text>"),
        valid_xml.replace("timestamp>", "Timestamp>"),
        valid_xml.replace("name>", "Name>"),
        valid_xml.replace("subway>", "Subway>"),
        make_subway_xml(
            "<line><name>A</name><status/><!-- <![CDATA[ --><Text/><text><![CDATA[<Text>]]></text></line>"
        ),
        valid_xml.replace("report", "line"),
        valid_xml.replace(
            "<subway>",
            "<timestamp>later</timestamp><subway/><bus><line/></bus><subway>",
        ),
        *[
            valid_xml + suffix
            for suffix in ("junk", valid_xml, "<a/>", "<!-- open", "</report>", "<")
        ],
        *[valid_xml[:length] for length in (0, 5, 60, -1)],
        valid_xml.replace("007", "&nbsp;"),
        make_subway_xml(
            "<line id='1'><name>a</name><status x='y'/><text> a<![CDATA[<b>&amp;]]>&#233;\r\n</text></line>"
        ),
        make_subway_xml(
            "<line><name>a</name><name>b</name><status>s</status><text><![CDATA[]]></text></line>"
        ),
        make_subway_xml("<line><name>a</name><status>s</status></line>"),
        make_subway_xml("<line/>"),
        make_subway_xml(""),
        f"<r><bus><timestamp>{TIMESTAMP_TEXT}</timestamp></bus></r>",
        "<r/>",
        "<html><body><h1>Back soon</body></html>",
        *[
            make_status_document(timestamp_text)
            for timestamp_text in ("", "n/a", "11/4/2018 1:30:00 AM")
        ],
    ]
    for row in parse_bodies(spark, parse_status_documents, bodies):
        reason, *expected = by_hand.parse_status_body(row["body"])
        assert row["reject_reason"] == reason, row["body"]
        if reason is None:
            entries = [tuple(entry.values()) for entry in row["lines"]]
            assert [row["timestamp_text"], row["timestamp_unix"], entries] == expected


def test_oids_preserve_payload_id_order_and_round_trip(spark):
    ids = [-(2**63), -1, 0, 9, 10, 2**63 - 1]
    oids_df = make_df(spark, "id BIGINT", zip(ids)).select(
        payload_id_to_oid("id").alias("oid")
    )
    rows = sorted(to_tuples(oids_df.select("oid", oid_to_payload_id("oid"))))
    assert [payload_id for _, payload_id in rows] == ids
    assert {len(oid) for oid, _ in rows} == {24}


def test_weather_parsing_checks_types_per_field_and_preserves_unknown_keys(spark):
    body = make_weather_document(
        time=1.5,
        summary=3,
        humidity=1,
        ozone="300",
        Temperature=9,
        latitude=0,
        storm={"mi": 2},
        gust=None,
    )
    duplicate_keys_body = make_weather_document(time=1, icon="a").replace(
        '"icon"', '"time": 2, "icon": "b", "icon"'
    )
    first, second = parse_bodies(
        spark, parse_weather_documents, [body, duplicate_keys_body]
    )
    columns = (
        "reject_reason",
        "time_unix",
        "summary",
        "humidity",
        "ozone",
        "temperature",
        "latitude",
        "longitude",
    )
    assert [first[name] for name in columns] == [
        None,
        None,
        None,
        1.0,
        None,
        None,
        40.5,
        -73.0,
    ]
    assert json.loads(first["extras"]) == {
        "Temperature": 9,
        "storm": {"mi": 2},
        "gust": None,
    }
    assert (second["time_unix"], second["extras"]) == (2, '{"icon":"a"}')


def test_weather_parsing_requires_keys_but_allows_null_values(spark):
    complete = {
        "currently": {},
        "minutely": {"summary": None},
        "latitude": None,
        "longitude": "west",
        "timezone": None,
    }
    incomplete = [
        {key: value for key, value in complete.items() if key != missing_key}
        for missing_key in complete
    ]
    incomplete += [
        complete | {key: value}
        for key in ("currently", "minutely")
        for value in (None, "", "text", [], 3)
    ]
    malformed = [
        "",
        "Try later",
        "[]",
        "null",
        json.dumps(complete)[:-1],
        json.dumps(complete) + "}",
        json.dumps([complete]),
    ]
    expected = (
        {json.dumps(complete): None}
        | dict.fromkeys(map(json.dumps, incomplete), "missing_key")
        | dict.fromkeys(malformed, "malformed")
    )
    assert {
        row["body"]: row["reject_reason"]
        for row in parse_bodies(spark, parse_weather_documents, expected)
    } == expected


def test_raw_message_must_be_single_json_object_with_valid_types(spark):
    def with_timestamp(fields):
        return f'{{"timestamp_unix": 5, {fields}}}'

    valid_fields = [
        '"lines": [null, {}]',
        '"other": {"line": 1, "oid": true}',
        r'"oid": "\"line\": 5"',
        r'"\u006fid" : null',
    ]
    invalid_fields = [
        '"oid": 7',
        '"timestamp": {}',
        r'"\u006fid": 7',
        '"lines": [{"status"\n:\tfalse}]',
        '"lines": [{"raw_text": []}]',
    ]
    invalid_fields += [
        '"lines": {}',
        '"lines": ""',
        '"lines": [1]',
        '"lines": [[]]',
        "'oid': 'a'",
        '"x": NaN',
        '"x": 1,',
    ]
    malformed = [
        f'{{"timestamp_unix": {value}}}'
        for value in ('"5"', '""', "5.0", "true", "9" * 20)
    ]
    malformed += [
        None,
        "",
        "null",
        "[]",
        '[{"timestamp_unix": 5}]',
        "{} {}",
        "{},{}",
        "{}]",
        '{"timestamp_unix": 5',
    ]
    expected = dict.fromkeys(map(with_timestamp, valid_fields)) | dict.fromkeys(
        [*map(with_timestamp, invalid_fields), *malformed], "malformed"
    )
    expected |= dict.fromkeys(
        ["{}", ' {"timestamp_unix": null}\n', '{"Timestamp_Unix": 5}'], "no_time"
    )
    assert get_reject_reasons(spark, decode_snapshots, expected) == expected


def test_processed_messages_are_validated_on_declared_fields_only(spark):
    cases = dict.fromkeys(
        ['"ozone": 3', '"latitude": "north"', '"extras": {}', '"_id": null']
    )
    cases |= dict.fromkeys(
        [
            '"ozone": "3"',
            '"ozone": "NaN"',
            '"delay": 0.5',
            '"delay": 3000000000',
            '"_id": {"oid": 1}',
            '"_id": "a"',
        ],
        "malformed",
    )
    expected = {
        f'{{"timestamp_unix_status": 5, {fields}}}': reason
        for fields, reason in cases.items()
    }
    assert get_reject_reasons(spark, decode_enriched, expected) == expected


def test_snapshot_encoding_round_trips(spark, awkward_dir):
    snapshots_df = read_table(spark, awkward_dir, "status_snapshots")
    assert_same_rows(
        decode_snapshots(encode_snapshots(snapshots_df).select("msg_value")).select(
            snapshots_df.columns
        ),
        snapshots_df,
    )


def test_decode_updates_distinguishes_null_from_missing_fields(spark):
    body = '{"_id": {"$oid": "a"}, "lines": null, "timestamp_unix": 5}'
    decoded_df = decode_updates(table(spark, "snapshot_updates", [{"body": body}]))
    assert to_tuples(
        decoded_df.select("oid", "timestamp_text", "timestamp_unix", "lines")
    ) == [("a", None, {"value": 5}, {"value": None})]


def test_feeds_are_fully_decoded_or_rejected(spark):
    stop_update = encode_protobuf((1, 4), (2, encode_protobuf((2, 2**33))), (4, "Ø1"))
    translations = encode_protobuf(
        (1, encode_protobuf((1, "Lift out"), (2, "en"))),
        (1, encode_protobuf((1, "Sin ascensor"))),
    )
    entity_fields = (
        (3, encode_protobuf(trip("t", "1"), (2, stop_update))),
        (4, encode_protobuf((4, 0), (5, 0))),
        (5, encode_protobuf((10, translations))),
    )
    valid_body = make_feed_body(
        0, encode_protobuf((1, "e"), (2, 1), *entity_fields, (1000, "unknown field"))
    )
    bodies = [
        valid_body,
        valid_body[:-3],
        b"<html>Back soon</html>",
        make_feed_body(5, encode_protobuf((1, b"\xff"))),
        b"",
        make_feed_body(None),
    ]
    payloads_df = table(
        spark,
        "realtime_payloads",
        [
            {"payload_id": payload_id, "body": body}
            for payload_id, body in enumerate(bodies)
        ],
    )
    valid_row, *rejected_rows = sorted(
        collect_dicts(decode_feeds(payloads_df)), key=lambda row: row["payload_id"]
    )

    assert [(row["reject_reason"], row["body"]) for row in rejected_rows] == list(
        zip(["malformed"] * 3 + ["no_time"] * 2, bodies[1:])
    )
    assert (valid_row["reject_reason"], valid_row["timestamp_unix"]) == (None, 0)
    assert valid_row["messages"] == [
        {
            "id": "e",
            "is_deleted": True,
            "trip_update": {
                "trip": {"trip_id": "t", "route_id": "1"},
                "stop_time_update": [
                    {"stop_sequence": 4, "stop_id": "Ø1", "arrival_time": 2**33}
                ],
            },
            "vehicle": {
                "trip": None,
                "stop_id": None,
                "current_status": "INCOMING_AT",
                "moved_at": 0,
            },
            "alert": {
                "text": "Lift out",
                "translations": [
                    {"text": "Lift out", "language": "en"},
                    {"text": "Sin ascensor", "language": None},
                ],
            },
        }
    ]


def test_kafka_message_offsets_are_unique_and_preserve_order_within_partition(spark):
    ddl = "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    rows = [
        (None, "é".encode(), 0, 1, epoch_to_datetime(0)),
        (b"k", b"b", 1, 1, epoch_to_datetime(0)),
        (None, b"c", 0, 2, epoch_to_datetime(0)),
    ]
    messages_df = from_kafka_records(make_df(spark, ddl, rows)).select(
        "msg_offset", "msg_key", "msg_value"
    )
    assert to_tuples(messages_df) == [
        (65536, None, "é"),
        (65537, "k", "b"),
        (131072, None, "c"),
    ]


def test_rejects_json_envelope_injection(spark):
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],"documents":[{},{"timestamp_unix":5}',
        ",{}]} junk",
        ",{}",
        ",",
    ]
    messages = ['{"timestamp_unix":5}' + suffix for suffix in suffixes]
    assert set(get_reject_reasons(spark, decode_snapshots, messages).values()) == {
        "malformed"
    }
    documents = parse_bodies(
        spark,
        parse_weather_documents,
        [make_weather_document(time=5) + suffix for suffix in suffixes],
    )
    assert {row["reject_reason"] for row in documents} == {"malformed"}


def test_archived_entities_preserve_all_schema_fields(spark, warehouse, tmp_path):
    stop_update = encode_protobuf(
        (1, 0), (2, encode_protobuf()), (3, encode_protobuf((1, 30), (2, 1000)))
    )
    entities = [
        encode_protobuf((1, 'a", 1]'), (2, 0), (3, encode_protobuf((2, stop_update)))),
        encode_protobuf((4, encode_protobuf((4, 7), (5, 900), (7, "")))),
        encode_protobuf(
            (4, encode_protobuf((4, 0))),
            (
                5,
                encode_protobuf(
                    (1, encode_protobuf((1, 5))), (5, encode_protobuf((2, "A")))
                ),
            ),
        ),
        encode_protobuf(),
    ]
    payloads = [
        make_payload(1, make_feed_body(1000, *entities)),
        make_payload(2, b"<html>"),
    ]
    write_table(tmp_path / "realtime_payloads.parquet", "realtime_payloads", payloads)
    query_rows = collect_dicts(
        realtime_entity_archive(spark, str(tmp_path)).orderBy("entity_no")
    )
    trip_update = {"stopTimeUpdate": [{"stopSequence": 0, "arrival": {}}]}
    assert [
        (json.loads(row["entity_json"]), row["top_keys"], row["value_count"])
        for row in query_rows
    ] == [
        (
            {"id": 'a", 1]', "isDeleted": False, "tripUpdate": trip_update},
            "id,isDeleted,tripUpdate",
            3,
        ),
        ({"vehicle": {"timestamp": "900", "stopId": ""}}, "vehicle", 2),
        (
            {"vehicle": {"currentStatus": "INCOMING_AT"}, "alert": {}},
            "alert,vehicle",
            1,
        ),
        ({}, "", 0),
    ]

    for _ in range(2):
        archive_entities(table(spark, "realtime_payloads", payloads), warehouse)
    archived_rows = collect_dicts(
        warehouse.table("entity_archive").read().orderBy("entity_no")
    )
    first, _, third, _ = (json.loads(row["entity_json"]) for row in archived_rows)
    assert first["tripUpdate"]["stopTimeUpdate"][0]["departure"] == {
        "delay": 30,
        "time": "1000",
    }
    assert third["alert"] == {
        "activePeriod": [{"start": "5"}],
        "informedEntity": [{"routeId": "A"}],
    }
    assert to_tuples(
        warehouse.table("rejected_realtime_payloads").read().select("body")
    ) == [(b"<html>",)]
