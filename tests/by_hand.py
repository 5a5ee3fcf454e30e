"""Pure Python reference parsers for the fetched payloads. They share no code with the library."""

import json
import re
from datetime import datetime
from xml.etree import ElementTree

from tests.support import NEW_YORK


def parse_epoch(text):
    """Parse a New York local time to epoch seconds. Return None if it is malformed, ambiguous or nonexistent."""
    try:
        local_time = datetime.strptime(
            re.sub(r"\s+", " ", text or "").strip(), "%m/%d/%Y %I:%M:%S %p"
        )
    except ValueError:
        return None
    fold0_epoch, fold1_epoch = (
        local_time.replace(tzinfo=NEW_YORK, fold=fold).timestamp() for fold in (0, 1)
    )
    return int(fold0_epoch) if fold0_epoch == fold1_epoch else None


def parse_status_body(body):
    """Parse a status XML document into ``(reject reason, timestamp text, epoch, entries)``."""
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return "malformed", None, None, []
    entries = [
        [line.find(tag) for tag in ("name", "status", "text")]
        for line in root.iterfind("subway/line")
    ]
    timestamp_text = root.findtext("timestamp")
    if timestamp_text is None or any(
        child is None for entry in entries for child in entry
    ):
        return "missing_element", None, None, []
    if parse_epoch(timestamp_text) is None:
        return "bad_time", None, None, []
    return (
        None,
        timestamp_text,
        parse_epoch(timestamp_text),
        [tuple(child.text for child in entry) for entry in entries],
    )


def weather(body):
    """Return the ``currently`` object of a weather document, or None if the document is invalid."""
    try:
        document = json.loads(body)
        is_valid = {
            "latitude",
            "longitude",
            "timezone",
        } <= document.keys() and "summary" in document["minutely"].keys()
        return dict(document["currently"].items()) if is_valid else None
    except (ValueError, KeyError, AttributeError):
        return None


def decode_wire_fields(data):
    """Decode a protobuf message into lists of values by field number. Raise ValueError if it is malformed."""
    stream, fields = iter(data), {}

    def read_varint(byte):
        return byte if byte < 128 else byte - 128 + (read_varint(next(stream)) << 7)

    try:
        for first_byte in stream:
            field_number, wire_type = divmod(read_varint(first_byte), 8)
            size = (
                {1: 8, 5: 4}[wire_type]
                if wire_type not in (0, 2)
                else read_varint(next(stream))
            )
            fields.setdefault(field_number, []).append(
                bytes([next(stream) for _ in range(size)]) if wire_type else size
            )
    except (StopIteration, KeyError) as error:
        raise ValueError("not a protocol buffer") from error
    return fields


def get_nested_field(data, *field_numbers):
    """Follow a path of field numbers, taking the first value at each level. Return None if a field is missing."""
    for field_number in field_numbers:
        data = (
            None
            if data is None
            else decode_wire_fields(data).get(field_number, [None])[0]
        )
    return data


def decode_feed(body):
    """Decode a feed into ``(timestamp, entities)``, or None if it is invalid. Each entity is a flat dictionary."""
    try:
        timestamp = get_nested_field(body, 1, 3)
        return (
            None
            if timestamp is None
            else (
                timestamp,
                [_decode_entity(data) for data in decode_wire_fields(body).get(2, [])],
            )
        )
    except ValueError:
        return None


def _decode_entity(data):
    candidates = [
        (kind, get_nested_field(data, number))
        for number, kind in enumerate(("trip_update", "vehicle", "alert"), 3)
    ]
    kind, payload = next(
        ((kind, payload) for kind, payload in candidates if payload is not None),
        ("other", None),
    )
    field_paths = {
        "trip_update": {
            "trip_id": (1, 1),
            "route_id": (1, 5),
            "stop_id": (2, 4),
            "event_unix": (2, 2, 2),
        },
        "vehicle": {
            "trip_id": (1, 1),
            "route_id": (1, 5),
            "stop_id": (7,),
            "event_unix": (5,),
        },
        "alert": {"alert_text": (10, 1, 1)},
        "other": {},
    }
    values = {"entity_id": get_nested_field(data, 1), "kind": kind} | {
        name: get_nested_field(payload, *path)
        for name, path in field_paths[kind].items()
    }
    if kind == "trip_update":
        values["stop_updates"] = len(decode_wire_fields(payload).get(2, []))
    return {
        name: value.decode() if isinstance(value, bytes) else value
        for name, value in values.items()
    }
