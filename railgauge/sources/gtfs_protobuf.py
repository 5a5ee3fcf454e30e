"""Decode GTFS-realtime protocol buffers in Arrow batches on the executors.

Spark's ``from_protobuf`` requires a package that is not bundled with Spark, so this module uses the
``protobuf`` library's native parser. The module has no ``railgauge`` imports and is serialized
with the tasks, so executors need only ``protobuf`` and ``pyarrow``.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# Decoded feeds are many times larger as Python objects, so only about this many bytes are decoded at a time.
_SLICE_BYTES = 256 * 1024

# The stored subset of the GTFS-realtime schema. Each message maps field numbers to types and names.
MESSAGES = {
    "Feed": {1: "Header header", 2: "repeated Entity entity"},
    "Header": {1: "string version", 3: "int64 timestamp"},
    "Entity": {
        1: "string id",
        2: "bool is_deleted",
        3: "TripUpdate trip_update",
        4: "Vehicle vehicle",
        5: "Alert alert",
    },
    "Trip": {1: "string trip_id", 5: "string route_id"},
    "TripUpdate": {1: "Trip trip", 2: "repeated StopTimeUpdate stop_time_update"},
    "StopTimeUpdate": {
        1: "int32 stop_sequence",
        2: "StopTimeEvent arrival",
        4: "string stop_id",
    },
    "StopTimeEvent": {2: "int64 time"},
    "Vehicle": {
        1: "Trip trip",
        4: "VehicleStatus current_status",
        5: "int64 timestamp",
        7: "string stop_id",
    },
    "Alert": {10: "TranslatedString header_text"},
    "TranslatedString": {1: "repeated Translation translation"},
    "Translation": {1: "string text", 2: "string language"},
}
# Additional fields: departures, delays, positions, and the informed entities and active periods of alerts.
_DETAILS = {
    "Trip": {2: "string start_time", 3: "string start_date", 6: "uint32 direction_id"},
    "TripUpdate": {3: "Train vehicle", 4: "uint64 timestamp", 5: "int32 delay"},
    "StopTimeUpdate": {3: "StopTimeEvent departure"},
    "StopTimeEvent": {1: "int32 delay", 3: "int32 uncertainty"},
    "Vehicle": {
        2: "Position position",
        3: "uint32 current_stop_sequence",
        8: "Train vehicle",
    },
    "Train": {1: "string id", 2: "string label"},
    "Position": {
        1: "float latitude",
        2: "float longitude",
        3: "float bearing",
        4: "double odometer",
        5: "float speed",
    },
    "Alert": {
        1: "repeated Period active_period",
        5: "repeated Selector informed_entity",
        8: "TranslatedString url",
        11: "TranslatedString description_text",
    },
    "Period": {1: "uint64 start", 2: "uint64 end"},
    "Selector": {
        1: "string agency_id",
        2: "string route_id",
        3: "int32 route_type",
        4: "Trip trip",
        5: "string stop_id",
    },
}
DETAILED_MESSAGES = {
    name: MESSAGES.get(name, {}) | _DETAILS.get(name, {})
    for name in MESSAGES | _DETAILS
}
ENUMS = {"VehicleStatus": {0: "INCOMING_AT", 1: "STOPPED_AT", 2: "IN_TRANSIT_TO"}}


class FeedSchema(NamedTuple):
    """A descriptor set, as written by ``protoc --include_imports --descriptor_set_out``, and the feed message name.

    The feed message must have a ``header`` with a ``timestamp``, and a repeated ``entity`` field.
    """

    descriptor_set: bytes
    message: str = "transit_realtime.FeedMessage"


def declared_schema(
    messages: dict[str, dict[int, str]], enums: dict[str, dict[int, str]] = ENUMS
) -> FeedSchema:
    """Build a ``FeedSchema`` from declarations in the ``MESSAGES`` format, without requiring ``protoc``."""
    from google.protobuf import descriptor_pb2

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto", package="feed")
    # Edition 2023 is wire-compatible with proto2 and also makes the parser reject invalid UTF-8.
    file_proto.syntax, file_proto.edition = "editions", descriptor_pb2.EDITION_2023
    file_proto.options.features.enum_type = descriptor_pb2.FeatureSet.CLOSED
    for enum_name, values in enums.items():
        file_proto.enum_type.add(
            name=enum_name,
            value=[{"number": number, "name": name} for number, name in values.items()],
        )
    for message_name, fields in messages.items():
        message = file_proto.message_type.add(name=message_name)
        for number, declaration in fields.items():
            *repeated, type_name, name = declaration.split()
            label = (
                field_proto.LABEL_REPEATED if repeated else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=name, number=number, label=label)
            if type_name in messages or type_name in enums:
                field.type, field.type_name = (
                    field_proto.TYPE_ENUM
                    if type_name in enums
                    else field_proto.TYPE_MESSAGE
                ), f".feed.{type_name}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{type_name.upper()}")
    return FeedSchema(
        descriptor_pb2.FileDescriptorSet(file=[file_proto]).SerializeToString(),
        "feed.Feed",
    )


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    schema: FeedSchema,
    convert: Callable,
    feed_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    """Yield small batches with a ``_feed`` column decoded from ``body``, or null where decoding fails.

    ``convert`` maps each entity to its output value. ``body`` is set to null for feeds that decode with a
    timestamp, since it is no longer needed.
    """
    feed_class = _build_feed_class(schema)
    for batch, bodies in _slice_batches(batches):
        feeds = [_decode(feed_class, body, convert) for body in bodies]
        rejected_bodies = [
            None if feed and feed["timestamp_unix"] is not None else body
            for feed, body in zip(feeds, bodies)
        ]
        body_index = batch.schema.get_field_index("body")
        batch = batch.set_column(
            body_index,
            "body",
            pa.array(rejected_bodies, batch.schema.field(body_index).type),
        )
        yield batch.append_column("_feed", pa.array(feeds, feed_type))


def entity_json(entity) -> str:
    """Serialize a full entity using the standard protobuf JSON mapping."""
    from google.protobuf.json_format import MessageToDict

    return json.dumps(MessageToDict(entity), ensure_ascii=False, separators=(",", ":"))


def entity_record(entity, with_stops: bool) -> dict:
    """Convert an entity decoded with ``MESSAGES`` to a dict matching the stored realtime entity schema."""
    return {
        "id": _value(entity, "id"),
        "is_deleted": _value(entity, "is_deleted"),
        "trip_update": (
            _convert_trip_update(entity.trip_update, with_stops)
            if entity.HasField("trip_update")
            else None
        ),
        "vehicle": (
            _convert_vehicle(entity.vehicle) if entity.HasField("vehicle") else None
        ),
        "alert": _convert_alert(entity.alert) if entity.HasField("alert") else None,
    }


def _slice_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into slices of about ``_SLICE_BYTES`` of body data and yield each slice with its bodies."""
    for batch in batches:
        bodies, size_bytes = [], 0
        for end, body in enumerate(batch.column("body"), 1):
            bodies.append(body.as_py())
            size_bytes += len(bodies[-1] or b"")
            if size_bytes >= _SLICE_BYTES or end == batch.num_rows:
                yield batch.slice(end - len(bodies), len(bodies)), bodies
                bodies, size_bytes = [], 0


def _build_feed_class(schema: FeedSchema) -> type:
    from google.protobuf import descriptor_pb2, message_factory

    file_protos = descriptor_pb2.FileDescriptorSet.FromString(
        schema.descriptor_set
    ).file
    return message_factory.GetMessages(file_protos)[schema.message]


def _decode(feed: type, body: bytes, convert: Callable) -> dict | None:
    from google.protobuf.message import DecodeError

    try:
        message = feed.FromString(body)
    except (DecodeError, UnicodeDecodeError):
        return None
    return {
        "timestamp_unix": _value(message.header, "timestamp"),
        "messages": list(map(convert, message.entity)),
    }


def _value(message, name: str) -> int | str | None:
    """Return a scalar field's value, or None if it is unset. Only zero or empty values need a presence check."""
    value = getattr(message, name)
    return value if value or message.HasField(name) else None


def _convert_trip(message) -> dict | None:
    trip = message.trip
    return (
        {"trip_id": _value(trip, "trip_id"), "route_id": _value(trip, "route_id")}
        if "trip" in message
        else None
    )


def _convert_trip_update(update, with_stops: bool) -> dict:
    stops = (
        [_convert_stop_time_update(stop) for stop in update.stop_time_update]
        if with_stops
        else None
    )
    return {"trip": _convert_trip(update), "stop_time_update": stops}


def _convert_stop_time_update(stop) -> dict:
    return {
        "stop_sequence": _value(stop, "stop_sequence"),
        "stop_id": _value(stop, "stop_id"),
        "arrival_time": _value(stop.arrival, "time"),
    }


def _convert_vehicle(vehicle) -> dict:
    return {
        "trip": _convert_trip(vehicle),
        "stop_id": _value(vehicle, "stop_id"),
        "current_status": ENUMS["VehicleStatus"].get(_value(vehicle, "current_status")),
        "moved_at": _value(vehicle, "timestamp"),
    }


def _convert_alert(alert) -> dict:
    translations = [
        {
            "text": _value(translation, "text"),
            "language": _value(translation, "language"),
        }
        for translation in alert.header_text.translation
    ]
    return {
        "text": translations[0]["text"] if translations else None,
        "translations": translations,
    }
