"""Explicit schemas for every document and table. The library never uses schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


LINES = ArrayType(build_struct(line=STRING, status=STRING, raw_text=STRING))
SNAPSHOT = build_struct(
    oid=STRING, timestamp_text=STRING, timestamp_unix=LONG, lines=LINES
)

WEATHER_CONDITIONS = build_struct(
    summary=STRING,
    precip_probability=DOUBLE,
    precip_intensity=DOUBLE,
    humidity=DOUBLE,
    temperature=DOUBLE,
    ozone=DOUBLE,
    minute_status=STRING,
)
WEATHER_CONTEXT = build_struct(
    latitude=DOUBLE, longitude=DOUBLE, timezone=STRING, extras=STRING
)
OBSERVATION = build_struct(
    build_struct(observation_id=LONG, stored_at=TIMESTAMP, time_unix=LONG),
    WEATHER_CONDITIONS,
    WEATHER_CONTEXT,
)

TRIP = build_struct(trip_id=STRING, route_id=STRING)
STOP_TIME_UPDATE = build_struct(stop_sequence=INT, stop_id=STRING, arrival_time=LONG)
ENTITIES = ArrayType(
    build_struct(
        id=STRING,
        is_deleted=BOOLEAN,
        trip_update=build_struct(
            trip=TRIP, stop_time_update=ArrayType(STOP_TIME_UPDATE)
        ),
        vehicle=build_struct(
            trip=TRIP, stop_id=STRING, current_status=STRING, moved_at=LONG
        ),
        alert=build_struct(
            text=STRING,
            translations=ArrayType(build_struct(text=STRING, language=STRING)),
        ),
    )
)

FACT_KEY = ("line", "timestamp_unix_status")
FACT_CORE = build_struct(
    build_struct(
        line=STRING,
        timestamp_unix_status=LONG,
        rounded_timestamp=LONG,
        timestamp_text=STRING,
        status=STRING,
        timestamp_unix_weather=LONG,
    ),
    WEATHER_CONDITIONS,
    delay_text=STRING,
    delay=INT,
    service_change=INT,
    raining=INT,
    precip_proba_scaled=DOUBLE,
    precip_inten_scaled=DOUBLE,
    humidity_scaled=DOUBLE,
    signal_problem=INT,
    nypd_related=INT,
    sick_passenger=INT,
)
FACT = build_struct(FACT_CORE, WEATHER_CONTEXT)

MESSAGE = build_struct(
    msg_offset=LONG, sent_at=TIMESTAMP, msg_key=STRING, msg_value=STRING
)
TEXT_PAYLOAD = build_struct(
    payload_id=LONG, poll_id=LONG, fetched_at=TIMESTAMP, body=STRING
)
FEED_PAYLOAD = build_struct(
    payload_id=LONG, feed=STRING, fetched_at=TIMESTAMP, body=BINARY
)
UPDATE = build_struct(update_id=LONG, issued_at=TIMESTAMP, body=STRING)
BUCKET_MATCH = build_struct(
    observation_id=LONG, timestamp_unix_weather=LONG, raining=INT
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key columns, and the epoch column used to partition it by year."""

    schema: StructType
    key: tuple[str, ...] = ()
    time: str | None = None


TOPICS = ("status_messages", "processed_messages")
TABLES = {
    # Inputs from pollers and operators.
    "status_payloads": TableSpec(TEXT_PAYLOAD, ("payload_id",)),
    "weather_payloads": TableSpec(TEXT_PAYLOAD, ("payload_id",)),
    "realtime_payloads": TableSpec(FEED_PAYLOAD, ("payload_id",)),
    "snapshot_updates": TableSpec(UPDATE),
    "feed_routes": TableSpec(
        build_struct(route=STRING, feed=STRING, line=STRING), ("route",)
    ),
    # Raw tables.
    "status_snapshots": TableSpec(SNAPSHOT, ("oid",), "timestamp_unix"),
    "snapshot_archive": TableSpec(SNAPSHOT, time="timestamp_unix"),
    "weather_observations": TableSpec(OBSERVATION, ("observation_id",), "time_unix"),
    "realtime_snapshots": TableSpec(
        build_struct(
            snapshot_id=LONG,
            timestamp_unix=LONG,
            feed=STRING,
            route=STRING,
            messages=ENTITIES,
        ),
        ("snapshot_id", "route"),
        "timestamp_unix",
    ),
    "realtime_entities": TableSpec(
        build_struct(
            payload_id=LONG,
            entity_no=INT,
            feed=STRING,
            timestamp_unix=LONG,
            entity_id=STRING,
            kind=STRING,
            trip_id=STRING,
            route_id=STRING,
            stop_updates=INT,
            stop_id=STRING,
            event_unix=LONG,
            alert_text=STRING,
        ),
        ("payload_id", "entity_no"),
        "timestamp_unix",
    ),
    "entity_archive": TableSpec(
        build_struct(
            payload_id=LONG,
            entity_no=INT,
            feed=STRING,
            timestamp_unix=LONG,
            entity_json=STRING,
        ),
        ("payload_id", "entity_no"),
        "timestamp_unix",
    ),
    # Topics and the publisher's cursor.
    "status_messages": TableSpec(MESSAGE),
    "processed_messages": TableSpec(MESSAGE),
    "cursor_log": TableSpec(
        build_struct(last_timestamp_unix=LONG, run_complete_timestamp=TIMESTAMP)
    ),
    # Fact table and the serving tables derived from it.
    "delay_facts": TableSpec(FACT, FACT_KEY, "timestamp_unix_status"),
    "serving": TableSpec(
        build_struct(FACT, formatted_ts=TIMESTAMP, local_time=STRING),
        FACT_KEY,
        "timestamp_unix_status",
    ),
    "dashboard": TableSpec(
        build_struct(panel=STRING, bucket=STRING, measure=STRING, amount=DOUBLE)
    ),
    "notice_index": TableSpec(
        build_struct(
            term=STRING, notice=BINARY, score=DOUBLE, delay_text=STRING, readings=LONG
        ),
        ("term", "notice"),
    ),
    # Quarantine tables: rejected records, stored in full with the reject reason.
    "rejected_status_payloads": TableSpec(
        build_struct(TEXT_PAYLOAD, reject_reason=STRING), ("payload_id",)
    ),
    "rejected_weather_payloads": TableSpec(
        build_struct(TEXT_PAYLOAD, reject_reason=STRING), ("payload_id",)
    ),
    "rejected_realtime_payloads": TableSpec(
        build_struct(FEED_PAYLOAD, reject_reason=STRING), ("payload_id",)
    ),
    "rejected_status_messages": TableSpec(
        build_struct(MESSAGE, reject_reason=STRING), ("msg_offset",)
    ),
    "rejected_processed_messages": TableSpec(
        build_struct(MESSAGE, reject_reason=STRING), ("msg_offset",)
    ),
    "rejected_snapshot_updates": TableSpec(
        build_struct(UPDATE, reject_reason=STRING), ("update_id",)
    ),
    "rejected_snapshots": TableSpec(
        build_struct(SNAPSHOT, reject_reason=STRING), ("oid",)
    ),
    # Job audit logs.
    "poll_log": TableSpec(
        build_struct(
            poll_id=LONG,
            outcome=STRING,
            status_payload_id=LONG,
            weather_payload_id=LONG,
            timestamp_unix=LONG,
            attempts=INT,
        ),
        ("poll_id",),
    ),
    "message_log": TableSpec(
        build_struct(
            msg_offset=LONG,
            outcome=STRING,
            oid=STRING,
            timestamp_text=STRING,
            timestamp_unix=LONG,
            entry_count=INT,
            text_chars=LONG,
        ),
        ("msg_offset",),
    ),
    "consume_log": TableSpec(
        build_struct(
            batch=STRING, messages=LONG, rejected=LONG, inserted=LONG, skipped=LONG
        )
    ),
    "delivery_log": TableSpec(build_struct(batch=STRING, messages=LONG)),
    "backfill_log": TableSpec(
        build_struct(
            oid=STRING, timestamp_text=STRING, old_timestamp_unix=LONG, outcome=STRING
        )
    ),
    "correction_log": TableSpec(
        build_struct(oid=STRING, updates_applied=LONG, outcome=STRING)
    ),
    "fact_change_log": TableSpec(
        build_struct(
            line=STRING,
            timestamp_unix_status=LONG,
            change_kind=STRING,
            old_status=STRING,
            new_status=STRING,
            timestamp_text=STRING,
            delay_text=STRING,
            timestamp_unix_weather=LONG,
        )
    ),
    "weather_repair_log": TableSpec(
        build_struct(
            line=STRING,
            timestamp_unix_status=LONG,
            old_observation_id=LONG,
            new_observation_id=LONG,
            old_raining=INT,
            new_raining=INT,
        ),
        (*FACT_KEY, "new_observation_id"),
    ),
    # Output tables maintained by the streaming jobs.
    "unique_snapshots": TableSpec(
        build_struct(SNAPSHOT, msg_offset=LONG), ("timestamp_unix",), "timestamp_unix"
    ),
    "timely_snapshots": TableSpec(
        build_struct(SNAPSHOT, msg_offset=LONG), ("timestamp_unix",), "timestamp_unix"
    ),
    "late_messages": TableSpec(
        build_struct(
            msg_offset=LONG,
            timestamp_unix=LONG,
            high_water_unix=LONG,
            lateness_seconds=LONG,
            first_copy=BOOLEAN,
        ),
        ("msg_offset",),
    ),
    "status_weather": TableSpec(
        build_struct(
            build_struct(timestamp_unix=LONG, delayed_entries=INT), BUCKET_MATCH
        ),
        ("timestamp_unix",),
        "timestamp_unix",
    ),
    "sliding_counts": TableSpec(
        build_struct(
            line=STRING,
            window_start_unix=LONG,
            readings=LONG,
            delays=LONG,
            service_changes=LONG,
        ),
        ("line", "window_start_unix"),
        "window_start_unix",
    ),
    "line_board": TableSpec(
        build_struct(
            line=STRING,
            as_of_unix=LONG,
            status=STRING,
            delay_text=STRING,
            last_delayed_unix=LONG,
        ),
        ("line",),
    ),
    "delay_alerts": TableSpec(
        build_struct(line=STRING, start_unix=LONG, alert_unix=LONG, readings=LONG),
        ("line", "start_unix"),
    ),
    # Streaming state persisted between micro-batches. Each job has its own copy.
    "seen_times": TableSpec(
        build_struct(timestamp_unix=LONG, msg_offset=LONG),
        ("timestamp_unix",),
        "timestamp_unix",
    ),
    "high_water": TableSpec(build_struct(high_water_unix=LONG)),
    "bucket_weather": TableSpec(
        build_struct(BUCKET_MATCH, rounded_timestamp=LONG),
        ("rounded_timestamp",),
        "rounded_timestamp",
    ),
    "open_episodes": TableSpec(
        build_struct(line=STRING, start_unix=LONG, end_unix=LONG, readings=LONG),
        ("line",),
    ),
}
