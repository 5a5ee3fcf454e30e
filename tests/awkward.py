"""Generators for small synthetic input tables with many edge cases.

The periods span the Unix epoch, midnight, New Year and both DST transitions. Poll intervals fall on and just
next to each threshold, a third of the snapshots duplicate one stale document, and any field may be null.
"""

import json
import random

from tests.support import (
    epoch_to_datetime,
    format_local_time,
    make_feed_body,
    message,
    make_payload,
    encode_protobuf,
    make_status_document,
    trip,
    make_weather_document,
)

PERIOD_START_TIMES = (-4000, 1514761000, 1520748000, 1541306000, 1541373000)
POLL_INTERVALS = (90,) * 12 + (1, 30, 120, 180, 181, 300, 600, 600, 601)
LINES = ("128", "007", "AHK", "C", "Ö")
STATUSES = ("DELAYS",) * 8 + (
    "GOOD SERVICE",
    "PLANNED WORK",
    "SERVICE CHANGE",
    "delays",
    "DELAYS ",
    "OTHER",
    None,
)
NOTICES = (
    " <p>Inbound [1] trains are held near <b>Mill &amp; Forge</b> after a Signal failed.</p> ",
    "<p>All [A] trains are slow near <b>Sickle Row</b> while NYPD officers search.</p>",
    "\t<i\nclass='x'>Door fault</i>&nbsp;&amp;lt;&copy; caf\u00e9 \U0001f687\u00a0 <unclosed",
    "Track fire, track fire",
    "Crowding",
    "   ",
    "",
    None,
)
SUMMARIES = ("Light Rain", "RAIN", "Snow Grains", "Drizzle", "Clear", "", None)
ROUTES = (
    ("1", "irt", "128"),
    ("2", "irt", "128"),
    ("A", "ace", "AHK"),
    ("SH", "hill", None),
)
MALFORMED_JSON = (
    None,
    "",
    "ping",
    "[]",
    "42",
    "null",
    '{"timestamp_unix": 5',
    '{"timestamp_unix": 5} x',
)


def generate_tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    snapshots = _generate_snapshots(rng)
    observations = _generate_observations(rng)
    timestamps = sorted({row["timestamp_unix"] for row in snapshots} - {None})
    cursors = [
        timestamps[len(timestamps) // 2],
        timestamps[10],
        timestamps[10],
        timestamps[70] + 1,
    ]
    return {
        "status_snapshots": rng.sample(snapshots, len(snapshots)),
        "weather_observations": observations,
        "status_messages": _generate_raw_messages(rng, snapshots),
        "processed_messages": _generate_processed_messages(rng, timestamps),
        "snapshot_updates": _generate_updates(rng, snapshots),
        "status_payloads": _generate_status_payloads(rng, snapshots),
        "weather_payloads": _generate_weather_payloads(rng, observations),
        "realtime_snapshots": _generate_realtime_snapshots(rng),
        "realtime_payloads": _generate_realtime_payloads(rng, timestamps),
        "cursor_log": [
            {
                "last_timestamp_unix": ts,
                "run_complete_timestamp": epoch_to_datetime(9 - i),
            }
            for i, ts in enumerate(cursors)
        ],
        "feed_routes": [
            {"route": route, "feed": feed, "line": line} for route, feed, line in ROUTES
        ],
    }


def _randomly_null(rng, value, probability=0.06):
    return None if rng.random() < probability else value


def _generate_timestamps(rng, polls=60):
    for ts in PERIOD_START_TIMES:
        for _ in range(polls):
            ts += rng.choice(POLL_INTERVALS)
            yield ts


def _generate_snapshots(rng):
    line_states = {line: ("DELAYS", NOTICES[0]) for line in LINES}
    snapshots = []
    for ts in _generate_timestamps(rng):
        for line, (status, text) in line_states.items():
            line_states[line] = (
                rng.choice(STATUSES) if rng.random() < 0.1 else status,
                rng.choice(NOTICES) if rng.random() < 0.1 else text,
            )
        entries = [
            {"line": line, "status": status, "raw_text": text}
            for line, (status, text) in line_states.items()
            if rng.random() > 0.04
        ]
        for _ in range(rng.choice((0, 0, 0, 1, 3))):
            extra_entry = {
                "line": rng.choice(("C", "C ", "", None)),
                "status": rng.choice(STATUSES),
                "raw_text": rng.choice(NOTICES),
            }
            entries.insert(
                rng.randrange(len(entries) + 1), _randomly_null(rng, extra_entry, 0.3)
            )
        lines = rng.choices((entries, [], None), (40, 1, 1))[0]
        timestamp_texts = (
            format_local_time(ts),
            f" {format_local_time(ts).lower()}\t",
            format_local_time(ts + 60),
            "n/a",
            None,
        )
        text = rng.choices(timestamp_texts, (12, 1, 1, 1, 1))[0]
        snapshots.append(
            {
                "timestamp_text": text,
                "timestamp_unix": _randomly_null(rng, ts, 0.03),
                "lines": lines,
            }
        )
        if rng.random() < 0.1:
            snapshots.append(
                snapshots[-1] | {"lines": rng.choice((lines, entries[::-1], None))}
            )
        if rng.random() < 0.5:
            snapshots.append(snapshots[0])
    for _ in range(8):
        snapshots.append(snapshots.pop(rng.randrange(len(snapshots))))
    return [
        snapshot | {"oid": f"{index:024x}"} for index, snapshot in enumerate(snapshots)
    ]


def _generate_observations(rng):
    rows, summary = [], "Rain"
    for ts in _generate_timestamps(rng):
        for _ in range(rng.choice((1, 1, 1, 2))):
            summary = rng.choice(SUMMARIES) if rng.random() < 0.2 else summary
            measurements = {
                "temperature": rng.choice(
                    (-3.0, -10.0, 0.0, 19.99, 20.0, round(rng.uniform(-20, 100), 1))
                ),
                "humidity": round(rng.uniform(0, 1.2), 2),
                "ozone": round(rng.uniform(280, 320), 1),
                "precip_probability": rng.choice((0.0, 0.0, 0.35, 1.0)),
                "precip_intensity": rng.choice((0.0, 0.0, 0.0001, 0.07)),
                "time_unix": ts,
            }
            stored_at = epoch_to_datetime(
                ts + rng.choice((2, 2, 2, 3600, 3600.5, 9000))
            )
            measurements_with_nulls = {
                name: _randomly_null(rng, value) for name, value in measurements.items()
            }
            rows.append(
                measurements_with_nulls | {"summary": summary, "stored_at": stored_at}
            )
    return [
        row | {"observation_id": row_id}
        for row_id, row in zip(rng.sample(range(5000), len(rows)), rows)
    ]


def _generate_raw_messages(rng, snapshots):
    type_mismatches = (
        {"timestamp_unix": "soon"},
        {"timestamp_unix": 1.5},
        {"oid": 7},
        {"lines": "none"},
        {"lines": [{"line": 128}]},
    )
    payloads = []
    for row in snapshots:
        variants = (
            row,
            row | rng.choice(type_mismatches),
            rng.choice(MALFORMED_JSON),
            row | {"oid": rng.choice(("gone", None))},
            row | {"lines": []},
        )
        payloads.append(rng.choices(variants, (40, 2, 2, 1, 1))[0])
        if rng.random() < 0.08:
            payloads.append(row | {"extra": {"line": 5, "status": [True]}})
    offsets = sorted(rng.sample(range(2**23), len(payloads)))
    return [message(offset, payload) for offset, payload in zip(offsets, payloads)]


def _generate_processed_messages(rng, timestamps):
    rows = []
    for offset in range(300):
        fields = {
            "line": rng.choice(LINES),
            "timestamp_unix_status": rng.choice(timestamps[::5]),
            "status": rng.choice(STATUSES),
        }
        fields |= {
            name: rng.randrange(2)
            for name in ("delay", "service_change", "raining", "signal_problem")
        }
        fields |= {
            "temperature": rng.choice((41, 40.25)),
            "delay_text": rng.choice(NOTICES),
            "_id": {"oid": "a"},
        }
        payload = {
            name: _randomly_null(rng, value, 0.15)
            for name, value in fields.items()
            if rng.random() > 0.05
        }
        row = message(
            offset, payload if rng.random() > 0.05 else rng.choice(MALFORMED_JSON)
        )
        rows += [row] * rng.choice((1, 1, 1, 2))
    return rows


def _generate_updates(rng, snapshots):
    rows = []
    for update_id in range(120):
        target = rng.choice(snapshots[:40])
        source = rng.choice((target, rng.choice(snapshots)))
        fields = {
            "timestamp": source["timestamp_text"],
            "timestamp_unix": source["timestamp_unix"],
            "lines": source["lines"],
            "note": 1,
        }
        update = {
            name: _randomly_null(rng, value, 0.2)
            for name, value in fields.items()
            if rng.random() < 0.4
        }
        id_variants = (
            {"$oid": target["oid"]},
            {"$oid": rng.choice("xyz")},
            {"$oid": 5},
            {},
            "x",
        )
        update["_id"] = rng.choices(id_variants, (20, 3, 1, 1, 1))[0]
        body = json.dumps(update)[: None if rng.random() > 0.05 else -1]
        rows += [
            {"update_id": update_id, "issued_at": epoch_to_datetime(0), "body": body}
        ] * rng.choice((1, 1, 2))
    return rng.sample(rows, len(rows))


def _generate_payloads(rng, bodies):
    noisy_bodies = [
        rng.choices(
            (body, body[:-9], "<html>Back soon</html>", '{"error": "busy"}'),
            (9, 1, 1, 1),
        )[0]
        for body in bodies
    ]
    return [
        make_payload(payload_id, body, rng.randint(1, len(bodies) // 2))
        for payload_id, body in enumerate(noisy_bodies, 1)
    ]


def _generate_status_payloads(rng, snapshots):
    return _generate_payloads(
        rng,
        [
            make_status_document(
                row["timestamp_text"],
                *[entry.values() for entry in row["lines"] or [] if entry],
            )
            for row in snapshots
        ],
    )


def _generate_weather_payloads(rng, observations):
    extra_fields = (
        {},
        {},
        {"storm": {"miles": 3}},
        {"Humidity": True, "é": None},
        {"latitude": 0, "ozone": "high", "tags": []},
    )
    return _generate_payloads(
        rng,
        [
            make_weather_document(
                time=row["time_unix"],
                summary=row["summary"],
                humidity=row["humidity"],
                **rng.choice(extra_fields),
            )
            for row in observations
        ],
    )


def _generate_realtime_snapshots(rng):
    rows = []
    for route, feed, _ in ROUTES:
        for ts in _generate_timestamps(rng, polls=35):
            for _ in range(rng.choice((1, 1, 1, 2))):
                entities = [
                    {"alert": {"text": text}}
                    for text in ("Lift out", "lift out", "Lift out", None)
                    if rng.random() < 0.7
                ]
                for trip_number in range(ts // 900, ts // 900 + 2):
                    trip_fields = {
                        "trip": _randomly_null(
                            rng,
                            {
                                "trip_id": _randomly_null(rng, f"t{trip_number}"),
                                "route_id": route,
                            },
                        )
                    }
                    stops = [
                        {
                            "stop_id": _randomly_null(rng, stop),
                            "arrival_time": _randomly_null(
                                rng,
                                ts // 60 * 60 + rng.choice((-60, 120, 300, 600, 900)),
                            ),
                        }
                        for stop in rng.choices("PQRS", k=3)
                    ]
                    position = {
                        "stop_id": _randomly_null(rng, rng.choice("PQRS")),
                        "moved_at": _randomly_null(rng, ts - rng.choice((5, 300, 301))),
                    }
                    entities += [
                        {
                            "trip_update": trip_fields
                            | {"stop_time_update": _randomly_null(rng, [*stops, None])}
                        },
                        {"vehicle": trip_fields | position},
                        None,
                    ]
                    entities += [
                        {"vehicle": trip_fields | {"moved_at": ts - 400}}
                    ] * rng.randrange(2)
                rows.append(
                    {
                        "timestamp_unix": _randomly_null(rng, ts),
                        "feed": feed,
                        "route": route,
                        "messages": _randomly_null(rng, entities),
                    }
                )
    return [
        row | {"snapshot_id": row_id}
        for row_id, row in zip(rng.sample(range(5000), len(rows)), rows)
    ]


def _generate_realtime_payloads(rng, timestamps):
    def make_entity(entity_id):
        fields = [
            (
                field_number,
                encode_protobuf(
                    trip(
                        _randomly_null(rng, rng.choice("xyz")),
                        _randomly_null(rng, rng.choice("12A")),
                    )
                ),
            )
            for field_number in (3, 4)
        ]
        return encode_protobuf(
            (1, _randomly_null(rng, str(entity_id))),
            *[field for field in (*fields, (5, b"")) if rng.random() < 0.5],
        )

    rows = []
    for payload_id in range(80):
        body = make_feed_body(
            _randomly_null(rng, rng.choice(timestamps[-40:])),
            *map(make_entity, range(rng.randrange(6))),
        )
        feed = rng.choice(("irt", "ace", "hill", "unlisted"))
        rows.append(
            {
                "payload_id": payload_id,
                "feed": feed,
                "fetched_at": epoch_to_datetime(0),
                "body": body if rng.random() > 0.1 else body[:-1],
            }
        )
    return rows
