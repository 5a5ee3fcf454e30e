"""Tests that Python memory use during decoding does not grow with the number of binary feeds. Feeds are synthetic."""

import tracemalloc

import pytest

from railgauge.catalog import QUERIES
from railgauge.sources import gtfs_protobuf
from tests.support import (
    assert_same_rows,
    epoch_to_datetime,
    make_feed_body,
    encode_protobuf,
    trip,
    write_table,
)

POLLS, TRAINS = range(1, 401), range(1, 31)
MAX_BYTES = 4 * 1024**2


@pytest.fixture(scope="module")
def feeds_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("feeds")
    entities = [
        encode_protobuf(
            (1, str(train)), (3, encode_protobuf(trip(f"{train:0300d}", "1")))
        )
        for train in TRAINS
    ]
    payloads = [
        {
            "payload_id": poll,
            "feed": "irt",
            "fetched_at": epoch_to_datetime(poll),
            "body": make_feed_body(poll, *entities),
        }
        for poll in POLLS
    ]
    write_table(data_dir / "realtime_payloads.parquet", "realtime_payloads", payloads)
    write_table(
        data_dir / "feed_routes.parquet", "feed_routes", [{"route": "1", "feed": "irt"}]
    )
    return str(data_dir)


@pytest.fixture(autouse=True)
def one_task_with_little_memory(monkeypatch):
    original_decode = gtfs_protobuf.decode_batches

    def decode_with_memory_limit(batches, **kwargs):
        # Warm up on one row per batch to exclude the decoder's imports from the measurement.
        batches = list(batches)
        list(original_decode([batch.slice(0, 1) for batch in batches], **kwargs))
        tracemalloc.start()
        try:
            yield from original_decode(batches, **kwargs)
            if (peak := tracemalloc.get_traced_memory()[1]) > MAX_BYTES:
                raise MemoryError(f"decoding took {peak} bytes")
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(gtfs_protobuf, "decode_batches", decode_with_memory_limit)
    monkeypatch.setattr("railgauge.sources.realtime_feeds.use_all_cores", lambda df: df)


def test_feed_decode_flattens_all_entities_with_positions(spark, feeds_dir):
    entities_df = QUERIES["realtime_feed_decode"](spark, feeds_dir)
    expected = [(poll, poll, train, str(train)) for poll in POLLS for train in TRAINS]
    assert_same_rows(
        entities_df.select("payload_id", "timestamp_unix", "entity_no", "entity_id"),
        expected,
    )


def test_route_activity_counts_all_polls(spark, feeds_dir):
    activity_df = QUERIES["route_activity_all_routes"](spark, feeds_dir)
    assert_same_rows(
        activity_df, [("1", 0, len(POLLS), 0, float(len(TRAINS)), len(TRAINS))]
    )


def test_route_ingest_keeps_all_snapshots_and_preserves_entity_order(spark, feeds_dir):
    snapshots_df = QUERIES["realtime_route_ingest"](spark, feeds_dir).select(
        "payload_id", "timestamp_unix", "entity_ids"
    )
    assert_same_rows(
        snapshots_df, [(poll, poll, ",".join(map(str, TRAINS))) for poll in POLLS]
    )
