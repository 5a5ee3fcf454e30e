"""Jobs that ingest and flatten the GTFS Realtime protobuf feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.json import count_scalars
from railgauge.functions.realtime import entity_kind, entity_trip, filter_route_entities
from railgauge.session import cached
from railgauge.settings import COLLECTED_ROUTES
from railgauge.sources.gtfs_protobuf import (
    DETAILED_MESSAGES,
    MESSAGES,
    FeedSchema,
    declared_schema,
)
from railgauge.sources.inputs import read_table
from railgauge.sources.realtime_feeds import decode_feeds, decode_feeds_as_json
from railgauge.sources.tables import Table
from railgauge.sources.warehouse import Warehouse, filter_accepted


def ingest_realtime(
    payloads: DataFrame,
    warehouse: Warehouse,
    routes: Sequence[tuple[str, str]] = COLLECTED_ROUTES,
) -> None:
    """Append one snapshot per payload and ``(feed, route)`` in ``routes``, keeping the entities relevant to the route.

    A snapshot is stored even if all its entities are filtered out. Other feeds are dropped at the scan, and
    payloads whose snapshots are already stored are not decoded again.
    """
    table = warehouse.table("realtime_snapshots")
    selected_payloads = payloads.filter(
        F.col("feed").isin([feed for feed, _ in routes])
    )
    feed_routes = F.array_compact(
        F.array(*[F.when(F.col("feed") == feed, route) for feed, route in routes])
    )
    keys = {
        "snapshot_id": F.col("payload_id"),
        "route": F.explode(F.array_distinct(feed_routes)),
    }
    with cached(
        decode_feeds(
            _find_undecoded_payloads(selected_payloads, table, keys, warehouse)
        )
    ) as feeds:
        table.insert_new(
            filter_accepted(feeds)
            .withColumns(keys)
            .withColumn("messages", filter_route_entities("messages", "route"))
        )
        warehouse.quarantine("realtime_payloads", feeds)


def flatten_feeds(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Append the flattened entities of each new feed to ``realtime_entities``, and quarantine invalid payloads."""
    table = warehouse.table("realtime_entities")
    with cached(
        decode_feeds(
            _find_undecoded_payloads(
                payloads, table, {"entity_no": F.lit(1)}, warehouse
            )
        )
    ) as feeds:
        table.append(flatten_entities(filter_accepted(feeds)))
        warehouse.quarantine("realtime_payloads", feeds)


def archive_entities(
    payloads: DataFrame, warehouse: Warehouse, schema: FeedSchema | None = None
) -> None:
    """Append the entities of each new feed to ``entity_archive`` as JSON, and quarantine invalid payloads.

    All fields declared in ``schema`` are kept. The default includes departures, delays, positions and full alerts.
    """
    table = warehouse.table("entity_archive")
    new_payloads = _find_undecoded_payloads(
        payloads, table, {"entity_no": F.lit(1)}, warehouse
    )
    with cached(
        decode_feeds_as_json(new_payloads, schema or declared_schema(DETAILED_MESSAGES))
    ) as feeds:
        entities = filter_accepted(feeds).select(
            "*", F.posexplode("messages").alias("index", "entity_json")
        )
        table.append(entities.withColumn("entity_no", F.col("index") + 1))
        warehouse.quarantine("realtime_payloads", feeds)


def _find_undecoded_payloads(
    payloads: DataFrame, table: Table, keys: dict[str, Column], warehouse: Warehouse
) -> DataFrame:
    """Return payloads that are not quarantined and have a key, derived from ``keys``, missing from ``table``."""
    candidates = warehouse.table("rejected_realtime_payloads").unknown(payloads)
    if not table.recent_loads():
        return candidates
    return candidates.join(
        table.unknown(payloads.withColumns(keys)).select("payload_id"),
        "payload_id",
        "left_semi",
    )


def flatten_entities(feeds: DataFrame) -> DataFrame:
    """Explode decoded feeds into one row per entity, taking values from its first populated submessage."""
    entity, kind = F.col("entity"), F.col("kind")
    stop_updates = entity["trip_update"]["stop_time_update"]

    def get_stop_or_vehicle_field(stop_field: str, vehicle_field: str) -> Column:
        return F.when(
            kind == "trip_update", F.get(stop_updates, 0)[stop_field]
        ).otherwise(entity["vehicle"][vehicle_field])

    entities = feeds.select(
        "*", F.posexplode("messages").alias("index", "entity")
    ).withColumn("kind", entity_kind(entity))
    return entities.select(
        "payload_id",
        (F.col("index") + 1).alias("entity_no"),
        "feed",
        "timestamp_unix",
        entity["id"].alias("entity_id"),
        "kind",
        *[entity_trip(entity)[name].alias(name) for name in ("trip_id", "route_id")],
        F.array_size(stop_updates).alias("stop_updates"),
        get_stop_or_vehicle_field("stop_id", "stop_id").alias("stop_id"),
        get_stop_or_vehicle_field("arrival_time", "moved_at").alias("event_unix"),
        F.when(kind == "alert", entity["alert"]["text"]).alias("alert_text"),
    )


def realtime_route_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feeds for the collected routes and return entity counts for each stored snapshot."""
    warehouse = Warehouse.scratch(spark)
    ingest_realtime(read_table(spark, data_dir, "realtime_payloads"), warehouse)

    def count_entities(*kinds: str) -> Column:
        return F.size(
            F.filter("messages", lambda entity: entity_kind(entity).isin(*kinds))
        )

    snapshots = warehouse.table("realtime_snapshots").read()
    return snapshots.select(
        F.col("snapshot_id").alias("payload_id"),
        "feed",
        "route",
        "timestamp_unix",
        count_entities("trip_update").alias("trip_updates"),
        count_entities("vehicle").alias("vehicles"),
        count_entities("alert", "other").alias("other_entities"),
        F.size(
            F.flatten(F.array_compact("messages.trip_update.stop_time_update"))
        ).alias("stop_updates"),
        F.array_join("messages.id", ",").alias("entity_ids"),
    )


def realtime_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all feeds and return the flattened entity table."""
    warehouse = Warehouse.scratch(spark)
    flatten_feeds(read_table(spark, data_dir, "realtime_payloads"), warehouse)
    return warehouse.table("realtime_entities").read()


def realtime_entity_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all entities using the ``MESSAGES`` schema and return them with top-level keys and scalar value counts."""
    warehouse = Warehouse.scratch(spark)
    archive_entities(
        read_table(spark, data_dir, "realtime_payloads"),
        warehouse,
        declared_schema(MESSAGES),
    )
    top_level_keys = F.array_join(F.sort_array(F.json_object_keys("entity_json")), ",")
    archived = warehouse.table("entity_archive").read()
    return archived.withColumns(
        {"top_keys": top_level_keys, "value_count": count_scalars("entity_json")}
    )
