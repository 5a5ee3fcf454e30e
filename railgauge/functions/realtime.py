"""Column expressions for realtime feed entities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, column

_ENTITY_KINDS = ("trip_update", "vehicle", "alert")


def entity_kind(entity: Column) -> Column:
    """Return the name of the first non-null field among ``trip_update``, ``vehicle`` and ``alert``, or ``other``."""
    return F.coalesce(
        *[F.when(entity[kind].isNotNull(), kind) for kind in _ENTITY_KINDS],
        F.lit("other")
    )


def entity_trip(entity: Column) -> Column:
    """Return the entity's trip. ``trip_update`` takes precedence over ``vehicle``, even if its trip is null."""
    return F.when(
        entity["trip_update"].isNotNull(), entity["trip_update"]["trip"]
    ).otherwise(entity["vehicle"]["trip"])


def filter_route_entities(entities: ColumnOrName, route: ColumnOrName) -> Column:
    """Keep entities that match ``route`` or have neither a trip update nor a vehicle, preserving order."""

    def applies_to_route(entity: Column) -> Column:
        has_no_train_data = entity["trip_update"].isNull() & entity["vehicle"].isNull()
        return has_no_train_data | (entity_trip(entity)["route_id"] == column(route))

    return F.filter(entities, applies_to_route)
