"""Decode binary GTFS-realtime feed payloads."""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from railgauge.schemas import ENTITIES, LONG, STRING, build_struct
from railgauge.sources import gtfs_protobuf
from railgauge.sources.inputs import use_all_cores

cloudpickle.register_pickle_by_value(gtfs_protobuf)


def decode_feeds(payloads: DataFrame, with_stops: bool = True) -> DataFrame:
    """Decode feeds, adding ``timestamp_unix``, the entities and a ``reject_reason`` (``malformed`` or ``no_time``).

    ``body`` is retained only for rejected payloads. Stop time updates make up most of a feed; if ``with_stops``
    is false, they are still validated but returned as null.
    """
    convert = partial(gtfs_protobuf.entity_record, with_stops=with_stops)
    return _decode_payloads(
        payloads,
        gtfs_protobuf.declared_schema(gtfs_protobuf.MESSAGES),
        convert,
        ENTITIES,
    )


def decode_feeds_as_json(
    payloads: DataFrame, schema: gtfs_protobuf.FeedSchema
) -> DataFrame:
    """Decode feeds like ``decode_feeds``, but return each entity as a JSON string with every field in ``schema``."""
    return _decode_payloads(
        payloads, schema, gtfs_protobuf.entity_json, ArrayType(STRING)
    )


def _decode_payloads(
    payloads: DataFrame,
    schema: gtfs_protobuf.FeedSchema,
    convert: Callable,
    entities_type: ArrayType,
) -> DataFrame:
    feed_type = build_struct(timestamp_unix=LONG, messages=entities_type)
    decode = partial(
        gtfs_protobuf.decode_batches,
        schema=schema,
        convert=convert,
        feed_type=to_arrow_type(feed_type),
    )
    decoded_df = use_all_cores(payloads).mapInArrow(
        decode, build_struct(payloads.schema.toNullable(), _feed=feed_type)
    )
    reject_reason = F.when(F.isnull("_feed"), "malformed").when(
        F.isnull("_feed.timestamp_unix"), "no_time"
    )
    return decoded_df.select(
        *payloads.columns, "_feed.*", reject_reason.alias("reject_reason")
    )
