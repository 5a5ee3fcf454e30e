"""JSON encoding and decoding for the raw topic, the processed topic and snapshot corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.functions import json
from railgauge.functions.basics import prevent_inlining
from railgauge.schemas import (
    FACT,
    FACT_CORE,
    LINES,
    LONG,
    SNAPSHOT,
    STRING,
    WEATHER_CONTEXT,
    build_struct,
)
from railgauge.sources.inputs import repartition_by_message_size, use_all_cores

# Maps column names to message field names where they differ.
_FIELD_NAMES = {"timestamp_text": "timestamp"}

_STORAGE_IDS = build_struct(_id=build_struct(oid=STRING), oid=STRING)
_WEATHER_DETAILS = build_struct(WEATHER_CONTEXT, observation_id=LONG)
PATCH = build_struct(timestamp_text=STRING, timestamp_unix=LONG, lines=LINES)


def encode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Serialize each snapshot to JSON in ``msg_value``, with its ``oid`` as ``msg_key``."""
    return snapshots.withColumns(
        {"msg_key": F.col("oid"), "msg_value": _encode_as_json(SNAPSHOT.names)}
    )


def encode_enriched(enriched_df: DataFrame) -> DataFrame:
    """Serialize each enriched entry and its snapshot and observation ids to ``msg_value``, with a null ``msg_key``."""
    value = _encode_as_json([*FACT.names, "oid", "observation_id", "stored_at"])
    return enriched_df.withColumns(
        {"msg_key": F.lit(None).cast(STRING), "msg_value": value}
    )


def decode_snapshots(messages: DataFrame, for_cache: bool = False) -> DataFrame:
    """Parse raw messages, adding snapshot columns and a ``reject_reason`` (``malformed`` or ``no_time``).

    Set ``for_cache`` to bound the size of the output partitions regardless of batch size.
    """
    repartitioned_df = (
        repartition_by_message_size(messages) if for_cache else use_all_cores(messages)
    )
    return _parse(repartitioned_df, "msg_value", SNAPSHOT).selectExpr(
        *messages.columns, *_build_unpack_exprs(SNAPSHOT, "timestamp_unix")
    )


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Parse processed messages, adding fact columns, source ids and a ``reject_reason`` as in ``decode_snapshots``.

    Some producers omit the location, extras and observation id, so these fields never cause a rejection.
    """
    parsed_df = _parse(
        use_all_cores(messages),
        "msg_value",
        build_struct(FACT_CORE, _STORAGE_IDS),
        _WEATHER_DETAILS.names,
    )
    detail_types = {
        field.name: field.dataType.simpleString() for field in _WEATHER_DETAILS
    }
    detail_exprs = [
        f"try_cast(_fields.{name} AS {data_type}) AS {name}"
        for name, data_type in detail_types.items()
    ]
    fact_exprs = _build_unpack_exprs(FACT_CORE, "timestamp_unix_status")
    return parsed_df.selectExpr(
        *messages.columns, "_fields.oid", *detail_exprs, *fact_exprs
    )


def extract_enriched_fields(messages: DataFrame, *names: str) -> DataFrame:
    """Extract the named fields from ``encode_enriched`` output, skipping the validation that external messages need."""
    full_schema = build_struct(FACT, oid=STRING, observation_id=LONG)
    fields = prevent_inlining(
        F.from_json(
            "msg_value",
            _to_message_schema(StructType([full_schema[name] for name in names])),
        )
    )
    return messages.select(fields.alias("_fields")).selectExpr(
        *[f"_fields.{_to_message_field_name(name)} AS {name}" for name in names]
    )


def decode_updates(updates: DataFrame) -> DataFrame:
    """Parse corrections, adding the target ``oid``, patch columns and a ``reject_reason`` (``malformed`` or ``no_id``).

    Each supplied field is wrapped in a struct with a nullable ``value`` to distinguish null from omitted.
    """
    parsed_df = _parse(
        use_all_cores(updates),
        "body",
        build_struct(PATCH, _id=build_struct(**{"$oid": STRING})),
    )
    oid = F.col("_fields._id.`$oid`")
    supplied_keys = F.json_object_keys("body")
    patch_cols = [
        F.when(
            F.array_contains(supplied_keys, _to_message_field_name(name)),
            F.expr(f"struct(_fields.{_to_message_field_name(name)} AS value)"),
        ).alias(name)
        for name in PATCH.names
    ]
    reject_reason = F.when(F.isnull("_fields"), "malformed").when(oid.isNull(), "no_id")
    return parsed_df.select(
        *updates.columns,
        oid.alias("oid"),
        *patch_cols,
        reject_reason.alias("reject_reason"),
    )


def _to_message_field_name(name: str) -> str:
    return _FIELD_NAMES.get(name, name)


def _to_message_schema(schema: StructType) -> StructType:
    return build_struct(
        **{_to_message_field_name(field.name): field.dataType for field in schema}
    )


def _encode_as_json(names: Sequence[str]) -> Column:
    return json.to_json_object(
        *[F.expr(f"{name} AS {_to_message_field_name(name)}") for name in names]
    )


def _build_unpack_exprs(schema: StructType, time_col: str) -> list[str]:
    reject_reason = f"CASE WHEN _fields IS NULL THEN 'malformed' WHEN _fields.{time_col} IS NULL THEN 'no_time' END"
    return [
        *[f"_fields.{_to_message_field_name(name)} AS {name}" for name in schema.names],
        f"{reject_reason} AS reject_reason",
    ]


def _parse(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    optional_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse ``json_col`` into ``_fields`` (null if malformed). ``optional_fields`` are read as unvalidated strings."""
    message_schema = _to_message_schema(schema)
    fields = json.parse_object(
        json_col, build_struct(message_schema, **dict.fromkeys(optional_fields, STRING))
    )
    validated_fields = F.when(~json.has_mistyped_text(json_col, message_schema), fields)
    return df.withColumn("_fields", prevent_inlining(validated_fields))
