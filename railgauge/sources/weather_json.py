"""Parsers for the weather service's JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from railgauge.functions import json
from railgauge.functions.basics import prevent_inlining
from railgauge.schemas import OBSERVATION, STRING, build_struct
from railgauge.sources.inputs import use_all_cores

CURRENT_SCHEMA = build_struct(currently=MapType(STRING, VariantType()))
DOCUMENT_SCHEMA = build_struct(
    CURRENT_SCHEMA,
    minutely=build_struct(summary=VariantType()),
    latitude=VariantType(),
    longitude=VariantType(),
    timezone=VariantType(),
)

# Maps observation columns to their keys in the ``currently`` object.
CURRENT_KEYS = {
    "time_unix": "time",
    "summary": "summary",
    "precip_probability": "precipProbability",
    "precip_intensity": "precipIntensity",
    "humidity": "humidity",
    "temperature": "temperature",
    "ozone": "ozone",
}

# Maps columns to their JSON paths outside ``currently``. These must be present, though they may be null.
REQUIRED_PATHS = {
    "minute_status": "minutely.summary",
    "latitude": "latitude",
    "longitude": "longitude",
    "timezone": "timezone",
}


def parse_weather_documents(payloads: DataFrame) -> DataFrame:
    """Parse each ``body`` into observation columns and a ``reject_reason``: ``malformed``, ``missing_key`` or null.

    A value of the wrong type becomes null and does not reject the document. Unmapped keys of ``currently``
    are kept in ``extras`` as a JSON object.
    """
    parsed = (
        use_all_cores(payloads)
        .withColumn(
            "_document", prevent_inlining(json.parse_object("body", DOCUMENT_SCHEMA))
        )
        .withColumn("_current", _deduplicate_map_keys(F.col("_document.currently")))
    )
    paths = {name: f"_current['{key}']" for name, key in CURRENT_KEYS.items()}
    paths |= {name: f"_document.{path}" for name, path in REQUIRED_PATHS.items()}
    is_valid = F.expr(
        " AND ".join(
            f"_document.{path} IS NOT NULL"
            for path in ("currently", *REQUIRED_PATHS.values())
        )
    )
    extras = F.map_filter(
        "_current", lambda key, _: ~key.isin(*CURRENT_KEYS.values(), *REQUIRED_PATHS)
    )
    reject_reason = (
        F.when(is_valid, None)
        .when(json.is_object("body"), "missing_key")
        .otherwise("malformed")
    )
    return parsed.select(
        *payloads.columns,
        F.col("payload_id").alias("observation_id"),
        F.col("fetched_at").alias("stored_at"),
        *[
            json.extract_typed_value(path, OBSERVATION[name].dataType).alias(name)
            for name, path in paths.items()
        ],
        F.to_json(extras).alias("extras"),
        reject_reason.alias("reject_reason"),
    )


def parse_current_conditions(payloads: DataFrame) -> DataFrame:
    """Parse ``currently`` into a map of variants, dropping payloads without it. No other field is required."""
    currently = prevent_inlining(json.parse_object("body", CURRENT_SCHEMA)["currently"])
    parsed = (
        use_all_cores(payloads)
        .withColumn("currently", currently)
        .filter("currently IS NOT NULL")
    )
    return parsed.withColumn("currently", _deduplicate_map_keys(F.col("currently")))


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value for each key, as for other JSON fields. Parsing into a map retains duplicate keys."""
    keys = F.reverse(F.map_keys(map_col))
    deduped = F.filter(
        F.reverse(F.map_entries(map_col)),
        lambda pair, i: F.array_position(keys, pair["key"]) == i + 1,
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(deduped)
    ).otherwise(map_col)
