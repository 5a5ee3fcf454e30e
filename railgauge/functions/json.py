"""Strict JSON parsing built on ``from_json``.

``from_json`` ignores trailing text after an object and coerces any value to a string when the schema declares
one. To catch these cases, documents are parsed inside an envelope that trailing text invalidates, and ambiguous
types are checked by parsing the values as variants.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from railgauge.functions.basics import ColumnOrName, column
from railgauge.schemas import DOUBLE, LONG, STRING, build_struct

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches a Unicode-escaped letter, underscore or dollar sign.
_ESCAPED_NAME_CHARACTER = r"\\u00(?:24|[4-7])"

# SQL predicates on ``schema_of_variant`` output that match the values each data type accepts.
_TYPE_TESTS = {
    STRING: "= 'STRING'",
    LONG: "= 'BIGINT'",
    DOUBLE: "RLIKE '^(BIGINT|DOUBLE|DECIMAL)'",
}

# Maps each non-numeric variant type to its JSON type name.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse ``text`` into a struct if it is exactly one JSON object matching ``schema``, otherwise return null.

    String fields accept any JSON type. Use ``has_mistyped_text`` to detect coerced values.

    The text is parsed inside an array, between two sentinel objects that contain its hash. The input cannot forge
    a sentinel, so a three-element array with both sentinels intact means the input is a single JSON value.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"documents":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    array_type = ArrayType(build_struct(schema, _seal=STRING))
    envelope = F.from_json(
        wrapped_json,
        build_struct(documents=array_type, corrupt=STRING),
        _PARSER_OPTIONS,
    )

    def extract_document(parsed: Column) -> Column:
        first, document, last = (
            F.get(parsed["documents"], index) for index in range(3)
        )
        is_intact = (
            (F.size(parsed["documents"]) == 3)
            & (first["_seal"] == digest)
            & (last["_seal"] == first["_seal"])
        )
        return F.when(
            is_intact & parsed["corrupt"].isNull(), document.dropFields("_seal")
        )

    return F.get(F.transform(F.array(envelope), extract_document), 0)


def is_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON object, regardless of its fields."""
    return parse_object(text, build_struct(anything=STRING)).isNotNull()


def has_mistyped_text(text: ColumnOrName, schema: StructType) -> Column:
    """Check whether any string field in ``schema`` contains a value other than a JSON string or null.

    A regex prefilter rules out nearly all documents. It looks for a string field's name followed by another value
    type, and for escapes that could hide a field name. Only matching documents are parsed a second time. Each
    field gets its own pattern because patterns with a literal prefix are several times faster to search for.
    """
    patterns = [
        rf'"{re.escape(name)}"\s*+:\s*+[^"n]'
        for name in sorted(_get_text_field_names(schema))
    ]
    needs_check = F.greatest(
        *[
            column(text).rlike(pattern)
            for pattern in (*patterns, _ESCAPED_NAME_CHARACTER)
        ]
    )
    variants = F.from_json(text, _with_variant_leaves(schema))
    return F.when(
        needs_check,
        F.exists(F.array(variants), lambda fields: _has_type_mismatch(fields, schema)),
    ).eqNullSafe(True)


def extract_typed_value(path: str, data_type: DataType) -> Column:
    """Cast the variant at SQL ``path`` to ``data_type``. JSON type mismatches give null; integers are valid doubles."""
    return F.expr(
        f"IF(schema_of_variant({path}) {_TYPE_TESTS[data_type]}, try_cast({path} AS {data_type.simpleString()}), NULL)"
    )


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: ``string``, ``boolean``, ``null``, ``object``, ``array`` or ``number``."""
    base_type = F.substring_index(F.schema_of_variant(column(value)), "<", 1)
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(type_map[base_type], F.lit("number"))


def to_json_object(*fields: ColumnOrName) -> Column:
    """Serialize ``fields`` as a JSON object, omitting null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true", "timeZone": "UTC"})


def count_scalars(text: ColumnOrName) -> Column:
    """Count the scalar values at any depth in a well-formed JSON object or array."""
    masked_json = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "s")
    return F.regexp_count(masked_json, F.lit(r"\w\s*[,\]}]"))


def _get_text_field_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _get_text_field_names(data_type.elementType)
    if isinstance(data_type, StructType):
        top_level_names = {
            field.name for field in data_type if field.dataType == STRING
        }
        return top_level_names.union(
            *[_get_text_field_names(field.dataType) for field in data_type]
        )
    return set()


def _with_variant_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: _with_variant_leaves(field.dataType) for field in data_type}
        )
    return VariantType()


def _has_type_mismatch(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _has_type_mismatch(element, data_type.elementType)
        )
    text_values = F.array(
        *[value[field.name] for field in data_type if field.dataType == STRING]
    ).cast(ArrayType(VariantType()))
    has_mismatch = F.exists(
        text_values, lambda leaf: ~F.schema_of_variant(leaf).isin("STRING", "VOID")
    )
    for field in data_type:
        if _get_text_field_names(field.dataType):
            has_mismatch |= _has_type_mismatch(value[field.name], field.dataType)
    return has_mismatch
