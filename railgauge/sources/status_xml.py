"""Parse and validate the status board's XML documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.basics import prevent_inlining
from railgauge.functions.times import clock_to_epoch, parse_clock
from railgauge.sources.inputs import use_all_cores

# Every element is declared as an array so that the first occurrence can be selected if it repeats.
DOCUMENT_SCHEMA = """
    timestamp ARRAY<STRING>,
    subway ARRAY<STRUCT<line: ARRAY<STRUCT<name: ARRAY<STRING>, status: ARRAY<STRING>, text: ARRAY<STRING>>>>>,
    _corrupt STRING
"""
_PARSER_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Maps each entry field to the corresponding child of a ``line`` element.
_ENTRY_ELEMENTS = {"line": "name", "status": "status", "raw_text": "text"}

# Matches the XML prolog before the root element: byte order mark, declarations, comments and DOCTYPE.
_PROLOG = (
    r"(?s)\A\x{FEFF}?(?:\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*(?:\[.*?\])?\s*>)*+"
)

# ``from_xml`` is case-insensitive by default. To enforce exact matching, a tag that differs from a known tag only in
# case has its first letter doubled, making it unknown. CDATA, comments and processing instructions are skipped.
_KNOWN_TAG_PATTERN = r"(?:timestamp|subway|line|name|status|text)[\s/>]"
_MISCASED_TAG = rf"(?s)<(?:!\[CDATA\[.*?\]\]>|!--.*?-->|\?.*?\?>|/?(?!{_KNOWN_TAG_PATTERN})(?=(?i:{_KNOWN_TAG_PATTERN}))(.))"


def parse_status_documents(payloads: DataFrame) -> DataFrame:
    """Parse each XML ``body``, adding snapshot columns and a ``reject_reason`` for invalid documents.

    Reject reasons, in order of precedence, are ``malformed``, ``missing_element`` and ``bad_time``.
    Only the root's timestamp and subway lines are read, and tag names are case-sensitive. Whitespace in
    values is preserved, and empty elements become null.
    """
    document = F.from_xml(
        F.regexp_replace("body", _MISCASED_TAG, "$0$1"),
        DOCUMENT_SCHEMA,
        _PARSER_OPTIONS,
    )
    line_elements = F.coalesce(
        F.flatten(F.array_compact("_document.subway.line")), F.array()
    )
    parsed_df = (
        use_all_cores(payloads)
        .withColumn("_document", prevent_inlining(document))
        .withColumns(
            {
                "timestamp_text": F.get("_document.timestamp", 0),
                "_elements": line_elements,
            }
        )
        .withColumn("_wall", prevent_inlining(parse_clock("timestamp_text")))
        .withColumn("timestamp_unix", clock_to_epoch("_wall"))
    )
    reject_reason = (
        F.when(
            F.col("_document._corrupt").isNotNull()
            | F.isnull("body")
            | ~_ends_with_root("body"),
            "malformed",
        )
        .when(
            F.isnull("timestamp_text") | F.exists("_elements", _has_missing_child),
            "missing_element",
        )
        .when(F.isnull("timestamp_unix"), "bad_time")
    )
    return parsed_df.select(
        *payloads.columns,
        payload_id_to_oid("payload_id").alias("oid"),
        "timestamp_text",
        "timestamp_unix",
        F.transform("_elements", _parse_entry).alias("lines"),
        reject_reason.alias("reject_reason"),
    )


def payload_id_to_oid(payload_id_col: str) -> Column:
    """Convert a payload id to a snapshot ``oid`` of 24 hex digits, preserving sort order."""
    sign_prefix = F.when(F.col(payload_id_col) < 0, "fffffffe").otherwise("ffffffff")
    return F.format_string("%s%016x", sign_prefix, payload_id_col)


def oid_to_payload_id(oid_col: str) -> Column:
    """Recover the payload id from an ``oid`` generated by ``payload_id_to_oid``."""
    return F.conv(F.substring(oid_col, -16, 16), 16, -10).cast("long")


def _parse_entry(element: Column) -> Column:
    values = {
        field: F.get(element[child], 0) for field, child in _ENTRY_ELEMENTS.items()
    }
    return F.struct(
        *[F.when(value != "", value).alias(field) for field, value in values.items()]
    )


def _has_missing_child(element: Column) -> Column:
    return F.greatest(*[element[child].isNull() for child in _ENTRY_ELEMENTS.values()])


def _ends_with_root(xml_col: str) -> Column:
    """Check that no invalid content follows the root element, where ``from_xml`` stops reading.

    In the common case, only whitespace follows the root's first closing tag. Otherwise, the document is
    reparsed inside a wrapper element, which must contain exactly one element and no text.
    """
    closing_tag = F.concat(
        F.lit("</"), F.regexp_extract(xml_col, rf"{_PROLOG}<([^\s/>]+)", 1), F.lit(">")
    )
    suffix = F.substr(xml_col, F.greatest(F.instr(xml_col, closing_tag), F.lit(1)))
    wrapped_xml = F.concat(
        F.lit("<wrapper>"), F.regexp_replace(xml_col, _PROLOG, ""), F.lit("</wrapper>")
    )
    parsed_wrapper = F.from_xml(
        wrapped_xml,
        "xs_any ARRAY<STRING>, _VALUE ARRAY<STRING>, _corrupt_record STRING",
    )

    def has_single_element(parsed: Column) -> Column:
        return (
            parsed["_corrupt_record"].isNull()
            & parsed["_VALUE"].isNull()
            & F.size(parsed["xs_any"]).eqNullSafe(1)
        )

    return F.when(suffix.rlike(r"\A</[^>]*>\s*\z"), True).otherwise(
        F.exists(F.array(parsed_wrapper), has_single_element)
    )
