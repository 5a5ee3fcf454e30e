"""Column expressions that clean and tokenize the status board's HTML notices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, to_flag

_TAG = "<[^>]*>"
_ENTITY = "&[A-Za-z0-9#]+;"

# Matches any whitespace run except a single plain space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE = r"[ \t\r\n\xA0](?:[ \t\r\n\xA0]+|(?<! ))"

# HTML entities to decode. The ampersand must come last to avoid double decoding.
_DECODED_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&amp;": "&",
}


def keyword_flag(text: ColumnOrName, keyword: str) -> Column:
    """Return 1 if the text contains ``keyword``, ignoring case and even within markup or longer words, else 0."""
    return to_flag(F.lower(text).contains(keyword.lower()))


def plain_text(html: ColumnOrName) -> Column:
    """Convert HTML to plain text by stripping tags, decoding common entities and normalizing whitespace."""
    text = strip_tags(html)
    for entity, character in _DECODED_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def strip_tags(html: ColumnOrName) -> Column:
    """Replace each HTML tag with a space."""
    return F.regexp_replace(html, _TAG, " ")


def strip_markup(html: ColumnOrName) -> Column:
    """Replace each HTML tag and entity with a space."""
    return F.regexp_replace(html, f"{_TAG}|{_ENTITY}", " ")


def terms(html: ColumnOrName, shortest: int = 3) -> Column:
    """Tokenize a notice into lowercased runs of ASCII letters, preserving order and ignoring tags and entities."""
    return F.transform(
        F.regexp_extract_all(strip_markup(html), F.lit(f"[A-Za-z]{{{shortest},}}"), 0),
        F.lower,
    )
