"""Column expressions that extract locations, affected trains, effects and causes from service notices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName
from railgauge.functions.text import plain_text, strip_tags

_CAUSE_CONNECTIVE = (
    r"(?:because of|because|due to|owing to|following|while|after|during|as)"
)
_CAUSE_CLAUSE = rf"\b{_CAUSE_CONNECTIVE} (.+?)(?= and {_CAUSE_CONNECTIVE} | ?[.;!(]|$)"
_LOCATION_PHRASE = r"(?:near|at|between|from) [\p{Lu}\d]"
_EFFECT_CLAUSE = rf"\b[Tt]rains (?:are )?+(?!from )([^.;!]+?)(?= {_LOCATION_PHRASE}| {_CAUSE_CONNECTIVE} | ?[.;!]|$)"
_DIRECTION_PATTERN = r"\b(\p{L}+-?bound|uptown|downtown)\b"
# Do not split on the semicolon of an HTML entity or on a period inside a station name.
_SENTENCE_END = (
    r"(?<=[.!?;])(?<!&\w{1,8};|&#\w{1,8};)(?:\s|<br\b[^>]*>)(?![^<]*</(?:b|strong)>)"
)
_STATEMENT_END = rf"(?i)</?(?:li|p|div)\b[^>]*>|{_SENTENCE_END}"


def split_statements(html: ColumnOrName) -> Column:
    """Split a notice into sentences and list items, preserving inline markup."""
    return F.split(html, _STATEMENT_END)


def extract_work_items(html: ColumnOrName) -> Column:
    """Extract distinct list items, or the whole notice if it has none, stripping tags and extra whitespace."""
    list_items = F.regexp_extract_all(html, F.lit("(?s)<li>(.*?)</li>"), 1)
    work_items = F.transform(
        F.when(F.size(list_items) > 0, list_items).otherwise(F.array(html)),
        lambda item: F.trim(F.regexp_replace(strip_tags(item), r"[ \t\r\n]+", " ")),
    )
    return F.array_remove(F.array_distinct(work_items), "")


def cause_clauses(plain: ColumnOrName) -> Column:
    """The reasons that a plain-text notice gives, lower-cased and in order, such as ``a switch jammed``."""
    return F.regexp_extract_all(F.lower(plain), F.lit(_CAUSE_CLAUSE), 1)


def effect(plain: ColumnOrName) -> Column:
    """Extract the effect on trains, such as ``moving slowly``, from a plain-text notice, or null if there is none."""
    return _extract_first_match(plain, _EFFECT_CLAUSE)


def direction(plain: ColumnOrName) -> Column:
    """Extract the affected direction, such as ``inbound``; ``both`` for both directions or all trains; or null."""
    text = F.lower(plain)
    explicit_both = F.when(text.contains("both directions"), "both")
    return F.coalesce(
        explicit_both,
        _extract_first_match(text, _DIRECTION_PATTERN),
        F.when(text.rlike(r"\ball (\[|trains)"), "both"),
    )


def stations(html: ColumnOrName) -> Column:
    """Extract distinct station names in order of appearance. The status board formats them in bold."""
    bold_spans = F.regexp_extract_all(
        html, F.lit(r"(?is)<(?:b|strong)\b[^>]*>(.*?)</(?:b|strong)>"), 1
    )
    return F.array_remove(F.array_distinct(F.transform(bold_spans, plain_text)), "")


def route_badges(plain: ColumnOrName) -> Column:
    """Extract sorted, distinct route names. The status board encloses them in square brackets."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(plain, F.lit(r"\[ ?(\w+) ?\]"), 1))
    )


def _extract_first_match(text: ColumnOrName, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
