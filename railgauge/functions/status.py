"""Column expressions that classify and summarize line statuses and notices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, column, to_flag
from railgauge.functions.text import keyword_flag
from railgauge.settings import (
    CAUSE_KEYWORDS,
    DELAYS,
    GOOD_SERVICE,
    PLANNED_WORK,
    QUIET_STATUSES,
    SERVICE_CHANGE,
)

OTHER_STATE = "OTHER"
STATES = (GOOD_SERVICE, DELAYS, SERVICE_CHANGE, PLANNED_WORK, OTHER_STATE)
OTHER_CAUSE = "other"


def delay_text(status: ColumnOrName, raw_text: ColumnOrName) -> Column:
    """Return the trimmed notice, or null if the status is in ``QUIET_STATUSES``. A null status keeps its notice."""
    return F.when(column(status).isin(*QUIET_STATUSES), None).otherwise(
        F.trim(raw_text)
    )


def status_flags(status: ColumnOrName) -> dict[str, Column]:
    """Return the ``delay`` and ``service_change`` flags. Status matching is case- and whitespace-sensitive."""
    status = column(status)
    return {
        "delay": to_flag(status == DELAYS),
        "service_change": to_flag(status == SERVICE_CHANGE),
    }


def cause_flags(text: ColumnOrName) -> dict[str, Column]:
    """Return one flag per cause. Flags are not mutually exclusive and do not depend on the line being delayed."""
    return {
        cause: keyword_flag(text, keyword) for cause, keyword in CAUSE_KEYWORDS.items()
    }


def service_state(status: ColumnOrName) -> Column:
    """Map the status to one of ``STATES``, using ``OTHER`` for unknown and null values."""
    status = column(status)
    return F.when(status.isin(*STATES), status).otherwise(OTHER_STATE)


def keyword_cause(text: ColumnOrName) -> Column:
    """Return the first keyword in ``CAUSE_KEYWORDS`` that the text contains, or ``other``."""
    matches = [
        F.when(keyword_flag(text, keyword) == 1, keyword)
        for keyword in CAUSE_KEYWORDS.values()
    ]
    return F.coalesce(*matches, F.lit(OTHER_CAUSE))


def entry_count(lines: ColumnOrName = "lines") -> Column:
    """Count entries, returning null for null input. Uses only the ``line`` field to avoid reading notice text."""
    return F.array_size(column(lines)["line"])


def count_delayed_entries(lines: ColumnOrName = "lines") -> Column:
    """Count delayed entries, returning null for null input."""
    return F.array_size(
        F.filter(column(lines)["status"], lambda status: status == DELAYS)
    )


def count_text_chars(lines: ColumnOrName = "lines") -> Column:
    """Sum the lengths of all notices in code points, returning null for null input."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        column(lines)["raw_text"],
        zero,
        lambda acc, text: acc + F.coalesce(F.length(text), zero),
    )


def normalized_lines(lines: ColumnOrName = "lines") -> Column:
    """Normalize entries for comparison: a null entry equals an all-null entry, but null and empty arrays differ."""
    return F.struct(
        *[column(lines)[name].alias(name) for name in ("line", "status", "raw_text")]
    )


def lines_digest(lines: ColumnOrName = "lines") -> Column:
    """Return a SHA-256 digest of the entries, so they can be compared without shuffling notice text."""
    return F.sha2(F.to_json(normalized_lines(lines)), 256)
