"""Column expressions for epoch bucketing, local calendar fields and parsing status board timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, column
from railgauge.settings import HOUR, RUSH_HOURS, TIME_ZONE

# Epoch seconds for years 1 to 9999, minus one day at each end. Values outside this range have no calendar date.
_VALID_EPOCH_RANGE = (-62135510400, 253402214399)

# Status board timestamp after whitespace normalization, such as "5/20/1998 11:49:49 PM".
_CLOCK_PATTERN = (
    r"\A\d{1,2}/\d{1,2}/\d{4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AaPp][Mm]\z"
)
_CLOCK_FORMAT = "M/d/yyyy h:m:s a"


def floor_to_multiple(value: ColumnOrName, width: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``width``. Negative values round toward negative infinity."""
    value = column(value)
    return value - F.pmod(value, F.lit(width))


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null for out-of-range values."""
    epoch = column(epoch)
    return F.timestamp_seconds(F.when(epoch.between(*_VALID_EPOCH_RANGE), epoch))


def epoch_to_local_timestamp(epoch: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Convert epoch seconds to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    epoch = column(epoch)
    elapsed = F.when(epoch.between(*_VALID_EPOCH_RANGE), epoch) * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.convert_timezone(
        F.lit("UTC"), F.lit(zone), F.expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed
    )


def local_date(epoch: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Convert epoch seconds to the calendar date in ``zone``."""
    return epoch_to_local_timestamp(epoch, zone).cast("date")


def local_calendar(epoch: ColumnOrName, zone: str = TIME_ZONE) -> dict[str, Column]:
    """Return the date, hour and ISO weekday (Monday = 1) in ``zone``, plus weekend, rush hour and night flags."""
    local_ts = epoch_to_local_timestamp(epoch, zone)
    hour = F.hour(local_ts)
    weekday = F.weekday(local_ts) + 1
    return {
        "local_date": local_ts.cast("date"),
        "local_hour": hour,
        "iso_weekday": weekday,
        "weekend": weekday >= 6,
        "rush_hour": (weekday < 6) & hour.isin(*RUSH_HOURS),
        "night": hour < 5,
    }


def zoned_text(epoch: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Local time with its offset, such as ``2018-11-04T01:30:00-05:00``."""
    local_ts = epoch_to_local_timestamp(epoch, zone)
    offset = (
        (
            F.unix_seconds(F.from_utc_timestamp(epoch_to_timestamp(epoch), zone))
            - column(epoch)
        )
        / 60
    ).cast("int")
    sign = F.when(offset < 0, "-").otherwise("+")
    hours, minutes = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (F.floor(F.abs(offset) / 60), F.abs(offset) % 60)
    )
    return F.concat(
        F.overlay(local_ts.cast("string"), F.lit("T"), 11),
        sign,
        hours,
        F.lit(":"),
        minutes,
    )


def parse_clock(text: ColumnOrName) -> Column:
    """Parse a status board timestamp into wall-clock seconds since 1970, returning null if it is malformed.

    Zero padding, the case of the AM/PM marker and extra whitespace are ignored.
    """
    normalized_text = F.trim(F.regexp_replace(text, r"\s+", " "))
    matched_text = F.regexp_extract(normalized_text, _CLOCK_PATTERN, 0)
    return F.unix_seconds(
        F.try_to_timestamp(
            F.concat(matched_text, F.lit(" Z")), F.lit(f"{_CLOCK_FORMAT} X")
        )
    )


def get_clock_error(wall_seconds: ColumnOrName, zone: str = TIME_ZONE) -> Column:
    """Return an error code if a parsed local time does not map to exactly one instant, otherwise null.

    The code is ``unreadable`` for null input, or ``skipped_hour`` or ``repeated_hour`` at a daylight saving transition.
    """
    local_seconds = column(wall_seconds)
    earliest_epoch = _earliest_epoch(local_seconds, zone)

    def to_local_seconds(epoch: Column) -> Column:
        return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), zone))

    return (
        F.when(local_seconds.isNull(), "unreadable")
        .when(to_local_seconds(earliest_epoch) != local_seconds, "skipped_hour")
        .when(to_local_seconds(earliest_epoch + HOUR) == local_seconds, "repeated_hour")
    )


def clock_to_epoch(
    wall_seconds: ColumnOrName, zone: str = TIME_ZONE, strict: bool = False
) -> Column:
    """Convert local time to epoch seconds. If ``get_clock_error`` rejects it, return null, or raise if ``strict``."""
    error = get_clock_error(wall_seconds, zone)
    epoch = F.when(error.isNull(), _earliest_epoch(column(wall_seconds), zone))
    return (
        epoch.otherwise(F.raise_error(F.concat(F.lit("bad local time: "), error)))
        if strict
        else epoch
    )


def _earliest_epoch(wall_seconds: Column, zone: str) -> Column:
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall_seconds), zone))
