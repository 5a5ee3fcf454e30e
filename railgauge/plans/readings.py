"""Transform stored snapshots into one row per line and feed time.

A *board* is a snapshot with its entries converted to parallel arrays, one per entry column. The arrays are
computed before the snapshots are deduplicated, so the optimizer can prune any that are unused.
Status reports therefore never read the notices, and cause reports do not shuffle the long
descriptions of planned work.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.status import cause_flags, delay_text, status_flags
from railgauge.functions.times import floor_to_multiple, local_calendar
from railgauge.operators.dedupe import first_per_key
from railgauge.settings import HOUR
from railgauge.sources.inputs import read_table

_ARRAY_COLUMNS = {
    name: f"_each_{name}" for name in ("line", "status", "raw_text", "delay_text")
}


def to_boards(snapshots: DataFrame) -> DataFrame:
    """Replace ``lines`` with parallel arrays, one per entry column."""
    return snapshots.select(
        *[name for name in snapshots.columns if name != "lines"],
        *[
            F.expr(f"lines.{name} AS {_ARRAY_COLUMNS[name]}")
            for name in ("line", "status", "raw_text")
        ],
        F.zip_with("lines.status", "lines.raw_text", delay_text).alias(
            _ARRAY_COLUMNS["delay_text"]
        ),
    )


def clear_notices(snapshots: DataFrame) -> DataFrame:
    """Set the notices to null. Use before caching snapshots, since caching prevents column pruning."""
    cleared_lines = F.transform(
        "lines", lambda entry: entry.withField("raw_text", F.lit(None).cast("string"))
    )
    return snapshots.withColumn("lines", cleared_lines)


def keep_delay_notices(snapshots: DataFrame) -> DataFrame:
    """Replace each notice with its ``delay_text`` to avoid caching the long descriptions of planned work."""

    def keep_delay_text(entry: Column) -> Column:
        return entry.withField(
            "raw_text", delay_text(entry["status"], entry["raw_text"])
        )

    return snapshots.withColumn("lines", F.transform("lines", keep_delay_text))


def deduplicate_by_feed_time(snapshots: DataFrame, order_by: str = "oid") -> DataFrame:
    """Keep the first snapshot or board received for each non-null feed time."""
    return first_per_key(
        snapshots.filter("timestamp_unix IS NOT NULL"), ["timestamp_unix"], order_by
    )


def build_boards(snapshots: DataFrame, order_by: str = "oid") -> DataFrame:
    """Build one board per feed time."""
    return deduplicate_by_feed_time(to_boards(snapshots), order_by)


def entries(boards: DataFrame) -> DataFrame:
    """Explode boards into one classified row per entry, with a 1-based ``entry_no`` and the board's other columns.

    ``first_of_line`` is false if the entry's line, which may be null, appears earlier on the same board.
    """
    lines_col = _ARRAY_COLUMNS["line"]
    # array_join skips nulls unless given a replacement, so comparing both forms detects null elements.
    earlier_lines = f"slice({lines_col}, 1, _index)"
    is_first_null = (
        f"array_join({earlier_lines}, '') = array_join({earlier_lines}, '', '?')"
    )
    exploded = boards.select(
        "*", F.posexplode(lines_col).alias("_index", "line")
    ).selectExpr(
        *[name for name in boards.columns if name not in _ARRAY_COLUMNS.values()],
        "_index + 1 AS entry_no",
        "line",
        *[
            f"{array_col}[_index] AS {name}"
            for name, array_col in _ARRAY_COLUMNS.items()
            if name != "line"
        ],
        f"IF(line IS NULL, {is_first_null}, array_position({lines_col}, line) = _index + 1) AS first_of_line",
    )
    return exploded.withColumns(status_flags("status") | cause_flags("delay_text"))


def build_board_readings(boards: DataFrame, calendar: bool = False) -> DataFrame:
    """Return the first entry for each non-null line on each board.

    If ``calendar`` is set, add the ``local_calendar`` columns, computed once per board.
    """
    df = boards.withColumns(local_calendar("timestamp_unix")) if calendar else boards
    return entries(df).filter("line IS NOT NULL AND first_of_line")


def build_readings(snapshots: DataFrame, calendar: bool = False) -> DataFrame:
    """Return each line's reported status at each feed time, unique on ``(line, timestamp_unix)``."""
    return build_board_readings(build_boards(snapshots), calendar)


def hourly_delay_rates(readings: DataFrame) -> DataFrame:
    """Compute the fraction of delayed readings across all lines for each epoch hour that has readings."""
    return readings.groupBy(
        floor_to_multiple("timestamp_unix", HOUR).alias("hour_unix")
    ).agg(F.avg("delay").alias("delay_rate"))


def distinct_notices(readings: DataFrame) -> DataFrame:
    """Return each distinct non-empty delay notice with its first and last timestamps and its reading count."""
    notices = readings.filter("delay_text != ''")
    return notices.groupBy("delay_text").agg(
        F.min("timestamp_unix").alias("first_unix"),
        F.max("timestamp_unix").alias("last_unix"),
        F.count("*").alias("readings"),
    )


def load_readings(
    spark: SparkSession, data_dir: str, calendar: bool = False
) -> DataFrame:
    """Load readings from the snapshot store in ``data_dir``."""
    return build_readings(read_table(spark, data_dir, "status_snapshots"), calendar)
