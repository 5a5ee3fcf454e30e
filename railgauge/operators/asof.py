"""As-of joins: match each row to the closest row in time from another series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.times import floor_to_multiple
from railgauge.operators.joins import SALT_COLUMN, compute_salt
from railgauge.operators.sequences import BLOCK_COLUMN, replicate_to_blocks
from railgauge.settings import DAY

Direction = Literal["backward", "forward", "nearest"]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    direction: Direction,
    *,
    keys: Sequence[str] = (),
    strict: bool = False,
    tolerance: int | None = None,
    spread_by: str | None = None,
    width: int = DAY,
) -> DataFrame:
    """Join each left row to the closest right row with the same key. Unmatched rows get nulls.

    Right timestamps must be unique per key. ``strict`` excludes exact timestamp matches, ``tolerance``
    is the maximum distance in seconds, and ``nearest`` breaks ties in favour of the earlier row.
    Null timestamps never match.

    Both sides are unioned and sorted in blocks of ``width`` seconds, which avoids a pairwise join. If the
    left timestamps are skewed, set ``spread_by`` to a column that varies within a timestamp. Each timestamp
    is then looked up once per salt and joined back, so no block holds all the rows of a hot timestamp.
    """
    if spread_by is not None:
        join_keys = [*keys, left_time, SALT_COLUMN]
        salted = left.withColumn(SALT_COLUMN, compute_salt(spread_by))
        options = {
            "keys": keys,
            "strict": strict,
            "tolerance": tolerance,
            "width": width,
        }
        matches = asof_join(
            salted.select(*join_keys).distinct(),
            right,
            left_time,
            right_time,
            direction,
            **options,
        )
        return salted.join(matches, join_keys, "left").drop(SALT_COLUMN)

    right_struct = F.struct(
        right_time, *[name for name in right.columns if name not in (*keys, right_time)]
    )
    candidates = right.dropna(subset=[*keys, right_time]).select(
        *keys, F.col(right_time).alias("_at"), right_struct.alias("_match")
    )
    probes = left.withColumns(
        {"_at": F.col(left_time), BLOCK_COLUMN: floor_to_multiple(left_time, width)}
    )
    if tolerance is None:
        candidates = candidates.withColumn(
            BLOCK_COLUMN, floor_to_multiple("_at", width)
        )
        candidates = candidates.unionByName(
            _closest_outside_blocks(probes, candidates, keys, right_time)
        )
    else:
        candidates = replicate_to_blocks(
            candidates, "_at", width, behind=tolerance, ahead=tolerance
        )

    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    matched = timeline.withColumn(
        "_best", _closest_in_block(direction, keys, strict, right_time)
    ).filter("_match IS NULL")
    if tolerance is not None:
        distance = F.abs(F.col("_best")[right_time] - F.col("_at"))
        matched = matched.withColumn(
            "_best", F.when(distance <= tolerance, F.col("_best"))
        )
    return matched.select(*left.columns, "_best.*")


def _closest_in_block(
    direction: Direction, keys: Sequence[str], strict: bool, right_time: str
) -> Column:
    """Return the closest candidate in the row's block.

    The forward search sorts in descending order because only cumulative window frames run in linear time.
    """
    tie_breaker = F.col("_match").isNotNull() if strict else F.col("_match").isNull()

    def last_candidate(sort_order: Column) -> Column:
        window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(
            sort_order, tie_breaker
        )
        return F.last("_match", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    before = last_candidate(F.asc("_at"))
    after = last_candidate(F.desc("_at"))
    after_is_closer = (
        after[right_time] - F.col("_at") < F.col("_at") - before[right_time]
    )
    nearest = F.when(before.isNull() | after_is_closer, after).otherwise(before)
    return {"backward": before, "forward": after, "nearest": nearest}[direction]


def _closest_outside_blocks(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], right_time: str
) -> DataFrame:
    """Return the last candidate before each block and the first candidate after it.

    This is the only step that sorts a key's entire timeline. It processes one row per block (36,525 for a
    century of daily blocks), regardless of block size.
    """
    block_bounds = (
        candidates.unionByName(
            probes.select(*keys, BLOCK_COLUMN).dropna(), allowMissingColumns=True
        )
        .groupBy(*keys, BLOCK_COLUMN)
        .agg(
            F.min_by("_match", "_at").alias("_first"),
            F.max_by("_match", "_at").alias("_last"),
        )
    )

    def last_candidate(bound_col: str, sort_order: Column) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(bound_col, ignorenulls=True).over(window)

    neighbours = F.array(
        last_candidate("_last", F.asc(BLOCK_COLUMN)),
        last_candidate("_first", F.desc(BLOCK_COLUMN)),
    )
    return (
        block_bounds.select(*keys, BLOCK_COLUMN, neighbours.alias("_outside"))
        .select(*keys, BLOCK_COLUMN, F.explode("_outside").alias("_match"))
        .filter("_match IS NOT NULL")
        .withColumn("_at", F.col("_match")[right_time])
    )
