"""Broadcast, salted, null-safe and interval joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, column
from railgauge.functions.times import floor_to_multiple

SALT_COLUMN = "_salt"
NUM_SALT_BUCKETS = 1024


def compute_salt(spread_by: ColumnOrName) -> Column:
    """Hash ``spread_by`` into one of ``NUM_SALT_BUCKETS`` salts. Hashing keeps task retries deterministic."""
    return F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` with at most ``max_rows`` rows. Larger inputs use a shuffle join.

    Without the hint, Spark only learns the size of an intermediate result after shuffling the other side.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: ColumnOrName
) -> DataFrame:
    """Left join an arbitrarily skewed ``df`` to a ``lookup`` table that may also be large.

    ``df`` is salted by a hash of ``spread_by``. Each lookup row is replicated only to the salts present
    for its key, which avoids needless replication of rare keys.
    """
    salted = df.withColumn(SALT_COLUMN, compute_salt(spread_by))
    replicated = salted.select(key, SALT_COLUMN).distinct().join(lookup, key)
    return salted.join(replicated, [key, SALT_COLUMN], "left").drop(SALT_COLUMN)


def salted_fan_out_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: ColumnOrName
) -> DataFrame:
    """Left join to an arbitrarily skewed ``right`` side, which adaptive query execution cannot split.

    ``right`` is salted by a hash of ``spread_by``, and each left row is replicated to the salts present for its key.
    """
    salted = right.withColumn(SALT_COLUMN, compute_salt(spread_by))
    replicated = left.join(salted.select(key, SALT_COLUMN).distinct(), key, "left")
    return replicated.join(salted, [key, SALT_COLUMN], "left").drop(SALT_COLUMN)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    time_col: str,
    *,
    width: int,
    keys: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Join each interval to the points with the same key and ``time_col`` between ``start`` and ``end`` inclusive.

    Intervals are split into blocks of ``width`` seconds, which makes this an equi-join and distributes long
    intervals across tasks. With ``keep_empty``, each unmatched block yields one row with null point columns.
    """
    start, end = column(start), column(end)
    blocks = F.sequence(
        floor_to_multiple(start, width), floor_to_multiple(end, width), F.lit(width)
    )
    aliases = {key: f"_point_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    conditions += [
        F.col("_block") == floor_to_multiple(time_col, width),
        F.col(time_col).between(start, end),
    ]
    return (
        intervals.withColumn("_block", F.explode(blocks))
        .join(
            points.withColumnsRenamed(aliases),
            conditions,
            "left" if keep_empty else "inner",
        )
        .drop("_block", *aliases.values())
    )
