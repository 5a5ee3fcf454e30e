"""Record lookups by time or by value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.operators.dedupe import first_per_key
from railgauge.operators.joins import null_safe_join


def filter_rows_after(df: DataFrame, field: str, lower_bound: int | None) -> DataFrame:
    """Return the rows where ``field`` is strictly greater than ``lower_bound``, or all rows if the bound is None.

    The bound is a literal, so predicate pushdown can skip row groups that fall entirely below it.
    """
    return df if lower_bound is None else df.filter(F.col(field) > lower_bound)


def get_latest_row(df: DataFrame, field: str, *tie_breakers: str) -> DataFrame:
    """Return the row with the highest non-null ``field``, if any. Each partition emits only its top row."""
    return (
        df.filter(F.col(field).isNotNull())
        .orderBy(F.desc(field), *tie_breakers)
        .limit(1)
    )


def lookup_first_match(
    df: DataFrame, lookup: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Left join ``df`` on ``key`` to the first matching ``lookup`` row by ``order_by``.

    The join is null-safe. Unmatched rows are kept, with nulls in the lookup columns.
    """
    return null_safe_join(df, first_per_key(lookup, [key], order_by), [key], "left")
