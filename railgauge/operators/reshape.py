"""Helpers for unioning DataFrames and unpivoting columns into labelled rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values may be columns or literals.

    Selecting it after a global aggregation yields every report row, even for empty input.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def grouping_set_name(
    grouping_sets: Mapping[str, Iterable[str]], dimensions: list[str]
) -> Column:
    """Return the name of each row's grouping set in an aggregation over grouping sets of ``dimensions``."""

    def grouping_id(cols: Iterable[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in cols
        )

    return F.coalesce(
        *[
            F.when(F.grouping_id() == grouping_id(cols), name)
            for name, cols in grouping_sets.items()
        ]
    )
