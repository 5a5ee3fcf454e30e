"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, column


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: ColumnOrName,
    all_columns_used: bool = False,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null is treated as a regular key value.

    ``order_by`` must be non-null, and tied rows must be exact duplicates. Partial aggregation means each
    input partition shuffles at most one row per key, even for hot keys.

    Each column is aggregated separately so the optimizer can prune unused columns at the scan. With
    ``all_columns_used``, a single struct is aggregated instead, which is twice as fast on wide rows.
    """
    value_cols = [f"`{name}`" for name in df.columns if name not in keys]
    grouped = df.withColumn(
        "_rank", column(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    ).groupBy(*keys)
    if all_columns_used:
        return grouped.agg(
            F.expr(f"min_by(struct({', '.join(value_cols)}), _rank) AS _row")
        ).select(*keys, "_row.*")
    return grouped.agg(
        *[F.expr(f"min_by({name}, _rank) AS {name}") for name in value_cols]
    )
