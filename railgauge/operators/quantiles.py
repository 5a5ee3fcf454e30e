"""Exact quantiles and ranks computed from histograms, so repeated values are counted rather than collected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName
from railgauge.operators.sequences import with_preceding
from railgauge.session import materialize


def describe_durations(
    df: DataFrame,
    keys: Sequence[str],
    duration_col: str,
    percents: Sequence[int] = (),
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``max``, ``median`` and requested ``p<N>`` percentiles of durations per key.

    ``median`` averages the two middle values when the count is even. ``p<N>`` is the smallest duration with
    at least N percent of values at or below it. Durations are whole seconds, so each key's histogram stays
    small regardless of row count, and only the histogram is sorted.
    """
    histogram = df.groupBy(*keys, duration_col).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("_rows")
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum("_rows").over(window.orderBy(duration_col)),
            "_all": F.sum("_rows").over(window),
        }
    )

    def min_duration_where(condition: str) -> Column:
        return F.min(F.when(F.expr(condition), F.col(duration_col)))

    return cumulative.groupBy(*keys).agg(
        F.sum("_rows").alias("count"),
        (
            F.sum(F.col(duration_col).cast("double") * F.col("_rows")) / F.sum("_rows")
        ).alias("mean"),
        F.max(duration_col).alias("max"),
        (
            (
                min_duration_where("2 * _up_to >= _all")
                + min_duration_where("2 * _up_to > _all")
            )
            / 2
        ).alias("median"),
        *[
            min_duration_where(f"100 * _up_to >= {percent} * _all").alias(f"p{percent}")
            for percent in percents
        ],
    )


def compute_mean_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str, rank_col: str
) -> DataFrame:
    """Return one row per key and distinct non-null ``value_col`` with its 1-based rank. Ties get their mean rank.

    Values are ranked in log-scale blocks to handle measures of any magnitude.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("_rows"))
    block = F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * 1024)
    cumulative = with_preceding(
        histogram, "_below", F.sum, "_rows", order=value_col, block=block, keys=keys
    )
    return cumulative.select(
        *keys,
        value_col,
        F.expr("coalesce(_below, 0) + (_rows + 1) / 2").alias(rank_col),
    )


def find_last_quantile_start(
    df: DataFrame, order_by: Sequence[str], num_quantiles: int
) -> Row | None:
    """Return the sort key at which the last ``count // num_quantiles`` rows start, or None if there are none.

    ``order_by`` must have no ties. The sort keys are range-partitioned and numbered within each partition.
    Per-partition counts then locate the first row of the last quantile, and only that row is fetched.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sort_keys = materialize(
        df.select(*order_by).orderBy(*order_by).withColumns(position_cols)
    )
    partitions = (
        sort_keys.groupBy("_partition")
        .agg(F.max("_id").alias("last_id"), F.count("*").alias("size"))
        .collect()
    )
    remaining = sum(partition.size for partition in partitions) // num_quantiles
    for partition in sorted(partitions, reverse=True):
        if 0 < remaining <= partition.size:
            return (
                sort_keys.filter(F.col("_id") == partition.last_id - remaining + 1)
                .select(*order_by)
                .first()
            )
        remaining -= partition.size
    return None
