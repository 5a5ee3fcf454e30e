"""Window operators over long ordered series.

The network has few lines, so a window partitioned by line would process a line's entire history in one
task. These operators split each series into independently sorted blocks and exchange only the data
needed across block boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName, column
from railgauge.functions.times import floor_to_multiple
from railgauge.settings import DAY

BLOCK_COLUMN = "_block"


def replicate_to_blocks(
    rows: DataFrame, time_col: str, width: int, *, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign rows to blocks, replicating them to cover each block's lookback (``behind``) and lookahead (``ahead``)."""
    ts = F.col(time_col)
    blocks = F.sequence(
        floor_to_multiple(ts - ahead, width),
        floor_to_multiple(ts + behind, width),
        F.lit(width),
    )
    return rows.withColumn(BLOCK_COLUMN, F.explode(blocks))


def drop_block_replicas(rows: DataFrame, time_col: str, width: int) -> DataFrame:
    """Undo ``replicate_to_blocks``, keeping each row in its own block only."""
    return rows.filter(F.col(BLOCK_COLUMN) == floor_to_multiple(time_col, width)).drop(
        BLOCK_COLUMN
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    carry: Sequence[str] = (),
    width: int = DAY,
) -> DataFrame:
    """Add ``next_unix``, the timestamp of the key's next row, and ``next_<name>`` for each column in ``carry``.

    These are null unless the next row is within ``max_gap`` seconds. Timestamps must be unique per key.
    """
    window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(time_col)
    within_gap = F.lead(time_col).over(window) <= F.col(time_col) + max_gap
    source_cols = {"next_unix": time_col} | {f"next_{name}": name for name in carry}
    leads = {
        name: F.when(within_gap, F.lead(source).over(window))
        for name, source in source_cols.items()
    }
    return drop_block_replicas(
        replicate_to_blocks(rows, time_col, width, ahead=max_gap).withColumns(leads),
        time_col,
        width,
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: dict[str, tuple[ColumnOrName, int]],
) -> DataFrame:
    """For each ``name: (value, seconds)``, add the key's rolling sum of ``value`` over ``(time_col - seconds, time_col]``.

    Spark recomputes a sliding frame for every row. Subtracting two running totals gives the same integer
    result in constant time. Blocks span eight windows, so an eighth of the rows are shuffled twice.
    """
    lookback = max(seconds for _, seconds in sums.values())
    width = max(8 * lookback, DAY)
    window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(time_col)

    def running_total(value: ColumnOrName, offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    sum_cols = {
        name: running_total(value, 0) - running_total(value, -seconds)
        for name, (value, seconds) in sums.items()
    }
    return drop_block_replicas(
        replicate_to_blocks(rows, time_col, width, behind=lookback).withColumns(
            sum_cols
        ),
        time_col,
        width,
    )


def with_preceding(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: ColumnOrName,
    *,
    order: str,
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the sum, minimum or maximum of ``value`` over the key's preceding rows, or null if there are none.

    ``order`` must be non-null and unique per key, and ``block`` must be non-decreasing in ``order``. Only one
    aggregate per block is sorted across blocks. Each block then starts from a seed row holding the aggregate
    of all preceding blocks.
    """
    with_blocks = rows.withColumns({BLOCK_COLUMN: block, "_value": column(value)})

    def aggregate_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func("_value").over(window)

    block_totals = with_blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        agg_func("_value").alias("_value")
    )
    seeds = block_totals.withColumn("_value", aggregate_preceding(keys, BLOCK_COLUMN))
    return (
        with_blocks.unionByName(seeds, allowMissingColumns=True)
        .withColumn(name, aggregate_preceding([*keys, BLOCK_COLUMN], order))
        .filter(F.col(order).isNotNull())
        .drop(BLOCK_COLUMN, "_value")
    )
