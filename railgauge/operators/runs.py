"""Collapse a series into runs of consecutive rows (gaps and islands) without sorting an entire key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.functions.times import floor_to_multiple
from railgauge.settings import DAY

Measures = dict[str, Callable[[str], Column]]

_INSIDE_SCOPE = "_has_previous AND next_unix IS NOT NULL"


def set_union(name: str) -> Column:
    """Aggregate arrays of low-cardinality values into their distinct elements, as a ``collapse_runs`` measure."""
    return F.array_distinct(F.flatten(F.collect_set(name)))


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    state: Sequence[str] = (),
    max_gap: int | Column | None = None,
    starts: Column | None = None,
    measures: Measures | None = None,
    only: Column | None = None,
    width: int = DAY,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows. Timestamps must be non-null and unique per key.

    A new run starts when a ``state`` column changes, when the gap since the previous row exceeds that row's
    ``max_gap`` seconds, or when ``starts`` is true. ``measures`` maps columns to aggregate functions that can
    be reapplied to partial results, such as ``F.sum`` or ``F.max``. ``only`` is a non-null predicate on the
    state that selects the runs to return; rows of other runs are filtered out as early as possible.

    The result contains the keys, the state, ``start_unix``, ``end_unix``, ``length`` in rows, the measures,
    and ``next_unix``: the timestamp of the key's next row regardless of the gap, or null if there is none.

    Runs are first computed within blocks of ``width`` seconds. Only the first and last partial run of each
    block can cross a block boundary, so only those two are merged across blocks.
    """
    measures = measures or {}
    run_filter = F.lit(True) if only is None else only
    partial_runs = rows.select(
        *keys,
        *state,
        *measures,
        F.col(time).alias("start_unix"),
        F.col(time).alias("end_unix"),
        F.lit(None).cast("long").alias("next_unix"),
        F.lit(1).alias("length"),
        F.lit(max_gap).cast("long").alias("_max_gap"),
        (F.lit(False) if starts is None else starts).alias("_starts"),
        floor_to_multiple(time, width).alias("_scope"),
    )
    partial_runs = _merge_adjacent_runs(partial_runs, keys, state, measures, run_filter)
    partial_runs = partial_runs.withColumns(
        {
            "_scope": F.expr(f"IF({_INSIDE_SCOPE}, _scope, NULL)"),
            "_starts": F.expr("_starts OR _has_previous"),
        }
    )
    runs = _merge_adjacent_runs(partial_runs, keys, state, measures, run_filter)
    return runs.filter(run_filter).select(
        *keys, *state, "start_unix", "end_unix", "next_unix", "length", *measures
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    state: Sequence[str],
    measures: Measures,
    run_filter: Column,
) -> DataFrame:
    """Merge contiguous partial runs within each scope. The aggregation reuses the window's shuffle.

    Partial runs that fail ``run_filter`` are kept only at scope boundaries, where they prevent separate
    runs from being merged across scopes.
    """
    window = Window.partitionBy("_scope", *keys).orderBy("start_unix")
    gap = F.col("start_unix") - F.lag("end_unix").over(window)
    is_run_start = (
        gap.isNull()
        | ~run_filter
        | F.col("_starts")
        | (gap > F.lag("_max_gap").over(window))
    )
    for name in state:
        is_run_start |= ~F.col(name).eqNullSafe(F.lag(name).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boundary_cols = {
        "_break_unix": F.when(is_run_start, F.col("start_unix")),
        "_has_previous": gap.isNotNull(),
        "next_unix": F.coalesce("next_unix", F.lead("start_unix").over(window)),
    }
    return (
        partial_runs.withColumns(boundary_cols)
        .filter(run_filter | ~F.expr(_INSIDE_SCOPE))
        .withColumn("start_unix", F.max("_break_unix").over(cumulative_window))
        .groupBy(*keys, "_scope", "start_unix", *state)
        .agg(
            F.max("end_unix").alias("end_unix"),
            F.sum("length").alias("length"),
            *[
                F.min_by(name, "end_unix").alias(name)
                for name in ("_starts", "_has_previous")
            ],
            *[
                F.max_by(name, "end_unix").alias(name)
                for name in ("next_unix", "_max_gap")
            ],
            *[agg_func(name).alias(name) for name, agg_func in measures.items()],
        )
    )
