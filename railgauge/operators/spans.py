"""Build pushdown filters from the timestamps present in a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.times import local_date

_MAX_SPANS = 64


def utc_year(time_col: str) -> Column:
    """Return the UTC year of a Unix timestamp, or 0 if it is null or far out of range."""
    return F.coalesce(F.year(local_date(time_col, "UTC")), F.lit(0))


def build_pruning_filter(df: DataFrame, time_col: str) -> tuple[list[int], Column]:
    """Return the years in ``df`` and a predicate on ``time_col`` matching nulls and each day's min-to-max range.

    Collects one row per calendar day. Above ``_MAX_SPANS`` days, ranges are merged across the shortest gaps.
    """
    # Timestamps too early or too late to convert to a date form two separate groups, so spans never overlap.
    day = F.struct(local_date(time_col, "UTC"), F.col(time_col) < 0)
    daily_stats = (
        df.groupBy(day)
        .agg(F.min(time_col), F.max(time_col), F.min(utc_year(time_col)))
        .collect()
    )
    spans = sorted(
        (start, end) for _, start, end, _ in daily_stats if start is not None
    )
    gaps = [
        (prev_span[1], next_span[0]) for prev_span, next_span in zip(spans, spans[1:])
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SPANS - 1]
    bounds = (
        sorted(
            [
                spans[0][0],
                spans[-1][1],
                *(bound for gap in widest_gaps for bound in gap),
            ]
        )
        if spans
        else []
    )
    predicates = [
        f"{time_col} BETWEEN {start} AND {end}"
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return sorted({year for *_, year in daily_stats}), F.expr(
        " OR ".join([f"{time_col} IS NULL", *predicates])
    )
