"""Compare generic operators with brute-force results. Blocks are tiny so nearly every case crosses a boundary."""

import random
import statistics
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from railgauge.functions.times import floor_to_multiple
from railgauge.operators.asof import asof_join
from railgauge.operators.dedupe import first_per_key
from railgauge.operators.graph import connected_components, pagerank
from railgauge.operators.joins import (
    salted_fan_out_join,
    interval_join,
    salted_lookup_join,
)
from railgauge.operators.quantiles import (
    describe_durations,
    compute_mean_ranks,
    find_last_quantile_start,
)
from railgauge.operators.runs import collapse_runs
from railgauge.operators.sequences import with_next, with_preceding, with_trailing_sums
from tests.support import assert_same_rows, make_df, to_tuples

SERIES_SCHEMA = "key STRING, time BIGINT, value INT"


def generate_series(seed, keys="ab", size=60, span=150, values=(0, 1, 1, 1, None)):
    rng = random.Random(seed)
    return [
        (key, time, rng.choice(values))
        for key in keys
        for time in sorted(rng.sample(range(-span, span), size))
    ]


def test_first_per_key_keeps_entire_first_row(spark):
    df = make_df(
        spark, SERIES_SCHEMA, [("a", 2, 7), ("a", 1, None), (None, 5, 1), (None, 4, 2)]
    )
    assert_same_rows(first_per_key(df, ["key"], "time"), [("a", 1, None), (None, 4, 2)])


@pytest.mark.parametrize("width", [3, 10, 1000])
def test_with_next_respects_max_gap(spark, width):
    rows = generate_series(1)
    expected = [
        (
            *row,
            *(
                next_row[1:]
                if next_row[0] == row[0] and next_row[1] - row[1] <= 5
                else (None, None)
            ),
        )
        for row, next_row in zip(rows, [*rows[1:], (None,)])
    ]
    assert_same_rows(
        with_next(
            make_df(spark, SERIES_SCHEMA, rows), ["key"], "time", 5, ["value"], width
        ),
        expected,
    )


def test_trailing_sums_exclude_lower_bound(spark):
    rows = [
        (key, time * 3600, value)
        for key, time, value in generate_series(2, size=150, values=(0, 1, 2))
    ]
    expected = [
        (
            *row,
            sum(v for k, t, v in rows if k == row[0] and row[1] - 7200 < t <= row[1]),
        )
        for row in rows
    ]
    assert_same_rows(
        with_trailing_sums(
            make_df(spark, SERIES_SCHEMA, rows),
            ["key"],
            "time",
            {"sum": ("value", 7200)},
        ),
        expected,
    )


def test_preceding_max_propagates_across_blocks(spark):
    rows = generate_series(3, values=range(1000))
    expected = [
        (*row, max((v for k, t, v in rows if k == row[0] and t < row[1]), default=None))
        for row in rows
    ]
    options = {"order": "time", "block": floor_to_multiple("time", 7), "keys": ["key"]}
    assert_same_rows(
        with_preceding(
            make_df(spark, SERIES_SCHEMA, rows), "best", F.max, "value", **options
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("width", "max_gap"), [(1, None), (8, 6), (25, None), (25, 9), (1000, 4)]
)
def test_runs_are_merged_across_blocks(spark, width, max_gap):
    rows, expected_runs = generate_series(4), []
    for key, time, value in rows:
        last_run = (
            expected_runs[-1] if expected_runs and expected_runs[-1][0] == key else None
        )
        if (
            last_run
            and last_run[1] == value
            and time - last_run[3] <= (max_gap or 1e9)
            and time % 13
        ):
            last_run[3], last_run[5] = time, last_run[5] + 1
            continue
        if last_run:
            last_run[4] = time
        expected_runs.append([key, value, time, time, None, 1])
    options = {
        "state": ["value"],
        "max_gap": max_gap,
        "starts": F.col("time") % 13 == 0,
        "width": width,
    }
    assert_same_rows(
        collapse_runs(make_df(spark, SERIES_SCHEMA, rows), ["key"], "time", **options),
        expected_runs,
    )


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
@pytest.mark.parametrize(
    ("strict", "tolerance", "spread_by"),
    [(False, None, "id"), (True, None, None), (False, 12, None)],
)
def test_asof_join_matches_closest_row(spark, direction, strict, tolerance, spread_by):
    right = generate_series(5, size=12, span=80) + [("a", None, 9), (None, 0, 9)]
    probes = [
        (key, time)
        for key in ("a", "b", "c", None)
        for time in (*range(-120, 120), None)
    ] + [("a", 3)] * 300
    left = [(*probe, row_id) for row_id, probe in enumerate(probes)]

    def find_closest(key, time):
        gaps = [
            (t - time, v) for k, t, v in right if None not in (k, t, time) and k == key
        ]
        matches_direction = {
            "backward": lambda gap: gap <= 0,
            "forward": lambda gap: gap >= 0,
            "nearest": lambda gap: True,
        }[direction]
        candidates = [
            (abs(gap), time + gap, v)
            for gap, v in gaps
            if matches_direction(gap) and strict <= abs(gap) <= (tolerance or 1e9)
        ]
        return min(candidates)[1:] if candidates else (None, None)

    options = {
        "keys": ["key"],
        "strict": strict,
        "tolerance": tolerance,
        "spread_by": spread_by,
        "width": 10,
    }
    joined_df = asof_join(
        make_df(spark, "key STRING, at BIGINT, id INT", left),
        make_df(spark, SERIES_SCHEMA, right),
        "at",
        "time",
        direction,
        **options,
    )
    assert_same_rows(
        joined_df.select("key", "at", "id", "time", "value"),
        [(*row, *find_closest(*row[:2])) for row in left],
    )


def test_salted_joins_match_left_join(spark):
    skewed_df = make_df(
        spark,
        "key INT, id INT",
        [(key, row_id) for row_id, key in enumerate([1] * 200 + [2, 3, None])],
    )
    lookup_df = make_df(
        spark,
        "key INT, label STRING",
        [(1, "x"), (1, "y"), (2, "z"), (4, "alone"), (None, "null")],
    )
    assert_same_rows(
        salted_lookup_join(skewed_df, lookup_df, "key", spread_by="id"),
        skewed_df.join(lookup_df, "key", "left"),
    )
    assert_same_rows(
        salted_fan_out_join(lookup_df, skewed_df, "key", spread_by="id"),
        lookup_df.join(skewed_df, "key", "left"),
    )


def test_interval_join_bounds_are_inclusive(spark):
    points = generate_series(6, size=150)
    intervals = [("a", -40, 33), ("a", 0, 0), ("b", 10, 19), ("c", 0, 99)]
    joined_df = interval_join(
        make_df(spark, "key STRING, low BIGINT, high BIGINT", intervals),
        make_df(spark, SERIES_SCHEMA, points),
        "low",
        "high",
        "time",
        keys=["key"],
        width=10,
    )
    assert_same_rows(
        joined_df,
        [
            (key, low, high, t, v)
            for key, low, high in intervals
            for k, t, v in points
            if k == key and low <= t <= high
        ],
    )


def test_duration_statistics_are_exact(spark):
    rows = (
        generate_series(7, size=10, values=range(6))
        + generate_series(8, "c", size=7, values=range(100))
        + [("d", 0, 4)]
    )
    expected = []
    for key, group in groupby(rows, lambda row: row[0]):
        values = sorted(value for _, _, value in group)
        p90 = next(
            value
            for rank, value in enumerate(values, 1)
            if 10 * rank >= 9 * len(values)
        )
        expected.append(
            (
                key,
                len(values),
                statistics.fmean(values),
                values[-1],
                float(statistics.median(values)),
                p90,
            )
        )
    assert_same_rows(
        describe_durations(make_df(spark, SERIES_SCHEMA, rows), ["key"], "value", [90]),
        expected,
    )


def test_tied_values_share_mean_rank(spark):
    df = make_df(
        spark,
        "x DOUBLE, weight INT",
        [(-1e300, 1), (0.0, 2), (-0.0, 1), (1e-9, 1), (5.0, 2)],
    )
    assert dict(to_tuples(compute_mean_ranks(df, [], "x", "weight", "rank"))) == {
        -1e300: 1,
        0: 3,
        1e-9: 5,
        5: 6.5,
    }


@pytest.mark.parametrize("size", [0, 4, 5, 103])
def test_last_quantile_start_is_exact(spark, size):
    rows = sorted((index // 7, f"name {index}") for index in range(size))
    df = make_df(spark, "time INT, name STRING", rows).repartition(3)
    assert find_last_quantile_start(df, ["time", "name"], 5) == (
        rows[-(size // 5)] if size >= 5 else None
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(9).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(10, 90)],
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    expected = (
        [(node, 100) for node in range(101, 140)]
        + [(node, 10) for node in range(11, 90)]
        + [(2, 1)]
    )
    assert_same_rows(
        connected_components(make_df(spark, "source INT, target INT", edges)), expected
    )


@pytest.mark.parametrize("size", [14, 320])
def test_pagerank_matches_stationary_distribution(spark, size):
    rng = np.random.default_rng(size)
    weights = rng.integers(1, 9, (size, size)) * (rng.random((size, size)) < 3 / size)
    # A closed two-node cycle is the worst case for convergence. The third node is dangling (no outgoing edges).
    weights[:3] = 0
    weights[0, 1] = weights[1, 0] = 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * weights / np.maximum(out_weights, 1) + 0.15 / size,
        1 / size,
    )
    edges = [
        (*endpoints, int(weights[*endpoints]))
        for endpoints in np.argwhere(weights).tolist()
    ]
    graph = make_df(spark, "node INT", zip(range(size))), make_df(
        spark, "source INT, target INT, weight INT", edges
    )
    scores = dict(to_tuples(pagerank(*graph)))
    assert [scores[node] for node in range(size)] == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 400)[0], abs=1e-11
    )
