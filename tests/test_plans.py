"""Test physical plan properties that matter at scale. ``conftest`` checks the plans of intermediate results."""

import re

import pytest

from railgauge.catalog import QUERIES
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.lookup import filter_rows_after
from railgauge.session import session_setting
from railgauge.sources.inputs import read_table

REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_products_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        plan_of(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "panel_raining",
        "rolling_delay_rate",
        "weather_bucket_join",
        "snapshot_point_lookup",
    ],
)
def test_status_reports_prune_notice_and_unused_weather_columns(
    spark, sample_dir, plan_of, name
):
    schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(QUERIES[name](spark, sample_dir)))
    )
    assert "line:string" in schemas and not re.search("raw_text|extras|ozone", schemas)


def test_snapshot_deduplication_partially_aggregates_before_first_shuffle(
    spark, sample_dir, plan_of
):
    plan_details = plan_of(QUERIES["delay_hour_of_week"](spark, sample_dir)).split(
        "\n\n", 1
    )[1]
    assert plan_details.index("partial_min_by") < plan_details.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "line_daily_reliability",
        "rolling_delay_rate",
        "delay_episodes",
        "line_status_history",
    ],
)
def test_line_is_never_shuffled_to_single_partition(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    shuffle_keys = [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    line_shuffle_keys = [keys for keys in shuffle_keys if "line" in keys]
    assert line_shuffle_keys and all(
        keys & {"_block", "_scope", "local_date"} for keys in line_shuffle_keys
    )
    assert "SinglePartition" not in plan


def test_correlation_cells_avoid_low_cardinality_shuffle_keys(
    spark, sample_dir, plan_of
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = plan_of(QUERIES["weather_delay_correlation"](spark, sample_dir))
    cell_shuffle_keys = re.findall(
        r"Input .*\bx#.*\by#.*\nArguments: hashpartitioning\((.*)", plan
    )
    cell_shuffle_keys += re.findall(
        r"Input .*\by#.*\bx#.*\nArguments: hashpartitioning\((.*)", plan
    )
    assert cell_shuffle_keys and all(
        re.search(r"\bx#", keys) for keys in cell_shuffle_keys
    )


def test_broadcast_if_small_respects_row_limit(spark, plan_of):
    large_df = spark.range(10**9)
    small_df = spark.range(10**7).filter("id < 5")
    plans = [
        plan_of(large_df.join(broadcast_if_small(small_df, limit), "id"))
        for limit in (5, 4)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_cursor_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    pending_df = filter_rows_after(
        read_table(spark, sample_dir, "status_snapshots"), "timestamp_unix", 1000
    )
    assert "GreaterThan(timestamp_unix,1000)" in plan_of(pending_df)
