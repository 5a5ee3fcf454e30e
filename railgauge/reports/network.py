"""Reports on delay co-occurrence and propagation across lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.functions.times import floor_to_multiple
from railgauge.operators.graph import connected_components, pagerank
from railgauge.operators.joins import interval_join, salted_lookup_join
from railgauge.operators.runs import collapse_runs, set_union
from railgauge.operators.sequences import with_preceding
from railgauge.plans.episodes import find_delayed_runs, build_episodes
from railgauge.plans.readings import load_readings
from railgauge.session import materialize
from railgauge.settings import DAY, HOUR, MAX_GAP_SECONDS


def compute_delay_cooccurrence(readings: DataFrame) -> DataFrame:
    """Compute delay co-occurrence for each pair of lines, over the timestamps at which both have a reading.

    Boards repeat a limited number of delay patterns, so the patterns are counted first. Pairs are then
    generated once per pattern, which is cheap because the network has few lines.
    """
    pattern = F.sort_array(F.collect_list(F.struct("line", "delay")))
    pattern_counts = (
        readings.groupBy("timestamp_unix")
        .agg(pattern.alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    exploded = pattern_counts.select("*", F.posexplode("pattern").alias("index", "a"))
    pairs = exploded.withColumn(
        "b", F.explode(F.slice("pattern", F.col("index") + 2, F.size("pattern")))
    )
    pair_counts = pairs.groupBy(
        F.col("a.line").alias("line_a"), F.col("b.line").alias("line_b")
    ).agg(
        F.sum("count").alias("shared_times"),
        F.expr("sum(count * a.delay) AS a_delayed"),
        F.expr("sum(count * b.delay) AS b_delayed"),
        F.expr("sum(count * a.delay * b.delay) AS both_delayed"),
    )
    return pair_counts.selectExpr(
        "*",
        "try_divide(both_delayed, a_delayed + b_delayed - both_delayed) AS jaccard",
        "try_divide(double(both_delayed) * shared_times, double(a_delayed) * b_delayed) AS lift",
    )


def find_severe_periods(readings: DataFrame, min_lines: int = 4) -> DataFrame:
    """Find contiguous periods in which at least ``min_lines`` lines were delayed at every feed timestamp."""
    delayed_lines = F.sort_array(
        F.collect_list(F.when(F.col("delay") == 1, F.col("line")))
    )
    by_timestamp = readings.groupBy("timestamp_unix").agg(delayed_lines.alias("lines"))
    peak_key = F.struct(
        F.size("lines").alias("lines"), (-F.col("timestamp_unix")).alias("earliness")
    )
    flagged = by_timestamp.withColumns(
        {"severe": F.size("lines") >= min_lines, "peak": peak_key}
    )
    options = {
        "max_gap": MAX_GAP_SECONDS,
        "measures": {"peak": F.max, "lines": set_union},
        "only": F.col("severe"),
    }
    return collapse_runs(
        flagged, [], "timestamp_unix", state=["severe"], **options
    ).selectExpr(
        "start_unix",
        "end_unix",
        "length AS feed_times",
        "peak.lines AS peak_lines",
        "-peak.earliness AS peak_unix",
        "size(lines) AS lines_hit",
    )


def group_episodes_into_incidents(
    readings: DataFrame, tolerance_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return each episode with the origin and size of its incident.

    Two episodes are linked if they share a notice and are at most ``tolerance_seconds`` apart. An
    incident is a connected component of the resulting graph, and its origin is its earliest episode.
    """
    notice_runs = materialize(
        find_delayed_runs(readings, ["raw_text"]).withColumnRenamed(
            "end_unix", "last_unix"
        )
    )
    # An episode is a sequence of adjacent notice runs, each starting at the reading after the previous run ends.
    max_gap = F.expr(
        f"IF(next_unix - last_unix <= {MAX_GAP_SECONDS}, next_unix - start_unix, 0)"
    )
    merged_runs = collapse_runs(
        notice_runs,
        ["line"],
        "start_unix",
        max_gap=max_gap,
        measures={"last_unix": F.max},
    )
    episodes = materialize(
        merged_runs.selectExpr(
            "line", "start_unix", "last_unix AS end_unix", "(start_unix, line) AS node"
        )
    )
    notice_starts = notice_runs.selectExpr(
        "line", "start_unix AS shown_unix", "raw_text AS notice"
    ).dropna()
    notices = interval_join(
        episodes,
        notice_starts,
        "start_unix",
        "end_unix",
        "shown_unix",
        keys=["line"],
        width=HOUR,
    )

    components = connected_components(_build_overlap_edges(notices, tolerance_seconds))
    members = episodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    incident_sizes = members.groupBy("root").agg(
        F.count("*").alias("incident_episodes"),
        F.count_distinct("line").cast("int").alias("incident_lines"),
    )
    return salted_lookup_join(
        members, incident_sizes, "root", spread_by="node"
    ).selectExpr(
        "line",
        "start_unix",
        "root.line AS origin_line",
        "root.start_unix AS origin_start_unix",
        "incident_episodes",
        "incident_lines",
    )


def _build_overlap_edges(notices: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Build a sparse edge list connecting overlapping episodes that share a notice, without generating all pairs.

    In start order, an episode that overlaps any earlier one also overlaps the one with the latest end time.
    That running maximum is partitioned by day, so a boilerplate notice does not skew a single task.
    """
    episode_notices = notices.select("notice", "node", "end_unix").distinct()
    padded_end = F.struct(
        (F.col("end_unix") + tolerance_seconds).alias("reach"), "node"
    )
    day = floor_to_multiple("node.start_unix", DAY)
    with_running_max = with_preceding(
        episode_notices,
        "furthest",
        F.max,
        padded_end,
        order="node",
        block=day,
        keys=["notice"],
    )
    return with_running_max.filter("node.start_unix <= furthest.reach").selectExpr(
        "node AS source", "furthest.node AS target"
    )


def rank_lines_by_delay_propagation(
    readings: DataFrame, within_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Rank lines by how often their delays shortly precede delays on other lines, directly or transitively.

    Each episode that starts within ``within_seconds`` after one on another line adds 1 to the follower-to-leader
    edge weight. ``led`` and ``followed`` are the weighted in-degree and out-degree, and ``score`` is the PageRank.
    """
    episode_starts = materialize(build_episodes(readings).select("line", "start_unix"))
    leaders = episode_starts.selectExpr("line AS target", "start_unix AS lead_unix")
    followers = episode_starts.withColumnRenamed("line", "source")
    bounds = F.col("lead_unix") + 1, F.col("lead_unix") + within_seconds
    joined = interval_join(
        leaders, followers, *bounds, "start_unix", width=within_seconds, keep_empty=True
    )
    is_different_line = F.col("source") != F.col("target")
    edges = materialize(
        joined.groupBy("source", "target").agg(
            F.count_if(is_different_line).alias("weight")
        )
    )

    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (node, led, followed)"
    ).dropna()
    nodes = endpoints.groupBy("node").agg(
        total("led").alias("led"), total("followed").alias("followed")
    )
    return nodes.join(
        pagerank(nodes, edges.filter("weight > 0")), "node"
    ).withColumnRenamed("node", "line")


def line_codelay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which lines tend to be delayed at the same time, by Jaccard index and lift."""
    return compute_delay_cooccurrence(load_readings(spark, data_dir))


def network_wide_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which four or more lines were delayed at once."""
    return find_severe_periods(load_readings(spark, data_dir))


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster delay episodes across all lines into incidents connected by shared notices."""
    return group_episodes_into_incidents(load_readings(spark, data_dir))


def delay_spread_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lines by how often their delays precede delays on other lines."""
    return rank_lines_by_delay_propagation(load_readings(spark, data_dir))
