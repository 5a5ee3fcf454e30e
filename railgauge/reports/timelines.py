"""Reports on line status over time: episodes, history, transitions and forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.functions.notices import extract_work_items
from railgauge.functions.status import OTHER_CAUSE, STATES
from railgauge.operators.quantiles import describe_durations
from railgauge.operators.runs import collapse_runs
from railgauge.operators.sequences import with_next
from railgauge.plans.episodes import CAUSE_MEASURES, build_episodes, count_transitions
from railgauge.plans.readings import load_readings
from railgauge.settings import (
    CAUSE_KEYWORDS,
    DELAYS,
    GOOD_SERVICE,
    MAX_GAP_SECONDS,
    MINUTE,
    PLANNED_WORK,
)


def compute_durations_by_cause(readings: DataFrame) -> DataFrame:
    """Summarize episode durations by cause. An episode counts toward each of its causes, or ``other`` if none."""
    by_cause = _explode_episodes_by_cause(readings)
    return describe_durations(
        by_cause, ["cause"], "duration_seconds", percents=(50, 90)
    ).selectExpr(
        "cause",
        "count AS episodes",
        "mean AS mean_seconds",
        "p50 AS median_seconds",
        "p90 AS p90_seconds",
        "max AS max_seconds",
    )


def estimate_survival_by_cause(readings: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of delay durations for each cause.

    An episode interrupted by an outage is right-censored: it stays ``at_risk`` until the outage but never
    counts as ``ended``. Treating it as complete would underestimate its duration.

    The curve is estimated in seconds and reported for each minute in which episodes ended or were censored
    (``lost``). Each row has the survival probability at the end of that minute and the number at risk at its start.
    """
    by_duration = _explode_episodes_by_cause(readings).groupBy(
        "cause", F.col("duration_seconds").alias("seconds")
    )
    counts = by_duration.agg(
        F.count_if("end_seen").alias("ended"),
        F.count_if(~F.col("end_seen")).alias("lost"),
    )
    asc_window, desc_window = (
        Window.partitionBy("cause").orderBy(sort_fn("seconds"))
        for sort_fn in (F.asc, F.desc)
    )
    risk_sets = counts.withColumn(
        "at_risk", F.sum(F.col("ended") + F.col("lost")).over(desc_window)
    )
    curve = risk_sets.withColumn(
        "still_delayed", F.product(F.expr("1 - ended / at_risk")).over(asc_window)
    )
    minute_aggs = {
        "ended": F.sum,
        "lost": F.sum,
        "at_risk": F.max,
        "still_delayed": F.min,
    }
    minutes = F.ceil(F.col("seconds") / MINUTE).alias("minutes")
    return curve.groupBy("cause", minutes).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in minute_aggs.items()]
    )


def _explode_episodes_by_cause(readings: DataFrame) -> DataFrame:
    causes = F.array_compact(
        F.array(*[F.when(F.col(cause) == 1, cause) for cause in CAUSE_KEYWORDS])
    )
    return (
        build_episodes(readings, CAUSE_MEASURES)
        .withColumn("cause", F.explode_outer(causes))
        .fillna({"cause": OTHER_CAUSE})
    )


def build_status_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line's status and notice. Outages do not start a new version.

    Each version is valid until the next begins, so a line's intervals have no overlaps or gaps.
    """
    return collapse_runs(
        readings, ["line"], "timestamp_unix", state=["status", "raw_text"]
    ).selectExpr(
        "line",
        "start_unix AS valid_from_unix",
        "next_unix AS valid_to_unix",
        "end_unix AS last_seen_unix",
        "status",
        "raw_text",
        "length AS readings",
    )


def build_planned_work_calendar(readings: DataFrame) -> DataFrame:
    """Return one row per continuous period in which a line's planned-work notice listed a work item.

    A run continues only if the line's next reading also lists the item, so ``max_gap`` is the time to that reading.
    """
    work_items = F.when(
        F.col("status") == PLANNED_WORK, extract_work_items("raw_text")
    ).alias("works")
    with_next_time = with_next(
        readings.select("line", "timestamp_unix", work_items),
        ["line"],
        "timestamp_unix",
        MAX_GAP_SECONDS,
    )
    exploded = with_next_time.withColumn("work_text", F.explode("works")).filter(
        "work_text IS NOT NULL"
    )
    gap_to_next = F.coalesce(F.col("next_unix") - F.col("timestamp_unix"), F.lit(0))
    runs = collapse_runs(
        exploded, ["line", "work_text"], "timestamp_unix", max_gap=gap_to_next
    )
    return runs.selectExpr(
        "line", "work_text", "start_unix", "end_unix", "length AS readings"
    )


def compute_transition_probabilities(readings: DataFrame) -> DataFrame:
    """Compute each line's state transition counts and probabilities, conditional on the source state."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("line", "from_state"))
    transitions = count_transitions(readings).filter("to_state IS NOT NULL")
    return transitions.withColumn("probability", F.col("transitions") / outgoing_total)


def forecast_markov_states(
    readings: DataFrame, horizons: Sequence[int] = (10, 20, 40)
) -> DataFrame:
    """Forecast delay and good-service probabilities from each observed state, ``horizons`` polls ahead.

    Each line is a Markov chain over the five ``STATES``. A state with no outgoing transitions is absorbing.
    """
    states = F.lit(list(STATES))

    def one_hot_encode(state: Column) -> Column:
        return F.transform(
            states, lambda candidate: (candidate == state).cast("double")
        )

    def sum_transitions(source: Column, target: Column | None = None) -> Column:
        def get_matching_count(entry: Column) -> Column:
            matches_target = (
                entry["to_state"].isNotNull()
                if target is None
                else entry["to_state"] == target
            )
            return F.when(
                (entry["from_state"] == source) & matches_target, entry["transitions"]
            ).otherwise(0)

        return F.aggregate(
            "moves", F.lit(0.0), lambda acc, entry: acc + get_matching_count(entry)
        )

    def build_matrix_row(source: Column) -> Column:
        row_probs = F.transform(
            states,
            lambda target: sum_transitions(source, target) / sum_transitions(source),
        )
        return F.when(sum_transitions(source) > 0, row_probs).otherwise(
            one_hot_encode(source)
        )

    def advance_chain(probs: Column, _: Column) -> Column:
        weighted_rows = F.zip_with(
            probs,
            "matrix",
            lambda weight, row: F.transform(row, lambda prob: weight * prob),
        )
        zeros = F.array_repeat(F.lit(0.0), len(STATES))
        return F.aggregate(
            weighted_rows,
            zeros,
            lambda acc, row: F.zip_with(acc, row, lambda x, y: x + y),
        )

    counts = count_transitions(readings)
    chains = counts.groupBy("line").agg(
        F.collect_list(F.struct("from_state", "to_state", "transitions")).alias("moves")
    )
    state_probs = F.aggregate(
        F.array_repeat(F.lit(0), "polls_ahead"),
        one_hot_encode(F.col("from_state")),
        advance_chain,
    )
    forecast = (
        chains.withColumn("matrix", F.transform(states, build_matrix_row))
        .withColumn("from_state", F.explode(F.array_distinct("moves.from_state")))
        .withColumn("polls_ahead", F.explode(F.lit(list(horizons))))
        .withColumn("chances", state_probs)
    )
    return forecast.select(
        "line",
        "from_state",
        "polls_ahead",
        F.col("chances")[STATES.index(DELAYS)].alias("delayed_probability"),
        F.col("chances")[STATES.index(GOOD_SERVICE)].alias("good_probability"),
    )


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delay episode's start, end, causes and whether its end was observed."""
    episodes = build_episodes(load_readings(spark, data_dir), CAUSE_MEASURES)
    return episodes.select(
        "line", "start_unix", "end_unix", "readings", *CAUSE_KEYWORDS, "end_seen"
    )


def episode_duration_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, mean, median, 90th percentile and maximum of delay durations for each cause."""
    return compute_durations_by_cause(load_readings(spark, data_dir))


def delay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay survival curve by cause and elapsed minutes, accounting for censored episodes."""
    return estimate_survival_by_cause(load_readings(spark, data_dir))


def line_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse polls into a history of each line's status and notice, with validity intervals."""
    return build_status_history(load_readings(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's state transition frequencies between consecutive polls."""
    return compute_transition_probabilities(load_readings(spark, data_dir))


def status_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's probability of delays and of good service 15, 30 and 60 minutes after each state."""
    return forecast_markov_states(load_readings(spark, data_dir))


def planned_work_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods during which each planned work item was posted on each line."""
    return build_planned_work_calendar(load_readings(spark, data_dir))
