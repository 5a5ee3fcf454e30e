"""Reports on the effect of rain on train delays.

Unlike the dashboard, these reports exclude readings with no weather data instead of treating them as dry.
Reports that group by local time require readings built with ``calendar=True``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.operators.joins import broadcast_if_small, interval_join
from railgauge.operators.runs import collapse_runs
from railgauge.operators.sequences import with_preceding
from railgauge.plans.readings import load_readings
from railgauge.plans.weather import (
    load_weather_readings,
    weather_series,
    join_earliest_weather,
)
from railgauge.session import materialize
from railgauge.settings import HOUR, MAX_GAP_SECONDS, MINUTE
from railgauge.sources.inputs import read_table

_CONTINGENCY_COLUMNS = ("rainy_readings", "rainy_delays", "dry_readings", "dry_delays")


def compute_risk_ratio_by_line(readings: DataFrame) -> DataFrame:
    """Compute each line's rainy-to-dry delay risk ratio and Pearson's chi-square statistic."""
    rainy, rainy_delays, dry, dry_delays = (
        F.col(name).cast("double") for name in _CONTINGENCY_COLUMNS
    )
    delays = rainy_delays + dry_delays
    n_readings = rainy + dry
    cross_diff = rainy_delays * dry - dry_delays * rainy
    statistics = {
        "risk_ratio": F.try_divide(rainy_delays * dry, rainy * dry_delays),
        "chi_square": F.try_divide(
            n_readings * cross_diff * cross_diff,
            rainy * dry * delays * (n_readings - delays),
        ),
    }
    return (
        readings.groupBy("line")
        .agg(*_build_contingency_aggregates())
        .withColumns(statistics)
    )


def compute_adjusted_risk_ratio(readings: DataFrame) -> DataFrame:
    """Compute the rainy-to-dry Mantel-Haenszel risk ratio for delays, service changes and either outcome.

    Readings are stratified by line, local hour and weekend flag to control for confounding. Only strata
    with both rainy and dry readings are included.
    """
    events = {"delay": F.col("delay"), "service_change": F.col("service_change")}
    events["either"] = F.greatest(*events.values())
    contingency_tables = [
        F.struct(*_build_contingency_aggregates(event)).alias(name)
        for name, event in events.items()
    ]
    strata = readings.groupBy("line", "local_hour", "weekend").agg(*contingency_tables)

    def pool_strata(outcome: str) -> Column:
        rainy, rainy_events, dry, dry_events = (
            F.col(outcome)[name] for name in _CONTINGENCY_COLUMNS
        )
        size = rainy + dry
        return F.struct(
            F.lit(outcome).alias("outcome"),
            F.count("*").alias("strata"),
            total(rainy_events).alias("rainy_events"),
            total(dry_events).alias("dry_events"),
            F.try_divide(
                F.sum(rainy_events * (dry / size)), F.sum(dry_events * (rainy / size))
            ).alias("risk_ratio"),
        )

    eligible_strata = strata.filter(
        "delay.rainy_readings > 0 AND delay.dry_readings > 0"
    )
    return eligible_strata.agg(
        F.array(*map(pool_strata, events)).alias("outcomes")
    ).select(F.inline("outcomes"))


def compute_lagged_rain_effect(
    readings: DataFrame,
    observations: DataFrame,
    lag_minutes: Sequence[int] = (0, 10, 30, 60, 120, 180),
) -> DataFrame:
    """Compute rainy and dry delay rates using lagged weather, with one row per lag in ``lag_minutes``."""
    lagged = _aggregate_by_feed_time(readings).withColumn(
        "lag", F.explode(F.lit(list(lag_minutes)))
    )
    matched = join_earliest_weather(
        lagged, observations, F.col("timestamp_unix") - F.col("lag") * MINUTE, "inner"
    )
    all_lags = readings.sparkSession.range(1).select(
        F.explode(F.lit(list(lag_minutes))).alias("lag")
    )
    padded = matched.select("lag", "raining", "readings", "delays").unionByName(
        all_lags, allowMissingColumns=True
    )
    counts_by_lag = padded.groupBy("lag").agg(
        *_build_contingency_aggregates(F.col("delays"), F.col("readings"))
    )
    return counts_by_lag.selectExpr(
        "lag AS lag_minutes",
        "rainy_readings",
        "dry_readings",
        "try_divide(rainy_delays, rainy_readings) AS rainy_delay_rate",
        "try_divide(dry_delays, dry_readings) AS dry_delay_rate",
    )


def compute_rain_spell_impact(
    readings: DataFrame, observations: DataFrame, margin_seconds: int = HOUR
) -> DataFrame:
    """Compute the network delay rate during each continuous rain spell and ``margin_seconds`` before and after."""
    run_options = {
        "state": ["raining"],
        "max_gap": MAX_GAP_SECONDS,
        "only": F.col("raining") == 1,
    }
    runs = collapse_runs(
        weather_series(observations), [], "timestamp_unix_weather", **run_options
    )
    spells = runs.selectExpr("start_unix", "end_unix", "length AS observations")
    start = F.col("start_unix")
    end = F.col("end_unix")
    time = F.col("timestamp_unix")
    low = start - margin_seconds
    high = end + margin_seconds
    joined = interval_join(
        spells,
        _aggregate_by_feed_time(readings),
        low,
        high,
        "timestamp_unix",
        width=HOUR,
        keep_empty=True,
    )
    phases = {
        "rate_before": time < start,
        "rate_during": time.between(start, end),
        "rate_after": time > end,
    }
    return joined.groupBy(*spells.columns).agg(
        *[
            F.try_divide(total("delays", phase), total("readings", phase)).alias(name)
            for name, phase in phases.items()
        ]
    )


def bootstrap_rain_effect(
    readings: DataFrame, num_resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Estimate the rainy minus dry delay rate with a 95% block bootstrap confidence interval.

    Whole local days are resampled because consecutive polls are strongly autocorrelated, while days are
    nearly independent. Each day is aggregated to four counts and indexed. Days are sampled by hashing the
    draw ID, so the result is deterministic across reruns and task retries.
    """
    daily = readings.groupBy(F.col("local_date").alias("day")).agg(
        *_build_contingency_aggregates()
    )
    indexed = with_preceding(
        daily, "day_no", F.sum, F.lit(1), order="day", block=F.year("day")
    ).fillna({"day_no": 0})
    days = materialize(indexed)
    sums = [F.sum(name).alias(name) for name in _CONTINGENCY_COLUMNS]
    rate_diff = F.expr(
        "try_divide(rainy_delays, rainy_readings) - try_divide(dry_delays, dry_readings)"
    )
    day_count, observed_diff = (
        days.agg(F.count("*").alias("days"), *sums).select("days", rate_diff).first()
    )

    draws = readings.sparkSession.range(num_resamples * day_count).selectExpr(
        f"id DIV {day_count} AS resample",
        f"pmod(xxhash64({seed}, id), {day_count}) AS day_no",
    )
    return (
        draws.join(broadcast_if_small(days), "day_no")
        .groupBy("resample")
        .agg(*sums)
        .agg(
            F.lit(day_count).cast("long").alias("day_count"),
            F.lit(observed_diff).cast("double").alias("rate_difference"),
            _order_statistic(rate_diff, 0.025).alias("ci_low"),
            _order_statistic(rate_diff, 0.975).alias("ci_high"),
        )
    )


def _order_statistic(value: Column, quantile: float) -> Column:
    """Return the given quantile of the resampled values using the nearest-rank method."""
    return F.get(
        F.sort_array(F.collect_list(value)),
        (F.ceil(F.count(value) * quantile) - 1).cast("int"),
    )


def _build_contingency_aggregates(
    events: Column | None = None, readings: Column | None = None
) -> list[Column]:
    """Build the ``_CONTINGENCY_COLUMNS`` aggregates. By default, each row is one reading and the event is a delay."""
    counts = (
        F.lit(1) if readings is None else readings,
        F.col("delay") if events is None else events,
    )
    cells = [
        total(count, where=F.col("raining") == rain_flag)
        for rain_flag in (1, 0)
        for count in counts
    ]
    return [cell.alias(name) for cell, name in zip(cells, _CONTINGENCY_COLUMNS)]


def _aggregate_by_feed_time(readings: DataFrame) -> DataFrame:
    """Count readings and delays per feed time. The input is already partitioned by it, so no shuffle is needed."""
    return readings.groupBy("timestamp_unix").agg(
        F.count("*").alias("readings"), F.sum("delay").alias("delays")
    )


def rain_risk_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's delay rate in rainy and dry weather."""
    return compute_risk_ratio_by_line(load_weather_readings(spark, data_dir))


def rain_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rain on disruptions, adjusted for line, time of day and weekend."""
    return compute_adjusted_risk_ratio(
        load_weather_readings(spark, data_dir, calendar=True)
    )


def rain_lag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rain on delays at lags of up to three hours."""
    return compute_lagged_rain_effect(
        load_readings(spark, data_dir),
        read_table(spark, data_dir, "weather_observations"),
    )


def rain_spell_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay rate during each rain spell and in the hour before and after it."""
    return compute_rain_spell_impact(
        load_readings(spark, data_dir),
        read_table(spark, data_dir, "weather_observations"),
    )


def rain_effect_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of rain on the delay rate with a 95% confidence interval."""
    return bootstrap_rain_effect(load_weather_readings(spark, data_dir, calendar=True))
