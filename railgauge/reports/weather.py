"""Weather summaries and reports relating weather measures to disruptions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.functions.times import local_date
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.quantiles import compute_mean_ranks
from railgauge.operators.reshape import explode_records
from railgauge.operators.sequences import with_next
from railgauge.plans.weather import load_weather_readings, weather_series
from railgauge.schemas import STRING, build_struct
from railgauge.session import create_local_df, materialize
from railgauge.settings import HOUR, MAX_GAP_SECONDS
from railgauge.sources.inputs import read_table

MEASURES = ("temperature", "humidity", "ozone", "precip_intensity")
OUTCOMES = ("delay", "service_change")


def aggregate_daily_weather(observations: DataFrame) -> DataFrame:
    """Aggregate weather by local date. Rainfall is intensity multiplied by the time to the next observation."""
    time_col = "timestamp_unix_weather"
    with_next_time = with_next(
        weather_series(observations), [], time_col, MAX_GAP_SECONDS
    )
    return with_next_time.groupBy(local_date(time_col).alias("local_date")).agg(
        F.count("*").alias("observations"),
        F.avg("raining").alias("rainy_share"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity_scaled").alias("avg_humidity_scaled"),
        F.avg("ozone").alias("avg_ozone"),
        total(
            F.col("precip_intensity") * (F.col("next_unix") - F.col(time_col)) / HOUR
        ).alias("precip_inches"),
    )


def compute_rates_by_temperature_band(
    readings: DataFrame, band_degrees: int = 10
) -> DataFrame:
    """Compute delay and signal-problem rates by temperature band and rain flag."""
    band = (F.floor(F.col("temperature") / band_degrees) * band_degrees).alias(
        "band_from"
    )
    return readings.groupBy(band, "raining").agg(
        F.count("*").alias("readings"),
        F.avg("delay").alias("delay_rate"),
        F.avg("signal_problem").alias("signal_rate"),
    )


def compute_weather_correlations(
    readings: DataFrame, measures: Sequence[str] = (*MEASURES, "precip_probability")
) -> DataFrame:
    """Compute Pearson and Spearman correlations of each measure with the share of disrupted lines per feed time.

    Identical points are aggregated into weighted rows, which also avoids skew from the hot keys: zero
    precipitation and zero disruption. A coefficient is null if either variable is constant.
    """
    pair_keys = ["measure", "outcome"]
    points = readings.groupBy("rounded_timestamp", "timestamp_unix", *measures).agg(
        *[F.avg(outcome).alias(outcome) for outcome in OUTCOMES]
    )
    combinations = [(measure, outcome) for measure in measures for outcome in OUTCOMES]
    paired = explode_records(
        {"measure": x, "outcome": y, "x": F.col(x), "y": F.col(y)}
        for x, y in combinations
    )
    weighted = materialize(
        points.select(paired)
        .dropna()
        .groupBy(*pair_keys, "x", "y")
        .agg(F.count("*").alias("weight"))
    )

    means = weighted.groupBy(pair_keys).agg(
        *[_weighted_mean(F.col(axis)).alias(f"{axis}_mean") for axis in "xy"]
    )
    x_ranks, y_ranks = (
        compute_mean_ranks(weighted, pair_keys, axis, "weight", f"{axis}_rank")
        for axis in "xy"
    )
    # The share of disrupted lines has low cardinality, so a shuffle join on it would be skewed.
    outcome_stats = broadcast_if_small(materialize(y_ranks.join(means, pair_keys)))
    ranked = weighted.join(outcome_stats, [*pair_keys, "y"]).join(
        x_ranks, [*pair_keys, "x"]
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlations = ranked.groupBy(pair_keys).agg(
        F.sum("weight").alias("points"),
        F.when(
            both_vary, _weighted_correlation(F.expr("x - x_mean"), F.expr("y - y_mean"))
        ).alias("pearson"),
        F.when(
            both_vary, _weighted_correlation(F.col("x_rank"), F.col("y_rank"))
        ).alias("spearman"),
    )
    all_pairs = create_local_df(
        readings.sparkSession,
        combinations,
        build_struct(measure=STRING, outcome=STRING),
    )
    return all_pairs.join(correlations, pair_keys, "left").fillna({"points": 0})


def estimate_measure_quantiles(
    readings: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate each measure's quantiles for delayed and non-delayed readings, using sketches with 0.1% rank error."""
    quantiles = [percent / 100 for percent in percents]
    counts = [F.count(name).alias(f"{name}_readings") for name in MEASURES]
    sketches = [
        F.percentile_approx(name, quantiles, 1000).alias(name) for name in MEASURES
    ]
    quantile_rows = explode_records(
        {
            "measure": name,
            "pct": percent,
            "readings": F.col(f"{name}_readings"),
            "estimate": F.col(name)[index],
        }
        for name in MEASURES
        for index, percent in enumerate(percents)
    )
    return (
        readings.groupBy("delay")
        .agg(*counts, *sketches)
        .select("delay", quantile_rows)
        .filter("readings > 0")
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def _weighted_correlation(x: Column, y: Column) -> Column:
    def covariance(a: Column, b: Column) -> Column:
        return _weighted_mean(a * b) - _weighted_mean(a) * _weighted_mean(b)

    return F.try_divide(covariance(x, y), F.sqrt(covariance(x, x) * covariance(y, y)))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather observations with one row per local day."""
    return aggregate_daily_weather(read_table(spark, data_dir, "weather_observations"))


def delay_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay and signal-problem rates per ten-degree band to show the effects of frost and heat."""
    return compute_rates_by_temperature_band(load_weather_readings(spark, data_dir))


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation of each weather measure with the share of disrupted lines."""
    return compute_weather_correlations(load_weather_readings(spark, data_dir))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of each weather measure for delayed and non-delayed readings."""
    return estimate_measure_quantiles(load_weather_readings(spark, data_dir))
