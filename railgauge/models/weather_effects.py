"""Weather effects on delays: odds ratios and a forecast comparison against a calendar-only baseline."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import to_flag, total
from railgauge.functions.times import floor_to_multiple, local_calendar
from railgauge.models.training import (
    fit_on_columns,
    held_out,
    ridge_regression,
    standardize_columns,
)
from railgauge.plans.readings import hourly_delay_rates, load_readings
from railgauge.plans.weather import load_weather_readings, weather_series
from railgauge.schemas import DOUBLE, LONG, STRING, build_struct
from railgauge.session import create_local_df, materialize
from railgauge.settings import HOUR
from railgauge.sources.inputs import read_table

ODDS_FEATURES = (
    "temperature",
    "humidity",
    "ozone",
    "precip_intensity",
    "raining",
    "rush_hour",
)
HOURLY_WEATHER_FEATURES = (
    "raining",
    "precip_probability",
    "precip_intensity",
    "temperature",
    "humidity",
)


def estimate_odds_ratios(readings: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Estimate the delay odds ratio for a one-standard-deviation increase in each feature.

    Fits a logistic regression that minimizes the mean log loss plus ``l2_penalty`` times the sum of squared
    coefficients. Readings with identical features and label are pre-aggregated into one weighted row. The
    ratios are null unless both delayed and non-delayed readings are present.
    """
    complete = readings.withColumn("rush_hour", to_flag(F.col("rush_hour"))).dropna(
        subset=ODDS_FEATURES
    )
    feature_counts = materialize(complete.groupBy(*ODDS_FEATURES, "delay").count())
    num_readings, has_both_classes = feature_counts.agg(
        total("count"), F.max("delay") > F.min("delay")
    ).first()
    ratios = [None] * len(ODDS_FEATURES)
    if has_both_classes:
        regression = LogisticRegression(
            labelCol="delay", weightCol="count", regParam=2 * l2_penalty
        )
        scaled = feature_counts.withColumns(
            standardize_columns(feature_counts, ODDS_FEATURES, "count")
        )
        model = fit_on_columns(
            scaled, regression.setStandardization(False), ODDS_FEATURES
        )
        ratios = [math.exp(coef) for coef in model.coefficients.toArray()]
    rows = [
        (feature, num_readings, ratio) for feature, ratio in zip(ODDS_FEATURES, ratios)
    ]
    return create_local_df(
        readings.sparkSession,
        rows,
        build_struct(feature=STRING, readings=LONG, odds_ratio=DOUBLE),
    )


def forecast_hourly_delay_rates(
    readings: DataFrame, observations: DataFrame, prior_hours: float = 50
) -> DataFrame:
    """Predict the hourly network delay rate from calendar features, with and without that hour's weather.

    Both models are ridge regressions with a penalty equivalent to ``prior_hours`` hours of data. Missing
    weather values are imputed with the training set mean.
    """
    hour = floor_to_multiple("timestamp_unix_weather", HOUR).alias("hour_unix")
    weather = (
        weather_series(observations)
        .groupBy(hour)
        .agg(*[F.avg(name).alias(name) for name in HOURLY_WEATHER_FEATURES])
    )
    calendar = _calendar_features(F.col("hour_unix"))
    hourly_df = materialize(
        hourly_delay_rates(readings)
        .join(weather, "hour_unix", "left")
        .withColumns(calendar)
    )
    hourly_df = hourly_df.withColumn("held_out", held_out(hourly_df, "hour_unix"))

    train_stats = hourly_df.filter("NOT held_out").agg(
        F.count("*"), F.stddev_pop("delay_rate"), *map(F.avg, HOURLY_WEATHER_FEATURES)
    )
    train_count, label_stddev, *weather_means = train_stats.first()
    hourly_df = hourly_df.fillna(
        {
            name: value or 0.0
            for name, value in zip(HOURLY_WEATHER_FEATURES, weather_means)
        }
    )

    def fit_predict(features: Sequence[str]) -> Column:
        if not train_count:
            return F.lit(0.0)
        regression = ridge_regression(
            prior_hours, train_count, label_stddev
        ).setLabelCol("delay_rate")
        model = fit_on_columns(hourly_df.filter("NOT held_out"), regression, features)
        dot_product = sum(
            F.col(name) * float(coef)
            for name, coef in zip(features, model.coefficients.toArray())
        )
        return F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), dot_product + model.intercept)
        )

    return hourly_df.select(
        "hour_unix",
        "held_out",
        "delay_rate",
        fit_predict(list(calendar)).alias("calendar_prediction"),
        fit_predict([*calendar, *HOURLY_WEATHER_FEATURES]).alias("weather_prediction"),
    )


def _calendar_features(hour_unix: Column) -> dict[str, Column]:
    """Build calendar flags, a lagged rush-hour flag for delay spillover, and a cyclical encoding of the hour."""
    calendar = local_calendar(hour_unix)
    angle = F.coalesce(calendar["local_hour"], F.lit(0)) * (math.tau / 24)
    return {
        name: to_flag(calendar[name]) for name in ("rush_hour", "weekend", "night")
    } | {
        "after_rush_hour": to_flag(local_calendar(hour_unix - HOUR)["rush_hour"]),
        "day_sine": F.sin(angle),
        "day_cosine": F.cos(angle),
    }


def delay_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay odds ratio of each weather feature, with rush hour for comparison."""
    return estimate_odds_ratios(load_weather_readings(spark, data_dir, calendar=True))


def hourly_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hourly network delay rate with and without weather features to assess their predictive value."""
    return forecast_hourly_delay_rates(
        load_readings(spark, data_dir),
        read_table(spark, data_dir, "weather_observations"),
    )
