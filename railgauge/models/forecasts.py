"""Short-term forecasts per line, using only features available at prediction time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.status import service_state
from railgauge.functions.text import terms
from railgauge.functions.times import local_calendar
from railgauge.models.training import (
    find_holdout_start,
    fit_on_tokens,
    hash_words,
    held_out,
    ridge_regression,
    tokens,
)
from railgauge.operators.asof import asof_join
from railgauge.operators.joins import broadcast_if_small, null_safe_join
from railgauge.operators.sequences import with_trailing_sums
from railgauge.plans.episodes import build_episodes
from railgauge.plans.readings import build_board_readings, build_boards, build_readings
from railgauge.plans.weather import load_stores, weather_series
from railgauge.session import materialize
from railgauge.settings import (
    CAUSE_KEYWORDS,
    DELAYS,
    HOUR,
    MAX_GAP_SECONDS,
    MINUTE,
    POLL_SECONDS,
)

# All features are low-cardinality, so the number of combinations stays bounded as the data grows.
NOWCAST_FEATURES = (
    "line",
    "state",
    "recent_delays",
    "rush_hour",
    "night",
    "raining",
    *CAUSE_KEYWORDS,
)


def nowcast(
    snapshots: DataFrame,
    observations: DataFrame,
    horizon_seconds: int = 15 * MINUTE,
    tolerance_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Predict, for each holdout reading, the probability that its line is delayed ``horizon_seconds`` later.

    The ``label`` comes from the line's first reading at or after that time, within ``tolerance_seconds``. A logistic
    regression on ``NOWCAST_FEATURES`` is fitted on aggregated counts and scores each feature combination once.
    Examples whose label falls in the holdout period are excluded from training to prevent label leakage.
    If no training data remains, the line's current state is used as the prediction.
    """
    examples = materialize(
        _build_nowcast_examples(
            snapshots, observations, horizon_seconds, tolerance_seconds
        )
    )
    holdout_start = find_holdout_start(
        examples.select("timestamp_unix").distinct(), "timestamp_unix"
    )
    cutoff = F.lit(holdout_start.timestamp_unix if holdout_start else None)
    examples = examples.withColumns(
        {
            "held_out": cutoff <= F.col("timestamp_unix"),
            "past": F.col("label_unix") <= cutoff,
        }
    )

    # Delay onset and persistence have different drivers, so cross each feature with the current delay state.
    is_delayed = (F.col("state") == DELAYS).cast("string")
    features = F.transform(
        tokens(*NOWCAST_FEATURES), lambda token: F.concat_ws("|", is_delayed, token)
    )
    feature_counts = materialize(
        examples.groupBy(*NOWCAST_FEATURES, "label", "held_out", "past")
        .count()
        .withColumn("tokens", features)
    )
    train_df = feature_counts.filter("past")
    holdout_df = feature_counts.filter("held_out").dropDuplicates(NOWCAST_FEATURES)

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    probability = F.lit(
        F.col("state") == DELAYS if min_label is None else min_label
    ).cast("double")
    if min_label != max_label:
        regression = LogisticRegression(
            weightCol="count",
            regParam=1e-4,
            standardization=False,
            tol=1e-4,
            maxIter=30,
        )
        holdout_df = fit_on_tokens(train_df, regression).transform(holdout_df)
        probability = vector_to_array("probability")[1]
    scores = broadcast_if_small(
        holdout_df.select(*NOWCAST_FEATURES, probability.alias("probability"))
    )
    scored = null_safe_join(
        examples.filter("held_out"), scores, NOWCAST_FEATURES, "inner"
    )
    return scored.select("line", "timestamp_unix", "label", "probability")


def _build_nowcast_examples(
    snapshots: DataFrame, observations: DataFrame, horizon: int, tolerance: int
) -> DataFrame:
    target_time = F.col("timestamp_unix") + horizon
    boards = _with_latest_rain(
        build_boards(snapshots), observations, "timestamp_unix"
    ).withColumns(local_calendar(target_time))
    readings = with_trailing_sums(
        build_board_readings(boards),
        ["line"],
        "timestamp_unix",
        {"delays": ("delay", HOUR)},
    )
    features = readings.withColumns(
        {
            "target_unix": target_time,
            "state": service_state("status"),
            "recent_delays": F.floor(F.log2(F.col("delays") + 1)),
        }
    )
    labels = build_readings(snapshots).selectExpr(
        "line", "timestamp_unix AS label_unix", "delay AS label"
    )
    labeled = asof_join(
        features,
        labels,
        "target_unix",
        "label_unix",
        "forward",
        keys=["line"],
        tolerance=tolerance,
    )
    return labeled.filter("label IS NOT NULL").select(
        "timestamp_unix", *NOWCAST_FEATURES, "label", "label_unix"
    )


def forecast_durations(
    snapshots: DataFrame, observations: DataFrame, prior_episodes: float = 30
) -> DataFrame:
    """Predict each episode's duration from its line, first notice, time of day and weather.

    Durations are long-tailed, so a ridge regression is fitted on log duration, with a penalty equivalent to
    ``prior_episodes`` episodes. Predictions are offset by the median residual to target the median duration,
    which minimizes absolute error.
    """
    readings = build_readings(snapshots).withColumn(
        "opening", F.struct("timestamp_unix", "delay_text")
    )
    episodes = _with_latest_rain(
        build_episodes(readings, {"opening": F.min}), observations, "start_unix"
    )
    notice_tokens = hash_words(terms(F.coalesce("opening.delay_text", F.lit(""))))
    examples = materialize(
        episodes.withColumns(local_calendar("start_unix")).select(
            "line",
            "start_unix",
            "duration_seconds",
            F.concat(notice_tokens, tokens("line", "rush_hour", "raining")).alias(
                "tokens"
            ),
            F.log("duration_seconds").alias("label"),
        )
    )
    examples = examples.withColumn("held_out", held_out(examples, "start_unix", "line"))

    train_df = examples.filter("NOT held_out")
    train_count, label_stddev = train_df.agg(
        F.count("*"), F.stddev_pop("label")
    ).first()
    predicted = F.lit(float(POLL_SECONDS))
    if train_count:
        regression = ridge_regression(
            prior_episodes, train_count, label_stddev
        ).setStandardization(False)
        model = fit_on_tokens(train_df, regression)
        median_residual = (
            model.transform(train_df)
            .agg(F.percentile_approx(F.col("label") - F.col("prediction"), 0.5))
            .first()[0]
        )
        examples = model.transform(examples)
        predicted = F.greatest(predicted, F.exp(F.col("prediction") + median_residual))
    return examples.select(
        "line",
        "start_unix",
        "held_out",
        "duration_seconds",
        predicted.alias("predicted_seconds"),
    )


def _with_latest_rain(
    df: DataFrame, observations: DataFrame, time_column: str
) -> DataFrame:
    """Add ``raining`` with a bounded backward as-of join. Joining on time bucket could leak a future observation."""
    rain = weather_series(observations).select("timestamp_unix_weather", "raining")
    return asof_join(
        df,
        rain,
        time_column,
        "timestamp_unix_weather",
        "backward",
        tolerance=MAX_GAP_SECONDS,
    )


def delay_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's delay probability 15 minutes ahead for the latest 20% of feed timestamps."""
    return nowcast(*load_stores(spark, data_dir))


def episode_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each delay episode from the features available at its start."""
    return forecast_durations(*load_stores(spark, data_dir))
