"""Join timestamped records to weather observations by time bucket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName
from railgauge.functions.times import floor_to_multiple
from railgauge.functions.weather import raining, scale_measures
from railgauge.operators.dedupe import first_per_key
from railgauge.operators.joins import salted_fan_out_join
from railgauge.plans.readings import build_board_readings, build_boards
from railgauge.settings import WEATHER_BUCKET_SECONDS
from railgauge.sources.inputs import read_table

BUCKET_COLUMN = "rounded_timestamp"


def prepare_weather(observations: DataFrame) -> DataFrame:
    """Drop rows with a null ``time_unix``, rename it to ``timestamp_unix_weather`` and add derived measures."""
    weather = observations.filter("time_unix IS NOT NULL").withColumnRenamed(
        "time_unix", "timestamp_unix_weather"
    )
    return weather.withColumns({"raining": raining(), **scale_measures()})


def weather_series(observations: DataFrame) -> DataFrame:
    """Deduplicate observations by timestamp, keeping the first one stored."""
    return first_per_key(
        prepare_weather(observations), ["timestamp_unix_weather"], "observation_id"
    )


def earliest_in_bucket(weather: DataFrame) -> DataFrame:
    """Return the earliest observation in each bucket, ordered by timestamp and then by id."""
    return first_per_key(
        weather, [BUCKET_COLUMN], "timestamp_unix_weather", "observation_id"
    )


def bucket_weather(
    observations: DataFrame, width: int = WEATHER_BUCKET_SECONDS
) -> DataFrame:
    """Apply ``prepare_weather`` and add each observation's bucket start as ``rounded_timestamp``."""
    return prepare_weather(observations).withColumn(
        BUCKET_COLUMN, floor_to_multiple("timestamp_unix_weather", width)
    )


def bucket_bounds(
    buckets: DataFrame, output_col: str, width: int = WEATHER_BUCKET_SECONDS
) -> DataFrame:
    """Return the first and last second of each bucket as separate rows in ``output_col``."""
    return buckets.select(
        F.explode(F.array(BUCKET_COLUMN, F.col(BUCKET_COLUMN) + (width - 1))).alias(
            output_col
        )
    )


def join_earliest_weather(
    df: DataFrame,
    observations: DataFrame,
    time_col: ColumnOrName = "timestamp_unix",
    how: str = "left",
    width: int = WEATHER_BUCKET_SECONDS,
) -> DataFrame:
    """Join each row to the earliest observation in its bucket. ``raining`` defaults to 0 for unmatched rows.

    The weather is deduplicated to one row per bucket first, so the join never fans out.
    """
    weather = earliest_in_bucket(bucket_weather(observations, width))
    return _fill_missing_rain_flag(
        df.withColumn(BUCKET_COLUMN, floor_to_multiple(time_col, width)).join(
            weather, BUCKET_COLUMN, how
        )
    )


def join_all_weather(
    df: DataFrame, observations: DataFrame, width: int = WEATHER_BUCKET_SECONDS
) -> DataFrame:
    """Left join each row to every observation in its bucket.

    ``df`` has distinct feed timestamps, so it has few rows per bucket. The number of observations per
    bucket is unbounded, so that side is salted to handle skew.
    """
    bucketed = df.withColumn(BUCKET_COLUMN, floor_to_multiple("timestamp_unix", width))
    weather = bucket_weather(observations, width)
    return _fill_missing_rain_flag(
        salted_fan_out_join(
            bucketed, weather, BUCKET_COLUMN, spread_by="observation_id"
        )
    )


def weather_readings(
    snapshots: DataFrame, observations: DataFrame, calendar: bool = False
) -> DataFrame:
    """Build readings inner-joined to weather. The join runs on boards, before they are exploded into lines."""
    return build_board_readings(
        join_earliest_weather(build_boards(snapshots), observations, how="inner"),
        calendar,
    )


def load_stores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the status snapshot and weather observation tables from ``data_dir``."""
    return read_table(spark, data_dir, "status_snapshots"), read_table(
        spark, data_dir, "weather_observations"
    )


def load_weather_readings(
    spark: SparkSession, data_dir: str, calendar: bool = False
) -> DataFrame:
    """Build weather-enriched readings from the tables in ``data_dir``."""
    return weather_readings(*load_stores(spark, data_dir), calendar)


def _fill_missing_rain_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("raining", F.coalesce("raining", F.lit(0)))
