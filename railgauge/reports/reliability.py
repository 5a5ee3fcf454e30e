"""Line reliability reports: disruption frequency by hour, day, month and year.

Reports that group by local time require readings built with ``calendar=True``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.functions.times import local_calendar
from railgauge.operators.reshape import grouping_set_name
from railgauge.operators.sequences import with_next, with_trailing_sums
from railgauge.plans.readings import hourly_delay_rates, load_readings
from railgauge.settings import (
    DAY,
    GOOD_SERVICE,
    HOUR,
    MAX_GAP_SECONDS,
    PLANNED_WORK,
    POLL_SECONDS,
)

ROLLUP_GRAINS = {
    "line_month": ["line", "local_year", "local_month"],
    "line_year": ["line", "local_year"],
    "line": ["line"],
    "month": ["local_year", "local_month"],
    "year": ["local_year"],
    "total": [],
}


def build_daily_scorecard(readings: DataFrame) -> DataFrame:
    """Sum observed, good-service and delayed time per line and local date.

    A reading lasts until the line's next reading, or for one poll interval if an outage follows. Its full
    duration is attributed to the date on which it was taken.
    """
    with_next_time = with_next(readings, ["line"], "timestamp_unix", MAX_GAP_SECONDS)
    duration = F.coalesce(
        F.col("next_unix") - F.col("timestamp_unix"), F.lit(POLL_SECONDS)
    )
    daily_totals = with_next_time.groupBy("line", "local_date").agg(
        F.count("*").alias("readings"),
        total(duration).alias("observed_seconds"),
        total(duration, where=F.col("status") == GOOD_SERVICE).alias("good_seconds"),
        total(duration, where=F.col("delay") == 1).alias("delayed_seconds"),
    )
    return daily_totals.selectExpr(
        "*", "delayed_seconds / observed_seconds AS delayed_share"
    )


def build_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute each line's delay rate by local weekday and hour, and its ``lift`` over the line's overall rate."""
    hourly_counts = readings.groupBy("line", "iso_weekday", "local_hour").agg(
        F.count("*").alias("readings"), F.sum("delay").alias("delays")
    )
    line_window = Window.partitionBy("line")
    rate = F.col("delays") / F.col("readings")
    overall_rate = F.sum("delays").over(line_window) / F.sum("readings").over(
        line_window
    )
    return hourly_counts.withColumns(
        {"delay_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def roll_up_disruptions(readings: DataFrame) -> DataFrame:
    """Pre-aggregate disruption counts by line and day, then roll them up to each of the ``ROLLUP_GRAINS``."""
    counts = {
        "readings": F.count("*"),
        "delays": F.sum("delay"),
        "service_changes": F.sum("service_change"),
        "planned_work": F.count_if(F.col("status") == PLANNED_WORK),
    }
    daily_counts = (
        readings.groupBy("line", F.col("local_date").alias("day"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumns({"local_year": F.year("day"), "local_month": F.month("day")})
    )
    dimensions = ROLLUP_GRAINS["line_month"]
    totals = daily_counts.groupingSets(list(ROLLUP_GRAINS.values()), *dimensions).agg(
        grouping_set_name(ROLLUP_GRAINS, dimensions).alias("grain"),
        *[F.sum(name).alias(name) for name in counts],
        F.count_distinct(F.when(F.col("delays") > 0, F.col("day"))).alias(
            "delayed_days"
        ),
    )
    return totals.select("grain", *dimensions, *counts, "delayed_days")


def rank_lines_by_monthly_delays(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` lines by delayed readings in each local month, breaking ties by line name."""
    month_start = F.trunc("local_date", "month").alias("month_start")
    monthly_delays = readings.groupBy(month_start, "line").agg(
        F.sum("delay").alias("delays"), F.avg("delay").alias("delay_rate")
    )
    month_window = Window.partitionBy("month_start")
    ranked = monthly_delays.filter("delays > 0").select(
        "month_start",
        F.row_number()
        .over(month_window.orderBy(F.desc("delays"), "line"))
        .alias("place"),
        "line",
        "delays",
        "delay_rate",
        (F.col("delays") / F.sum("delays").over(month_window)).alias("month_share"),
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_rolling_delay_rates(readings: DataFrame) -> DataFrame:
    """Compute the line's reading count and delay rate over the trailing hour and day at each reading."""
    window_sizes = {"1h": HOUR, "24h": DAY}
    sums, output_exprs = {}, []
    for label, seconds in window_sizes.items():
        sums |= {
            f"readings_{label}": (F.lit(1), seconds),
            f"delays_{label}": ("delay", seconds),
        }
        output_exprs += [
            f"readings_{label}",
            f"delays_{label} / readings_{label} AS delay_rate_{label}",
        ]
    return with_trailing_sums(readings, ["line"], "timestamp_unix", sums).selectExpr(
        "line", "timestamp_unix", *output_exprs
    )


def flag_hourly_outliers(
    readings: DataFrame, mad_threshold: float = 4, tolerance: float = 1e-9
) -> DataFrame:
    """Flag hours as ``unusual`` when the network delay rate is over ``mad_threshold`` MADs above the group median.

    Hours are grouped by local hour and weekend flag. The median and median absolute deviation (MAD) are
    used because they are robust to outliers. Each group grows by at most one row per calendar day, regardless
    of the number of readings. ``tolerance`` prevents floating-point error from flagging a rate at the threshold.
    """
    calendar = local_calendar("hour_unix")
    peer_window = Window.partitionBy("local_hour", "weekend")
    rate = F.col("delay_rate")
    median_rate = F.col("usual_rate")
    return (
        hourly_delay_rates(readings)
        .select(
            "hour_unix",
            *[calendar[name].alias(name) for name in ("local_hour", "weekend")],
            "delay_rate",
        )
        .withColumn("usual_rate", F.median(rate).over(peer_window))
        .withColumn("spread", F.median(F.abs(rate - median_rate)).over(peer_window))
        .withColumn(
            "unusual",
            rate - (median_rate + mad_threshold * F.col("spread")) > tolerance,
        )
    )


def line_daily_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed, good-service and delayed seconds per line and day."""
    return build_daily_scorecard(load_readings(spark, data_dir, calendar=True))


def delay_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's delay rate by local weekday and hour."""
    return build_weekly_profile(load_readings(spark, data_dir, calendar=True))


def disruption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disruptions by line, year and month, with subtotals and a grand total."""
    return roll_up_disruptions(load_readings(spark, data_dir, calendar=True))


def worst_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most delayed lines of each month."""
    return rank_lines_by_monthly_delays(load_readings(spark, data_dir, calendar=True))


def rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's delay rate over the trailing hour and day at every reading."""
    return compute_rolling_delay_rates(load_readings(spark, data_dir))


def unusual_delay_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly network delay rates, flagging high outliers for the time of day."""
    return flag_hourly_outliers(load_readings(spark, data_dir))
