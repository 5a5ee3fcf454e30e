"""Aggregations for the five dashboard panels. Filter the input facts to restrict a panel to one line or period.

Sums count fact rows rather than incidents, and means weight each observation by its number of fact rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import to_flag, total
from railgauge.functions.times import floor_to_multiple, local_date
from railgauge.operators.reshape import explode_records
from railgauge.plans import facts as fact_plans
from railgauge.settings import CAUSE_KEYWORDS, HOUR
from railgauge.sources.inputs import read_table

# Maps each panel to its fact columns and their aggregate functions.
PANELS = {
    "temperature": {"temperature": F.avg, "service_change": total, "delay": total},
    "humidity_ozone": {"humidity_scaled": F.avg, "ozone": F.avg},
    "rain_signal": {
        "precip_proba_scaled": F.avg,
        "precip_inten_scaled": F.avg,
        "signal_problem": total,
    },
    "delay_types": dict.fromkeys(CAUSE_KEYWORDS, total),
    "raining": {"delay": total, "service_change": total},
}


def build_temperature_panel(facts: DataFrame, width: int = HOUR) -> DataFrame:
    """Compute mean temperature and service change and delay counts per period of ``width`` seconds."""
    return _aggregate_by_period(
        facts,
        width,
        avg_temperature=F.avg("temperature"),
        service_changes=total("service_change"),
        delays=total("delay"),
    )


def build_humidity_ozone_panel(facts: DataFrame, width: int = HOUR) -> DataFrame:
    """Compute mean humidity (in percent) and mean ozone per period of ``width`` seconds."""
    return _aggregate_by_period(
        facts,
        width,
        with_weather=F.count("timestamp_unix_weather"),
        avg_humidity_scaled=F.avg("humidity_scaled"),
        avg_ozone=F.avg("ozone"),
    )


def build_rain_signal_panel(facts: DataFrame, width: int = HOUR) -> DataFrame:
    """Compute mean precipitation and the signal problem count per period of ``width`` seconds."""
    return _aggregate_by_period(
        facts,
        width,
        avg_precip_proba_scaled=F.avg("precip_proba_scaled"),
        avg_precip_inten_scaled=F.avg("precip_inten_scaled"),
        signal_problems=total("signal_problem"),
    )


def build_delay_types_panel(facts: DataFrame) -> DataFrame:
    """Compute each cause's fact count and share of all cause mentions. A fact may have multiple causes."""
    counts = facts.agg(*[total(cause).alias(cause) for cause in CAUSE_KEYWORDS])
    total_mentions = F.expr(" + ".join(CAUSE_KEYWORDS))
    return counts.select(
        explode_records(
            {
                "cause": cause,
                "facts": F.col(cause),
                "cause_share": F.try_divide(cause, total_mentions),
            }
            for cause in CAUSE_KEYWORDS
        )
    )


def build_rain_or_dry_panel(facts: DataFrame) -> DataFrame:
    """Compare delay and service change counts and rates with and without rain.

    Facts without weather count as dry, so ``with_weather`` shows how many in each group have an observation.
    """
    counts = facts.groupBy("raining").agg(
        F.count("*").alias("facts"),
        F.count("timestamp_unix_weather").alias("with_weather"),
        total("delay").alias("delays"),
        total("service_change").alias("service_changes"),
    )
    return counts.selectExpr(
        "*",
        "delays / facts AS delay_rate",
        "service_changes / facts AS service_change_rate",
    )


def build_all_panels(facts: DataFrame) -> DataFrame:
    """Compute all ``PANELS`` as ``(panel, bucket, measure, amount)`` rows in a single pass over the facts.

    The ``raining`` panel has the buckets ``1`` and ``0``; the others have one bucket per local date.
    """
    buckets = {
        "day": local_date("timestamp_unix_status"),
        "rain": to_flag(F.col("raining") == 1),
    }
    measures = {
        name: agg_func for panel in PANELS.values() for name, agg_func in panel.items()
    }
    aggregated = (
        facts.withColumns(
            {name: bucket.cast("string") for name, bucket in buckets.items()}
        )
        .groupingSets([["day"], ["rain"]], "day", "rain")
        .agg(
            *[
                agg_func(name).cast("double").alias(name)
                for name, agg_func in measures.items()
            ]
        )
    )
    unpivot_expr = explode_records(
        {
            "panel": panel,
            "bucket": F.col("rain" if panel == "raining" else "day"),
            "measure": name,
            "amount": F.col(name),
        }
        for panel, panel_measures in PANELS.items()
        for name in panel_measures
    )
    return aggregated.select(unpivot_expr).filter("bucket IS NOT NULL")


def _aggregate_by_period(facts: DataFrame, width: int, **measures: Column) -> DataFrame:
    period = floor_to_multiple("timestamp_unix_status", width).alias(
        "hour_unix" if width == HOUR else "period_unix"
    )
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    return facts.groupBy(period).agg(F.count("*").alias("facts"), *agg_exprs)


def panel_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly temperature alongside service changes and delays."""
    return build_temperature_panel(fact_plans.load_facts(spark, data_dir))


def panel_humidity_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly humidity and ozone."""
    return build_humidity_ozone_panel(fact_plans.load_facts(spark, data_dir))


def panel_rain_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly precipitation alongside signal problems."""
    return build_rain_signal_panel(fact_plans.load_facts(spark, data_dir))


def panel_delay_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of delay causes."""
    return build_delay_types_panel(
        fact_plans.facts(read_table(spark, data_dir, "status_snapshots"))
    )


def panel_raining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dashboard's main comparison: delay and service change rates with and without rain."""
    return build_rain_or_dry_panel(fact_plans.load_facts(spark, data_dir))
