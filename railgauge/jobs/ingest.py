"""Jobs that ingest fetched status and weather documents."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.operators.reshape import union_by_name
from railgauge.plans.facts import facts
from railgauge.reports.panels import build_rain_or_dry_panel
from railgauge.schemas import OBSERVATION, SNAPSHOT
from railgauge.session import cached, materialize
from railgauge.sources.inputs import read_table, read_tables
from railgauge.sources.status_xml import (
    oid_to_payload_id,
    parse_status_documents,
    payload_id_to_oid,
)
from railgauge.sources.warehouse import (
    Warehouse,
    filter_accepted,
    clear_source_if_accepted,
)
from railgauge.sources.weather_json import (
    CURRENT_KEYS,
    REQUIRED_PATHS,
    parse_weather_documents,
)


def ingest_status(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Append one snapshot per valid status document to the store and quarantine invalid documents.

    Identical documents from different fetches are not deduplicated. Payloads that are already stored or quarantined
    are skipped before parsing.
    """
    table = warehouse.table("status_snapshots")
    new_payloads = table.unknown(
        payloads.withColumn("oid", payload_id_to_oid("payload_id"))
    )
    new_payloads = warehouse.table("rejected_status_payloads").unknown(
        new_payloads.drop("oid"), near=payloads
    )
    with _cache_documents(parse_status_documents(new_payloads)) as documents:
        table.append(filter_accepted(documents))
        warehouse.quarantine("status_payloads", documents)


def ingest_weather(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Parse new weather documents, append one observation per valid document, and quarantine the rest."""
    table = warehouse.table("weather_observations")
    new_payloads = table.unknown(
        payloads.withColumn("observation_id", F.col("payload_id"))
    )
    new_payloads = warehouse.table("rejected_weather_payloads").unknown(
        new_payloads.drop("observation_id"), near=payloads
    )
    with _cache_documents(parse_weather_documents(new_payloads)) as documents:
        table.append(filter_accepted(documents))
        warehouse.quarantine("weather_payloads", documents)


def collect(
    status_payloads: DataFrame,
    weather_payloads: DataFrame,
    warehouse: Warehouse,
    retries: int = 1,
) -> None:
    """Ingest the status and then the weather for each poll, and record the outcome in ``poll_log``.

    Each step tries the poll's payloads in order until one is valid or retries are exhausted. The weather
    step runs only after a status has been stored. Incomplete polls stay pending: a later run resumes them with
    any newly arrived payloads and updates their log rows. The log is written last, so an interrupted run
    can safely be restarted.
    """
    log = warehouse.table("poll_log")
    logged_polls = log.read()
    polls = union_by_name(
        status_payloads.select("poll_id"), weather_payloads.select("poll_id")
    ).distinct()
    with cached(
        polls.join(logged_polls.filter("outcome = 'complete'"), "poll_id", "left_anti")
    ) as polls:

        def read_rejected(source: str) -> DataFrame:
            return (
                warehouse.table(f"rejected_{source}")
                .read()
                .select("poll_id", "payload_id", "reject_reason")
            )

        stored_status = logged_polls.selectExpr(
            "poll_id", "status_payload_id AS payload_id", "timestamp_unix"
        ).dropna()
        prior_status = union_by_name(
            stored_status, read_rejected("status_payloads")
        ).join(polls, "poll_id", "left_semi")
        new_status = _select_attempted_documents(
            status_payloads, polls, prior_status, parse_status_documents, retries
        )
        with _cache_documents(new_status) as status:
            all_status = prior_status.unionByName(status.select(prior_status.columns))
            polls_with_status = filter_accepted(all_status).select("poll_id")
            prior_weather = read_rejected("weather_payloads").join(
                polls_with_status, "poll_id", "left_semi"
            )
            new_weather = _select_attempted_documents(
                weather_payloads,
                polls_with_status,
                prior_weather,
                parse_weather_documents,
                retries,
            )
            with _cache_documents(new_weather) as weather:
                warehouse.table("status_snapshots").insert_new(filter_accepted(status))
                warehouse.quarantine("status_payloads", status)
                warehouse.table("weather_observations").insert_new(
                    filter_accepted(weather)
                )
                warehouse.quarantine("weather_payloads", weather)
                all_weather = prior_weather.unionByName(
                    weather.select(prior_weather.columns)
                )
                log.revise(
                    _build_poll_outcomes(all_status, all_weather, polls)
                    .select(logged_polls.columns)
                    .subtract(logged_polls)
                )


def build_rain_report(
    status_payloads: DataFrame, weather_payloads: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compare delays with and without rain directly from raw payloads. Only rejected documents are stored.

    Observations with no timestamp are valid for storage but cannot be joined, so they are also rejected here.
    """
    reject_reason = F.coalesce(
        "reject_reason", F.when(F.isnull("time_unix"), "no_time")
    )
    with (
        _cache_documents(parse_status_documents(status_payloads)) as status,
        _cache_documents(
            parse_weather_documents(weather_payloads).withColumn(
                "reject_reason", reject_reason
            )
        ) as weather,
    ):
        warehouse.quarantine("status_payloads", status)
        warehouse.quarantine("weather_payloads", weather)
        delay_facts = facts(
            filter_accepted(status).select(SNAPSHOT.names),
            filter_accepted(weather).select(OBSERVATION.names),
        )
        return materialize(build_rain_or_dry_panel(delay_facts))


def _cache_documents(documents: DataFrame) -> AbstractContextManager[DataFrame]:
    return cached(clear_source_if_accepted(documents, "body"))


def _select_attempted_documents(
    payloads: DataFrame,
    polls: DataFrame,
    prior_attempts: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    retries: int,
) -> DataFrame:
    """Return each poll's new documents through the first valid one. Prior attempts count toward the retry limit."""
    remaining_attempts = F.when(F.bool_or(F.isnull("reject_reason")), 0).otherwise(
        1 + retries - F.count("*")
    )
    poll_window = Window.partitionBy("poll_id").orderBy("payload_id")
    eligible_payloads = (
        payloads.join(prior_attempts.select("payload_id"), "payload_id", "left_anti")
        .withColumn("_attempt", F.row_number().over(poll_window))
        .filter(F.col("_attempt") <= 1 + retries)
        .join(polls, "poll_id", "left_semi")
        .join(
            prior_attempts.groupBy("poll_id").agg(remaining_attempts.alias("_left")),
            "poll_id",
            "left",
        )
        .filter("_left IS NULL OR _attempt <= _left")
    )
    prior_successes = F.count_if(F.isnull("reject_reason")).over(
        poll_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    documents = parse(eligible_payloads.select(payloads.columns)).withColumn(
        "_successes", prior_successes
    )
    return documents.filter("_successes = 0").drop("_successes")


def _build_poll_outcomes(
    status: DataFrame, weather: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return one outcome row per poll, including polls with no status payload and therefore no attempts."""

    def null_if_rejected(name: str) -> Column:
        return F.when(F.isnull("reject_reason"), F.col(name))

    status_attempts = status.select(
        "poll_id",
        "payload_id",
        null_if_rejected("payload_id").alias("status_payload_id"),
        null_if_rejected("timestamp_unix").alias("timestamp_unix"),
    )
    weather_attempts = weather.select(
        "poll_id",
        "payload_id",
        null_if_rejected("payload_id").alias("weather_payload_id"),
    )
    attempts = union_by_name(status_attempts, weather_attempts, polls)
    polls = attempts.groupBy("poll_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("status_payload_id", "weather_payload_id", "timestamp_unix")
        ],
        F.count("payload_id").cast("int").alias("attempts"),
    )
    outcome = (
        F.when(F.isnull("status_payload_id"), "status_failed")
        .when(F.isnull("weather_payload_id"), "weather_failed")
        .otherwise("complete")
    )
    return polls.withColumn("outcome", outcome)


def status_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest status documents and return the stored entries, with ``entry_no`` 0 for rejected or empty documents."""
    warehouse = Warehouse.scratch(spark)
    ingest_status(read_table(spark, data_dir, "status_payloads"), warehouse)
    snapshots = warehouse.table("status_snapshots").read()
    accepted = snapshots.select(
        "*", F.posexplode_outer("lines").alias("index", "entry")
    ).select(
        oid_to_payload_id("oid").alias("payload_id"),
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("entry_no"),
        "timestamp_text",
        "timestamp_unix",
        "entry.*",
    )
    rejected = warehouse.table("rejected_status_payloads").read()
    return union_by_name(
        accepted, rejected.selectExpr("payload_id", "0 AS entry_no", "reject_reason")
    )


def weather_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather documents and return the observation or reject reason for each."""
    warehouse = Warehouse.scratch(spark)
    ingest_weather(read_table(spark, data_dir, "weather_payloads"), warehouse)
    observations = warehouse.table("weather_observations").read()
    accepted = observations.select(
        F.col("observation_id").alias("payload_id"),
        *CURRENT_KEYS,
        *REQUIRED_PATHS,
        F.array_join(F.sort_array(F.json_object_keys("extras")), ",").alias(
            "extra_keys"
        ),
    )
    return union_by_name(
        accepted,
        warehouse.table("rejected_weather_payloads")
        .read()
        .select("payload_id", "reject_reason"),
    )


def collect_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every poll, with one retry per step, and return the poll log."""
    warehouse = Warehouse.scratch(spark)
    collect(
        *read_tables(spark, data_dir, "status_payloads", "weather_payloads"), warehouse
    )
    return warehouse.table("poll_log").read()


def payloads_to_rain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay frequency in rainy and dry weather using only the raw payloads."""
    status, weather = read_tables(
        spark, data_dir, "status_payloads", "weather_payloads"
    )
    return build_rain_report(status, weather, Warehouse.scratch(spark)).drop(
        "service_change_rate"
    )
