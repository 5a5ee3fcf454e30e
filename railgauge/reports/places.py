"""Reports on delay locations, based on details parsed from the notices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgauge.functions import notices
from railgauge.functions.status import OTHER_CAUSE, keyword_cause
from railgauge.functions.text import plain_text
from railgauge.plans.readings import distinct_notices, load_readings
from railgauge.session import materialize
from railgauge.settings import CAUSE_KEYWORDS
from railgauge.sources.inputs import read_table

CAUSES = (*CAUSE_KEYWORDS.values(), OTHER_CAUSE)


def extract_notice_details(readings: DataFrame, feed_routes: DataFrame) -> DataFrame:
    """Extract the station, direction, routes, service effect and cause from each distinct notice.

    ``routes`` holds the badges that match a configured route, and ``lines`` holds the lines of those routes.
    ``cause`` matches keywords in the cause clauses only, so a station called Signalbox is not
    misclassified as a signal problem. Details missing from a notice are null.
    """
    # The routes are a config table that does not grow with the data, so every task can hold them as a lookup map.
    route_to_line = feed_routes.agg(
        F.map_from_entries(F.collect_list(F.struct("route", "line")))
    ).scalar()
    cleaned = distinct_notices(readings).withColumns(
        {"plain": plain_text("delay_text"), "line_of": route_to_line}
    )
    parsed = cleaned.withColumns(
        {
            "stations": notices.stations("delay_text"),
            "routes": F.array_intersect(
                notices.route_badges("plain"), F.map_keys("line_of")
            ),
            "reasons": F.array_distinct(notices.cause_clauses("plain")),
        }
    )
    lines = F.sort_array(
        F.array_distinct(F.transform("routes", lambda route: F.col("line_of")[route]))
    )
    return parsed.select(
        "delay_text",
        F.get("stations", 0).alias("station"),
        _array_join_or_null(F.col("stations"), "; ").alias("all_stations"),
        notices.direction("plain").alias("direction"),
        _array_join_or_null(F.col("routes"), ",").alias("routes"),
        _array_join_or_null(lines, ",").alias("lines"),
        notices.effect("plain").alias("effect"),
        _array_join_or_null(F.col("reasons"), "; ").alias("cause_text"),
        keyword_cause(F.array_join("reasons", " ")).alias("cause"),
        "first_unix",
        "last_unix",
        "readings",
    )


def extract_station_causes(readings: DataFrame) -> DataFrame:
    """Return a ``(station, cause, readings)`` row for each station-cause pair in each distinct notice.

    A station is paired with the causes in the same sentence or list item, falling back to causes from statements
    that name no station. A cause clause that matches no keyword, or a missing cause, is classified as ``other``.
    """

    def parse_statement(html: Column) -> Column:
        causes = F.flatten(
            F.transform(notices.cause_clauses(plain_text(html)), _extract_causes)
        )
        return F.struct(
            notices.stations(html).alias("stations"), causes.alias("causes")
        )

    def build_station_cause_pairs(statement: Column) -> Column:
        causes = _default_if_empty(statement["causes"], F.col("general"))

        def pair_with_causes(station: Column) -> Column:
            return F.transform(
                causes,
                lambda cause: F.struct(station.alias("station"), cause.alias("cause")),
            )

        return F.flatten(F.transform(statement["stations"], pair_with_causes))

    fallback_causes = F.flatten(
        F.filter("parts", lambda statement: F.size(statement["stations"]) == 0)[
            "causes"
        ]
    )
    return (
        distinct_notices(readings)
        .withColumn(
            "parts",
            F.transform(notices.split_statements("delay_text"), parse_statement),
        )
        .withColumn("general", _default_if_empty(fallback_causes, F.lit([OTHER_CAUSE])))
        .select(
            F.inline(
                F.array_distinct(
                    F.flatten(F.transform("parts", build_station_cause_pairs))
                )
            ),
            "readings",
        )
    )


def find_station_hotspots(readings: DataFrame) -> DataFrame:
    """Count notices per station and cause, and compute their ``lift`` over the network-wide cause distribution."""
    grouped = extract_station_causes(readings).groupBy("station", "cause")
    counts = materialize(
        grouped.agg(F.count("*").alias("notices"), F.sum("readings").alias("readings"))
    )
    cause_shares = [
        F.sum(F.when(F.col("cause") == cause, F.col("notices"))) / F.sum("notices")
        for cause in CAUSES
    ]
    network_share = counts.agg(
        F.map_from_arrays(F.lit(list(CAUSES)), F.array(*cause_shares))
    ).scalar()[F.col("cause")]
    station_share = F.col("notices") / F.sum("notices").over(
        Window.partitionBy("station")
    )
    return counts.withColumn("station_share", station_share).withColumn(
        "lift", F.col("station_share") / network_share
    )


def _extract_causes(reason: Column) -> Column:
    matched_keywords = F.filter(
        F.lit(list(CAUSE_KEYWORDS.values())), lambda keyword: reason.contains(keyword)
    )
    return _default_if_empty(matched_keywords, F.lit([OTHER_CAUSE]))


def _default_if_empty(values: Column, fallback: Column) -> Column:
    return F.when(F.size(values) > 0, values).otherwise(fallback)


def _array_join_or_null(values: Column, separator: str) -> Column:
    return F.nullif(F.array_join(values, separator), F.lit(""))


def notice_detail_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the station, direction, routes and cause of every distinct notice."""
    return extract_notice_details(
        load_readings(spark, data_dir), read_table(spark, data_dir, "feed_routes")
    )


def cause_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how overrepresented each cause is at each station relative to the whole network."""
    return find_station_hotspots(load_readings(spark, data_dir))
