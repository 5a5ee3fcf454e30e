"""Text analysis of delay notices.

A notice is repeated at every poll for as long as it is posted, so the reports deduplicate the texts
before tokenizing them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.status import OTHER_CAUSE, keyword_cause
from railgauge.functions.text import plain_text, terms
from railgauge.functions.times import local_date
from railgauge.operators.reshape import grouping_set_name
from railgauge.plans.readings import to_boards, entries, load_readings
from railgauge.sources.inputs import read_table

NOTICE_GRAINS = {
    "line_year": ["line", "local_year"],
    "line": ["line"],
    "year": ["local_year"],
    "total": [],
}


def extract_notice_text(readings: DataFrame) -> DataFrame:
    """Return the delay notice as plain text for each reading that has one."""
    with_notice = readings.filter("delay_text IS NOT NULL")
    return with_notice.select(
        "line", "timestamp_unix", plain_text("delay_text").alias("plain_text")
    )


def build_notice_catalog(readings: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty notice with its first and last timestamps, frequency and line count."""
    occurrences = (
        readings.filter("delay_text != ''")
        .groupBy("timestamp_unix", "delay_text")
        .agg(F.collect_list("line").alias("lines"))
        .select(
            "timestamp_unix", "delay_text", F.posexplode("lines").alias("index", "line")
        )
    )
    by_line = occurrences.groupBy("delay_text", "line").agg(
        F.min("timestamp_unix").alias("first_unix"),
        F.max("timestamp_unix").alias("last_unix"),
        F.count("*").alias("readings"),
        F.count_if(F.col("index") == 0).alias("feed_times"),
    )
    return by_line.groupBy("delay_text").agg(
        F.min("first_unix").alias("first_unix"),
        F.max("last_unix").alias("last_unix"),
        F.sum("readings").alias("readings"),
        F.sum("feed_times").alias("feed_times"),
        F.count("*").cast("int").alias("line_count"),
        F.min(F.struct("first_unix", "line"))["line"].alias("first_line"),
    )


def find_candidate_keywords(readings: DataFrame, top_n: int = 50) -> DataFrame:
    """Return candidate keywords: the ``top_n`` terms most typical of delay notices that match no cause keyword."""
    texts = (
        readings.filter("delay = 1 AND raw_text IS NOT NULL")
        .select("raw_text")
        .distinct()
    )
    labelled = texts.withColumn("explained", keyword_cause("raw_text") != OTHER_CAUSE)
    term_counts = (
        labelled.select(
            "explained", F.explode(F.array_distinct(terms("raw_text"))).alias("term")
        )
        .groupBy("term")
        .agg(
            F.count_if(~F.col("explained")).alias("unexplained_texts"),
            F.count_if("explained").alias("explained_texts"),
        )
        .filter("unexplained_texts > 0")
    )
    scored = term_counts.selectExpr(
        "explained_texts - unexplained_texts AS handicap", "*"
    )
    top_terms = scored.orderBy("handicap", "term").limit(top_n)
    sorted_terms = top_terms.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("podium")
    )
    return (
        sorted_terms.select(F.posexplode("podium"))
        .selectExpr("pos + 1 AS place", "col.*")
        .drop("handicap")
    )


def find_frequent_terms(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find the terms that make up at least ``min_percent`` of the tokens in each line's notices while delayed.

    Each distinct text is tokenized once and weighted by its reading count, which keeps exact counting cheap.
    """
    text_counts = (
        readings.filter("delay = 1 AND delay_text IS NOT NULL")
        .groupBy("line", "delay_text")
        .count()
    )
    tokens = text_counts.select(
        "line", "count", F.explode(terms("delay_text")).alias("term")
    )
    term_counts = tokens.groupBy("line", "term").agg(
        F.sum("count").alias("occurrences")
    )
    line_totals = term_counts.groupBy("line").agg(
        F.sum("occurrences").alias("line_total")
    )
    return term_counts.join(line_totals, "line").filter(
        F.col("occurrences") * 100 >= F.col("line_total") * min_percent
    )


def estimate_distinct_notices(snapshots: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count entries with a notice and estimate the distinct notice count at each of the ``NOTICE_GRAINS``.

    Only one HyperLogLog sketch per line and year is shuffled; coarser grains merge those sketches. With
    14 bits the standard error is about 0.8%.
    """
    with_year = snapshots.filter("timestamp_unix IS NOT NULL").withColumn(
        "local_year", F.year(local_date("timestamp_unix"))
    )
    notice_entries = entries(to_boards(with_year)).filter(
        "line IS NOT NULL AND delay_text != ''"
    )
    sketches = notice_entries.groupBy("line", "local_year").agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg(F.col("delay_text").cast("binary"), sketch_bits).alias(
            "sketch"
        ),
    )
    dimensions = NOTICE_GRAINS["line_year"]
    totals = sketches.groupingSets(list(NOTICE_GRAINS.values()), *dimensions).agg(
        grouping_set_name(NOTICE_GRAINS, dimensions).alias("grain"),
        F.sum("entries").alias("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_notices"),
    )
    return totals.select("grain", *dimensions, "entries", "distinct_notices")


def delay_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's HTML delay notice to plain text."""
    return extract_notice_text(load_readings(spark, data_dir))


def notice_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct delay notice, with when and on how many lines it appeared."""
    return build_notice_catalog(load_readings(spark, data_dir))


def unexplained_delay_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 50 terms most typical of delay notices that match no cause keyword."""
    return find_candidate_keywords(load_readings(spark, data_dir))


def approx_frequent_delay_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent terms in each line's delay notices, weighted by how long they were posted."""
    return find_frequent_terms(load_readings(spark, data_dir))


def approx_distinct_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of distinct delay notices per line and year, with totals."""
    return estimate_distinct_notices(read_table(spark, data_dir, "status_snapshots"))
