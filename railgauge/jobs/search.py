"""Inverted index and BM25-ranked search over delay notices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.text import strip_markup
from railgauge.operators.joins import salted_lookup_join
from railgauge.operators.reshape import union_by_name
from railgauge.plans.readings import distinct_notices, build_readings
from railgauge.schemas import STRING, build_struct
from railgauge.session import cached, create_local_df
from railgauge.sources.inputs import read_table
from railgauge.sources.warehouse import Warehouse

SAVED_SEARCHES = (
    "signal relay fault",
    "sick rider",
    "NYPD officers",
    "rain water tunnel",
)
# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_EFFECT = 1.2, 0.75


def index_notices(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild ``notice_index``, the inverted index of all terms in all delay notices.

    The index has one row per (term, notice) with the term's BM25 score, plus one null-term row per notice holding
    its text. Keeping both in one table lets the index be replaced atomically.
    """
    notice_columns = {
        "notice": F.unhex(F.md5("delay_text")),
        "terms": _tokenize("delay_text"),
    }
    with cached(
        distinct_notices(build_readings(snapshots)).withColumns(notice_columns)
    ) as notices:
        notice_count, mean_length = notices.agg(
            F.count("*"), F.avg(F.size("terms"))
        ).first()
        terms = notices.select(
            "notice", F.size("terms").alias("length"), F.explode("terms").alias("term")
        )
        postings = terms.groupBy("term", "notice", "length").agg(
            F.count("*").alias("occurrences")
        )
        doc_frequencies = postings.groupBy("term").agg(F.count("*").alias("holders"))

        idf = F.log1p(
            (notice_count - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
        )
        length_norm = _SATURATION * (
            1
            - _LENGTH_EFFECT
            + _LENGTH_EFFECT * F.col("length") / F.lit(mean_length or 1)
        )
        score = (
            idf
            * (_SATURATION + 1)
            * F.col("occurrences")
            / (F.col("occurrences") + length_norm)
        )
        scored_postings = salted_lookup_join(
            postings, doc_frequencies, "term", spread_by="notice"
        ).withColumn("score", score)
        warehouse.table("notice_index").replace(
            union_by_name(
                scored_postings, notices.select("notice", "delay_text", "readings")
            )
        )


def search(index: DataFrame, search_texts: Sequence[str]) -> DataFrame:
    """For each query, return the notices matching any term, with scores. Only the query terms' postings are read."""
    queries = create_local_df(
        index.sparkSession, zip(set(search_texts)), build_struct(search_text=STRING)
    )
    query_terms = queries.withColumn(
        "term", F.explode(F.array_distinct(_tokenize("search_text")))
    )
    postings = index.filter(
        F.col("term").isin([row.term for row in query_terms.collect()])
    ).join(F.broadcast(query_terms), "term")
    scores = postings.groupBy("search_text", "notice").agg(
        F.sum("score").alias("score")
    )
    notices = index.filter("term IS NULL").drop("score")
    return scores.join(notices, "notice").select(
        "search_text", "delay_text", "readings", "score"
    )


def _tokenize(text_column: str) -> Column:
    return F.transform(
        F.regexp_extract_all(strip_markup(text_column), F.lit(r"[\p{L}\p{Nd}]+"), 0),
        F.lower,
    )


def notice_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the delay notices and run the saved searches."""
    warehouse = Warehouse.scratch(spark)
    index_notices(read_table(spark, data_dir, "status_snapshots"), warehouse)
    return search(warehouse.table("notice_index").read(), SAVED_SEARCHES)
