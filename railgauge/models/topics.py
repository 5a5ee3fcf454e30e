"""Topic clustering of delay notices, to find recurring causes beyond the three keywords."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.notices import cause_clauses
from railgauge.functions.status import keyword_cause
from railgauge.functions.text import plain_text, terms
from railgauge.operators.joins import salted_lookup_join
from railgauge.plans.readings import distinct_notices, load_readings
from railgauge.session import materialize

# Stems that are too common across causes to discriminate between them.
_RAILWAY_STOP_WORDS = (
    "train",
    "track",
    "platform",
    "station",
    "carriage",
    "tunnel",
    "line",
    "service",
    "delay",
)


def assign_notice_topics(readings: DataFrame) -> DataFrame:
    """Assign each distinct notice to a cause topic. The number of topics is inferred from the data.

    Notices are assigned by their first cause clause. Each ``topic`` is named after its most frequent phrase, and
    ``topic_notices`` counts mentions of all its phrases across notices. Notices without a cause clause get the
    topic ``unstated``.
    """
    reasons = F.array_distinct(cause_clauses(plain_text("delay_text")))
    notices = materialize(distinct_notices(readings).withColumn("reasons", reasons))
    mentions = notices.select(F.explode("reasons").alias("cause_text"))
    phrases = mentions.groupBy("cause_text").agg(F.count("*").alias("notices"))
    primary_causes = notices.withColumn("cause_text", F.get("reasons", 0))
    assigned = salted_lookup_join(
        primary_causes, _cluster_phrases(phrases), "cause_text", spread_by="delay_text"
    )
    return assigned.fillna({"topic": "unstated"}).select(
        "delay_text",
        "topic",
        "topic_notices",
        "cause_text",
        keyword_cause("cause_text").alias("keyword_cause"),
        "first_unix",
        "readings",
    )


def _cluster_phrases(phrases: DataFrame) -> DataFrame:
    """Cluster phrases by label propagation over shared words, avoiding pairwise comparisons.

    Each phrase is first labeled with its anchor, the word with the highest corpus frequency. Each word then takes the
    most common label among its notices, and each phrase inherits its anchor's label. For example, "technicians
    replace a relay" is assigned to the signal topic because "technicians" mostly co-occurs with "signal".
    """
    words = materialize(
        phrases.withColumn("word", F.explode(_extract_content_stems("cause_text")))
    )
    word_counts = words.groupBy("word").agg(F.sum("notices").alias("spread"))
    weighted_words = salted_lookup_join(
        words, word_counts, "word", spread_by="cause_text"
    )
    anchors = materialize(
        weighted_words.groupBy("cause_text", "notices").agg(
            _max_by_weight("word", "spread").alias("anchor")
        )
    )

    word_anchor_pairs = words.join(anchors.drop("notices"), "cause_text")
    votes = word_anchor_pairs.groupBy("word", "anchor").agg(
        F.sum("notices").alias("votes")
    )
    word_labels = votes.groupBy("word").agg(
        _max_by_weight("anchor", "votes").alias("stem")
    )
    clustered = salted_lookup_join(
        anchors,
        word_labels.withColumnRenamed("word", "anchor"),
        "anchor",
        spread_by="cause_text",
    )
    clustered = materialize(clustered)

    topics = clustered.groupBy("stem").agg(
        _max_by_weight("cause_text", "notices").alias("topic"),
        F.sum("notices").alias("topic_notices"),
    )
    return salted_lookup_join(
        clustered.select("cause_text", "stem"), topics, "stem", spread_by="cause_text"
    )


def _max_by_weight(value_column: str, weight_column: str) -> Column:
    return F.max_by(value_column, F.struct(weight_column, value_column))


def _extract_content_stems(text_column: str) -> Column:
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = F.array_except(terms(text_column), stop_words)
    stems = F.transform(
        words,
        lambda word: F.regexp_replace(word, r"(?<=\w{4})(?:(?<=l)ling|ing|ed|s)$", ""),
    )
    return F.array_except(stems, F.lit(list(_RAILWAY_STOP_WORDS)))


def delay_notice_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct notice to a cause topic inferred from the notice text."""
    return assign_notice_topics(load_readings(spark, data_dir))
