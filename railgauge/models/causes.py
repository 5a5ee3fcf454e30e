"""Delay cause classification from notice text, using keyword matches as weak labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.status import OTHER_CAUSE, keyword_cause
from railgauge.functions.text import terms
from railgauge.models.training import fit_on_tokens, hash_words, held_out
from railgauge.plans.readings import to_boards, entries
from railgauge.session import materialize
from railgauge.sources.inputs import read_table


def classify_delay_causes(snapshots: DataFrame) -> DataFrame:
    """Predict the cause of each distinct delay notice, with a confidence score.

    Keywords provide the labels and are excluded from the features, so the multinomial logistic regression
    must learn from the surrounding words. This lets it generalize to notices without a keyword.
    """
    delayed = entries(to_boards(snapshots)).filter(
        "delay = 1 AND raw_text IS NOT NULL AND timestamp_unix IS NOT NULL"
    )
    notices = delayed.groupBy("raw_text").agg(
        F.min("timestamp_unix").alias("first_unix")
    )
    words = F.filter(
        F.array_distinct(terms("raw_text", shortest=1)),
        lambda word: keyword_cause(word) == OTHER_CAUSE,
    )
    # Append a placeholder token so the vocabulary is non-empty even if the notices contain only keywords.
    features = {
        "keyword_cause": keyword_cause("raw_text"),
        "tokens": F.array_append(hash_words(words), ""),
    }
    examples = materialize(notices.withColumns(features))
    examples = examples.withColumn(
        "held_out", held_out(examples, "first_unix", "raw_text")
    )

    train_df = examples.filter("NOT held_out")
    classes = F.lit(
        sorted(train_df.agg(F.collect_set("keyword_cause")).first()[0]) or [OTHER_CAUSE]
    )
    cause, confidence = classes[0], F.lit(1.0)
    if not train_df.filter(F.col("keyword_cause") != cause).isEmpty():
        labeled = train_df.select(
            "tokens",
            (F.array_position(classes, F.col("keyword_cause")) - 1).alias("label"),
        )
        regression = LogisticRegression(
            family="multinomial", regParam=0.002, standardization=False, tol=1e-3
        )
        examples = fit_on_tokens(labeled, regression).transform(examples)
        cause = classes[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array("probability"))
    return examples.select(
        "raw_text",
        "held_out",
        "keyword_cause",
        cause.alias("predicted_cause"),
        confidence.alias("confidence"),
    )


def delay_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct delay notice using the words surrounding the cause keywords."""
    return classify_delay_causes(read_table(spark, data_dir, "status_snapshots"))
