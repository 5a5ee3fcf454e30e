"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and processes all of
``docs``. Every stage except the last returns only the ``documents`` columns. In every stage, empty input produces
empty output, rows are never dropped for nulls in ``doc_id``, ``lang``, ``source`` or ``n_chars``, text is never
truncated, and rows with the same id and text count as one document and are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm.corpus import read_corpus
from railgauge.llm.decontamination import flag_contamination
from railgauge.llm.frames import stored
from railgauge.llm.line_dedup import remove_repeated_runs
from railgauge.llm.near_dedup import find_near_duplicates
from railgauge.llm.queries import TOXIC_FROM, pack_document_chunks, toxicity_model
from railgauge.llm.toxicity import score_toxicity

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null text is scored as empty."""
    scored_df = score_toxicity(docs.select(COLUMNS), toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("toxicity") < TOXIC_FROM).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and update ``n_chars`` for modified text.

    Documents left blank by deduplication are dropped. Documents that were already null or blank are kept.
    """
    is_modified = F.size("removed_runs") > 0
    n_chars = F.when(is_modified, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    deduped_df = remove_repeated_runs(docs.select(COLUMNS)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return (
        find_near_duplicates(docs.select(COLUMNS))
        .filter(~F.col("is_duplicate"))
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their token ``ids`` and sequence positions. Null text is treated as empty."""
    return pack_document_chunks(docs.select(COLUMNS), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
