"""Queries that take ``(spark, sf_dir)`` and run each operator with production settings on a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.llm.byte_pairs import Vocabulary
from railgauge.llm.corpus import in_fold, read_corpus
from railgauge.llm.decontamination import find_contamination
from railgauge.llm.hamming_search import find_nearest_neighbours, binary_quantize
from railgauge.llm.language import fit_languages, label_languages
from railgauge.llm.line_dedup import remove_repeated_runs
from railgauge.llm.near_dedup import find_near_duplicates
from railgauge.llm.packing import chunk_documents, pack_chunks
from railgauge.llm.quality import fit_quality, score_quality
from railgauge.llm.token_counts import count_tokens
from railgauge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from railgauge.operators.joins import broadcast_if_small

GOOD_FROM, TOXIC_FROM = 0.3, 0.7
EOS_TOKEN_ID = 1
TOKEN_LIMIT = 1024
QUERY_SAMPLE_INTERVAL = 20
# (held-out fold, number of folds) for each model.
QUALITY_FOLD = (0, 5)
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (1, 3)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    cleaned = remove_repeated_runs(read_corpus(spark, sf_dir, "documents"))
    line_count = F.aggregate(
        "removed_runs",
        F.lit(0),
        lambda acc, run: acc + run["last_line"] - run["first_line"] + 1,
    )
    return cleaned.select(
        "doc_id", "text", line_count.alias("removed_lines"), "removed_runs"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding by Hamming distance between sign bits."""
    embeddings = read_corpus(spark, sf_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return find_nearest_neighbours(
        codes.filter(F.col("id") % QUERY_SAMPLE_INTERVAL == 0), codes
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and the span of its highest-attention passage."""
    model = fit_quality(_load_training_documents(spark, sf_dir, QUALITY_FOLD))
    scored = score_quality(read_corpus(spark, sf_dir, "documents"), model)
    return scored.select(
        *_prediction_columns("quality", GOOD_FROM, QUALITY_FOLD),
        "passages",
        "focus_start",
        "focus_end"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed training sequences of 2,048 tokens."""
    return pack_document_chunks(read_corpus(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    scored = score_toxicity(
        read_corpus(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return scored.select(*_prediction_columns("toxicity", TOXIC_FROM, TOXICITY_FOLD))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's dominant language and per-language spans."""
    documents = read_corpus(spark, sf_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    labelled = label_languages(documents, fit_languages(documents.filter(~held_out)))
    score = F.col("lang_share").alias("score")
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", score, "lang_spans"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(read_corpus(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "is_duplicate"
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag and the spans that overlap benchmark items."""
    flagged = find_contamination(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "overlaps")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document in bytes and tokens."""
    return count_tokens(read_corpus(spark, sf_dir, "documents"), Vocabulary()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_pretokens",
        "n_whole",
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``sf_dir``, excluding the held-out fold."""
    return fit_toxicity(_load_training_documents(spark, sf_dir, TOXICITY_FOLD))


def pack_document_chunks(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Chunk and pack ``documents``, returning each chunk's position, token ID checksum and ``passthrough_columns``."""
    chunks = chunk_documents(documents, Vocabulary(), EOS_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    chunks = chunks.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )
    chunk_columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    packed = pack_chunks(
        chunks.select(*chunk_columns, "loss_tokens", *passthrough_columns)
    )
    return packed.select(*chunk_columns, "sequence_id", "offset", *passthrough_columns)


def _load_training_documents(
    spark: SparkSession, sf_dir: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus(spark, sf_dir, "labels").filter(~in_fold(*fold))
    return read_corpus(spark, sf_dir, "documents").join(
        broadcast_if_small(labels), "doc_id"
    )


def _prediction_columns(
    score_column: str, threshold: float, fold: tuple[int, int]
) -> list[Column]:
    predicted = (F.col(score_column) >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        in_fold(*fold).alias("held_out"),
        F.col(score_column).alias("score"),
        predicted,
    ]
