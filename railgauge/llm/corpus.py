"""Table schemas, loading and fold assignment for a training corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<corpus_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def in_fold(fold: int, num_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col(id_column).cast("string")) % num_folds).eqNullSafe(fold)
