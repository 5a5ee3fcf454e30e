"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.session import create_local_df

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "document",
    "node",
    "root",
    "position",
    "length",
    "rank",
    "key",
    "hash",
    "words",
    "seed",
    "shard",
    "item",
    "item_id",
    "found",
    "runs",
    "label",
    "draw",
    "count",
    "bytes",
    "at",
    "salt",
    "period",
    "entry",
    "ids",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "\n",
    "42",
    "?!",
    "\u0301",
    "x",
    "\0",
    "😀 é 中文",
    "word " * 250_000 + "end",
    "y" * 50_000,
]


def make_df(spark, rows, schema: str) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark, texts) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def preserves_conflicting_columns(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def generate_text(
    seed, num_words: int, syllables=("ka", "lo", "mi", "ne", "su", "ra", "to", "vi")
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: str = "new") -> str:
    """Replace the word at each of ``positions`` with ``tag`` followed by its index."""
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(text.split())
    )
