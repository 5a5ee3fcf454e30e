"""Size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.llm.frames import stored
from railgauge.llm.workers import sanitize_text


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes collected to the driver for training."""

    rows: int
    text_bytes: int


def collect_training_sample(
    examples: DataFrame, text_column: str, label_column: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect a deterministic sample of untruncated texts and their labels, independent of partitioning.

    Unlabelled rows are dropped, null texts are treated as empty, and rows are deduplicated by text and label.
    If the data exceeds ``limits``, labels are sampled in proportion to the square root of their frequency, so that
    rare labels are still represented. A text that exceeds the byte limit on its own is skipped.
    """
    labelled = examples.select(
        sanitize_text(text_column).alias("text"), F.col(label_column).alias("label")
    )
    labelled = labelled.filter(F.col("label").isNotNull()).withColumn(
        "draw", F.xxhash64("text", "label")
    )
    candidates = stored(
        labelled.select(
            "draw", "label", F.octet_length("text").alias("bytes")
        ).distinct()
    )
    priority = F.abs(F.col("draw").cast("double")) * F.sqrt("count")
    top_rows = (
        candidates.join(candidates.groupBy("label").count(), "label")
        .filter(F.col("bytes") <= limits.text_bytes)
        .orderBy(priority, "draw")
        .limit(limits.rows)
        .select("draw", "bytes")
        .toArrow()
    )
    sample_keys = top_rows.select(["draw"]).filter(
        np.cumsum(top_rows["bytes"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    )
    sample_keys_df = F.broadcast(
        examples.sparkSession.createDataFrame(sample_keys, "draw long")
    )
    sample = (
        labelled.join(sample_keys_df, "draw", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
