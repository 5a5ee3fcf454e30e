"""Helpers for running vectorized Python UDFs over a text column."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from railgauge.llm.arrays import iter_bounded_slices
from railgauge.llm.frames import with_struct_fields

# Intermediate arrays use tens of bytes per byte of text, plus a fixed overhead of a few hundred bytes per row.
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
# Each task holds several off-heap copies of an Arrow batch, and Spark allows batches of up to 64 MB by default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _SLICE_BYTES


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster it must already be installed."""
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def sanitize_text(text_column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, as the workers require."""
    return F.make_valid_utf8(F.coalesce(F.col(text_column), F.lit("")))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about ``target_bytes`` to bound worker memory regardless of batch size."""
    for row_slice in iter_bounded_slices(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, target_bytes
    ):
        yield texts[row_slice]


def with_text_results(
    df: DataFrame, text_column: str, batch_fn: Callable[[pa.Array], tuple], ddl: str
) -> DataFrame:
    """Apply ``batch_fn`` to slices of the text column and add its outputs as the columns in ``ddl``, in order.

    Only the text column is sent to Python, and there is no shuffle. ``batch_fn`` is broadcast once per executor,
    along with any model it is bound to. Also sets the session's Arrow batch size if it is not already configured.
    """
    spark = df.sparkSession
    add_package_to_worker_path(spark)
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    @F.arrow_udf(schema)
    def compute_text_results(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for text_slice in iter_text_slices(texts):
            columns = [
                pa.array(values).cast(field.type)
                for values, field in zip(broadcast_fn.value(text_slice), arrow_type)
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # The UDF is deterministic; marking it nondeterministic stops a downstream filter from evaluating it twice.
    return with_struct_fields(
        df, compute_text_results.asNondeterministic()(sanitize_text(text_column))
    )
