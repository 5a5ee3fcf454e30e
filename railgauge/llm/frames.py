"""DataFrame utilities shared by the operators."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from railgauge.session import new_scratch_path

NULL_ID_SENTINEL = 2**63 - 1
_BROADCAST_RECORDS = 500_000


def materialize_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Write ``rows`` to shared scratch storage and read them back, collecting metrics during the write.

    The result survives executor loss. Unlike a checkpoint, it is computed once, is compressed, supports
    column pruning, and gives the optimizer size statistics.
    """
    path = new_scratch_path(rows.sparkSession)
    observation = Observation()
    observed = (
        rows.observe(
            observation, *(value.alias(name) for name, value in measures.items())
        )
        if measures
        else rows
    )
    observed.write.option("compression", "zstd").option(
        "parquet.block.size", 32 << 20
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if measures else {}
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage."""
    return materialize_with_metrics(rows)[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` to shared scratch storage and return the result with its row count."""
    materialized = stored(rows)
    return materialized, materialized.count()


def fits_broadcast(records: int) -> bool:
    """Return whether this number of fixed-width records is within the broadcast threshold."""
    return records <= _BROADCAST_RECORDS


def broadcast_if_fits(rows: DataFrame, records: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its fixed-width record count, ``records``, is within the threshold."""
    return F.broadcast(rows) if fits_broadcast(records) else rows


def prepare_lookup(rows: DataFrame, max_records: int) -> DataFrame:
    """Prepare an aggregate of at most ``max_records`` fixed-width records for a join whose other side may be skewed.

    Small aggregates are broadcast. Larger ones are materialized, because adaptive query execution splits a skewed
    partition only if neither side of the join comes directly from an aggregation.
    """
    return F.broadcast(rows) if fits_broadcast(max_records) else stored(rows)


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` as a top-level column."""
    name = unique_column_name()
    return flatten_struct(rows.withColumn(name, struct_expr), name)


def flatten_struct(rows: DataFrame, name: str) -> DataFrame:
    """Replace the struct column ``name`` with its fields."""
    return rows.withColumns(
        {field: F.col(name)[field] for field in rows.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``lookup`` as one struct column to avoid name collisions. Return the DataFrame and the column name.

    ``keys`` maps each join key column of ``lookup`` to the matching expression on ``rows``. The keys are computed
    before the join, so a text column needed only for its hash is not shuffled.
    """
    name = unique_column_name()
    packed = lookup.select(
        *(F.col(key).alias(name + key) for key in keys),
        F.struct(*(column for column in lookup.columns if column not in keys)).alias(
            name
        ),
    )
    join_keys = {name + key: value for key, value in keys.items()}
    return (
        rows.withColumns(join_keys)
        .join(packed, list(join_keys), "left")
        .drop(*join_keys),
        name,
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null struct key that identifies documents and sorts by id, even with duplicate or null ids.

    Rows with the same id and text share a key. Different texts with the same id sort by hash; null ids sort last.
    """
    return F.struct(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_column).alias("variant"),
    )
