"""Partial updates and upserts by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.functions.basics import column


def merge_patches(
    patches: DataFrame, key: str, order_by: str, fields: Sequence[str]
) -> DataFrame:
    """Merge each key's patches into a single patch equivalent to applying them in ``order_by`` order.

    Each patch field is a struct with one member, ``value``. A null struct leaves the field unchanged,
    while a null value sets it to null. ``updates_applied`` counts the distinct values of ``order_by``.
    """
    latest = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_by))).alias(name)
        for name in fields
    ]
    return patches.groupBy(key).agg(
        *latest, F.count_distinct(order_by).alias("updates_applied")
    )


def apply_patches(
    target: DataFrame,
    patches: DataFrame,
    key: str,
    fields: Sequence[str],
    upsert: bool,
    compare_as: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Apply merged ``patches`` to ``target``, setting ``updates_applied`` on the rows that have a patch.

    A patch for an unknown key is inserted if ``upsert`` is set and ignored otherwise. ``outcome`` is ``inserted``,
    ``updated`` or ``unchanged``. ``compare_as`` maps fields to functions that normalize them for comparison.
    """
    patched_cols = {}
    outcome = F.when(F.isnull("_stored"), "inserted").when(
        F.isnull("updates_applied"), "unchanged"
    )
    for name in fields:
        patch = F.col(f"_patch_{name}")
        normalize = (compare_as or {}).get(name, column)
        patched_cols[name] = F.when(patch.isNull(), F.col(name)).otherwise(
            patch["value"]
        )
        outcome = outcome.when(
            ~normalize(patched_cols[name]).eqNullSafe(normalize(F.col(name))), "updated"
        )
    renamed_patches = patches.withColumnsRenamed(
        {name: f"_patch_{name}" for name in fields}
    )
    return (
        target.withColumn("_stored", F.lit(True))
        .join(renamed_patches, key, "full" if upsert else "left")
        .withColumns(patched_cols | {"outcome": outcome.otherwise("unchanged")})
        .select(*target.columns, "updates_applied", "outcome")
    )
