"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(source: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(source) if isinstance(source, str) else source


def to_flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 if there are no non-null values."""
    return F.coalesce(
        F.sum(value if where is None else F.when(where, column(value))), F.lit(0)
    )


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so the optimizer does not inline it into downstream filters.

    Predicate pushdown moves a filter below the projection and inlines the projected expression, so a
    document would be parsed again for each reference. Generator output is never inlined.
    """
    return F.explode(F.array(expression))
