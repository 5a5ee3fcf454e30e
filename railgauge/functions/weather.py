"""Measures derived from a weather observation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from railgauge.functions.basics import ColumnOrName
from railgauge.functions.text import keyword_flag
from railgauge.settings import RAIN_KEYWORD, SCALED_MEASURES


def raining(summary: ColumnOrName = "summary") -> Column:
    """Return 1 if the summary mentions rain, else 0. Drizzle and null summaries return 0."""
    return keyword_flag(summary, RAIN_KEYWORD)


def scale_measures() -> dict[str, Column]:
    """Scale fractional measures by 100 so they can be charted alongside counts. Nulls are preserved."""
    return {
        name: F.col(source).cast("double") * 100
        for name, source in SCALED_MEASURES.items()
    }
