"""Delay episodes and state transitions derived from each line's consecutive readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgauge.functions.status import service_state
from railgauge.operators.runs import Measures, collapse_runs
from railgauge.operators.sequences import with_next
from railgauge.settings import CAUSE_KEYWORDS, MAX_GAP_SECONDS, POLL_SECONDS

CAUSE_MEASURES: Measures = {cause: F.max for cause in CAUSE_KEYWORDS}


def find_delayed_runs(
    readings: DataFrame, state: Sequence[str] = (), measures: Measures | None = None
) -> DataFrame:
    """Return each line's runs of consecutive delayed readings, also splitting when a ``state`` column changes."""
    options = {
        "max_gap": MAX_GAP_SECONDS,
        "measures": measures,
        "only": F.col("delay") == 1,
    }
    return collapse_runs(
        readings, ["line"], "timestamp_unix", state=["delay", *state], **options
    ).drop("delay")


def build_episodes(readings: DataFrame, measures: Measures | None = None) -> DataFrame:
    """Return one row per run of consecutive delayed readings on a line.

    An episode ends on a non-delayed status (``end_seen`` is true) or a polling outage (false).
    ``duration_seconds`` includes one poll interval for the last reading.
    """
    derived_cols = {
        "end_seen": F.coalesce(
            F.col("next_unix") - F.col("end_unix") <= MAX_GAP_SECONDS, F.lit(False)
        ),
        "duration_seconds": F.col("end_unix") - F.col("start_unix") + POLL_SECONDS,
    }
    return (
        find_delayed_runs(readings, measures=measures)
        .withColumnRenamed("length", "readings")
        .withColumns(derived_cols)
    )


def count_transitions(readings: DataFrame) -> DataFrame:
    """Count the state transitions between consecutive readings of each line.

    ``to_state`` is null when there is no next reading within ``MAX_GAP_SECONDS``.
    """
    states = readings.select(
        "line", "timestamp_unix", service_state("status").alias("state")
    )
    pairs = with_next(
        states, ["line"], "timestamp_unix", MAX_GAP_SECONDS, carry=["state"]
    )
    transitions = pairs.selectExpr(
        "line", "state AS from_state", "next_state AS to_state"
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("transitions")
    )
