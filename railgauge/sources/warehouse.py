"""The warehouse directory that holds the jobs' tables, topics and streaming checkpoints."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.schemas import TABLES, TOPICS
from railgauge.session import create_local_df, new_scratch_path
from railgauge.sources.exports import Sink
from railgauge.sources.tables import Load, Table
from railgauge.sources.topics import Topic


@dataclass(frozen=True)
class Warehouse:
    """Access to all job output, stored under ``root`` on shared storage."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory, for a one-off run."""
        return cls(spark, new_scratch_path(spark))

    def table(self, name: str) -> Table:
        """Return a table declared in ``schemas.TABLES``. It reads as empty until the first write."""
        return (
            self.topic(name)
            if name in TOPICS
            else Table(self.spark, f"{self.root}/{name}", TABLES[name])
        )

    def topic(self, name: str) -> Topic:
        """Return the raw topic ``status_messages`` or the enriched topic ``processed_messages``."""
        return Topic(self.spark, f"{self.root}/{name}", TABLES[name])

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/streams/{job}/checkpoint"

    def state(self, job: str, name: str) -> Table:
        """Return a state table that is private to a streaming job."""
        return Table(self.spark, f"{self.root}/streams/{job}/{name}", TABLES[name])

    def quarantine(self, source: str, rows: DataFrame, name: str | None = None) -> Load:
        """Insert the ``rows`` that have a ``reject_reason`` into ``rejected_<source>``, skipping duplicates."""
        table = self.table(f"rejected_{source}")
        rejected = rows.filter("reject_reason IS NOT NULL").select(
            table.layout.schema.names
        )
        return table.insert_new(rejected.distinct(), name)

    def deliver(self, topic: str, load: Load, sink: Sink) -> None:
        """Write the messages of one topic load to ``sink``, unless that load was already delivered.

        Delivery is at-least-once: it is logged after the sink write, so a failure in between causes a redelivery.
        """
        log = self.state(f"deliver-{topic}", "delivery_log")
        if all(committed.name != load.name for committed in log.recent_loads()):
            sent_count = sink.append(self.topic(topic).read_loads(load))
            log.append(
                create_local_df(
                    self.spark, [(load.name, sent_count)], log.layout.schema
                ),
                load.name,
            )

    def delivered(self, topic: str) -> int:
        """Return the number of messages delivered from ``topic`` so far."""
        return (
            self.state(f"deliver-{topic}", "delivery_log")
            .read()
            .agg(total("messages"))
            .first()[0]
        )


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the decoded ``rows`` that have no ``reject_reason``, dropping that column."""
    return rows.filter("reject_reason IS NULL").drop("reject_reason")


def clear_source_if_accepted(rows: DataFrame, source_col: str) -> DataFrame:
    """Set the raw ``source_col`` to null on accepted rows, e.g. before caching. Only quarantined rows need it."""
    return rows.withColumn(
        source_col, F.when(F.col("reject_reason").isNotNull(), F.col(source_col))
    )
