"""Export DataFrames to external systems through Spark connectors."""

import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.session import create_local_df
from railgauge.sources.folders import Folder


@dataclass(frozen=True)
class Sink:
    """An export target defined by ``connector`` and ``options``, e.g. a file ``path``, search index or Kafka topic.

    Connectors other than file formats must be on the session's classpath. Kafka rows must use the message schema.
    """

    connector: str
    options: Mapping[str, str]

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the sink and return the number of rows written."""
        return self._save(df, "append", self.options)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the sink with ``df`` and return the number of rows written.

        Files are written to a staging directory and swapped in when complete, so a failed export leaves the previous
        one intact. On success, the previous export is kept next to the target as ``_<name>-before-<id>``.
        """
        if "path" not in self.options:
            return self._save(df, "overwrite", self.options)
        (parent, name), version = (
            posixpath.split(self.options["path"].rstrip("/")),
            uuid.uuid4().hex,
        )
        paths = [
            posixpath.join(parent, dir_name)
            for dir_name in (name, f"_{name}-{version}", f"_{name}-before-{version}")
        ]
        row_count = self._save(df, "errorifexists", {**self.options, "path": paths[1]})
        target, staging, backup = (Folder(df.sparkSession, path) for path in paths)
        if target.exists():
            target.move_to(backup)
        staging.move_to(target)
        return row_count

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the sink's current contents, or return an empty DataFrame if its path does not exist."""
        if "path" in self.options and not Folder(spark, self.options["path"]).exists():
            return create_local_df(spark, [], schema)
        return (
            spark.read.format(self.connector)
            .options(**self.options)
            .schema(schema)
            .load()
        )

    def _save(self, df: DataFrame, mode: str, options: Mapping[str, str]) -> int:
        if self.connector == "kafka":
            df = df.selectExpr("msg_key AS key", "msg_value AS value")
        write_metrics = Observation()
        writer = df.observe(write_metrics, F.count("*").alias("rows")).write
        writer.format(self.connector).options(**options).mode(mode).save()
        return write_metrics.get["rows"]
