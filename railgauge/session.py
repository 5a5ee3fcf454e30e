"""SparkSession setup and helpers for checkpointing and caching intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railgauge.settings import TASK_SHUFFLE_BYTES

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Artifact isolation gives each stream its own class loader, which recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Cluster and ``spark-submit`` settings override these defaults.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Snapshots compress 20x and explode to one row per line, so even a small shuffle benefits from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The first micro-batch of a large backlog can hold more state than fits in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession, leaving resource sizing to ``spark-submit``. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("railgauge").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting. It gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="railgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/railgauge-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Without this, a small cached result keeps as many partitions as the session's largest shuffle.
    with session_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of the block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


@contextmanager
def small_partitions(spark: SparkSession, at_least: int = 1) -> Iterator[None]:
    """Cap the advisory shuffle partition size at ``TASK_SHUFFLE_BYTES`` for the duration of the block.

    AQE sizes partitions by compressed bytes, and repetitive snapshots decompress to many times that size. It coalesces
    sort and aggregation partitions but never splits them, so ``at_least`` sets a minimum initial partition count.
    """
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    count_key = "spark.sql.shuffle.partitions"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(size_key)
        )
    )
    num_partitions = max(int(spark.conf.get(count_key)), at_least)
    with session_setting(
        spark, size_key, min(advisory_bytes, TASK_SHUFFLE_BYTES)
    ), session_setting(spark, count_key, num_partitions):
        yield


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
