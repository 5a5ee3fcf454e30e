"""Read input tables by name and load the landing files written by pollers."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.basics import total
from railgauge.functions.times import floor_to_multiple
from railgauge.operators.spans import build_pruning_filter
from railgauge.schemas import TABLES, STRING, TOPICS, build_struct
from railgauge.session import create_local_df
from railgauge.settings import BATCH_BYTES, TASK_TEXT_BYTES
from railgauge.sources.folders import Folder
from railgauge.sources.tables import ROLL_UP
from railgauge.sources.topics import stream_parquet
from railgauge.sources.warehouse import Warehouse

_MIN_BYTES_PER_TASK = 64 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_OFFSET_BLOCK_SIZE = 64


def read_table(
    spark: SparkSession, data_dir: str, name: str, near: DataFrame | None = None
) -> DataFrame:
    """Read table ``name`` with its declared schema. ``data_dir`` contains ``<name>.parquet`` or is a warehouse.

    If ``near`` is given, the scan is pruned to the days present in that DataFrame.
    """
    if export_path := _find_export_path(spark, data_dir, name):
        df = spark.read.schema(TABLES[name].schema).parquet(export_path)
        return (
            df
            if near is None
            else df.filter(build_pruning_filter(near, TABLES[name].time)[1])
        )
    return Warehouse(spark, data_dir).table(name).read(near=near)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an append-only table as a stream. Files must be added in id or offset order.

    Warehouse topics guarantee this order, so their micro-batch size is capped even without ``max_batch_bytes``.
    """
    if export_path := _find_export_path(spark, data_dir, name):
        return stream_parquet(spark, export_path, TABLES[name].schema, max_batch_bytes)
    if name in TOPICS:
        return (
            Warehouse(spark, data_dir)
            .topic(name)
            .stream(max_batch_bytes or BATCH_BYTES)
        )
    stream_df = stream_parquet(
        spark, f"{data_dir}/{name}", TABLES[name].schema, max_batch_bytes
    )
    return stream_df.filter(
        ~F.col("_metadata.file_path").rlike(rf"/load=\d+-\w+-{ROLL_UP}/")
    )


def read_landing_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landing files, one document per file, using the schema of payload table ``name``.

    Files must be named ``<poll_id>-<payload_id>.<suffix>``, or ``<feed>-<payload_id>.<suffix>`` for
    realtime feeds. Any other name fails the job so that no file is silently dropped. Spark lists zero-byte
    files but does not scan them, so they are added from the file listing with an empty body.
    """
    schema = TABLES[name].schema
    poll_id_or_feed, payload_id = (
        F.regexp_extract("path", r"([^/]+)-(\d+)\.[^/.]+$", index) for index in (1, 2)
    )
    values = (payload_id, poll_id_or_feed, F.col("modificationTime"), F.col("content"))
    filename_check = F.assert_true(
        payload_id != "", F.concat(F.lit("not a payload file: "), "path")
    )
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    listing_df = create_local_df(
        spark, zip(files_df.inputFiles()), build_struct(file_path=STRING)
    )
    skipped_paths = [
        unquote(row.file_path)
        for row in listing_df.subtract(files_df.select(F.input_file_name())).collect()
    ]
    empty_files_df = create_local_df(
        spark,
        [(path, Folder(spark, path).modified(), 0, b"") for path in skipped_paths],
        files_df.schema,
    )
    columns = [
        value.cast(field.dataType).alias(field.name)
        for value, field in zip(values, schema)
    ]
    return (
        files_df.unionByName(empty_files_df)
        .filter(filename_check.isNull())
        .select(columns)
    )


def use_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition input that is too small to scan in parallel but large enough to be slow to parse.

    Documents compress so well that a single input split can be expensive to process. Larger inputs are never shuffled.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES // 2
        else rows
    )


def estimate_partition_count() -> Column:
    """Return an aggregate expression that estimates the partition count (at least 1) from total message size."""
    return 1 + F.floor(total(F.octet_length("msg_value")) / TASK_TEXT_BYTES)


def repartition_by_message_size(messages: DataFrame) -> DataFrame:
    """Repartition a batch of messages based on their uncompressed size, at the cost of one extra scan.

    On-disk size is a poor estimate because messages can compress 50x. Messages at adjacent offsets are similar,
    so they are colocated to keep the compressed shuffle small.
    """
    num_partitions = messages.agg(estimate_partition_count()).first()[0]
    if num_partitions == 1:
        return use_all_cores(messages)
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(
        max(num_partitions, num_cores),
        floor_to_multiple("msg_offset", _OFFSET_BLOCK_SIZE),
    )


def _find_export_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).exists():
        return path
    if TABLES.keys().isdisjoint(Folder(spark, data_dir).children()):
        raise FileNotFoundError(
            f"{data_dir} has no {name}.parquet and is not a warehouse"
        )
    return None
