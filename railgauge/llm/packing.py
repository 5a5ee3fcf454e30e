"""Pack examples into training sequences under simultaneous limits on tokens, segments and loss tokens.

``chunk_documents`` or ``chunk_conversations`` splits examples into chunks, ``pack_chunks`` assigns the chunks to
sequences, and ``build_sequences`` concatenates them. Token ids are stored as binary values of little-endian unsigned
32-bit integers, and loss masks as one byte per token, so a data loader can map them directly into tensors.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.llm.arrays import to_binary_array
from railgauge.llm.byte_pairs import ID_BYTES, Vocabulary
from railgauge.llm.frames import stored, materialize_with_count
from railgauge.llm.workers import add_package_to_worker_path, with_text_results

_TURNS_PER_BLOCK_BITS = 10


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, segments (example chunks) and tokens that contribute to the loss."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append the EOS token ``end_id``, and split it into chunks that fit in a sequence.

    Returns ``example_id``, ``example_tokens``, ``start``, ``length``, ``loss_tokens``, ``ids`` and ``loss_mask``;
    other input columns are dropped. All tokens contribute to the loss. A null or empty text produces only the EOS
    token. Every row is a separate example, including duplicate rows and rows with a null id.
    """
    texts = documents.select(
        F.col(id_column).alias("example_id"), F.col(text_column).alias("text")
    )
    encoded = with_text_results(
        texts, "text", partial(_encode_with_eos, vocabulary, end_id), "ids binary"
    )
    return _chunk_examples(
        encoded.select(
            "example_id", "ids", _build_loss_mask(F.lit(True)).alias("loss_mask")
        ),
        limits,
    )


def chunk_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Chunk turns (conv_id, turn, role, text) like ``chunk_documents``, with loss only on ``loss_role`` tokens.

    Turns are concatenated in order, each followed by ``end_id``, and a conversation is split only if it exceeds a
    limit. Ties on turn number are broken by role and token ids, and null turn numbers sort first. Duplicate rows
    count once. Turns with a null ``conv_id`` are dropped.

    Turns are split at chunk boundaries before being concatenated, so a long conversation is never held in one row.
    """
    texts = (
        turns.select("conv_id", "turn", "role", "text")
        .filter(F.col("conv_id").isNotNull())
        .distinct()
    )
    encoded = with_text_results(
        texts, "text", partial(_encode_with_eos, vocabulary, end_id), "ids binary"
    )
    masked = stored(
        encoded.drop("text").withColumn(
            "loss_mask", _build_loss_mask(F.col("role") == loss_role)
        )
    )

    turn_start, turn_end, chunk_start, chunk_size = map(
        F.col, ("begin", "end", "start", "step")
    )
    slice_offset = F.greatest(chunk_start, turn_start) - turn_start
    slice_length = (
        F.least(chunk_start + chunk_size, turn_end) - turn_start - slice_offset
    )
    turn_slice = F.struct(
        turn_start,
        F.col("ids")
        .substr(slice_offset * ID_BYTES + 1, slice_length * ID_BYTES)
        .alias("ids"),
        F.col("loss_mask").substr(slice_offset + 1, slice_length).alias("loss_mask"),
    )
    return (
        _with_turn_offsets(masked, limits)
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    turn_start - turn_start % chunk_size, turn_end - 1, chunk_size
                )
            ),
        )
        .groupBy(F.col("conv_id").alias("example_id"), "example_tokens", "start")
        .agg(
            F.sum(slice_length).alias("length"),
            F.sort_array(F.collect_list(turn_slice)).alias("shares"),
        )
        .withColumns(
            {name: _concat_binaries(f"shares.{name}") for name in ("ids", "loss_mask")}
        )
        .withColumn("loss_tokens", _count_loss_tokens(F.col("loss_mask")))
        .select(
            "example_id",
            "example_tokens",
            "start",
            "length",
            "loss_tokens",
            "ids",
            "loss_mask",
        )
    )


def pack_chunks(
    chunks: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 4096
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length`` and ``loss_tokens``.

    Chunks are randomly partitioned into pools of about ``pool_size``, regardless of id or content, and each pool is
    packed by ``bin_pack``. Chunks are numbered and materialized first, so a retried task sees the same pool.

    Every row is packed, including duplicates, and null sizes count as 0. A chunk that exceeds a limit by itself gets
    its own sequence. Empty input produces empty output. Sequence ids are unique but not consecutive.
    """
    add_package_to_worker_path(chunks.sparkSession)
    size_columns = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("length", "loss_tokens")
    ]
    row_id = F.monotonically_increasing_id().alias("serial")
    chunk_struct = F.struct("*").alias("piece")
    numbered, count = materialize_with_count(
        chunks.drop("sequence_id", "offset").select(chunk_struct, *size_columns, row_id)
    )
    num_pools = max(1, -(-count // pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        sequence_indices, offsets = bin_pack(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        sequence_ids = sequence_indices * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = StructType(
        [numbered.schema["piece"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    pooled = numbered.withColumn(
        "pool", F.pmod(F.xxhash64("serial"), F.lit(num_pools))
    ).groupBy("pool")
    return pooled.applyInArrow(pack_pool, output_schema).select(
        "piece.*", "sequence_id", "offset"
    )


def bin_pack(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each chunk a sequence index and offset using the dot-product heuristic (Panigrahy et al., 2011).

    Sequences are filled one at a time. Among the chunks that still fit, each step selects the one whose demand
    vector has the largest dot product with the remaining capacity, breaking ties by input order. Each dimension is
    normalized by its limit and weighted by the pool's mean demand.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens]).astype(float)
    demands = np.clip(demands, 0, capacity[:, None])
    weighted_demands = demands * (demands.mean(axis=1) / capacity**3)[:, None]
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    unassigned = np.ones(len(lengths), bool)
    current_sequence = 0
    while len(candidates := np.flatnonzero(unassigned)):
        remaining = capacity.copy()
        while len(candidates):
            best = candidates[
                np.argmax(remaining @ weighted_demands.take(candidates, axis=1))
            ]
            sequence_indices[best], offsets[best], unassigned[best] = (
                current_sequence,
                capacity[0] - remaining[0],
                False,
            )
            remaining -= demands[:, best]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        current_sequence += 1
    return sequence_indices, offsets


def build_sequences(
    packed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Build one row per sequence with ``sequence_id``, ``ids``, ``loss_mask``, ``segment_lengths`` and ``padding``.

    A sequence is padded to the token limit unless its length is a power of two. Padding is excluded from the loss.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    num_tokens = F.col("used")
    padded_length = (
        F.when(F.bit_count(num_tokens) == 1, num_tokens)
        .otherwise(limits.tokens)
        .cast("int")
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.rpad(
                _concat_binaries("parts.ids"),
                padded_length * ID_BYTES,
                F.lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            F.rpad(
                _concat_binaries("parts.loss_mask"), padded_length, F.lit(b"\0")
            ).alias("loss_mask"),
            F.col("parts.length").alias("segment_lengths"),
            (padded_length - num_tokens).alias("padding"),
        )
    )


def _encode_with_eos(
    vocabulary: Vocabulary, end_id: int, texts: pa.Array
) -> tuple[pa.Array]:
    ids, offsets = vocabulary.encode(texts)
    ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    return (
        to_binary_array((offsets + np.arange(len(offsets))) * ID_BYTES, ids_with_eos),
    )


def _build_loss_mask(include_in_loss: Column) -> Column:
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("int")
    return F.repeat(F.when(include_in_loss, "\1").otherwise("\0"), num_tokens).cast(
        "binary"
    )


def _count_loss_tokens(mask: Column) -> Column:
    return F.octet_length(F.replace(mask.cast("string"), F.lit("\0"))).cast("long")


def _concat_binaries(array_column: str) -> Column:
    return F.array_join(F.col(array_column).cast("array<string>"), "").cast("binary")


def _max_chunk_length(loss_tokens: Column, limits: SequenceLimits) -> Column:
    """Return the maximum chunk length for an example with the given number of loss tokens."""
    loss_limited_length = F.when(
        loss_tokens > limits.loss_tokens, min(limits.tokens, limits.loss_tokens)
    )
    return loss_limited_length.otherwise(limits.tokens).cast("long")


def _with_turn_offsets(turns: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Add turn offsets ``begin`` and ``end``, conversation length ``example_tokens``, and chunk size ``step``.

    Turns are sorted within blocks of turn numbers, so the conversation-level window only sees one row per block.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63)))
    turns = turns.withColumn("block", F.shiftright(turn_number, _TURNS_PER_BLOCK_BITS))
    block_keys = ["conv_id", "block"]
    num_tokens = F.octet_length("loss_mask")
    loss_tokens = _count_loss_tokens(F.col("loss_mask"))
    conversation_window = Window.partitionBy("conv_id")
    block_totals = turns.groupBy(block_keys).agg(
        F.sum(num_tokens).alias("tokens"), F.sum(loss_tokens).alias("loss")
    )
    block_offsets = block_totals.select(
        *block_keys,
        F.sum("tokens").over(conversation_window).alias("example_tokens"),
        _max_chunk_length(F.sum("loss").over(conversation_window), limits).alias(
            "step"
        ),
        (
            F.sum("tokens").over(conversation_window.orderBy("block")) - F.col("tokens")
        ).alias("before"),
    )
    cumulative_window = (
        Window.partitionBy(block_keys)
        .orderBy("turn", "role", "ids")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_end = turns.join(block_offsets, block_keys).withColumn(
        "end", F.col("before") + F.sum(num_tokens).over(cumulative_window)
    )
    return turns_with_end.withColumn("begin", F.col("end") - num_tokens)


def _chunk_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    mask = F.col("loss_mask")
    chunk_start = F.col("start")
    chunk_size = F.col("step")
    num_tokens = F.octet_length(mask).cast("long")
    chunk_mask = mask.substr(chunk_start + 1, chunk_size)
    return (
        examples.withColumn("step", _max_chunk_length(_count_loss_tokens(mask), limits))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), num_tokens - 1, chunk_size))
        )
        .select(
            "example_id",
            num_tokens.alias("example_tokens"),
            chunk_start,
            F.least(chunk_size, num_tokens - chunk_start).alias("length"),
            _count_loss_tokens(chunk_mask).alias("loss_tokens"),
            F.col("ids")
            .substr(chunk_start * ID_BYTES + 1, chunk_size * ID_BYTES)
            .alias("ids"),
            chunk_mask.alias("loss_mask"),
        )
    )
