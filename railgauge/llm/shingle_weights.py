"""TF-IDF vectors over word shingles, with document frequencies counted over the whole corpus.

There is about one shingle per word of the corpus, so shingles are never shuffled as individual rows. Texts are
hash-partitioned into shards, and shingles into the same number of hash buckets. Each shard pre-aggregates its counts
and sends one packed list to each bucket. The bucket sums the counts and responds only for shingles that occur in more
than one text. This avoids skew: even a very common shingle reaches its bucket at most once per shard.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_run_starts,
    mix64,
)
from railgauge.llm.words import Words
from railgauge.llm.workers import add_package_to_worker_path, iter_text_slices

# A shingle is identified by its bucket plus 40 more hash bits. The bucket count grows with the corpus, so the
# collision rate stays at about one shingle in a million at any scale.
_HASH_BYTES = 5
_HASH_BITS = 8 * _HASH_BYTES


def compute_shingle_weights(
    texts: DataFrame,
    count: int,
    shards: int,
    shingle_words: int,
    least_shared: float = 0.0,
) -> DataFrame:
    """Return ``(node, weight, private, shingles, weights)`` for the ``count`` distinct (node, text) rows of ``texts``.

    A shingle's weight is its term frequency times ``idf``, and ``weight`` is the text's total. Shingles unique to one
    text cannot match, so only their summed weight is kept, as ``private``; this preserves weighted Jaccard similarity.
    Shared shingles are listed rarest first, in one global order. A text shorter than a shingle counts as one shingle.
    Texts that share no shingles, or less than the fraction ``least_shared`` of their weight, are dropped.

    A row with a null text is a tombstone that excludes its node, which saves the caller a shuffle to remove it.
    """
    add_package_to_worker_path(texts.sparkSession)
    sharded = _shard_texts(texts, shards)
    message_schema = "receiver long, sender long, hashes binary, counts binary"

    def count_shingles(shard: pa.Table) -> pa.Table:
        return _build_frequency_requests(shard, shards, shingle_words)

    def build_vectors(shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        return _build_weight_vectors(
            shard, shard_responses, count, shards, shingle_words, least_shared
        )

    requests = sharded.groupBy("shard").applyInArrow(count_shingles, message_schema)
    responses = requests.groupBy("receiver").applyInArrow(
        _build_frequency_responses, message_schema
    )
    vector_schema = StructType.fromDDL(
        "weight double, private double, shingles array<long>, weights array<double>"
    )
    cogrouped = sharded.groupBy("shard").cogroup(responses.groupBy("receiver"))
    return cogrouped.applyInArrow(
        build_vectors, StructType([texts.schema["node"], *vector_schema])
    )


def idf(doc_frequency: np.ndarray, num_texts: int) -> np.ndarray:
    """Return one plus the IDF in log base ``num_texts``, ranging from 2 (in one text) to 1 (in every text).

    With the natural logarithm, a page copied thousands of times would have so little weight relative to each
    copy's unique edits that the largest near-duplicate clusters would go undetected.
    """
    return 2 - np.log(doc_frequency) / np.log(max(2, num_texts))


def _shard_texts(texts: DataFrame, shards: int) -> DataFrame:
    """Return one ``(shard, node, text)`` row per node without a tombstone. The grouping needs no second shuffle."""
    return (
        texts.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)))
        .repartition("shard")
        .groupBy("shard", "node")
        .agg(
            F.first("text").alias("text"),
            F.bool_or(F.col("text").isNull()).alias("withdrawn"),
        )
        .where("NOT withdrawn")
        .drop("withdrawn")
    )


def _hash_shingles(
    texts: pa.Array, shards: int, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash (with its bucket in the high bits) and text index of each shingle occurrence."""
    words = Words(texts)
    hashes, start_indices = words.grams(range(shingle_words))
    short_ids = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    counts = words.counts[short_ids]
    positional_hashes = words.hashes[
        concat_ranges(words.offsets[short_ids], counts)
    ] + concat_ranges(np.zeros_like(short_ids), counts).view(np.uint64)
    hashes = np.append(
        hashes, row_sums(mix64(positional_hashes), lengths_to_offsets(counts))
    )
    shingles = hashes % np.uint64(min(shards << _HASH_BITS, 2**63))
    return shingles.view(np.int64), np.append(words.owners[start_indices], short_ids)


def _encode_messages(
    sender: int, receivers: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Encode one row per run of equal ``receivers``, storing counts in the smallest integer type that fits."""
    offsets = np.append(find_run_starts(receivers), len(receivers))
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)).newbyteorder("<"))
    low_bytes = (
        shingles.astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, :_HASH_BYTES]
    )
    return pa.table(
        {
            "receiver": receivers[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender),
            "hashes": to_binary_array(offsets * _HASH_BYTES, low_bytes.ravel()),
            "counts": to_binary_array(offsets * counts.itemsize, counts),
        }
    )


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the sender, low shingle hash bits and count of every entry in ``messages``."""
    (hashes, hash_offsets), (counts, count_offsets) = (
        from_binary_array(messages[name]) for name in ("hashes", "counts")
    )
    num_entries = np.diff(hash_offsets) // _HASH_BYTES
    padded = np.zeros((2, num_entries.sum(), 8), np.uint8)
    padded[0, :, :_HASH_BYTES] = hashes.reshape(-1, _HASH_BYTES)
    padded[1][
        np.repeat(
            np.arange(8) < (np.diff(count_offsets) // num_entries)[:, None],
            num_entries,
            axis=0,
        )
    ] = counts
    return (
        np.repeat(messages["sender"].to_numpy(), num_entries),
        *padded.view("<i8")[:, :, 0],
    )


def _build_frequency_requests(
    shard: pa.Table, shards: int, shingle_words: int
) -> pa.Table:
    distinct_per_text = []
    for text_batch in iter_text_slices(shard["text"].combine_chunks()):
        shingles, text_ids = _hash_shingles(text_batch, shards, shingle_words)
        pair_keys = mix64(shingles.view(np.uint64)) + text_ids.view(np.uint64)
        distinct_per_text.append(
            shingles[~pd.Series(pair_keys).duplicated().to_numpy()]
        )
    shingles, counts = np.unique(np.concatenate(distinct_per_text), return_counts=True)
    return _encode_messages(
        shard["shard"][0].as_py(), shingles >> _HASH_BITS, shingles, counts
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    senders, shingles, counts = _decode_messages(requests)
    codes, _ = pd.factorize(shingles)
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    is_shared = totals > 1
    return _encode_messages(
        requests["receiver"][0].as_py(),
        senders[is_shared],
        shingles[is_shared],
        totals[is_shared],
    )


def _build_weight_vectors(
    shard: pa.Table,
    responses: pa.Table,
    count: int,
    shards: int,
    shingle_words: int,
    least_shared: float,
) -> pa.Table:
    senders, low_bits, frequencies = _decode_messages(responses)
    shared_shingles = senders << _HASH_BITS | low_bits
    frequency_order = np.lexsort((shared_shingles, frequencies))
    shared_shingles = pd.Index(shared_shingles[frequency_order])
    idf_weights = idf(frequencies[frequency_order], count)

    tables, row_offset = [], 0
    for text_batch in iter_text_slices(shard["text"].combine_chunks()):
        shingles, text_ids = _hash_shingles(text_batch, shards, shingle_words)
        ranks = shared_shingles.get_indexer(shingles)
        private_weight = np.bincount(
            text_ids[ranks < 0], minlength=len(text_batch)
        ) * idf(1, count)
        text_ids = text_ids[ranks >= 0]
        ranks = ranks[ranks >= 0]
        shared_weight = np.bincount(
            text_ids, idf_weights[ranks], minlength=len(text_batch)
        )
        keep_mask = (shared_weight > 0) & (
            shared_weight >= least_shared * (shared_weight + private_weight)
        )
        pair_keys, term_frequencies = np.unique(
            (text_ids << 32 | ranks)[keep_mask[text_ids]], return_counts=True
        )
        offsets = np.append(find_run_starts(pair_keys >> 32), len(pair_keys))
        ranks = pair_keys & 0xFFFFFFFF
        columns = {
            "node": shard["node"].slice(row_offset, len(text_batch)).filter(keep_mask),
            "weight": (shared_weight + private_weight)[keep_mask],
            "private": private_weight[keep_mask],
            "shingles": to_list_array(offsets, shared_shingles.to_numpy()[ranks]),
            "weights": to_list_array(offsets, term_frequencies * idf_weights[ranks]),
        }
        tables.append(pa.table(columns))
        row_offset += len(text_batch)
    return pa.concat_tables(tables)
