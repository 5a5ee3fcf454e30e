"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing (Norouzi et al., 2012).

Each code is split into m segments, each with its own hash table. Iteration r probes every table for values exactly
r bits from the query's. Any code not yet found differs by more than r bits in every segment, so its distance is at
least m (r + 1). A query terminates as soon as its k-th verified distance is below that bound.

Each table is partitioned into cells by the leading bits of its values, and a query probes only the cells within its
radius. Oversized cells are split further into tiles, each holding a subset of the cell's codes and of its queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.arrays import concat_ranges
from railgauge.llm.frames import broadcast_if_fits, stored, materialize_with_metrics
from railgauge.llm.workers import add_package_to_worker_path

_NEIGHBOURS_SCHEMA = "array<struct<distance: int, neighbour_id: long>>"
_PAIRS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class _SegmentLayout:
    """Layout of a code: ``segments`` values of ``bits`` bits each, whose leading ``cell_bits`` select the cell."""

    segments: int
    bits: int
    cell_bits: int


def binary_quantize(vector_column: str) -> Column:
    """Quantize a vector to one bit per component (1 if positive), zero-padded to whole bytes. Nulls stay null."""
    bits = F.transform(
        vector_column,
        lambda value: F.when((value > 0) & ~F.isnan(value), "1").otherwise("0"),
    )
    octets = F.regexp_extract_all(F.array_join(bits, ""), F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.unhex(F.array_join(hex_bytes, ""))


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 10, tile_size: int = 1 << 15
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours by Hamming distance as ``(query_id, rank, neighbour_id, distance)``.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Ties go to the lower id, and
    a query present in the corpus matches itself. Rows with a null id or code are dropped, duplicates are removed,
    and shorter codes are zero-padded. A corpus of fewer than ``k`` rows is returned in full, and empty input
    gives empty output. Each task holds about ``tile_size`` codes and ``tile_size`` queries.
    """
    add_package_to_worker_path(corpus.sparkSession)
    (queries, query_metrics), (corpus, corpus_metrics) = (
        materialize_with_metrics(
            rows.select(F.col("id").cast("long"), "code").dropna().distinct(),
            rows=F.count("*"),
            longest=F.max(F.octet_length("code")),
        )
        for rows in (queries, corpus)
    )
    layout = _choose_layout(
        max(query_metrics["longest"] or 1, corpus_metrics["longest"] or 1),
        max(1, corpus_metrics["rows"]),
        tile_size,
    )
    queries, corpus = (
        rows.withColumn("code", _split_segments(layout)) for rows in (queries, corpus)
    )

    # Only the k lowest ids per code can appear in a result, and duplicate query codes are searched only once.
    duplicate_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    index = stored(
        _replicate_to_cells(
            corpus.withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k)
            .drop("copy"),
            layout,
            0,
        )
    )
    shard_counts = stored(
        index.groupBy("segment", "cell").agg(
            F.ceil(F.count("*") / tile_size).alias("shards")
        )
    )
    pending = stored(
        queries.select(
            "code", F.array().cast(_NEIGHBOURS_SCHEMA).alias("best")
        ).distinct()
    )
    kth_distance = F.get("best.distance", min(k, corpus_metrics["rows"]) - 1)

    completed = []
    for radius in range(layout.bits + 1):
        probes = _replicate_to_cells(
            pending.select("code", kth_distance.alias("bound")), layout, radius
        )
        candidates = _search_at_radius(
            index, shard_counts, probes, layout, radius, k, tile_size
        )
        is_complete = F.coalesce(
            kth_distance < layout.segments * (radius + 1),
            F.lit(radius == layout.bits or not corpus_metrics["rows"]),
        )
        state, pending_metrics = materialize_with_metrics(
            _merged(pending, candidates, k).withColumn("covered", is_complete),
            queries=F.count_if(~F.col("covered")),
        )
        completed.append(state.filter("covered"))
        pending = state.filter("NOT covered")
        if not pending_metrics["queries"]:
            break
    results = queries.join(reduce(DataFrame.unionByName, completed), "code").select(
        "id", F.posexplode("best")
    )
    return results.selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.neighbour_id", "col.distance"
    )


def _choose_layout(code_bytes: int, num_codes: int, tile_size: int) -> _SegmentLayout:
    """Choose equal-width segments of about log2(num_codes) bits, giving roughly one code per hash bucket."""
    widths = [bits for bits in range(8, 33, 4) if 8 * code_bytes % bits == 0]
    bits = min(widths, key=lambda width: abs(width - math.log2(num_codes)))
    return _SegmentLayout(
        8 * code_bytes // bits, bits, min(bits, (num_codes // tile_size).bit_length())
    )


def _split_segments(layout: _SegmentLayout) -> Column:
    hex_width = layout.bits // 4
    segments = F.regexp_extract_all(
        F.rpad(F.hex("code"), hex_width * layout.segments, "0"),
        F.lit(f".{{{hex_width}}}"),
        0,
    )
    return F.transform(segments, lambda segment: F.conv(segment, 16, 10).cast("long"))


@cache
def _bit_flip_masks(bits: int, count: int) -> np.ndarray:
    """Return all masks of width ``bits`` with exactly ``count`` bits set."""
    return np.array(
        [
            sum(set_bits)
            for set_bits in combinations([1 << bit for bit in range(bits)], count)
        ],
        np.int64,
    )


def _replicate_to_cells(
    rows: DataFrame, layout: _SegmentLayout, radius: int
) -> DataFrame:
    """Replicate each row, per segment, to every cell within ``radius`` bits of that segment value's cell."""
    flip_masks = np.concatenate(
        [_bit_flip_masks(layout.cell_bits, count) for count in range(radius + 1)]
    )
    exploded = rows.select("*", F.posexplode("code").alias("segment", "value"))
    cell = F.shiftright("value", layout.bits - layout.cell_bits).bitwiseXOR(
        F.col("flip")
    )
    return (
        exploded.withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("cell", cell)
        .drop("value", "flip")
    )


def _search_at_radius(
    index: DataFrame,
    shard_counts: DataFrame,
    probes: DataFrame,
    layout: _SegmentLayout,
    radius: int,
    k: int,
    tile_size: int,
) -> DataFrame:
    """Return each tile's top candidates per query at exactly ``radius``, as ``(code, distance, neighbour_id)``."""
    cell_keys = ["segment", "cell"]
    tile_keys = ["segment", "cell", "shard", "block"]
    block_counts = probes.groupBy(cell_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("blocks")
    )
    grid = broadcast_if_fits(
        block_counts.join(shard_counts, cell_keys), layout.segments << layout.cell_bits
    )

    def assign_tiles(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        tiled = rows.join(grid, cell_keys).withColumn(
            salt_column, F.pmod(F.xxhash64("code"), F.col(f"{salt_column}s"))
        )
        tiled = tiled.withColumn(
            replica_column,
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_column}s") - 1)),
        )
        return tiled.drop("shards", "blocks")

    def search_tile(corpus: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_tile(corpus, queries, layout, radius, k)

    tiles = (
        assign_tiles(index, "shard", "block")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(probes, "block", "shard").groupBy(tile_keys))
    )
    return tiles.applyInArrow(
        search_tile, "code array<long>, distance int, neighbour_id long"
    )


def _search_tile(
    corpus: pa.Table, queries: pa.Table, layout: _SegmentLayout, radius: int, k: int
) -> pa.Table:
    batches = [np.zeros((3, 0), np.int64)]
    if len(corpus) and len(queries):
        corpus_codes = _to_code_matrix(corpus)
        query_codes = _to_code_matrix(queries)
        segment = corpus["segment"][0].as_py()
        ids = corpus["id"].to_numpy()
        bounds = queries["bound"].fill_null(layout.segments * layout.bits).to_numpy()
        for query_idx, corpus_idx in _iter_pairs_at_radius(
            corpus_codes[:, segment],
            query_codes[:, segment],
            layout.bits - layout.cell_bits,
            radius,
        ):
            distance = np.zeros(len(query_idx), np.int64)
            for query_values, corpus_values in zip(query_codes.T, corpus_codes.T):
                distance += np.bitwise_count(
                    query_values[query_idx] ^ corpus_values[corpus_idx]
                )
            candidates = np.stack([query_idx, distance, ids[corpus_idx]])[
                :, distance <= bounds[query_idx]
            ]
            candidates = candidates[:, np.lexsort(candidates[::-1])]
            batches.append(
                candidates[
                    :,
                    np.arange(candidates.shape[1])
                    - np.searchsorted(candidates[0], candidates[0])
                    < k,
                ]
            )
    query_idx, distance, neighbour_ids = np.concatenate(batches, axis=1)
    columns = [
        queries["code"].take(query_idx),
        distance.astype(np.int32),
        neighbour_ids,
    ]
    return pa.table(columns, names=["code", "distance", "neighbour_id"])


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return table["code"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _iter_pairs_at_radius(
    corpus_values: np.ndarray, query_values: np.ndarray, suffix_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (query, corpus) index pairs in one cell whose values differ by exactly ``radius`` bits."""
    order = np.argsort(corpus_values)
    bucket_keys, starts, sizes = np.unique(
        corpus_values[order], return_index=True, return_counts=True
    )
    prefix_distance = np.bitwise_count((query_values ^ bucket_keys[0]) >> suffix_bits)
    query_keys = bucket_keys[0] >> suffix_bits << suffix_bits | query_values & (
        (1 << suffix_bits) - 1
    )
    batch_size = max(1, _PAIRS_PER_BATCH // len(corpus_values))
    for suffix_distance in range(min(radius, suffix_bits) + 1):
        eligible_queries = np.flatnonzero(prefix_distance == radius - suffix_distance)
        for batch in np.split(
            eligible_queries, range(batch_size, len(eligible_queries), batch_size)
        ):
            # Both branches find the same buckets. Fall back to a linear scan when probes would outnumber buckets.
            if math.comb(suffix_bits, suffix_distance) <= len(bucket_keys):
                probes = query_keys[batch, None] ^ _bit_flip_masks(
                    suffix_bits, suffix_distance
                )
                positions = np.minimum(
                    np.searchsorted(bucket_keys, probes), len(bucket_keys) - 1
                )
                query_idx, probe_idx = np.nonzero(bucket_keys[positions] == probes)
                bucket_idx = positions[query_idx, probe_idx]
            else:
                query_idx, bucket_idx = np.nonzero(
                    np.bitwise_count(query_keys[batch, None] ^ bucket_keys)
                    == suffix_distance
                )
            yield np.repeat(batch[query_idx], sizes[bucket_idx]), order[
                concat_ranges(starts[bucket_idx], sizes[bucket_idx])
            ]


def _merged(pending: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge new candidates into each pending query's top ``k``, deduplicating neighbours found by multiple tables."""
    rank = F.dense_rank().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("distance"), "neighbour_id")
    )
    neighbour = F.when(
        F.col("distance").isNotNull(), F.struct("distance", "neighbour_id")
    )
    return (
        pending.select("code", F.inline_outer("best"))
        .unionByName(candidates)
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
        .groupBy("code")
        .agg(F.sort_array(F.collect_set(neighbour)).alias("best"))
    )
