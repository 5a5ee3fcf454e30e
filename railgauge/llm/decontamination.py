"""Detect benchmark contamination in training text using spaced seeds (Ma et al., 2002), allowing word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. A mask family can be chosen
so that at least one seed avoids all substitutions, wherever they occur. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.frames import (
    document_key,
    fits_broadcast,
    broadcast_if_fits,
    stored,
    materialize_with_count,
    materialize_with_metrics,
    with_lookup,
)

_FILTER_CELL_BITS = 21


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks, validated to match any ``window`` consecutive words with at most ``substitutions`` changed.

    A seed is treated as a hot key if it occurs more than ``crowd`` times in the benchmark, for example in a prompt
    shared by many items. This affects only the join strategy, never the results.
    """

    masks: tuple[str, ...] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2
    crowd: int = 64

    def __post_init__(self):
        seed_positions = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(changed) for positions in seed_positions):
                raise ValueError(
                    f"the masks miss a window with substitutions at {changed}"
                )

    def tolerance(self, span: int) -> int:
        """Return the substitution limit for ``span`` words (up to one window), scaled down from a full window's."""
        return span * self.substitutions // self.window

    def block(self, span: int) -> str:
        """Return the longest contiguous mask that fits ``tolerance(span) + 1`` times in ``span``, so one must match."""
        return "1" * (span // (self.tolerance(span) + 1))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and an ``overlaps`` array of passages matching ``benchmark`` (item_id, text).

    Words are runs of letters and digits, compared case-insensitively. A document overlaps an item if at least
    ``seeds.window`` consecutive words align with at most ``seeds.substitutions`` mismatches. Shorter items must match
    in full, with a proportional mismatch limit: by default one for 7 to 12 words and none for 1 to 6. Each alignment
    reports its longest match (the earliest on ties) as (item_id, first_word, words, substitutions). A passage shared
    by multiple items is reported for each of them.

    Null or empty texts and an empty benchmark produce no overlaps. Items with identical words are deduplicated to
    their lowest id. Duplicate rows get the same result, ids may be null, and empty input gives empty output.
    """
    joined, lookup_column = _with_overlaps(
        documents, benchmark, seeds, id_column, text_column, every_item=True
    )
    overlaps = F.col(lookup_column)["found"]
    return joined.withColumns(
        {
            "contaminated": overlaps.isNotNull(),
            "overlaps": F.coalesce(overlaps, F.array()),
        }
    ).drop(lookup_column)


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add only the ``contaminated`` flag of ``find_contamination``, which needs just one item per shared passage."""
    joined, lookup_column = _with_overlaps(
        documents, benchmark, seeds, id_column, text_column, every_item=False
    )
    return joined.withColumn(
        "contaminated", F.col(lookup_column)["found"].isNotNull()
    ).drop(lookup_column)


def _with_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    id_column: str,
    text_column: str,
    every_item: bool,
) -> tuple[DataFrame, str]:
    """Add a struct column whose ``found`` field holds the overlaps. Return the DataFrame and the column name."""
    key = document_key(id_column, text_column)
    texts = documents.select(key.alias("document"), F.col(text_column).alias("text"))
    distinct_items = benchmark.groupBy(_tokenize("text").alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    size_columns = {
        "item_size": F.size("words"),
        "span": F.least(F.size("words"), F.lit(seeds.window)),
    }
    items, metrics = materialize_with_metrics(
        distinct_items.withColumns(
            {"item": F.monotonically_increasing_id(), **size_columns}
        ),
        words=F.sum("item_size"),
        spans=F.collect_set("span"),
    )
    item_word_count = metrics["words"] or 0
    short_sizes = sorted(set(metrics["spans"]) - {0, seeds.window})
    doc_start = F.greatest("shift", F.lit(0))
    aligned = (
        _extract_aligned_words(
            texts,
            *_find_candidate_alignments(
                texts, items, item_word_count, short_sizes, seeds, every_item
            ),
        )
        .join(broadcast_if_fits(items.drop(*size_columns), item_word_count), "item")
        .withColumn(
            "theirs", F.slice("words", doc_start - F.col("shift") + 1, F.size("own"))
        )
    )
    overlap = F.struct(
        "item_id",
        (doc_start + F.col("start")).alias("first_word"),
        "words",
        "substitutions",
    )
    overlaps, overlap_count = _collect_per_document(_verified(aligned, seeds), overlap)
    return with_lookup(
        documents, broadcast_if_fits(overlaps, overlap_count), {"document": key}
    )


def _find_candidate_alignments(
    texts: DataFrame,
    items: DataFrame,
    item_word_count: int,
    short_sizes: list[int],
    seeds: SpacedSeeds,
    every_item: bool,
) -> tuple[DataFrame, int]:
    """Return the candidate (item, item_size, shift) alignments per document, and their total count.

    Joining on a hot seed would produce a cross product of the documents and items that contain it. Its hits
    therefore carry a null item and identify only the surrounding windows, which are looked up in full. A matching
    window is a true overlap and resolves to all items containing it if ``every_item`` is set, otherwise to one.
    """
    masks = sorted({*seeds.masks, *map(seeds.block, short_sizes)})
    text_seeds = _generate_seeds(
        texts.select("document", _tokenize("text").alias("words")), masks, "at"
    )
    item_seeds = _generate_item_seeds(items.drop("item_id"), short_sizes, seeds)
    hot_seeds, hot_seed_count = materialize_with_count(
        item_seeds.groupBy("seed").count().filter(F.col("count") > seeds.crowd)
    )
    seed_count = item_word_count * len(seeds.masks) + hot_seed_count * seeds.window
    alignment = F.struct(
        "item", "item_size", (F.col("at") - F.col("item_at")).alias("shift")
    )
    if not hot_seed_count:
        return _collect_per_document(
            _selective_join(text_seeds, item_seeds, "seed", seed_count), alignment
        )

    seeds_with_counts = item_seeds.join(
        broadcast_if_fits(hot_seeds, hot_seed_count), "seed", "left"
    )
    is_hot = F.col("count").isNotNull()
    # An item shorter than the window size is treated as a single window.
    max_lookback = F.when(F.col("span") < seeds.window, F.col("span")).otherwise(
        seeds.window - min(map(len, seeds.masks))
    )
    hot_offsets = seeds_with_counts.filter(is_hot).withColumn(
        "back", F.explode(F.sequence(F.lit(0), max_lookback))
    )
    hot_offsets = hot_offsets.filter("item_at - back BETWEEN 0 AND item_size - span")
    hot_seed_index = hot_offsets.selectExpr(
        "seed", "span AS item_size", "back AS item_at"
    ).distinct()
    seed_index = seeds_with_counts.filter(~is_hot).unionByName(
        hot_seed_index, allowMissingColumns=True
    )
    hits, hit_count = _collect_per_document(
        _selective_join(text_seeds, seed_index, "seed", seed_count), alignment
    )

    window_starts = hot_offsets.selectExpr(
        "item", "item_at - back AS item_at"
    ).distinct()
    item_windows = window_starts.join(items, "item").withColumn(
        "own", F.slice("words", F.col("item_at") + 1, F.col("span"))
    )
    postings = item_windows.select(
        F.xxhash64("own").alias("window"), "own", "item", "item_size", "item_at"
    )
    spans = [*short_sizes, seeds.window]
    window_index = _generate_window_seeds(
        postings.select("window", "own").distinct(), spans, seeds
    )
    if not every_item:
        window_index = window_index.groupBy("seed").agg(F.min("window").alias("window"))
        first_posting = F.min(F.struct("item", "item_size", "item_at")).alias("lowest")
        postings = (
            postings.groupBy("window").agg(first_posting).select("window", "lowest.*")
        )
    window_index, window_seed_count = materialize_with_count(window_index)
    postings, posting_count = materialize_with_count(postings.drop("own"))

    hot_hits = hits.withColumn(
        "found", F.filter("found", lambda hit: hit["item"].isNull())
    ).filter("size(found) > 0")
    text_windows = _extract_aligned_words(texts, hot_hits, hit_count).filter(
        "size(own) = item_size"
    )
    text_windows = text_windows.selectExpr("document", "shift AS at", "own")
    matches = _selective_join(
        _generate_window_seeds(text_windows, spans, seeds),
        window_index,
        "seed",
        window_seed_count,
    )
    matches = stored(matches.select("document", "at", "window").distinct()).join(
        broadcast_if_fits(postings, posting_count), "window"
    )
    direct_hits = hits.select("document", F.explode("found").alias("one")).filter(
        "one.item IS NOT NULL"
    )
    return _collect_per_document(
        direct_hits.union(matches.select("document", alignment)), F.col("one")
    )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _generate_seeds(
    rows: DataFrame, masks: Sequence[str], position_column: str
) -> DataFrame:
    """Generate one seed row per mask and position in ``words``. The seed is null where the mask does not fit."""
    position = F.col(position_column)
    hashes = []
    for mask in masks:
        seed_words = [
            F.get("words", position + offset) for offset in _mask_offsets(mask)
        ]
        hashes.append(
            F.when(
                position + len(mask) <= F.size("words"),
                F.xxhash64(F.lit(int(mask, 2)), *seed_words),
            )
        )
    exploded = rows.withColumn(
        position_column, F.explode(F.sequence(F.lit(0), F.size("words")))
    )
    return exploded.withColumn("seed", F.explode(F.array(*hashes))).drop("words")


def _generate_item_seeds(
    items: DataFrame, short_sizes: list[int], seeds: SpacedSeeds
) -> DataFrame:
    """Generate spaced seeds for items at least one window long, and disjoint block seeds for shorter items."""
    item_seeds = _generate_seeds(
        items.filter(F.col("span") == seeds.window), seeds.masks, "item_at"
    )
    for size in short_sizes:
        block_mask = seeds.block(size)
        block_seeds = _generate_seeds(
            items.filter(F.col("span") == size), [block_mask], "item_at"
        )
        item_seeds = item_seeds.union(
            block_seeds.filter(F.col("item_at") % len(block_mask) == 0)
        )
    return item_seeds.dropna()


def _generate_window_seeds(
    windows: DataFrame, spans: list[int], seeds: SpacedSeeds
) -> DataFrame:
    """Hash ``own``, whose length must be in ``spans``, once per set of ignored positions. Any hit is a true overlap."""

    def build_ignore_masks(span: int) -> Column:
        bitmasks = [
            sum(1 << pos for pos in changed)
            for changed in combinations(range(span), seeds.tolerance(span))
        ]
        return F.when(F.size("own") == span, F.lit(bitmasks))

    seed_words = [
        F.when(F.bit_get("ignored", F.lit(pos)) == 0, F.get("own", pos))
        for pos in range(seeds.window)
    ]
    masked = windows.withColumn(
        "ignored", F.explode(F.coalesce(*map(build_ignore_masks, spans)))
    )
    return masked.withColumn("seed", F.xxhash64("ignored", *seed_words)).drop(
        "own", "ignored"
    )


def _selective_join(
    corpus: DataFrame, lookup: DataFrame, key: str, records: int
) -> DataFrame:
    """Inner-join ``corpus`` to a ``lookup`` table of size ``records``, where few corpus rows are expected to match.

    If the lookup is too large to broadcast, a fixed-size Bloom filter drops most corpus rows before the shuffle.
    """
    if fits_broadcast(records):
        return corpus.join(F.broadcast(lookup), key)
    hash_sql = f"xxhash64({key})"
    cell = F.shiftrightunsigned(F.expr(hash_sql), 64 - _FILTER_CELL_BITS)
    bits = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    )
    bloom_filter = lookup.groupBy(cell.alias("cell")).agg(F.bit_or(bits).alias("bits"))
    might_contain = [cell == F.col("cell"), F.col("bits").bitwiseAND(bits) == bits]
    return corpus.join(F.broadcast(bloom_filter), might_contain, "left_semi").join(
        lookup, key
    )


def _collect_per_document(rows: DataFrame, record: Column) -> tuple[DataFrame, int]:
    """Return ``(document, found)`` with each document's sorted distinct records, and the total record count."""
    grouped = rows.groupBy("document").agg(
        F.sort_array(F.collect_set(record)).alias("found")
    )
    materialized, metrics = materialize_with_metrics(
        grouped, records=F.sum(F.size("found"))
    )
    return materialized, metrics["records"] or 0


def _extract_aligned_words(
    texts: DataFrame, alignments: DataFrame, records: int
) -> DataFrame:
    """Return one row per alignment, with the aligned document words in ``own``. Only matched texts are retokenized."""

    def with_words(alignment: Column) -> Column:
        doc_start = F.greatest(alignment["shift"], F.lit(0))
        overhang = F.least(alignment["shift"], F.lit(0))
        return alignment.withField(
            "own", F.slice("words", doc_start + 1, alignment["item_size"] + overhang)
        )

    aligned = _selective_join(texts, alignments, "document", records).withColumn(
        "words", _tokenize("text")
    )
    return aligned.select("document", F.inline(F.transform("found", with_words)))


def _verified(facing: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep alignments whose longest match within the substitution limit covers a full window or the whole item.

    The mismatch positions, plus a sentinel at each end, form the match boundaries. Each candidate match starts after
    one boundary, includes up to ``seeds.substitutions`` mismatches, and ends before the next boundary.
    """
    mismatches = F.transform(
        "own", lambda word, pos: F.when(word != F.get("theirs", pos), pos)
    )
    boundaries = F.concat(
        F.array(F.lit(-1)), F.array_compact(mismatches), F.array(F.size("own"))
    )

    def build_match(boundary: Column, start_idx: Column) -> Column:
        end_idx = F.least(start_idx + seeds.substitutions + 1, F.size("posts") - 1)
        length = F.get("posts", end_idx) - boundary - 1
        fields = {
            "order": -length,
            "start": boundary + 1,
            "words": length,
            "substitutions": end_idx - start_idx - 1,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    longest_match = F.array_min(F.transform("posts", build_match))
    within_tolerance = (
        F.col("substitutions") * seeds.window <= F.col("words") * seeds.substitutions
    )
    matches_whole_item = (F.col("words") == F.col("item_size")) & within_tolerance
    return (
        facing.withColumn("posts", boundaries)
        .select(
            "document",
            "item_id",
            "item_size",
            "shift",
            F.inline(F.array(longest_match)),
        )
        .filter((F.col("words") >= seeds.window) | matches_whole_item)
    )
