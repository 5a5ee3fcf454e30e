"""A generalised suffix array with longest common prefixes (LCP), built using only DataFrame operations.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993): the order of a suffix's first 2h symbols follows from
the ranks of its first h symbols and of the next h. A pair of ranks can be doubled again without re-ranking, so
prefixes are sorted and re-ranked only after every second doubling, which halves the sorts (Dementiev et al., 2008).

Only distinct prefixes are sorted, so duplicates are combined map-side before the shuffle. The new ranks are joined
back, and adaptive query execution splits partitions skewed by hot prefixes. A sequence leaves the iteration as soon
as the prefix length reaches its full length.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.frames import broadcast_if_fits, stored, materialize_with_metrics

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def build_suffix_array(symbols: DataFrame, doublings_per_sort: int = 2) -> DataFrame:
    """Sort the suffixes of ``symbols`` (sequence, position, length, symbol) into (sequence, position, rank, lcp).

    Symbols are integers, positions within a sequence are consecutive, and ``length`` is the number of symbols from
    that position to the end of the sequence. Ranks are dense and zero-based, so equal suffixes share a rank. ``lcp``
    is the length of a suffix's longest common prefix with the suffixes of the previous rank.
    """
    suffixes, block_ends = _rank_by_prefix_doubling(symbols, 2**doublings_per_sort)
    representative = F.min(F.struct("sequence", "position", "length")).alias("example")
    distinct_suffixes = _with_dense_rank(
        suffixes.groupBy("ranks").agg(representative).select("ranks", "example.*"),
        "ranks",
    )
    return suffixes.join(
        _compute_lcp(distinct_suffixes, suffixes, block_ends), "ranks"
    ).drop("ranks", "length")


def _rank_by_prefix_doubling(
    symbols: DataFrame, growth_factor: int
) -> tuple[DataFrame, list[int]]:
    """Encode each suffix as a sort key of ``ranks`` of increasingly long blocks, and return the block end offsets."""
    suffixes = symbols.withColumn("rank", F.col("symbol").cast("long")).withColumn(
        "ranks", F.array("rank")
    )
    window = Window.partitionBy("sequence").orderBy("position")
    completed_dfs, block_ends = [], [1]
    while True:
        prefix_length = block_ends[-1]
        next_ranks = F.array_compact(
            F.array(
                *(
                    F.lead("rank", n * prefix_length).over(window)
                    for n in range(1, growth_factor)
                )
            )
        )
        block_ends += [n * prefix_length for n in range(2, growth_factor + 1)]
        extended = suffixes.select(
            "sequence",
            "position",
            "length",
            F.first("length").over(window).alias("whole"),
            F.concat("ranks", next_ranks).alias("ranks"),
            F.concat(F.array("rank"), next_ranks).alias("prefix"),
        )
        suffixes, metrics = materialize_with_metrics(extended, longest=F.max("whole"))
        is_complete = F.col("whole") <= block_ends[-1]
        completed_dfs.append(suffixes.filter(is_complete).drop("prefix", "whole"))
        if (metrics["longest"] or 0) <= block_ends[-1]:
            return reduce(DataFrame.unionByName, completed_dfs), block_ends
        suffixes = suffixes.filter(~is_complete)
        suffixes = suffixes.join(
            _with_sparse_rank(suffixes.select("prefix").distinct(), "prefix"), "prefix"
        )


def _with_sparse_rank(df: DataFrame, key: str) -> DataFrame:
    """Add a non-consecutive ``rank`` ordered by the unique ``key``. The result is materialized to keep ranks stable."""
    return stored(df.orderBy(key).withColumn("rank", F.monotonically_increasing_id()))


def _with_dense_rank(df: DataFrame, key: str) -> DataFrame:
    """Make ``_with_sparse_rank`` ranks consecutive, using a global window and broadcast of one row per partition."""
    ranked = _with_sparse_rank(df, key).withColumn(
        "part", F.shiftright("rank", _ROW_BITS)
    )
    row_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    shifts = (
        ranked.groupBy("part")
        .count()
        .select("part", (row_offset - F.shiftleft("part", _ROW_BITS)).alias("shift"))
    )
    return (
        ranked.join(F.broadcast(shifts), "part")
        .withColumn("rank", F.expr("rank + shift"))
        .drop("part", "shift")
    )


def _compute_lcp(
    distinct_suffixes: DataFrame, suffixes: DataFrame, block_ends: list[int]
) -> DataFrame:
    """Return ``(ranks, rank, lcp)`` for each distinct suffix.

    Adjacent suffixes share the leading blocks whose ranks match, and possibly part of the next block. Unless that
    block is a single symbol, both suffixes advance to its start and are compared again using shorter blocks.
    """
    pair_id = F.explode(F.array("rank", F.col("rank") + 1)).alias("pair")
    pair_members = distinct_suffixes.select("*", pair_id).withColumns(
        {"lcp": F.lit(0), "own": F.expr("IF(rank = pair, ranks, NULL)")}
    )
    rank_matches = F.zip_with(
        F.get("both.ranks", 0),
        F.get("both.ranks", 1),
        lambda left, right: left.eqNullSafe(right),
    )
    matched_blocks = F.coalesce(
        F.array_position(F.array_append(rank_matches, False), False) - 1, F.lit(0)
    )
    matched_length, next_block_end = (
        F.get(F.lit([0, *block_ends]), matched_blocks + offset) for offset in (0, 1)
    )
    min_length = F.array_min("both.length")
    resolved_dfs = []
    while True:
        members_agg = F.collect_list(
            F.struct("sequence", "position", "length", "ranks")
        ).alias("both")
        pairs = pair_members.groupBy("pair", "lcp").agg(
            members_agg, F.first("own", ignorenulls=True).alias("own")
        )
        updates = {
            "step": matched_length,
            "lcp": F.col("lcp") + F.least(matched_length, min_length),
            "both": F.when(
                (next_block_end > matched_length + 1) & (matched_length < min_length),
                F.col("both"),
            ),
        }
        pairs, metrics = materialize_with_metrics(
            pairs.withColumns(updates), unsettled=F.count("both")
        )
        resolved_dfs.append(
            pairs.filter("both IS NULL").selectExpr(
                "own AS ranks", "pair AS rank", "lcp"
            )
        )
        if not metrics["unsettled"]:
            return reduce(DataFrame.unionByName, resolved_dfs)
        unresolved = pairs.select("pair", "own", "lcp", "step", F.inline("both"))
        unresolved = unresolved.selectExpr(
            "pair", "own", "lcp", "sequence", "position + step AS position"
        )
        pair_members = suffixes.join(
            broadcast_if_fits(unresolved, 2 * metrics["unsettled"] * len(block_ends)),
            ["sequence", "position"],
        )
