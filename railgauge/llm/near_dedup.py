"""Cluster near-duplicates using improved consistent weighted sampling (Ioffe, 2010) over TF-IDF shingles.

1. Separate exact duplicates and convert each distinct text to a weighted shingle vector. Prune texts whose unique
   shingles carry too much weight for them to match any other text.
2. Compute a weighted MinHash signature per vector and bucket similar texts with locality-sensitive hashing (LSH).
3. Verify every bucket member against a single pivot, so the number of comparisons is linear in the bucket size.
4. If a bucket still spans multiple clusters, compare them by prefix filtering on their rarest shingles, which finds
   every pair that meets the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railgauge.llm.arrays import from_list_array, to_list_array, mix64
from railgauge.llm.components import find_component_roots
from railgauge.llm.frames import (
    NULL_ID_SENTINEL,
    document_key,
    fits_broadcast,
    prepare_lookup,
    broadcast_if_fits,
    stored,
    materialize_with_count,
    materialize_with_metrics,
    with_lookup,
)
from railgauge.llm.shingle_weights import compute_shingle_weights
from railgauge.llm.workers import sanitize_text

_FEATURES_PER_STEP = 128
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default LSH bands miss 1 pair in 150,000 at similarity 0.8, and far fewer above."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 30
    band_size: int = 5


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Add ``class_id``, the lowest id in each document's cluster of exact and near-duplicates, and ``is_duplicate``.

    Texts are linked if their weighted Jaccard similarity meets the threshold, and clusters are the connected
    components. Word matching ignores case and punctuation, and document frequencies count each distinct text once.
    ``is_duplicate`` is false only for the canonical document, whose id identifies the cluster.

    Null and empty texts are duplicates of each other. Other texts without words only match exactly. Rows with the
    same id and text count as one document and get the same result. Null ids sort last, so ``class_id`` is null only
    if no cluster member has an id. Empty input produces empty output. Each task holds about ``shard_bytes`` of
    text, or a single longer text.
    """
    key = document_key(id_column, text_column)
    texts = documents.select(
        key.alias("node"), sanitize_text(text_column).alias("text")
    )
    digests = stored(
        texts.selectExpr(
            "node", "unhex(md5(text)) AS digest", "octet_length(text) AS bytes"
        )
    )
    has_duplicates = F.col("rows") > 1
    digest_groups, metrics = materialize_with_metrics(
        digests.groupBy("digest", "bytes").agg(
            F.min("node").alias("original"), F.count("*").alias("rows")
        ),
        texts=F.count("*"),
        copied=F.count_if(has_duplicates),
        distinct_bytes=F.sum("bytes"),
        all_bytes=F.sum(F.expr("bytes * rows")),
    )
    exact_duplicates = digests.join(
        broadcast_if_fits(digest_groups.filter(has_duplicates), metrics["copied"]),
        "digest",
    ).filter("node != original")
    exact_duplicates, exact_count = materialize_with_count(
        exact_duplicates.select("node", "original")
    )
    # Drop exact duplicates by broadcast anti-join if they fit, otherwise during sharding to avoid a second shuffle.
    if fits_broadcast(exact_count):
        texts = texts.join(
            F.broadcast(exact_duplicates.select("node")), "node", "left_anti"
        )
        total_bytes = metrics["distinct_bytes"]
    else:
        texts = texts.unionByName(
            exact_duplicates.select("node"), allowMissingColumns=True
        )
        total_bytes = metrics["all_bytes"]
    vectors = compute_shingle_weights(
        texts,
        count=metrics["texts"],
        shards=(total_bytes or 0) // shard_bytes + 1,
        shingle_words=config.shingle_words,
        least_shared=config.threshold - _FLOAT_TOLERANCE,
    )
    vectors, vector_count = materialize_with_count(vectors)
    clusters = _classes(vectors, vector_count, config)

    exact_with_clusters = exact_duplicates.join(
        broadcast_if_fits(clusters.toDF("original", "class"), vector_count),
        "original",
        "left",
    )
    duplicates = exact_with_clusters.selectExpr(
        "node", "nvl(class, original) AS root"
    ).union(clusters.filter("node != class"))
    joined, lookup_column = with_lookup(
        documents,
        prepare_lookup(duplicates.distinct(), exact_count + vector_count),
        {"node": key},
    )
    root = F.col(lookup_column)["root"]
    class_id = F.coalesce(
        F.nullif(root["id"], F.lit(NULL_ID_SENTINEL)), F.col(id_column).cast("long")
    )
    return joined.withColumns(
        {"class_id": class_id, "is_duplicate": root.isNotNull()}
    ).drop(lookup_column)


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``num_samples`` hashes.

    Two signatures match at each position with probability equal to the vectors' weighted Jaccard similarity.
    For each feature and sample, r and c are Gamma(2, 1) and beta is uniform, all seeded by the feature's hash.
    Each sample is the feature that minimizes ``c / exp(r * (t - beta + 1))``, together with its level
    ``t = floor(ln(weight) / r + beta)``.
    """
    seeds = mix64(np.arange(1, 5 * num_samples // 4 + 2, dtype=np.uint64))
    hashes = mix64(features.view(np.uint64))
    log_weights = np.log(weights).astype(np.float32)
    min_cost = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    sample_indices = np.arange(num_samples)
    for start in range(0, len(hashes), _FEATURES_PER_STEP):
        batch = slice(start, start + _FEATURES_PER_STEP)
        bits = (
            mix64(hashes[batch, None] + seeds)
            .view(np.uint16)[:, : 5 * num_samples]
            .reshape(-1, 5, num_samples)
        )
        uniform = (bits.transpose(1, 0, 2).astype(np.float32, order="C") + 0.5) / 65536
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        level = np.floor(log_weights[batch, None] / r + beta)
        cost = np.log(c) - r * (level - beta + 1)
        best = cost.argmin(axis=0)
        sample = hashes[batch][best] + level[best, sample_indices].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(cost[best, sample_indices] < min_cost, sample, signature)
        min_cost = np.minimum(min_cost, cost[best, sample_indices])
    return mix64(signature + seeds[:num_samples])


def _lsh_band_hashes(config: SimilarityConfig) -> Column:
    """Compute one hash per LSH band. Each text's ``private`` weight is sampled as a feature unique to that text."""

    @F.arrow_udf("array<long>")
    def compute_band_hashes(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        signatures = np.zeros(
            (len(shingles), config.bands * config.band_size), np.uint64
        )
        for row, (features, row_weights) in enumerate(
            zip(from_list_array(shingles), from_list_array(weights))
        ):
            signatures[row] = weighted_minhash(
                features[row_weights > 0],
                row_weights[row_weights > 0],
                signatures.shape[1],
            )
        hashes = signatures.reshape(-1, config.band_size).sum(axis=1).view(np.int64)
        return to_list_array(np.arange(len(shingles) + 1) * config.bands, hashes)

    return compute_band_hashes(
        F.array_append("shingles", F.xxhash64("node")),
        F.array_append("weights", F.col("private")),
    )


def _classes(vectors: DataFrame, count: int, config: SimilarityConfig) -> DataFrame:
    """Cluster the ``count`` vectors and return ``(node, class)``, where ``class`` is the cluster's lowest node."""
    threshold = config.threshold - _FLOAT_TOLERANCE
    # Computing signatures in the tasks that build the vectors would keep a second Python worker alive per core.
    hashed = stored(
        vectors.select(
            "node",
            F.expr("private / weight AS own"),
            _lsh_band_hashes(config).alias("buckets"),
        )
    )
    bucket_members = hashed.selectExpr("node", "own", "explode(buckets) AS bucket")
    # Use the member with the lowest share of unique weight as the pivot, since it is most likely the original.
    pivot = F.min(F.struct("own", "node"))["node"].alias("target")
    pivots = (
        bucket_members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .filter("size > 1")
    )
    pivot_pairs = bucket_members.join(
        prepare_lookup(pivots, count * config.bands // 2), "bucket"
    ).filter("node != target")
    verified_pairs = _verified(
        pivot_pairs.selectExpr("node AS source", "target").distinct(),
        vectors,
        threshold,
    )
    clusters = _merged(
        vectors.selectExpr("node", "node AS class"),
        verified_pairs.filter("similar"),
        count,
    )

    unmatched_pairs = _to_cross_class_pairs(
        verified_pairs.filter("NOT similar"), clusters, count
    )
    unresolved_clusters = unmatched_pairs.selectExpr(
        "explode(array(source, target)) AS class"
    ).distinct()
    unresolved_nodes = clusters.join(
        prepare_lookup(unresolved_clusters, count), "class", "left_semi"
    )
    pairs, pair_count = materialize_with_count(
        _find_candidate_pairs(
            vectors.join(broadcast_if_fits(unresolved_nodes, count), "node"), threshold
        )
    )
    if not pair_count:
        return clusters
    cross_cluster_matches = _verified(pairs, vectors, threshold).filter("similar")
    return _merged(
        clusters, _to_cross_class_pairs(cross_cluster_matches, clusters, count), count
    )


def _merged(clusters: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Merge the clusters connected by ``links`` and return the updated assignments."""
    roots = prepare_lookup(find_component_roots(links).toDF("class", "root"), count)
    return stored(
        clusters.join(roots, "class", "left").selectExpr(
            "node", "nvl(root, class) AS class"
        )
    )


def _to_cross_class_pairs(
    pairs: DataFrame, clusters: DataFrame, count: int
) -> DataFrame:
    """Map node pairs to cluster pairs, dropping pairs within the same cluster."""
    for endpoint in ("source", "target"):
        pairs = (
            pairs.join(
                broadcast_if_fits(clusters.toDF(endpoint, "class"), count), endpoint
            )
            .drop(endpoint)
            .withColumnRenamed("class", endpoint)
        )
    return pairs.filter("source != target")


def _find_candidate_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find all cross-cluster pairs that could meet ``threshold`` using prefix filtering (Xiao et al., 2008).

    The overlap of two texts is bounded by the suffix weight starting at their rarest common shingle. Only shingles
    with enough suffix weight need to be joined, which excludes boilerplate. The largest cluster for each shingle is
    never self-joined.

    The lower-weight text in a pair must have enough suffix weight to match a text of equal weight, flagged as
    ``ample``. Pages that mostly share a template but fall below the threshold are not ``ample``, so including the
    flag in the join key avoids pairing them.
    """

    @F.arrow_udf("array<double>")
    def compute_suffix_weights(weights: pa.Array, totals: pa.Array) -> pa.Array:
        suffix_sums = (
            np.cumsum(row_weights[::-1])[::-1]
            for row_weights in from_list_array(weights)
        )
        eligible_sums = [
            sums[sums >= threshold * total]
            for sums, total in zip(suffix_sums, totals.to_numpy())
        ]
        return pa.array(eligible_sums, pa.list_(pa.float64()))

    prefix = F.arrays_zip(
        F.slice("shingles", 1, F.size("rest")).alias("shingle"), "rest"
    )
    entries, count = materialize_with_count(
        vectors.withColumn("rest", compute_suffix_weights("weights", "weight")).select(
            "node", "class", "weight", F.inline(prefix)
        )
    )
    largest_cluster = F.max(F.struct("count", "class"))["class"].alias("largest")
    shingle_stats = (
        entries.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(largest_cluster, F.count("*").alias("classes"))
    )
    entries = entries.join(
        prepare_lookup(shingle_stats.filter("classes > 1"), count // 2), "shingle"
    )
    entries = stored(
        entries.withColumn(
            "ample", F.col("rest") * (1 + threshold) >= 2 * threshold * F.col("weight")
        )
    )
    ample_join_key = F.explode(F.expr("IF(ample, array(true, false), array(true))"))
    left = (
        entries.filter("class != largest")
        .withColumn("sought", ample_join_key)
        .alias("one")
    )
    right = entries.alias("other")
    is_canonical_order = F.expr(
        "other.class = other.largest OR other.class < one.class"
    )
    can_meet_threshold = F.least("one.rest", "other.rest") * (
        1 + threshold
    ) >= threshold * F.expr("one.weight + other.weight")
    pairs = left.join(
        right,
        F.expr("one.shingle = other.shingle AND one.sought = other.ample")
        & is_canonical_order
        & can_meet_threshold,
    )
    return pairs.selectExpr("one.node AS source", "other.node AS target").distinct()


def _verified(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Verify each pair by exact weighted Jaccard similarity and return ``(source, target, similar)``."""

    @F.arrow_udf("double")
    def compute_overlap(
        shingles: pa.Array,
        weights: pa.Array,
        other_shingles: pa.Array,
        other_weights: pa.Array,
    ) -> pa.Array:
        overlaps = []
        for left_shingles, left_weights, right_shingles, right_weights in zip(
            *map(from_list_array, (shingles, weights, other_shingles, other_weights))
        ):
            _, left_indices, right_indices = np.intersect1d(
                left_shingles, right_shingles, assume_unique=True, return_indices=True
            )
            overlaps.append(
                np.minimum(
                    left_weights[left_indices], right_weights[right_indices]
                ).sum()
            )
        return pa.array(overlaps, pa.float64())

    for endpoint, vector_column in (("source", "one"), ("target", "other")):
        vector = F.struct("weight", "shingles", "weights").alias(vector_column)
        pairs = pairs.join(
            vectors.select(F.col("node").alias(endpoint), vector), endpoint
        )
    overlap = compute_overlap(
        "one.shingles", "one.weights", "other.shingles", "other.weights"
    )
    is_similar = overlap * (1 + threshold) >= threshold * F.expr(
        "one.weight + other.weight"
    )
    return stored(pairs.select("source", "target", is_similar.alias("similar")))
