"""Tests that weighted MinHash estimates weighted Jaccard similarity and clusters match an all-pairs comparison."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from railgauge.llm import frames, near_dedup
from railgauge.llm.components import find_component_roots
from railgauge.llm.corpus import read_corpus
from railgauge.llm.near_dedup import (
    SimilarityConfig,
    weighted_minhash,
    find_near_duplicates,
)
from railgauge.llm.queries import near_duplicate_classes
from railgauge.llm.shingle_weights import compute_shingle_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_words,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def compute_tf_idf(texts: list[str]) -> dict[str, Counter]:
    counts = {}
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        counts[text] = Counter(
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        )
    doc_frequency = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )
    idf = {
        shingle: 1 + math.log(len(counts) / count, len(counts))
        for shingle, count in doc_frequency.items()
    }
    return {
        text: Counter(
            {shingle: tf * idf[shingle] for shingle, tf in doc_shingles.items()}
        )
        for text, doc_shingles in counts.items()
    }


def brute_force_clusters(texts: list[str]) -> list[int]:
    vectors = compute_tf_idf(texts)
    inverted_index = defaultdict(list)
    cluster_ids = {text: texts.index(text) for text in vectors}
    for text, vector in vectors.items():
        for candidate in {
            candidate for shingle in vector for candidate in inverted_index[shingle]
        }:
            intersection = (vector & vectors[candidate]).total()
            if (
                intersection
                / (vector.total() + vectors[candidate].total() - intersection)
                >= 0.8
            ):
                low, high = sorted((cluster_ids[text], cluster_ids[candidate]))
                cluster_ids = {
                    key: low if value == high else value
                    for key, value in cluster_ids.items()
                }
        for shingle in vector:
            inverted_index[shingle].append(text)
    return [cluster_ids[text] for text in texts]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    features = np.arange(400)
    weights_a = rng.lognormal(0, 1, 400)
    weights_b = weights_a * rng.lognormal(0, spread, 400)
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    collisions = weighted_minhash(features, weights_a, 4000) == weighted_minhash(
        features[::-1].copy(), weights_b[::-1], 4000
    )
    assert collisions.mean() == pytest.approx(jaccard, abs=0.025)


def test_weights_use_document_frequency_across_shards(spark):
    common = generate_text("common", 12)
    texts = [
        f"{generate_text(seed, 9)} {common} {generate_text(seed % 7, 8)} {common * (seed % 2)}"
        for seed in range(300)
    ]
    texts += ["a b", "A, b"]
    input_df = make_df(spark, enumerate(texts), "node long, text string")
    result = compute_shingle_weights(
        input_df, len(texts), shards=5, shingle_words=5
    ).collect()
    expected = compute_tf_idf(texts)
    assert len(result) == len(texts)
    for row in result:
        assert (
            row.weight
            == pytest.approx(expected[texts[row.node]].total())
            == row.private + sum(row.weights)
        )


def test_weights_exclude_nodes_with_null_text_tombstones(spark):
    texts = [
        f"{generate_text('common', 12)} {generate_text(seed, 9)}" for seed in range(6)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (4, None),
        (5, texts[5]),
        (5, None),
        (5, None),
        (9, None),
    ]
    result = compute_shingle_weights(
        make_df(spark, rows, "node long, text string"), 4, shards=2, shingle_words=5
    ).collect()
    expected = [vector.total() for vector in compute_tf_idf(texts[:4]).values()]
    assert [row.weight for row in sorted(result)] == pytest.approx(expected)


def test_connected_components_handle_chains_cycles_and_hubs(spark):
    chain = random.Random(9).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 90)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [
        (2, 1),
        (3, 1),
        *((node, 10) for node in range(11, 90)),
        *((node, 100) for node in range(101, 160)),
    ]
    assert (
        sorted(
            find_component_roots(
                make_df(spark, edges, "source int, target int")
            ).collect()
        )
        == expected
    )


def test_edited_copies_match_brute_force_without_broadcast_hints(spark, monkeypatch):
    monkeypatch.setattr(frames, "_BROADCAST_RECORDS", -1)
    rng, texts = random.Random(0), []
    for group_id in range(12):
        variants = [f"{generate_text('header', 60)} {generate_text(group_id, 90)}"]
        for copy_id in range(14):
            positions = rng.sample(range(150), rng.randint(0, 5))
            variants.append(
                replace_words(
                    rng.choice(variants), *positions, tag=f"f{group_id}c{copy_id}w"
                )
            )
        texts += variants
    rng.shuffle(texts)
    result = collect_sorted_by_id(
        find_near_duplicates(make_documents_df(spark, texts), shard_bytes=20_000)
    )
    assert [row.class_id for row in result] == brute_force_clusters(texts)
    assert all(row.is_duplicate == (row.class_id != row.doc_id) for row in result)


def test_finds_pair_when_neither_document_matches_pivot(spark):
    base = generate_text("base", 200)
    extended = f"{base} {generate_text('tail', 60)}"
    texts = [base, f"{extended} one", f"{extended} two"]
    # With a single MinHash sample, all three documents share one bucket and the first is its pivot.
    result = collect_sorted_by_id(
        find_near_duplicates(
            make_documents_df(spark, texts), SimilarityConfig(bands=1, band_size=1)
        )
    )
    assert [row.class_id for row in result] == brute_force_clusters(texts) == [0, 1, 1]


def test_candidate_pairs_exclude_templated_pages_below_threshold(spark):
    def make_vector_row(node: int, unique_weight: float) -> tuple:
        return node, node, 100 + unique_weight, list(range(100)), [1.0] * 100

    # Similarity is 100/140 between two pages and 100/120 between a page and an empty template.
    pages, templates = range(1, 200), (0, 200)
    rows = [
        *(make_vector_row(node, 20.0) for node in pages),
        *(make_vector_row(node, 0.0) for node in templates),
    ]
    vectors_df = make_df(
        spark,
        rows,
        "node long, class long, weight double, shingles array<long>, weights array<double>",
    )
    pairs_df = near_dedup._find_candidate_pairs(vectors_df, 0.8)
    expected = {
        frozenset((left, right))
        for left in templates
        for right in (*pages, *templates)
        if left != right
    }
    assert set(map(frozenset, pairs_df.collect())) == expected
    assert re.search(
        r"Join \[shingle#\w+, sought#",
        pairs_df._jdf.queryExecution().sparkPlan().toString(),
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup._verified
    monkeypatch.setattr(
        near_dedup,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    base = generate_text("base", 120)
    texts = (
        [
            replace_words(base, copy_id % 120, tag=f"c{copy_id}w")
            for copy_id in range(1000)
        ]
        + [base] * 1000
        + [generate_text("other", 120)]
    )
    result = find_near_duplicates(make_documents_df(spark, texts)).collect()
    assert Counter(row.class_id for row in result) == {0: 2000, 2000: 1}
    assert sum(pair_counts) < math.comb(1000, 2) / 100


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 100)
    long_text = EDGE_CASE_TEXTS[-2]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (20, generate_text(2, 100)),
        (21, "X!"),
        (22, "?!"),
        (23, long_text + " more"),
    ]
    rows += [(None, replace_words(text, 50)), (None, generate_text(3, 100))]
    result = find_near_duplicates(
        with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    ).collect()
    duplicates = {(row.doc_id, row.class_id) for row in result if row.is_duplicate}
    assert duplicates == {
        (1, 0),
        (21, EDGE_CASE_TEXTS.index("x")),
        (22, EDGE_CASE_TEXTS.index("?!")),
        (23, EDGE_CASE_TEXTS.index(long_text)),
        (None, 20),
    }
    assert len(result) == len(rows) and all(
        row.class_id == row.doc_id for row in result if not row.is_duplicate
    )
    assert preserves_conflicting_columns(result[0])
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_by_id(read_corpus(spark, sample_dir, "documents"))
    expected = [
        rows[root_index].doc_id
        for root_index in brute_force_clusters([row.text for row in rows])
    ]
    assert [
        row.class_id
        for row in collect_sorted_by_id(near_duplicate_classes(spark, sample_dir))
    ] == expected
