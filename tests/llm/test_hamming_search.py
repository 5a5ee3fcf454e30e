"""Tests that multi-index hashing returns the same results as a brute-force Hamming search."""

import numpy as np
import pytest

from railgauge.llm.corpus import read_corpus
from railgauge.llm.hamming_search import find_nearest_neighbours, binary_quantize
from railgauge.llm.queries import nearest_embeddings
from tests.llm.support import make_df, with_conflicting_columns

CODE_SCHEMA = "id long, code binary"


def brute_force_top_k(queries: list[tuple], corpus: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_code in queries:
        differences = [
            (
                int.from_bytes(query_code, "little") ^ int.from_bytes(code, "little"),
                code_id,
            )
            for code_id, code in corpus
        ]
        nearest = sorted((bits.bit_count(), code_id) for bits, code_id in differences)[
            :k
        ]
        results += [
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(nearest, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("code_bytes, tile_size", [(3, 40), (16, 200)])
def test_clustered_and_duplicate_codes_match_brute_force_with_small_tiles(
    spark, code_bytes, tile_size
):
    rng = np.random.default_rng(code_bytes)
    bits = rng.random((1200, 8 * code_bytes)) < 0.5
    bits[:300] = bits[0]
    bits[300:600] = bits[300] ^ (rng.random((300, 8 * code_bytes)) < 0.05)
    corpus = list(enumerate(map(bytes, np.packbits(rng.permutation(bits), axis=1))))
    queries = [*corpus[::12], (-1, b"\xff" * code_bytes)]
    result_df = find_nearest_neighbours(
        make_df(spark, queries, CODE_SCHEMA),
        make_df(spark, corpus, CODE_SCHEMA),
        k=5,
        tile_size=tile_size,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(queries, corpus, 5)


def test_handles_edge_case_rows(spark):
    valid_rows = [(3, b"\x00\x01"), (1, b"\x00"), (2, b""), (4, b"\x07\x03")]
    codes_df = with_conflicting_columns(
        make_df(
            spark, [*valid_rows, valid_rows[0], (None, b"\x00"), (9, None)], CODE_SCHEMA
        )
    )
    assert sorted(
        find_nearest_neighbours(codes_df, codes_df).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 10)
    empty_df = make_df(spark, [], CODE_SCHEMA)
    assert (
        find_nearest_neighbours(codes_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, codes_df).isEmpty()
    )


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.5, -0.5, 3.0],),
        ([],),
        (None,),
    ]
    codes = (
        make_df(spark, vectors, "vector array<float>")
        .select(binary_quantize("vector"))
        .collect()
    )
    assert [row[0] for row in codes] == [bytes([0b10000110, 0b10000000]), b"", None]


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = read_corpus(spark, sample_dir, "embeddings").collect()
    corpus = [
        (row.vec_id, bytes(np.packbits(np.array(row.embedding) > 0))) for row in rows
    ]
    expected = brute_force_top_k(
        [row for row in corpus if row[0] % 20 == 0], corpus, 10
    )
    assert sorted(nearest_embeddings(spark, sample_dir).collect()) == expected
