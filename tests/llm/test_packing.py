"""Tests that packing preserves all tokens, respects token, segment and loss-token limits, and adds little padding."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from railgauge.llm.corpus import SCHEMAS, read_corpus
from railgauge.llm.packing import (
    SequenceLimits,
    chunk_conversations,
    chunk_documents,
    pack_chunks,
    bin_pack,
    build_sequences,
)
from railgauge.llm.queries import packed_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def group_rows(rows, group_by: str, order_by: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row[group_by]].append(row)
    return groups


def assert_within_limits(chunks, limits: SequenceLimits) -> None:
    for sequence_chunks in group_rows(chunks, "sequence_id", "offset").values():
        lengths = [chunk.length for chunk in sequence_chunks]
        assert [chunk.offset for chunk in sequence_chunks] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert sum(lengths) <= limits.tokens and len(sequence_chunks) <= limits.segments
        assert (
            sum(
                chunk.asDict().get("loss_tokens", chunk.length)
                for chunk in sequence_chunks
            )
            <= limits.loss_tokens
        )


def test_dot_product_heuristic_pairs_complementary_chunks():
    sequence_ids, offsets = bin_pack(
        np.array([5, 5, 5, 5]), np.array([5, 5, 1, 1]), SequenceLimits(10, 4, 6)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [0, 0, 5, 5])


# In the last case all three constraints are binding, so greedy packing needs more slack.
@pytest.mark.parametrize(
    "limits, slack",
    [
        (SequenceLimits(512, 64, 512), 1.01),
        (SequenceLimits(512, 3, 512), 1.01),
        (SequenceLimits(512, 64, 200), 1.12),
        (SequenceLimits(512, 5, 260), 1.2),
    ],
)
def test_sequence_count_is_close_to_lower_bound(limits, slack):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 200, 1000)
    loss_tokens = rng.integers(0, lengths + 1)
    sequence_ids, _ = bin_pack(lengths, loss_tokens, limits)
    loads = [
        np.bincount(sequence_ids, demand)
        for demand in (lengths, np.ones(1000), loss_tokens)
    ]
    bounds = (limits.tokens, limits.segments, limits.loss_tokens)
    assert all(load.max() <= bound for load, bound in zip(loads, bounds))
    assert sequence_ids.max() + 1 <= slack * max(
        load.sum() / bound for load, bound in zip(loads, bounds)
    )


def test_documents_round_trip_through_sequences(spark, vocabulary, library_ids):
    limits = SequenceLimits(300, 8, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed * 7) for seed in range(40)),
        "same",
        "same",
    ]
    packed_df = pack_chunks(
        chunk_documents(
            with_conflicting_columns(make_documents_df(spark, texts)),
            vocabulary,
            1,
            limits,
        ),
        limits,
        200,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in build_sequences(packed_df, 7, limits).collect()
    }
    assert_within_limits(chunks, limits)
    for doc_id, doc_chunks in group_rows(chunks, "example_id", "start").items():
        parts = [
            np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
                chunk.offset : chunk.offset + chunk.length
            ]
            for chunk in doc_chunks
        ]
        assert np.concatenate(parts).tolist() == [*library_ids(texts[doc_id]), 1]
    assert len({chunk.example_id for chunk in chunks}) == len(texts)
    for row in sequences.values():
        used_tokens = sum(row.segment_lengths)
        assert row.padding == (0 if used_tokens.bit_count() == 1 else 300 - used_tokens)
        assert np.frombuffer(row.ids, "<u4")[used_tokens:].tolist() == [7] * row.padding
        assert row.loss_mask == b"\1" * used_tokens + b"\0" * row.padding


def test_loss_mask_includes_only_assistant_turns(spark, vocabulary, library_ids):
    # Synthetic chat turns.
    turns = [
        (1, 1, "assistant", "It is late."),
        (1, 0, "user", "What time is it?"),
        (1, 0, "user", "What time is it?"),
    ]
    turns += [
        (2, None, None, None),
        (None, 0, "user", "lost"),
        (3, 0, "assistant", generate_text(0, 40)),
    ]
    limits = SequenceLimits(64, 4, 20)
    turns_df = make_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    chunks = pack_chunks(
        chunk_conversations(turns_df, vocabulary, 1, limits), limits
    ).collect()
    assert_within_limits(chunks, limits)
    examples = group_rows(chunks, "example_id", "start")
    question, answer = (
        [*library_ids(text), 1] for text in ("What time is it?", "It is late.")
    )
    assert np.frombuffer(examples[1][0].ids, "<u4").tolist() == question + answer
    assert examples[1][0].loss_mask == b"\0" * len(question) + b"\1" * len(answer)
    assert [(chunk.length, chunk.loss_tokens) for chunk in examples[2]] == [(1, 0)]
    assert (
        sum(chunk.loss_tokens for chunk in examples[3])
        == len(library_ids(generate_text(0, 40))) + 1
    )
    assert examples.keys() == {1, 2, 3}


@pytest.mark.parametrize(
    "limits, step",
    [(SequenceLimits(64, 4, 10**6), 64), (SequenceLimits(64, 4, 24), 24)],
)
def test_long_conversation_is_chunked_in_turn_order(
    spark, vocabulary, library_ids, limits, step
):
    # Synthetic chat turns, listed in the expected output order.
    turns = [
        (1, None, "system", "hello"),
        (1, -5, "assistant", "one"),
        (1, -5, "user", "two"),
    ]
    turns += [
        (
            1,
            3 * n,
            ("user", "assistant")[n % 2],
            generate_text(n, 100 if n % 500 == 0 else n % 4),
        )
        for n in range(2500)
    ]
    ids, mask = [], []
    for _, _, role, text in turns:
        ids += [*library_ids(text), 1]
        mask += [role == "assistant"] * (len(ids) - len(mask))
    input_df = with_conflicting_columns(
        make_df(spark, turns[::-1], SCHEMAS["conversations"])
    )
    expected = []
    for start in range(0, len(ids), step):
        chunk_tokens = np.array(ids[start : start + step], "<u4")
        chunk_mask = bytes(mask[start : start + step])
        expected.append(
            (
                1,
                len(ids),
                start,
                len(chunk_tokens),
                sum(chunk_mask),
                chunk_tokens.tobytes(),
                chunk_mask,
            )
        )
    assert (
        sorted(chunk_conversations(input_df, vocabulary, 1, limits).collect())
        == expected
    )
    assert chunk_conversations(
        make_df(spark, [], SCHEMAS["conversations"]), vocabulary, 1, limits
    ).isEmpty()


def test_sample_conversations_pack_within_limits(spark, sample_dir, vocabulary):
    limits = SequenceLimits(2048, 8, 1024)
    turns_df = read_corpus(spark, sample_dir, "conversations")
    chunks = pack_chunks(
        chunk_conversations(turns_df, vocabulary, 1, limits), limits
    ).collect()
    assert_within_limits(chunks, limits)
    assert (
        len({chunk.example_id for chunk in chunks})
        == turns_df.select("conv_id").distinct().count()
    )


def test_packs_all_edge_case_chunks(spark, vocabulary):
    rows = [(None, None, 9), (99, 1, 9), (4, 99, 9), *[(4, 4, 9)] * 4]
    chunks_df = with_conflicting_columns(
        make_df(spark, rows, "length long, loss_tokens long, offset long")
    )
    packed = pack_chunks(chunks_df, SequenceLimits(8, 2, 8)).collect()
    assert len(packed) == 7 and {row["a.b"] for row in packed} == {"a.b"}
    assert sorted(row.offset for row in packed if row.loss_tokens == 4) == [0, 0, 4, 4]
    for sequence_chunks in group_rows(packed, "sequence_id", "offset").values():
        assert len([row for row in sequence_chunks if row.length]) == 1 or all(
            99 not in row[:2] for row in sequence_chunks
        )
    assert pack_chunks(
        chunk_documents(make_documents_df(spark, []), vocabulary, 1)
    ).isEmpty()
    null_id_df = make_df(spark, [(None, "a"), (None, "a")], "doc_id long, text string")
    assert sorted(
        row.offset
        for row in pack_chunks(chunk_documents(null_id_df, vocabulary, 1)).collect()
    ) == [0, 2]


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir, library_ids):
    chunks = packed_documents(spark, sample_dir).collect()
    assert_within_limits(chunks, SequenceLimits())
    chunks_by_doc = group_rows(chunks, "doc_id", "start")
    for document in read_corpus(spark, sample_dir, "documents").collect():
        ids = np.array([*library_ids(document.text), 1], "<u4")
        pos = 0
        for chunk in chunks_by_doc[document.doc_id]:
            checksum = zlib.crc32(ids[pos : pos + chunk.length])
            assert (chunk.start, chunk.doc_tokens, chunk.ids_crc32) == (
                pos,
                len(ids),
                checksum,
            )
            pos += chunk.length
        assert pos == len(ids)
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )
