"""Tests that token counts and IDs match the ``tokenizers`` library."""

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from railgauge.llm.__main__ import main
from railgauge.llm.byte_pairs import Vocabulary
from railgauge.llm.corpus import read_corpus
from railgauge.llm.queries import document_token_counts
from railgauge.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\x1c",
    "\x85",
    "\u2028",
    "'",
    "s",
    "t",
    "re",
    "ll",
    "l",
    "d",
    "S",
]
EDGE_CASE_FRAGMENTS += [
    "!",
    "7",
    "<|endoftext|>",
    "<|",
    "é",
    "中",
    "²",
    "\u0301",
    "😀",
    "the",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        TEXT_STRATEGY | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_library_for_arbitrary_text(vocabulary, library_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_vocabulary_entry_split_by_merge_order_is_not_a_whole_token(tmp_path):
    vocab_entries = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE(
            {text: token_id for token_id, text in enumerate(vocab_entries)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "three_merges.json"))
    small_vocab = Vocabulary(path)
    assert small_vocab.split_ids == {
        json.loads(tokenizer.to_str())["model"]["vocab"]["abc"]
    }
    token_counts, pretoken_counts, whole_token_counts = small_vocab.count(
        pa.array(["abc", "ab"])
    )
    assert (
        token_counts.tolist(),
        pretoken_counts.tolist(),
        whole_token_counts.tolist(),
    ) == ([2, 1], [1, 1], [0, 1])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_tokens_for_each_edge_case_row(spark, vocabulary, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "a<|endoftext|>b"),
    ]
    result = collect_sorted_by_id(
        count_tokens(
            with_conflicting_columns(make_df(spark, rows, "doc_id long, text string")),
            vocabulary,
        )
    )
    assert [row.n_tokens for row in result] == [
        len(library_ids(text)) for _, text in rows
    ]
    assert preserves_conflicting_columns(result[0])
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, vocabulary, library_ids
):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql(
        "SELECT CAST(X'61FF62' AS STRING) AS text, 'old' AS n_tokens"
    )
    assert count_tokens(malformed_df, vocabulary).select("n_tokens").first()[0] == len(
        library_ids("a\ufffdb")
    )


def test_sample_corpus_counts_match_library(spark, sample_dir, library_ids):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_corpus(spark, sample_dir, "documents"))
    ]
    expected = [
        (len(text.encode()), len(ids := library_ids(text)), len(ids) > 1024)
        for text in texts
    ]
    assert [
        row[1:4]
        for row in collect_sorted_by_id(document_token_counts(spark, sample_dir))
    ] == expected


def test_cli_writes_token_counts(spark, sample_dir, tmp_path):
    main(
        [
            "count-tokens",
            "--data",
            sample_dir,
            "--output",
            output := str(tmp_path / "counts"),
        ]
    )
    assert (
        spark.read.parquet(output).count()
        == read_corpus(spark, sample_dir, "documents").count()
    )
