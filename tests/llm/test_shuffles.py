"""Tests for how often the text column is shuffled when per-document results are too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from railgauge.llm import frames
from railgauge.llm.decontamination import find_contamination
from railgauge.llm.near_dedup import find_near_duplicates
from railgauge.session import session_setting
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents_df,
    replace_words,
    make_df,
    generate_text,
)

TEXTS = [
    generate_text(0, 100),
    generate_text(0, 100),
    replace_words(generate_text(0, 100), 50),
    generate_text(1, 100),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return frames.stored(make_documents_df(spark, TEXTS))


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Capture the physical plan of every Parquet write, with size-based broadcasting disabled."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        writer._df.explain("formatted")
        captured_plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(frames, "_BROADCAST_RECORDS", -1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield captured_plans


def text_shuffle_keys(plan: str) -> set[str]:
    return set(
        re.findall(r"Input .*\btext#.*\nArguments: hashpartitioning\((\w+)", plan)
    )


def test_near_dedup_shuffles_text_once(corpus, plans):
    clusters_df = frames.stored(
        find_near_duplicates(corpus).select("doc_id", "class_id")
    )
    assert [row.class_id for row in collect_sorted_by_id(clusters_df)] == [0, 0, 0, 3]
    assert list(filter(None, map(text_shuffle_keys, plans))) == [{"shard"}]


def test_overlap_verification_shuffles_only_prefiltered_text(spark, corpus, plans):
    benchmark_df = make_df(
        spark, [(1, generate_text(1, 20))], "item_id long, text string"
    )
    result_df = find_contamination(corpus, benchmark_df).select(
        "doc_id", "contaminated"
    )
    assert [
        row.contaminated for row in collect_sorted_by_id(frames.stored(result_df))
    ] == [False, False, False, True]
    [verification_plan] = filter(text_shuffle_keys, plans)
    assert re.search(
        r"Exchange \(\d+\)\n.*BroadcastHashJoin LeftSemi", verification_plan
    )
