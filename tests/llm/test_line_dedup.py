"""Tests for suffix array construction and line deduplication against brute-force references."""

import os
import random

import pytest

from railgauge.llm.corpus import read_corpus
from railgauge.llm.line_dedup import remove_repeated_runs
from railgauge.llm.queries import deduplicated_lines
from railgauge.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("native_only")


def brute_force_deduplicate(texts: list[str], min_chars: int) -> list[str]:
    """Hash every run of lines and remove previously seen runs of at least ``min_chars`` characters."""
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, stripped)
            for line_no, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        for start, (first, _) in enumerate(non_blank):
            run = ""
            for last, line in non_blank[start:]:
                run += line + "\n"
                if len(run) >= min_chars and hash(run) in seen:
                    removed.update(range(first, last + 1))
                seen.add(hash(run))
        for (prev_line_no, _), (next_line_no, _) in zip(non_blank, non_blank[1:]):
            if {prev_line_no, next_line_no} <= removed:
                removed.update(range(prev_line_no, next_line_no))
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


@pytest.mark.parametrize("doublings_per_sort", [1, 2])
def test_ranks_and_lcp_match_sorted_suffixes(spark, doublings_per_sort):
    rng = random.Random(0)
    strings = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(30)]
    strings += [
        "banana",
        "banana",
        "a" * 16,
        "a" * 17,
        "c" + "ab" * 11 + "bx",
        "c" + "ab" * 11 + "by",
    ]
    rows = [
        (n, pos, len(text) - pos, ord(text[pos]))
        for n, text in enumerate(strings)
        for pos in range(len(text))
    ]
    symbols_df = make_df(
        spark, rows, "sequence int, position int, length int, symbol int"
    )
    result = build_suffix_array(symbols_df, doublings_per_sort).collect()
    sorted_suffixes = sorted(
        {text[pos:] for text in strings for pos in range(len(text))}
    )
    assert len(result) == len(rows)
    for row in result:
        assert sorted_suffixes[row.rank] == strings[row.sequence][row.position :]
        assert row.lcp == (
            len(os.path.commonprefix(sorted_suffixes[row.rank - 1 : row.rank + 1]))
            if row.rank
            else 0
        )


@pytest.mark.parametrize("min_chars", [1, 14])
def test_random_lines_match_brute_force(spark, min_chars):
    rng = random.Random(min_chars)
    lines = ["a", " a\r", "bb", "ccc", "a long line of text", "", "  "]
    texts = [
        "\n".join(
            rng.choice([*lines, str(rng.random())]) for _ in range(rng.randint(1, 14))
        )
        for _ in range(80)
    ]
    result = collect_sorted_by_id(
        remove_repeated_runs(make_documents_df(spark, texts), min_chars)
    )
    assert [row.text for row in result] == brute_force_deduplicate(texts, min_chars)


def test_handles_edge_case_rows_and_heavily_repeated_run(spark):
    run = "first line\n\nsecond line"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"top\n{run}"),
        (20, f"top\n{run}"),
        (21, f"own\n{run}\n\nend"),
        (22, "first line"),
    ]
    rows += [(23, "same id\nother text"), (23, "same id\nother text\nmore")]
    rows += [*((100 + n, run) for n in range(500)), (None, run)]
    input_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string")
    )
    result = collect_sorted_by_id(remove_repeated_runs(input_df, min_chars=15))
    edge_cases, first, duplicate, later, short, same_id_a, same_id_b, *copies = (
        result[: len(EDGE_CASE_TEXTS)],
        *result[len(EDGE_CASE_TEXTS) :],
    )
    assert [(row.text, row.removed_runs) for row in edge_cases] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert first.text == duplicate.text == f"top\n{run}" and short.text == "first line"
    assert (later.text, later.removed_runs) == ("own\n\nend", [(1, 3)])
    assert (same_id_a.text + same_id_b.text).count("same id") == 1
    assert [row.text for row in copies] == [""] * 501 and preserves_conflicting_columns(
        later
    )


def test_keeps_only_first_occurrence_of_short_shared_lines(spark):
    texts = [
        f"top {doc_id}\n{'x' * 50}\nmiddle {doc_id}\ny\nend {doc_id}"
        for doc_id in range(60)
    ]
    result = [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_runs(make_documents_df(spark, texts))
        )
    ]
    assert result == [
        texts[0],
        *(f"top {doc_id}\nmiddle {doc_id}\nend {doc_id}" for doc_id in range(1, 60)),
    ]


@pytest.mark.parametrize("texts", [[], ["nothing", "repeats"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeated_runs(make_documents_df(spark, texts))
        )
    ] == texts


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(read_corpus(spark, sample_dir, "documents"))
    ]
    result = collect_sorted_by_id(deduplicated_lines(spark, sample_dir))
    assert [row.text for row in result] == brute_force_deduplicate(texts, 1)
    assert sum(row.removed_lines for row in result) > 500
