"""Tests that spaced-seed matching finds exactly the same overlaps as a brute-force sliding-window search."""

import random
import re

import pytest

from railgauge.llm import decontamination, frames
from railgauge.llm.corpus import read_corpus
from railgauge.llm.decontamination import (
    SpacedSeeds,
    find_contamination,
    flag_contamination,
)
from railgauge.llm.queries import benchmark_overlaps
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

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(text: str, items: list[str]) -> list[tuple]:
    words, overlaps = text.split(), []
    for item_id, item in enumerate(map(str.split, items)):
        min_length, max_substitutions = min(len(item), 13), (len(item) >= 7) + (
            len(item) >= 13
        )
        for offset in range(-len(item), len(words)):
            aligned_positions = range(
                max(0, offset), min(len(words), offset + len(item))
            )
            mismatches = [words[i] != item[i - offset] for i in aligned_positions]
            matching_spans = [
                (start - end, aligned_positions[start], sum(mismatches[start:end]))
                for start in range(len(mismatches))
                for end in range(start + min_length, len(mismatches) + 1)
                if sum(mismatches[start:end]) <= max_substitutions
            ]
            if matching_spans:
                negative_length, start_position, substitutions = min(matching_spans)
                overlaps.append(
                    (item_id, start_position, -negative_length, substitutions)
                )
    return sorted(set(overlaps))


def test_rejects_masks_that_can_miss_a_window():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


@pytest.mark.parametrize(
    ("broadcast_records", "seeds"),
    [(0, SpacedSeeds()), (10**6, SpacedSeeds()), (0, SpacedSeeds(crowd=0))],
)
def test_edited_excerpt_overlaps_match_brute_force(
    spark, native_only, monkeypatch, broadcast_records, seeds
):
    monkeypatch.setattr(frames, "_BROADCAST_RECORDS", broadcast_records)
    rng = random.Random(0)
    items = [generate_text(seed, 13 + 3 * seed) for seed in range(6)]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        words = replace_words(
            item, *rng.sample(range(len(item.split())), rng.randint(0, 5))
        ).split()
        padding = [generate_text(f"{side}{seed}", rng.choice([0, 7])) for side in "ab"]
        texts.append(
            " ".join(
                [
                    padding[0],
                    *words[rng.randint(0, 3) : len(words) - rng.randint(0, 3)],
                    padding[1],
                ]
            )
        )
    results = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            make_df(spark, enumerate(items), ITEM_SCHEMA),
            seeds,
        )
    )
    assert [row.overlaps for row in results] == [
        brute_force_overlaps(text, items) for text in texts
    ]
    assert 40 < sum(row.contaminated for row in results) < 140


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate alignments each search verifies word by word."""
    counts = []
    original_verify = decontamination._verified
    monkeypatch.setattr(
        decontamination,
        "_verified",
        lambda candidates_df, seeds: counts.append(candidates_df.count())
        or original_verify(candidates_df, seeds),
    )
    return counts


def make_texts_and_items_with_prompt() -> tuple[list[str], list[str]]:
    prefix = generate_text("opening", 9)
    suffix = generate_text("closing", 15)
    items = [
        f"{prefix} {' '.join(f'q{item_id}w{i}' for i in range(10))} {suffix}"
        for item_id in range(200)
    ]
    texts = [f"{prefix} {generate_text(seed, 20)}" for seed in range(200)]
    # The second text has only two item-specific words, too far apart to match any low-frequency seed.
    texts += [
        replace_words(suffix, 7),
        " ".join(replace_words(items[5], 9, 11).split()[:13]),
        items[7],
    ]
    return texts, items


def test_shared_prompt_does_not_cause_all_pairs_comparison(
    spark, native_only, compared
):
    texts, items = make_texts_and_items_with_prompt()
    results = collect_sorted_by_id(
        flag_contamination(
            make_documents_df(spark, texts),
            make_df(spark, enumerate(items), ITEM_SCHEMA),
        )
    )
    assert [row.doc_id for row in results if row.contaminated] == [200, 201, 202]
    assert sum(compared) < 10


def test_reports_shared_passage_for_every_item(spark, native_only, compared):
    texts, items = make_texts_and_items_with_prompt()
    results = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            make_df(spark, enumerate(items), ITEM_SCHEMA),
        )
    )
    assert [row.doc_id for row in results if row.contaminated] == [200, 201, 202]
    assert (results[200].overlaps, results[201].overlaps) == (
        [(item_id, 0, 15, 1) for item_id in range(200)],
        [(5, 0, 13, 2)],
    )
    assert (7, 0, 34, 0) in results[202].overlaps and results[
        202
    ].overlaps == brute_force_overlaps(texts[202], items)
    assert sum(compared) == sum(len(row.overlaps) for row in results)


@pytest.mark.parametrize("seeds", [SpacedSeeds(), SpacedSeeds(crowd=0)])
def test_handles_edge_case_rows_and_short_items(spark, native_only, seeds):
    item = generate_text(1, 20)
    short_item = generate_text(2, 9)
    items = [
        (5, item),
        (5, item),
        (3, item.upper()),
        (None, generate_text(3, 15)),
        (6, None),
        (7, ""),
        (8, "word"),
        (9, short_item),
    ]
    rows = [
        (20, f"{EDGE_CASE_TEXTS[-2]} {item}"),
        (21, item.replace(" ", ",\n")),
        (21, item.replace(" ", ",\n")),
        (21, "clean"),
    ]
    rows += [
        (22, f"so {short_item}"),
        (23, replace_words(short_item, 8)),
        (None, generate_text(3, 15)),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, [*enumerate(EDGE_CASE_TEXTS), *rows], "doc_id long, text string")
    )
    results = collect_sorted_by_id(
        find_contamination(
            documents_df,
            with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA)),
            seeds,
        )
    )
    single_word_overlaps = [(8, i, 1, 0) for i in range(250_000)]
    assert [(row.doc_id, row.overlaps) for row in results if row.contaminated] == [
        (10, single_word_overlaps),
        (20, [(3, 250_001, 20, 0), *single_word_overlaps]),
        (21, [(3, 0, 20, 0)]),
        (21, [(3, 0, 20, 0)]),
        (22, [(9, 1, 9, 0)]),
        (23, [(9, 0, 9, 1)]),
        (None, [(None, 0, 15, 0)]),
    ]
    assert len(results) == len(EDGE_CASE_TEXTS) + len(
        rows
    ) and preserves_conflicting_columns(results[0])


@pytest.mark.parametrize("seeds", [SpacedSeeds(), SpacedSeeds(crowd=1)])
def test_allowed_substitutions_scale_with_item_length(spark, native_only, seeds):
    # The two items of each size share their first half.
    items = [
        " ".join(f"s{size}w{i}{variant * (i >= size // 2)}" for i in range(size))
        for size in range(1, 15)
        for variant in "ab"
    ]
    texts = [
        *items,
        *(item.partition(" ")[2] for item in items),
        *(replace_words(item, 0, 5) for item in items),
    ]
    texts += [
        f"so {replace_words(item, i)} then"
        for item in items
        for i in range(len(item.split()))
    ]
    args = (
        make_documents_df(spark, texts),
        make_df(spark, enumerate(items), ITEM_SCHEMA),
        seeds,
    )
    expected = [brute_force_overlaps(text, items) for text in texts]
    assert all(expected[: len(items)]) and not all(expected)
    assert [
        row.overlaps for row in collect_sorted_by_id(find_contamination(*args))
    ] == expected
    assert [
        row.contaminated for row in collect_sorted_by_id(flag_contamination(*args))
    ] == list(map(bool, expected))


def test_empty_tables(spark):
    assert (
        not find_contamination(
            make_documents_df(spark, [generate_text(1, 30)]),
            make_df(spark, [], ITEM_SCHEMA),
        )
        .first()
        .contaminated
    )
    assert find_contamination(
        make_documents_df(spark, []),
        make_df(spark, [(1, generate_text(1, 30))], ITEM_SCHEMA),
    ).isEmpty()


def test_flags_only_benchmark_quotations_in_sample_corpus(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    # Drop each item's first and last word, which may be concatenated with adjacent words when quoted.
    items = [
        " ".join(normalize(row.text).split()[1:-1])
        for row in read_corpus(spark, sample_dir, "benchmark").collect()
    ]
    ngrams = {
        " ".join(item.split()[i : i + 7])
        for item in items
        for i in range(len(item.split()) - 6)
    }
    results = collect_sorted_by_id(
        benchmark_overlaps(spark, sample_dir).join(
            read_corpus(spark, sample_dir, "documents"), "doc_id"
        )
    )
    for row in results:
        text = normalize(row.text)
        assert (
            any(ngram in text for ngram in ngrams)
            if row.contaminated
            else not any(item in text for item in items)
        )
    assert any(row.contaminated for row in results)
