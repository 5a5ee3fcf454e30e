"""Tests for the toxicity, quality and language models: numerical correctness, held-out accuracy and edge cases."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from railgauge.llm import quality, queries
from railgauge.llm.corpus import read_corpus
from railgauge.llm.language import fit_languages, forward_backward, label_languages
from railgauge.llm.quality import fit_quality, score_quality
from railgauge.llm.sampling import SampleLimits, collect_training_sample
from railgauge.llm.toxicity import FtrlConfig, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_df,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su"),
    "bb": ("sch", "ung", "ei", "ä", "ne"),
    "cc": ("ou", "é", "eau", "lo"),
}


@pytest.fixture(scope="module")
def insults(spark):
    # Synthetic toxic patterns: the word "zorp", and "blug" two words before "snarf".
    patterns = [
        ("zorp", 1),
        ("blug {} snarf", 1),
        ("snarf {} blug", 0),
        ("blug", 0),
        ("snarf", 0),
        ("", 0),
    ]
    rows = [
        (
            f"{generate_text(seed, 30)} {pattern.format(f'w{seed}')} {generate_text(-seed, 5)}",
            label,
        )
        for seed, (pattern, label) in enumerate(patterns * 60)
    ]
    return with_conflicting_columns(
        make_df(spark, [*rows, (None, 0), ("zorp", None)], "text string, toxic int")
    )


@pytest.fixture(scope="module")
def toxicity_model(insults):
    return fit_toxicity(insults)


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [(generate_text(seed, 20 + seed), 1) for seed in range(300)]
    rows += [
        (
            f"{generate_text(seed, seed)} {'BUY!! NOW!! ' * 30} {generate_text(-seed, 100)}",
            0,
        )
        for seed in range(150)
    ]
    return fit_quality(
        make_df(spark, [*rows, (None, 0), ("x", None)], "text string, quality int"),
        steps=300,
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (generate_text(seed, 80, SYLLABLES[lang]), lang)
        for seed in range(40)
        for lang in SYLLABLES
    ]
    return fit_languages(
        make_df(spark, [*rows, (None, "aa"), ("zz", None)], "text string, lang string"),
        steps=60,
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = (
        [(generate_text(seed, 20), int(seed < 10)) for seed in range(400)]
        + [(generate_text(0, 20), 1)] * 200
        + [("x" * 9000, 1)]
    )
    examples_df = make_df(spark, rows, "text string, label int")
    texts, labels = collect_training_sample(
        examples_df, "text", "label", SampleLimits(100, 8000)
    )
    assert 7000 < sum(map(len, texts.to_pylist())) <= 8000 and len(
        texts.unique()
    ) == len(texts)
    assert labels.sum() >= 4
    assert (
        texts
        == collect_training_sample(
            examples_df.repartition(5), "text", "label", SampleLimits(100, 8000)
        )[0]
    )
    assert (
        len(
            collect_training_sample(
                examples_df, "text", "label", SampleLimits(7, 8000)
            )[0]
        )
        == 7
    )


def test_detects_toxic_words_and_skip_grams_at_any_position(spark, toxicity_model):
    long_text = generate_text("long", 20_000)
    texts = [
        f"{long_text} zorp",
        f"{generate_text('a', 30)} blug unseen snarf",
        f"{generate_text('a', 30)} snarf unseen blug",
        long_text,
    ]
    scored = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, texts), toxicity_model)
    )
    assert [row.toxicity >= 0.7 for row in scored] == [True, True, False, False]


def test_toxicity_accumulates_across_long_text(spark):
    # Synthetic toxic words, none of which reaches the threshold on its own.
    toxic_words = ["zorp", "blug", "snarf", "grib", "plonx", "yurk"]

    def make_toxic_text(seed, gap: int) -> str:
        return " ".join(
            f"{generate_text(f'{seed}{word}', gap)} {word}" for word in toxic_words
        )

    rows = [(make_toxic_text(seed, 5), 1) for seed in range(100)] + [
        (generate_text(seed, 36), 0) for seed in range(500)
    ]
    model = fit_toxicity(make_df(spark, rows, "text string, toxic int"))
    texts = [
        make_toxic_text("a", 5),
        make_toxic_text("a", 2 * model.part_words),
        f"{generate_text('a', 430)} zorp",
        generate_text("a", 430),
    ]
    scored = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, texts), model)
    )
    assert [row.toxicity >= 0.7 for row in scored] == [True, True, False, False]


def test_l1_regularization_produces_sparse_weights(insults, toxicity_model):
    dense_model = fit_toxicity(insults, settings=FtrlConfig(l1=0))
    assert len(toxicity_model.slots) < len(dense_model.slots) / 5


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in quality.init_parameters(5, rng).items()
    }
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = quality.forward(
            parameters | {name: parameters[name] + delta}, features, sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in quality.compute_gradients(
        parameters, features, sizes, labels
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_passages_cover_each_text():
    texts = [
        "",
        "  one  ",
        " ",
        generate_text(1, 49),
        " " + generate_text(2, 500) + "\n",
    ]
    bags = quality.passages(pa.array(texts))
    assert bags.sizes.tolist() == [1, 1, 1, 2, 11]
    for text, spans in zip(texts, np.split(bags.spans, np.cumsum(bags.sizes))):
        assert "".join(text[start:end] for start, end in spans) == text


def test_attention_focuses_on_low_quality_passage_in_long_text(spark, quality_model):
    clean_text = generate_text("unseen", 2000)
    clean_row, spam_row = collect_sorted_by_id(
        score_quality(
            make_documents_df(spark, [clean_text, clean_text + " BUY!! NOW!!" * 30]),
            quality_model,
        )
    )
    assert clean_row.quality > 0.9 and spam_row.quality < 0.3
    assert (
        "BUY!!" in spam_row.text[spam_row.focus_start : spam_row.focus_end]
        and spam_row.focus_weight > 10 / spam_row.passages
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    emissions = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for positions in filter(len, np.split(np.arange(11), np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        path_weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(emissions, transitions, lengths),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_splits_code_switched_text_at_language_boundary(spark, language_model):
    first = generate_text("one", 30, SYLLABLES["aa"]) + " kami"
    second = "schung " + generate_text("two", 300, SYLLABLES["bb"])
    row = label_languages(
        make_documents_df(spark, [f"{first}, {second}"]), language_model
    ).first()
    assert row.lang_spans == [
        (0, len(first), "aa"),
        (len(first) + 2, len(row.text), "bb"),
    ]
    assert (row.lang_pred, row.lang_share) == ("bb", pytest.approx(301 / 332, abs=0.02))
    assert (
        np.diag(language_model.transitions).min()
        > language_model.transitions[~np.eye(3, dtype=bool)].max()
    )


def test_labels_ambiguous_word_from_context(spark, language_model):
    rows = collect_sorted_by_id(
        label_languages(
            make_documents_df(spark, ["kami suka ne misu", "schung eiä ne ungei"]),
            language_model,
        )
    )
    assert [[span.lang for span in row.lang_spans] for row in rows] == [["aa"], ["bb"]]


@pytest.mark.parametrize(
    "apply, model, score",
    [
        (score_toxicity, "toxicity_model", "toxicity"),
        (score_quality, "quality_model", "quality"),
        (label_languages, "language_model", "lang_share"),
    ],
)
def test_scores_edge_case_rows(spark, request, apply, model, score):
    model = request.getfixturevalue(model)
    documents_df = make_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (50, "kami"), (50, "kami"), (None, "kami")],
        "doc_id long, text string",
    )
    scored = collect_sorted_by_id(
        apply(
            with_conflicting_columns(documents_df).withColumn(score, F.lit("old")),
            model,
        )
    )
    assert len(scored) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row[score] <= 1 for row in scored
    )
    assert (
        scored[0][score] == scored[1][score]
        and len({row[score] for row in scored[-3:]}) == 1
    )
    assert preserves_conflicting_columns(scored[0])
    assert apply(make_documents_df(spark, []), model).isEmpty()
    if apply is label_languages:
        for row in scored:
            assert (
                (row.lang_pred == "und")
                == (not any(map(str.isalpha, row.text or "")))
                == (not row.lang_spans)
            )


def test_empty_training_set_gives_neutral_predictions(spark):
    empty_df = make_df(spark, [], "text string, toxic int, quality int, lang string")
    documents_df = make_documents_df(spark, ["kami"])
    assert score_toxicity(documents_df, fit_toxicity(empty_df)).first().toxicity == 0.5
    assert score_quality(documents_df, fit_quality(empty_df)).first().quality == 0.5
    assert (
        label_languages(documents_df, fit_languages(empty_df)).first().lang_pred
        == "und"
    )


@pytest.mark.parametrize(
    "query, table, truth, guess, fold, least",
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", (1, 3), 0.75),
        (queries.quality_scores, "labels", "quality", "predicted", (0, 5), 0.95),
        (queries.document_languages, "documents", "lang", "lang_pred", (1, 3), 0.99),
    ],
)
def test_held_out_per_class_recall_and_accuracy_meet_thresholds(
    spark, large_dir, query, table, truth, guess, fold, least
):
    predictions_df = query(spark, large_dir).join(
        read_corpus(spark, large_dir, table), "doc_id"
    )
    predictions_df = predictions_df.select(
        "doc_id", "held_out", truth, guess
    ).toPandas()
    assert predictions_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
        for doc_id in predictions_df.doc_id
    ]
    held_out_df = predictions_df[predictions_df.held_out]
    is_correct = held_out_df[truth] == held_out_df[guess]
    assert (
        is_correct.groupby(held_out_df[truth]).mean().min() >= least
        and is_correct.mean() >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    read_corpus(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = read_corpus(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_model, flipped_model = (
        queries.toxicity_model(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    np.testing.assert_array_equal(baseline_model.weights, flipped_model.weights)
