"""Tests that each pipeline stage consumes the previous stage's output and applies its filtering."""

import pytest

import corpus_pipeline
from railgauge.llm.corpus import SCHEMAS
from railgauge.llm.frames import stored
from tests.llm.support import (
    replace_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)

FOOTER = generate_text("footer", 60)
QUESTION = generate_text("question", 25)
# "zorp" is a made-up stand-in for a toxic word.
TRAINING_DOCUMENTS = [
    (100 + seed, f"{generate_text(seed, 30)} {'zorp' * (seed % 4 == 0)}")
    for seed in range(200)
]
TEST_CASE_DOCUMENTS = [
    (0, f"{generate_text('a', 100)}\n{FOOTER}"),
    (1, f"{generate_text('b', 100)}\n{FOOTER}"),
    (2, f"{generate_text('a', 100)}\n{FOOTER}"),
    (3, replace_words(generate_text("b", 100), 40)),
    (
        4,
        f"{generate_text('c', 50)} {replace_words(QUESTION, 12)} {generate_text('d', 50)}",
    ),
    (5, f"{generate_text('e', 100)} zorp"),
    (6, generate_text("e", 100)),
    (7, None),
    (8, ""),
    (9, generate_text("long", 30_000)),
    (10, generate_text("twice", 40)),
    (10, generate_text("twice", 40)),
    (None, generate_text("nameless", 40)),
]


def make_document_table(spark, rows):
    return make_df(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
        SCHEMAS["documents"],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_document_table(
            spark, TEST_CASE_DOCUMENTS + TRAINING_DOCUMENTS
        ),
        "labels": make_df(
            spark,
            [
                (doc_id, None, int("zorp" in text))
                for doc_id, text in TRAINING_DOCUMENTS
            ],
            SCHEMAS["labels"],
        ),
        "benchmark": make_df(spark, [(1, QUESTION)], SCHEMAS["benchmark"]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_expected_documents(spark, folder):
    docs_df, dropped_ids = make_document_table(spark, TEST_CASE_DOCUMENTS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, stored(
            stage(spark, with_conflicting_columns(docs_df), folder)
        )
        assert docs_df.dtypes == previous_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[5], [2], [3, 8], [4]]
    assert docs_df.filter("doc_id = 1").select("text", "n_chars").first() == (
        generate_text("b", 100),
        len(generate_text("b", 100)),
    )


def test_short_shared_line_is_kept_only_in_first_document(spark, folder):
    docs_df = make_document_table(
        spark, [(doc_id, f"own {doc_id}\n{'x' * 50}") for doc_id in range(30)]
    )
    result = corpus_pipeline.drop_repeated_lines(spark, docs_df, folder).collect()
    assert len(result) == 30 and [row.doc_id for row in result if "x" in row.text] == [
        0
    ]


def test_pipeline_packs_exactly_the_retained_text(spark, folder, library_ids):
    chunks = corpus_pipeline.run(spark, folder).collect()
    non_toxic_ids = {
        doc_id for doc_id, text in TRAINING_DOCUMENTS if "zorp" not in text
    }
    assert {chunk.doc_id for chunk in chunks} == non_toxic_ids | {
        0,
        1,
        6,
        7,
        9,
        10,
        None,
    }
    token_ids = [*library_ids(generate_text("b", 100)), 1]
    assert [chunk.ids for chunk in chunks if chunk.doc_id == 1] == [
        b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, folder, stage):
    assert stage(spark, make_document_table(spark, []), folder).isEmpty()
