"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from railgauge.llm.byte_pairs import Vocabulary, default_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def native_only(monkeypatch):
    """Fail the test if any intermediate table is computed with a Python UDF or a cross join."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    yield
    assert plans
    for forbidden_operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert not any(forbidden_operator in plan for plan in plans)
