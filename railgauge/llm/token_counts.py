"""Exact token counts, with a fast path for pre-tokens that encode as a single token."""

from pyspark.sql import DataFrame

from railgauge.llm.byte_pairs import Vocabulary
from railgauge.llm.workers import with_text_results


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``n_pretokens`` and ``n_whole``, the number of pre-tokens that skipped BPE merging.

    A pre-token that ``vocabulary`` has verified to encode as one token is counted directly. BPE merges run only on
    the rest, once per distinct pre-token. The count matches the ``tokenizers`` library with no special tokens added;
    a special token string inside a text counts as one token.

    Every row is counted independently and in full, including duplicates. A null text is treated as empty and gives
    zero counts, and empty input produces empty output. No shuffle is required.
    """
    return with_text_results(
        documents,
        text_column,
        vocabulary.count,
        "n_tokens long, n_pretokens long, n_whole long",
    )
