"""Apply one operator to a directory of corpus tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from railgauge.llm import queries
from railgauge.session import build_session

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "languages": queries.document_languages,
    "line-dedup": queries.deduplicated_lines,
    "near-dedup": queries.near_duplicate_classes,
    "decontaminate": queries.benchmark_overlaps,
    "nearest": queries.nearest_embeddings,
    "count-tokens": queries.document_token_counts,
    "pack": queries.packed_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m railgauge.llm", description=__doc__
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "--data", required=True, help="a folder of <table name>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    COMMANDS[args.command](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
