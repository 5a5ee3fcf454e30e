"""Deduplicate repeated runs of lines using a suffix array. No Python code runs on the executors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.frames import (
    document_key,
    broadcast_if_fits,
    stored,
    materialize_with_metrics,
    unique_column_name,
    with_lookup,
)
from railgauge.llm.suffix_array import build_suffix_array
from railgauge.operators.sequences import with_preceding

_RANKS_PER_BLOCK_BITS = 16


def remove_repeated_runs(
    documents: DataFrame,
    min_chars: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of lines with at least ``min_chars`` characters that also starts earlier in the corpus.

    Occurrences are ordered by document id, then line number, so the first occurrence of every line is kept. Lines
    are compared by a 96-bit hash after trimming spaces, tabs and carriage returns, and their length includes one
    character for the line break. Blank lines are ignored when matching and are removed only between removed lines.
    By default every duplicate line is removed, because the most common boilerplate is short.

    The text column is overwritten, and ``removed_runs`` lists the removed ranges as zero-based (first_line,
    last_line). Null and empty texts are unchanged, and fully duplicated texts become empty. Rows with the same id
    and text count as one document and get the same result. Null ids sort last. Empty input produces empty output.
    """
    key = document_key(id_column, text_column)
    lines = _find_repeated_lines(
        documents.select(key.alias("document"), F.col(text_column).alias("text")),
        min_chars,
    )
    suffixes = build_suffix_array(
        lines.select("sequence", "position", "length", "symbol")
    )
    candidate_runs = lines.select(
        "sequence", "position", "first_line", F.inline("ends")
    )
    duplicates = _find_duplicate_occurrences(
        stored(candidate_runs.join(suffixes, ["sequence", "position"]))
    )
    runs_to_remove, metrics = materialize_with_metrics(
        _merge_duplicate_runs(duplicates), runs=F.sum(F.size("runs"))
    )

    joined, lookup_column = with_lookup(
        documents,
        broadcast_if_fits(runs_to_remove, metrics["runs"] or 0),
        {"document": key},
    )
    runs = F.col(lookup_column)["runs"]
    lines_column = unique_column_name()
    return (
        joined.withColumn(
            lines_column, F.when(runs.isNotNull(), F.split(text_column, "\n"))
        )
        .withColumn(
            text_column,
            F.coalesce(_remove_runs(F.col(lines_column), runs), F.col(text_column)),
        )
        .withColumn("removed_runs", F.coalesce(runs, F.array()))
        .drop(lookup_column, lines_column)
    )


def _find_repeated_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once, grouped into sequences of line ids.

    A repeated run cannot contain a unique line, so unique lines end a sequence and are excluded from sorting.
    ``ends`` lists the minimal runs starting at each line as (needed, last_line): runs that reach ``min_chars`` but
    would not without their last line, or without their first. Every longer run is a union of minimal runs.
    """
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.struct(
            index.alias("first_line"), F.btrim(line, F.lit(" \t\r")).alias("text")
        ),
    )
    non_blank_lines = F.posexplode(
        F.filter(numbered_lines, lambda line: line["text"] != "")
    ).alias("position", "line")
    fingerprint = {
        "hash": F.xxhash64("line.text"),
        "check": F.hash("line.text"),
        "chars": F.length("line.text") + 1,
    }
    lines = texts.select("document", non_blank_lines).withColumns(fingerprint)
    lines = stored(
        lines.select("document", "position", "line.first_line", *fingerprint)
    )
    repeated = lines.groupBy(*fingerprint).count().filter("count > 1")
    line_ids = stored(
        repeated.select(*fingerprint, F.monotonically_increasing_id().alias("symbol"))
    )

    document_window = Window.partitionBy("document").orderBy("position")
    sequence_window = Window.partitionBy("document", "skipped")
    run_end = F.struct("position", "first_line", "after")
    shortest_end = F.max(run_end).over(
        sequence_window.orderBy("before").rangeBetween(0, min_chars - 1)
    )
    trailing_ends = F.collect_list(run_end).over(
        sequence_window.orderBy("after").rangeBetween(0, min_chars - 1)
    )
    valid_ends = F.filter(
        F.array_distinct("ends"),
        lambda end: end["after"] - F.col("before") >= min_chars,
    )

    def build_run(end: Column) -> Column:
        run_length = end["position"] - F.col("position") + 1
        return F.struct(
            run_length.alias("needed"), end["first_line"].alias("last_line")
        )

    return stored(
        lines.join(line_ids, list(fingerprint))
        .repartition("document")
        .distinct()
        .withColumn("skipped", F.col("position") - F.row_number().over(document_window))
        .withColumn("after", F.sum("chars").over(document_window))
        .withColumn("before", F.col("after") - F.col("chars"))
        .withColumn("ends", F.array_append(trailing_ends, shortest_end))
        .select(
            F.struct("document", "skipped").alias("sequence"),
            "position",
            (F.max("position").over(sequence_window) - F.col("position") + 1).alias(
                "length"
            ),
            "symbol",
            "first_line",
            F.transform(valid_ends, build_run).alias("ends"),
        )
    )


def _find_duplicate_occurrences(candidate_runs: DataFrame) -> DataFrame:
    """Return all but the earliest suffix in each suffix array interval with a common prefix of ``needed`` lines.

    For each run length, a new interval starts wherever the longest common prefix with the previous rank is shorter.
    """
    ranks = candidate_runs.groupBy("rank", "lcp", "needed").agg(
        F.min(F.struct("sequence", "position")).alias("earliest")
    )
    interval_start = F.when(F.col("lcp") < F.col("needed"), F.col("rank"))
    block = F.shiftright("rank", _RANKS_PER_BLOCK_BITS)
    intervals = with_preceding(
        stored(ranks),
        "opened",
        F.max,
        interval_start,
        order="rank",
        block=block,
        keys=["needed"],
    )
    originals = intervals.groupBy("needed", F.coalesce(interval_start, "opened")).agg(
        F.min("earliest").alias("earliest")
    )
    return candidate_runs.join(
        originals.select("earliest.*", "needed"),
        ["sequence", "position", "needed"],
        "left_anti",
    )


def _merge_duplicate_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate runs within each document."""
    document_window = Window.partitionBy("document").orderBy("position", "needed")
    previous_max_end = F.max(F.expr("position + needed")).over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("document", F.col("sequence.document"))
        .withColumn("apart", F.col("position") > previous_max_end)
        .withColumn("run", F.count_if("apart").over(document_window))
        .groupBy("document", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
                "runs"
            )
        )
    )


def _remove_runs(lines: Column, runs: Column) -> Column:
    """Drop the lines covered by ``runs`` and join the rest with newlines. Return null if ``runs`` is null."""
    previous_ends = F.concat(F.array(F.lit(-1)), runs["last_line"])
    next_starts = F.concat(runs["first_line"], F.array(F.size(lines)))
    return F.array_join(
        F.flatten(
            F.zip_with(
                previous_ends,
                next_starts,
                lambda a, b: F.slice(lines, a + 2, b - a - 1),
            )
        ),
        "\n",
    )
