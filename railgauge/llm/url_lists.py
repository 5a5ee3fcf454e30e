"""Point-in-time matching of captures against a URL block/allow list. No Python runs on the executors.

The list is a change log of (pattern, action, effective_at, expires_at) entries. A pattern is a domain, which also
matches its subdomains, with an optional path prefix: ``example.org`` or ``example.org/forum``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railgauge.llm.frames import (
    broadcast_if_fits,
    stored,
    materialize_with_metrics,
    flatten_struct,
    with_lookup,
)
from railgauge.operators.joins import compute_salt

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
_PERIOD_MICROS = 30 * 24 * 3600 * 10**6
# Matches scheme, user, host, port and path; only the host is required.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_URL_BYTES_PER_RECORD = 32


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the validity interval of each block or allow entry as ``(pattern, action, valid_from, valid_until)``.

    An entry is valid from ``effective_at`` (inclusive) until the pattern's next entry or its own ``expires_at``
    (exclusive); ``valid_until`` is null if there is neither. Entries with the same pattern and timestamp are
    deduplicated by action priority, then latest expiry. Entries without a host, a date or a known action are dropped.
    """
    action = F.lower(F.trim("action"))
    priority = F.array_position(F.array(*map(F.lit, ACTIONS)), action)
    expiry = F.col("expires_at").cast("timestamp")
    start = F.col("effective_at").cast("timestamp")
    deduplicated = stored(
        entries.filter(
            (F.size(_host_labels("pattern")) > 0) & start.isNotNull() & (priority > 0)
        )
        .groupBy(
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            start.alias("valid_from"),
        )
        .agg(
            F.max(
                F.struct(
                    priority,
                    expiry.isNull(),
                    expiry.alias("expiry"),
                    action.alias("action"),
                )
            ).alias("entry")
        )
        .withColumn("period", _time_bucket("valid_from"))
    )
    # Partition by time bucket to split up long histories; only each bucket's first timestamp is sorted across buckets.
    bucket_starts = deduplicated.groupBy("pattern", "period").agg(
        F.min("valid_from").alias("first")
    )
    next_bucket_starts = bucket_starts.withColumn(
        "later", F.lead("first").over(Window.partitionBy("pattern").orderBy("period"))
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("pattern", "period").orderBy("valid_from")
    )
    return (
        deduplicated.join(next_bucket_starts, ["pattern", "period"])
        .withColumn(
            "valid_until", F.least(F.coalesce(next_valid_from, "later"), "entry.expiry")
        )
        .select("pattern", "entry.action", "valid_from", "valid_until")
        .filter(
            "action != 'remove' AND (valid_until IS NULL OR valid_until > valid_from)"
        )
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the best-matching entry's ``pattern``, ``action``, ``valid_from`` and ``valid_until``.

    Among the entries valid at fetch time, the longest domain takes precedence, then the longest path, so a specific
    allow entry overrides a broader block. Matching ignores scheme, user, port and query, and the host is
    case-insensitive.

    A capture with no matching entry, a null URL or timestamp, or no host is not blocked and has null entry columns.
    Duplicate rows get the same result. An empty list blocks nothing, and empty input produces empty output.
    """
    intervals, metrics = materialize_with_metrics(
        build_validity_intervals(entries),
        size=F.sum(F.octet_length("pattern") / _URL_BYTES_PER_RECORD + 1),
        labels=F.max(F.size(_host_labels("pattern"))),
        folders=F.max(F.size(_path_segments("pattern"))),
    )
    join_keys = {"url": F.col(url_column), "at": F.col(time_column).cast("timestamp")}
    fetches = captures.select(
        *(value.alias(name) for name, value in join_keys.items())
    ).dropna()
    candidates = stored(
        _generate_candidate_patterns(
            fetches, metrics["labels"] or 1, metrics["folders"] or 0
        )
        .join(
            broadcast_if_fits(intervals.select("pattern"), metrics["size"] or 0),
            "pattern",
            "left_semi",
        )
        .distinct()
    )
    entry = F.struct("pattern", "entry.action", "entry.valid_from", "entry.valid_until")
    best_matches = (
        _asof_join_intervals(candidates, intervals)
        .groupBy(*join_keys)
        .agg(F.max_by(entry, F.struct("depth", "length")).alias("best"))
    )
    lookup, metrics = materialize_with_metrics(
        best_matches.select(*join_keys, "best.*"),
        size=F.sum(2 * F.octet_length("url") / _URL_BYTES_PER_RECORD + 1),
    )
    enriched = flatten_struct(
        *with_lookup(
            captures, broadcast_if_fits(lookup, metrics["size"] or 0), join_keys
        )
    )
    return enriched.withColumn("blocked", F.col("action").eqNullSafe("block"))


def _host_labels(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_column, _URL, 1)), r"\."), ""
    )


def _path_segments(url_column: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url_column, _URL, 2), "/"), "")


def _build_pattern(host_labels: Column, path_segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(host_labels, "."), path_segments)


def _time_bucket(timestamp: str | Column) -> Column:
    return F.floor(F.unix_micros(timestamp) / _PERIOD_MICROS)


def _generate_candidate_patterns(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into its matching patterns, up to the given limits, with host ``depth`` and path ``length``."""
    depths = F.sequence(F.lit(0), F.least(F.size("labels"), F.lit(max_labels)))
    lengths = F.sequence(F.lit(0), F.least(F.size("folders"), F.lit(max_segments)))
    domain = F.slice("labels", F.size("labels") - F.col("depth") + 1, F.col("depth"))
    path = F.slice("folders", 1, F.col("length"))
    return (
        fetches.withColumns(
            {"labels": _host_labels("url"), "folders": _path_segments("url")}
        )
        .withColumn("depth", F.explode(F.array_remove(depths, 0)))
        .withColumn("length", F.explode(lengths))
        .select(
            "url",
            "at",
            "depth",
            "length",
            _build_pattern(domain, path).alias("pattern"),
        )
    )


def _asof_join_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the ``entry`` valid for its pattern at fetch time, dropping unmatched rows.

    Candidates and intervals are unioned and sorted, then the latest interval is forward-filled. To avoid skew from
    hot hosts, candidates are partitioned by time bucket and salt, and each interval is replicated to the partitions
    it overlaps.
    """
    partition_keys = ["pattern", "period", "salt"]
    candidates = candidates.withColumns(
        {"period": _time_bucket("at"), "salt": compute_salt(F.struct("url", "at"))}
    )
    partitions = stored(candidates.select(partition_keys).distinct())
    bucket_ranges = partitions.groupBy("pattern").agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    first_bucket = F.greatest(_time_bucket("valid_from"), "first")
    last_bucket = F.least(_time_bucket("valid_until"), "last")
    interval_starts = (
        intervals.join(bucket_ranges, "pattern")
        .withColumn(
            "period",
            F.explode(
                F.when(
                    first_bucket <= last_bucket, F.sequence(first_bucket, last_bucket)
                )
            ),
        )
        .join(partitions, ["pattern", "period"])
        .select(
            *partition_keys,
            F.col("valid_from").alias("at"),
            F.struct("action", "valid_from", "valid_until").alias("entry")
        )
    )
    fill_window = (
        Window.partitionBy(partition_keys)
        .orderBy("at", F.col("url").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        candidates.unionByName(interval_starts, allowMissingColumns=True)
        .withColumn("entry", F.last("entry", ignorenulls=True).over(fill_window))
        .filter(
            "url IS NOT NULL AND entry IS NOT NULL AND (entry.valid_until IS NULL OR at < entry.valid_until)"
        )
    )
