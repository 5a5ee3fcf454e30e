"""Tests for point-in-time matching of captures against the URL list as of fetch time. All hosts are fictitious."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from railgauge.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.support import (
    make_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("native_only")


def epoch_day_to_datetime(epoch_day: float | None) -> datetime | None:
    return (
        None
        if epoch_day is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=epoch_day)
    )


def make_entries_df(spark, entries):
    rows = [
        (pattern, action, epoch_day_to_datetime(start), epoch_day_to_datetime(end))
        for pattern, action, start, end in entries
    ]
    return make_df(
        spark,
        rows,
        "pattern string, action string, effective_at timestamp, expires_at timestamp",
    )


def collect_capture_verdicts(spark, captures, entries) -> list:
    rows = [
        (index, url, epoch_day_to_datetime(fetch_day))
        for index, (url, fetch_day) in enumerate(captures)
    ]
    captures_df = with_conflicting_columns(
        make_df(spark, rows, "number int, url string, fetched_at timestamp")
    )
    return sorted(
        flag_blocked_captures(
            captures_df, with_conflicting_columns(make_entries_df(spark, entries))
        ).collect()
    )


def test_validity_intervals_end_at_next_entry_or_expiry(spark):
    entries = [
        ("a.test", "block", 0, None),
        ("A.test/", "remove", 10, None),
        ("a.test", "Block", 200, 900),
    ]
    entries += [
        ("a.test", "allow", 200, None),
        ("a.test", "allow", 400, 410),
        ("b.test", "block", -5, None),
    ]
    entries += [
        ("b.test", "block", -5, 3),
        ("c.test", "block", 7, 7),
        (None, "block", 1, None),
        ("/", "block", 1, None),
    ]
    entries += [
        ("a.test", None, 5, None),
        ("a.test", "ban", 5, None),
        ("a.test", "remove", None, None),
    ]
    day_exprs = [
        f"unix_seconds({column}) / 86400" for column in ("valid_from", "valid_until")
    ]
    assert sorted(
        build_validity_intervals(make_entries_df(spark, entries))
        .selectExpr("pattern", *day_exprs, "action")
        .collect()
    ) == [
        ("a.test", 0, 10, "block"),
        ("a.test", 200, 400, "block"),
        ("a.test", 400, 410, "allow"),
        ("b.test", -5, None, "block"),
    ]


def test_random_histories_match_brute_force_replay(spark):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = []
    for _ in range(150):
        start = rng.randrange(-100, 400, 5)
        pattern = rng.choice(hosts) + rng.choice(paths)
        entries.append(
            (
                pattern,
                rng.choice(ACTIONS),
                start,
                rng.choice([None, start + 5, start + 90]),
            )
        )
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-150, 500, 5))
        for _ in range(800)
    ]

    def replay_history(host: str, path: str, fetch_day: int) -> tuple:
        for domain in sorted(
            (name for name in hosts if f".{host}".endswith(f".{name}")),
            key=len,
            reverse=True,
        ):
            for path_prefix in sorted(
                (name for name in paths if f"{path}/".startswith(f"{name}/")),
                key=len,
                reverse=True,
            ):
                matches = [
                    entry[1:]
                    for entry in entries
                    if entry[0] == domain + path_prefix and entry[2] <= fetch_day
                ]
                history = [
                    (start, ACTIONS.index(action), 10**6 if end is None else end)
                    for action, start, end in matches
                ]
                _, priority, end = max(history, default=(0, 0, 0))
                if priority and fetch_day < end:
                    return domain + path_prefix, ACTIONS[priority] == "block"
        return None, False

    result = collect_capture_verdicts(
        spark,
        [
            (f"https://{host}{path}?x=1", fetch_day)
            for host, path, fetch_day in captures
        ],
        entries,
    )
    assert [(row.pattern, row.blocked) for row in result] == [
        replay_history(*capture) for capture in captures
    ]


def test_handles_edge_case_captures(spark):
    blocked = [
        "HTTP://user@WWW.A.Test.:8080//p//q#top",
        "a.test/p",
        "a.test/p",
        " //a.test/p/" + "x/" * 50_000,
    ]
    blocked += ["http://" + "s." * 50_000 + "a.test/p", "http://[::1]:80/"]
    allowed = [
        None,
        "",
        "not a url",
        "http://",
        "http://a.test/P",
        "http://a.test.evil.test/p",
        "http://b.test/?a.test/p",
    ]
    allowed += ["http://a.test@b.test/p"]
    captures = [(url, 1) for url in blocked + allowed] + [
        ("a.test/p", None),
        ("a.test/p", 0),
        ("a.test/p", 2),
    ]
    result = collect_capture_verdicts(
        spark, captures, [("a.test/p", "block", 0, 2), ("[::1]", "block", 0, None)] * 2
    )
    assert [row.blocked for row in result] == [True] * len(blocked) + [False] * len(
        allowed
    ) + [False, True, False]
    assert preserves_conflicting_columns(result[0])


def test_handles_empty_tables(spark):
    assert [
        row.blocked for row in collect_capture_verdicts(spark, [("a.test", 1)], [])
    ] == [False]
    assert collect_capture_verdicts(spark, [], [("a.test", "block", 0, None)]) == []
