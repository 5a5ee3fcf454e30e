"""Tests for column expressions on hand-picked values. The notices and malformed documents are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railgauge.functions import notices, status, text, times
from railgauge.functions.weather import raining, scale_measures
from tests.support import make_df, to_tuples


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, cases, data_type="STRING"):
        input_df = make_df(spark, f"value {data_type}", zip(cases))
        assert (
            dict(to_tuples(input_df.select("value", expression(F.col("value")))))
            == cases
        )

    return assert_expression_results


def test_floor_to_multiple_rounds_negative_epochs_down(check):
    check(
        lambda epoch: times.floor_to_multiple(epoch, 120),
        {0: 0, 119: 0, 120: 120, -1: -120, 2**40: 2**40 - 16, None: None},
        "BIGINT",
    )


def test_converts_local_timestamp_text_to_epoch(check):
    cases = {
        "5/15/2018 10:42:59 AM": 1526395379,
        "05/15/2018 12:00:00 AM": 1526356800,
        "5/15/2018 12:00:00 PM": 1526400000,
        " 1/15/2018 \t1:5:0  pm\n": 1516039500,
        "3/11/2018 3:00:00 AM": 1520751600,
        "11/4/2018 2:00:00 AM": 1541314800,
        "3/12/2006 2:30:00 AM": 1142148600,
        "11/4/2018 1:30:00 AM": None,
    }
    check(lambda value: times.clock_to_epoch(times.parse_clock(value)), cases)


def test_get_clock_error_classifies_invalid_timestamps(check):
    unparseable = (
        "2/30/2018 1:00:00 AM",
        "1/1/2018 13:05:00 AM",
        "1/1/2018 0:05:00 AM",
        "1/1/2018 1:05:60 AM",
    )
    unparseable += (
        "1/1/2018 1:05 PM",
        "1/1/2018 1:05:00 PM approx",
        "1/1/18 1:05:00 PM",
        "",
        None,
    )
    dst_gap = ("3/11/2018 2:00:00 AM", "3/11/2018 2:59:59 AM", "4/2/2006 2:30:00 AM")
    dst_overlap = (
        "11/4/2018 1:00:00 AM",
        "11/4/2018 1:59:59 AM",
        "10/29/2006 1:30:00 AM",
    )
    cases = dict.fromkeys(unparseable, "unreadable") | dict.fromkeys(
        dst_gap, "skipped_hour"
    )
    cases |= dict.fromkeys(dst_overlap, "repeated_hour") | {
        "11/4/2018 12:59:59 AM": None
    }
    check(lambda value: times.get_clock_error(times.parse_clock(value)), cases)


def test_clock_to_epoch_raises_in_strict_mode(check):
    with pytest.raises(PySparkException, match="skipped_hour"):
        check(
            lambda value: times.clock_to_epoch(times.parse_clock(value), strict=True),
            {"3/11/2018 2:30:00 AM": None},
        )


def test_zoned_text_disambiguates_dst_overlap_by_utc_offset(check):
    cases = {
        1541309400: "2018-11-04T01:30:00-04:00",
        1541313000: "2018-11-04T01:30:00-05:00",
        2**62: None,
        None: None,
    }
    check(times.zoned_text, cases, "BIGINT")
    check(
        lambda epoch: times.zoned_text(epoch, "Asia/Kolkata"),
        {0: "1970-01-01T05:30:00+05:30"},
        "BIGINT",
    )


def test_delay_text_is_null_only_for_exact_non_delay_statuses(check):
    cases = {
        "GOOD SERVICE": None,
        "PLANNED WORK": None,
        "planned work": "\tnote",
        "DELAYS": "\tnote",
        None: "\tnote",
    }
    check(lambda value: status.delay_text(value, F.lit("  \tnote ")), cases)


def test_keywords_match_case_insensitive_substrings(check):
    check(
        status.keyword_cause,
        {
            "<b class=SIGNAL>": "signal",
            "Sickle Row, NYPD": "nypd",
            "doors": "other",
            None: "other",
        },
    )
    check(raining, {"Light Rain": 1, "Snow Grains": 1, "Drizzle": 0, None: 0})


def test_scaling_keeps_nulls_and_does_not_clamp(spark):
    measures_df = make_df(
        spark,
        "precip_probability DOUBLE, precip_intensity INT, humidity DOUBLE",
        [(0.5, 2, None)],
    )
    assert to_tuples(measures_df.select(*scale_measures().values())) == [
        (50.0, 200.0, None)
    ]


def test_plain_text_decodes_html_entities_once(check):
    cases = {
        "<p\nid=1>a</p><br>b": "a b",
        "&amp;lt;&lt;b&gt; &copy;": "&lt;<b> &copy;",
        " \u00a0&nbsp;\r\n": "",
        "1 < 2": "1 < 2",
    }
    check(text.plain_text, cases)


def test_terms_are_ascii_words_outside_markup(check):
    check(
        text.terms,
        {
            "<div>Two&nbsp;CARS, no café</div>": ["two", "cars", "caf"],
            "": [],
            None: None,
        },
    )


def test_extracts_notice_fields(check):
    two_cause_notice = "Some [2] and [1] trains are held near X after a switch jammed and while crews work (order 7). Sorry."
    check(
        notices.cause_clauses,
        {
            two_cause_notice: ["a switch jammed", "crews work"],
            "Delays due to ice": ["ice"],
            "Delays.": [],
        },
    )
    check(
        notices.effect,
        {
            two_cause_notice: "held",
            "Trains turn back early.": "turn back early",
            "No trains from A to B": None,
        },
    )
    check(
        notices.effect,
        {
            "All trains are arriving at long intervals at Ørn Pier": "arriving at long intervals"
        },
    )
    check(notices.route_badges, {two_cause_notice: ["1", "2"]})
    check(
        notices.direction,
        {
            two_cause_notice: None,
            "Uptown trains": "uptown",
            "All [C] trains": "both",
            "Inbound, in both directions": "both",
        },
    )
    check(
        notices.stations,
        {
            "<b>Weaver&#39;s Gate</b><br>to <B> Quay </B><b></b>": [
                "Weaver's Gate",
                "Quay",
            ]
        },
    )
