"""Test cases small enough to verify by hand. The notices are synthetic."""

from datetime import date

import pytest

from railgauge.plans.facts import build_enriched_entries, facts
from railgauge.plans.readings import build_boards, build_readings
from railgauge.plans.weather import join_all_weather
from railgauge.reports import audits, network, panels, rain, records, timelines, trains
from tests.support import (
    assert_same_rows,
    epoch_to_datetime,
    make_df,
    message,
    make_snapshot,
    table,
    to_tuples,
)

NOON, MAY_15 = 1526400000, date(2018, 5, 15)


@pytest.fixture
def stores(spark):
    initial_entries = (
        ("123", "DELAYS", " Signal problems, sick rider "),
        ("ACE", "PLANNED WORK", "Signal upgrade"),
    )
    snapshots = [
        make_snapshot("a", 1526395379, *initial_entries),
        make_snapshot("b", 1526395379, *initial_entries),
        make_snapshot(
            "c",
            1526395469,
            ("123", "SERVICE CHANGE", "NYPD activity"),
            ("ACE", "GOOD SERVICE"),
        ),
        make_snapshot("d", 1526395560, ("G", None, "<b>signal</b>")),
        make_snapshot("e", 1526395650),
    ]
    weather = [
        (1, 1526395325, "Light Rain"),
        (2, 1526395415, "Clear"),
        (3, 1526395505, "Drizzle"),
    ]
    observations = [
        dict(zip(("observation_id", "time_unix", "summary"), row)) for row in weather
    ]
    return table(spark, "status_snapshots", snapshots), table(
        spark, "weather_observations", observations
    )


def test_two_observations_in_one_bucket_fan_out_messages_but_not_facts(stores):
    snapshots_df, observations_df = stores
    assert (
        build_enriched_entries(
            join_all_weather(build_boards(snapshots_df), observations_df)
        ).count()
        == 7
    )
    flag_columns = (
        "delay",
        "service_change",
        "raining",
        "signal_problem",
        "nypd_related",
        "sick_passenger",
    )
    expected = [
        ("123", "Light Rain", "Signal problems, sick rider", 1, 0, 1, 1, 0, 1),
        ("ACE", "Light Rain", None, 0, 0, 1, 0, 0, 0),
        ("123", "Drizzle", "NYPD activity", 0, 1, 0, 0, 1, 0),
        ("ACE", "Drizzle", None, 0, 0, 0, 0, 0, 0),
        ("G", None, "<b>signal</b>", 0, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(
        facts(*stores).select("line", "summary", "delay_text", *flag_columns), expected
    )


def test_forward_and_nearest_weather_joins_differ_after_last_observation(stores):
    def get_matched_observation_ids(*join_args):
        return dict(
            to_tuples(
                records.join_nearest_weather(*stores, *join_args).select(
                    "oid", "observation_id"
                )
            )
        )

    assert get_matched_observation_ids("forward", True) == {
        "a": 2,
        "b": 2,
        "c": 3,
        "d": None,
        "e": None,
    }
    assert get_matched_observation_ids("nearest") == {
        "a": 2,
        "b": 2,
        "c": 3,
        "d": 3,
        "e": 3,
    }


def test_panel_accepts_filtered_facts_and_custom_period(stores):
    panel_df = panels.build_temperature_panel(
        facts(*stores).filter("line = '123'"), width=60
    )
    assert_same_rows(
        panel_df.select("period_unix", "delays", "service_changes"),
        [(1526395320, 1, 0), (1526395440, 0, 1)],
    )


def test_incidents_link_episodes_transitively_by_shared_notice_across_midnight(spark):
    midnight = 86400
    snapshots = [
        make_snapshot("a", midnight - 100, ("A", "DELAYS", "flood")),
        make_snapshot("b", midnight + 500, ("B", "DELAYS", "flood")),
        make_snapshot(
            "c",
            midnight + 590,
            ("B", "DELAYS", "pumps"),
            ("C", "DELAYS", "pumps"),
            ("D", "DELAYS", "doors"),
        ),
        make_snapshot("d", midnight + 1191, ("E", "DELAYS", "pumps")),
    ]
    incidents_df = network.group_episodes_into_incidents(
        build_readings(table(spark, "status_snapshots", snapshots))
    )
    expected = [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
        ("E", "E", 1),
    ]
    assert_same_rows(
        incidents_df.select("line", "origin_line", "incident_episodes"), expected
    )


def make_line_readings(spark, rows):
    """Build readings for one line from (time, status, notice) tuples. The notice is optional."""
    return build_readings(
        table(
            spark,
            "status_snapshots",
            [make_snapshot(str(time), time, ("A", *rest)) for time, *rest in rows],
        )
    )


def test_survival_uses_durations_in_seconds_and_handles_censoring(spark):
    # Three completed episodes (90, 130 and 170 seconds) and one right-censored by an outage at 150 seconds.
    delay_rows = [
        (time, "DELAYS") for time in (1000, 2000, 2040, 3000, 3080, 4000, 4060)
    ]
    survival_df = timelines.estimate_survival_by_cause(
        make_line_readings(
            spark, delay_rows + [(time, "GOOD SERVICE") for time in (1100, 2100, 3100)]
        )
    )
    assert_same_rows(
        survival_df,
        [("other", 2, 1, 0, 4, 3 / 4), ("other", 3, 2, 1, 3, 3 / 4 * 2 / 3 * 0 / 1)],
    )


def test_markov_forecast_multiplies_transition_probabilities(spark):
    # Transitions: good -> good twice; good -> delay, delay -> delay and delay -> good once each.
    states = ["GOOD SERVICE"] * 3 + ["DELAYS"] * 2 + ["GOOD SERVICE"]
    forecast_df = timelines.forecast_markov_states(
        make_line_readings(spark, zip(range(90, 900, 90), states)), horizons=[2]
    )
    assert_same_rows(
        forecast_df,
        [("A", "GOOD SERVICE", 2, 7 / 18, 11 / 18), ("A", "DELAYS", 2, 5 / 12, 7 / 12)],
    )


def test_planned_work_period_ends_on_missing_item_or_outage(spark):
    two_item_notice = (
        "<ul><li>Paint</li><li>New <b>rails</b>\n</li><li>Paint</li><li> </li></ul>"
    )
    one_item_notice = "<p>Paint</p>"
    notices = [
        (100, two_item_notice),
        (200, one_item_notice),
        (300, two_item_notice),
        (901, one_item_notice),
    ]
    readings_df = make_line_readings(
        spark, [(time, "PLANNED WORK", text) for time, text in notices]
    )
    assert_same_rows(
        timelines.build_planned_work_calendar(readings_df).drop("line"),
        [
            ("Paint", 100, 300, 3),
            ("Paint", 901, 901, 1),
            ("New rails", 100, 100, 1),
            ("New rails", 300, 300, 1),
        ],
    )


def test_adjusted_risk_ratio_removes_confounding_by_hour(spark):
    # Rain has no effect within either hour but occurs mostly in the higher-risk one, so the crude risk ratio is 1.25.
    cells = [(8, 1, 4, 8), (8, 0, 2, 4), (3, 1, 1, 4), (3, 0, 2, 8), (5, 0, 1, 1)]
    rows = [
        ("A", hour, False, raining, int(n < delays), 0)
        for hour, raining, delays, size in cells
        for n in range(size)
    ]
    schema = "line STRING, local_hour INT, weekend BOOLEAN, raining INT, delay INT, service_change INT"
    expected = [
        ("delay", 2, 5, 4, 1.0),
        ("either", 2, 5, 4, 1.0),
        ("service_change", 2, 0, 0, None),
    ]
    assert_same_rows(
        rain.compute_adjusted_risk_ratio(make_df(spark, schema, rows)), expected
    )


def test_publish_latency_uses_first_message_per_feed_time(spark):
    latencies = [(NOON, 10), (NOON, 9000), (NOON + 90, 30), (NOON + 180, 200)]
    messages = [
        message(offset, make_snapshot("a", time))
        | {"sent_at": epoch_to_datetime(time + latency)}
        for offset, (time, latency) in enumerate(latencies)
    ]
    latency_df = audits.compute_publish_latency(
        table(spark, "status_messages", [*messages, message(9, "cut off")])
    )
    assert to_tuples(latency_df) == [(MAY_15, 3, 30, 200, 200)]


def test_each_defect_counts_once_per_snapshot(spark):
    snapshots = [
        make_snapshot("fine", NOON, ("A", "DELAYS"), ("B", "SOMETHING NEW")),
        make_snapshot("empty", NOON) | {"timestamp_text": "noon"},
        make_snapshot("late", NOON, ("A", "delays"), ("A", " DELAYS"))
        | {"timestamp_unix": NOON + 1},
        make_snapshot("unnamed", NOON, (None, None), (" B", "DELAYS")),
    ]
    assert to_tuples(
        audits.count_snapshot_defects(table(spark, "status_snapshots", snapshots))
    ) == [(MAY_15, 4, *[1] * 7)]


@pytest.fixture
def train_polls(spark):
    def make_trip_update(trip_id, *arrival_times):
        stops = [
            {"stop_id": stop, "arrival_time": time}
            for stop, time in zip("XY", arrival_times)
        ]
        return {
            "trip_update": {"trip": {"trip_id": trip_id}, "stop_time_update": stops}
        }

    def make_vehicle_position(stop_id, moved_at):
        return {
            "vehicle": {
                "trip": {"trip_id": "first"},
                "stop_id": stop_id,
                "moved_at": moved_at,
            }
        }

    alert = {"alert": {"text": "slow"}}
    polls = {
        1000: [
            make_trip_update("first", 1100, 1200),
            make_vehicle_position("V", 600),
            alert,
        ],
        1090: [
            make_trip_update("first", 1130, 1290),
            make_trip_update("second", 1230, 1330),
            make_trip_update("third", 1530),
            make_vehicle_position("W", 1080),
            alert,
        ],
        1180: [],
    }
    rows = [
        {
            "snapshot_id": time,
            "timestamp_unix": time,
            "route": "1",
            "messages": messages,
        }
        for time, messages in polls.items()
    ]
    return table(spark, "realtime_snapshots", rows)


def test_uneven_headways_increase_expected_wait(train_polls):
    # Headways at X are 100 and 300 seconds: a quarter of riders wait 50 seconds on average, and the rest wait 150.
    assert_same_rows(
        trains.compute_headways(train_polls),
        [("1", "X", 2, 200.0, 300, 125.0), ("1", "Y", 1, 40.0, 40, 20.0)],
    )


def test_prediction_drift_is_measured_against_final_prediction(train_polls):
    expected = [
        ("1", "under_2", 1, 30.0, 30.0, 1.0),
        ("1", "2_to_5", 1, 90.0, 90.0, 0.0),
    ]
    assert_same_rows(trains.compute_prediction_drift(train_polls), expected)


def test_alerts_and_vehicles_are_tracked_across_polls(spark, train_polls):
    assert to_tuples(trains.find_alert_periods(train_polls)) == [
        ("1", "slow", 1000, 1090, 2, 1180)
    ]
    assert to_tuples(trains.get_latest_positions(train_polls)) == [
        ("1", "first", 1000, 1090, 2, "W", None, 1080)
    ]
    routes_df = table(spark, "feed_routes", [{"route": "1", "line": "A"}])
    stalls_df = trains.count_stalls_by_status(
        train_polls,
        routes_df,
        make_line_readings(spark, [(990, "DELAYS"), (1080, "GOOD SERVICE")]),
    )
    assert_same_rows(
        stalls_df, [("A", "DELAYS", 1, 1, 1.0), ("A", "GOOD SERVICE", 1, 0, 0.0)]
    )


def test_running_times_use_weather_at_departure(spark, train_polls):
    weather = [
        {"observation_id": time, "time_unix": time, "summary": summary}
        for time, summary in ((1100, "Rain"), (1250, "Clear"))
    ]
    running_times_df = trains.compute_running_times(
        train_polls, table(spark, "weather_observations", weather)
    )
    assert_same_rows(
        running_times_df,
        [("X", "Y", 1, 1, 160.0, 160.0), ("X", "Y", 0, 1, 100.0, 100.0)],
    )
