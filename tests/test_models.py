"""Validate models and estimates against exact computations. Test notices are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from railgauge.catalog import QUERIES
from railgauge.models import causes, forecasts, regimes, topics, weather_effects
from railgauge.models.training import fit_on_tokens
from railgauge.plans.readings import load_readings
from railgauge.plans.weather import load_weather_readings
from railgauge.reports import notices, places, rain, weather
from railgauge.settings import RUSH_HOURS
from railgauge.sources.exports import Sink
from railgauge.sources.inputs import read_table
from railgauge.sqltext import has_sql
from tests.support import (
    NEW_YORK,
    assert_same_rows,
    epoch_to_datetime,
    make_df,
    collect_dicts,
    make_snapshot,
    run_duckdb_sql,
    table,
)

READING_SCHEMA = "timestamp_unix BIGINT, delay_text STRING"


def mean_squared_error(errors):
    return float(np.mean(np.square(errors)))


def standardize(values):
    return (values - values.mean(axis=0)) / values.std(axis=0)


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_empty_tables_return_empty_or_null_result(spark, empty_dir, name):
    rows = collect_dicts(QUERIES[name](spark, empty_dir))
    assert len(rows) == {"rain_effect_bootstrap": 1, "delay_weather_model": 6}.get(
        name, 0
    )
    assert not any(isinstance(value, float) for row in rows for value in row.values())


def test_approx_distinct_notices_within_five_percent(spark, large_dir):
    exact = run_duckdb_sql(
        large_dir,
        "line_status_flags",
        """SELECT line, year(timezone('America/New_York', to_timestamp(timestamp_unix))) AS year,
                  count(*) AS entries, count(DISTINCT delay_text) AS notices
           FROM ({}) WHERE line IS NOT NULL AND timestamp_unix IS NOT NULL AND delay_text != '' GROUP BY CUBE (1, 2)""",
    )
    estimates = {
        (row["line"], row["local_year"]): row
        for row in collect_dicts(notices.approx_distinct_notices(spark, large_dir))
    }
    assert (
        len(estimates) == exact.num_rows and estimates[None, None]["grain"] == "total"
    )
    for row in exact.to_pylist():
        estimate = estimates[row["line"], row["year"]]
        assert estimate["entries"] == row["entries"]
        assert estimate["distinct_notices"] == pytest.approx(
            row["notices"], rel=0.05, abs=3
        )


def test_approx_quantiles_have_rank_error_within_one_percent(spark, large_dir):
    readings = (
        run_duckdb_sql(large_dir, "weather_readings")
        .select(["delay", *weather.MEASURES])
        .to_pandas()
    )
    rows = collect_dicts(weather.approx_weather_quantiles(spark, large_dir))
    assert len(rows) == 40
    for row in rows:
        values = readings.loc[readings.delay == row["delay"], row["measure"]].dropna()
        assert row["readings"] == len(values) and (values == row["estimate"]).any()
        assert (
            100 * (values < row["estimate"]).mean() - 1
            <= row["pct"]
            <= 100 * (values <= row["estimate"]).mean() + 1
        )


def test_bootstrap_interval_matches_reference_and_is_deterministic(spark, sample_dir):
    query = """SELECT sum(raining * delay), sum(raining), sum((1 - raining) * delay), sum(1 - raining)
                   FROM ({}) GROUP BY local_time::DATE"""
    daily_counts = (
        run_duckdb_sql(sample_dir, "weather_readings", query)
        .to_pandas()
        .to_numpy(float)
    )
    totals = np.vstack(
        [
            daily_counts.sum(axis=0),
            daily_counts[
                np.random.default_rng(0).integers(
                    len(daily_counts), size=(100_000, len(daily_counts))
                )
            ].sum(axis=1),
        ]
    )
    totals = totals[(totals[:, 1] > 0) & (totals[:, 3] > 0)]
    observed, *resampled = totals[:, 0] / totals[:, 1] - totals[:, 2] / totals[:, 3]

    (row,), (rerun_row,) = (
        collect_dicts(rain.rain_effect_bootstrap(spark, sample_dir)) for _ in range(2)
    )
    assert row == rerun_row
    assert (row["day_count"], row["rate_difference"]) == (
        len(daily_counts),
        pytest.approx(observed),
    )
    assert np.percentile(resampled, 1) <= row["ci_low"] <= np.percentile(resampled, 4.5)
    assert (
        np.percentile(resampled, 95.5) <= row["ci_high"] <= np.percentile(resampled, 99)
    )


def test_odds_ratios_match_newtons_method(spark, sample_dir):
    query = """SELECT temperature, humidity, ozone, precip_intensity, raining,
                          (isodow(local_time) < 6 AND hour(local_time) IN (7, 8, 9, 16, 17, 18))::INT, delay
                   FROM ({})"""
    data = (
        run_duckdb_sql(sample_dir, "weather_readings", query)
        .to_pandas()
        .dropna()
        .to_numpy(float)
    )
    features = np.column_stack([standardize(data[:, :6]), np.ones(len(data))])
    labels = data[:, 6]
    coefs = np.zeros(7)
    ridge = np.diag([0.001] * 6 + [0])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = features.T * (probs * (1 - probs)) @ features / len(data) + ridge
        coefs -= np.linalg.solve(
            hessian, features.T @ (probs - labels) / len(data) + ridge @ coefs
        )

    rows = {
        row["feature"]: row
        for row in collect_dicts(weather_effects.delay_weather_model(spark, sample_dir))
    }
    odds_ratios = [rows[name]["odds_ratio"] for name in weather_effects.ODDS_FEATURES]
    assert odds_ratios == pytest.approx(np.exp(coefs[:6]), rel=1e-3)
    assert {row["readings"] for row in rows.values()} == {len(data)}


def test_hourly_forecasts_beat_mean_baseline_without_label_leakage(spark, large_dir):
    hourly = (
        weather_effects.hourly_delay_regression(spark, large_dir)
        .toArrow()
        .to_pandas()
        .sort_values("hour_unix")
    )
    training = hourly[~hourly.held_out]
    assert list(hourly.held_out) == [False] * (len(hourly) - len(hourly) // 5) + [
        True
    ] * (len(hourly) // 5)

    flipped_delay_expr = f"IF(timestamp_unix >= {hourly[hourly.held_out].hour_unix.min()}, 1 - delay, delay) AS delay"
    flipped_df = load_readings(spark, large_dir).selectExpr(
        "timestamp_unix", flipped_delay_expr
    )
    rerun = weather_effects.forecast_hourly_delay_rates(
        flipped_df, read_table(spark, large_dir, "weather_observations")
    )
    rerun = rerun.toArrow().to_pandas().sort_values("hour_unix")
    for column in ("calendar_prediction", "weather_prediction"):
        assert hourly[column].between(0, 1).all()
        assert list(rerun[column]) == pytest.approx(list(hourly[column]))
        for split in (training, hourly[hourly.held_out]):
            assert mean_squared_error(
                split[column] - split.delay_rate
            ) < mean_squared_error(training.delay_rate.mean() - split.delay_rate)


def test_nowcast_beats_base_rate_and_persistence_baselines(spark, large_dir):
    query = """WITH readings AS ({})
        SELECT now.line, now.timestamp_unix, later.delay AS label, now.delay
        FROM readings AS now ASOF JOIN readings AS later
            ON now.line = later.line AND now.timestamp_unix + 900 <= later.timestamp_unix
        WHERE later.timestamp_unix <= now.timestamp_unix + 1200"""
    examples = run_duckdb_sql(large_dir, "readings", query).to_pandas()
    timestamps = np.unique(examples.timestamp_unix)
    is_held_out = examples.timestamp_unix >= timestamps[-(len(timestamps) // 5)]

    result = forecasts.delay_nowcast(spark, large_dir).toArrow().to_pandas()
    scored = result.merge(examples[is_held_out], on=["line", "timestamp_unix", "label"])
    assert len(scored) == len(result) == is_held_out.sum()
    model_mse = mean_squared_error(scored.probability - scored.label)
    assert model_mse < mean_squared_error(
        examples[~is_held_out].label.mean() - scored.label
    )
    assert model_mse < mean_squared_error(scored.delay - scored.label)


def test_duration_forecasts_beat_median_baseline(spark, large_dir):
    result = forecasts.episode_duration_model(spark, large_dir).toArrow()
    query = """SELECT line, start_unix,
                          row_number() OVER (ORDER BY start_unix DESC, line DESC) <= count(*) OVER () // 5,
                          end_unix - start_unix + 90 FROM ({})"""
    assert_same_rows(
        result.drop_columns("predicted_seconds"),
        run_duckdb_sql(large_dir, "delay_episodes", query),
    )
    episodes = result.to_pandas()
    median = episodes[~episodes.held_out].duration_seconds.median()
    for _, split in episodes.groupby("held_out"):
        model_mae = (split.predicted_seconds - split.duration_seconds).abs().mean()
        assert model_mae < (median - split.duration_seconds).abs().mean()


def test_classifier_predicts_causes_without_keywords(spark, large_dir):
    predictions = causes.delay_cause_classifier(spark, large_dir).toArrow().to_pandas()
    assert (
        predictions.raw_text.is_unique
        and predictions.held_out.sum() == len(predictions) // 5
    )
    assert predictions.confidence.between(0.25, 1).all()
    for _, split in predictions.groupby("held_out"):
        assert (split.predicted_cause == split.keyword_cause).mean() >= 0.95


@pytest.mark.parametrize(
    "name",
    [
        "delay_nowcast",
        "episode_duration_model",
        "delay_cause_classifier",
        "hourly_delay_regression",
    ],
)
def test_edge_case_rows_have_non_null_predictions(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir).toArrow().to_pandas()
    assert len(result) > 0 and not result.isna().any(axis=None)


@pytest.mark.parametrize("family", ["binomial", "multinomial"])
def test_binary_classifier_scores_after_export_in_same_session(spark, tmp_path, family):
    examples_df = make_df(
        spark, "tokens ARRAY<STRING>, label DOUBLE", [(["dry"], 0.0), (["wet"], 1.0)]
    ).repartition(2)
    Sink("parquet", {"path": str(tmp_path / "export")}).append(examples_df)
    model = fit_on_tokens(examples_df, LogisticRegression(family=family, maxIter=5))
    assert_same_rows(
        model.transform(examples_df).select("label", "prediction"),
        [(0.0, 0.0), (1.0, 1.0)],
    )


def test_regimes_are_compact_and_ordered_by_temperature(spark, sample_dir):
    feature_cols = list(regimes.REGIME_FEATURES)
    observations = (
        run_duckdb_sql(sample_dir, "weather_series")
        .to_pandas()
        .dropna(subset=feature_cols)
    )
    result = regimes.weather_regimes(spark, sample_dir).toArrow().to_pandas()
    joined = observations.merge(result, on=["observation_id", "time_unix"])
    assert len(joined) == len(observations) == len(result)

    points = standardize(joined[feature_cols].to_numpy())
    centroids = np.array(
        [points[joined.regime == regime].mean(axis=0) for regime in range(1, 6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert list(joined.distance) == pytest.approx(
        distances[np.arange(len(joined)), joined.regime - 1]
    )
    assert (distances.argmin(axis=1) == joined.regime - 1).mean() >= 0.98
    assert np.square(joined.distance).sum() <= 0.6 * np.square(points).sum()


@pytest.mark.parametrize(
    ("temperatures", "count"),
    [([7.0] * 9, 1), ([1.0, 2.0, 2.0], 2), ([0.0, 900.0] * 300 + [0.1, 0.2, 0.3], 5)],
)
def test_regime_count_is_reduced_only_with_too_few_distinct_points(
    spark, temperatures, count
):
    constant_features = {"humidity": 0.1, "ozone": 300.3, "precip_probability": 0.0}
    rows = [
        constant_features | {"observation_id": n, "time_unix": n, "temperature": value}
        for n, value in enumerate(temperatures)
    ]
    result = collect_dicts(
        regimes.assign_regimes(table(spark, "weather_observations", rows))
    )
    pairs = sorted(
        {(temperatures[row["observation_id"]], row["regime"]) for row in result}
    )
    assert [regime for _, regime in pairs] == list(range(1, count + 1))


def test_regime_rates_are_means_over_readings(spark, awkward_dir):
    assignments_df = regimes.weather_regimes(spark, awkward_dir)
    readings = run_duckdb_sql(awkward_dir, "weather_readings").to_pandas()
    groups = readings.merge(
        assignments_df.toArrow().to_pandas(), on="observation_id"
    ).groupby("regime")
    expected = [
        (
            regime,
            len(group),
            *group[[*regimes.REGIME_FEATURES, "delay", "service_change"]].mean(),
        )
        for regime, group in groups
    ]
    assert_same_rows(
        regimes.disruption_by_regime(
            load_weather_readings(spark, awkward_dir), assignments_df
        ),
        expected,
    )


def test_topics_group_notice_variants_by_cause(spark):
    # Synthetic notices.
    phrases_by_topic = {
        "technicians swap a relay": [
            "after a signal failed",
            "because signals are red",
            "as technicians mend a signal",
            "while technicians reset a signal",
            "while technicians swap a relay",
        ],
        "medics help a rider": [
            "while medics help a rider",
            "as medics board the train",
        ],
        "train doors froze": ["because a door jammed", "because train doors froze"],
        "unstated": ["near the depot"],
    }
    expected = {
        f"<p>Trains are slow {phrase}.</p>": topic
        for topic, phrases in phrases_by_topic.items()
        for phrase in phrases
    }
    result_df = topics.assign_notice_topics(
        make_df(spark, READING_SCHEMA, enumerate(expected))
    )
    assert_same_rows(result_df.select("delay_text", "topic"), expected.items())


def test_extracts_details_from_correct_notice_section(spark, awkward_dir):
    # Synthetic notice.
    text = (
        "<p>Inbound [A] and [1] and [Q] trains are queuing near <b>Signalbox &amp; Forge</b>"
        " while medics help a sick rider.</p>"
    )
    result_df = places.extract_notice_details(
        make_df(spark, READING_SCHEMA, [(5, text), (9, text), (9, "Delays")]),
        read_table(spark, awkward_dir, "feed_routes"),
    )
    expected_details = (
        "Signalbox & Forge",
        "Signalbox & Forge",
        "inbound",
        "1,A",
        "128,AHK",
        "queuing",
        "medics help a sick rider",
        "sick",
    )
    assert_same_rows(
        result_df,
        [(text, *expected_details, 5, 9, 2), ("Delays", *[None] * 7, "other", 9, 9, 1)],
    )


def test_detail_extraction_covers_nearly_all_sample_notices(spark, sample_dir):
    details = places.notice_detail_extraction(spark, sample_dir).toArrow().to_pandas()
    assert len(details) == run_duckdb_sql(sample_dir, "notice_catalog").num_rows
    assert (
        details[["station", "routes", "lines", "cause_text"]].notna().mean().min()
        >= 0.95
    )


def test_hotspots_compare_station_and_network_cause_shares(spark):
    notice_texts = ["Slow at <b>Quay</b> due to a signal fault."] * 4 + [
        "Slow due to a sick rider."
    ]
    notice_texts += [
        "Slow at <b>Row</b> and <b>Quay</b> due to signal work.",
        *["Held at <b>Row</b>."] * 2,
    ]
    assert_same_rows(
        places.find_station_hotspots(
            make_df(spark, READING_SCHEMA, enumerate(notice_texts))
        ),
        [
            ("Quay", "signal", 2, 5, 1.0, 4 / 3),
            ("Row", "signal", 1, 1, 0.5, 2 / 3),
            ("Row", "other", 1, 2, 0.5, 2.0),
        ],
    )


def test_stations_are_matched_to_causes_per_statement(spark):
    notice_texts = [
        "<ul><li>Held at <b>St. Ann</b>&nbsp; due to NYPD activity and because of a sick rider</li>"
        "<li>Slow between <b>Signalbox</b> and <b>Quay</b> after a door jammed</li></ul>",
        "Expect delays due to a signal fault. Trains skip <b>Row</b>. Held at <b>Mill</b> while NYPD officers respond.",
    ]
    result_df = places.extract_station_causes(
        make_df(spark, READING_SCHEMA, enumerate(notice_texts))
    ).select("station", "cause")
    expected = [
        ("St. Ann", "nypd"),
        ("St. Ann", "sick"),
        ("Signalbox", "other"),
        ("Quay", "other"),
    ]
    assert_same_rows(result_df, [*expected, ("Row", "signal"), ("Mill", "nypd")])


def test_nowcast_falls_back_to_persistence_without_training_data(spark):
    snapshots = [
        make_snapshot(str(poll), 90 * poll, ("A", "DELAYS"), ("B", "GOOD SERVICE"))
        for poll in range(1, 17)
    ]
    result_df = forecasts.nowcast(
        table(spark, "status_snapshots", snapshots),
        table(spark, "weather_observations", []),
    )
    assert_same_rows(result_df.select("line", "probability"), [("A", 1.0), ("B", 0.0)])


def make_episode_snapshots(episodes):
    """Build start and end snapshots for (line, notice, end offset in seconds) episodes spaced an hour apart."""
    return [
        make_snapshot(
            f"{index}-{offset}", 3600 * index + offset, (line, "DELAYS", notice)
        )
        for index, (line, notice, end_offset) in enumerate(episodes, 1)
        for offset in {0, end_offset}
    ]


def test_rare_word_and_line_affect_predictions_with_large_vocabulary(spark):
    vocabulary = [
        "".join(letters) for letters in product("abcdefghijklmnopq", repeat=3)
    ]
    common_episodes = [
        ("A", " ".join(vocabulary[index % 20 :: 20]), 0) for index in range(100)
    ]
    rare_episodes = [("A", "flood", 600), ("Z", "", 600)] * 2
    snapshots = make_episode_snapshots(
        [
            *rare_episodes,
            *common_episodes,
            ("A", "", 0),
            ("A", "flood", 0),
            ("Z", "", 0),
        ]
    )
    result_df = forecasts.forecast_durations(
        table(spark, "status_snapshots", snapshots),
        table(spark, "weather_observations", []),
    )
    baseline_pred, rare_word_pred, rare_line_pred = (
        row["predicted_seconds"]
        for row in collect_dicts(result_df.orderBy("start_unix"))[-3:]
    )
    assert min(rare_word_pred, rare_line_pred) > 1.05 * baseline_pred


def test_duration_forecasts_beat_median_on_holdout_with_5000_training_episodes(spark):
    rng = np.random.default_rng(0)
    median_seconds = {"door jammed": 40, "signal fault": 150, "track flooded": 400}
    episodes = [
        (
            str(rng.integers(14)),
            notice,
            min(600, int(median_seconds[notice] * rng.lognormal(0, 0.6))),
        )
        for notice in map(str, rng.choice(list(median_seconds), 6300))
    ]
    input_dfs = table(
        spark, "status_snapshots", make_episode_snapshots(episodes)
    ), table(spark, "weather_observations", [])
    result = forecasts.forecast_durations(*input_dfs).toArrow().to_pandas()
    training = result[~result.held_out]
    held_out = result[result.held_out]
    predictions = held_out.predicted_seconds, training.duration_seconds.median()
    model_mae, baseline_mae = (
        (held_out.duration_seconds - prediction).abs().mean()
        for prediction in predictions
    )
    assert len(training) >= 5000 and model_mae < 0.7 * baseline_mae


def test_hourly_forecasts_beat_mean_on_holdout_with_1000_training_hours(spark):
    rng = np.random.default_rng(0)
    readings = []
    observations = []
    for time in range(1526400000, 1526400000 + 1300 * 3600, 3600):
        is_raining = bool(rng.random() < 0.2)
        local_time = epoch_to_datetime(time).astimezone(NEW_YORK)
        rate = (
            0.05
            + 0.15 * (local_time.weekday() < 5 and local_time.hour in RUSH_HOURS)
            + 0.15 * is_raining
        )
        readings += [(time, int(draw < rate)) for draw in rng.random(14)]
        observations.append(
            {
                "observation_id": time,
                "time_unix": time,
                "summary": "Rain" if is_raining else "Clear",
            }
        )
    delays_df = make_df(spark, "timestamp_unix BIGINT, delay INT", readings)
    weather_df = table(spark, "weather_observations", observations)
    result = (
        weather_effects.forecast_hourly_delay_rates(delays_df, weather_df)
        .toArrow()
        .to_pandas()
    )
    training = result[~result.held_out]
    held_out = result[result.held_out]
    predictions = (
        held_out.weather_prediction,
        held_out.calendar_prediction,
        training.delay_rate.mean(),
    )
    weather_mse, calendar_mse, baseline_mse = (
        mean_squared_error(held_out.delay_rate - prediction)
        for prediction in predictions
    )
    assert len(training) >= 1000 and weather_mse < calendar_mse < baseline_mse
