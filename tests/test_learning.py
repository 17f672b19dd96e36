"""Tests for the ML models: holdout accuracy, absence of data leakage, and behavior on sparse input."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from playmart.functions.times import midnight_millis
from playmart.learning import forecast, propensity, queries, recommendations, segments
from playmart.sources.snapshot import Snapshot
from tests.support.compare import assert_rows, to_tuples, select
from tests.support.snapshots import day, make_df, make_play

NEW_YEAR_MS = midnight_millis(date(2025, 1, 1))
FOUR_WEEKS_MS = 28 * 86_400_000


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark) -> None:
    """Observe a metric, which makes the session unserializable. The models must still work in that state."""
    spark.range(1).observe(Observation(), count("*")).collect()


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_segments_are_compact_and_assign_listeners_to_nearest_centroid(
    spark, snapshot, sample
):
    user_buckets = select(
        snapshot,
        """SELECT userid, list(hour(moment) // 3) FROM (SELECT DISTINCT userid, moment FROM plays)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING count(*) >= 10 ORDER BY userid""",
    )
    result = sorted(to_tuples(queries.listener_segments(spark, snapshot)))
    assert [row[:2] for row in result] == [
        (user, len(buckets)) for user, buckets in user_buckets
    ]
    profiles = np.array(
        [
            np.bincount(buckets, minlength=8) / len(buckets)
            for _, buckets in user_buckets
        ]
    )
    labels = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    assert set(labels) <= set(range(5))
    centroid_distances = {
        label: np.linalg.norm(profiles - profiles[labels == label].mean(axis=0), axis=1)
        for label in set(labels)
    }
    np.testing.assert_allclose(
        distances,
        [centroid_distances[label][i] for i, label in enumerate(labels)],
        atol=1e-9,
    )
    assert (
        distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9
    ).mean() >= 0.98
    if snapshot == sample:
        assert (distances**2).sum() <= 0.6 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("habits", [1, 2])
def test_segment_count_is_limited_by_distinct_profiles(spark, habits):
    events = [
        make_play(user, user % habits * 43_200_000 + second * 1000)
        for user in range(6)
        for second in range(10)
    ]
    result = to_tuples(segments.listener_segments(make_df(spark, "app_log", events)))
    assert (
        len(result) == 6
        and len({row[2] for row in result}) == habits
        and {row[3] for row in result} == {0.0}
    )


def test_recommendations_are_unplayed_complete_and_beat_popularity_baseline(
    spark, snapshot, sample
):
    base_sql = "SELECT DISTINCT userid, artist FROM plays WHERE userid IS NOT NULL AND artist IS NOT NULL AND ts"
    played, recs = defaultdict(set), defaultdict(list)
    for user, artist in select(snapshot, f"{base_sql} < {NEW_YEAR_MS}"):
        played[user].add(artist)
    listener_counts = Counter(
        artist for artists in played.values() for artist in artists
    )
    for user, *entry in sorted(to_tuples(queries.recommend_artists(spark, snapshot))):
        recs[user].append(entry)
    assert recs.keys() <= played.keys()
    for user, artists in played.items():
        positions, recommended, scores = (
            zip(*recs[user], strict=True) if recs[user] else ((), (), ())
        )
        assert list(positions) == list(
            range(1, min(10, len(listener_counts) - len(artists)) + 1)
        )
        assert (
            len(set(recommended)) == len(recommended)
            and set(recommended) <= listener_counts.keys() - artists
        )
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    if snapshot == sample:
        holdout = set(select(snapshot, f"{base_sql} >= {NEW_YEAR_MS}"))
        ranking = sorted(
            listener_counts, key=lambda artist: (-listener_counts[artist], artist)
        )
        baseline = {
            (user, artist)
            for user in played
            for artist in [a for a in ranking if a not in played[user]][:10]
        }
        assert len(
            {(user, entry[1]) for user in recs for entry in recs[user]} & holdout
        ) >= 2 * len(baseline & holdout)


def test_lapse_predictions_meet_auc_and_calibration_thresholds(spark, large):
    cutoff = midnight_millis(date(2024, 12, 23))
    expected = select(
        large,
        f"""SELECT userid, count(DISTINCT utc_day) FILTER (ts < {cutoff}) AS days, max(ts) < {cutoff} FROM requests
        WHERE userid IS NOT NULL AND ts >= {cutoff - FOUR_WEEKS_MS} AND ts < {cutoff + FOUR_WEEKS_MS}
        GROUP BY userid HAVING days > 0""",
    )
    result = to_tuples(queries.predict_lapsing_listeners(spark, large))
    assert_rows([row[:3] for row in result], expected)
    _, _, lapsed, probabilities = zip(*result, strict=True)
    assert area_under_roc(lapsed, probabilities) >= 0.72
    assert abs(np.mean(probabilities) - np.mean(lapsed)) <= 0.1


def test_upgrade_predictions_meet_auc_threshold(spark, large):
    cutoff = midnight_millis(date(2024, 12, 23))
    expected = select(
        large,
        f"""SELECT userid, count(*) FILTER (page = 'UpgradeDone' AND ts >= {cutoff}) > 0 FROM app_log
        WHERE userid IS NOT NULL AND ts >= {cutoff - FOUR_WEEKS_MS} AND ts < {cutoff + FOUR_WEEKS_MS} GROUP BY userid
        HAVING first(level ORDER BY ts DESC, level DESC) FILTER (level IS NOT NULL AND ts < {cutoff}) = 'free'""",
    )
    result = to_tuples(queries.predict_upgrades(spark, large))
    assert_rows([row[:2] for row in result], expected)
    assert area_under_roc(*zip(*(row[1:] for row in result), strict=True)) >= 0.6


def test_forecast_beats_seasonal_naive_baseline(spark, snapshot, sample):
    counts = dict(
        select(
            snapshot,
            "SELECT date_trunc('hour', moment), count(DISTINCT (userid, sessionid, ts)) FROM plays GROUP BY ALL",
        )
    )
    result = sorted(to_tuples(queries.forecast_hourly_plays(spark, snapshot)))
    hours, actual, previous_week, predicted = zip(*result, strict=True)
    assert (
        list(hours)
        == np.arange("2025-01-06", "2025-01-13", dtype="datetime64[h]").tolist()
    )
    assert list(actual) == [counts.get(hour, 0) for hour in hours]
    assert list(previous_week) == [
        counts.get(hour - (day(7) - day(0)), 0) for hour in hours
    ]
    assert all(0 <= value < math.inf for value in predicted)
    if snapshot == sample:
        assert math.dist(predicted, actual) < 0.9 * math.dist(previous_week, actual)


@pytest.mark.parametrize(
    "model, cutoff, outcomes",
    [
        (recommendations.recommend_artists, date(2025, 1, 1), []),
        (propensity.predict_lapses, date(2024, 12, 23), ["lapsed"]),
        (propensity.predict_upgrades, date(2024, 12, 23), ["upgraded"]),
        (forecast.forecast_week, date(2025, 1, 6), ["actual"]),
    ],
)
def test_holdout_rows_do_not_leak_into_models(spark, sample, model, cutoff, outcomes):
    events = Snapshot(spark, sample).app_log
    without_holdout_df = model(
        events.filter(col("ts") < midnight_millis(cutoff)), cutoff
    )
    assert_rows(
        model(events, cutoff).drop(*outcomes),
        to_tuples(without_holdout_df.drop(*outcomes)),
    )


@pytest.mark.parametrize("cutoff", [day(1), day(35)])
def test_probabilities_stay_valid_with_little_or_no_history(spark, awkward, cutoff):
    for model in (propensity.predict_lapses, propensity.predict_upgrades):
        probabilities = [
            row.probability
            for row in model(Snapshot(spark, awkward).app_log, cutoff).collect()
        ]
        assert probabilities and all(0 <= value <= 1 for value in probabilities)


def test_forecast_from_single_play_is_bounded(spark):
    events = make_df(spark, "app_log", [make_play(1, 86_399_000)])
    predicted = [
        row.forecast for row in forecast.forecast_week(events, day(1)).collect()
    ]
    assert len(predicted) == 168 and all(0 <= value <= 2 for value in predicted)


def test_forecast_is_robust_to_single_hour_spike(spark):
    hours_before = "if(id < 3000, 1 + id % 1300, 30)"
    events = spark.range(500_000).selectExpr(
        "'NextSong' AS page",
        "id AS userid",
        "1 AS sessionid",
        f"{NEW_YEAR_MS} - {hours_before} * 3600000L AS ts",
    )
    predicted = [
        row.forecast
        for row in forecast.forecast_week(events, date(2025, 1, 1)).collect()
    ]
    assert min(predicted) >= 0 and sum(predicted) < 500_000


def test_empty_log_forecasts_zero_plays(spark, empty):
    assert {
        row[1:] for row in to_tuples(queries.forecast_hourly_plays(spark, empty))
    } == {(0, 0, 0.0)}


def test_forecast_uses_full_history_but_ignores_gap_after_outlier_timestamp(spark):
    def run_forecast(*extra_events: dict) -> list[float]:
        events = [make_play(1, -hour * 3_600_000) for hour in range(1, 10 * 168)]
        return [
            row[-1]
            for row in sorted(
                to_tuples(
                    forecast.forecast_week(
                        make_df(spark, "app_log", [*events, *extra_events]), day(0)
                    )
                )
            )
        ]

    baseline = run_forecast()
    assert run_forecast(
        make_play(2, 0, ts=5), make_play(2, 0, ts=-(2**63))
    ) == pytest.approx(baseline)
    assert sum(
        run_forecast(*(make_play(user, -65 * 86_400_000) for user in range(500)))
    ) > 1.02 * sum(baseline)
