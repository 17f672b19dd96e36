"""Boundary tests for analytics and audit queries against hand-computed rows. Day 0 is Friday, 2024-12-27."""

from datetime import datetime, timedelta

import pytest

from playmart.cli import discover_queries
from tests.support.compare import assert_rows
from tests.support.snapshots import START_MS, day, make_play, make_song, write_snapshot

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
MONDAY, NEXT_MONDAY = day(-4), day(3)
TWO_SONGS = [make_song("S1"), make_song("S2", "Bo", "Two", artist_id="AR2")]
SECOND_TRACK = {"artist": "Bo", "song": "Two"}


def at(offset_ms: int) -> datetime:
    return datetime(2024, 12, 27) + timedelta(milliseconds=offset_ms)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, log: list[dict], **tables):
        folder = write_snapshot(
            tmp_path, **{"app_log": log, "song_catalog": TWO_SONGS, **tables}
        )
        return discover_queries()[name](spark, folder)

    return run_query


def test_weekly_chart_starts_on_monday_and_breaks_ties_by_lowest_song_id(run):
    log = [
        make_play(1, 3 * DAY - 1),
        make_play(1, 3 * DAY - 2),
        make_play(2, 0, **SECOND_TRACK),
        make_play(None, 3 * DAY, **SECOND_TRACK),
        make_play(1, 10 * DAY),
    ]
    expected = [
        (MONDAY, 1, "S1", 1, 1, None, 1),
        (MONDAY, 2, "S2", 1, 1, None, 1),
        (NEXT_MONDAY, 1, "S2", 1, 0, 2, 2),
        (day(10), 1, "S1", 1, 1, None, 2),
    ]
    assert_rows(run("weekly_song_chart", log), expected)


def test_lift_compares_location_share_to_overall_share(run):
    log = [
        make_play(1, 0, location="X"),
        make_play(2, 0, location="X", **SECOND_TRACK),
        make_play(3, 0, location="Y"),
        make_play(4, 0, location="Y"),
        make_play(5, 0),
    ]
    assert_rows(
        run("top_artists_by_location", log),
        [
            ("X", 1, "AR1", 1, 0.5, 2 / 3),
            ("X", 2, "AR2", 1, 0.5, 2.0),
            ("Y", 1, "AR1", 2, 1.0, 4 / 3),
        ],
    )


def test_listener_share_weights_listeners_equally(run):
    log = [
        make_play(1, 0),
        make_play(1, SECOND),
        make_play(1, 2 * SECOND),
        make_play(2, 0, **SECOND_TRACK),
        make_play(None, 0),
    ]
    assert_rows(
        run("artist_monthly_share", log),
        [(day(-26), "AR1", 3, 1, 0.75, 0.5), (day(-26), "AR2", 1, 1, 0.25, 0.5)],
    )


def test_rollup_counts_distinct_listeners_and_distinguishes_null_level_from_subtotal(
    run,
):
    rollup_df = run(
        "plays_calendar_rollup",
        [
            make_play(1, 5 * DAY - 1),
            make_play(1, 5 * DAY, level=None),
            make_play(2, None),
        ],
    )
    expected = [
        ("all", None, False, "free", 1, 1, 1),
        ("all", None, False, None, 1, 1, 1),
        ("all", None, True, None, 2, 1, 1),
    ]
    assert_rows(rollup_df.filter("grain = 'all'"), expected)
    assert_rows(
        rollup_df.filter("grain = 'year' AND all_levels").select(
            "period_start", "plays"
        ),
        [(day(-361), 1), (day(5), 1)],
    )


def test_sunday_is_weekday_zero(run):
    log = [
        make_play(1, 2 * DAY - 1),
        make_play(1, 2 * DAY),
        make_play(None, 2 * DAY),
        make_play(2, 2 * DAY + HOUR - 1),
    ]
    assert_rows(
        run("listening_by_weekday_hour", log),
        [("free", 6, 23, 1, 1, 0.25), ("free", 0, 0, 3, 2, 0.75)],
    )


def test_active_listeners_use_trailing_7_and_30_day_windows(run):
    log = [
        make_play(user, -days_ago * DAY)
        for user, days_ago in enumerate([0, 6, 7, 29, 30])
    ] + [make_play(4, 0), make_play(None, 0, log_date=day(1))]
    assert_rows(
        run("active_listeners", log), [(day(0), 2, 3, 5, 1), (day(1), 0, 2, 4, 0)]
    )


def test_listener_profiles_handle_streaks_ties_and_null_timestamps(run):
    log = [
        make_play(1, DAY - 1),
        make_play(1, DAY),
        make_play(1, 3 * DAY, **SECOND_TRACK),
        make_play(1, None, **SECOND_TRACK),
        make_play(2, None),
    ]
    expected = [
        (1, 4, 2, 2, at(DAY - SECOND), at(3 * DAY), 3, 2, "AR1"),
        (2, 1, 1, 1, None, None, 0, 0, "AR1"),
    ]
    assert_rows(run("listener_profiles", log), expected)


def test_cohort_size_includes_listeners_without_plays(run):
    registration = {"registration": START_MS}
    log = [
        make_play(1, -5 * DAY, **registration),
        make_play(1, 3 * DAY - 1),
        make_play(1, 3 * DAY, registration=START_MS + 9 * DAY),
        make_play(2, 0, page="Home", **registration),
    ]
    assert_rows(
        run("retention_cohorts", log), [(MONDAY, 0, 2, 1, 0.5), (MONDAY, 1, 2, 1, 0.5)]
    )


def test_funnel_steps_are_strictly_ordered_and_within_30_days(run):
    def make_funnel_events(user: int, *offsets: int) -> list[dict]:
        return [
            make_play(user, 0),
            *(
                make_play(user, offset, page=page)
                for offset, page in zip(
                    offsets, ["Advert", "UpgradeOffer", "UpgradeDone"], strict=True
                )
            ),
        ]

    log = [
        *make_funnel_events(1, 1, 2, 30 * DAY),
        *make_funnel_events(2, 1, 2, 30 * DAY + 1),
        *make_funnel_events(3, 1, 1, 3),
        *make_funnel_events(4, 0, 2, 3),
    ]
    assert_rows(run("upgrade_funnel", log), [(MONDAY, 4, 3, 2, 1, 720.0)])


def test_subscription_mix_forward_fills_level_and_breaks_ties_by_max_level(run):
    log = [
        make_play(1, DAY - 1),
        make_play(1, DAY),
        make_play(1, DAY, level="paid", log_date=day(2)),
    ]
    expected = [
        (day(0), "free", 1, 1, 0),
        (day(0), "paid", 0, 0, 0),
        (day(1), "free", 0, 0, 1),
        (day(1), "paid", 1, 1, 0),
        (day(2), "free", 0, 0, 0),
        (day(2), "paid", 1, 0, 0),
    ]
    assert_rows(run("daily_subscription_mix", log), expected)


def test_back_to_back_streams_are_not_concurrent(run):
    log = [
        make_play(1, 0, length=10.9),
        make_play(2, 10 * SECOND, length=3_600.0),
        make_play(3, MINUTE, length=1.0),
        make_play(4, MINUTE, length=0.9),
    ]
    assert_rows(
        run("peak_concurrent_streams", log),
        [(at(0), 3, 2, at(MINUTE)), (at(HOUR), 0, 1, at(HOUR))],
    )


def test_streams_overlap_only_across_sessions(run):
    streams = [
        (1, 1, 0),
        (1, 2, 10 * SECOND),
        (1, 1, 20 * SECOND - 1),
        (2, 1, 0),
        (2, 1, 5),
        (3, 1, 0),
        (3, 2, 0),
    ]
    log = [
        make_play(user, offset, sessionid=session, length=10.0)
        for user, session, offset in streams
    ]
    assert_rows(
        run("overlapping_streams", log),
        [(1, 3, 1, 1, at(20 * SECOND - 1)), (3, 2, 2, 1, at(0))],
    )


def test_status_400_and_above_counts_as_error(run):
    user_agent = {"useragent": '"App/1 (Sys 9; arm)"'}
    log = [
        make_play(1, 0, status=399, **user_agent),
        make_play(1, 1, status=400, **user_agent),
        make_play(None, 2, status=500, **user_agent),
        make_play(2, 3, **user_agent),
        make_play(3, 0, useragent="Bare"),
    ]
    assert_rows(
        run("client_error_rates", log),
        [("App", "Sys", 4, 2, 0.5, 1), ("Bare", None, 1, 0, 0.0, 0)],
    )


def test_level_history_intervals_are_contiguous(run):
    log = [
        make_play(1, 0),
        make_play(1, 5),
        make_play(1, 9),
        make_play(1, 9, level="paid"),
        make_play(1, 12, level=None),
        make_play(1, 20),
    ]
    expected = [
        (1, 1, "free", at(0), at(9), False),
        (1, 2, "paid", at(9), at(20), False),
        (1, 3, "free", at(20), None, True),
    ]
    assert_rows(run("user_level_history", log), expected)


def test_anonymous_event_is_attributed_to_nearest_listener_within_30_minutes(run):
    log = [
        make_play(2, 0),
        make_play(1, 10),
        *(
            make_play(None, offset)
            for offset in (5, 10 + 30 * MINUTE, 11 + 30 * MINUTE)
        ),
    ]
    expected = [
        (5, 2, -5),
        (10 + 30 * MINUTE, 1, -30 * MINUTE),
        (11 + 30 * MINUTE, None, None),
    ]
    assert_rows(
        run("attribute_anonymous_events", log),
        [
            (1, START_MS + offset, "NextSong", *attribution)
            for offset, *attribution in expected
        ],
    )


def test_late_delivery_report_buckets_events_by_delay(run):
    log = [make_play(1, -days_late * DAY) for days_late in (-1, 0, 1, 2, 7, 8)] + [
        make_play(1, None),
        make_play(1, 0, log_date=day(1)),
    ]
    assert_rows(
        run("late_delivery_report", log),
        [(day(0), 7, 2, 1, 2, 1, 1, 4, 0), (day(1), 1, 0, 1, 0, 0, 0, 1, 1)],
    )


def test_reconciliation_assigns_each_play_to_first_matching_category(run):
    log = [
        make_play(1, 0),
        make_play(1, 999),
        make_play(1, 0, "Nobody", None),
        make_play(1, 0, "Nobody"),
        make_play(1, 0, song="Two"),
    ]
    assert_rows(
        run("play_to_fact_reconciliation", log), [(day(0), 5, 1, 1, 1, 2, 0, 1)]
    )


def test_column_profile_measures_width_in_bytes_and_excludes_nulls_from_distinct_count(
    run,
):
    log = [make_play(1, 0, gender=gender) for gender in ("F", "F", "é", "", None)]
    profile_df = (
        run("staging_column_profile", log)
        .filter("column_name IN ('gender', 'userid')")
        .drop("table_name")
    )
    assert_rows(
        profile_df,
        [("gender", 5, 1, 3, 1, 2, 1), ("userid", 5, 0, 1, None, None, None)],
    )


def test_unmatched_plays_flag_whether_artist_is_in_catalog(run):
    log = [
        make_play(1, 0),
        make_play(1, 0, song="one"),
        make_play(None, 0, song="one", log_date=day(2)),
        make_play(2, 0, "Nobody"),
    ]
    expected = [
        ("Ava", "one", 2, 1, day(0), day(2), True),
        ("Nobody", "One", 1, 1, day(0), day(0), False),
    ]
    assert_rows(run("unmatched_plays", log), expected)


def test_sequence_gaps_are_counted_on_session_start_date(run):
    events_with_gaps = [
        make_play(1, DAY - 1 + item, iteminsession=item) for item in (0, 3, 3)
    ]
    events_without_gaps = [
        make_play(2, 0, sessionid=2, iteminsession=0),
        make_play(2, 0, sessionid=None, iteminsession=9),
    ]
    assert_rows(
        run("lost_request_audit", events_with_gaps + events_without_gaps),
        [(day(0), 2, 1, 3, 2, 0.4)],
    )


def test_catalog_coverage_uses_inclusive_80_percent_threshold_and_latest_song_year(run):
    catalog = [
        make_song("S1", year=1989),
        make_song("S1", year=1990),
        make_song("S2", "Bo", "Two", year=1999),
        make_song("S3", "Cy"),
    ]
    log = [*(make_play(user, 0) for user in range(4)), make_play(1, 0, **SECOND_TRACK)]
    assert_rows(
        run("catalog_coverage", log, song_catalog=catalog),
        [(1990, 2, 0, 5, 1), (None, 1, 1, 0, 0)],
    )
