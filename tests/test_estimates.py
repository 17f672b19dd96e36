"""Test that approximate queries and graph metrics stay within their error bounds of the exact values."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playmart.analytics import queries, similarity, sketches
from playmart.definitions import definition
from tests.support.compare import assert_matches_sql, assert_rows, to_tuples, select
from tests.support.graphs import exact_page_rank, modularity
from tests.support.snapshots import (
    START_MS,
    make_df,
    make_play,
    make_song,
    write_snapshot,
)

SESSION_ARTISTS_SQL = "FROM (SELECT DISTINCT userid, sessionid, ts, artist FROM plays) WHERE COLUMNS(*) IS NOT NULL"
ARTIST_TRANSITIONS_SQL = f"""
    SELECT artist, next, count(*) FROM (
        SELECT artist, lead(artist) OVER (PARTITION BY userid, sessionid ORDER BY ts, artist) AS next
        FROM ({SESSION_ARTISTS_SQL})
    ) WHERE artist <> next GROUP BY ALL"""


def test_approx_reach_is_close_to_exact_distinct_count(spark, snapshot):
    exact_rows = select(
        snapshot,
        """SELECT artist, unnest([strftime(utc_day, '%Y-%m'), 'all']) AS period, utc_day, userid FROM plays
        WHERE artist IS NOT NULL AND userid IS NOT NULL AND ts IS NOT NULL""",
    )
    active_days = defaultdict(set)
    listeners = defaultdict(set)
    for artist, period, utc_day, userid in exact_rows:
        active_days[artist, period].add(utc_day)
        listeners[artist, period].add(userid)
    reach = to_tuples(queries.approx_artist_reach(spark, snapshot))
    assert_rows(
        [row[:3] for row in reach],
        [(*key, len(dates)) for key, dates in active_days.items()],
    )
    assert all(
        abs(row[3] - len(listeners[row[:2]])) <= max(2, 0.05 * len(listeners[row[:2]]))
        for row in reach
    )


def test_high_cardinality_reach_sketches_merge_across_days_and_redeliveries(
    spark, warehouse
):
    events_df = spark.range(300_000).selectExpr(
        "'NextSong' AS page",
        "'Ava' AS artist",
        "id % 100000 AS userid",
        f"{START_MS} + id % 7 * 86400000 AS ts",
    )
    for _ in range(2):
        sketches.write_daily_artist_sketches(warehouse, events_df)
    reach = {
        row.period: row for row in sketches.estimate_artist_reach(warehouse).collect()
    }
    assert {period: row.active_days for period, row in reach.items()} == {
        "2024-12": 5,
        "2025-01": 2,
        "all": 7,
    }
    assert abs(reach["all"].listeners - 100_000) < 3_000
    assert (
        warehouse.read(sketches.ARTIST_DAYS).agg(F.max(length("audience"))).first()[0]
        < 20_000
    )


def test_session_quantiles_are_within_rank_error_bound(spark, snapshot):
    groups = select(
        snapshot,
        """SELECT week_start, is_paid, list(duration) FROM (
            SELECT date_trunc('week', min(moment))::DATE AS week_start, count(*) FILTER (level = 'paid') > 0 AS is_paid,
                max(ts) - min(ts) AS duration
            FROM requests WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
            GROUP BY userid, sessionid
        ) GROUP BY ALL""",
    )
    durations = {(week, is_paid): np.array(values) for week, is_paid, values in groups}
    result = to_tuples(queries.approx_session_quantiles(spark, snapshot))
    assert_rows(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in durations.items()],
    )
    for week, is_paid, count, *estimates in result:
        values = durations[week, is_paid]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (values <= estimate).sum() >= (quantile - 0.005) * count
            assert (values < estimate).sum() <= (quantile + 0.005) * count


def assert_heavy_hitters(result_df, exact_counts: dict[tuple, int]) -> None:
    exact_total = sum(exact_counts.values())
    reported = {row[:2]: row[2:] for row in to_tuples(result_df)}
    assert {
        track for track, count in exact_counts.items() if count >= 0.002 * exact_total
    } <= reported.keys()
    for track, (estimate, total_plays) in reported.items():
        assert (
            exact_counts[track] >= 0.001 * exact_total
            and abs(estimate - exact_counts[track]) <= 0.0005 * exact_total
        )
        assert total_plays == exact_total


def test_finds_all_heavy_hitter_songs(spark, snapshot):
    exact_rows = select(
        snapshot,
        "SELECT artist, song, count(*) FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitters(
        queries.approx_heavy_songs(spark, snapshot),
        {row[:2]: row[2] for row in exact_rows},
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    events_df = spark.range(400_000, numPartitions=3).selectExpr(
        "'NextSong' AS page",
        "'Ava' AS artist",
        "string(if(id < 60000, floor(sqrt(id) / 4), id)) AS song",
    )
    exact_counts = Counter(to_tuples(events_df.select("artist", "song")))
    assert_heavy_hitters(sketches.find_heavy_hitter_songs(events_df), exact_counts)


def exact_similar_pairs(tracks_by_user: dict[int, set]) -> dict[tuple, tuple]:
    eligible = {
        user: tracks for user, tracks in tracks_by_user.items() if len(tracks) >= 10
    }
    overlaps = {
        (a, b): (len(eligible[a] & eligible[b]), len(eligible[a] | eligible[b]))
        for a, b in combinations(sorted(eligible), 2)
    }
    return {
        pair: (shared, shared / union)
        for pair, (shared, union) in overlaps.items()
        if 2 * shared >= union
    }


def assert_min_recall(result_df, expected: dict[tuple, tuple]) -> None:
    actual = to_tuples(result_df)
    assert_rows(
        actual, [(*pair, *expected[pair]) for pair in {row[:2] for row in actual}]
    )
    assert len(actual) >= int(0.9 * len(expected))


def test_similar_listeners_have_exact_scores_and_high_recall(spark, snapshot):
    user_tracks = select(
        snapshot,
        """SELECT userid, list(DISTINCT [artist, song]) FROM plays
        WHERE userid IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL""",
    )
    expected = exact_similar_pairs(
        {user: set(map(tuple, tracks)) for user, tracks in user_tracks}
    )
    assert_min_recall(queries.approx_similar_listeners(spark, snapshot), expected)


def test_finds_listener_pairs_at_jaccard_threshold(spark):
    # Two 12-track sets sharing 8 tracks have a Jaccard similarity of exactly 0.5. Listeners with 9 tracks are excluded.
    first_track_by_user = {
        2 * pair + side: 100 * pair + 4 * side for pair in range(60) for side in (0, 1)
    }
    tracks_by_user = {
        user: set(range(start, start + 12))
        for user, start in first_track_by_user.items()
    }
    tracks_by_user |= {500: set(range(9)), 501: set(range(9)), 600: set(range(6_000))}
    events = [
        make_play(user, 0, "Ava", str(track))
        for user, tracks in tracks_by_user.items()
        for track in tracks
    ]
    assert len(exact_similar_pairs(tracks_by_user)) == 60
    events += [make_play(None, 0), make_play(1, 0, None)]
    assert_min_recall(
        similarity.similar_listeners(make_df(spark, "app_log", events)),
        exact_similar_pairs(tracks_by_user),
    )


def test_pairs_listeners_within_and_across_groups_with_identical_tracks(spark):
    tracks_by_user = {user: set(range(20 + user % 2)) for user in range(12)} | {
        50: set(range(100, 120))
    }
    events = [
        make_play(user, 0, "Ava", str(track))
        for user, tracks in tracks_by_user.items()
        for track in tracks
    ]
    expected = [
        (*pair, *overlap)
        for pair, overlap in exact_similar_pairs(tracks_by_user).items()
    ]
    assert_rows(
        similarity.similar_listeners(make_df(spark, "app_log", events)), expected
    )


def test_similar_artists_includes_listeners_who_play_most_artists(spark, tmp_path):
    rng = random.Random(8)
    artists_by_user = {
        user: rng.sample(range(60), rng.choice([1, 2, 3, 6, 10])) for user in range(70)
    }
    artists_by_user |= {
        100: range(60),
        101: range(50),
        102: range(20, 60),
        103: range(0, 60, 2),
    }
    events = [
        make_play(user, 0, f"Artist {artist}")
        for user, artists in artists_by_user.items()
        for artist in artists
    ]
    catalog = [
        make_song("S", f"Artist {artist}", artist_id=f"A{artist}")
        for artist in range(60)
    ]
    folder = write_snapshot(tmp_path, app_log=events, song_catalog=catalog)
    assert_matches_sql(
        queries.similar_artists(spark, folder),
        folder,
        definition(queries.similar_artists),
    )


def test_flow_rank_matches_exact_page_rank(spark, snapshot):
    artists = sorted({row[3] for row in select(snapshot, SESSION_ARTISTS_SQL)})
    weights = {row[:2]: row[2] for row in select(snapshot, ARTIST_TRANSITIONS_SQL)}
    ranks = sorted(to_tuples(queries.artist_flow_rank(spark, snapshot)))
    in_degrees = Counter()
    for (_, artist), weight in weights.items():
        in_degrees[artist] += weight
    assert [row[:2] for row in ranks] == [
        (artist, in_degrees[artist]) for artist in artists
    ]
    np.testing.assert_allclose(
        [row[2] for row in ranks],
        list(exact_page_rank(artists, weights).values()),
        rtol=1e-3,
    )


def test_artist_communities_have_high_modularity(spark, sample):
    weights = {row[:2]: row[2] for row in select(sample, ARTIST_TRANSITIONS_SQL)}
    result = to_tuples(queries.artist_communities(spark, sample))
    labels = {row[0]: row[2] for row in result}
    degrees = Counter()
    members = defaultdict(list)
    for (src, dst), weight in weights.items():
        degrees.update({src: weight, dst: weight})
    for artist, label in labels.items():
        members[label].append(artist)
    assert_rows(
        result,
        [
            (a, degree, min(members[labels[a]]), len(members[labels[a]]))
            for a, degree in degrees.items()
        ],
    )
    assert modularity(weights, labels) >= 0.5


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_heavy_songs,
        queries.approx_similar_listeners,
        queries.artist_flow_rank,
        queries.artist_communities,
    ],
)
def test_empty_log_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
