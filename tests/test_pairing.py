"""Tests that similarity joins stay exact and generate few candidate pairs when nearly all rows share a value."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from playmart.analytics import queries as analytics
from playmart.analytics import similarity
from playmart.definitions import definition
from playmart.learning.recommendations import (
    FIXED_POINT_SCALE,
    top_candidate_score_terms,
)
from playmart.matching import queries as matching
from playmart.matching import recordings, tracks
from playmart.operators.joins import skew_join
from tests.support.compare import assert_matches_sql, assert_rows, to_tuples
from tests.support.snapshots import make_df, make_play, make_song, write_snapshot


def test_artist_pairs_scale_linearly_when_five_accounts_play_every_artist(spark):
    def count_candidates(num_artists: int) -> int:
        listeners = expr(
            "explode(concat(array(-1L, -2L, -3L, -4L, -5L), slice(array(id div 3, 10000 + id), 1, id % 3)))"
        )
        plays_df = spark.range(num_artists).select(
            col("id").cast("string").alias("artist_id"), listeners.alias("userid")
        )
        return similarity.score_artist_pairs(plays_df, 10, 3).count()

    small_count = count_candidates(500)
    large_count = count_candidates(4_000)
    assert large_count < 9 * small_count and large_count < 15 * 4_000


def test_similar_artists_are_exact_with_high_degree_accounts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "MIN_BROAD_ARTISTS", 1)
    rng = random.Random(1)
    names = [f"A{i}" for i in range(150)]
    artist_counts = [150, 150, 140, 120, 100, 90, 80, 60] + [
        rng.randrange(1, 12) for _ in range(60)
    ]
    events = [
        make_play(user, 0, name)
        for user, count in enumerate(artist_counts)
        for name in rng.sample(names, count)
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        app_log=events,
        song_catalog=[make_song(name, name, artist_id=name) for name in names],
    )
    assert_matches_sql(
        analytics.similar_artists(spark, snapshot_dir),
        snapshot_dir,
        definition(analytics.similar_artists),
    )


def test_minhash_candidates_are_deduplicated_across_bands(spark):
    plays_df = spark.range(30 * 101).selectExpr(
        "id div 101 AS userid",
        "'A' AS artist",
        "if(id % 101 = 0, -id - 1, id % 101) AS song",
    )
    assert_rows(
        similarity.minhash_candidates(plays_df, 80, 4),
        [(a, b) for a in range(30) for b in range(a + 1, 30)],
    )


def test_titles_with_common_prefix_avoid_all_pairs_comparison(spark):
    rng = random.Random(1)
    titles = [
        "Symphony No. " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        for _ in range(1_000)
    ]
    typos = [
        title[:pos] + rng.choice(["", "#", "##"]) + title[pos + 1 :]
        for title in titles
        for pos in [rng.randrange(19)]
    ]
    events_df = make_df(
        spark, "app_log", [make_play(1, 0, song=typo) for typo in typos]
    )
    catalog = [make_song(title, title=title) for title in titles]
    titles_df = spark.createDataFrame(
        [("Ava", title) for title in titles], "artist string, title string"
    )
    assert tracks.find_fuzzy_candidates(
        events_df.select("artist", "song"), titles_df
    ).count() < 60 * len(titles)
    matched_df = tracks.match_misspelled(
        events_df, make_df(spark, "song_catalog", catalog)
    )
    assert_rows(
        matched_df.select("song", "title"), set(zip(typos, titles, strict=True))
    )


def test_bulk_duration_correction_is_counted_as_one_group(spark, monkeypatch):
    revised = [
        make_song(f"S{i:04}", duration=duration)
        for i in range(2_000)
        for duration in (100.0, 300.0)
    ]
    catalog = make_df(
        spark,
        "song_catalog",
        [*revised, make_song("A", duration=98.0), make_song("B", duration=302.5)],
    )
    captured = []
    original_fn = recordings.count_around_revised
    monkeypatch.setattr(
        recordings,
        "count_around_revised",
        lambda versions: captured.append(original_fn(versions)) or captured[0],
    )
    assert_rows(
        recordings.find_duplicate_recordings(catalog)
        .groupBy("duplicates", "keep_song_id")
        .count(),
        [(2_000, "A", 2_001)],
    )
    assert captured[0].count() == 2


@pytest.mark.parametrize(
    "others", [[], [make_song("S1", duration=500.0)]], ids=["plain", "revised"]
)
def test_short_recordings_two_seconds_apart_are_duplicates(spark, tmp_path, others):
    snapshot_dir = write_snapshot(
        tmp_path,
        song_catalog=[
            make_song("S1", duration=0.1),
            make_song("S2", duration=2.1),
            *others,
        ],
    )
    assert_rows(
        matching.catalog_duplicate_recordings(spark, snapshot_dir),
        [("S1", 1, "S1"), ("S2", 1, "S1")],
    )


def test_pruned_recommendations_match_brute_force(spark):
    rng = random.Random(1)
    edges = {
        (src, dst): rng.choice([1, 1, 2, 40]) / 997
        for src in range(60)
        for dst in rng.sample(range(60), rng.choice([3, 50]))
    }
    played = {
        (user, artist): 1
        for user in range(40)
        for artist in rng.sample(range(60), rng.choice([1, 4, 20]))
    }
    # Artist 200 ranks only 32nd among the neighbors of each of this listener's artists, but is the one they all share.
    played |= {(99, src): 1 for src in (100, 101, 102)}
    edges |= {
        (src, 10 * src + n): 0.02 for src in (100, 101, 102) for n in range(-3, 28)
    } | {(src, 200): 0.01 for src in (100, 101, 102)}
    edges = {
        (src, dst if src < 100 or dst == 200 else dst + 50 * src): value
        for (src, dst), value in edges.items()
    }
    expected = defaultdict(lambda: defaultdict(int))
    for user, seed in played:
        for (src, dst), affinity in edges.items():
            if src == seed and (user, dst) not in played:
                expected[user][dst] += int(affinity * FIXED_POINT_SCALE)

    def get_top_3(artist_scores: dict) -> list:
        return sorted(artist_scores.items(), key=lambda entry: (-entry[1], entry[0]))[
            :3
        ]

    plays_df = spark.createDataFrame(
        [(*key, 1) for key in played], "userid long, rank long, plays long"
    )
    model_df = spark.createDataFrame(
        [(*key, value) for key, value in edges.items()],
        "src long, dst long, affinity double",
    )
    actual = defaultdict(dict)
    for user, artist, score in to_tuples(
        top_candidate_score_terms(plays_df, model_df, 3, depth=12)
        .groupBy("userid", "rank")
        .sum("term")
    ):
        actual[user][artist] = score
    assert {user: get_top_3(scores) for user, scores in actual.items()} == {
        user: get_top_3(scores) for user, scores in expected.items()
    }
    assert get_top_3(actual[99])[0][0] == 200


@pytest.mark.parametrize(("hot", "how"), [("0", "inner"), ("NULL", "left")])
def test_skew_join_salts_only_hot_keys_and_balances_partitions(spark, hot, how):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(90_000, numPartitions=6).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 5000) AS key", "id"
    )
    joined_df = skew_join(skewed_df, session.range(5_000).toDF("key"), ["key"], how)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 0.06 * 90_000
