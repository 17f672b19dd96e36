"""Tests for the matching jobs on dense inputs that stress their optimizations. All titles are synthetic."""

import random

import pytest

from playmart.definitions import definition
from playmart.matching import queries
from tests.support.compare import assert_matches_sql, assert_rows, select
from tests.support.snapshots import make_play, make_song, write_snapshot


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def misspelled(tmp_path_factory) -> str:
    """Write a snapshot whose played titles differ from the catalog by up to three random edits.

    Titles are drawn from an alphabet of four characters that take one to four bytes in UTF-8.
    """
    rng, alphabet = random.Random(3), "aé語🎵"
    titles = ["".join(rng.choices(alphabet, k=rng.randint(4, 13))) for _ in range(70)]
    events = []
    for text in titles * 8:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        events.append(make_play(1, 0, rng.choice(["Ava", "Ava", "Bo"]), text))
    catalog = [make_song(f"S{i % 50}", "Ava", title) for i, title in enumerate(titles)]
    return write_snapshot(
        tmp_path_factory.mktemp("misspelled"), app_log=events, song_catalog=catalog
    )


@pytest.mark.parametrize("source", ["sample", "awkward", "misspelled"])
def test_fuzzy_title_matching_agrees_with_brute_force(spark, request, source):
    snapshot_dir = request.getfixturevalue(source)
    unmatched_rows = select(
        snapshot_dir,
        """SELECT artist, song, plays, list((song_id, title))
        FROM (SELECT artist, song, count(*) AS plays FROM unmatched GROUP BY ALL)
            JOIN song_catalog ON artist_name = artist
        WHERE length(song) >= 6 AND song_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL""",
    )
    expected = []
    for artist, song, plays, catalog_entries in unmatched_rows:
        candidates = (tuple(entry.values()) for entry in catalog_entries)
        distance, song_id, title = min(
            (edit_distance(song, title), song_id, title)
            for song_id, title in candidates
        )
        if distance <= 2:
            expected.append((artist, song, song_id, title, distance, plays))
    assert expected
    assert_rows(queries.match_titles_fuzzy(spark, snapshot_dir), expected)


def test_normalization_composes_accents_and_folds_case_by_context(spark, tmp_path):
    catalog = [
        make_song("S1", "Zoé", "ΟΔΟΣ"),
        make_song("S2", "Zoe", "οδος"),
        make_song("S3", " ", "x"),
        make_song("S4", "a b", "x"),
    ]
    events = [
        make_play(1, 0, "\tZOE\u0301 ", "οδος"),
        make_play(1, 0, "", "x"),
        make_play(1, 0, "a\u00a0b", "x"),
    ]
    snapshot_dir = write_snapshot(tmp_path, app_log=events, song_catalog=catalog)
    assert_rows(
        queries.match_names_normalized(spark, snapshot_dir),
        [("\tZOE\u0301 ", "οδος", "S1", 1, 1)],
    )


def test_duration_queries_match_sql_for_title_with_many_recordings(spark, tmp_path):
    rng = random.Random(4)
    catalog = [
        make_song(
            f"S{rng.randrange(900)}",
            rng.choice(["Ava", "AVA"]),
            rng.choice(["One"] * 9 + ["Two"]),
            duration=rng.randrange(-20, 900) / 10,
        )
        for _ in range(600)
    ]
    events = [
        make_play(1, 0, length=rng.randrange(-100, 2000) / 20) for _ in range(400)
    ]
    snapshot_dir = write_snapshot(tmp_path, app_log=events, song_catalog=catalog)
    for query in (
        queries.catalog_duplicate_recordings,
        queries.match_plays_by_duration,
    ):
        assert_matches_sql(query(spark, snapshot_dir), snapshot_dir, definition(query))


def test_nearby_artists_match_sql_across_cluster_densities(spark, tmp_path):
    rng = random.Random(6)
    centers = [(48.1, 11.5), (-16.5, 179.99), (89.9, 0.0), (0.0, 0.0)]
    catalog = []
    for i in range(900):
        (center_lat, center_lon), stddev = rng.choice(centers), rng.choice(
            [0, 1e-5, 1e-4, 1e-3, 0.02, 0.3, 1.5]
        )
        lat = min(rng.gauss(center_lat, stddev), 90.0)
        lon = (rng.gauss(center_lon, stddev) + 180) % 360 - 180
        catalog.append(
            make_song("S", artist_id=f"A{i}", artist_latitude=lat, artist_longitude=lon)
        )
    snapshot_dir = write_snapshot(tmp_path, song_catalog=catalog)
    assert_matches_sql(
        queries.nearby_artists(spark, snapshot_dir),
        snapshot_dir,
        definition(queries.nearby_artists),
    )
