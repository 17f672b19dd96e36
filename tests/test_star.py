"""Tests for the star schema and its reports: hand-written cases and invariants that must hold for any input."""

from datetime import datetime

import pytest
from pyspark import TaskContext

from playmart.plans import queries, star
from playmart.plans.etl import get_row_counts
from playmart.schemas import SONGPLAYS, STAR_TABLES, TIME, USERS
from playmart.sources.queries import rekeyed_songplays
from playmart.sources.snapshot import Snapshot
from tests.support.compare import assert_rows, to_tuples, select
from tests.support.snapshots import make_df, make_play, make_song

# Four days after the base date is Tuesday, 31 December 2024, which falls in ISO week 1 of 2025.
NEW_YEARS_EVE_OFFSET_MS = 4 * 86_400_000

CATALOG = [
    make_song("SO1", "Alpha", "One", duration=200.5),
    make_song("SO1", "Alpha", "One", duration=200.5),
    make_song("SO2", "Alpha", "One", duration=310.0),
    make_song("SO3", "Beta", "Two", artist_id="AR2"),
    make_song("SO4", "Beta feat. X", "Three", artist_id="AR2"),
]
ANN = {"firstname": "Ann", "lastname": "Lee"}
EVENTS = [
    # Two plays within the same second, each matching two songs.
    make_play(1, 100, "Alpha", "One", **ANN),
    make_play(1, 900, "Alpha", "One", **ANN),
    make_play(1, 60_000, "Beta", "Two", level="paid", **ANN),
    # The latest event for user 2 is not a play.
    make_play(2, 120_000, "Beta", "Two", firstname="Bo", lastname="Ray"),
    make_play(2, 180_000, None, None, page="Home", firstname="Bo", lastname="Ray"),
    # The artist name differs in case, and the timestamp equals that of one of user 1's earlier plays.
    make_play(3, 900, "beta", "Two", level="paid", firstname="Eve", lastname="Orr"),
    make_play(None, NEW_YEARS_EVE_OFFSET_MS, "Beta", "Two"),
    make_play(4, 240_000, "Beta", "Two", firstname="Cy"),
    make_play(5, None, None, None, firstname="Di", lastname="Fox"),
    make_play(6, 300_000, "Beta", "Two", **ANN),
]


@pytest.fixture(scope="module")
def staged(spark):
    return make_df(spark, "app_log", EVENTS), make_df(spark, "song_catalog", CATALOG)


def test_timestamps_truncate_toward_zero_and_support_dates_after_2038(spark):
    events_df = make_df(
        spark,
        "app_log",
        [
            {"page": "NextSong", "ts": ts}
            for ts in (-1_500, -999, 999, 4_102_444_800_999)
        ],
    )
    expected = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
        datetime(2100, 1, 1),
    ]
    assert_rows(
        star.get_play_seconds(events_df), [(timestamp,) for timestamp in expected]
    )


def test_second_append_assigns_higher_ids_and_keeps_existing_rows(warehouse, staged):
    warehouse.create(SONGPLAYS)
    star.append_table(warehouse, SONGPLAYS, *staged)
    first_batch = set(to_tuples(warehouse.read(SONGPLAYS)))
    star.append_table(warehouse, SONGPLAYS, *staged)
    second_batch = set(to_tuples(warehouse.read(SONGPLAYS))) - first_batch
    assert len({row[0] for row in first_batch | second_batch}) == 14
    assert 1 <= min(row[0] for row in first_batch) and max(
        row[0] for row in first_batch
    ) < min(row[0] for row in second_batch)


def test_refresh_overwrites_existing_rows_and_is_idempotent(warehouse, staged):
    events_df, catalog_df = staged
    warehouse.create(*STAR_TABLES)
    star.append_star(warehouse, events_df.unionByName(events_df), catalog_df)
    for _ in range(2):
        star.refresh_star(
            warehouse,
            events_df.filter("userid = 1"),
            catalog_df.filter("song_id = 'SO1'"),
        )
        assert_rows(
            get_row_counts(warehouse, STAR_TABLES),
            [(table.name, 2 if table == TIME else 1) for table in STAR_TABLES],
        )


def test_facts_have_unique_positive_ids(spark, snapshot):
    facts = to_tuples(queries.fact_songplays(spark, snapshot))
    assert_rows([row[1:] for row in facts], select(snapshot, "SELECT * FROM facts"))
    assert (
        len({row[0] for row in facts}) == len(facts)
        and min(row[0] for row in facts) >= 1
    )


def test_ids_are_unique_across_partitions(spark, awkward):
    facts_df = star.build_snapshot_facts(Snapshot(spark, awkward)).repartition(7)
    ids = [row[0] for row in to_tuples(star.with_songplay_ids(facts_df, first_id=50))]
    assert len(set(ids)) == facts_df.count() and min(ids) == 50


def test_facts_are_written_exactly_once_when_tasks_fail_midway_and_retry(
    spark, warehouse, awkward
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 5)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch.slice(5)

    facts_df = star.build_snapshot_facts(Snapshot(spark, awkward)).repartition(3)
    keyed_df = star.with_songplay_ids(facts_df)
    warehouse.create(SONGPLAYS)
    warehouse.append(
        SONGPLAYS, keyed_df.mapInArrow(fail_first_attempt, keyed_df.schema)
    )
    stored_rows = to_tuples(warehouse.read(SONGPLAYS))
    assert_rows([row[1:] for row in stored_rows], to_tuples(facts_df))
    assert len({row[0] for row in stored_rows}) == len(stored_rows)


def test_rekeyed_facts_are_deduplicated_with_ids_above_previous_max(spark, awkward):
    facts = to_tuples(rekeyed_songplays(spark, awkward))
    assert_rows(
        [row[1:] for row in facts],
        select(
            awkward, "SELECT DISTINCT * EXCLUDE (songplay_id) FROM stored_songplays"
        ),
    )
    [(max_id,)] = select(awkward, "SELECT max(songplay_id) FROM stored_songplays")
    assert (
        len({row[0] for row in facts}) == len(facts)
        and min(row[0] for row in facts) > max_id
    )


def test_duplicate_input_rows_only_affect_user_dimension(spark, awkward):
    data = Snapshot(spark, awkward)
    events_df = data.app_log
    catalog_df = data.song_catalog
    duplicated_dfs = [
        df.unionByName(df).repartition(5) for df in (events_df, catalog_df)
    ]
    for table in STAR_TABLES:
        baseline, actual = (
            to_tuples(star.derive_table(table, *dfs).drop(SONGPLAYS.key))
            for dfs in ((events_df, catalog_df), duplicated_dfs)
        )
        assert_rows(actual, baseline * (2 if table == USERS else 1))
