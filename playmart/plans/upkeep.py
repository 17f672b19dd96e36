"""Incrementally sync the stored star schema with staging, at a cost proportional to the changes in staging.

Staging changes in two ways. New loads are detected by their missing completion marker. Deletes first record the
affected days and songs as dirty. Each update step only inserts missing rows or deletes orphaned ones, and markers and
dirty tables are finalized last, so an update is idempotent and can be rerun after an interruption at any point.
"""

from collections.abc import Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, xxhash64

from playmart.functions.events import TRACK_KEY
from playmart.functions.times import (
    is_valid_epoch_millis,
    millis_in_padded_days,
    date_in_days,
    second_timestamp,
)
from playmart.maintenance import archive, facts, report_totals
from playmart.maintenance.deletion import delete_keys, filter_by_keys
from playmart.operators.bloom import anti_join, semi_join
from playmart.operators.frames import union_all
from playmart.operators.joins import get_distinct_new_rows
from playmart.plans import star
from playmart.schemas import (
    ARTISTS,
    FACT_COLUMNS,
    LOAD_ID,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import materialize, stored
from playmart.sources.warehouse import (
    COMPACTED,
    Warehouse,
    collect_epoch_days,
    new_load_id,
)

# Incremental state for `users`: each user's last request time, and the plays logged at any of those times.
LAST_REQUESTS = Table("last_requests", {"userid": "bigint", "ts": "bigint"})
USER_PLAYS = Table("user_plays", {**USERS.columns, "ts": "bigint"})
# The days and songs affected by deletes from staging since the last update.
DIRTY_DAYS = Table("doubted_days", {"day": "date"})
DIRTY_SONGS = Table("doubted_songs", {"song": "bigint"})
# The event columns needed to build a fact row.
PLAY_COLUMNS = (
    "page",
    *TRACK_KEY,
    "ts",
    "userid",
    "sessionid",
    "level",
    *star.CLIENT_COLUMNS,
)
APPLIED_PREFIX = "absorbed."
USERS_PREFIX = "users."


def update_star(warehouse: Warehouse) -> None:
    """Bring the five star tables up to date with staging. Facts that are still valid keep their ids.

    A late-arriving song backfills facts for its earlier plays, and `users` can lose rows. If staging has not changed
    since the last update, no data is read or written.
    """
    warehouse.create(*WAREHOUSE_TABLES)
    new_loads = [
        get_unmarked_loads(warehouse, table, APPLIED_PREFIX) for table in STAGING_TABLES
    ]
    event_loads, song_loads = new_loads
    has_event_deletes = warehouse.exists(DIRTY_DAYS)
    has_song_deletes = warehouse.exists(DIRTY_SONGS)
    if not (event_loads or song_loads or has_event_deletes or has_song_deletes):
        return
    update_id = new_load_id()
    if event_loads or song_loads:
        merge_facts(warehouse, event_loads, song_loads, update_id)
    if song_loads:
        _append_song_and_artist_dims(
            warehouse, warehouse.read_loads(STAGING_SONGS, song_loads), update_id
        )
    if event_loads:
        _append_time_dim(
            warehouse, warehouse.read_loads(STAGING_EVENTS, event_loads), update_id
        )
    if has_event_deletes or has_song_deletes:
        _delete_orphaned_rows(warehouse, has_event_deletes, has_song_deletes)
    if event_loads or has_event_deletes:
        _update_users(warehouse, event_loads, update_id, afresh=has_event_deletes)

    for table, loads in zip(STAGING_TABLES, new_loads, strict=True):
        for load in loads:
            warehouse.mark_finished(table, APPLIED_PREFIX + load)
    warehouse.drop(DIRTY_DAYS, DIRTY_SONGS)
    warehouse.mark_finished(STAGING_EVENTS, USERS_PREFIX + update_id)


def record_pending_deletes(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Mark the rows' days or songs as dirty. Call before deleting from staging so the next update cascades the delete."""
    if archive.has_archived_rows(warehouse):
        raise archive.ArchivedRowsError
    if table == STAGING_EVENTS:
        dirty_table = DIRTY_DAYS
        dirty_key = to_date(second_timestamp("ts"))
    else:
        dirty_table = DIRTY_SONGS
        dirty_key = _song_key_hash()
    warehouse.create(dirty_table)
    warehouse.append(
        dirty_table, df.select(dirty_key).distinct().toDF(*dirty_table.columns)
    )


def is_load_applied(warehouse: Warehouse, load_id: str) -> bool:
    """Return whether an update has applied the load, in which case its star rows are no longer stored separately."""
    return any(
        APPLIED_PREFIX + load_id in warehouse.finished_loads(table)
        for table in STAGING_TABLES
    )


def get_unmarked_loads(warehouse: Warehouse, table: Table, prefix: str) -> set[str]:
    markers = set(warehouse.finished_loads(table))
    return {load for load in warehouse.loads(table) if prefix + load not in markers}


def merge_facts(
    warehouse: Warehouse, event_loads: Set[str], song_loads: Set[str], load_id: str
) -> None:
    """Merge the given loads into the fact table. Earlier plays are read only if a song is new to the catalog."""
    events, catalog = (
        warehouse.read(table, bookkeeping=True) for table in STAGING_TABLES
    )
    is_new_song, is_new_event = (
        col(LOAD_ID).isin(sorted(loads)) for loads in (song_loads, event_loads)
    )
    plays, old_plays = (
        star.filter_plays(events.filter(cond)).select(*PLAY_COLUMNS)
        for cond in (is_new_event, ~is_new_event)
    )
    if song_loads and warehouse.loads(STAGING_EVENTS) - event_loads:
        incoming_tracks, existing_tracks = (
            star.select_catalog_tracks(catalog.filter(cond), "song_id", "artist_id")
            for cond in (is_new_song, ~is_new_song)
        )
        new_tracks = materialize(
            get_distinct_new_rows(incoming_tracks, existing_tracks)
            .select(*TRACK_KEY)
            .distinct()
        )
        if not new_tracks.isEmpty():
            plays = plays.unionByName(materialize(semi_join(old_plays, new_tracks)))
    facts.merge_new_facts(warehouse, plays, catalog, load_id)


def _append_song_and_artist_dims(
    warehouse: Warehouse, catalog: DataFrame, load_id: str
) -> None:
    for table, dim_df in (
        (SONGS, star.songs(catalog)),
        (ARTISTS, star.build_artists_dim(catalog)),
    ):
        warehouse.append(
            table, get_distinct_new_rows(dim_df, warehouse.read(table)), load_id
        )


def _append_time_dim(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    days = collect_epoch_days(
        star.filter_plays(events), to_date(second_timestamp("ts"))
    )
    warehouse.append(
        TIME,
        get_distinct_new_rows(
            star.build_time_dim(events), _read_time_dim_for_days(warehouse, days)
        ),
        load_id,
    )


def _read_time_dim_for_days(warehouse: Warehouse, days: Set[int]) -> DataFrame:
    time_dim = warehouse.read(TIME).withColumn("date", to_date("start_time"))
    return time_dim.filter(date_in_days("date", days) | col("date").isNull()).drop(
        "date"
    )


def _song_key_hash() -> Column:
    """Hash the song id so that null ids match too. A collision only causes extra facts to be rechecked."""
    return xxhash64("song_id")


def _delete_orphaned_rows(
    warehouse: Warehouse, has_event_deletes: bool, has_song_deletes: bool
) -> None:
    """Recompute the dirty part of the star schema and delete its stored rows that are missing from the result."""
    events, catalog = map(warehouse.read, STAGING_TABLES)
    songplays = warehouse.read(SONGPLAYS, bookkeeping=True)
    dirty_dfs = []
    expected_dfs = []
    if has_event_deletes:
        days = collect_epoch_days(warehouse.read(DIRTY_DAYS), "day")
        remaining = events.filter(
            millis_in_padded_days("ts", days)
            | col("ts").isNull()
            | ~is_valid_epoch_millis()
        )
        dirty_dfs.append(songplays.filter(facts.build_date_filter(days)))
        expected_dfs.append(star.build_facts(remaining, catalog))
        _delete_unmatched_rows(
            warehouse,
            TIME,
            _read_time_dim_for_days(warehouse, days),
            star.build_time_dim(remaining),
        )
    if has_song_deletes:
        dirty_songs = warehouse.read(DIRTY_SONGS)
        dirty_dfs.append(filter_by_keys(songplays, _song_key_hash(), dirty_songs))
        expected_dfs.append(
            star.build_facts(
                events,
                materialize(filter_by_keys(catalog, _song_key_hash(), dirty_songs)),
            )
        )
        _delete_unmatched_rows(
            warehouse, SONGS, warehouse.read(SONGS), star.songs(catalog)
        )
        _delete_unmatched_rows(
            warehouse, ARTISTS, warehouse.read(ARTISTS), star.build_artists_dim(catalog)
        )

    fact_struct = struct(*FACT_COLUMNS).alias("fact")
    dirty_facts = union_all(dirty_dfs).select(SONGPLAYS.key, LOAD_ID, fact_struct)
    # Duplicates only occur when both a fact's day and its song are dirty.
    dirty_facts = dirty_facts.distinct() if len(dirty_dfs) > 1 else dirty_facts
    with (
        stored(union_all(expected_dfs).select(fact_struct)) as expected_facts,
        stored(
            anti_join(dirty_facts, expected_facts).select(
                SONGPLAYS.key, LOAD_ID, "fact.*"
            )
        ) as orphaned_facts,
        report_totals.removing_facts(warehouse, orphaned_facts),
    ):
        star.reserve_songplay_ids(warehouse, orphaned_facts)
        delete_keys(
            warehouse,
            SONGPLAYS,
            col(SONGPLAYS.key),
            orphaned_facts.select(SONGPLAYS.key),
        )


def _delete_unmatched_rows(
    warehouse: Warehouse, table: Table, dirty_df: DataFrame, expected_df: DataFrame
) -> None:
    row_struct = struct(*table.columns)
    with stored(
        get_distinct_new_rows(dirty_df, expected_df).select(row_struct.alias("row"))
    ) as unmatched_df:
        delete_keys(warehouse, table, row_struct, unmatched_df)


def _update_users(
    warehouse: Warehouse, event_loads: Set[str], update_id: str, afresh: bool
) -> None:
    """Update `users` incrementally if the saved state is complete and staging only had appends; otherwise rebuild it.

    Earlier plays are searched only for timestamps that just became a user's latest, and only within their range.
    """
    warehouse.create(LAST_REQUESTS, USER_PLAYS)
    markers = set(warehouse.finished_loads(STAGING_EVENTS))
    state_loads = {
        load
        for load in warehouse.loads(LAST_REQUESTS)
        if USERS_PREFIX + load in markers
    }
    earlier_loads = warehouse.loads(STAGING_EVENTS) - event_loads
    # A compacted load may contain rows that the state already includes under another load id.
    if (
        afresh
        or not state_loads
        or any(load.startswith(COMPACTED) for load in event_loads)
    ):
        state_loads, event_loads, earlier_loads = (
            set(),
            event_loads | earlier_loads,
            set(),
        )
    events = warehouse.read_loads(STAGING_EVENTS, event_loads)
    prev_requests = warehouse.read_loads(LAST_REQUESTS, state_loads).drop(LOAD_ID)
    prev_plays = warehouse.read_loads(USER_PLAYS, state_loads).drop(LOAD_ID)

    requests = prev_requests.unionByName(events.select("userid", "ts"))
    warehouse.append(LAST_REQUESTS, star.get_last_request_times(requests), update_id)
    latest_times = warehouse.read_loads(LAST_REQUESTS, {update_id}).select("ts")
    plays = star.filter_plays(events)
    matched_dfs = [
        semi_join(
            plays.select(*star.get_user_columns(), "ts").unionByName(prev_plays),
            latest_times,
        )
    ]
    if earlier_loads:
        new_times = materialize(
            get_distinct_new_rows(latest_times.dropna(), prev_requests)
        )
        min_ts, max_ts = new_times.agg(F.min("ts"), F.max("ts")).first()
        earlier_events = warehouse.read_loads(STAGING_EVENTS, earlier_loads).filter(
            col("ts").between(min_ts, max_ts)
        )
        matched_dfs.append(
            semi_join(
                star.filter_plays(earlier_events).select(
                    *star.get_user_columns(), "ts"
                ),
                new_times,
            )
        )
    warehouse.append(USER_PLAYS, union_all(matched_dfs), update_id)
    warehouse.replace(USERS, warehouse.read_loads(USER_PLAYS, {update_id}))
    for table in (LAST_REQUESTS, USER_PLAYS):
        warehouse.remove_loads(table, warehouse.loads(table) - {update_id})
