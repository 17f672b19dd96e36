"""Export the fact table as a denormalized wide table for tools that do not support joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour, to_date

from playmart.functions.times import weekday
from playmart.maintenance.erasure import exclude_purged_users
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import max_per_key
from playmart.schemas import Table
from playmart.sources.warehouse import Warehouse

PLAYS_WIDE = Table(
    "plays_wide",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "title": "string",
        "artist_name": "string",
        "duration": "double",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "play_date": "date",
        "hour": "int",
        "weekday": "int",
    },
    key="songplay_id",
    day="play_date",
    by_load=False,
)


def denormalize_songplays(
    songplays: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return exactly one row per fact, enriched with the latest song metadata and with user and calendar attributes."""
    latest_songs_df = max_per_key(
        catalog, ["song_id"], ["delivered_on", "title", "artist_name", "duration"]
    )
    unique_users_df = max_per_key(
        users, ["user_id"], ["first_name", "last_name", "gender"]
    )
    facts_df = songplays.drop("session_id", "location", "user_agent")
    with_songs_df = lookup_join(
        facts_df, latest_songs_df, ["song_id"], "left", heat_from=facts_df
    )
    enriched_df = lookup_join(
        with_songs_df, unique_users_df, ["user_id"], "left", heat_from=facts_df
    )
    calendar_cols = {
        "play_date": to_date("start_time"),
        "hour": hour("start_time"),
        "weekday": weekday("start_time"),
    }
    return enriched_df.withColumns(calendar_cols).select(*PLAYS_WIDE.columns)


def export_plays(
    warehouse: Warehouse, songplays: DataFrame, users: DataFrame, catalog: DataFrame
) -> None:
    """Overwrite `plays_wide`, partitioned by `play_date`. Purged users are excluded."""
    warehouse.replace(
        PLAYS_WIDE,
        denormalize_songplays(
            exclude_purged_users(warehouse, songplays, "user_id"), users, catalog
        ),
    )
