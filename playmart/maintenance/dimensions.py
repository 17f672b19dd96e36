"""Maintain dimensions with unique keys and build the SCD Type 2 history of subscription levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from playmart.functions.events import all_not_null
from playmart.functions.times import exact_timestamp
from playmart.operators.ranking import max_per_key
from playmart.operators.sequences import RunningAggregate, with_running_aggregates
from playmart.plans import star
from playmart.schemas import SONGPLAYS, SONGS, USERS, Table
from playmart.session import materialize
from playmart.sources.warehouse import Warehouse, new_load_id

# Tie-breakers for equally recent rows: columns are compared in this order and the greatest value wins.
USER_PRECEDENCE = ["level", "first_name", "last_name", "gender"]
SONG_PRECEDENCE = ["title", "artist_id", "year", "duration"]

CURRENT_SONGS = Table(
    "current_songs",
    {**SONGS.columns, "first_delivered": "date", "last_delivered": "date"},
    key="song_id",
    by_load=False,
)


def _join_old_and_new(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Full outer join on `key`, with the target row as struct `old` and the source row as `new`; either may be null."""
    old_df = target_df.select(key, struct(*target_df.columns).alias("old"))
    return old_df.join(
        source_df.select(key, struct(*target_df.columns).alias("new")), key, "full"
    )


def _get_merge_action(compare_cols: Sequence[str]) -> Column:
    """Classify a row as inserted, updated or unchanged by comparing the `old` struct with the merged columns."""
    is_changed = struct(*(col(f"old.{name}") for name in compare_cols)) != struct(
        *compare_cols
    )
    return (
        when(col("old").isNull(), "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged")
    )


def _write_merge_result(
    warehouse: Warehouse,
    table: Table,
    merged_df: DataFrame,
    compare_cols: Sequence[str],
) -> DataFrame:
    result_df = materialize(
        merged_df.select(
            *table.columns, _get_merge_action(compare_cols).alias("action")
        )
    )
    warehouse.replace(table, result_df)
    return result_df


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert the user dimension from each user's latest play, leaving exactly one row per user id.

    Returns the resulting table rows, each with its merge `action`. On failure, the existing table is unchanged.
    """
    plays_df = (
        star.filter_plays(events)
        .filter(all_not_null("userid"))
        .select("ts", *star.get_user_columns())
    )
    source_df = max_per_key(plays_df, ["user_id"], ["ts", *USER_PRECEDENCE])
    target_df = max_per_key(
        warehouse.read(USERS).filter(all_not_null("user_id")),
        ["user_id"],
        USER_PRECEDENCE,
    )
    merged_df = _join_old_and_new(target_df, source_df, "user_id").select(
        "old", coalesce("new", "old").alias("kept")
    )
    return _write_merge_result(
        warehouse, USERS, merged_df.select("old", "kept.*"), USER_PRECEDENCE
    )


def infer_missing_users(warehouse: Warehouse, load_id: str | None = None) -> None:
    """Insert placeholder rows for users in the fact table but not in `users`, so joins do not drop their plays.

    The level comes from the user's latest fact. `upsert_users` fills in the other attributes on their next play.
    """
    load_id = load_id or new_load_id()
    facts_df = warehouse.read(SONGPLAYS).filter(all_not_null("user_id"))
    existing_ids_df = (
        star.read_other_loads(warehouse, USERS, load_id).select("user_id").distinct()
    )
    missing_df = max_per_key(facts_df, ["user_id"], ["start_time", "level"]).join(
        existing_ids_df, "user_id", "left_anti"
    )
    null_cols = dict.fromkeys(["first_name", "last_name", "gender"], lit(None))
    warehouse.append(USERS, missing_df.withColumns(null_cols), load_id)


def upsert_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert catalog deliveries into `current_songs`, keeping the latest delivery regardless of merge order.

    Returns the resulting table rows, each with its merge `action`.
    """
    warehouse.create(CURRENT_SONGS)
    order_cols = ["last_delivered", *SONG_PRECEDENCE]
    songs_df = catalog.filter(all_not_null("song_id")).withColumnRenamed(
        "delivered_on", "last_delivered"
    )
    source_df = max_per_key(
        songs_df, ["song_id"], order_cols, first_delivered=F.min("last_delivered")
    )
    target_df = warehouse.read(CURRENT_SONGS).select(*source_df.columns)
    merged_df = _join_old_and_new(target_df, source_df, "song_id").select(
        "old",
        greatest("old", "new").alias("kept"),
        least("old.first_delivered", "new.first_delivered").alias("first_delivered"),
    )
    columns = [f"kept.{name}" for name in ["song_id", *order_cols]]
    return _write_merge_result(
        warehouse,
        CURRENT_SONGS,
        merged_df.select("old", "first_delivered", *columns),
        SONG_PRECEDENCE,
    )


def _get_latest_values(condition: Column, *columns: Column) -> Column:
    """Aggregate to the `columns` of the latest delivery matching `condition`, breaking ties by the smallest values."""
    return F.min(
        when(condition, struct((-unix_date("delivered_on")).alias("age"), *columns))
    )


def get_latest_coordinates() -> Column:
    """Aggregate catalog records to a struct of the latest valid `latitude` and `longitude`, or null if none exist."""
    latitude = col("artist_latitude")
    longitude = col("artist_longitude")
    is_valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    return _get_latest_values(
        is_valid, latitude.alias("latitude"), longitude.alias("longitude")
    )


def deduplicate_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist, with the name used on the most songs and the latest valid location.

    The unique key prevents fan-out in joins.
    """
    valid_df = catalog.filter(all_not_null("artist_id"))
    locations_df = valid_df.groupBy("artist_id").agg(
        _get_latest_values(
            col("artist_location") != "", col("artist_location").alias("location")
        ).alias("place"),
        get_latest_coordinates().alias("position"),
        count_distinct("song_id").alias("songs"),
    )
    names_df = (
        valid_df.filter(all_not_null("artist_name"))
        .groupBy("artist_id", "artist_name")
        .agg(count_distinct("song_id").alias("songs"))
        .groupBy("artist_id")
        .agg(
            F.min(struct(-col("songs"), "artist_name"))["artist_name"].alias("name"),
            count("*").alias("names"),
        )
    )
    return (
        locations_df.join(names_df, "artist_id", "left")
        .fillna(0, "names")
        .select(
            "artist_id",
            "name",
            "names",
            "place.location",
            "position.latitude",
            "position.longitude",
            "songs",
        )
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, with no gaps or overlaps between versions."""
    levels_df = (
        events.filter(all_not_null("userid", "ts", "level"))
        .groupBy(col("userid").alias("user_id"), "ts")
        .agg(F.max("level").alias("level"))
    )
    lagged_df = with_running_aggregates(
        levels_df,
        ["user_id"],
        {"previous": RunningAggregate(F.max, struct("ts", "level"))},
    )
    changes_df = materialize(
        lagged_df.filter(~col("level").eqNullSafe(col("previous.level"))).drop(
            "previous"
        )
    )
    running_aggs = {
        "earlier": RunningAggregate(F.sum, lit(1)),
        "next_ts": RunningAggregate(F.min, col("ts"), ahead=True),
    }
    return with_running_aggregates(changes_df, ["user_id"], running_aggs).select(
        "user_id",
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version"),
        "level",
        exact_timestamp("ts").alias("valid_from"),
        exact_timestamp("next_ts").alias("valid_to"),
        col("next_ts").isNull().alias("is_current"),
    )
