"""Intermediate results of the star schema and its reports, computed from a snapshot directory.

When a metric looks wrong, use these to find the step where rows are dropped or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from playmart.functions.events import PAID_LEVEL, TRACK_KEY, is_play
from playmart.functions.text import full_name
from playmart.functions.times import (
    SECOND_MS,
    calendar_parts,
    second_timestamp,
    truncated_div,
)
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.plans import reports, star
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES
from playmart.session import materialize, unpacking_tasks
from playmart.sources.snapshot import Snapshot


def play_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that count as plays."""
    return star.filter_plays(Snapshot(spark, data_dir).app_log)


def paid_play_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays of paid users. Requests with a null page or level are excluded."""
    return Snapshot(spark, data_dir).app_log.filter(
        is_play() & (col("level") == PAID_LEVEL)
    )


def request_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's time in epoch milliseconds and in whole seconds, the star schema's precision."""
    return Snapshot(spark, data_dir).app_log.select(
        "ts", truncated_div("ts", SECOND_MS).alias("epoch_seconds")
    )


def request_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's time in epoch milliseconds and as a UTC timestamp."""
    return Snapshot(spark, data_dir).app_log.select(
        "ts", second_timestamp("ts").alias("start_time")
    )


def play_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's start time and calendar parts, before deduplication into the time dimension."""
    start_times = play_requests(spark, data_dir).select(
        "ts", second_timestamp("ts").alias("start_time")
    )
    return start_times.withColumns(calendar_parts("start_time"))


def _count_plays_by(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    return play_calendar(spark, data_dir).groupBy(part).agg(count("*").alias("plays"))


def plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per hour of the day, in UTC."""
    return _count_plays_by(spark, data_dir, "hour")


def plays_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per day of the month."""
    return _count_plays_by(spark, data_dir, "day")


def plays_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per ISO week number."""
    return _count_plays_by(spark, data_dir, "week")


def plays_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per month of the year."""
    return _count_plays_by(spark, data_dir, "month")


def plays_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per calendar year. Timestamps from a faulty clock show up as 1970."""
    return _count_plays_by(spark, data_dir, "year")


def plays_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per day of the week, where Sunday is 0."""
    return _count_plays_by(spark, data_dir, "weekday")


def play_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct play start times, truncated to seconds."""
    return star.get_play_seconds(Snapshot(spark, data_dir).app_log)


def artist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist dimension columns of every catalog record, before deduplication."""
    return Snapshot(spark, data_dir).song_catalog.select(*star.get_artist_columns())


def matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play and matching song, before identical plays within a second are deduplicated."""
    snapshot = Snapshot(spark, data_dir)
    return star.match_plays(snapshot.app_log, snapshot.song_catalog).select(
        "userid", "ts", *TRACK_KEY, "song_id", "artist_id"
    )


def last_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each user's last request."""
    return star.get_last_request_times(Snapshot(spark, data_dir).app_log)


def plays_at_last_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that the user dimension is built from."""
    return star.get_plays_at_last_requests(Snapshot(spark, data_dir).app_log).select(
        "userid", "sessionid", "ts", *TRACK_KEY
    )


def listener_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full name that the listener report shows for each row of the user dimension."""
    users = star.build_users_dim(Snapshot(spark, data_dir).app_log)
    return users.select(
        "user_id", full_name("first_name", "last_name").alias("full_name")
    )


def facts_with_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to the user and song dimensions, giving the rows that the listener report counts."""
    snapshot = Snapshot(spark, data_dir)
    # Materialize first: Spark estimates this small table to be as large as the log, and would shuffle all the facts.
    users = materialize(
        star.build_users_dim(snapshot.app_log).select(
            "user_id", "first_name", "last_name"
        )
    )
    songs = star.songs(snapshot.song_catalog).select("song_id", "title")
    # Materialized facts make hot keys cheap to detect, so only heavily played songs are replicated for salting.
    with unpacking_tasks(snapshot.app_log):
        facts = materialize(
            star.build_snapshot_facts(snapshot).select(
                "start_time", "user_id", "song_id"
            )
        )
    # Join songs first: that join is more likely to shuffle, and this keeps the user name columns out of the shuffle.
    with_titles = lookup_join(facts, songs, ["song_id"], heat_from=facts)
    with_user_names = lookup_join(with_titles, users, ["user_id"])
    return with_user_names.select(
        "song_id", "user_id", "start_time", "first_name", "last_name", "title"
    )


def facts_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the facts to the song and artist dimensions, giving the rows that the artist report counts."""
    snapshot = Snapshot(spark, data_dir)
    songs = star.songs(snapshot.song_catalog).select("song_id", "title")
    artists = star.build_artists_dim(snapshot.song_catalog).select("artist_id", "name")
    facts = star.build_snapshot_facts(snapshot).select(
        "start_time", "song_id", "artist_id"
    )
    return lookup_join(lookup_join(facts, songs, ["song_id"]), artists, ["artist_id"])


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored user dimension's rows with a non-null id per subscription level."""
    return reports.users_by_level(Snapshot(spark, data_dir).stored_users)


def plays_by_listener_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full listener report, unsorted."""
    snapshot = Snapshot(spark, data_dir)
    users = star.build_users_dim(snapshot.app_log)
    songs = star.songs(snapshot.song_catalog)
    return reports.plays_by_listener_name(
        star.build_snapshot_facts(snapshot), users, songs
    )


def artists_most_played_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full artist report, sorted by play count descending."""
    snapshot = Snapshot(spark, data_dir)
    songs = star.songs(snapshot.song_catalog)
    artists = star.build_artists_dim(snapshot.song_catalog)
    return reports.ranked(
        reports.plays_by_artist_name(
            star.build_snapshot_facts(snapshot), songs, artists
        )
    )


def listeners_least_active_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full listener report, sorted by play count ascending."""
    return reports.ranked(plays_by_listener_name(spark, data_dir), ascending=True)


def top_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten song ids with the most fact rows."""
    play_counts = (
        star.build_snapshot_facts(Snapshot(spark, data_dir))
        .groupBy("song_id")
        .agg(count("*").alias("plays"))
    )
    return reports.ranked(play_counts).limit(reports.REPORT_ROWS)


def expected_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count of each of the seven tables after one load of the snapshot, without writing them."""
    snapshot = Snapshot(spark, data_dir)
    tables = {
        STAGING_EVENTS.name: snapshot.app_log,
        STAGING_SONGS.name: snapshot.song_catalog,
    }
    tables |= {
        table.name: star.derive_table(table, snapshot.app_log, snapshot.song_catalog)
        for table in STAR_TABLES
    }
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
