"""Merge missing rows into the fact table without introducing duplicates."""

from collections.abc import Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, to_date, xxhash64

from playmart.functions.events import TRACK_KEY
from playmart.functions.times import date_in_days, second_timestamp
from playmart.operators.bloom import apply_bloom_filter
from playmart.operators.joins import fits_broadcast
from playmart.plans import star
from playmart.schemas import FACT_COLUMNS, SONGPLAYS, STARTED_ON
from playmart.sources.warehouse import Warehouse, collect_epoch_days, new_load_id


def merge_new_facts(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load_id: str | None = None,
    first_id: int | None = None,
) -> None:
    """Append facts from `events` that are not yet in the table. Existing rows, including duplicates, are unchanged.

    New ids start at `first_id`, which defaults to the maximum existing id plus one.
    """
    load_id = load_id or new_load_id()
    existing_df = star.read_other_loads(warehouse, SONGPLAYS, load_id)
    days = collect_epoch_days(
        star.filter_plays(events), to_date(second_timestamp("ts"))
    )
    new_df = star.build_facts(
        events,
        catalog,
        _get_candidate_duplicates(
            existing_df.filter(build_date_filter(days)), star.filter_plays(events)
        ),
    )
    first_id = first_id or star.get_next_songplay_id(warehouse, existing_df)
    warehouse.append(SONGPLAYS, star.with_songplay_ids(new_df, first_id), load_id)


def _get_candidate_duplicates(existing_df: DataFrame, plays: DataFrame) -> DataFrame:
    """Return the existing facts that may match `plays`.

    If they are too large to broadcast and outnumber the plays, a Bloom filter drops most non-matches before the shuffle.
    """
    if fits_broadcast(existing_df) or existing_df.count() <= plays.count():
        return existing_df
    play_keys_df = plays.select(
        xxhash64("userid", second_timestamp("ts")).alias("_moment")
    )
    return apply_bloom_filter(
        existing_df.withColumn("_moment", xxhash64("user_id", "start_time")),
        play_keys_df,
    ).drop("_moment")


def build_date_filter(days: Set[int]) -> Column:
    """Build a predicate for facts on `days` or with no timestamp. Parquet statistics let it skip other days' files."""
    return date_in_days(STARTED_ON, days) | col(STARTED_ON).isNull()


def deduplicate_facts(warehouse: Warehouse) -> None:
    """Remove duplicates left by repeated loads, keeping the lowest id among facts that differ only by id."""
    deduplicated_df = (
        warehouse.read(SONGPLAYS)
        .groupBy(*FACT_COLUMNS)
        .agg(F.min(SONGPLAYS.key).alias(SONGPLAYS.key))
    )
    warehouse.replace(SONGPLAYS, deduplicated_df.sortWithinPartitions("start_time"))


def find_late_catalog_facts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return facts that a daily load misses because the song's catalog record arrived after the play.

    `logged_on` is the day the play first arrived, and `added_on` is the first day the fact could be built.
    """
    tracks_df = (
        star.select_catalog_tracks(catalog, "song_id", "artist_id", "delivered_on")
        .groupBy(*TRACK_KEY, "song_id", "artist_id")
        .agg(F.min("delivered_on").alias("delivered_on"))
    )
    return (
        star.join_plays_to_tracks(events, tracks_df)
        .groupBy(*star.get_fact_columns())
        .agg(
            F.min("log_date").alias("logged_on"),
            F.min(greatest("log_date", "delivered_on")).alias("added_on"),
        )
        .filter(col("added_on") > col("logged_on"))
    )
