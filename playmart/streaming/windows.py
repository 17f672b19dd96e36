"""Tumbling and sliding window aggregations. Each micro-batch recomputes only its own users and applies the deltas."""

from collections.abc import Set

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from playmart.functions.events import all_not_null
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    exact_timestamp,
    floor_div,
    is_valid_epoch_millis,
    epoch_hour,
    hour_timestamp,
    utc_date,
)
from playmart.maintenance.ledger import USER_SORTED_LAYOUT, RefreshScope, recorded
from playmart.operators.bloom import approx_semi_join
from playmart.operators.ranking import top_n_per_group
from playmart.plans import star
from playmart.schemas import CHANGE, Table
from playmart.session import stored
from playmart.sources.warehouse import Warehouse

ALLOWED_DAYS_LATE = 2
SLIDE_MS = 6 * HOUR_MS
SLIDES_PER_WINDOW = 4
TRENDING_TOP_N = 10

PLAY_SCHEMA = {
    "userid": "bigint",
    "sessionid": "bigint",
    "ts": "bigint",
    "artist": "string",
    "song": "string",
    "level": "string",
}
DELIVERED_PLAY_SCHEMA = {**PLAY_SCHEMA, "log_date": "date", "play_date": "date"}

HOURLY_LEDGER = Table(
    "hourly_plays_ledger",
    DELIVERED_PLAY_SCHEMA,
    day="play_date",
    layout=USER_SORTED_LAYOUT,
)
LATE_PLAYS = Table("late_plays", DELIVERED_PLAY_SCHEMA, day="play_date", signed=CHANGE)
# This table and `trending_artists` have only a few dozen rows per day at any scale, so partitions are overwritten.
HOURLY_PLAYS = Table(
    "hourly_plays",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "listeners": "bigint",
        "late_plays": "bigint",
        "play_date": "date",
    },
    day="play_date",
    by_load=False,
)

TRENDING_LEDGER = Table(
    "trending_ledger",
    {"ts": "bigint", "artist": "string", "userid": "bigint", "play_date": "date"},
    day="play_date",
    layout=USER_SORTED_LAYOUT,
)
# Listener counts per artist and window, from which `trending_artists` selects the top N.
AUDIENCES = Table(
    "trending_audiences",
    {
        "window_start": "timestamp_ntz",
        "artist": "string",
        "listeners": "bigint",
        "start_date": "date",
    },
    day="start_date",
    signed="listeners",
)
TRENDING = Table(
    "trending_artists",
    {
        "window_start": "timestamp_ntz",
        "position": "int",
        "artist": "string",
        "listeners": "bigint",
        "start_date": "date",
    },
    day="start_date",
    by_load=False,
)


def count_hourly_plays(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Update `hourly_plays` with distinct play and listener counts per hour and level.

    Plays that first arrive more than two days after their event date are counted separately and stored in `late_plays`.
    """
    summaries = [HOURLY_PLAYS, LATE_PLAYS]
    plays_df = star.filter_plays(events)
    with recorded(
        warehouse, HOURLY_LEDGER, summaries, plays_df, load_id, per=[epoch_hour("ts")]
    ) as scope:
        summarize_hours(scope)


def summarize_hours(scope: RefreshScope, clearing: Set[int] = frozenset()) -> None:
    with scope.entries(HOURLY_LEDGER) as entries:
        counts_df = scope.totals(
            HOURLY_PLAYS,
            entries,
            _aggregate_hourly_plays,
            ["plays", "listeners", "late_plays"],
        )
        scope.warehouse.replace_days(HOURLY_PLAYS, counts_df, clearing)
        # Every late play has a late ledger entry. These are rare, so deduplicate only entries with their (userid, ts).
        key_hash = xxhash64("userid", "ts")
        with stored(
            entries.filter(_is_late()).select(key_hash.alias("moment")).distinct()
        ) as late_keys_df:
            candidates_df = approx_semi_join(entries, key_hash, late_keys_df)
            scope.update(
                LATE_PLAYS,
                candidates_df,
                lambda df: _deduplicate_plays(df).filter(_is_late()),
                scope.days,
            )


def _deduplicate_plays(entries: DataFrame) -> DataFrame:
    return entries.groupBy("play_date", *PLAY_SCHEMA).agg(
        F.min("log_date").alias("log_date")
    )


def _is_late() -> Column:
    return datediff("log_date", "play_date") > ALLOWED_DAYS_LATE


def _aggregate_hourly_plays(entries: DataFrame) -> DataFrame:
    hour_start = hour_timestamp(epoch_hour("ts")).alias("hour_start")
    is_late = _is_late()
    return (
        _deduplicate_plays(entries)
        .groupBy("play_date", hour_start, "level")
        .agg(
            count_if(~is_late).alias("plays"),
            count_distinct(when(~is_late, col("userid"))).alias("listeners"),
            count_if(is_late).alias("late_plays"),
        )
    )


def rank_trending_artists(
    warehouse: Warehouse, events: DataFrame, load_id: str
) -> None:
    """Update `trending_artists` with the top 10 artists by listener count per 24-hour window, sliding every 6 hours."""
    slide_start = floor_div("ts", SLIDE_MS) * SLIDE_MS
    valid_df = star.filter_plays(events).filter(all_not_null("userid", "artist", "ts"))
    listeners_df = valid_df.select(
        slide_start.alias("ts"), "artist", "userid"
    ).distinct()
    with recorded(
        warehouse,
        TRENDING_LEDGER,
        [AUDIENCES, TRENDING],
        listeners_df,
        load_id,
        per=["artist"],
    ) as scope:
        summarize_trends(scope)


def summarize_trends(scope: RefreshScope, clearing: Set[int] = frozenset()) -> None:
    # A play's windows start on its own day or the day before, and can include plays from the day after they start.
    warehouse = scope.warehouse
    start_days = scope.days | {day - 1 for day in scope.days}

    def count_listeners(entries: DataFrame) -> DataFrame:
        window_starts = sequence(
            col("ts") - (SLIDES_PER_WINDOW - 1) * SLIDE_MS, "ts", lit(SLIDE_MS)
        )
        return (
            entries.select(explode(window_starts).alias("start"), "artist", "userid")
            .filter(
                floor_div("start", DAY_MS).isin(sorted(start_days))
                & is_valid_epoch_millis("start")
            )
            .groupBy(
                exact_timestamp("start").alias("window_start"),
                utc_date("start").alias("start_date"),
                "artist",
            )
            .agg(count_distinct("userid").alias("listeners"))
        )

    warehouse.create(AUDIENCES)
    with scope.entries(TRENDING_LEDGER, reach=1) as entries:
        scope.update(AUDIENCES, entries, count_listeners, start_days)
    candidates_df = scope.contenders(AUDIENCES, TRENDING, start_days)
    top_artists_df = top_n_per_group(
        candidates_df, ["window_start"], [desc("listeners"), "artist"], TRENDING_TOP_N
    )
    warehouse.replace_days(TRENDING, top_artists_df, clearing)
