"""Per-user event sequence jobs: sessionization and attribution of upgrades to adverts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from playmart.functions.events import (
    ADVERT_PAGE,
    UPGRADE_DONE_PAGE,
    is_page,
    all_not_null,
)
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    exact_timestamp,
    floor_div,
    date_in_days,
    utc_date,
)
from playmart.maintenance.ledger import USER_SORTED_LAYOUT, RefreshScope, recorded
from playmart.operators.sequences import (
    RunningAggregate,
    merge_spans,
    with_running_aggregates,
)
from playmart.plans import star
from playmart.schemas import CHANGE, LOAD_ID, Layout, Table
from playmart.sources.warehouse import Warehouse, net_changes

SESSION_GAP_MS = HOUR_MS // 2
ADVERT_ATTRIBUTION_MS = HOUR_MS

SESSION_LEDGER = Table(
    "sessions_ledger",
    {"userid": "bigint", "ts": "bigint", "play_date": "date"},
    day="play_date",
    layout=USER_SORTED_LAYOUT,
)
# Partial sessions, computed independently per day and therefore split at midnight.
SESSION_PARTS = Table(
    "session_parts",
    {
        "userid": "bigint",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "plays": "bigint",
        "play_date": "date",
    },
    day="play_date",
    signed=CHANGE,
    layout=Layout(sorted_by=("userid",)),
)
LISTENING_SESSIONS = Table(
    "listening_sessions",
    {
        "user_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "plays": "bigint",
        "start_date": "date",
    },
    day="start_date",
    signed=CHANGE,
)

UPGRADE_LEDGER = Table(
    "upgrades_ledger",
    {"userid": "bigint", "ts": "bigint", "page": "string", "event_date": "date"},
    day="event_date",
    layout=USER_SORTED_LAYOUT,
)
ADVERT_UPGRADES = Table(
    "advert_upgrades",
    {
        "user_id": "bigint",
        "upgraded_at": "timestamp_ntz",
        "adverts": "bigint",
        "last_advert_at": "timestamp_ntz",
        "event_date": "date",
    },
    day="event_date",
    signed=CHANGE,
)


def cut_listening_sessions(
    warehouse: Warehouse, events: DataFrame, load_id: str
) -> None:
    """Sessionize each user's plays into `listening_sessions`, splitting on gaps longer than 30 minutes.

    The affected days are recomputed for the users in the batch. Partial sessions near midnight are then merged across
    days, since a late play can bridge two sessions of any length. Only added and retracted sessions are written.
    """
    plays_df = star.filter_plays(events).filter(all_not_null("userid"))
    with recorded(
        warehouse,
        SESSION_LEDGER,
        [SESSION_PARTS, LISTENING_SESSIONS],
        plays_df,
        load_id,
    ) as scope:
        with scope.entries(SESSION_LEDGER) as entries:
            scope.update(SESSION_PARTS, entries, _build_session_parts, scope.days)
        _merge_session_parts(scope)


def _build_session_parts(entries: DataFrame) -> DataFrame:
    # Plays in the same 30-minute bucket always share a session, so pre-aggregate to at most 48 spans per user and day.
    spans_df = entries.groupBy(
        "userid", "play_date", floor_div("ts", SESSION_GAP_MS)
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct("ts").alias("plays"),
    )
    return merge_spans(spans_df, ["userid", "play_date"], SESSION_GAP_MS)


def _merge_session_parts(scope: RefreshScope) -> None:
    padding_days, day_ranges = _find_session_day_ranges(scope)
    affected_starts = {
        first
        for first, last in day_ranges
        if not scope.days.isdisjoint(range(first, last + 1))
    }
    # A session that started just after an affected day may now be merged into an earlier one.
    start_days = scope.days | {day + 1 for day in scope.days} | affected_starts

    def build_sessions(changes_df: DataFrame) -> DataFrame:
        intraday_df = net_changes(
            SESSION_PARTS, changes_df.filter(~_is_near_midnight())
        ).drop("play_date", CHANGE)
        sessions_df = intraday_df.unionByName(
            _merge_cross_day_sessions(changes_df)
        ).select(
            col("userid").alias("user_id"),
            exact_timestamp("first_ts").alias("session_start"),
            exact_timestamp("last_ts").alias("session_end"),
            "plays",
            utc_date("first_ts").alias("start_date"),
        )
        return sessions_df.filter(date_in_days("start_date", start_days))

    with scope.entries(SESSION_PARTS, padding_days) as parts_df:
        scope.update(LISTENING_SESSIONS, parts_df, build_sessions, start_days)


def _is_near_midnight() -> Column:
    """Match partial sessions that may continue into an adjacent day. There are at most two per user and day."""
    return (pmod("first_ts", lit(DAY_MS)) < SESSION_GAP_MS) | (
        pmod("last_ts", lit(DAY_MS)) >= DAY_MS - SESSION_GAP_MS
    )


def _merge_cross_day_sessions(changes_df: DataFrame) -> DataFrame:
    return merge_spans(
        net_changes(SESSION_PARTS, changes_df.filter(_is_near_midnight())),
        ["userid"],
        SESSION_GAP_MS,
    )


def _find_session_day_ranges(scope: RefreshScope) -> tuple[int, list[tuple[int, int]]]:
    """Return the days of padding to read around the scope, and the distinct day ranges of sessions near midnight.

    The padding grows until it exceeds the longest session found, so no relevant session is truncated.
    """
    max_span_days = 1
    while True:
        merged_df = _merge_cross_day_sessions(
            scope.read(SESSION_PARTS, max_span_days + 2)
        )
        day_ranges = (
            merged_df.select(
                floor_div("first_ts", DAY_MS), floor_div("last_ts", DAY_MS)
            )
            .distinct()
            .collect()
        )
        longest_span = max((last - first for first, last in day_ranges), default=0)
        if longest_span <= max_span_days:
            return max_span_days + 2, day_ranges
        max_span_days = 2 * longest_span


def match_advert_upgrades(
    warehouse: Warehouse, events: DataFrame, load_id: str
) -> None:
    """Update `advert_upgrades` with each upgrade and the adverts in the preceding hour, regardless of arrival order.

    Each advert increments a running count and decrements it an hour later, which avoids a range join with upgrades.
    """
    relevant_df = events.filter(
        all_not_null("userid") & (is_page(ADVERT_PAGE) | is_page(UPGRADE_DONE_PAGE))
    )
    with recorded(
        warehouse, UPGRADE_LEDGER, [ADVERT_UPGRADES], relevant_df, load_id
    ) as scope:
        days = scope.days | {day + 1 for day in scope.days}
        with scope.entries(UPGRADE_LEDGER, reach=1) as entries:
            scope.update(
                ADVERT_UPGRADES, entries, lambda df: _attribute_upgrades(df, days), days
            )


def _attribute_upgrades(entries: DataFrame, upgrade_days: set[int]) -> DataFrame:
    events_df = entries.drop(LOAD_ID).distinct()

    def make_delta(offset_ms: int, change: int) -> Column:
        return struct((col("ts") + offset_ms).alias("ts"), lit(change).alias("change"))

    # Running aggregates cover only earlier rows, so shift upgrades by 1 ms to include adverts with the same timestamp.
    deltas = when(
        is_page(ADVERT_PAGE),
        array(make_delta(0, 1), make_delta(ADVERT_ATTRIBUTION_MS + 1, -1)),
    ).otherwise(array(make_delta(1, 0)))
    aggregates = {
        "adverts": RunningAggregate(F.sum, col("change")),
        "last_advert": RunningAggregate(F.max, when(col("change") == 1, col("ts"))),
    }
    upgrades_df = with_running_aggregates(
        events_df.select("userid", "event_date", inline(deltas)), ["userid"], aggregates
    ).filter((col("change") == 0) & date_in_days("event_date", upgrade_days))
    return upgrades_df.select(
        col("userid").alias("user_id"),
        exact_timestamp(col("ts") - 1).alias("upgraded_at"),
        coalesce("adverts", lit(0)).alias("adverts"),
        when(col("adverts") > 0, exact_timestamp("last_advert")).alias(
            "last_advert_at"
        ),
        "event_date",
    )
