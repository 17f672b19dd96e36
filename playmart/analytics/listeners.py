"""Listener reports: activity, profiles, retention and subscriptions.

Window functions run over daily rows rather than raw requests, so each listener's partition is bounded by the number of
days, however active the account is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from playmart.functions.events import (
    ADVERT_PAGE,
    FREE_LEVEL,
    UPGRADE_DONE_PAGE,
    UPGRADE_OFFER_PAGE,
    is_play,
    is_page,
    all_not_null,
)
from playmart.functions.numbers import total
from playmart.functions.times import DAY_MS, HOUR_MS, utc_date, week_start
from playmart.operators.frames import scalar_aggregate
from playmart.operators.joins import lookup_join

ACTIVITY_WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}
FUNNEL_STEPS = {
    "saw_advert": ADVERT_PAGE,
    "saw_offer": UPGRADE_OFFER_PAGE,
    "upgraded": UPGRADE_DONE_PAGE,
}
FUNNEL_WINDOW_MS = 30 * DAY_MS


def _delivery_date_range() -> Column:
    """Return an aggregate expression for the array of all dates from the first to the last `log_date`."""
    return sequence(F.min("log_date"), F.max("log_date"))


def _select_play_dates(events: DataFrame) -> DataFrame:
    return events.filter(is_play() & all_not_null("userid", "ts")).select(
        "userid", utc_date("ts").alias("day")
    )


def active_listeners(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly, monthly and first-time listener counts for every day of the log.

    A listener is counted once per rolling window, on the active day whose previous active day falls outside the window.
    All windows can therefore be computed from listener counts grouped by day and gap since the previous active day.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("userid").orderBy("day"))
    )
    gap_counts = (
        _select_play_dates(events)
        .distinct()
        .withColumn("gap", gap_days)
        .groupBy(
            "day",
            least("gap", lit(max_window_days)).alias("gap"),
            col("gap").isNull().alias("is_first"),
        )
        .count()
    )
    age = col("age")
    window_aggs = (
        total("count", (age < days) & (age + col("gap") >= days)).alias(name)
        for name, days in ACTIVITY_WINDOW_DAYS.items()
    )
    active_counts = (
        gap_counts.withColumn(
            "age", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .groupBy(date_add("day", age).alias("activity_date"))
        .agg(
            *window_aggs,
            total("count", col("is_first") & (age == 0)).alias("first_time"),
        )
    )
    calendar = events.agg(_delivery_date_range().alias("days"))
    return (
        calendar.select(explode("days").alias("activity_date"))
        .join(active_counts, "activity_date", "left")
        .fillna(0)
    )


def listener_profiles(facts: DataFrame) -> DataFrame:
    """Summarize each listener's plays, distinct songs and artists, active days, longest streak and top artist."""
    valid_plays = facts.filter(all_not_null("user_id"))
    play_stats = valid_plays.groupBy("user_id").agg(
        count("*").alias("plays"),
        count_distinct("song_id").alias("songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    top_artist = F.min(
        when(all_not_null("artist_id"), struct(-col("count"), "artist_id"))
    )["artist_id"]
    artist_stats = (
        valid_plays.groupBy("user_id", "artist_id")
        .count()
        .groupBy("user_id")
        .agg(count("artist_id").alias("artists"), top_artist.alias("top_artist_id"))
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = date_sub(
        "day", row_number().over(Window.partitionBy("user_id").orderBy("day"))
    )
    activity_stats = (
        valid_plays.select("user_id", to_date("start_time").alias("day"))
        .distinct()
        .withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .agg(count("day").alias("days"))
        .groupBy("user_id")
        .agg(F.sum("days").alias("active_days"), F.max("days").alias("longest_streak"))
    )
    columns = [
        "plays",
        "songs",
        "artists",
        "first_play",
        "last_play",
        "active_days",
        "longest_streak",
        "top_artist_id",
    ]
    return (
        play_stats.join(artist_stats, "user_id")
        .join(activity_stats, "user_id")
        .select("user_id", *columns)
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention: the share of each sign-up cohort that plays music in each week from sign-up onward."""
    cohorts = (
        events.filter(all_not_null("userid", "registration"))
        .groupBy("userid")
        .agg(week_start(utc_date(F.min("registration"))).alias("cohort_week"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    active_counts = (
        _select_play_dates(events)
        .select("userid", week_start("day").alias("week"))
        .distinct()
        .join(cohorts, "userid")
        .filter(col("week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active"))
    )
    retention = col("active") / col("cohort_size")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_no", "cohort_size", "active", retention.alias("retention")
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count the listeners who reach each funnel step (advert, offer, upgrade), by week of their first free play.

    Each step must occur strictly after the previous one, and within 30 days of that first play.
    """
    valid_events = events.filter(all_not_null("userid", "ts"))
    entries = (
        valid_events.filter(is_play() & (col("level") == FREE_LEVEL))
        .groupBy("userid")
        .agg(F.min("ts").alias("entered_at"))
    )
    reached = entries.withColumn("reached_at", col("entered_at"))
    funnel = reached.withColumn("step", lit("entered"))
    for step, page in FUNNEL_STEPS.items():
        reached = (
            lookup_join(
                valid_events.filter(is_page(page)).select("userid", "ts"),
                reached,
                ["userid"],
            )
            .filter(
                (col("ts") > col("reached_at"))
                & (col("ts") <= col("entered_at") + FUNNEL_WINDOW_MS)
            )
            .groupBy("userid", "entered_at")
            .agg(F.min("ts").alias("reached_at"))
        )
        funnel = funnel.unionByName(reached.withColumn("step", lit(step)))
    hours_to_upgrade = when(
        col("step") == "upgraded", (col("reached_at") - col("entered_at")) / HOUR_MS
    )
    return funnel.groupBy(week_start(utc_date("entered_at")).alias("entry_week")).agg(
        *(
            count_if(col("step") == step).alias(step)
            for step in ["entered", *FUNNEL_STEPS]
        ),
        avg(hours_to_upgrade).alias("mean_hours_to_upgrade"),
    )


def daily_subscription_mix(events: DataFrame) -> DataFrame:
    """Count the listeners per subscription level at the end of each day of the log, with daily gains and losses."""
    valid_events = events.filter(all_not_null("userid", "ts", "level"))
    end_of_day_levels = valid_events.groupBy(
        "userid", utc_date("ts").alias("as_of_date")
    ).agg(F.max(struct("ts", "level"))["level"].alias("level"))
    with_previous_level = end_of_day_levels.withColumn(
        "left", lag("level").over(Window.partitionBy("userid").orderBy("as_of_date"))
    )
    level_changes = (
        with_previous_level.filter(~col("level").eqNullSafe(col("left")))
        .selectExpr(
            "as_of_date", "stack(2, level, 1, 0, left, 0, 1) AS (level, gained, lost)"
        )
        .filter(all_not_null("level"))
    )
    # Build a date spine so that every level has a row for every day of the log, even days without changes.
    level_dates = (
        valid_events.select("level")
        .distinct()
        .withColumn("days", scalar_aggregate(events, _delivery_date_range()))
    )
    date_spine = level_dates.select(
        "level", explode("days").alias("as_of_date"), lit(True).alias("in_log")
    )
    daily_changes = (
        level_changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of_date", "level")
        .agg(
            total("gained").alias("gained"),
            total("lost").alias("lost"),
            bool_or("in_log").alias("in_log"),
        )
    )
    running_total = F.sum(col("gained") - col("lost")).over(
        Window.partitionBy("level").orderBy("as_of_date")
    )
    return (
        daily_changes.withColumn("listeners", running_total)
        .filter("in_log")
        .select("as_of_date", "level", "listeners", "gained", "lost")
    )
