"""Popularity reports: song charts, artist shares and catalog coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    least,
    to_date,
    trunc,
    when,
)

from playmart.functions.events import all_not_null
from playmart.functions.numbers import total
from playmart.functions.times import week_start
from playmart.operators.frames import scalar_aggregate
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_n_per_group
from playmart.session import materialize


def weekly_top_songs(facts: DataFrame, top_n: int = 40) -> DataFrame:
    """Return each week's most played songs, with their previous week's position and cumulative weeks on the chart."""
    weekly_counts = (
        facts.filter(all_not_null("start_time", "song_id"))
        .groupBy(week_start(to_date("start_time")).alias("week_start"), "song_id")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    chart = top_n_per_group(
        weekly_counts, ["week_start"], [desc("plays"), "song_id"], top_n
    )
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = datediff("week_start", lag("week_start").over(song_window)) == 7
    return chart.select(
        "week_start",
        "position",
        "song_id",
        "plays",
        "listeners",
        when(charted_last_week, lag("position").over(song_window)).alias(
            "previous_position"
        ),
        count("*").over(song_window).alias("weeks_on_chart"),
    )


def local_favorites(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top artists per listener location, with their local play share and its lift over the overall share."""
    valid_plays = facts.filter(all_not_null("location", "artist_id"))
    play_counts = materialize(
        valid_plays.groupBy("location", "artist_id").agg(count("*").alias("plays"))
    )
    by_location = play_counts.groupBy("location").agg(
        F.sum("plays").alias("local_plays")
    )
    by_artist = play_counts.groupBy("artist_id").agg(
        F.sum("plays").alias("artist_plays")
    )
    top_artists = top_n_per_group(
        play_counts, ["location"], [desc("plays"), "artist_id"], top_n
    ).join(by_location, "location")
    local_share = col("plays") / col("local_plays")
    overall_share = col("artist_plays") / scalar_aggregate(
        by_artist, F.sum("artist_plays")
    )
    return lookup_join(top_artists, by_artist, ["artist_id"]).select(
        "location",
        "position",
        "artist_id",
        "plays",
        local_share.alias("share"),
        (local_share / overall_share).alias("lift"),
    )


def monthly_artist_shares(facts: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of plays, both raw and with every listener weighted equally."""
    play_counts = materialize(
        facts.filter(all_not_null("start_time", "user_id", "artist_id"))
        .groupBy(
            trunc(to_date("start_time"), "month").alias("month_start"),
            "user_id",
            "artist_id",
        )
        .agg(count("*").alias("plays"))
    )
    listener_totals = play_counts.groupBy("month_start", "user_id").agg(
        F.sum("plays").alias("own_plays")
    )
    month_totals = listener_totals.groupBy("month_start").agg(
        F.sum("own_plays").alias("all_plays"), count("*").alias("audience")
    )
    artist_totals = (
        lookup_join(play_counts, listener_totals, ["month_start", "user_id"])
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listeners"),
            F.sum(col("plays") / col("own_plays")).alias("attention"),
        )
    )
    return lookup_join(artist_totals, month_totals, ["month_start"]).select(
        "month_start",
        "artist_id",
        "plays",
        "listeners",
        (col("plays") / col("all_plays")).alias("play_share"),
        (col("attention") / col("audience")).alias("listener_share"),
    )


def catalog_coverage(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, per release decade, the unplayed songs and the fewest songs that account for 80% of plays."""
    year = F.max(when(col("year") > 0, col("year").cast("int")))
    songs = (
        catalog.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg((year - year % 10).alias("decade"))
    )
    play_counts = facts.groupBy("song_id").agg(count("*").alias("each"))
    # Songs with equal play counts are interchangeable, so the running total needs only one row per count.
    histogram = (
        songs.join(play_counts, "song_id", "left")
        .fillna(0, "each")
        .groupBy("decade", "each")
        .agg(count("*").alias("songs"))
    )
    decade_window = Window.partitionBy("decade")
    plays = col("each") * col("songs")
    preceding_plays = F.sum(plays).over(decade_window.orderBy(desc("each"))) - plays
    # Plays still needed to reach 80%, scaled by 5 to keep the arithmetic in integers.
    shortfall = 4 * F.sum(plays).over(decade_window) - 5 * preceding_plays
    songs_needed = least("songs", expr("(shortfall + 5 * each - 1) div (5 * each)"))
    return (
        histogram.withColumn("shortfall", shortfall)
        .groupBy("decade")
        .agg(
            F.sum("songs").alias("songs"),
            total("songs", col("each") == 0).alias("never_played"),
            F.sum(plays).alias("plays"),
            total(songs_needed, col("shortfall") > 0).alias("songs_for_80_percent"),
        )
    )
