"""Profile the staged data and reconcile it with the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    min_by,
    octet_length,
    to_date,
    when,
)

from playmart.functions.events import TRACK_KEY, all_not_null
from playmart.functions.numbers import total
from playmart.functions.times import utc_date
from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.joins import lookup_join
from playmart.plans import star
from playmart.schemas import STAGING_EVENTS, Table


def profile_columns(df: DataFrame, table: Table, label: str) -> DataFrame:
    """Profile each declared column in one scan: nulls, exact cardinality and, for strings, byte length vs. limit."""
    # Adding zero normalizes -0.0 to 0.0, which would otherwise be cast to a distinct string.
    cast_exprs = [
        f"CAST(`{name}`{' + 0D' if dtype == 'double' else ''} AS string) AS `{name}`"
        for name, dtype in table.columns.items()
    ]
    value_counts = (
        df.selectExpr(*cast_exprs)
        .unpivot([], list(table.columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
    )
    length_counts = value_counts.groupBy(
        "column_name", octet_length("value").alias("bytes")
    ).agg(F.sum("copies").alias("copies"), count("value").alias("variants"))
    widths = [(name, table.width(name)) for name in table.columns]
    widths_df = create_literal_df(
        df.sparkSession, {"column_name": "string", "width": "int"}, widths
    )
    is_text = col("width").isNotNull()
    byte_length = col("bytes")
    return (
        widths_df.join(length_counts, "column_name", "left")
        .groupBy(lit(label).alias("table_name"), "column_name", "width")
        .agg(
            total("copies").alias("row_count"),
            total("copies", byte_length.isNull()).alias("null_count"),
            total("variants").alias("distinct_count"),
            when(is_text, total("copies", byte_length == 0)).alias("empty_count"),
            when(is_text, F.max(byte_length)).alias("max_bytes"),
            when(is_text, total("copies", byte_length > col("width"))).alias(
                "over_width"
            ),
        )
        .drop("width")
    )


def measure_delivery_lateness(events: DataFrame) -> DataFrame:
    """Return, per delivery, row counts by lateness and the number of earlier days affected and rows redelivered."""
    event_columns = list(STAGING_EVENTS.columns)
    delay_days = datediff("log_date", utc_date("ts"))
    lateness = events.groupBy("log_date").agg(
        count("*").alias("delivered"),
        count_if(delay_days <= 0).alias("on_time"),
        count_if(delay_days == 1).alias("late_1_day"),
        count_if(delay_days.between(2, 7)).alias("late_2_to_7_days"),
        count_if(delay_days > 7).alias("late_over_7_days"),
        count_if(delay_days.isNull()).alias("no_time"),
        count_distinct(when(delay_days > 0, delay_days)).alias("days_reopened"),
    )
    first_sent = (
        events.groupBy(*event_columns, "log_date")
        .agg(count("*").alias("copies"))
        .groupBy(*event_columns)
        .agg(
            F.min("log_date").alias("log_date"),
            min_by("copies", "log_date").alias("copies"),
        )
        .groupBy("log_date")
        .agg(F.sum("copies").alias("first_sent"))
    )
    redelivered = col("delivered") - coalesce("first_sent", lit(0))
    return (
        lateness.join(first_sent, "log_date", "left")
        .withColumn("sent_before", redelivered)
        .drop("first_sent")
    )


def count_missing_requests(events: DataFrame) -> DataFrame:
    """Count missing requests per session start date, detected as gaps in each session's zero-based sequence numbers.

    Requests missing from the end of a session leave no gap, so the counts are lower bounds.
    """
    sessions = (
        events.filter(all_not_null("sessionid") & (col("iteminsession") >= 0))
        .groupBy("sessionid")
        .agg(
            utc_date(F.min("ts")).alias("start_date"),
            count_distinct("iteminsession").alias("received"),
            (F.max("iteminsession").cast("bigint") + 1).alias("numbered"),
        )
    )
    missing_count = col("numbered") - col("received")
    return sessions.groupBy("start_date").agg(
        count("*").alias("sessions"),
        count_if(missing_count > 0).alias("incomplete_sessions"),
        F.sum("received").alias("received"),
        F.sum(missing_count).alias("lost"),
        (F.sum(missing_count) / F.sum("numbered")).alias("loss_rate"),
    )


def _flag_known_artists(tracks: DataFrame, catalog: DataFrame) -> DataFrame:
    known_artists = catalog.select(
        col("artist_name").alias("artist"), lit(True).alias("artist_known")
    ).distinct()
    return lookup_join(tracks, known_artists, ["artist"], "left").fillna(
        False, "artist_known"
    )


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the played tracks missing from the catalog, whose plays are silently dropped from the fact table."""
    play_counts = (
        star.filter_plays(events)
        .groupBy(*TRACK_KEY)
        .agg(
            count("*").alias("plays"),
            count_distinct("userid").alias("listeners"),
            F.min("log_date").alias("first_log_date"),
            F.max("log_date").alias("last_log_date"),
        )
    )
    return _flag_known_artists(
        play_counts.join(
            star.select_catalog_tracks(catalog).distinct(), TRACK_KEY, "left_anti"
        ),
        catalog,
    )


def reconcile_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return daily play counts by catalog match status, alongside the resulting fact row count."""
    play_counts = (
        star.filter_plays(events)
        .groupBy(utc_date("ts").alias("play_date"), *TRACK_KEY)
        .agg(count("*").alias("plays"))
    )
    catalog_counts = (
        star.select_catalog_tracks(catalog, "song_id", "artist_id")
        .distinct()
        .groupBy(*TRACK_KEY)
        .count()
    )
    match_status = (
        when(~all_not_null(*TRACK_KEY), "missing_text")
        .when(~col("artist_known"), "unknown_artist")
        .when(col("count").isNull(), "unknown_title")
        .when(col("count") == 1, "matched_once")
        .otherwise("matched_many")
    )
    statuses = [
        "missing_text",
        "unknown_artist",
        "unknown_title",
        "matched_once",
        "matched_many",
    ]
    enriched_plays = _flag_known_artists(
        play_counts.join(catalog_counts, TRACK_KEY, "left"), catalog
    )
    fact_dates = star.build_facts(events, catalog).select(
        to_date("start_time").alias("play_date")
    )
    # Union instead of join, so that plays and facts with no timestamp are grouped together under the null date.
    counts = union_all(
        [
            enriched_plays.select(
                "play_date", match_status.alias("kind"), col("plays").alias("amount")
            ),
            fact_dates.withColumns({"kind": lit("facts"), "amount": lit(1)}),
        ]
    )
    return (
        counts.groupBy("play_date")
        .agg(
            total("amount", col("kind") != "facts").alias("plays"),
            *(
                total("amount", col("kind") == kind).alias(kind)
                for kind in [*statuses, "facts"]
            ),
        )
        .filter(col("plays") > 0)
    )
