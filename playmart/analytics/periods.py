"""Play aggregates by time of day and calendar period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    hour,
    lit,
    to_date,
    trunc,
    when,
)

from playmart.functions.events import all_not_null
from playmart.functions.times import weekday

GRAINS = ["day", "month", "year"]


def plays_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count plays and listeners per level, weekday and hour, with each hour's share of its level's plays."""
    hourly_counts = (
        facts.filter(all_not_null("start_time"))
        .groupBy(
            "level",
            weekday("start_time").alias("weekday"),
            hour("start_time").alias("hour"),
        )
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    return hourly_counts.withColumn(
        "share", col("plays") / F.sum("plays").over(Window.partitionBy("level"))
    )


def calendar_rollup(facts: DataFrame) -> DataFrame:
    """Roll up plays, distinct listeners and distinct songs by day, month, year and overall, per level and in total."""
    dated_plays = facts.filter(all_not_null("start_time")).withColumn(
        "day", to_date("start_time")
    )
    listener_counts = _rollup_by_period(dated_plays, "user_id").withColumnRenamed(
        "distinct", "listeners"
    )
    song_counts = _rollup_by_period(dated_plays, "song_id").withColumnRenamed(
        "distinct", "songs"
    )
    return (
        listener_counts.unionByName(song_counts, allowMissingColumns=True)
        .groupBy("grain", "period_start", "all_levels", "level")
        .agg(*(F.max(name).alias(name) for name in ("plays", "listeners", "songs")))
    )


def _rollup_by_period(dated_plays: DataFrame, distinct_col: str) -> DataFrame:
    """Count plays and distinct `distinct_col` values for each period and level grouping.

    The facts are pre-aggregated by day so that the eight grouping sets expand far fewer rows.
    """
    daily_counts = dated_plays.groupBy("day", "level", distinct_col).count()
    with_periods = daily_counts.withColumns(
        {grain: trunc("day", grain) for grain in GRAINS[1:]}
    )
    grouping_sets = [
        [*period, *level]
        for period in (*([grain] for grain in GRAINS), [])
        for level in (["level"], [])
    ]
    grain = coalesce(*(when(grouping(name) == 0, name) for name in GRAINS), lit("all"))
    return (
        with_periods.groupingSets(grouping_sets, *GRAINS, "level")
        .agg(
            grain.alias("grain"),
            (grouping("level") == 1).alias("all_levels"),
            F.sum("count").alias("plays"),
            count_distinct(distinct_col).alias("distinct"),
        )
        .select(
            "grain",
            coalesce(*GRAINS).alias("period_start"),
            "all_levels",
            "level",
            "plays",
            "distinct",
        )
    )
