"""Approximate aggregations using fixed-size mergeable sketches, where exact results would need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    explode,
    expr,
    format_string,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    year,
)

from playmart.functions.events import PAID_LEVEL, TRACK_KEY, is_play, all_not_null
from playmart.functions.times import utc_date, week_start
from playmart.schemas import Table
from playmart.sources.warehouse import Warehouse

# 2 ** 14 HyperLogLog registers: at most 8 KiB per sketch, and a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# A frequent-items sketch with m counters over N items has a count error below COUNTER_ERROR_FACTOR * N / m.
COUNTER_ERROR_FACTOR = 3.5
NUM_MERGE_TASKS = 256

ARTIST_DAYS = Table(
    "artist_days",
    {"play_date": "date", "artist": "string", "audience": "binary"},
    day="play_date",
)


def write_daily_artist_sketches(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> None:
    """Append one HLL sketch of listeners per artist and day. Sketches of late or duplicate deliveries merge safely."""
    warehouse.create(ARTIST_DAYS)
    daily_sketches = (
        events.filter(is_play() & all_not_null("artist", "userid", "ts"))
        .groupBy(utc_date("ts").alias("play_date"), "artist")
        .agg(hll_sketch_agg("userid", HLL_PRECISION_BITS).alias("audience"))
    )
    warehouse.append(ARTIST_DAYS, daily_sketches, load_id)


def estimate_artist_reach(warehouse: Warehouse) -> DataFrame:
    """Return each artist's active days and estimated listeners per month and overall, using only stored sketches."""
    month = format_string("%04d-%02d", year("play_date"), F.month("play_date"))
    monthly_sketches = (
        warehouse.read(ARTIST_DAYS)
        .groupBy("artist", month.alias("month"))
        .agg(
            bit_or(expr("shiftleft(1L, day(play_date))")).alias("day_bits"),
            hll_union_agg("audience").alias("audience"),
        )
    )
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("artist", "period")
        .agg(
            F.sum(bit_count("day_bits")).alias("active_days"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
        )
    )


def session_length_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of session length, by session start week and paid status."""
    sessions = (
        events.filter(all_not_null("userid", "sessionid", "ts"))
        .groupBy("userid", "sessionid")
        .agg(
            week_start(utc_date(F.min("ts"))).alias("week_start"),
            bool_or(col("level").eqNullSafe(PAID_LEVEL)).alias("is_paid"),
            (F.max("ts") - F.min("ts")).alias("duration"),
        )
    )
    quantiles = percentile_approx(
        "duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sessions.groupBy("week_start", "is_paid").agg(
        count("*").alias("sessions"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitter_songs(
    events: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find the tracks with at least `min_share` of all plays, with a count error of at most `max_error` of all plays.

    Tracks up to 2 * `max_error` below `min_share` may also be returned. Each task keeps a fixed number of counters, so
    the long tail of tracks is never shuffled. Sketches are merged in two stages, so no single task receives them all.
    """
    num_counters = math.ceil(2 * COUNTER_ERROR_FACTOR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    merged_sketch = (
        events.filter(is_play() & all_not_null(*TRACK_KEY))
        .select(
            to_json(struct(*TRACK_KEY)).alias("track"),
            (spark_partition_id() % NUM_MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(track, {num_counters})").alias("counters"),
            count("*").alias("plays"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregate would fail combining zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(counters, {num_counters})").alias("counters"),
            F.sum("plays").alias("plays"),
        )
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(counters, {top_k}))", "plays AS total_plays"
        )
        .filter(col("count") >= (min_share - max_error) * col("total_plays"))
        .withColumn("track", from_json("item", "artist string, song string"))
        .selectExpr("track.*", "count AS plays", "total_plays")
    )
