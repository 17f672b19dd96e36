"""Service load and health reports: concurrent streams and client error rates.

Streams are split at hour boundaries and aggregated to per-millisecond deltas before any running total is computed.
Window partitions are therefore bounded by the number of milliseconds in an hour, regardless of traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    struct,
    when,
)

from playmart.functions.events import is_play, all_not_null
from playmart.functions.text import user_agent_platform, user_agent_product
from playmart.functions.times import (
    SECOND_MS,
    exact_timestamp,
    hour_timestamp,
    utc_date,
)
from playmart.operators.sequences import split_by_hour

MAX_STREAM_SECONDS = 86_400
FIRST_ERROR_STATUS = 400


def _split_stream_intervals(events: DataFrame) -> DataFrame:
    """Split distinct plays of valid length, floored to seconds, into hourly segments; `begins` flags the first one."""
    streams = (
        events.filter(
            is_play()
            & all_not_null("ts")
            & col("length").between(1, MAX_STREAM_SECONDS)
        )
        .select("userid", "sessionid", "ts", "length")
        .distinct()
        .withColumn("end_ts", col("ts") + floor("length") * SECOND_MS)
    )
    return split_by_hour(streams).withColumn(
        "begins", (col("piece_start") == col("ts")).cast("bigint")
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute, per hour, the streams started, the peak concurrency and the time that peak was first reached."""
    deltas = (
        _split_stream_intervals(events)
        .selectExpr(
            "hour",
            "stack(2, piece_start, 1, begins, piece_end, -1, 0L) AS (at, change, begins)",
        )
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"), F.sum("begins").alias("begins"))
    )
    return (
        deltas.withColumn(
            "running", F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
        )
        .groupBy("hour")
        .agg(
            F.sum("begins").alias("started"),
            F.max(struct("running", (-col("at")).alias("early"))).alias("top"),
        )
        .select(
            hour_timestamp("hour").alias("hour_start"),
            "started",
            col("top.running").alias("peak"),
            exact_timestamp(-col("top.early")).alias("peak_at"),
        )
    )


def overlapping_streams(events: DataFrame) -> DataFrame:
    """Find accounts that start a stream while another of their sessions is playing, a sign of account sharing.

    A stream overlaps if at least two of the account's sessions, including its own, are active when it starts.
    """
    segments = (
        _split_stream_intervals(events.filter(all_not_null("userid", "sessionid")))
        .groupBy("userid", "sessionid", "hour", "piece_start")
        .agg(F.max("piece_end").alias("piece_end"), F.sum("begins").alias("begins"))
    )
    session_window = Window.partitionBy("userid", "sessionid", "hour").orderBy(
        "piece_start"
    )
    max_previous_end = F.max("piece_end").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Trim the part of each segment covered by earlier segments of its session, so a session is never counted twice.
    trimmed_segments = segments.withColumn(
        "added_from", least(greatest("piece_start", max_previous_end), "piece_end")
    )
    deltas = (
        trimmed_segments.selectExpr(
            "userid",
            "hour",
            "stack(3, piece_start, 0, begins, added_from, 1, 0L, piece_end, -1, 0L) AS (at, change, begins)",
        )
        .groupBy("userid", "hour", "at")
        .agg(F.sum("change").alias("change"), F.sum("begins").alias("begins"))
    )
    active_sessions = F.sum("change").over(
        Window.partitionBy("userid", "hour").orderBy("at")
    )
    is_overlap = (col("begins") > 0) & (col("busy") > 1)
    return (
        deltas.withColumn("busy", active_sessions)
        .groupBy(col("userid").alias("user_id"))
        .agg(
            F.sum("begins").alias("streams"),
            F.sum(when(is_overlap, col("begins"))).alias("overlapping"),
            count_distinct(when(is_overlap, utc_date("at"))).alias("overlap_days"),
            exact_timestamp(F.min(when(is_overlap, col("at")))).alias("first_overlap"),
        )
        .filter(all_not_null("overlapping"))
    )


def client_error_rates(events: DataFrame) -> DataFrame:
    """Compute distinct requests, errors, error rate and affected listeners per client product and platform."""
    is_error = col("status") >= FIRST_ERROR_STATUS
    # Pre-aggregate by raw user agent so that each is parsed once per affected listener rather than once per request.
    user_agent_counts = (
        events.select("userid", "sessionid", "ts", "page", "status", "useragent")
        .distinct()
        .groupBy("useragent", when(is_error, col("userid")).alias("affected"))
        .agg(count("*").alias("requests"), count_if(is_error).alias("errors"))
    )
    client_cols = [
        user_agent_product("useragent").alias("product"),
        user_agent_platform("useragent").alias("platform"),
    ]
    return user_agent_counts.groupBy(*client_cols).agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        (F.sum("errors") / F.sum("requests")).alias("error_rate"),
        count_distinct("affected").alias("affected_listeners"),
    )
