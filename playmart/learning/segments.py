"""Segment listeners by their time-of-day listening patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, pmod, sqrt

from playmart.functions.events import is_play, all_not_null
from playmart.functions.times import HOUR_MS, floor_div
from playmart.operators.joins import lookup_join
from playmart.session import materialize

BLOCK_HOURS = 3
BLOCKS_PER_DAY = 24 // BLOCK_HOURS


def build_time_of_day_profiles(events: DataFrame, min_plays: int) -> DataFrame:
    """Return each listener's distinct `plays` and `profile`, their share of plays in each three-hour UTC block."""
    block = pmod(floor_div("ts", BLOCK_HOURS * HOUR_MS), lit(BLOCKS_PER_DAY))
    shares = array(
        *(
            count_if(col("block") == index) / count("*")
            for index in range(BLOCKS_PER_DAY)
        )
    )
    return (
        events.filter(is_play() & all_not_null("userid", "ts"))
        .select(col("userid").alias("user_id"), "ts")
        .distinct()
        .withColumn("block", block)
        .groupBy("user_id")
        .agg(count("*").alias("plays"), shares.alias("profile"))
        .filter(col("plays") >= min_plays)
    )


def listener_segments(
    events: DataFrame, num_segments: int = 5, min_plays: int = 10, seed: int = 1
) -> DataFrame:
    """Return each listener's k-means `segment` and the Euclidean `distance` from their profile to its centroid."""
    profiles = materialize(build_time_of_day_profiles(events, min_plays)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.select(
            "user_id", "plays", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    # The block solver fails when there are fewer distinct profiles than segments.
    model = KMeans(
        k=num_segments, predictionCol="segment", solver="row", maxIter=100, seed=seed
    ).fit(profiles)
    assignments = model.transform(profiles).drop("features")
    centroids = assignments.groupBy("segment").agg(
        array(*(avg(col("profile")[i]) for i in range(BLOCKS_PER_DAY))).alias("mean")
    )
    squared_distance = sum(
        (col("profile")[i] - col("mean")[i]) ** 2 for i in range(BLOCKS_PER_DAY)
    )
    with_distance = lookup_join(assignments, centroids, ["segment"]).withColumn(
        "distance", sqrt(squared_distance)
    )
    return with_distance.select("user_id", "plays", "segment", "distance")
