"""Identity resolution for artist ids and anonymous requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lower,
    struct,
    trim,
    when,
)

from playmart.functions.events import all_not_null
from playmart.functions.times import HOUR_MS, epoch_hour
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join

ATTRIBUTION_WINDOW_MS = HOUR_MS // 2


def cluster_artists(catalog: DataFrame) -> DataFrame:
    """Cluster artist ids that are transitively linked by shared names, compared after trimming and lowercasing."""
    records = catalog.filter(all_not_null("artist_id"))
    artist_names = records.select(
        "artist_id", lower(trim("artist_name")).alias("name")
    ).filter(col("name") != "")
    # Linking each id to the minimum id for its name yields the same components as linking every pair.
    id_ranges = artist_names.groupBy("name").agg(
        F.min("artist_id").alias("dst"), F.max("artist_id").alias("last_id")
    )
    shared_names = id_ranges.filter(col("dst") < col("last_id")).drop("last_id")
    edges = lookup_join(artist_names, shared_names, ["name"]).select(
        col("artist_id").alias("src"), "dst"
    )
    roots = connected_components(edges).toDF("artist_id", "root")
    members = (
        records.select("artist_id")
        .distinct()
        .join(roots, "artist_id", "left")
        .select("artist_id", coalesce("root", "artist_id").alias("cluster_id"))
    )
    cluster_sizes = roots.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    members_with_size = lookup_join(members, cluster_sizes, ["cluster_id"], "left")
    return members_with_size.fillna(1, "cluster_size").select(
        "artist_id", "cluster_id", "cluster_size"
    )


def attribute_anonymous_requests(events: DataFrame) -> DataFrame:
    """Attribute each anonymous request to the listener of the nearest request in its session, within 30 minutes.

    Ties go to the earlier request. Sessions are partitioned into hourly buckets, and each identified request is
    replicated to both buckets that its attribution window overlaps.
    """
    valid_events = events.filter(all_not_null("sessionid", "ts"))
    anonymous = (
        valid_events.filter(~all_not_null("userid"))
        .select("sessionid", "ts", "page")
        .distinct()
    )
    identified = (
        valid_events.filter(all_not_null("userid"))
        .groupBy("sessionid", "ts")
        .agg(F.min("userid").alias("user_id"))
    )
    hour_buckets = array(
        epoch_hour(col("ts") - ATTRIBUTION_WINDOW_MS),
        epoch_hour(col("ts") + ATTRIBUTION_WINDOW_MS),
    )
    timeline = anonymous.withColumn("hour", epoch_hour("ts")).unionByName(
        identified.withColumn("hour", explode(hour_buckets)), allowMissingColumns=True
    )
    hour_window = Window.partitionBy("sessionid", "hour")
    identified_request = when(all_not_null("user_id"), struct("ts", "user_id"))
    neighbor_cols = {
        "before": F.max(identified_request).over(hour_window.orderBy("ts")),
        "after": F.min(identified_request).over(hour_window.orderBy(desc("ts"))),
    }
    candidates = []
    for direction in neighbor_cols:
        gap = col(f"{direction}.ts") - col("ts")
        candidate = struct(
            F.abs(gap).alias("distance"),
            gap.alias("gap_ms"),
            col(f"{direction}.user_id"),
        )
        candidates.append(when(F.abs(gap) <= ATTRIBUTION_WINDOW_MS, candidate))
    return (
        timeline.withColumns(neighbor_cols)
        .filter(~all_not_null("user_id"))
        .withColumn("nearest", least(*candidates))
        .select("sessionid", "ts", "page", "nearest.user_id", "nearest.gap_ms")
    )
