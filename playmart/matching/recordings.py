"""Find recordings that the catalog lists under several song ids, which fan one play out into several facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.functions.events import all_not_null
from playmart.functions.numbers import is_finite
from playmart.operators.joins import lookup_join, skew_join
from playmart.session import materialize

TOLERANCE_SECONDS = 2
# Up to this magnitude, a double still represents whole seconds exactly.
MAX_PRECISE_SECONDS = 1e15
# A difference that exceeds the tolerance by at most this much rounds down to the tolerance.
FLOAT_EPSILON = 2.0**-52
RECORDING_KEY = ["name", "title"]


def find_duplicate_recordings(catalog: DataFrame) -> DataFrame:
    """Count each song id's duplicates: ids with the same artist and title (ignoring case) and a duration within 2 s.

    `keep_song_id` is the minimum of the id and its duplicates. Ids with identical sets of versions (artist, title,
    duration) are collapsed into one group, represented by its minimum id. Most groups have a single version and are
    counted with running totals, so a common title such as "Untitled" does not cause a quadratic join. Only groups with
    several versions are compared pairwise with their neighbors, since they may match the same group more than once.
    """
    members, versions = _find_candidate_duplicates(catalog)
    match_counts = _count_simple_matches(versions.filter("is_plain")).unionByName(
        count_around_revised(versions)
    )
    totals = match_counts.groupBy(col("song_id").alias("leader")).agg(
        F.sum("others").alias("others"), F.min("least_id").alias("least_id")
    )
    duplicate_count = coalesce("others", lit(0)) + col("copies") - 1
    song_counts = lookup_join(members, totals, ["leader"], "left").select(
        "song_id",
        duplicate_count.alias("duplicates"),
        least("least_id", "leader").alias("keep_song_id"),
    )
    return song_counts.filter(col("duplicates") > 0)


def _get_min_matching_duration(duration: Column) -> Column:
    """Return the shortest duration within the tolerance of `duration`, allowing for double-precision rounding."""
    lower_bound = duration - TOLERANCE_SECONDS
    return when(
        F.abs(lower_bound) < TOLERANCE_SECONDS, lower_bound - FLOAT_EPSILON
    ).otherwise(lower_bound)


def _cell() -> Column:
    """Return the duration bucket. Durations in one bucket always match, and those two buckets apart never do."""
    return floor(
        least(greatest("duration", lit(-MAX_PRECISE_SECONDS)), lit(MAX_PRECISE_SECONDS))
        / TOLERANCE_SECONDS
    )


def _find_candidate_duplicates(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ids that share an artist and title with another id, and the versions of their group representatives.

    Each id's representative is in the `leader` column.
    """
    valid_records = catalog.filter(
        all_not_null("song_id", "artist_name", "title") & is_finite("duration")
    ).select(
        "song_id",
        lower("artist_name").alias("name"),
        lower("title").alias("title"),
        "duration",
    )
    shared_keys = (
        valid_records.groupBy(*RECORDING_KEY)
        .agg((F.min("song_id") < F.max("song_id")).alias("shared"))
        .filter("shared")
    )
    versions = materialize(
        lookup_join(
            valid_records,
            shared_keys.select(*RECORDING_KEY),
            RECORDING_KEY,
            "left_semi",
        ).distinct()
    )
    is_simple = (count("*") == 1) & (F.max(F.abs("duration")) < MAX_PRECISE_SECONDS)
    hashes = (
        bit_xor(xxhash64(lit(seed), *RECORDING_KEY, "duration")) for seed in range(2)
    )
    songs = versions.groupBy("song_id").agg(
        is_simple.alias("is_plain"), array(*hashes).alias("fingerprint")
    )
    groups = songs.groupBy("fingerprint").agg(
        F.min("song_id").alias("leader"), count("*").alias("copies")
    )
    members = materialize(
        lookup_join(songs, groups, ["fingerprint"]).drop("fingerprint")
    )
    representatives = members.filter(col("song_id") == col("leader")).drop("leader")
    return members, materialize(lookup_join(versions, representatives, ["song_id"]))


def _count_simple_matches(simple_versions: DataFrame) -> DataFrame:
    """Count matches among single-version groups using window aggregates.

    Each bucket shares a window partition with the next bucket, shifted down by the tolerance. Two durations from
    adjacent buckets match if the shifted one is at or below the other.
    """
    duration_counts = simple_versions.groupBy(*RECORDING_KEY, "duration").agg(
        F.sum("copies").alias("songs"), F.min("song_id").alias("least_id")
    )
    is_shifted = col("moved") == 1
    is_original = col("moved") == 0
    bucketed = duration_counts.withColumn(
        "moved", explode(array(lit(0), lit(1)))
    ).withColumns(
        {
            "cell": _cell() - col("moved"),
            "at": when(
                is_shifted, _get_min_matching_duration(col("duration"))
            ).otherwise(col("duration")),
        }
    )
    bucket_window = Window.partitionBy(*RECORDING_KEY, "cell")
    asc_window = bucket_window.orderBy("at")
    desc_window = bucket_window.orderBy(desc("at"))

    def aggregate_matches(agg_func, column: str) -> list[Column]:
        """Aggregate `column` over the matching durations in the same, next and previous buckets."""
        cases = [
            (is_original, is_original, bucket_window),
            (is_original, is_shifted, asc_window),
            (is_shifted, is_original, desc_window),
        ]
        return [
            when(row_filter, agg_func(when(match_filter, col(column))).over(window))
            for row_filter, match_filter, window in cases
        ]

    match_counts = (
        bucketed.select(
            *RECORDING_KEY,
            "duration",
            sum(
                coalesce(subtotal, lit(0))
                for subtotal in aggregate_matches(F.sum, "songs")
            ).alias("songs"),
            least(*aggregate_matches(F.min, "least_id")).alias("least_id"),
        )
        .groupBy(*RECORDING_KEY, "duration")
        .agg(F.sum("songs").alias("songs"), F.min("least_id").alias("least_id"))
    )
    return lookup_join(
        simple_versions, match_counts, [*RECORDING_KEY, "duration"]
    ).selectExpr("song_id", "songs - copies AS others", "least_id")


def count_around_revised(versions: DataFrame) -> DataFrame:
    """Return one row per direction for each pair of matching groups in which at least one has several versions."""
    revised = versions.filter(~col("is_plain")).select(
        *RECORDING_KEY,
        explode(sequence(_cell() - 1, _cell() + 1)).alias("cell"),
        struct("song_id", "duration", "copies").alias("revised"),
    )
    duration = col("duration")
    revised_duration = col("revised.duration")
    within_tolerance = _get_min_matching_duration(
        greatest(duration, revised_duration)
    ) <= least(duration, revised_duration)
    pairs = skew_join(
        versions.withColumn("cell", _cell()), revised, [*RECORDING_KEY, "cell"]
    ).filter(within_tolerance & (col("song_id") != col("revised.song_id")))
    symmetric_pairs_expr = "stack(2, song_id, revised.copies, revised.song_id, revised.song_id, copies, song_id)"
    return pairs.selectExpr(
        f"{symmetric_pairs_expr} AS (song_id, others, least_id)"
    ).distinct()
