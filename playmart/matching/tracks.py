"""Match the tracks in the log to songs in the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from playmart.functions.events import TRACK_KEY, all_not_null
from playmart.functions.numbers import is_finite
from playmart.functions.text import with_normalized_text
from playmart.functions.times import truncated_div
from playmart.operators.joins import lookup_join, shuffle_join
from playmart.operators.sequences import RunningAggregate, with_running_aggregates
from playmart.plans import star
from playmart.session import materialize, get_shuffle_partitions

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1
MIN_FUZZY_LENGTH = 6
MAX_SEGMENT_TITLES = 128


def _get_valid_catalog_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    return star.select_catalog_tracks(catalog, "song_id", *columns).filter(
        all_not_null(*TRACK_KEY, "song_id")
    )


def _aggregate_candidates(catalog_tracks: DataFrame, keys: list[str]) -> DataFrame:
    return catalog_tracks.groupBy(*keys).agg(
        F.min("song_id").alias("song_id"), count_distinct("song_id").alias("candidates")
    )


def _get_unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    play_counts = (
        star.filter_plays(events)
        .filter(all_not_null(*TRACK_KEY))
        .groupBy(*TRACK_KEY)
        .agg(count("*").alias("plays"))
    )
    return play_counts.join(
        star.select_catalog_tracks(catalog).distinct(), TRACK_KEY, "left_anti"
    )


def match_by_duration(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each played (artist, song, length) to the matching song whose duration is closest to the length.

    A track's played lengths and catalog durations are unioned and sorted, so each length is compared only with the
    nearest duration on either side.
    """
    catalog_tracks = _get_valid_catalog_tracks(catalog, "duration")
    durations = (
        catalog_tracks.filter(is_finite("duration"))
        .groupBy(*TRACK_KEY, col("duration").alias("seconds"))
        .agg(F.min("song_id").alias("listed_id"))
    )
    lengths = (
        star.filter_plays(events)
        .groupBy(*TRACK_KEY, "length")
        .agg(count("*").alias("plays"))
        .withColumn("seconds", when(is_finite("length"), col("length")).otherwise(0.0))
    )
    combined = durations.unionByName(lengths, allowMissingColumns=True).withColumn(
        "is_played", all_not_null("plays")
    )
    catalog_song = when(~col("is_played"), struct("seconds", "listed_id"))
    neighbor_aggs = {
        "shorter": RunningAggregate(F.max, catalog_song),
        "longer": RunningAggregate(F.min, catalog_song, ahead=True),
    }
    with_neighbors = with_running_aggregates(
        combined,
        TRACK_KEY,
        neighbor_aggs,
        position="seconds",
        tiebreak=["is_played"],
        section=floor("seconds"),
    )

    def score_neighbor(neighbor_col: str) -> Column:
        gap = F.abs(col(f"{neighbor_col}.seconds") - col("length"))
        return when(
            gap < float("inf"),
            struct(gap.alias("gap"), col(f"{neighbor_col}.listed_id")),
        )

    nearest = with_neighbors.filter("is_played").select(
        *TRACK_KEY,
        "length",
        "plays",
        least(score_neighbor("shorter"), score_neighbor("longer"))["listed_id"].alias(
            "nearest_id"
        ),
    )
    return lookup_join(
        nearest, _aggregate_candidates(catalog_tracks, TRACK_KEY), TRACK_KEY, "left"
    ).select(
        *TRACK_KEY,
        "length",
        "plays",
        coalesce("candidates", lit(0)).alias("candidates"),
        coalesce("nearest_id", "song_id").alias("song_id"),
    )


def match_normalized(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find a song for each unmatched track that differs from the catalog only in case, whitespace or Unicode form."""
    normalized_keys = [f"plain_{name}" for name in TRACK_KEY]
    candidates = _aggregate_candidates(
        with_normalized_text(
            _get_valid_catalog_tracks(catalog),
            dict(zip(normalized_keys, TRACK_KEY, strict=True)),
        ),
        normalized_keys,
    )
    matches = with_normalized_text(
        _get_unmatched_tracks(events, catalog),
        dict(zip(normalized_keys, TRACK_KEY, strict=True)),
    ).join(candidates, normalized_keys)
    # Text normalizes to an empty string iff it is all whitespace; checking the original avoids normalizing twice.
    has_text = col("artist").rlike(r"[^ \t\r\n]") & col("song").rlike(r"[^ \t\r\n]")
    return matches.filter(has_text).select(*TRACK_KEY, "song_id", "candidates", "plays")


def _build_segment_key(text_col: str, length: Column, shift: Column) -> Column:
    """Build the blocking key for segment number `segment`, assuming `length` characters and an offset of `shift`."""
    start = truncated_div(col("segment") * length, SEGMENTS).cast("int")
    end = truncated_div((col("segment") + 1) * length, SEGMENTS).cast("int")
    return xxhash64(
        "artist", length, "segment", substring(text_col, start + shift + 1, end - start)
    )


def match_misspelled(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each unmatched track to the same artist's closest title within edit distance 2, with no false negatives."""
    tracks = materialize(
        _get_unmatched_tracks(events, catalog).filter(
            F.length("song") >= MIN_FUZZY_LENGTH
        )
    )
    titles = (
        _get_valid_catalog_tracks(catalog)
        .groupBy("artist", col("song").alias("title"))
        .agg(F.min("song_id").alias("song_id"))
    )
    return (
        find_fuzzy_candidates(tracks, materialize(titles))
        .withColumn("distance", levenshtein("song", "title", MAX_EDITS))
        .filter(col("distance") >= 0)
        .groupBy(*TRACK_KEY, "plays")
        .agg(F.min(struct("distance", "song_id", "title")).alias("best"))
        .select(*TRACK_KEY, "best.song_id", "best.title", "best.distance", "plays")
    )


def _explode_deletion_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row per `key`, a hash of the artist and `text_col` with up to MAX_EDITS characters deleted."""
    df = df.repartition(
        get_shuffle_partitions(df.sparkSession), "artist", text_col
    ).withColumn("rest", col(text_col))
    # Deleting past the end is a no-op. Positions never decrease, so each combination is generated only once.
    df = df.withColumn("place", lit(1))
    for _ in range(MAX_EDITS):
        positions = explode(
            sequence(least("place", F.length("rest") + 1), F.length("rest") + 1)
        )
        df = df.withColumn("place", positions).withColumn(
            "rest", overlay("rest", lit(""), "place", 1)
        )
    return df.withColumn("key", xxhash64("artist", "rest")).drop("rest", "place")


def find_fuzzy_candidates(tracks: DataFrame, titles: DataFrame) -> DataFrame:
    """Pair logged `tracks` with the same artist's `titles` that may be within edit distance 2.

    Two edits leave one of a string's three segments intact and only slightly shifted, so only titles that share such a
    segment are compared (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). A segment shared by many titles, such as
    the start of "Symphony No. 5", is a hot key with poor selectivity. Its tracks and titles are instead joined on
    their variants with up to two characters deleted.
    """
    probes = tracks.withColumn(
        "segment", explode(sequence(lit(0), lit(MAX_EDITS)))
    ).select(
        *tracks.columns,
        _build_segment_key("song", F.length("song"), lit(0)).alias("key"),
    )
    # Enumerate the possible length differences (title minus logged text) and the segment shifts that each allows.
    alignments = ", ".join(
        f"named_struct('growth', {length_diff}, 'segment', {segment}, 'shift', {shift})"
        for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
        for segment in range(SEGMENTS)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    )
    segments = titles.selectExpr("*", f"inline(array({alignments}))").select(
        *titles.columns,
        _build_segment_key(
            "title", F.length("title") - col("growth"), col("shift")
        ).alias("key"),
    )
    frequent_keys = (
        segments.groupBy("key").count().filter(col("count") > MAX_SEGMENT_TITLES)
    )
    hot_keys = materialize(
        frequent_keys.join(
            probes.select("key").distinct().hint("merge"), "key", "left_semi"
        ).select("key")
    )
    segment_matches = shuffle_join(
        lookup_join(probes, hot_keys, ["key"], "left_anti"),
        lookup_join(segments, hot_keys, ["key"], "left_anti"),
        ["artist", "key"],
    )
    if hot_keys.isEmpty():
        return segment_matches
    hot_tracks, hot_titles = (
        lookup_join(df, hot_keys, ["key"], "left_semi").drop("key").distinct()
        for df in (probes, segments)
    )
    return segment_matches.unionByName(
        shuffle_join(
            _explode_deletion_keys(hot_tracks, "song"),
            _explode_deletion_keys(hot_titles, "title"),
            ["artist", "key"],
        )
    )
