"""Jaccard similarity between artists by shared listeners, and between listeners by shared tracks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.functions.events import TRACK_KEY, is_play, all_not_null
from playmart.operators.joins import lookup_join, generate_candidate_pairs, skew_join
from playmart.operators.numbering import with_row_number
from playmart.operators.ranking import top_n_per_group
from playmart.plans import star
from playmart.session import materialize, get_shuffle_partitions

MIN_BROAD_ARTISTS = 256


def _jaccard() -> Column:
    return (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
        "jaccard"
    )


def _join_set_sizes(pairs: DataFrame, set_sizes: DataFrame) -> DataFrame:
    """Add `size_a` and `size_b` to each pair from a (member, size) lookup table."""
    for side in ("a", "b"):
        pairs = lookup_join(pairs, set_sizes.toDF(side, f"size_{side}"), [side])
    return pairs


def similar_artists(
    events: DataFrame, catalog: DataFrame, size: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each artist's `size` most similar artists by the exact Jaccard similarity of their listener sets."""
    artist_listeners = star.join_plays_to_tracks(
        events, star.select_catalog_tracks(catalog, "artist_id").distinct()
    )
    artist_listeners = materialize(
        artist_listeners.filter(all_not_null("userid", "artist_id"))
        .select("artist_id", "userid")
        .distinct()
    )
    pairs = score_artist_pairs(artist_listeners, size, min_shared).filter(
        col("shared") >= min_shared
    )
    top_pairs = top_n_per_group(pairs, ["src"], [desc("jaccard"), "dst"], size)
    return top_pairs.selectExpr(
        "src AS artist_id", "position", "dst AS similar_id", "shared", "jaccard"
    )


def score_artist_pairs(
    artist_listeners: DataFrame, size: int, min_shared: int
) -> DataFrame:
    """Return ordered artist pairs with `shared` listener count and `jaccard`, a superset of each artist's top `size`.

    Every listener is counted, but skewed accounts do not cause a quadratic blowup. Ordinary listeners generate all
    pairs of their artists. A broad listener, with more artists than the square root of the row count (and than
    `MIN_BROAD_ARTISTS`), instead gets a posting list sorted by audience size. Each artist probes the prefix of these
    lists first, then only the entries that could still enter its top `size`.
    There are fewer broad listeners than that square root, so each artist's broad listeners fit in an array column.
    """
    broad_threshold = max(MIN_BROAD_ARTISTS, math.isqrt(artist_listeners.count()))
    artist_counts = artist_listeners.groupBy("userid").agg(count("*").alias("breadth"))
    with_artist_counts = materialize(
        lookup_join(artist_listeners, artist_counts, ["userid"])
    )
    broad_listeners = collect_list(
        when(col("breadth") > broad_threshold, struct("breadth", "userid"))
    )
    audiences = with_artist_counts.groupBy("artist_id").agg(
        count("*").alias("size"), sort_array(broad_listeners)["userid"].alias("broad")
    )
    artists = with_row_number(
        audiences.filter(col("size") >= min_shared), "number", ["size", "artist_id"]
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        """Score pairs (`a`, `b`), adding their shared broad listeners to the count of shared `ordinary` ones."""
        for side in ("a", "b"):
            artist_lookup = artists.select("number", "artist_id", "size", "broad")
            pairs = lookup_join(
                pairs,
                artist_lookup.toDF(side, f"id_{side}", f"size_{side}", f"broad_{side}"),
                [side],
            )
        with_shared = pairs.withColumn(
            "shared", col("ordinary") + F.size(array_intersect("broad_a", "broad_b"))
        )
        return with_shared.select("a", "b", "id_a", "id_b", "shared", _jaccard())

    ordinary_postings = lookup_join(
        with_artist_counts.filter(col("breadth") <= broad_threshold),
        artists.select("artist_id", "number"),
        ["artist_id"],
    )
    pair_counts = (
        generate_candidate_pairs(ordinary_postings, "userid", "number", "breadth")
        .groupBy("a", "b")
        .agg(count("*").alias("ordinary"))
    )
    qualifying_pairs = score_pairs(pair_counts).filter(col("shared") >= min_shared)
    scored_pairs = materialize(
        qualifying_pairs.selectExpr(
            "stack(2, a, b, id_a, id_b, b, a, id_b, id_a) AS (a, b, id_a, id_b)",
            "shared",
            "jaccard",
        )
    )

    def add_new_pairs(existing_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Score the candidates missing from `existing_pairs` and append them.

        Setting `ordinary` to 0 is safe: any pair that reaches `min_shared` and shares an ordinary listener is already
        in `existing_pairs`.
        """
        new_pairs = (
            candidates.select("a", "b")
            .filter("a <> b")
            .distinct()
            .join(existing_pairs, ["a", "b"], "left_anti")
        )
        return materialize(
            existing_pairs.unionByName(
                score_pairs(new_pairs.withColumn("ordinary", lit(0)))
            )
        )

    # Prefix filter: broad listeners are sorted by artist count, and two artists share at most the `left` listeners
    # that remain from their first common one onward.
    broad_postings = artists.selectExpr(
        "number",
        "artist_id",
        "size",
        "size(broad) AS n",
        "posexplode(broad) AS (place, userid)",
    )
    broad_postings = broad_postings.withColumn("left", col("n") - col("place")).filter(
        col("left") >= min_shared
    )
    if not broad_postings.isEmpty():
        probes = broad_postings.selectExpr(
            "userid", "number AS a", "size AS size_a", "left"
        )
        postings = broad_postings.selectExpr(
            "userid", "number AS b", "size AS size_b", "artist_id AS id_b"
        )
        scored_pairs = add_new_pairs(
            scored_pairs,
            lookup_join(
                probes,
                top_n_per_group(postings, ["userid"], ["b"], size + 1),
                ["userid"],
            ),
        )
        top_pairs = top_n_per_group(
            scored_pairs.filter(col("shared") >= min_shared),
            ["a"],
            [desc("jaccard"), "id_b"],
            size,
        )
        thresholds = top_pairs.filter(col("position") == size).selectExpr(
            "a", "jaccard AS bar", "id_b AS bar_id"
        )
        scored_pairs = add_new_pairs(
            scored_pairs,
            _join_candidates_within_bound(
                probes.join(thresholds, "a", "left"), postings
            ),
        )
    return scored_pairs.selectExpr("id_a AS src", "id_b AS dst", "shared", "jaccard")


def _join_candidates_within_bound(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join each probe to the postings of the same listener that could reach its Jaccard threshold, `bar`.

    The Jaccard upper bound never increases along a posting list, so whole blocks of doubling size can be pruned by
    checking only their first entry.
    """
    upper_bound = col("left") / (
        col("size_a") + greatest("size_b", "left") - col("left")
    )
    can_win_tie = (col("size_b") < col("left")) | (col("id_b") <= col("bar_id"))
    can_qualify = (
        col("bar").isNull()
        | (upper_bound > col("bar"))
        | ((upper_bound == col("bar")) & can_win_tie)
    )
    blocked_postings = postings.withColumn("stretch", floor(log2("b")))
    block_heads = blocked_postings.groupBy("userid", "stretch").agg(
        F.min(struct("size_b", "id_b")).alias("first")
    )
    candidate_blocks = lookup_join(
        probes, block_heads.select("userid", "stretch", "first.*"), ["userid"]
    ).filter(can_qualify)
    return skew_join(
        materialize(candidate_blocks.drop("size_b", "id_b")),
        blocked_postings,
        ["userid", "stretch"],
    ).filter(can_qualify)


def similar_listeners(
    events: DataFrame,
    min_jaccard: float = 0.5,
    min_tracks: int = 10,
    num_bands: int = 80,
    rows_per_band: int = 4,
) -> DataFrame:
    """Find pairs of listeners with similar track sets, such as duplicate accounts or streaming farms.

    MinHash LSH candidates are verified exactly, so there are no false positives. A pair with Jaccard similarity j is
    found with probability 1 - (1 - j ** rows_per_band) ** num_bands: 99.4% at 0.5 by default.
    Accounts with identical track sets are deduplicated first and compared once, through their lowest user id.
    """
    tracks = materialize(
        events.filter(is_play() & all_not_null("userid", *TRACK_KEY))
        .select("userid", *TRACK_KEY)
        .distinct()
    )
    members = materialize(_group_identical_listeners(tracks, min_tracks))
    representatives = members.filter(col("userid") == col("leader")).select(
        "userid", "size"
    )
    representative_tracks = lookup_join(
        tracks, representatives.select("userid"), ["userid"], "left_semi"
    )
    pairs_with_sizes = _join_set_sizes(
        minhash_candidates(representative_tracks, num_bands, rows_per_band),
        representatives,
    )
    candidates = materialize(
        pairs_with_sizes.filter(
            least("size_a", "size_b") >= min_jaccard * greatest("size_a", "size_b")
        )
    )
    candidate_tracks = skew_join(
        candidates, tracks.withColumnRenamed("userid", "a"), ["a"]
    )
    similar_pairs = (
        lookup_join(
            candidate_tracks,
            tracks.withColumnRenamed("userid", "b"),
            ["b", *TRACK_KEY],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .select("a", "b", "shared", _jaccard())
        .filter(col("jaccard") >= min_jaccard)
    )
    for side in ("a", "b"):
        similar_pairs = skew_join(
            members.selectExpr(f"leader AS {side}", f"userid AS member_{side}"),
            similar_pairs,
            [side],
        )
    cross_group_pairs = similar_pairs.select(
        least("member_a", "member_b"),
        greatest("member_a", "member_b"),
        "shared",
        "jaccard",
    )
    duplicates = members.filter(col("copies") > 1).select(
        "leader", "copies", struct("userid", "size").alias("member")
    )
    within_group_pairs = generate_candidate_pairs(
        duplicates, "leader", "member", "copies"
    ).select("a.userid", "b.userid", "a.size", lit(1.0))
    return cross_group_pairs.union(within_group_pairs).toDF(
        "user_a", "user_b", "shared", "jaccard"
    )


def _group_identical_listeners(tracks: DataFrame, min_tracks: int) -> DataFrame:
    """Group listeners with at least `min_tracks` tracks by a 128-bit fingerprint of their track set.

    Return each listener's set `size`, with the group's lowest user id (`leader`) and member count (`copies`).
    """
    hashes = [bit_xor(xxhash64(lit(seed), *TRACK_KEY)) for seed in range(2)]
    fingerprints = tracks.groupBy("userid").agg(
        count("*").alias("size"), array(*hashes).alias("fingerprint")
    )
    eligible_listeners = fingerprints.filter(col("size") >= min_tracks)
    groups = eligible_listeners.groupBy("size", "fingerprint").agg(
        F.min("userid").alias("leader"), count("*").alias("copies")
    )
    return lookup_join(eligible_listeners, groups, ["size", "fingerprint"]).drop(
        "fingerprint"
    )


def minhash_candidates(
    tracks: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Return the listener pairs that share an LSH bucket, emitting each pair only from its first shared bucket."""
    minhashes = [
        F.min(xxhash64("track", "band", lit(row))) for row in range(rows_per_band)
    ]
    buckets = materialize(
        tracks.select("userid", xxhash64(*TRACK_KEY).alias("track"))
        # Range partitioning co-locates a listener's tracks for partial aggregation but still splits skewed accounts.
        .repartitionByRange(
            get_shuffle_partitions(tracks.sparkSession), "userid", "track"
        )
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("userid", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    by_listener = lookup_join(buckets, shared_buckets, ["bucket"]).groupBy("userid")
    listener_buckets = by_listener.agg(
        sort_array(collect_list(struct("bucket", "count"))).alias("own")
    )
    postings = listener_buckets.select(
        "userid", "own", posexplode("own").alias("place", "entry")
    ).selectExpr(
        "entry.*",
        "named_struct('userid', userid, 'earlier', slice(own.bucket, 1, place)) AS member",
    )
    pairs = generate_candidate_pairs(postings, "bucket", "member", "count").filter(
        ~arrays_overlap("a.earlier", "b.earlier")
    )
    return pairs.selectExpr("a.userid AS a", "b.userid AS b")
