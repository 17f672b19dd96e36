"""Recommend artists that a listener has not played yet."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from playmart.analytics.flows import artist_transitions
from playmart.functions.events import is_play, all_not_null
from playmart.functions.times import midnight_millis
from playmart.operators.frames import union_all
from playmart.operators.graphs import relabel_nodes, to_undirected
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.numbering import with_row_number
from playmart.operators.ranking import top_n_per_group
from playmart.session import materialize, get_shuffle_partitions

# Added to an artist's total edge weight to down-weight the neighbors of rarely played artists.
SHRINKAGE = 5
FIXED_POINT_SCALE = 1e9
RANKS_PER_PAGE = 1_000
INITIAL_DEPTH = 512
DEPTH_GROWTH_FACTOR = 8
# Maximum number of neighbor list entries shuffled to one block of listeners.
ENTRIES_PER_BLOCK = 1 << 25


def train_neighbors(transitions: DataFrame) -> DataFrame:
    """Build the item-item model: the `affinity` of each artist (`src`) to every artist played next to it (`dst`)."""
    edges = materialize(to_undirected(transitions))
    with_traffic = skew_join(
        edges, edges.groupBy("src").agg(F.sum("weight").alias("traffic")), ["src"]
    )
    return with_traffic.select(
        "src", "dst", (col("weight") / (col("traffic") + SHRINKAGE)).alias("affinity")
    )


def recommend_artists(events: DataFrame, cutoff: date, size: int = 10) -> DataFrame:
    """Return each listener's top `size` artists among those they had not played before the cutoff.

    Candidates are scored by their affinity to the artists in the listener's history. Short lists are padded with
    popular artists, whose negative scores rank below every model score. Listeners are never cross joined with artists.
    """
    training = events.filter(
        is_play()
        & all_not_null("userid", "artist")
        & (col("ts") < midnight_millis(cutoff))
    )
    history = materialize(
        training.groupBy("userid", "artist").agg(count_distinct("ts").alias("plays"))
    )
    # From here on, the popularity rank serves as the artist key.
    artist_ranks = with_row_number(
        history.groupBy("artist").count(), "rank", [desc("count"), "artist"]
    ).select("artist", "rank")
    play_counts = materialize(
        lookup_join(history, artist_ranks, ["artist"]).drop("artist")
    )
    model = materialize(
        train_neighbors(relabel_nodes(artist_transitions(training), artist_ranks))
    )
    candidates = (
        top_candidate_score_terms(play_counts, model, size)
        .unionByName(
            _popularity_candidates(play_counts, size, artist_ranks.count()),
            allowMissingColumns=True,
        )
        .unionByName(play_counts, allowMissingColumns=True)
        .groupBy(col("userid").alias("user_id"), "rank")
        .agg(
            (F.sum("term") / FIXED_POINT_SCALE).alias("learned"),
            F.max("plays").alias("plays"),
        )
        .filter(~all_not_null("plays"))
        .select("user_id", "rank", coalesce("learned", -col("rank")).alias("score"))
    )
    top_candidates = top_n_per_group(
        candidates, ["user_id"], [desc("score"), "rank"], size
    )
    return lookup_join(top_candidates, artist_ranks, ["rank"]).select(
        "user_id", "position", "artist", "score"
    )


def _to_fixed_point(affinity_col: str) -> Column:
    """Return a score term in fixed point, so that sums are order-independent and equal scores always tie."""
    return floor(sqrt("plays") * col(affinity_col) * FIXED_POINT_SCALE)


def top_candidate_score_terms(
    play_counts: DataFrame, model: DataFrame, size: int, depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Return terms that sum to the exact score of every unplayed `rank` that could be in a listener's top `size`.

    A popular artist is a neighbor of nearly every artist, so neighbor lists are first truncated to `depth`. The next
    entry of each list gives an upper bound (the slack) on what the remainder can add. If the slack is small relative to
    the listener's top-`size` threshold, candidates within the slack of the threshold are fully scored by lookups and
    the others are safely pruned. The remaining listeners are processed again at a greater depth.
    """
    results = []
    while True:
        neighbor_lists = materialize(
            top_n_per_group(model, ["src"], [desc("affinity"), "dst"], depth + 1)
        )
        terms = top_partial_scores(play_counts, neighbor_lists, size, depth)
        grouped = terms.unionByName(play_counts, allowMissingColumns=True).groupBy(
            "userid", "rank"
        )
        partial_scores = grouped.agg(
            F.sum("term").alias("term"), F.max("plays").alias("plays")
        ).filter(~all_not_null("plays"))
        partial_scores = materialize(partial_scores.drop("plays"))

        tail_bounds = neighbor_lists.filter(col("position") > depth).selectExpr(
            "src", "affinity AS ceiling", "dst AS first_unread"
        )
        tail_bounds = materialize(tail_bounds)
        plays_with_tail = materialize(
            lookup_join(
                play_counts.withColumnRenamed("rank", "src"),
                tail_bounds.drop("first_unread"),
                ["src"],
            )
        )
        slack = plays_with_tail.groupBy("userid").agg(
            F.sum(_to_fixed_point("ceiling")).alias("slack")
        )
        thresholds = top_n_per_group(
            partial_scores, ["userid"], [desc("term")], size
        ).filter(col("position") == size)
        bounds = slack.join(
            thresholds.selectExpr("userid", "term AS bar"), "userid", "full"
        ).selectExpr(
            "userid",
            "coalesce(bar, 0) - coalesce(slack, 0) AS floor",
            "coalesce(2 * slack >= coalesce(bar, 0), false) AS open",
        )
        bounds = materialize(bounds)
        with_bounds = lookup_join(partial_scores, bounds, ["userid"], "left")
        candidates = materialize(
            with_bounds.filter("open IS NULL OR NOT open AND term >= floor").drop(
                "floor", "open"
            )
        )
        lookup_pairs = skew_join(
            plays_with_tail.drop("ceiling"),
            candidates.selectExpr("userid", "rank AS dst"),
            ["userid"],
        )
        tail_edges = lookup_join(model, tail_bounds, ["src"]).filter(
            "affinity < ceiling OR affinity = ceiling AND dst >= first_unread"
        )
        tail_matches = lookup_join(
            lookup_pairs, materialize(tail_edges.select(*model.columns)), ["src", "dst"]
        )
        results += [
            candidates,
            tail_matches.select(
                "userid",
                col("dst").alias("rank"),
                _to_fixed_point("affinity").alias("term"),
            ),
        ]

        unresolved_users = bounds.filter("open").select("userid")
        if unresolved_users.isEmpty():
            return union_all(results)
        play_counts = materialize(
            lookup_join(play_counts, unresolved_users, ["userid"], "left_semi")
        )
        depth = depth * DEPTH_GROWTH_FACTOR


def top_partial_scores(
    play_counts: DataFrame, neighbor_lists: DataFrame, size: int, depth: int
) -> DataFrame:
    """Return partial scores (`term`) per listener and top `rank`, using the first `depth` entries of each neighbor list.

    Listeners are range partitioned into blocks, and a neighbor list is shuffled once to each block that plays its
    artist. Each task sums locally and emits only the top `size` candidates and those within the slack of them. A
    listener at a block boundary, such as a very large account, may span several blocks, so all of their partial scores
    are emitted for the caller to aggregate.
    """

    def score_block(plays_table: pa.Table, lists_table: pa.Table) -> pa.Table:
        plays_table, lists_table = (
            plays_table.sort_by("userid"),
            lists_table.sort_by("src").combine_chunks(),
        )
        results = [np.empty((3, 0), np.int64)]
        if lists_table.num_rows:
            user_ids, ranks, counts = (
                plays_table[name].to_numpy() for name in ("userid", "rank", "plays")
            )
            neighbors, affinities = (
                lists_table[name].chunk(0).flatten().to_numpy()
                for name in ("dsts", "affinities")
            )
            sources = lists_table["src"].to_numpy()
            lengths = lists_table["dsts"].chunk(0).value_lengths().to_numpy()
            artists = np.union1d(neighbors, ranks)
            neighbors = np.searchsorted(artists, neighbors)
            played_idx = np.searchsorted(artists, ranks)
            list_idx = np.searchsorted(sources, ranks).clip(max=len(sources) - 1)
            starts = (np.cumsum(lengths) - lengths)[list_idx]
            has_list = sources[list_idx] == ranks
            weights = np.sqrt(counts)
            lengths = lengths[list_idx] * has_list
            slacks = (
                weights
                * lists_table["ceiling"].to_numpy()[list_idx]
                * has_list
                * FIXED_POINT_SCALE
            ).astype(np.int64)
            scores, last_position = np.zeros((2, len(artists)), np.int64)
            for user_rows in np.split(
                np.arange(len(user_ids)),
                np.flatnonzero(user_ids[1:] != user_ids[:-1]) + 1,
            ):
                user_lengths = lengths[user_rows]
                positions = np.arange(user_lengths.sum())
                entry_idx = positions + np.repeat(
                    starts[user_rows] - np.cumsum(user_lengths) + user_lengths,
                    user_lengths,
                )
                neighbor_idx = neighbors[entry_idx]
                terms = (
                    np.repeat(weights[user_rows], user_lengths)
                    * affinities[entry_idx]
                    * FIXED_POINT_SCALE
                )
                np.add.at(scores, neighbor_idx, terms.astype(np.int64))
                last_position[neighbor_idx], last_position[played_idx[user_rows]] = (
                    positions,
                    -1,
                )
                candidate_idx = neighbor_idx[last_position[neighbor_idx] == positions]
                totals, scores[neighbor_idx] = scores[candidate_idx], 0
                if (
                    len(candidate_idx) > size
                    and user_ids[0] < user_ids[user_rows[0]] < user_ids[-1]
                ):
                    order = np.argpartition(totals, -size)
                    slack = slacks[user_rows].sum()
                    threshold = totals[order[-size]]
                    selected = (
                        order[-size:]
                        if 2 * slack >= threshold and slack
                        else totals >= threshold - slack
                    )
                    candidate_idx = candidate_idx[selected]
                    totals = totals[selected]
                results.append(
                    np.stack(
                        [
                            np.full(len(candidate_idx), user_ids[user_rows[0]]),
                            artists[candidate_idx],
                            totals,
                        ]
                    )
                )
        return pa.table(
            dict(
                zip(
                    ("userid", "rank", "term"),
                    np.concatenate(results, axis=1),
                    strict=True,
                )
            )
        )

    num_partitions = max(
        get_shuffle_partitions(play_counts.sparkSession),
        math.ceil(play_counts.count() * depth / ENTRIES_PER_BLOCK),
    )
    blocks = materialize(
        play_counts.repartitionByRange(num_partitions, "userid", "rank").withColumn(
            "block", spark_partition_id()
        )
    )
    within_depth = col("position") <= depth
    packed_lists = neighbor_lists.groupBy("src").agg(
        collect_list(when(within_depth, struct("dst", "affinity"))).alias("entries"),
        F.max(when(within_depth, 0.0).otherwise(col("affinity"))).alias("ceiling"),
    )
    packed_lists = packed_lists.selectExpr(
        "src", "entries.dst AS dsts", "entries.affinity AS affinities", "ceiling"
    )
    block_lists = blocks.select(
        col("block").alias("block"), col("rank").alias("src")
    ).distinct()
    block_lists = block_lists.join(packed_lists.hint("merge"), "src")
    block_plays, block_lists = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, block_lists)
    )
    return block_plays.cogroup(block_lists).applyInArrow(
        score_block, "userid long, rank long, term long"
    )


def _popularity_candidates(
    play_counts: DataFrame, size: int, num_artists: int
) -> DataFrame:
    """Return the top ranks for each listener: their number of played artists plus `size`, so `size` are unplayed."""
    depths = play_counts.groupBy("userid").agg(
        least(count("*") + size, lit(num_artists)).alias("depth")
    )
    # Explode in two steps so that no row holds an array as long as the history of a very large account.
    pages = depths.withColumn(
        "page", explode(sequence(lit(1), "depth", lit(RANKS_PER_PAGE)))
    )
    ranks = sequence("page", least(col("page") + RANKS_PER_PAGE - 1, "depth"))
    return pages.select("userid", explode(ranks).alias("rank"))
