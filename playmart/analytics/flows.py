"""The artist transition graph, built from consecutive plays within a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playmart.analytics.sessions import session_plays, successions
from playmart.operators.graphs import (
    detect_communities,
    page_rank,
    relabel_nodes,
    to_undirected,
)
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_row_number
from playmart.session import materialize


def artist_transitions(events: DataFrame) -> DataFrame:
    """Return directed edges from one artist (`src`) to the next (`dst`), with the transition count as `weight`."""
    transitions = successions(session_plays(events, ["artist"]), ["artist"])
    edges = transitions.groupBy(
        col("previous.artist").alias("src"), col("artist").alias("dst")
    )
    return edges.agg(count("*").alias("weight"))


def _build_indexed_graph(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each `artist` with an integer `node` id, and the edges between ids, which are cheaper to iterate over."""
    artists = with_row_number(
        session_plays(events, ["artist"]).select("artist").distinct(),
        "node",
        ["artist"],
    )
    return artists, materialize(relabel_nodes(artist_transitions(events), artists))


def artist_pagerank(events: DataFrame) -> DataFrame:
    """Compute each artist's weighted in-degree and PageRank in the transition graph."""
    artists, edges = _build_indexed_graph(events)
    in_weights = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranked = artists.join(page_rank(artists.select("node"), edges), "node").join(
        in_weights, "node", "left"
    )
    return ranked.fillna(0, "in_weight").select("artist", "in_weight", "score")


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Detect communities of artists played together, a proxy for genres, each labeled by its minimum artist name."""
    artists, edges = _build_indexed_graph(events)
    members = detect_communities(to_undirected(edges)).join(artists, "node")
    communities = members.groupBy("community").agg(
        F.min("artist").alias("name"), count("*").alias("community_size")
    )
    return lookup_join(members, communities, ["community"]).select(
        "artist", "degree", col("name").alias("community"), "community_size"
    )
