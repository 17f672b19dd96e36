"""Graph algorithms implemented as iterative joins and aggregations over an edge list (`src`, `dst`).

Adjacency lists are never built, so a hub connected to every node is split like any other hot key. State is
materialized to shared storage between iterations; only convergence metrics are collected to the driver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)

from playmart.functions.numbers import total
from playmart.operators.joins import broadcast_limit, lookup_join
from playmart.session import materialize

EDGES_PER_SLICE = 10_000
SCORE_ROW_BYTES = 64
CHECKPOINT_INTERVAL = 7
MOVABLE_NODE_PERCENT = 70


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge along with its reverse."""
    return edges.unionByName(edges.withColumns({"src": col("dst"), "dst": col("src")}))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with `weight` summed over the two directions."""
    return (
        add_reverse_edges(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def relabel_nodes(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using `mapping_df`, whose two columns are the old and new labels."""
    return _relabel_column(_relabel_column(edges, "src", mapping_df), "dst", mapping_df)


def _relabel_column(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, mapping_df.toDF(column, "_name"), [column])
    return joined_df.withColumn(column, col("_name")).drop("_name")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected node (`src`) to the minimum node of its component (`dst`), which has no row of its own.

    Alternates large-star and small-star steps, so the number of iterations grows only logarithmically with the
    longest path (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
    """
    oriented_edges = edges.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    links = materialize(oriented_edges.filter(col("src") != col("dst")).distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _get_min_neighbors(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.min("dst").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbor of its smaller endpoint."""
    min_neighbors_df = _get_min_neighbors(links).withColumnRenamed("src", "dst")
    return lookup_join(links, min_neighbors_df, ["dst"], "left").select(
        "src", coalesce("least", "dst").alias("dst")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to the minimum among them."""
    new_src = when(col("dst") == col("least"), col("src")).otherwise(col("dst"))
    joined_df = lookup_join(links, _get_min_neighbors(links), ["src"])
    return joined_df.select(new_src.alias("src"), col("least").alias("dst")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    node_stats_df = (
        add_reverse_edges(links)
        .groupBy("src")
        .agg(count("*").alias("links"), F.min("dst").alias("least"))
    )
    return node_stats_df.filter(
        (col("least") < col("src")) & (col("links") > 1)
    ).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s PageRank `score` over edges with a `weight`, to within a relative `tolerance`.

    Dangling nodes teleport uniformly. That only scales all scores by the same factor, so the iterations ignore it and
    scores are rescaled at each checkpoint. To avoid skew, a hub's edges are salted into slices, each with its own
    copy of the hub's score.
    """
    src_stats_df = edges.groupBy("src").agg(
        F.sum("weight").alias("outflow"),
        ceil(count("*") / EDGES_PER_SLICE).cast("int").alias("slices"),
    )
    transitions_df = materialize(
        lookup_join(edges, src_stats_df, ["src"]).select(
            col("src").alias("node"),
            pmod(F.hash("dst"), "slices").alias("slice"),
            "dst",
            (damping * col("weight") / col("outflow")).alias("share"),
        )
    )
    base_df = materialize(
        nodes.join(src_stats_df.selectExpr("src AS node", "slices"), "node", "left")
    )
    num_nodes = base_df.count()
    if num_nodes == 0:
        return base_df.select("node", lit(0.0).alias("score"))
    # A relative change can persist for about this many iterations before damping makes it decay.
    decay_iterations = math.log(num_nodes / (1 - damping)) / -math.log(damping) + 1 / (
        1 - damping
    )
    teleport_df = base_df.withColumn("score", lit(1 - damping))
    join_hint = (
        "broadcast"
        if num_nodes * SCORE_ROW_BYTES <= broadcast_limit(nodes.sparkSession)
        else "merge"
    )

    def run_iteration(scores_df: DataFrame) -> DataFrame:
        replicated_df = scores_df.selectExpr(
            "node", "score", "explode(sequence(0, slices - 1)) AS slice"
        ).hint(join_hint)
        contributions_df = transitions_df.join(
            replicated_df, ["node", "slice"]
        ).selectExpr("dst AS node", "share * score AS score")
        return (
            teleport_df.unionByName(contributions_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.sum("score").alias("score"), F.max("slices").alias("slices"))
        )

    scores_df = base_df.withColumn("score", lit(1.0))
    while True:
        for _ in range(CHECKPOINT_INTERVAL - 1):
            scores_df = run_iteration(scores_df)
        scores_df = materialize(
            run_iteration(scores_df).join(
                scores_df.selectExpr("node", "score AS before"), "node"
            )
        )
        max_change, total_mass, propagated_mass = scores_df.agg(
            F.max(F.abs(col("score") / col("before") - 1)),
            F.sum("score"),
            total(damping * col("score"), col("slices").isNotNull()),
        ).first()
        if max_change * decay_iterations <= tolerance / 2:
            return scores_df.select("node", (col("score") / total_mass).alias("score"))
        # At convergence, the mass not propagated along edges equals the mass added by teleportation.
        scores_df = scores_df.withColumn(
            "score",
            col("score") * (num_nodes * (1 - damping) / (total_mass - propagated_mass)),
        )


def detect_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return each `node` of an undirected graph with its `degree` and `community`, using the Louvain method.

    `edges` must list each edge in both directions with its `weight`. Nodes move to their best neighboring community
    until the modularity gain drops below `min_gain`; communities are then collapsed into nodes and the process repeats
    (Blondel et al., "Fast unfolding of communities in large networks", 2008).
    """
    membership_df = None
    while True:
        degrees_df = edges.groupBy("src").agg(F.sum("weight").alias("degree"))
        graph = materialize(lookup_join(edges, degrees_df, ["src"]))
        labels_df, gain = _move_nodes(graph, min_gain)
        mapping_df = labels_df.select("node", "community")
        membership_df = (
            labels_df
            if membership_df is None
            else _relabel_column(membership_df, "community", mapping_df)
        )
        if gain < min_gain:
            return membership_df.select("node", "degree", "community")
        edges = (
            relabel_nodes(graph.drop("degree"), mapping_df)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )


def _move_nodes(graph: DataFrame, min_gain: float) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities, and return the best labels and their modularity gain."""
    labels_df = materialize(
        graph.selectExpr("src AS node", "degree", "src AS community").distinct()
    )
    total_degree = labels_df.agg(F.sum("degree")).first()[0]
    if total_degree is None:
        return labels_df, 0.0
    history: list[tuple[float, DataFrame]] = []
    while len(history) < 2 or history[-1][0] - history[-2][0] >= min_gain:
        updated_df = materialize(
            _run_sweep(graph, labels_df, total_degree, len(history))
        )
        history.append((updated_df.agg(F.sum("modularity")).first()[0], labels_df))
        labels_df = updated_df.drop("modularity")
    best_modularity, labels_df = max(history, key=lambda entry: entry[0])
    return labels_df, best_modularity - history[0][0]


def _run_sweep(
    graph: DataFrame, labels_df: DataFrame, total_degree: int, sweep_index: int
) -> DataFrame:
    """Move nodes to their best community. `modularity` sums to the modularity before the move, up to a constant."""
    volumes_df = labels_df.groupBy("community").agg(F.sum("degree").alias("volume"))
    current_df = lookup_join(labels_df, volumes_df, ["community"])
    neighbors_df = lookup_join(
        graph.filter("src <> dst"),
        current_df.selectExpr("node AS dst", "community", "volume"),
        ["dst"],
    )
    candidates_df = (
        neighbors_df.selectExpr(
            "src AS node", "degree", "community", "volume", "weight", "false AS is_home"
        )
        .unionByName(current_df.selectExpr("*", "0 AS weight", "true AS is_home"))
        .groupBy("node", "degree", "community", "volume")
        .agg(F.sum("weight").alias("weight"), bool_or("is_home").alias("is_home"))
    )
    gain = expr(f"weight - degree / {total_degree} * (volume - if(is_home, degree, 0))")
    # Only some nodes may move in each sweep; if all moved at once, neighbors would keep swapping communities.
    is_allowed = expr(
        f"is_home OR pmod(xxhash64(node, {sweep_index}), 100) < {MOVABLE_NODE_PERCENT}"
    )
    return candidates_df.groupBy("node", "degree").agg(
        F.max(when(is_allowed, struct(gain, "is_home", "community")))[
            "community"
        ].alias("community"),
        (F.sum(when(col("is_home"), gain)) / total_degree).alias("modularity"),
    )
