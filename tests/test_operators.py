"""Tests for the skew-safe operators against plain Python reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from playmart.operators import graphs, joins
from playmart.operators.graphs import (
    add_reverse_edges,
    connected_components,
    detect_communities,
    page_rank,
)
from playmart.operators.numbering import with_row_number, with_surrogate_key
from playmart.operators.sequences import RunningAggregate, with_running_aggregates
from tests.support.compare import assert_rows, to_tuples
from tests.support.graphs import exact_page_rank, modularity

HOUR_MS = 3_600_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_lookup_join_matches_plain_join(spark, configure, how, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = spark.range(200).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 11 END AS key",
        "id % 50 AS value",
    )
    lookup_df = spark.range(12).selectExpr("nullif(id % 8, 5) AS key", "id AS label")
    assert_rows(
        joins.lookup_join(df, lookup_df, ["key"], how),
        to_tuples(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        joins.lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_posting_lists_split_into_blocks_yield_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_MEMBERS", 4)
    posting_lists = {"long": range(30), "short": range(2), "single": range(1)}
    postings = spark.createDataFrame(
        [(t, m, len(ms)) for t, ms in posting_lists.items() for m in ms],
        "token string, member int, n long",
    )
    expected = [
        pair for members in posting_lists.values() for pair in combinations(members, 2)
    ]
    assert_rows(
        joins.generate_candidate_pairs(postings, "token", "member", "n"), expected
    )


@pytest.mark.parametrize("tiebreak", [[], ["serial"]])
def test_running_aggregates_carry_across_time_buckets(spark, tiebreak):
    rng = random.Random(5)
    timestamps = [
        hour * HOUR_MS + offset
        for hour in (-2, -1, 0, 1, 7, 90)
        for offset in (0, 1, HOUR_MS - 1)
    ]
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice(timestamps),
            serial,
            rng.choice([None, 1, 5, -3]),
        )
        for serial in range(90)
    ]
    aggregates = {
        "before": RunningAggregate(F.sum, col("value")),
        "after": RunningAggregate(F.min, col("value"), ahead=True),
    }
    df = spark.createDataFrame(rows, "key string, ts long, serial int, value int")

    def sort_key(row):
        return row[1:3] if tiebreak else row[1]

    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0] and other[3] is not None]
        before = [r[3] for r in group if sort_key(r) < sort_key(row)]
        after = [r[3] for r in group if sort_key(r) > sort_key(row)]
        expected.append(
            (*row, sum(before) if before else None, min(after, default=None))
        )
    assert_rows(
        with_running_aggregates(df, ["key"], aggregates, tiebreak=tiebreak), expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_row_number(spark.range(500), "rank", [desc("id")])
    assert_rows(ranked_df, [(value, 500 - value) for value in range(500)])
    assert with_row_number(spark.range(0), "rank", ["id"]).count() == 0


def test_surrogate_keys_follow_seed_and_step(spark):
    keys = [
        row[0]
        for row in to_tuples(
            with_surrogate_key(spark.range(40, numPartitions=3), "key", seed=7, step=5)
        )
    ]
    assert len(set(keys)) == 40 and min(keys) == 7 and all(key % 5 == 2 for key in keys)


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in range(200, 260)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = (
        [(node, 0) for node in range(1, 150)]
        + [(node, 200) for node in [*range(201, 260), 999]]
        + [(301, 300)]
    )
    assert_rows(
        connected_components(spark.createDataFrame(edges, "src int, dst int")), expected
    )


def test_page_rank_handles_cycles_and_dangling_isolated_and_sliced_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 1)
    weights = {
        (0, 1): 3,
        (0, 2): 1,
        (1, 2): 1,
        (2, 0): 2,
        (2, 3): 5,
        (4, 0): 1,
        (5, 1): 1,
    }
    edges = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        "src long, dst long, weight long",
    )
    scores = dict(to_tuples(page_rank(spark.range(7).toDF("node"), edges)))
    expected = exact_page_rank(list(range(7)), weights)
    np.testing.assert_allclose(
        [scores[node] for node in expected], list(expected.values()), rtol=1e-3
    )


def test_community_detection_recovers_weakly_linked_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)] + [range(30, 32)]
    weights = {pair: 4 for clique in cliques for pair in combinations(clique, 2)} | {
        (0, 10): 1,
        (11, 20): 1,
    }
    edges = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()],
        "src int, dst int, weight long",
    )
    labels = {
        node: community
        for node, _, community in to_tuples(
            detect_communities(add_reverse_edges(edges))
        )
    }
    groups = defaultdict(set)
    for node, community in labels.items():
        groups[community].add(node)
    assert sorted(map(sorted, groups.values())) == [list(clique) for clique in cliques]
    assert modularity(weights, labels) > 0.6
