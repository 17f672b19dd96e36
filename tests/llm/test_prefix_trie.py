"""Compare the prefix trie with a dict-based reference implementation. All chat turns are synthetic."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import size, split

from playmart.llm.list_ranking import rank_list
from playmart.llm.prefix_trie import (
    PrefixTrie,
    build_trie,
    fingerprint_duplicate_groups,
)
from tests.llm.plain import trie_nodes
from tests.support.compare import assert_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
LINKS_SCHEMA = "id long, next long"


def describe_trie(trie: PrefixTrie) -> DataFrame:
    return trie.nodes.join(
        fingerprint_duplicate_groups(trie.endings), "node", "left"
    ).selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(ends_sha256, sha2('', 256))",
    )


def to_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def test_ranks_shuffled_list_over_multiple_rounds(spark):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 3_000)
    links_df = spark.createDataFrame(
        sorted(pairwise([*ids, None]), key=lambda link: link[0]), LINKS_SCHEMA
    )
    assert_rows(
        rank_list(links_df, group_size=400),
        [(node_id, rank) for rank, node_id in enumerate(ids)],
    )


def test_rank_list_raises_on_cycle(spark):
    with pytest.raises(Exception, match="cycle"):
        rank_list(spark.createDataFrame([(1, 2), (2, 1), (3, None)], LINKS_SCHEMA))


def test_trie_handles_high_fanout_skewed_prefix_and_long_conversations(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    rng = random.Random(2)
    turns = [(role, text) for role in ("user", "bot") for text in ("hi", "é😀", "")]
    conversations = {
        conv_id: rng.choices(turns, k=rng.randrange(7)) for conv_id in range(-50, 600)
    }
    conversations |= {i * 10**9: [("user", "same")] * 2 for i in range(1, 400)}
    conversations |= {
        700: [("user", "on")] * 9_000,
        701: [("user", "on")] * 5_000 + [("bot", "off")],
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_trie(
        spark.createDataFrame(to_turn_rows(conversations), TURNS_SCHEMA),
        conv_ids_df,
        group_size=500,
    )
    assert_rows(describe_trie(trie), trie_nodes(conversations))

    nodes = trie.nodes.orderBy("enter").collect()
    assert sorted(
        position for node in nodes for position in (node.enter, node.exit)
    ) == list(range(2 * len(nodes)))
    assert all(
        (curr.enter < prev.exit) == (curr.depth == prev.depth + 1)
        for prev, curr in pairwise(nodes)
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, -(2**63), "", ""),
        (2, 2**63 - 1, "user", long_text),
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "a", "bc"),
        (5, 0, "a", "bc"),
        (None, 0, "lost", "row"),
    ]
    rows += [
        (6, 1, "user", "tie"),
        (6, 1, "user", "TIE"),
        (7, 1, "user", "TIE"),
        (7, 1, "user", "tie"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS depth", "2 AS node", "3 AS size", "4 AS high"
    )
    long_turns = [("", ""), ("user", long_text)]
    tied_turns = [("user", "tie"), ("user", "TIE")]
    expected = {
        1: long_turns,
        2: long_turns,
        3: [("ab", "c")],
        4: [("a", "bc")],
        5: [("a", "bc")] * 2,
        6: tied_turns,
        7: tied_turns,
    }
    assert_rows(describe_trie(build_trie(turns_df)), trie_nodes(expected))


def test_saved_tokens_uses_custom_size_expression(spark):
    turns_df = spark.createDataFrame(
        [(conv_id, 0, "user", "three short words") for conv_id in range(3)],
        TURNS_SCHEMA,
    )
    trie = build_trie(turns_df, size=size(split("text", " ")))
    assert_rows(trie.nodes.select("depth", "saved_tokens"), [(0, 6), (1, 6)])


@pytest.mark.parametrize("ids", [[], [4, 9]], ids=["no conversations", "no turns"])
def test_empty_turns_produce_at_most_root_node(spark, ids):
    conv_ids_df = spark.createDataFrame([(conv_id,) for conv_id in ids], "conv_id long")
    trie = build_trie(spark.createDataFrame([], TURNS_SCHEMA), conv_ids_df)
    assert_rows(describe_trie(trie), trie_nodes({conv_id: [] for conv_id in ids}))
