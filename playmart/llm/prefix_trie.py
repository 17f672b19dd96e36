"""Build a prefix trie of conversation turns and compute the training tokens saved by prefix sharing.

Subtree sums are computed with an Euler tour. Each node has an entry arc and an exit arc, and an arc's successor depends
only on the node's first child, next sibling or parent. After list ranking, a subtree is the range between a node's two
arcs, so its sum is the difference of two prefix sums. This avoids traversing the trie level by level.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lpad,
    struct,
    unhex,
    xxhash64,
)

from playmart.functions.times import truncated_div
from playmart.llm.list_ranking import ELEMENTS_PER_GROUP, rank_list
from playmart.llm.words import to_list_array, find_run_starts
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_row_number, with_row_number_per_key
from playmart.operators.sequences import RunningAggregate, with_running_aggregates
from playmart.session import materialize

# A node is identified by two independent 64-bit hashes of its turns.
HASH_COLUMNS = ("high", "low")
SECTION_ROWS = 4096
DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in `nodes` per distinct prefix. `endings` maps each conversation to its last `node`.

    Each node has a `depth`, the minimum id among its conversations as `conv_id`, the same for its parent as
    `parent_conv_id`, and the counts `n_convs` and `n_children`. `n_leaves` and `saved_tokens` are summed over its
    subtree, including the node itself; each node saves the size of its last turn times `n_convs - 1`. `enter` and
    `exit` are the Euler tour positions of its arcs, so sorting by `enter` gives depth-first order, and a node is a
    descendant of another if and only if its interval is nested within the other's.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    group_size: int = ELEMENTS_PER_GROUP,
) -> PrefixTrie:
    """Build the trie of `turns` (`conv_id`, `turn`, `role`, `text`). `conversations` may list ids without turns.

    A turn's `size` defaults to the length of its full text in code points. Turns are ordered by `turn`, nulls first,
    with ties broken deterministically by content. Duplicate rows count as separate turns. A null role or text is
    treated as an empty string, and rows with a null `conv_id` are dropped. If there are no conversations, the trie is
    empty and has no root.
    """
    visits = _build_node_visits(
        turns, conversations, length("text") if size is None else size
    )
    deepest_visit = F.max(struct("depth", "node"))
    endings = visits.groupBy("conv_id").agg(deepest_visit["node"].alias("node"))
    tree = _build_euler_tour(visits)
    nodes = tree.join(_compute_subtree_sums(tree, group_size), "id").select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "enter",
        "exit",
    )
    return PrefixTrie(nodes, endings)


def _build_node_visits(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Return one row per conversation and `node` on its path, including the root.

    A node's hash is the XOR of the hashes of its (depth, turn) pairs. This is a running aggregate, so even a single
    very long conversation is hashed in parallel across tasks.
    """
    normalized = turns.withColumns(
        {name: coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")}
    )
    hashed = normalized.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("long"),
        "turn",
        coalesce(size.cast("long"), lit(0)).alias("size"),
        *(
            xxhash64(lit(hash_col), "role", "text").alias(hash_col)
            for hash_col in HASH_COLUMNS
        ),
    )
    numbered = with_row_number_per_key(
        materialize(hashed), "depth", ["conv_id"], ["turn", *HASH_COLUMNS]
    )
    turn_hashes = {hash_col: xxhash64("depth", hash_col) for hash_col in HASH_COLUMNS}
    aggregates = {
        f"{hash_col}_before": RunningAggregate(bit_xor, turn_hashes[hash_col])
        for hash_col in HASH_COLUMNS
    }
    scanned = with_running_aggregates(
        numbered,
        ["conv_id"],
        aggregates,
        position="depth",
        section=truncated_div("depth", SECTION_ROWS),
    )
    parent_hashes = {
        hash_col: coalesce(f"{hash_col}_before", lit(0)) for hash_col in HASH_COLUMNS
    }
    node_key = _to_binary_key(
        parent_hashes[hash_col].bitwiseXOR(turn_hashes[hash_col])
        for hash_col in HASH_COLUMNS
    )
    turn_visits = scanned.select(
        "conv_id",
        "depth",
        "size",
        node_key.alias("node"),
        _to_binary_key(parent_hashes.values()).alias("parent"),
    )

    conv_ids = numbered.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(col("conv_id").cast("long")).dropna()
        )
    root_key = _to_binary_key(lit(0) for _ in HASH_COLUMNS)
    root_visits = conv_ids.distinct().select(
        "conv_id", lit(0).alias("depth"), lit(0).alias("size"), root_key.alias("node")
    )
    return materialize(turn_visits.unionByName(root_visits, allowMissingColumns=True))


def _to_binary_key(hash_cols: Iterable[Column]) -> Column:
    return unhex(concat(*(lpad(F.hex(hash_col), 16, "0") for hash_col in hash_cols)))


def _build_euler_tour(visits: DataFrame) -> DataFrame:
    """Assign each node an `id`, consecutive among siblings, and compute the successors of its entry and exit arcs.

    Node i has entry arc 2i and exit arc 2i + 1.
    """
    nodes = visits.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.min("size").alias("size"),
    )
    nodes = with_row_number(nodes, "id", ["parent", "conv_id"])
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        F.min("id").alias("first_child"), count("*").alias("n_children")
    )
    nodes = materialize(nodes.join(child_stats, "node", "left").fillna(0, "n_children"))
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent",
        "id AS parent_id",
        "conv_id AS parent_conv_id",
        "first_child + n_children - 1 AS last_sibling",
    )
    with_parent = lookup_join(
        nodes, parents, ["parent"], "left", spread_by=["id"], heat_from=nodes
    )
    return materialize(
        with_parent.selectExpr(
            *(
                "id",
                "node",
                "conv_id",
                "depth",
                "parent_conv_id",
                "n_convs",
                "n_children",
            ),
            "(n_convs - 1) * size AS saving",
            "coalesce(2 * first_child, 2 * id + 1) AS after_enter",
            "if(id < last_sibling, 2 * id + 2, 2 * parent_id + 1) AS after_exit",
        )
    )


def _compute_subtree_sums(tree: DataFrame, group_size: int) -> DataFrame:
    """Compute each node's subtree sums and its `enter` and `exit` positions in the Euler tour.

    Arcs are grouped by `conv_id` for list ranking: nodes with the same minimum conversation id lie on one path, so
    their arcs are mostly consecutive.
    """
    arcs = tree.selectExpr(
        "conv_id",
        "depth",
        "stack(2, 2 * id, after_enter, bigint(n_children = 0), saving, 2 * id + 1, after_exit, 0L, 0L)"
        " AS (id, next, leaf, saving)",
    )
    positions = rank_list(
        arcs, struct("conv_id", truncated_div("depth", SECTION_ROWS)), group_size
    )
    section = truncated_div(
        "position", max(SECTION_ROWS, math.isqrt(positions.count()))
    )
    aggregates = {
        "n_leaves": RunningAggregate(F.sum, col("leaf")),
        "saved_tokens": RunningAggregate(F.sum, col("saving")),
    }
    ranked_arcs = materialize(arcs.select("id", "leaf", "saving").join(positions, "id"))
    prefix_sums = with_running_aggregates(
        ranked_arcs, [], aggregates, position="position", section=section
    )
    sign = col("id") % 2 * 2 - 1
    return prefix_sums.groupBy(truncated_div("id", 2).alias("id")).agg(
        *(F.sum(sign * col(name)).alias(name) for name in aggregates),
        F.min("position").alias("enter"),
        F.max("position").alias("exit"),
    )


def fingerprint_duplicate_groups(endings: DataFrame) -> DataFrame:
    """Fingerprint each group of identical conversations (`node`) as the SHA-256 of its sorted, comma-separated ids.

    A large group's ids are sorted and serialized in parallel. A single task then streams the chunks through the hash
    without buffering the whole group.
    """

    def serialize_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_run_starts(batch["node"].to_numpy(zero_copy_only=False))
            id_lists = to_list_array(
                batch["conv_id"].cast(pa.string()), np.diff(starts, append=len(batch))
            )
            yield batch.take(starts).append_column("ids", pc.binary_join(id_lists, ","))

    def hash_chunks(chunks: Iterable[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256()
        for index, (_, ids) in enumerate(chunks):
            hasher.update(f"{',' if index else ''}{ids}".encode())
        return hasher.hexdigest()

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (row["node"], row["ids"]) for batch in batches for row in batch.to_pylist()
        )
        fingerprints = (
            {"node": node, "ends_sha256": hash_chunks(chunks)}
            for node, chunks in groupby(rows, itemgetter(0))
        )
        while output_rows := list(islice(fingerprints, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows)

    sorted_endings = endings.select("node", "conv_id").orderBy("node", "conv_id")
    id_chunks = sorted_endings.mapInArrow(
        serialize_ids, "node binary, conv_id long, ids string"
    )
    chunks_by_node = id_chunks.repartition("node").sortWithinPartitions(
        "node", "conv_id"
    )
    return chunks_by_node.mapInArrow(
        fingerprint_partition, "node binary, ends_sha256 string"
    )
