"""Distributed list ranking: compute each element's distance from the head of a linked list too large for one machine.

Each task contracts its adjacent elements into chains, and the chains form a shorter list that is ranked recursively.
A locality hint from the caller eliminates most rounds. Without one, each element is partitioned by the smaller of its
own hash and its successor's hash, which contracts a third of the links in each round. The total work is therefore
linear.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, pmod, xxhash64

from playmart.session import materialize, stored

ELEMENTS_PER_GROUP = 100_000

CHAIN_SCHEMA = "id long, head long, offset long, next long, weight long"


def rank_list(
    links: DataFrame,
    locality_key: Column | None = None,
    group_size: int = ELEMENTS_PER_GROUP,
) -> DataFrame:
    """Return the zero-based `position` of each `id` in a single linked list.

    `links` maps each `id` to its `next` element, which is null for the tail. The optional `locality_key` should be
    equal for elements that are likely to be adjacent, with at most about `group_size` elements per value.
    """
    partition_key = (
        _link_group_hash(0) if locality_key is None else xxhash64(locality_key)
    )
    elements = links.select(
        "id", "next", lit(1).cast("long").alias("weight"), partition_key.alias("home")
    )
    return _compute_positions(elements, group_size, 1)


def _link_group_hash(seed: int) -> Column:
    return least(xxhash64("id", lit(seed)), xxhash64("next", lit(seed)))


def _compute_positions(elements: DataFrame, group_size: int, depth: int) -> DataFrame:
    """Recursively compute each element's start position, where an element occupies `weight` positions."""
    num_groups = max(1, -(-elements.count() // group_size))
    partitioned = elements.withColumn("home", pmod("home", lit(num_groups)))
    chains = partitioned.groupBy("home").applyInArrow(_contract_chains, CHAIN_SCHEMA)
    if num_groups == 1:
        return materialize(chains.select("id", col("offset").alias("position")))
    with stored(chains) as members:
        heads = members.filter("id = head").select(
            "id", "next", "weight", _link_group_hash(depth).alias("home")
        )
        head_positions = _compute_positions(heads, group_size, depth + 1).toDF(
            "head", "start"
        )
        return materialize(
            members.join(head_positions, "head").selectExpr(
                "id", "start + offset AS position"
            )
        )


def _contract_chains(group: pa.Table) -> pa.Table:
    """Compute each element's `offset` from the `head` of its chain by pointer jumping.

    The head row carries the `weight` and `next` of the whole chain.
    """
    ids = group["id"].to_numpy()
    weights = group["weight"].to_numpy()
    successors = (
        pc.index_in(group["next"], value_set=pa.array(ids)).fill_null(-1).to_numpy()
    )
    non_tails = np.flatnonzero(successors >= 0)
    tails = np.flatnonzero(successors < 0)
    head = np.arange(len(ids))
    offset = np.zeros(len(ids), np.int64)
    head[successors[non_tails]], offset[successors[non_tails]] = (
        non_tails,
        weights[non_tails],
    )
    for _ in range(len(ids).bit_length()):
        head, offset = head[head], offset + offset[head]
    if offset[head].any():
        raise ValueError("The links form a cycle")
    tail = np.arange(len(ids))
    tail[head[tails]] = tails
    chain_columns = {
        "next": group["next"].take(tail),
        "weight": (offset + weights)[tail],
    }
    return pa.table({"id": ids, "head": ids[head], "offset": offset, **chain_columns})
