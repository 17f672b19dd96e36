"""Find connected components in a graph of ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.operators.graphs import connected_components

EDGES_PER_TASK = 500_000


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given undirected edges between `src` and `dst`."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def components(edges: DataFrame) -> DataFrame:
    """Map each `id` in the materialized `edges` (`src`, `dst`) to its `component`, the smallest id connected to it.

    The smallest id of each component is omitted. Each task first contracts a bounded partition of the edges into star
    graphs, which avoids most of the distributed iterations.
    """

    def contract_to_stars(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
            for batch in batches
        ]
        if edge_arrays:
            ids, indices = np.unique(
                np.concatenate(edge_arrays).ravel(), return_inverse=True
            )
            yield pa.record_batch(
                {
                    "src": ids,
                    "dst": ids[
                        local_connected_components(
                            len(ids), indices[::2], indices[1::2]
                        )
                    ],
                }
            )

    num_partitions = edges.count() // EDGES_PER_TASK + 1
    star_edges = (
        edges.select("src", "dst")
        .repartition(num_partitions)
        .mapInArrow(contract_to_stars, "src long, dst long")
    )
    return connected_components(star_edges).toDF("id", "component")
