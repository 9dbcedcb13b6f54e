"""Connected components of the near-duplicate graph, computed by contracting blocks of edges within tasks.

Each task contracts its edges to stars. A node that belongs to several stars connects their centres, and only
the centres move on to the next level, so the graph shrinks until no edges remain. Centres are chosen with a
new hash seed at each level, which keeps the number of levels logarithmic even for long chains.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import cumulative_window
from daybook.graph.components import compose_group_mappings
from daybook.llm.arrays import splitmix64
from daybook.scratch import checkpointed

EDGES_PER_BLOCK = 500_000

EdgeArrays = tuple[np.ndarray, np.ndarray]


def find_connected_components(
    links: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` of the (``source``, ``target``) edges to a ``group``, the id of one node in its component.

    A task holds about ``block_links`` edges at a time. A high-degree node is shuffled once per block, not once per edge.
    """
    # Sort so that a retried task splits its edges into the same blocks.
    links = links.select("source", "target").sortWithinPartitions("source", "target")
    levels = []
    while True:
        contract = partial(
            _contract_partition, seed=len(levels), block_links=block_links
        )
        stars = links.mapInArrow(contract, "node long, centre long, priority long")
        node_window = cumulative_window(Window.partitionBy("node").orderBy("priority"))
        window_columns = {
            "group": F.first("centre").over(node_window),
            "place": F.row_number().over(node_window),
        }
        stars = checkpointed(stars.withColumns(window_columns).drop("priority"))
        levels.append(stars.where("place = 1").select("node", "group"))
        links = stars.where("centre != group").selectExpr(
            "group AS source", "centre AS target"
        )
        if not (num_edges := links.count()):
            return reduce(
                lambda upper, lower: compose_group_mappings(lower, upper),
                reversed(levels),
            )
        # Sorting co-locates each node's edges while still letting a high-degree node span several partitions.
        links = links.orderBy("source", "target").coalesce(
            math.ceil(num_edges / block_links)
        )


def contract_to_stars(
    sources: np.ndarray, targets: np.ndarray, seed: int = 0
) -> EdgeArrays:
    """Return every node in the edges and the centre of its connected component: the member with the lowest hash."""
    endpoints = np.concatenate([sources, targets])
    _, first_indices, node_indices = np.unique(
        splitmix64(endpoints, seed), return_index=True, return_inverse=True
    )
    parents = np.arange(len(first_indices))
    left = node_indices[: len(sources)]
    right = node_indices[len(sources) :]
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return endpoints[first_indices], endpoints[first_indices[parents]]


def contract_to_stars_by_block(
    links: Iterable[EdgeArrays], seed: int = 0, block_links: int = EDGES_PER_BLOCK
) -> Iterator[EdgeArrays]:
    """Apply ``contract_to_stars`` to a stream of edges, in blocks of bounded size."""
    block, num_edges = [], 0
    for sources, targets in links:
        block.append(np.stack([sources, targets]))
        num_edges += len(sources)
        if num_edges >= block_links:
            yield contract_to_stars(*np.hstack(block), seed)
            block, num_edges = [], 0
    if num_edges:
        yield contract_to_stars(*np.hstack(block), seed)


def _contract_partition(
    batches: Iterable[pa.RecordBatch], seed: int, block_links: int
) -> Iterator[pa.RecordBatch]:
    links = (
        (batch["source"].to_numpy(), batch["target"].to_numpy()) for batch in batches
    )
    for nodes, centres in contract_to_stars_by_block(links, seed, block_links):
        priorities = (splitmix64(centres, seed) ^ np.uint64(1 << 63)).view(np.int64)
        yield pa.record_batch(
            {"node": nodes, "centre": centres, "priority": priorities}
        )
