"""Louvain move candidates: the total edge weight between a node and each neighbouring group.

Nodes are hash-partitioned into blocks, and the edges from one block to another are packed into one row, a *tile*.
Tiles are co-located with both their source and target blocks. Each iteration therefore shuffles two compressed arrays
per tile instead of one row per edge, and each task aggregates its block's candidates with vectorised operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.graph.links import MIN_EDGES_PER_TASK, add_reverse_edges
from daybook.operators.skew import find_frequent_keys
from daybook.scratch import ScratchSpace
from daybook.session import estimate_num_tasks

Arrays = dict[str, np.ndarray]
Tile = dict[str, Any]

# Candidates whose fit scores differ by no more than this are treated as tied.
TIE_TOLERANCE = 1e-6

# Sentinel target block for edges to hubs (high-degree nodes), whose candidates are spread across all blocks.
_HUB_BLOCK = -1
_EDGE_FIELDS = ("target", "weight", "degree", "at_home")
_MESSAGE_FIELDS = ("group", "group_degree")
_TILE_HEADER_FIELDS = ("source_block", "target_block", "size")
_TILES, _SENT = (
    pa.schema(
        [
            *((name, pa.int32()) for name in _TILE_HEADER_FIELDS),
            *((name, pa.binary()) for name in packed_fields),
        ]
    )
    for packed_fields in (("place", *_EDGE_FIELDS), (*_MESSAGE_FIELDS, *_EDGE_FIELDS))
)
_CANDIDATE_SCHEMA = "target long, weight long, degree long, at_home boolean, group long, group_degree long, fit double"


class MoveCandidateGraph:
    """A block-partitioned graph of ``nodes`` with a ``degree`` and ``links`` with a ``weight``, one per node pair.

    Tiles are cached within a ``with`` block and backed by a scratch table from which lost partitions are recomputed.
    """

    def __init__(
        self, nodes: DataFrame, links: DataFrame, scratch: ScratchSpace
    ) -> None:
        num_edges = 2 * links.count() + nodes.count()
        self._blocks = min(
            estimate_num_tasks(links.sparkSession, num_edges),
            num_edges // MIN_EDGES_PER_TASK + 1,
        )
        edges = self._by(self._placed(nodes, links), "source_block")
        tiles = scratch.table(
            edges.groupBy("source_block").applyInArrow(
                _pack_edge_tiles, from_arrow_schema(_TILES)
            )
        )
        is_hub_tile = F.col("target_block") == _HUB_BLOCK
        outgoing = tiles.withColumns(
            {name: F.when(is_hub_tile, F.col(name)) for name in _EDGE_FIELDS}
        )
        self._outgoing = self._by(outgoing, "source_block")
        self._incoming = self._by(
            tiles.where(~is_hub_tile).drop("place"), "target_block"
        )

    def shortlist(self, members: DataFrame, chance: float) -> DataFrame:
        """Return each ``target`` node's current group, flagged ``at_home``, and its top candidate groups by ``fit``.

        ``members`` maps every ``node`` to its ``group`` and ``group_degree``. ``fit`` is the edge weight minus the
        expected weight, which ``chance`` scales. A hub's candidates are hash-partitioned by group across all blocks,
        and each block returns its local best.
        """
        sources = self._by(
            members.withColumn("source_block", self._block("node")), "source_block"
        )
        by_source = sources.groupBy("source_block").cogroup(
            self._outgoing.groupBy("source_block")
        )
        sent = by_source.applyInArrow(
            partial(_build_messages, blocks=self._blocks), from_arrow_schema(_SENT)
        )
        by_target = (
            self._by(sent, "target_block")
            .groupBy("target_block")
            .cogroup(self._incoming.groupBy("target_block"))
        )
        return by_target.applyInArrow(
            partial(_shortlist_candidates, chance=chance), _CANDIDATE_SCHEMA
        )

    def __enter__(self) -> MoveCandidateGraph:
        self._outgoing.persist()
        self._incoming.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self._outgoing.unpersist()
        self._incoming.unpersist()

    def _placed(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Return the edges in both directions, plus a zero-weight self-loop per node, with their block IDs.

        The self-loop carries the node's own group and degree. A hub spans every block, so all edges to it carry
        its degree.
        """
        degrees = nodes.selectExpr("node AS target", "degree")
        self_loops = degrees.selectExpr("*", "target AS source", "0L AS weight")
        edges = add_reverse_edges(links).unionByName(
            self_loops, allowMissingColumns=True
        )
        target_block = self._block("target")
        if self._blocks > 1:
            # This threshold allows at most four hubs per block.
            hot_keys = F.broadcast(
                find_frequent_keys(edges, "target", share=0.25 / self._blocks)
            )
            hubs = degrees.join(hot_keys, "target", "left_semi").withColumnRenamed(
                "degree", "hub_degree"
            )
            edges = edges.join(F.broadcast(hubs), "target", "left")
            edges = edges.withColumn("degree", F.coalesce("hub_degree", "degree"))
            target_block = F.when(F.isnull("hub_degree"), target_block).otherwise(
                _HUB_BLOCK
            )
        blocks = {"source_block": self._block("source"), "target_block": target_block}
        return edges.withColumns(
            {
                **blocks,
                "degree": F.zeroifnull("degree"),
                "at_home": F.expr("source = target"),
            }
        )

    def _block(self, node_column: str) -> Column:
        return F.pmod(F.hash(node_column), F.lit(self._blocks))

    def _by(self, df: DataFrame, block_column: str) -> DataFrame:
        return df.repartitionById(self._blocks, block_column).sortWithinPartitions(
            block_column
        )


def _pack_edge_tiles(links: pa.Table) -> pa.Table:
    """Pack a block's outgoing edges into tiles. Each source is stored as ``place``, its sorted index in the block."""
    order = np.argsort(links["source"].to_numpy())
    source, target_block = (
        links[name].to_numpy()[order] for name in ("source", "target_block")
    )
    arrays = {name: links[name].to_numpy()[order] for name in _EDGE_FIELDS}
    arrays["place"] = np.cumsum(_is_run_start(source)) - 1
    return pa.Table.from_pylist(
        _split_into_tiles(links["source_block"][0].as_py(), target_block, arrays),
        _TILES,
    )


def _build_messages(members: pa.Table, outgoing: pa.Table, *, blocks: int) -> pa.Table:
    """Build a block's messages: the source groups of each outgoing tile, or pre-aggregated candidates for hubs."""
    members, sent = members.sort_by("node"), []
    member_arrays = {name: members[name].to_numpy() for name in _MESSAGE_FIELDS}
    for tile in outgoing.to_pylist():
        source_indices = _unpack_tiles([tile], ["place"])["place"]
        payload = {
            name: values[source_indices] for name, values in member_arrays.items()
        }
        if tile["target_block"] == _HUB_BLOCK:
            candidates = _aggregate_candidates(
                payload | _unpack_tiles([tile], _EDGE_FIELDS)
            )
            hashes = (
                candidates["group"].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                >> 32
            )
            sent += _split_into_tiles(_HUB_BLOCK, hashes % blocks, candidates)
        else:
            sent.append(
                _build_tile(tile["source_block"], tile["target_block"], payload)
            )
    return pa.Table.from_pylist(sent, _SENT)


def _shortlist_candidates(
    sent: pa.Table, incoming: pa.Table, *, chance: float
) -> pa.Table:
    # Sort by source block so that each block's messages align with the edges from that block.
    tiles = sorted(
        sent.to_pylist() + incoming.to_pylist(), key=itemgetter("source_block")
    )
    candidates = _aggregate_candidates(
        _unpack_tiles(tiles, _EDGE_FIELDS + _MESSAGE_FIELDS)
    )
    node_indices = _dictionary_encode(candidates["target"])
    is_current_group = candidates["at_home"] > 0
    degree = _max_per_node(candidates["degree"], node_indices)
    score = candidates["weight"] - chance * degree * (
        candidates["group_degree"] - is_current_group * degree
    )
    candidates |= {"degree": degree, "at_home": is_current_group, "fit": score}
    selected = np.flatnonzero(
        is_current_group | (score >= _max_per_node(score, node_indices) - TIE_TOLERANCE)
    )
    return pa.table({name: values[selected] for name, values in candidates.items()})


def _max_per_node(values: np.ndarray, node_indices: np.ndarray) -> np.ndarray:
    """Return, for each element, the maximum of all values with the same node index."""
    maxima = np.full(node_indices.max() + 1, values.min())
    np.maximum.at(maxima, node_indices, values)
    return maxima[node_indices]


def _aggregate_candidates(links: Arrays) -> Arrays:
    """Aggregate edges into one candidate per ``target`` and ``group``."""
    pair_keys = _dictionary_encode(links["target"]) << 32 | _dictionary_encode(
        links["group"]
    )
    order = np.argsort(pair_keys)
    run_starts = np.flatnonzero(_is_run_start(pair_keys[order]))
    first_indices = order[run_starts]
    reducers = {"weight": np.add, "degree": np.maximum, "at_home": np.add}
    return {
        name: (
            reducers[name].reduceat(values[order], run_starts)
            if name in reducers
            else values[first_indices]
        )
        for name, values in links.items()
    }


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])


def _split_into_tiles(
    source_block: int, target_blocks: np.ndarray, arrays: Arrays
) -> list[Tile]:
    order = np.argsort(target_blocks, kind="stable")
    return [
        _build_tile(
            source_block,
            int(target_blocks[idx[0]]),
            {name: values[idx] for name, values in arrays.items()},
        )
        for idx in np.split(
            order, np.flatnonzero(_is_run_start(target_blocks[order]))[1:]
        )
    ]


def _build_tile(source_block: int, target_block: int, arrays: Arrays) -> Tile:
    compressed = {
        name: pa.compress(values.astype(np.int64), "zstd", asbytes=True)
        for name, values in arrays.items()
    }
    size = len(next(iter(arrays.values())))
    return {
        "source_block": source_block,
        "target_block": target_block,
        "size": size,
        **compressed,
    }


def _unpack_tiles(tiles: Sequence[Tile], field_names: Sequence[str]) -> Arrays:
    """Decompress each named array and concatenate it across the tiles that contain it."""

    def unpack_field(name: str) -> np.ndarray:
        buffers = (
            pa.decompress(tile[name], 8 * tile["size"], "zstd")
            for tile in tiles
            if tile.get(name)
        )
        return np.concatenate([np.frombuffer(buffer, np.int64) for buffer in buffers])

    return {name: unpack_field(name) for name in field_names}
