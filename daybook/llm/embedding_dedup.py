"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

On unit vectors a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets the vectors by
several quantised Gaussian projections, and exact cosines are computed within buckets. A pair is counted only in the
first table in which it collides, so tasks emit link counts and star edges rather than individual pairs.

Every table adds shuffle volume, so buckets are first screened using four-bit quantised codes. Their known error
bound rules out a match in most of a vector's buckets. The full vector is shuffled only to the remaining buckets,
and no link is lost.

Skew is handled in three ways. Identical vectors are deduplicated. Oversized buckets are split into tiles that are
compared pairwise. Vectors within half the threshold angle of a common centre all link with each other, so links
inside such a dense cluster (the ``crowd`` column) are counted without comparison; its members are still compared
with all other vectors in their buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import group_indices_by_value, splitmix64
from daybook.llm.components import find_connected_components, contract_to_stars
from daybook.llm.vector_codes import decode_unit_vectors, encode, find_candidate_pairs
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions

_BUCKET_WIDTH_IN_RADII = 4.0
_MIN_PROJECTIONS = 4
_TILES_PER_CALL = 16
_CROWD_SAMPLE, _LEAST_SAMPLED_MEMBERS = 2048, 4
_NO_CLUSTER = -1
_HASH_COLUMN_TYPES = {
    "buckets": "array<bigint>",
    "crowd": "bigint",
    "code": "binary",
    "error": "float",
}


@dataclass(frozen=True)
class LshTables:
    """``tables`` hash functions, each made of ``projections`` Gaussian projections quantised into bins of ``width``."""

    width: float
    projections: int
    tables: int
    seed: int

    @staticmethod
    def tuned(
        num_vectors: int,
        threshold: float,
        recall: float,
        bucket_size: int,
        seed: int = 0,
    ) -> LshTables:
        """Choose enough projections for ``bucket_size`` unrelated vectors per bucket, and enough tables for ``recall``."""
        width = _BUCKET_WIDTH_IN_RADII * _cosine_to_distance(threshold)
        random_collision_prob = _collision_probability(width / math.sqrt(2))
        projections = max(
            _MIN_PROJECTIONS,
            math.ceil(
                math.log(bucket_size / max(num_vectors, 1), random_collision_prob)
            ),
        )
        miss_prob = 1 - _collision_probability(_BUCKET_WIDTH_IN_RADII) ** projections
        return LshTables(
            width, projections, math.ceil(math.log(1 - recall, miss_prob)), seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a bucket id per unit vector and table. Different tables and dimensions get different bucket ids."""
        dimension = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, dimension])
        buckets = np.tile(
            splitmix64(np.arange(self.tables), dimension), (len(unit_vectors), 1)
        )
        for _ in range(self.projections):
            projected = unit_vectors @ rng.standard_normal((dimension, self.tables))
            bins = np.floor(projected / self.width + rng.random(self.tables)).astype(
                np.int64
            )
            buckets = splitmix64(buckets ^ bins.view(np.uint64))
        return buckets.view(np.int64)


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return the link count and connected component for each row of ``embeddings`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine similarity, in double precision, is at least ``threshold``. There are no
    false positives. A pair at the threshold is found with probability ``recall`` at any corpus size, and closer
    pairs with higher probability. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    lengths are never linked. Duplicate rows link with each other and get the same result. ``component_id`` is null
    only if every id in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.struct(
        F.xxhash64(vector).alias("head"), F.xxhash64(F.lit(1), vector).alias("tail")
    )
    rows = embeddings.select(
        "vec_id", "embedding", F.when(is_valid, digest).alias("digest")
    )
    by_digest = rows.where("digest IS NOT NULL").groupBy("digest")
    distinct = by_digest.agg(
        F.first(vector).alias("vector"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least"),
    )
    distinct = checkpointed(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )

    neighbours = checkpointed(
        _find_neighbours(distinct, threshold, recall, tile_size, seed)
    )
    components = find_connected_components(
        neighbours.selectExpr("centre AS source", "node AS target")
    )
    nodes = checkpointed(
        distinct.join(
            neighbours.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "least",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(group, node) AS group",
        )
    )
    labelled_nodes = skew_join(
        nodes,
        nodes.groupBy("group").agg(F.min("least").alias("component_id")),
        ["group"],
    )
    return (
        skew_join(rows, labelled_nodes, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _find_neighbours(
    distinct: DataFrame, threshold: float, recall: float, tile_size: int, seed: int
) -> DataFrame:
    """Return rows of a ``node``, a partial count of its ``links`` and the ``centre`` of a star graph containing it."""
    num_vectors = distinct.count()
    tables = LshTables.tuned(num_vectors, threshold, recall, tile_size, seed)
    sample = (
        distinct.orderBy("digest")
        .limit(_CROWD_SAMPLE)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    centres = _find_dense_cluster_centres(
        sample,
        threshold,
        max(_LEAST_SAMPLED_MEMBERS, tile_size * len(sample) / max(num_vectors, 1)),
    )
    vectors = distinct.select("node", "copies", "vector")
    schema = vectors.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _HASH_COLUMN_TYPES.items()}
    ).schema
    hash_vectors = partial(
        _hash_vectors, tables=tables, centres=centres, threshold=threshold
    )
    hashed = checkpointed(vectors.mapInArrow(hash_vectors, schema))

    entries = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    code_tiles = _assign_tile_pairs(entries, tile_size, "table", "code", "error")
    screen = partial(_screen_candidates, threshold=threshold)
    candidates = _explode_candidate_buckets(
        hashed,
        _apply_to_tile_pairs(
            code_tiles,
            num_vectors * tables.tables // tile_size,
            screen,
            "node long, table int",
        ),
    )
    vector_tiles = _assign_tile_pairs(
        candidates, tile_size, "copies", "vector", "earlier"
    )
    compare = partial(_compare_candidates, threshold=threshold)
    matches = _apply_to_tile_pairs(
        vector_tiles,
        candidates.count() // tile_size,
        compare,
        "node long, links long, centre long",
    )

    cluster_members = hashed.where(F.col("crowd") != _NO_CLUSTER)
    # Safe to broadcast: there are fewer clusters than sampled vectors. Centres get negative ids, which no node has.
    cluster_sizes = F.broadcast(
        cluster_members.groupBy("crowd").agg(F.sum("copies").alias("size"))
    )
    return matches.union(
        cluster_members.join(cluster_sizes, "crowd").selectExpr(
            "node", "size - copies", "-1 - crowd"
        )
    )


def _explode_candidate_buckets(hashed: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per vector and candidate ``bucket``, with its preceding candidate buckets in ``earlier``.

    Linked vectors are candidates in every bucket they share, so these buckets suffice to find their first collision.
    """
    tables = candidates.groupBy("node").agg(
        F.array_sort(F.collect_set("table")).alias("tables")
    )
    table_buckets = F.transform(
        "tables",
        lambda table: F.struct(
            table.alias("table"), F.col("buckets")[table].alias("bucket")
        ),
    )
    with_buckets = checkpointed(
        hashed.join(tables, "node").select(
            "node", "crowd", "copies", "vector", table_buckets.alias("route")
        )
    )
    exploded = with_buckets.select(
        "*", F.posexplode("route.bucket").alias("stop", "bucket")
    )
    return exploded.withColumn("earlier", F.slice("route", 1, F.col("stop"))).drop(
        "route", "stop"
    )


def _apply_to_tile_pairs(
    tile_pairs: DataFrame,
    num_tiles: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tile pairs, a few tiles per call. ``num_tiles`` is the estimated total."""
    num_partitions = get_shuffle_partitions(tile_pairs.sparkSession)
    batched = tile_pairs.withColumn(
        "call",
        F.pmod("meeting", F.lit(max(num_partitions, num_tiles // _TILES_PER_CALL))),
    )
    return (
        batched.repartition(num_partitions, "call")
        .groupBy("call")
        .applyInArrow(lambda rows: func(rows), schema)
    )


def _assign_tile_pairs(
    entries: DataFrame, tile_size: int, *extra_columns: Column | str
) -> DataFrame:
    """Replicate each entry once per pairing of its tile with a tile of the same ``bucket``.

    ``meeting`` identifies the tile pair, and ``side`` is 0 when a tile is paired with itself.
    """
    tiles_by_cluster = F.map_from_entries(
        F.collect_list(F.struct("crowd", F.ceil(F.col("count") / tile_size)))
    )
    large_buckets = (
        entries.groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(tiles_by_cluster.alias("tiles"), F.sum("count").alias("size"))
        .where(F.col("size") > tile_size)
        .drop("size")
    )

    def make_tile(cluster: Column, tile_index: Column) -> Column:
        return F.struct(
            cluster.cast("long").alias("crowd"), tile_index.cast("long").alias("number")
        )

    def list_cluster_tiles(cluster: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.col("tiles")[cluster] - 1),
            lambda tile_index: make_tile(cluster, tile_index),
        )

    cluster = F.col("crowd")
    own = F.col("own")
    partner = F.col("partner")
    single_tile = make_tile(F.lit(_NO_CLUSTER), F.lit(0))
    is_small_bucket = F.col("tiles").isNull()
    own_tile = make_tile(cluster, F.pmod(F.xxhash64("node"), F.col("tiles")[cluster]))
    partner_clusters = F.filter(
        F.map_keys("tiles"), lambda other: (other != cluster) | (other == _NO_CLUSTER)
    )
    partner_tiles = F.when(is_small_bucket, F.array(single_tile)).otherwise(
        F.flatten(F.transform(partner_clusters, list_cluster_tiles))
    )
    return (
        skew_join(entries, broadcast_if_small(checkpointed(large_buckets)), ["bucket"])
        .withColumn("own", F.when(is_small_bucket, single_tile).otherwise(own_tile))
        .withColumn("partner", F.explode(partner_tiles))
        .select(
            F.xxhash64("bucket", F.least(own, partner), F.greatest(own, partner)).alias(
                "meeting"
            ),
            ((own > partner).cast("int") - (own < partner).cast("int")).alias("side"),
            *("node", "crowd", *extra_columns),
        )
    )


def _screen_candidates(rows: pa.Table, threshold: float) -> pa.Table:
    """Return ``node`` and ``table`` for the rows whose quantised codes cannot rule out a link in their tile pair."""
    sides, clusters, errors = (
        rows[name].to_numpy() for name in ("side", "crowd", "error")
    )
    codes = rows["code"].combine_chunks()
    is_candidate = np.zeros(len(rows), bool)
    for indices in group_indices_by_value(rows["meeting"].to_numpy()):
        if len(indices) < 2:
            continue
        unit_vectors = decode_unit_vectors(codes.take(indices))
        side = sides[indices]
        error = errors[indices]
        left_tile = np.flatnonzero(side <= 0)
        right_tile = np.flatnonzero(side >= 0)
        left, right = find_candidate_pairs(
            _cosine_to_distance(threshold),
            unit_vectors[left_tile],
            error[left_tile],
            unit_vectors[right_tile],
            error[right_tile],
        )
        left, right = left_tile[left], right_tile[right]
        mask = _build_comparison_mask(left, right, side, clusters[indices])
        is_candidate[indices[left[mask]]] = is_candidate[indices[right[mask]]] = True
    return rows.select(["node", "table"]).filter(is_candidate)


def _build_comparison_mask(
    left: np.ndarray, right: np.ndarray, side: np.ndarray, cluster: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs to compare: each unordered pair once, excluding pairs within a dense cluster."""
    return ((left < right) | side.any()) & (
        (cluster[left] != cluster[right]) | (cluster[left] == _NO_CLUSTER)
    )


def _compare_candidates(rows: pa.Table, threshold: float) -> pa.Table:
    sides, nodes, copies, clusters = (
        rows[name].to_numpy() for name in ("side", "node", "copies", "crowd")
    )
    vectors = rows["vector"].combine_chunks()
    earlier_buckets = rows["earlier"].combine_chunks()
    results = [np.zeros((3, 0), np.int64)]
    for indices in group_indices_by_value(rows["meeting"].to_numpy()):
        if len(indices) < 2:
            continue
        unit_vectors = _l2_normalise(vectors.take(indices))
        side = sides[indices]
        left_tile = np.flatnonzero(side <= 0)
        right_tile = np.flatnonzero(side >= 0)
        left, right = np.nonzero(
            unit_vectors[left_tile] @ unit_vectors[right_tile].T >= threshold
        )
        left, right = left_tile[left], right_tile[right]
        is_new = _build_comparison_mask(left, right, side, clusters[indices])
        if is_new.any():
            for buckets in _build_bucket_matrix(earlier_buckets.take(indices)):
                is_new &= buckets[left] != buckets[right]
        if is_new.any():
            left = left[is_new]
            right = right[is_new]
            weights = copies[indices]
            link_counts = np.bincount(left, weights[right], len(indices)) + np.bincount(
                right, weights[left], len(indices)
            )
            linked, centres = contract_to_stars(left, right)
            results.append(
                np.stack(
                    [
                        nodes[indices[linked]],
                        link_counts[linked].astype(np.int64),
                        nodes[indices[centres]],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["node", "links", "centre"])


def _build_bucket_matrix(bucket_lists: pa.ListArray) -> np.ndarray:
    """Return a table-by-vector matrix of bucket ids, covering every table that appears in ``bucket_lists``.

    Where a vector has no bucket in a table, its index is used as a unique placeholder.
    """
    entries = bucket_lists.flatten()
    tables, table_indices = np.unique(
        entries.field("table").to_numpy(), return_inverse=True
    )
    buckets = np.tile(np.arange(len(bucket_lists)), (len(tables), 1))
    buckets[table_indices, bucket_lists.value_parent_indices().to_numpy()] = (
        entries.field("bucket").to_numpy()
    )
    return buckets


def _hash_vectors(
    batches: Iterable[pa.RecordBatch],
    tables: LshTables,
    centres: list[np.ndarray],
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    # The cosine of half the threshold angle, with a margin for rounding.
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for batch in batches:
        buckets = np.empty((len(batch), tables.tables), np.int64)
        clusters = np.full(len(batch), _NO_CLUSTER)
        codes = np.empty(len(batch), object)
        errors = np.empty(len(batch), np.float32)
        for indices in group_indices_by_value(
            batch["vector"].value_lengths().to_numpy()
        ):
            unit_vectors = _l2_normalise(batch["vector"].take(indices))
            buckets[indices] = tables.buckets(unit_vectors)
            codes[indices], errors[indices] = encode(unit_vectors)
            for cluster_id, centre in reversed(list(enumerate(centres))):
                if len(centre) == unit_vectors.shape[1]:
                    clusters[indices[unit_vectors @ centre >= half_angle_cosine]] = (
                        cluster_id
                    )
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * tables.tables, buckets.ravel()
        )
        hash_columns = [bucket_lists, clusters, pa.array(codes, pa.binary()), errors]
        yield pa.record_batch(
            [*batch.columns, *hash_columns], [*batch.schema.names, *_HASH_COLUMN_TYPES]
        )


def _find_dense_cluster_centres(
    sample: pa.Array, threshold: float, min_cluster_size: float
) -> list[np.ndarray]:
    """Return the unit centroids of the sample's dense clusters, largest first. They are only an optimisation."""
    centres = []
    for indices in group_indices_by_value(sample.value_lengths().to_numpy()):
        unit_vectors = _l2_normalise(sample.take(indices))
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (
            densest := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= min_cluster_size:
            vector_sum = unit_vectors[densest].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[:, densest] = False
    return centres


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    """Scale vectors of equal dimension to unit length, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between unit vectors whose cosine similarity is ``threshold``."""
    return math.sqrt(2 - 2 * threshold)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection with bins ``ratio`` times their distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
