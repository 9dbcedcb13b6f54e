"""Near-duplicate text detection using SimHash (Charikar, 2002) and a hierarchical index in Gray code order.

Distinct fingerprints are sorted by Gray rank and partitioned into equal-sized blocks, regardless of skew.
Each block's node stores the bits common to all its fingerprints, and each parent stores the bits common to
its children. Spark traverses these upper levels with joins, pruning node pairs that already differ in too
many bits. Tasks then traverse the levels within the remaining block pairs.

Upper nodes store only leading bits, so a block has many candidates if all differing bits may fall there. However,
any matching pair has at most half of its differing bits in one of the two 32-bit halves. The index is therefore built
twice, once with the halves swapped, and each allows only half the distance in its leading half. At a Hamming distance
of 3, the candidates per block then grow with the logarithm of the corpus size rather than with its cube. The search
is exact: there are no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import split_batches_by_bytes
from daybook.llm.components import find_connected_components, contract_to_stars_by_block
from daybook.llm.gray_index import HALF_BITS, RANK_SHIFTS, GrayTree
from daybook.llm.rows import (
    KEY_TYPE,
    document_key,
    filter_documents_by_key,
    text_or_empty,
    use_small_arrow_batches,
)
from daybook.operators.ordered import with_row_number
from daybook.operators.skew import skew_join
from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions

_SEED = 42
_TREE_FANOUT = 32
_SHINGLES_PER_BATCH = 1 << 15


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = 1 << 18,
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate group.

    ``fingerprint`` is 16 hex digits. A bit is set if it is set in more than half of the XXH64 hashes (seed 42) of
    the text's shingles, including duplicates. Text is ASCII-lowercased and split on ASCII whitespace. Fingerprints
    match if their Hamming distance is at most ``max_distance``. ``component_id`` is the smallest id in the
    connected component, and ``leads`` is true if the row, identified by ``key``, is that canonical document.

    A text shorter than a shingle forms one shingle. Null and blank texts have a zero fingerprint and are matched
    like any other. Long texts are not truncated. Duplicate rows get the same result. A row with a null id is
    canonical only if all ids in its group are null. Other columns are ignored, and empty input produces empty
    output. Each task holds two blocks of at most ``block_size`` fingerprints.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle needs at least one word, and the distance cannot be negative"
        )
    use_small_arrow_batches(documents.sparkSession)
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = checkpointed(
        texts.mapInArrow(fingerprint_fn, f"key {KEY_TYPE}, node long")
    )
    # Running the search and graph contraction in one task would start a second, long-lived Python worker per core.
    edges = checkpointed(
        find_fingerprint_edges(
            fingerprints.selectExpr("node AS fingerprint"), max_distance, block_size
        )
    )
    components = find_connected_components(edges)
    grouped = checkpointed(
        skew_join(fingerprints, components, ["node"]).withColumn(
            "group", F.coalesce("group", "node")
        )
    )
    canonical_keys = grouped.groupBy("group").agg(F.min("key").alias("leader"))
    return skew_join(grouped, canonical_keys, ["group"]).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
        "key = leader AS leads",
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each ``simhash_groups`` group, preserving all columns."""
    groups = simhash_groups(documents, shingle_words, max_distance)
    return filter_documents_by_key(
        documents, groups, groups.where("leads").select("key").distinct()
    )


def find_fingerprint_edges(
    df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (``source``, ``target``) that connect all ``fingerprint`` values within ``max_distance``.

    Each block pair emits star graphs rather than every matching pair, so dense clusters produce few edges.
    """
    search_fn = partial(_search_blocks, max_distance=max_distance)

    def find_edges(fingerprints: DataFrame) -> DataFrame:
        return build_candidate_block_pairs(
            fingerprints, max_distance, block_size
        ).mapInArrow(search_fn, "source long, target long")

    deduplicated = checkpointed(df.distinct())
    return find_edges(deduplicated).union(
        _swap_halves(find_edges(_swap_halves(deduplicated)))
    )


def build_candidate_block_pairs(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Index distinct ``fingerprint`` values and return one row per candidate pair of blocks.

    ``right_members`` holds the entire ``right`` block. ``left_members`` holds only those fingerprints of the left
    block that are not pruned by the common bits of ``right``.
    """
    ordered = with_row_number(
        fingerprints, [_gray_rank(F.col("fingerprint"))], "position"
    )
    count = ordered.count()
    block_size = min(block_size, count // _TREE_FANOUT + 1)
    blocks = checkpointed(
        ordered.groupBy(F.expr(f"(position - 1) div {block_size}").alias("node")).agg(
            F.bit_and("fingerprint").alias("ones"),
            F.bit_and(F.bitwise_not("fingerprint")).alias("zeros"),
            F.collect_list("fingerprint").alias("members"),
        )
    )
    nodes = blocks.drop("members")

    def might_match_right(member: Column) -> Column:
        missing_bits = F.col("ones").bitwiseAND(F.bitwise_not(member))
        extra_bits = F.col("zeros").bitwiseAND(member)
        return _is_candidate(missing_bits.bitwiseOR(extra_bits), max_distance)

    candidates = (
        find_candidate_node_pairs(nodes, math.ceil(count / block_size), max_distance)
        .join(nodes.withColumnRenamed("node", "right"), "right")
        .join(blocks.selectExpr("node AS left", "members").hint("merge"), "left")
        .select("right", F.filter("members", might_match_right).alias("left_members"))
    )
    # The search is expensive relative to its input size, so AQE must not coalesce these partitions.
    repartitioned = candidates.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "right"
    )
    return repartitioned.join(
        blocks.selectExpr("node AS right", "members AS right_members").hint("merge"),
        "right",
    )


def find_candidate_node_pairs(
    nodes: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Return the node pairs (``left`` <= ``right``) in one tree level whose common bits do not rule out a match.

    Nodes are compared only if their parents are also a candidate pair.
    """
    children = nodes.withColumn("parent", F.expr(f"node div {_TREE_FANOUT}"))
    if num_nodes <= _TREE_FANOUT:
        parent_pairs = children.selectExpr("parent", "parent AS itself").distinct()
    else:
        common_bits = [F.bit_and(name).alias(name) for name in ("ones", "zeros")]
        parents = children.groupBy(F.col("parent").alias("node")).agg(*common_bits)
        parent_pairs = find_candidate_node_pairs(
            parents, math.ceil(num_nodes / _TREE_FANOUT), max_distance
        )
    pairs = parent_pairs.toDF("left_parent", "right_parent")
    for side in ("left", "right"):
        pairs = pairs.join(
            children.toDF(*(f"{side}_{name}" for name in children.columns)),
            f"{side}_parent",
        )
    diff_mask = F.expr("(left_ones & right_zeros) | (left_zeros & right_ones)")
    candidates = pairs.where("left_node <= right_node").where(
        _is_candidate(diff_mask, max_distance)
    )
    return candidates.selectExpr("left_node AS left", "right_node AS right")


def _is_candidate(diff_mask: Column, max_distance: int) -> Column:
    """Check that at most ``max_distance`` bits differ overall, and at most half that many in the leading half."""
    leading_distance = F.bit_count(F.shiftrightunsigned(diff_mask, HALF_BITS))
    return (F.bit_count(diff_mask) <= max_distance) & (
        leading_distance <= max_distance // 2
    )


def _swap_halves(df: DataFrame) -> DataFrame:
    """Swap the high and low halves of each 64-bit column. This preserves Hamming distance and is its own inverse."""
    return df.withColumns(
        {
            name: F.shiftleft(name, HALF_BITS).bitwiseOR(
                F.shiftrightunsigned(name, HALF_BITS)
            )
            for name in df.columns
        }
    )


def _gray_rank(fingerprint: Column) -> Column:
    shifts = F.array(*map(F.lit, RANK_SHIFTS))
    rank = F.aggregate(
        shifts,
        fingerprint,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )
    # Flip the sign bit so that signed comparison gives unsigned order.
    return rank.bitwiseXOR(-(2**63))


def _search_blocks(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def build_tree(members: pa.ListScalar) -> GrayTree:
        return GrayTree(members.values.to_numpy().view(np.uint64))

    cached_right_id, right_tree = None, None
    for batch in batches:
        for row_index, right_id in enumerate(batch["right"].to_pylist()):
            if not len(left_members := batch["left_members"][row_index]):
                continue
            if right_id != cached_right_id:
                cached_right_id = right_id
                right_tree = build_tree(batch["right_members"][row_index])
            for nodes, roots in contract_to_stars_by_block(
                build_tree(left_members).near(
                    right_tree, max_distance, max_distance // 2
                )
            ):
                is_leaf = nodes != roots
                yield pa.record_batch(
                    {
                        "source": roots[is_leaf].view(np.int64),
                        "target": nodes[is_leaf].view(np.int64),
                    }
                )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        bits = np.array(
            [
                _compute_simhash_bits(text.lower().split(), shingle_words)
                for text in texts
            ]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "node": np.packbits(bits).view(">i8").astype(np.int64),
            }
        )


def _compute_simhash_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk) // 8
    return 2 * bit_counts > num_shingles
