"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is assigned to the lowest-hash node in its neighbourhood, and each resulting group is contracted
into one node of a smaller graph. The node count shrinks by a constant fraction per level, so even a long
chain needs only a logarithmic number of levels, and each level is cheaper than the last.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.graph.links import add_reverse_edges, build_payment_edges
from daybook.operators.legs import explode_posted_accounts
from daybook.operators.skew import skew_join
from daybook.scratch import ScratchSpace, checkpointed


def find_connected_components(postings: DataFrame) -> DataFrame:
    """Return every account in ``postings`` with the smallest key and the size of its connected component."""
    accounts = explode_posted_accounts(postings).dropna().distinct()
    with ScratchSpace(postings.sparkSession) as scratch:
        mappings = [
            accounts.select(
                F.col("account_rk").alias("node"), F.col("account_rk").alias("group")
            )
        ]
        edges = scratch.table(_to_undirected(build_payment_edges(postings)))
        while not edges.isEmpty():
            mappings.append(checkpointed(_choose_groups(edges, level=len(mappings))))
            edges = scratch.table(_to_undirected(relabel_edges(edges, mappings[-1])))
        # Compose from the coarsest level down so that the full account table is joined only once.
        members = checkpointed(
            reduce(
                lambda coarse, fine: compose_group_mappings(fine, coarse),
                reversed(mappings),
            )
        )
    components = members.groupBy("group").agg(
        F.min("node").alias("component_rk"), F.count("*").alias("component_size")
    )
    return skew_join(members, components, ["group"]).select(
        F.col("node").alias("account_rk"), "component_rk", "component_size"
    )


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge using a ``node`` to ``group`` mapping."""
    for endpoint in ("source", "target"):
        joined = skew_join(
            edges, mapping.select(F.col("node").alias(endpoint), "group"), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("group", endpoint)
    return edges


def compose_group_mappings(fine: DataFrame, coarse: DataFrame) -> DataFrame:
    """Remap each node's group in ``fine`` through ``coarse``, leaving unmatched groups unchanged."""
    parent_groups = coarse.select(
        F.col("node").alias("group"), F.col("group").alias("merged")
    )
    return skew_join(fine, parent_groups, ["group"]).select(
        "node", F.coalesce("merged", "group").alias("group")
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where("source != target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _choose_groups(edges: DataFrame, level: int) -> DataFrame:
    min_hash_neighbour = F.expr(f"min_by(target, xxhash64(target, {level}))").alias(
        "lowest"
    )
    nodes = (
        add_reverse_edges(edges)
        .groupBy("source")
        .agg(min_hash_neighbour, F.count("*").alias("neighbours"))
    )
    should_merge = f"xxhash64(lowest, {level}) < xxhash64(source, {level})"
    if level % 2:
        # Merging leaves contracts a star in one step. On every level, it would make an isolated pair swap forever.
        should_merge += " OR neighbours = 1"
    return nodes.selectExpr(
        "source AS node", f"if({should_merge}, lowest, source) AS group"
    )
