"""Account community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

The method maximises modularity: the fraction of intra-community postings minus the fraction expected
by chance. Unlike label propagation, this discounts edges to the bank's own accounts, which transact
with everyone and would otherwise merge all clients into one community.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.graph.components import compose_group_mappings, relabel_edges
from daybook.graph.links import build_payment_edges
from daybook.graph.offers import TIE_TOLERANCE, MoveCandidateGraph
from daybook.operators.legs import explode_posted_accounts
from daybook.operators.skew import skew_join
from daybook.scratch import ScratchSpace, checkpointed
from daybook.session import bounded_tasks


def detect_communities(
    postings: DataFrame, resolution: float = 1.0, tolerance: float = 1e-4
) -> DataFrame:
    """Assign every account in ``postings`` to a community. Isolated accounts form singleton communities.

    ``community_rk`` is the community's smallest account key and ``community_size`` its number of accounts.
    ``posting_count`` counts postings with other accounts; ``internal_share`` is the intra-community fraction.
    Nodes move between communities until an iteration improves modularity by no more than ``tolerance``.
    Each community is then contracted into one node of the next level, until a level produces no merges.
    A higher ``resolution`` gives smaller communities.
    """
    spark = postings.sparkSession
    with ScratchSpace(spark) as scratch:
        with bounded_tasks(spark, postings.count()):
            account_edges = scratch.table(
                _merge_parallel_edges(
                    build_payment_edges(postings, F.lit(1).alias("weight"))
                )
            )
        endpoints = account_edges.selectExpr(
            "stack(2, source, target) AS node", "weight"
        )
        nodes = scratch.table(
            endpoints.groupBy("node").agg(F.sum("weight").alias("degree"))
        )
        total_degree = nodes.agg(F.sum("degree")).first()[0] or 1
        accounts = explode_posted_accounts(postings).dropna().distinct()
        edges, mappings = account_edges, [
            accounts.selectExpr("account_rk AS node", "account_rk AS group")
        ]
        while True:
            with MoveCandidateGraph(nodes, edges, scratch) as graph:
                assignment = _move_nodes(
                    graph,
                    nodes,
                    resolution / total_degree,
                    tolerance * total_degree,
                    scratch,
                )
            if assignment is None:
                break
            mappings.append(assignment.select("node", "group"))
            nodes = scratch.table(
                assignment.groupBy(F.col("group").alias("node")).agg(
                    F.sum("degree").alias("degree")
                )
            )
            edges = scratch.table(
                _merge_parallel_edges(relabel_edges(edges, assignment))
            )
        membership = scratch.table(
            reduce(
                lambda coarse, fine: compose_group_mappings(fine, coarse),
                reversed(mappings),
            )
        )
        return checkpointed(_add_community_stats(account_edges, membership))


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Sum weights into one undirected edge per node pair. Self-loops are dropped and count only towards degree."""
    pairs = edges.where("source != target").groupBy(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return pairs.agg(F.sum("weight").alias("weight"))


def _move_nodes(
    graph: MoveCandidateGraph,
    nodes: DataFrame,
    chance: float,
    min_gain: float,
    scratch: ScratchSpace,
) -> DataFrame | None:
    """Run the local moving phase: start from singletons and move nodes to their best neighbouring ``group``.

    ``chance`` scales the expected-weight term of modularity (resolution / total degree).
    Returns the best assignment found, or None if no iteration improves on the singletons.
    """
    nodes = nodes.withColumn("group", F.col("node"))
    best_assignment, best_score = None, None
    while True:
        proposals = checkpointed(_propose_moves(graph, nodes, chance))
        # The sum of home_fit over all nodes equals modularity, up to a constant offset and a scale factor.
        score, num_moves = proposals.agg(F.sum("home_fit"), F.count("wish")).first()
        if best_score is not None and score > best_score:
            best_assignment = nodes
        if not num_moves or (best_score is not None and score <= best_score + min_gain):
            return best_assignment
        nodes = scratch.table(_accept_moves(proposals, chance))
        best_score = score


def _propose_moves(
    graph: MoveCandidateGraph, nodes: DataFrame, chance: float
) -> DataFrame:
    """Return each node's proposed group (``wish``, null to stay) and the gain from moving there (``benefit``)."""
    group_degrees = nodes.groupBy("group").agg(F.expr("sum(degree) AS group_degree"))
    members = skew_join(nodes.select("node", "group"), group_degrees, ["group"])
    # Break ties deterministically with a hash scaled far below the weight of one posting.
    best_candidates = (
        graph.shortlist(members, chance)
        .withColumn("gain", F.expr("fit + hash(target, group) * 1e-16"))
        .groupBy("target", "degree")
        .agg(
            F.expr("max(gain) AS best_gain"),
            *(
                F.expr(f"max_by({name}, gain) AS best_{name}")
                for name in ("group", "group_degree")
            ),
            *(
                F.expr(f"max(if(at_home, {name}, NULL)) AS home_{name}")
                for name in ("group", "group_degree", "gain", "fit")
            ),
        )
    )
    # Nodes move simultaneously, so two that dominate their groups could swap indefinitely. To prevent
    # this, such a node may only move to a larger group.
    is_larger_group = (
        "array(best_group_degree, best_group) > array(home_group_degree, home_group)"
    )
    should_move = f"best_gain > home_gain + {TIE_TOLERANCE:e} AND ({is_larger_group} OR home_group_degree > 2 * degree)"
    return best_candidates.selectExpr(
        "target AS node",
        "degree",
        "home_group",
        "home_fit",
        f"if({should_move}, best_group, NULL) AS wish",
        "best_gain - home_gain AS benefit",
    )


def _accept_moves(proposals: DataFrame, chance: float) -> DataFrame:
    """Apply the highest-gain move into each group, plus any that still gain if all moves into that group happen."""
    best_move = F.max(F.struct("benefit", "node")).alias("keenest")
    moves = proposals.where("wish IS NOT NULL")
    group_stats = moves.groupBy("wish").agg(best_move, F.sum("degree").alias("influx"))
    is_accepted = (
        f"node = keenest.node OR benefit > {chance:.17e} * degree * (influx - degree)"
    )
    resolved = skew_join(moves, group_stats, ["wish"]).selectExpr(
        "node", "degree", f"if({is_accepted}, wish, home_group)"
    )
    return (
        proposals.where("wish IS NULL")
        .selectExpr("node", "degree", "home_group AS group")
        .union(resolved)
    )


def _add_community_stats(account_edges: DataFrame, membership: DataFrame) -> DataFrame:
    internal_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0)
    account_stats = (
        relabel_edges(
            account_edges.selectExpr("*", "source AS one", "target AS other"),
            membership,
        )
        .selectExpr("*", "stack(2, one, other) AS account_rk")
        .groupBy("account_rk")
        .agg(
            F.sum("weight").alias("posting_count"),
            (F.sum(internal_weight) / F.sum("weight")).alias("internal_share"),
        )
    )
    groups = membership.groupBy("group").agg(
        F.min("node").alias("community_rk"), F.count("*").alias("community_size")
    )
    members = membership.withColumnRenamed("node", "account_rk").join(
        account_stats, "account_rk", "left"
    )
    return skew_join(members.fillna({"posting_count": 0}), groups, ["group"]).select(
        "account_rk",
        "community_rk",
        "community_size",
        "posting_count",
        "internal_share",
    )
