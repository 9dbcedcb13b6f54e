from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook import read_source
from daybook.defaults import MONTH
from daybook.graph.communities import detect_communities
from daybook.graph.components import find_connected_components
from daybook.graph.links import PartitionedAdjacency
from daybook.graph.offers import TIE_TOLERANCE, MoveCandidateGraph
from daybook.graph.rank import compute_flow_rank
from daybook.graph.rings import find_daily_cycles
from daybook.graph.tracing import trace_unknown_funds
from daybook.scratch import ScratchSpace
from daybook.sources.schemas import ACCOUNTS, LONG, POSTING_BODY, build_schema
from tests.results import assert_rows, collect_rows, fetch_sql_rows
from tests.tables import jan, table
from tests.work import measure_job

PAYMENTS_SQL = "SELECT debet_account_rk, credit_account_rk FROM postings WHERE debet_account_rk <> credit_account_rk"
POSTED_ACCOUNTS_SQL = "SELECT unnest([debet_account_rk, credit_account_rk]) FROM postings EXCEPT SELECT NULL"


def make_postings_df(spark, payments):
    """Create one posting per (payer, payee) or (payer, payee, day of January) tuple."""
    return table(
        spark,
        POSTING_BODY,
        [(jan(*day or [1]), payee, payer, 1, 1) for payer, payee, *day in payments],
    )


def reference_pagerank(payments):
    accounts = sorted({account for payment in payments for account in payment})
    node_index = {account: i for i, account in enumerate(accounts)}
    num_nodes = len(accounts)
    adjacency = np.zeros((num_nodes, num_nodes))
    for payer, payee in payments:
        adjacency[node_index[payee], node_index[payer]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(accounts, scores, strict=True))


def modularity(payments, membership):
    community_degree = Counter(
        membership[account] for payment in payments for account in payment
    )
    internal_edges = sum(
        membership[payer] == membership[payee] for payer, payee in payments
    )
    return internal_edges / len(payments) - sum(
        (degree / (2 * len(payments))) ** 2 for degree in community_degree.values()
    )


def reference_louvain(payments):
    """Run sequential Louvain: move one node at a time, then recurse on the graph of aggregated communities."""
    neighbours = defaultdict(Counter)
    for payer, payee in payments:
        neighbours[payer][payee] += 1
        neighbours[payee][payer] += 1
    degree = {node: edges.total() for node, edges in neighbours.items()}
    membership = {node: node for node in degree}
    community_degree = Counter(degree)
    moved = True
    while moved:
        moved = False
        for node in sorted(degree):
            community_degree[membership[node]] -= degree[node]
            weights = Counter({membership[node]: 0})
            for neighbour, weight in neighbours[node].items():
                weights[membership[neighbour]] += weight * (neighbour != node)
            gains = {
                candidate: 2 * len(payments) * w
                - degree[node] * community_degree[candidate]
                for candidate, w in weights.items()
            }
            best_community = max(gains, key=gains.get)
            moved, membership[node] = (
                moved or best_community != membership[node],
                best_community,
            )
            community_degree[best_community] += degree[node]
    if len(set(membership.values())) == len(membership):
        return membership
    next_level = reference_louvain(
        [(membership[payer], membership[payee]) for payer, payee in payments]
    )
    return {node: next_level[community] for node, community in membership.items()}


def test_long_chain_is_one_component_and_isolated_accounts_are_singletons(spark):
    payments = [*pairwise(range(300)), (1000, 1000), (1001, None)]
    expected = [
        *((account, 0, 300) for account in range(300)),
        (1000, 1000, 1),
        (1001, 1001, 1),
    ]
    assert_rows(find_connected_components(make_postings_df(spark, payments)), expected)


@pytest.mark.parametrize("bank", ["medium_bank", "broken_bank"])
def test_flow_rank_is_within_one_percent_of_exact_pagerank(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    scores = dict(
        collect_rows(compute_flow_rank(read_source(spark, data_dir, "postings")))
    )
    assert scores == pytest.approx(
        reference_pagerank(fetch_sql_rows(data_dir, PAYMENTS_SQL)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    "payments",
    [
        [(1, 2)],
        [(1, 2), (2, 1)],
        [*((payer, 0) for payer in range(100, 400)), *pairwise(range(12)), (11, 4)],
    ],
    ids=["dead end", "pair", "hub into a long cycle"],
)
def test_flow_rank_converges_on_graphs_with_dangling_nodes_or_cycles(spark, payments):
    assert dict(
        collect_rows(compute_flow_rank(make_postings_df(spark, payments)))
    ) == pytest.approx(reference_pagerank(payments), rel=0.01)


def test_earliest_arrival_path_can_differ_from_shortest_path(spark):
    accounts_df = table(
        spark, ACCOUNTS, [(account, None, None, None, None) for account in range(1, 7)]
    )
    payments = [
        (99, 3, 20),
        (99, 1, 2),
        (1, 2, 2),
        (2, 3, 5),
        (3, 4, 10),
        (3, 5, 20),
        (3, 6, 4),
        (4, 98, 11),
    ]
    assert_rows(
        trace_unknown_funds(make_postings_df(spark, payments), accounts_df, MONTH),
        [
            (1, jan(2), 1),
            (2, jan(2), 2),
            (3, jan(5), 1),
            (4, jan(10), 4),
            (5, jan(20), 2),
        ],
    )


def test_cycles_through_hub_match_brute_force(spark):
    rng = Random(6)
    payments = [tuple(rng.sample(range(25), 2)) for _ in range(150)]
    payments += [
        payment for account in range(25) for payment in ((12, account), (account, 12))
    ]
    counts = Counter(payments)
    expected = [
        (jan(1), a, b, c, counts[a, b] + counts[b, c] + counts[c, a])
        for a, b, c in permutations(range(25), 3)
        if a < min(b, c) and counts[a, b] and counts[b, c] and counts[c, a]
    ]
    assert_rows(find_daily_cycles(make_postings_df(spark, payments)), expected)


def test_detects_planted_communities_despite_hub_connected_to_all_nodes(spark):
    rng = Random(7)
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    payments = [
        pair
        for clique in cliques
        for pair in combinations(clique, 2)
        for _ in range(rng.randrange(1, 4))
    ]
    payments += [tuple(rng.sample(range(48), 2)) for _ in range(20)]
    payments += [(account, 1000) for account in range(48)] * 3
    rows = (
        detect_communities(make_postings_df(spark, payments))
        .where("account_rk != 1000")
        .collect()
    )
    assert {row.account_rk: row.community_rk for row in rows} == {
        a: clique[0] for clique in cliques for a in clique
    }
    assert all(
        row.community_size in (8, 9) and row.internal_share > 0.5 for row in rows
    )


def test_communities_cover_all_accounts_with_modularity_close_to_sequential_louvain(
    spark, medium_bank
):
    communities_df = detect_communities(
        read_source(spark, medium_bank, "postings")
    ).select("account_rk", "community_rk")
    payments = fetch_sql_rows(medium_bank, PAYMENTS_SQL)
    assert_rows(
        communities_df.select("account_rk"),
        fetch_sql_rows(medium_bank, POSTED_ACCOUNTS_SQL),
    )
    assert (
        modularity(payments, dict(collect_rows(communities_df)))
        >= 0.98 * modularity(payments, reference_louvain(payments))
        > 0.5
    )


def test_community_detection_does_not_shuffle_all_edges_per_iteration(spark):
    # Synthetic graph: 8 cliques of 100 accounts. Each account pays every other member of its clique once,
    # and the clique's first account 50 more times.
    payments_df = spark.range(800 * 150, numPartitions=2).selectExpr(
        "id DIV 150 AS debet_account_rk",
        "id DIV 15000 * 100 + if(id % 150 < 100, id % 150, 0) AS credit_account_rk",
    )
    expected = [
        (
            account,
            account // 100 * 100,
            100,
            2 * 99 + (50 if account % 100 else 50 * 99),
            1.0,
        )
        for account in range(800)
    ]
    assert (
        measure_job(
            spark, lambda: assert_rows(detect_communities(payments_df), expected)
        ).shuffled
        < 2.5 * 800 * 99
    )


def test_shortlist_includes_best_moves_with_exact_scores_when_hub_spans_partitions(
    spark,
):
    rng = Random(8)
    num_nodes = 15_000
    null_model_factor = 1e-5
    edges = {(0, node): rng.randrange(1, 4) for node in range(1, num_nodes)}
    edges |= {
        tuple(sorted(rng.sample(range(1, num_nodes), 2))): rng.randrange(1, 4)
        for _ in range(num_nodes)
    }
    membership = {node: rng.randrange(-20, 20) << 40 for node in range(num_nodes)}
    degree = Counter()
    community_degree = Counter()
    weights = {node: Counter({membership[node]: 0}) for node in membership}
    for edge, weight in edges.items():
        for node, neighbour in (edge, edge[::-1]):
            degree[node] += weight
            community_degree[membership[node]] += weight
            weights[node][membership[neighbour]] += weight

    def compute_gain(node, community):
        degree_without_node = (
            community_degree[community] - (community == membership[node]) * degree[node]
        )
        return (
            weights[node][community]
            - null_model_factor * degree[node] * degree_without_node
        )

    edges_df = table(
        spark,
        build_schema(source=LONG, target=LONG, weight=LONG),
        [(*edge, w) for edge, w in edges.items()],
    )
    nodes_df = table(
        spark,
        build_schema(node=LONG, degree=LONG, group=LONG, group_degree=LONG),
        [
            (node, degree[node], community, community_degree[community])
            for node, community in membership.items()
        ],
    )
    with ScratchSpace(spark) as scratch, MoveCandidateGraph(
        nodes_df, edges_df, scratch
    ) as graph:
        candidates = graph.shortlist(nodes_df, null_model_factor).select(
            "target", "group", "at_home", "fit", F.spark_partition_id()
        )
        candidates = collect_rows(candidates)
    best_gain = {
        node: max(compute_gain(node, community) for community in communities)
        for node, communities in weights.items()
    }
    best_moves = {
        (node, community)
        for node in weights
        for community in weights[node]
        if compute_gain(node, community) >= best_gain[node] - TIE_TOLERANCE
    }
    assert best_moves <= {candidate[:2] for candidate in candidates}
    assert all(
        gain == compute_gain(node, community)
        for node, community, _, gain, _ in candidates
    )
    assert sorted(candidate[:2] for candidate in candidates if candidate[2]) == sorted(
        membership.items()
    )
    assert len({partition_id for node, *_, partition_id in candidates if node == 0}) > 1


def test_hub_edges_are_spread_across_partitions_and_all_traversed(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = spark.range(240_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS source", "id AS target"
    )
    with ScratchSpace(spark) as scratch, PartitionedAdjacency(
        edges_df, scratch
    ) as graph:
        traversed_df = graph.follow(spark.range(-1, 240_000).toDF("account_rk"))
        partition_sizes = [
            count
            for _, count in collect_rows(
                traversed_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 240_000 and max(partition_sizes) < 240_000 / 3
