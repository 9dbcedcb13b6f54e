from itertools import pairwise

from daybook.llm import components
from daybook.llm.components import find_connected_components
from daybook.scratch import checkpointed
from tests.llm.corpus import make_df, reference_components
from tests.results import collect_rows

EDGE_SCHEMA = "source long, target long"


def test_chain_grid_and_star_graphs_exceeding_block_size_converge_in_few_levels(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    chain = list(pairwise(range(3000)))
    grid = [(10_000 + i, 10_000 + i + step) for i in range(900) for step in (1, 30)]
    star = [(2**63 - 1, -leaf) for leaf in range(1, 2000)]
    edges = [
        *chain,
        *grid,
        *star,
        *((20_000 + 2 * i, 20_001 + 2 * i) for i in range(200)),
        (50_000, 50_000),
    ]
    checkpoint_calls = []
    monkeypatch.setattr(
        components,
        "checkpointed",
        lambda df: checkpoint_calls.append(df) or checkpointed(df),
    )

    actual = collect_rows(
        find_connected_components(
            make_df(spark, edges, EDGE_SCHEMA).repartition(8), block_links=200
        )
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(component_id in expected[node] for node, component_id in actual)
    assert len({component_id for _, component_id in actual}) == 204
    assert 2 < len(checkpoint_calls) < 15


def test_empty_edge_list_returns_no_components(spark):
    assert find_connected_components(make_df(spark, [], EDGE_SCHEMA)).isEmpty()
