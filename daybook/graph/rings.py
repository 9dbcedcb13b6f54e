"""Detection of same-day payment cycles among three accounts (directed triangles)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.graph.links import add_reverse_edges, build_payment_edges
from daybook.operators.skew import skew_join
from daybook.scratch import ScratchSpace, checkpointed


def find_daily_cycles(postings: DataFrame) -> DataFrame:
    """Return each day's three-account cycles in payment order, smallest key first, with their posting counts.

    Joining a hub's payers to its payees would be quadratic. Instead, accounts are ranked by degree,
    and each daily adjacency list keeps only higher-ranked neighbours. List length is bounded by the
    square root of twice the edge count, and a hub's list is nearly empty. Each cycle is found
    exactly once, by intersecting the adjacency lists of its two lowest-ranked accounts.
    """
    payments = build_payment_edges(
        postings.where(F.col("oper_date").isNotNull() & (F.col("debet_amount") > 0)),
        "oper_date",
    )
    with ScratchSpace(postings.sparkSession) as scratch:
        edges = scratch.table(payments.groupBy("oper_date", "source", "target").count())
        neighbours = scratch.table(_get_higher_ranked_neighbours(edges, scratch))
        target_payees = neighbours.where("size(payees) > 0").selectExpr(
            "oper_date", "account AS target", "payees"
        )
        source_payers = neighbours.where("size(payers) > 0").selectExpr(
            "oper_date", "account AS source", "payers"
        )
        candidate_edges = skew_join(
            edges, target_payees, ["oper_date", "target"], how="inner"
        )
        candidate_edges = skew_join(
            candidate_edges, source_payers, ["oper_date", "source"], how="inner"
        )
        return checkpointed(_find_directed_triangles(candidate_edges))


def _get_higher_ranked_neighbours(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Collect the higher-ranked ``payees`` and ``payers`` per day and ``account``, each with its posting count."""
    degrees = scratch.table(add_reverse_edges(edges).groupBy("source").count())
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_links"), [endpoint]
        )
    ranked = edges.withColumn(
        "upward", F.array("source_links", "source") < F.array("target_links", "target")
    )
    return ranked.groupBy(
        "oper_date", F.expr("if(upward, source, target)").alias("account")
    ).agg(
        F.expr(
            "collect_list(struct(target AS account, count)) FILTER (WHERE upward)"
        ).alias("payees"),
        F.expr(
            "collect_list(struct(source AS account, count)) FILTER (WHERE NOT upward)"
        ).alias("payers"),
    )


def _find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Return one cycle per edge and ``top`` account that is both a payee of the target and a payer of the source."""

    def get_top_posting_count(name: str) -> Column:
        return F.element_at(
            F.col(name),
            F.array_position(F.col(f"{name}.account"), F.col("top")).cast("int"),
        )["count"]

    node_columns = ["source", "target", "top"]
    cycle = F.least(
        *(F.array(*node_columns[start:], *node_columns[:start]) for start in range(3))
    )
    return edges.withColumn(
        "top", F.explode(F.array_intersect("payees.account", "payers.account"))
    ).select(
        "oper_date",
        *(
            cycle[i].alias(f"{ordinal}_account_rk")
            for i, ordinal in enumerate(("first", "second", "third"))
        ),
        (
            F.col("count")
            + get_top_posting_count("payees")
            + get_top_posting_count("payers")
        ).alias("posting_count"),
    )
