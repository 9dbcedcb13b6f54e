"""Trace funds along time-respecting paths in the payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.graph.links import (
    PartitionedAdjacency,
    add_reverse_edges,
    build_payment_edges,
)
from daybook.period import Period
from daybook.scratch import ScratchSpace, checkpointed


def trace_unknown_funds(
    postings: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Return the accounts reachable from unknown accounts, with the earliest arrival date and minimum hop count.

    Each transfer on a path must occur on or after the date of the previous one. After k iterations,
    every account has its earliest arrival date within k hops. Only accounts whose date improved in
    the last iteration are expanded, and the search stops when none improves.
    """
    transfers = build_payment_edges(
        postings.where(period.holds("oper_date") & (F.col("debet_amount") > 0)),
        "oper_date",
    )
    with ScratchSpace(postings.sparkSession) as scratch, PartitionedAdjacency(
        transfers.distinct(), scratch
    ) as graph:
        graph_accounts = (
            add_reverse_edges(graph.links)
            .select(F.col("source").alias("account_rk"))
            .distinct()
        )
        unknown_accounts = graph_accounts.join(
            accounts.select("account_rk").distinct(), "account_rk", "left_anti"
        )
        initial_state = {
            "first_reached": F.lit(period.first),
            "min_hops": F.lit(0),
            "improved": F.lit(True),
        }
        reached, hops = checkpointed(unknown_accounts.withColumns(initial_state)), 0
        while not reached.where("improved").isEmpty():
            hops += 1
            reached = checkpointed(_expand_one_hop(graph, reached, hops))
    return reached.where("min_hops > 0").drop("improved")


def _expand_one_hop(
    graph: PartitionedAdjacency, reached: DataFrame, hops: int
) -> DataFrame:
    arrivals = (
        graph.follow(reached.where("improved").select("account_rk", "first_reached"))
        .where("oper_date >= first_reached")
        .selectExpr(
            "target AS account_rk", "oper_date AS arrival", f"{hops} AS min_hops"
        )
    )
    return (
        reached.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("account_rk")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("first_reached", "arrival", "min_hops")
            )
        )
        .selectExpr(
            "account_rk",
            "least(first_reached, arrival) AS first_reached",
            "min_hops",
            "first_reached IS NULL OR arrival < first_reached AS improved",
        )
    )
