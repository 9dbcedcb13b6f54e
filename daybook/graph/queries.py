"""Predefined queries that run the graph analyses on the sources in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from daybook.defaults import MONTH
from daybook.graph.communities import detect_communities
from daybook.graph.components import find_connected_components
from daybook.graph.rank import compute_flow_rank
from daybook.graph.rings import find_daily_cycles
from daybook.graph.tracing import trace_unknown_funds
from daybook.period import Period
from daybook.sources.ledger import read_source


def account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment graph, which reveal isolated groups of accounts."""
    return find_connected_components(read_source(spark, data_dir, "postings"))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly transact with each other."""
    return detect_communities(read_source(spark, data_dir, "postings"))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the payment graph."""
    return compute_flow_rank(read_source(spark, data_dir, "postings"))


def funds_trace(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Trace the possible destinations of funds paid out of unknown accounts."""
    postings, accounts = (
        read_source(spark, data_dir, name) for name in ("postings", "accounts")
    )
    return trace_unknown_funds(postings, accounts, period)


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account payment cycles that inflate a day's turnover."""
    return find_daily_cycles(read_source(spark, data_dir, "postings"))
