"""PageRank over the payment graph, weighted by the number of postings.

Let ``A`` be the transition matrix scaled by ``damping``. The scores are proportional to the
solution of ``y = 1 + A y``. Dangling nodes (accounts with no outgoing payments) need no special
handling: redistributing their value uniformly only rescales that solution.

If every entry of the residual ``1 + A y - y`` is within ``e`` of 0, every entry of ``y`` has a
relative error of at most ``e``. This is the convergence criterion, so accuracy is guaranteed
for each account and does not depend on a fixed number of iterations.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.graph.links import (
    PartitionedAdjacency,
    add_reverse_edges,
    build_payment_edges,
)
from daybook.operators.skew import skew_join
from daybook.scratch import ScratchSpace, checkpointed

_STEPS_PER_CYCLE = 6
_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(_STEPS_PER_CYCLE + 1)]


def compute_flow_rank(
    postings: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each account's PageRank score to within a relative error of ``tolerance``. Scores sum to 1."""
    if not (0 <= damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    edge_counts = build_payment_edges(postings).groupBy("source", "target").count()
    out_degrees = edge_counts.groupBy("source").agg(F.sum("count").alias("paid"))
    transitions = skew_join(edge_counts, out_degrees, ["source"]).select(
        "source", "target", (damping * F.col("count") / F.col("paid")).alias("share")
    )
    # Normalising by the total, which has the same relative error bound, can double the error.
    residual_threshold = tolerance / (2 + tolerance)
    with ScratchSpace(postings.sparkSession) as scratch, PartitionedAdjacency(
        transitions, scratch
    ) as graph:
        accounts = (
            add_reverse_edges(graph.links)
            .select(F.col("source").alias("account_rk"))
            .distinct()
        )
        state = checkpointed(
            accounts.withColumns({"value": F.lit(0.0), "residual": F.lit(1.0)})
        )
        max_residual, total = (1.0 if graph.size else 0.0), 1.0
        while max_residual > residual_threshold:
            state, max_residual, total = _extrapolate(
                _run_power_iterations(graph, state)
            )
    return state.select("account_rk", (F.col("value") / total).alias("score"))


def _run_power_iterations(graph: PartitionedAdjacency, state: DataFrame) -> DataFrame:
    """Return each account's value and its residuals after 0, 1, 2, ... steps of power iteration."""
    residuals = state.select("account_rk", "residual")
    history = state.withColumnRenamed("residual", _RESIDUAL_COLUMNS[0])
    payee = F.col("target").alias("account_rk")
    next_residual = F.expr("sum(residual * share)").alias("residual")
    for name in _RESIDUAL_COLUMNS[1:]:
        residuals = checkpointed(
            graph.follow(residuals).groupBy(payee).agg(next_residual)
        )
        history = history.unionByName(
            residuals.withColumnRenamed("residual", name), allowMissingColumns=True
        )
    aggregations = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("value", *_RESIDUAL_COLUMNS)
    ]
    return checkpointed(history.groupBy("account_rk").agg(*aggregations))


def _extrapolate(history: DataFrame) -> tuple[DataFrame, float, float]:
    """Extrapolate from the iterates and return the new state, its maximum absolute residual and its total value.

    Reduced rank extrapolation (Sidi, 2008) finds the combination that minimises the squared residual,
    which saves over half of the iterations. The last iterate is used instead whenever its residual has
    a smaller L1 norm, so convergence is never slower than plain power iteration.
    """
    size = len(_RESIDUAL_COLUMNS)
    pairs = list(combinations_with_replacement(range(size), 2))
    products = history.selectExpr(
        *(f"sum({_RESIDUAL_COLUMNS[i]} * {_RESIDUAL_COLUMNS[j]})" for i, j in pairs)
    ).first()
    gram = np.zeros((size, size))
    for (i, j), product in zip(pairs, products, strict=True):
        gram[i, j] = gram[j, i] = product
    # Solve least squares subject to the weights summing to 1.
    system = np.block(
        [
            [gram / gram.max(), np.ones((size, 1))],
            [np.ones((1, size)), np.zeros((1, 1))],
        ]
    )
    weights = np.linalg.lstsq(system, np.eye(size + 1)[-1])[0][:size]

    candidates = [
        _combine_iterates(weights / weights.sum()),
        _combine_iterates(np.eye(size)[-1]),
    ]
    metrics = [
        F.struct(F.sum(F.abs(resid)), F.max(F.abs(resid)), F.sum(value))
        for value, resid in candidates
    ]
    results = zip(history.agg(*metrics).first(), candidates, strict=True)
    (_, max_residual, total), (value, residual) = min(
        results, key=lambda result: result[0][0]
    )
    return (
        history.select("account_rk", value.alias("value"), residual.alias("residual")),
        max_residual,
        total,
    )


def _combine_iterates(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the value and residual of a weighted mean of the iterates. Each step adds its residual to the value."""

    def combine_residuals(coeffs: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{name} * {coeff:.17e}"
                for name, coeff in zip(_RESIDUAL_COLUMNS, coeffs, strict=True)
            )
        )

    return F.col("value") + combine_residuals(
        1 - np.cumsum(weights)
    ), combine_residuals(weights)
