"""Temperature sampling: each source is sampled in proportion to a power of its token share.

Exponent 1 preserves the natural shares and exponent 0 makes them uniform. The exponent is found by
bisection, and the resulting weights are converted to token budgets. Each source is hashed into small blocks,
the blocks are permuted again for every epoch, and they are taken in that order until the budget is used up. As a
result, no document is repeated before its whole source has been sampled, and no source is sorted in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import cumulative_window
from daybook.llm.rows import document_key, filter_documents_by_key, text_or_empty
from daybook.operators.ordered import with_running_total
from daybook.operators.skew import broadcast_if_small, skew_join, repeat_rows
from daybook.scratch import checkpointed

_BISECTION_STEPS = 60
_BLOCK_ROWS = 64


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a temperature-sampled data mixture.

    ``budget`` is the mixture size as a multiple of the corpus token count. ``flatten`` interpolates the target
    entropy of the weights between that of the natural shares (0) and that of uniform shares (1). The exponent is
    limited so that no source is sampled more than ``max_epochs`` times. ``seed`` controls block assignment and
    permutation.

    With ``fill``, ``budget`` is only the minimum size. The weights are unchanged, and the mixture is scaled up
    to the largest size that satisfies them within ``max_epochs``.
    """

    budget: float = 1.0
    flatten: float = 0.75
    max_epochs: float = 4.0
    seed: int = 0
    fill: bool = False

    def __post_init__(self) -> None:
        if not (0 < self.budget <= self.max_epochs and 0 <= self.flatten <= 1):
            raise ValueError(
                "the budget must be positive and within max_epochs, and flatten between 0 and 1"
            )

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Return the exponent for a corpus in which ``source_counts[i]`` sources have ``sizes[i]`` tokens each."""

        def weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (source_counts @ sizes**exponent)

        def entropy(exponent: float) -> float:
            return -source_counts @ (weights(exponent) * np.log(weights(exponent)))

        def peak_epochs(exponent: float) -> float:
            return (
                self.budget
                * (source_counts @ sizes)
                * (weights(exponent) / sizes).max()
            )

        target_entropy = (1 - self.flatten) * entropy(1) + self.flatten * entropy(0)
        return _find_min_exponent(
            lambda exponent: entropy(exponent) <= target_entropy
            and peak_epochs(exponent) <= self.max_epochs
        )

    def tokens(
        self, sizes: np.ndarray, source_counts: np.ndarray, exponent: float
    ) -> float:
        """Return the total number of tokens to sample from the corpus at the given exponent."""
        if self.fill and len(sizes):
            return float(
                self.max_epochs
                * (source_counts @ sizes**exponent)
                * (sizes ** (1 - exponent)).min()
            )
        return float(self.budget * (source_counts @ sizes))


def sample_with_temperature(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row for each time a row of ``documents`` (``doc_id``, ``text``, ``source``) is sampled.

    The output columns are ``doc_id``, ``source``, ``tokens``, ``epoch`` (zero-based), ``progress``, the source's
    ``weight``, the ``exponent`` and the document's ``key``. ``progress`` is the fraction of the source's budget used
    so far, so ordering by it interleaves the sources according to their weights. Each source meets its budget to
    within half a document: the document that crosses the limit is included if more than half of it fits.

    ``token_count`` gives each row's token count, by default the number of words in the full text plus one end token.
    Null and empty texts, and counts that are null or below 1, count as 1. A null source is treated as a separate
    source. Null ids and duplicate rows are sampled like any other, and sources of equal size get equal weights.
    Other columns are ignored, and empty input gives empty output. The result does not depend on row order or
    partitioning.
    """
    return _sample_rows(
        _assign_sampling_keys(documents, config.seed, token_count), config
    )


def mix_sources(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the rows of ``documents`` with all columns, once for each time ``sample_with_temperature`` samples them."""
    rows = _assign_sampling_keys(documents, config.seed, token_count)
    return filter_documents_by_key(
        documents, rows, _sample_rows(rows, config), also=["source"]
    )


def _assign_sampling_keys(
    documents: DataFrame, seed: int, token_count: Column | None
) -> DataFrame:
    num_tokens = (
        F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1
        if token_count is None
        else token_count
    )
    doc_sizes = documents.select(
        document_key(["source"]),
        F.struct("source").alias("origin"),
        F.greatest(num_tokens.cast("long"), F.lit(1)).alias("tokens"),
    )
    # Number duplicate rows so that they hash to different blocks.
    numbered_rows = repeat_rows(
        doc_sizes.groupBy(*doc_sizes.columns).count(), F.col("count")
    )
    sampling_key = F.xxhash64("key", "tokens", "copy_no", F.lit(seed))
    return checkpointed(
        numbered_rows.select(*doc_sizes.columns, sampling_key.alias("ticket"))
    )


def _sample_rows(rows: DataFrame, config: MixtureConfig) -> DataFrame:
    source_stats = rows.groupBy("origin").agg(
        F.sum("tokens").alias("size"), F.count("*").alias("rows")
    )
    source_stats = broadcast_if_small(
        _add_token_budgets(checkpointed(source_stats), config)
    )

    block_rows = skew_join(
        rows, source_stats.select("origin", "rows"), ["origin"], how="inner"
    ).selectExpr(*rows.columns, f"pmod(ticket, ceil(rows / {_BLOCK_ROWS})) AS block")
    block_window = cumulative_window(
        Window.partitionBy("origin", "block", "epoch").orderBy(
            F.xxhash64("ticket", "epoch")
        )
    )
    tokens_at_midpoint = (
        F.col("before") + F.sum("tokens").over(block_window) - F.col("tokens") / 2
    )
    return (
        block_rows.join(
            _select_blocks(block_rows, source_stats, config.seed), ["origin", "block"]
        )
        .withColumn("progress", tokens_at_midpoint / F.col("budget"))
        .where("progress < 1")
        .select(
            "key.doc_id",
            "origin.source",
            "tokens",
            "epoch",
            "progress",
            "weight",
            "exponent",
            "key",
        )
    )


def _add_token_budgets(source_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    # Group by size to bound the collect: T tokens allow at most sqrt(2T) distinct sizes, regardless of source count.
    histogram = source_stats.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (
        histogram[name].to_numpy().astype(float) for name in ("size", "count")
    )
    exponent = config.exponent(sizes, counts) if len(sizes) > 1 else 1.0
    weight = F.pow("size", F.lit(exponent)) / float(counts @ sizes**exponent)
    budget = weight * config.tokens(sizes, counts, exponent)
    return source_stats.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _select_blocks(
    block_rows: DataFrame, source_stats: DataFrame, seed: int
) -> DataFrame:
    """Return each (block, epoch) that starts within budget, with the source's token count sampled ``before`` it."""
    blocks = block_rows.groupBy("origin", "block").agg(
        F.sum("tokens").alias("block_tokens")
    )
    epochs = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("size")).cast("int") - 1)
    )
    candidate_blocks = skew_join(
        blocks, source_stats, ["origin"], how="inner"
    ).withColumn("epoch", epochs)
    sort_keys = ["epoch", F.xxhash64("origin", "block", "epoch", F.lit(seed)), "block"]
    return (
        with_running_total(
            candidate_blocks, ["origin"], sort_keys, "block_tokens", "through"
        )
        .withColumn("before", F.col("through").cast("long") - F.col("block_tokens"))
        .where("before < budget")
        .select("origin", "block", "epoch", "before", "budget", "weight", "exponent")
    )


def _find_min_exponent(is_feasible: Callable[[float], bool]) -> float:
    """Bisect for the smallest feasible exponent up to 1, assuming that all larger ones are also feasible."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if is_feasible(middle) else (middle, high)
    return high
