"""Align two tokenizers over a corpus and count links: pairs of token ids that end at the same byte offset.

The first pass aligns every document and counts links per task. A minimal perfect hash indexes the distinct id
pairs, so each task's counts become a dense vector, and the vectors are summed by tree aggregation. The second pass
aligns the documents again and looks up the count of each link. Individual tokens and links are never shuffled.

The vector size is bounded by the vocabularies, regardless of corpus size: when two tokens end at the same offset,
one is a byte suffix of the other, so the number of pairs is at most roughly the total bytes in both vocabularies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.aligner import B_BITS, Aligner
from daybook.llm.arrays import split_batches_by_bytes, sum_segments
from daybook.llm.perfect_hash import PerfectHash
from daybook.llm.rows import text_or_empty, use_small_arrow_batches
from daybook.llm.workers import cache_per_worker
from daybook.scratch import checkpointed

_COUNT_VECTOR_SCHEMA = "node long, counts binary"
_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to a byte-level tokenizer (A) and a SentencePiece model (B). The files are read only on the driver."""

    byte_file: str
    piece_file: str

    def aligner(self, spark: SparkSession) -> Callable[[], Aligner]:
        """Return a function that tasks call to get their worker's cached aligner."""
        definitions = (
            Path(self.byte_file).read_text(encoding="utf-8"),
            Path(self.piece_file).read_bytes(),
        )
        return cache_per_worker(spark, partial(Aligner, *definitions))


@dataclass(frozen=True)
class PairCounts:
    """Link counts per id pair, stored as a perfect hash table with a pair and a count in each slot."""

    function: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray

    @staticmethod
    def zeros(pairs: np.ndarray) -> PairCounts:
        """Create zero-initialised counts for the given distinct pairs."""
        perfect_hash = PerfectHash.build(_keys(pairs))
        return PairCounts(
            perfect_hash,
            pairs[np.argsort(perfect_hash.slots(_keys(pairs)))],
            np.zeros(len(pairs), np.int64),
        )

    @cached_property
    def is_best(self) -> np.ndarray:
        """Mask of the slots whose pair has the highest count for its B id, including ties."""
        b_ids = self.pairs % (1 << B_BITS)
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, self.counts)
        return self.counts == max_counts[b_ids]

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        """Return the slot of each pair, verified against the stored pair, or -1 if the pair is unknown."""
        slots = self.function.slots(_keys(pairs))
        return np.where(np.append(self.pairs, -1)[slots] == pairs, slots, -1)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary mapping: one row per pair with ``a_id``, ``b_id``, ``links`` and ``is_best``."""
        columns = [*np.divmod(self.pairs, 1 << B_BITS), self.counts, self.is_best]
        return spark.createDataFrame(
            pa.table(columns, ["a_id", "b_id", "links", "is_best"])
        )


def count_pairs(
    documents: DataFrame, tokenizers: TokenizerPair, fan_in: int = 32
) -> PairCounts:
    """Count links over every ``text``, without truncation. Each aggregation step sums at most ``fan_in`` vectors."""
    if fan_in < 2:
        raise ValueError("a task must add up at least two vectors")
    spark = documents.sparkSession
    use_small_arrow_batches(spark)
    count_partition = partial(_count_links, aligner=tokenizers.aligner(spark))
    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "pairs array<long>, links array<long>"
    )
    partial_counts = checkpointed(
        partial_counts.withColumn("node", F.spark_partition_id().cast("long"))
    )
    zero_counts = PairCounts.zeros(
        partial_counts.select(F.explode("pairs")).distinct().toArrow()[0].to_numpy()
    )
    if not len(zero_counts.pairs):
        return zero_counts

    broadcast_index = spark.sparkContext.broadcast(zero_counts)
    vectors = partial_counts.mapInArrow(
        lambda batches: _build_dense_vectors(batches, broadcast_index.value),
        _COUNT_VECTOR_SCHEMA,
    )
    max_node = partial_counts.agg(F.max("node")).first()[0]
    while max_node:
        by_parent = vectors.withColumn("node", F.expr(f"node div {fan_in}")).groupBy(
            "node"
        )
        vectors = by_parent.applyInArrow(_sum_vectors, _COUNT_VECTOR_SCHEMA)
        max_node = max_node // fan_in
    (root,) = vectors.collect()
    return replace(zero_counts, counts=np.frombuffer(root.counts, "<i8"))


def align_tokens(
    documents: DataFrame, tokenizers: TokenizerPair, counts: PairCounts | None = None
) -> DataFrame:
    """Align the A and B tokens of ``documents`` (``doc_id``, ``text``), returning one row per input row.

    Tokens are split into ``groups`` at the byte offsets where both tokenizers end a token, formatted as
    ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
    ``count_sum`` sums the links' ``counts``, which are computed from ``documents`` by default; unknown pairs count
    as 0. ``n_best`` is the number of links with the highest count for their B id, including ties. Special token
    strings are treated as plain text.

    A text that is null or empty, or that does not round-trip through both tokenizers, gets zero counts and empty
    ``groups``. Long texts are not truncated. Null ids and duplicate rows are aligned and counted like any other row.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    use_small_arrow_batches(spark)
    broadcast_counts = spark.sparkContext.broadcast(
        counts or count_pairs(documents, tokenizers)
    )
    aligner = tokenizers.aligner(spark)
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        lambda batches: _compute_alignment_stats(
            batches, aligner, broadcast_counts.value
        ),
        _ALIGNMENT_SCHEMA,
    )


def _keys(pairs: np.ndarray) -> np.ndarray:
    return pairs.astype(np.uint64)[:, None]


def _count_links(
    batches: Iterable[pa.RecordBatch], aligner: Callable[[], Aligner]
) -> Iterator[pa.RecordBatch]:
    totals = pa.table(dict.fromkeys(("values", "counts"), pa.array([], pa.int64())))
    for batch in split_batches_by_bytes(batches):
        batch_counts = pa.Table.from_struct_array(
            aligner().align(batch["text"]).links.flatten().value_counts()
        )
        grouped = pa.concat_tables([totals, batch_counts]).group_by(
            "values", use_threads=False
        )
        totals = grouped.aggregate([("counts", "sum")]).rename_columns(
            totals.column_names
        )
    if len(totals):
        yield pa.record_batch(
            {
                "pairs": [totals["values"].to_numpy()],
                "links": [totals["counts"].to_numpy()],
            }
        )


def _build_dense_vectors(
    batches: Iterable[pa.RecordBatch], zero_counts: PairCounts
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, pairs, link_counts in zip(
            batch["node"], batch["pairs"], batch["links"], strict=True
        ):
            slots = zero_counts.slots(pairs.values.to_numpy())
            vector = zero_counts.counts.astype("<i8")
            if (slots < 0).any():
                raise RuntimeError("a tallied pair is missing from the perfect hash")
            vector[slots] = link_counts.values.to_numpy()
            yield pa.record_batch({"node": [node], "counts": [vector.tobytes()]})


def _sum_vectors(children: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(vector.as_buffer(), "<i8") for vector in children["counts"]
    )
    return pa.table({"node": children["node"][:1], "counts": [total.tobytes()]})


def _compute_alignment_stats(
    batches: Iterable[pa.RecordBatch],
    aligner: Callable[[], Aligner],
    pair_counts: PairCounts,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        aligned = aligner().align(batch["text"])
        links = aligned.links.flatten().dictionary_encode()
        offsets = aligned.links.offsets.to_numpy()
        slots = pair_counts.slots(links.dictionary.to_numpy())[links.indices.to_numpy()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_a": aligned.n_a,
                "n_b": aligned.n_b,
                "n_groups": np.diff(offsets),
                "n_links": np.diff(offsets),
                "n_best": sum_segments(
                    np.append(pair_counts.is_best, False)[slots], offsets
                ),
                "count_sum": sum_segments(
                    np.append(pair_counts.counts, 0)[slots], offsets
                ),
                "groups": aligned.groups().cast(pa.string()),
            }
        )
