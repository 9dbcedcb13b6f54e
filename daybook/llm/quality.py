"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages. The model is trained on a bounded sample of labelled documents. Scoring
processes every passage of every document in the scan task, without a shuffle. Python workers return only
the scores; the input rows stay buffered in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import before
from daybook.llm.arrays import (
    release_idle_memory,
    split_batches_by_bytes,
    split_array_by_bytes,
)
from daybook.llm.attention import AttentionModel
from daybook.llm.passages import NUM_FEATURES, encode_passages
from daybook.llm.rows import (
    text_or_empty,
    unpack_row_struct,
    use_small_arrow_batches,
    row_struct,
)
from daybook.scratch import checkpointed

# Passage feature extraction needs about 30 times as much memory as the input text.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model (a few thousand weights) and the passage length it was trained with."""

    model: AttentionModel
    passage_words: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 6_000,
        max_passages: int = 100_000,
        passage_words: int = 64,
        steps: int = 600,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit to ``labels`` (``doc_id``, ``label``) using only the text of ``documents`` (``doc_id``, ``text``).

        The training sample is bounded: whole labelled documents are selected in order of their hashed ids until
        either ``max_documents`` or ``max_passages`` is reached.

        Null ids and labels other than 0 and 1 are ignored. Multiple labels for an id are averaged. If an id has
        multiple texts, the last in sort order is used. With no training data, all scores are 0.5.
        """
        use_small_arrow_batches(documents.sparkSession)
        sampled_labels = checkpointed(
            labels.where(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .join(documents.select("doc_id").distinct(), "doc_id")
            .withColumn("ticket", F.xxhash64("doc_id", F.lit(seed)))
            .orderBy("ticket")
            .limit(max_documents)
        )
        texts = documents.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                features, offsets = encode_passages(batch["text"], passage_words)
                bags = pa.ListArray.from_arrays(
                    offsets * NUM_FEATURES, features.ravel()
                )
                yield batch.drop_columns("text").append_column("bag", bags)

        deduplicated = texts.groupBy("ticket", "label").agg(F.max("text").alias("text"))
        encoded = checkpointed(
            deduplicated.mapInArrow(
                encode_batches, "ticket long, label double, bag array<float>"
            )
        )
        prior_passages = F.sum("passages").over(before(Window.orderBy("ticket")))
        sizes = encoded.select(
            "ticket", (F.size("bag") / NUM_FEATURES).alias("passages")
        ).withColumn("earlier", prior_passages)
        within_limit = sizes.where(
            F.coalesce("earlier", F.lit(0)) < max_passages
        ).select("ticket")
        sample = (
            encoded.join(F.broadcast(within_limit), "ticket")
            .toArrow()
            .sort_by("ticket")
        )

        model = AttentionModel.untrained(NUM_FEATURES, seed)
        if len(sample):
            bags = [
                bag.values.to_numpy().reshape(-1, NUM_FEATURES) for bag in sample["bag"]
            ]
            model = model.trained(bags, sample["label"].to_numpy(), steps, seed)
        return cls(model, passage_words)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a quality ``score`` from 0 to 1 and per-passage ``attention`` weights for each row's ``text``.

        Null and blank texts are scored as one empty passage, and long texts are not truncated. Identical texts
        get the same score up to rounding, and duplicate rows are preserved. Other columns are kept unless they
        share a name with an output column. Empty input produces empty output.
        """
        use_small_arrow_batches(documents.sparkSession)
        predictions = documents.select(row_struct(), self._verdict().alias("verdict"))
        return unpack_row_struct(
            predictions,
            {name: F.col("verdict")[name] for name in ("score", "attention")},
        )

    def accepted(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose ``score`` is at least ``threshold``, with all columns unchanged."""
        use_small_arrow_batches(documents.sparkSession)
        return documents.where(self._verdict()["score"] >= threshold)

    def _verdict(self) -> Column:
        model = self.model
        passage_words = self.passage_words

        def predict_chunk(texts: pa.Array) -> pa.Array:
            features, offsets = encode_passages(texts, passage_words)
            scores, weights = model.predict(features, offsets)
            attention = pa.ListArray.from_arrays(offsets, weights.astype(np.float32))
            return pa.StructArray.from_arrays(
                [scores, attention], ["score", "attention"]
            )

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    list(map(predict_chunk, split_array_by_bytes(texts, _BATCH_BYTES)))
                )
            release_idle_memory()

        return F.arrow_udf(
            predict_batches, "struct<score: double, attention: array<float>>"
        )(text_or_empty())
