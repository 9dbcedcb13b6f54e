"""Exact deduplication against a minimal perfect hash of the digests seen so far.

The index is a table with one row per shard. It holds a perfect hash function and, for each slot, the full
SHA-256 digest, the locator of the retained row (the winner) and the size of its duplicate group. Each row of a
batch is looked up in its shard, and matches only if the slot's full digest equals its own. Matched rows increase
the group size and replace the winner if they outrank it. Unmatched rows are grouped by digest and inserted as new
slots. Before a row is reported as a duplicate, its text is verified against the winner's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.llm.arrays import flatten_strings
from daybook.llm.perfect_hash import PerfectHash
from daybook.llm.rows import (
    KEY_TYPE,
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from daybook.llm.sieve import sparse_lookup
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions
from daybook.sources.schemas import create_empty_df

SHARD_ROWS = 50_000

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Locators sort by retention priority: most code points, then smallest id, then earliest ingested.
_LOCATOR_TYPE = f"struct<brevity: int, key: {KEY_TYPE}, batch: int, serial: bigint>"
_SLOT_TYPE = f"struct<winner: {_LOCATOR_TYPE}, first_batch: int, group_size: bigint>"
_SHARD_SCHEMA = f"shard long, sizes array<bigint>, bits binary, digests binary, slots array<{_SLOT_TYPE}>"
_LOOKUP_SCHEMA = f"locator {_LOCATOR_TYPE}, digest binary, slot {_SLOT_TYPE}"


class StaleIndexError(RuntimeError):
    """Raised when a locator points to a document that is missing or no longer matches its digest."""


@dataclass(frozen=True)
class DedupHistory:
    """Previously ingested documents and the index over their distinct digests.

    The index is an ordinary table: write it after a batch and read it for the next. ``documents`` only needs to
    contain the retained rows.
    """

    documents: DataFrame
    index: DataFrame

    @staticmethod
    def of(documents: DataFrame, shard_rows: int = SHARD_ROWS) -> DedupHistory:
        """Index ``documents`` as the first batch."""
        return DedupHistory(
            documents,
            _upsert_index(
                _create_empty_index(documents.sparkSession),
                _compute_digests(documents, 0),
                0,
                shard_rows,
            )[0],
        )

    def take_in(
        self, documents: DataFrame, shard_rows: int = SHARD_ROWS
    ) -> DedupBatchResult:
        """Ingest a batch, deduplicating it as ``find_exact_duplicates`` would together with all earlier rows."""
        batch_id = self.index.agg(F.max("last_batch") + 1).first()[0] or 0
        rows = _compute_digests(documents, batch_id)
        index, displaced = _upsert_index(self.index, rows, batch_id, shard_rows)
        rows_with_slots = checkpointed(_lookup_slots(rows, index, shard_rows))
        texts = _select_texts(self.documents, earlier=True).union(
            _select_texts(documents, earlier=False)
        )
        _verify_duplicate_texts(rows_with_slots.unionByName(displaced), texts, batch_id)
        corpus = self.documents.select("doc_id", "text").union(
            documents.select("doc_id", "text")
        )
        return DedupBatchResult(
            _select_decisions(rows_with_slots),
            _select_decisions(displaced).select("doc_id", "keep_id"),
            DedupHistory(corpus, index),
        )


@dataclass(frozen=True)
class DedupBatchResult:
    """A batch's deduplication decisions, the earlier winners it displaced, and the updated history.

    ``displaced`` holds the ``doc_id`` of each previous winner and the ``keep_id`` of the row that replaces it.
    """

    decisions: DataFrame
    displaced: DataFrame
    history: DedupHistory


def find_exact_duplicates(
    documents: DataFrame,
    history: DedupHistory | None = None,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return one row per row of ``documents`` (``doc_id``, ``text``), identifying the row retained for its text.

    The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``indexed`` and ``key``.
    Texts are duplicates if they are identical after removing ASCII whitespace. The row with the most code points
    is retained, with ties broken by smallest id, nulls last. Winners and group sizes include the rows in
    ``history``, and ``indexed`` is true if it already contained the text. Without a history, the lower half of the
    id range serves as the history and the other rows as the batch; this split only affects ``indexed``.

    Null text is treated as empty, and long texts are hashed in full. Exactly one of a set of identical rows is
    kept. Other columns are ignored, and empty input gives empty output. Raises ``StaleIndexError`` if a row that
    should be retained is missing from the history's documents or its content has changed. ``shard_rows`` is the
    approximate maximum number of digests per shard.
    """
    if history is not None:
        return history.take_in(documents, shard_rows).decisions
    rows, doc_id = _compute_digests(documents, 0), F.col("locator.key.doc_id")
    midpoint_id = (
        sum(bound or 0 for bound in rows.agg(F.min(doc_id), F.max(doc_id)).first()) // 2
    )
    locator_with_batch = F.col("locator").withField(
        "batch", F.when(doc_id <= midpoint_id, 0).otherwise(1)
    )
    rows = rows.withColumn("locator", locator_with_batch.cast(_LOCATOR_TYPE))
    index = _create_empty_index(documents.sparkSession)
    for batch_id in (0, 1):
        index, _ = _upsert_index(
            index, rows.where(F.col("locator.batch") == batch_id), batch_id, shard_rows
        )
    rows_with_slots = checkpointed(_lookup_slots(rows, index, shard_rows))
    _verify_duplicate_texts(rows_with_slots, _select_texts(documents, earlier=False), 0)
    return _select_decisions(rows_with_slots)


def drop_exact_duplicates(
    documents: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    duplicates = find_exact_duplicates(documents, history).where("group_size > 1")
    return filter_documents_by_key(documents, duplicates, duplicates.where("kept"))


def _normalise_text(text: Column) -> Column:
    return F.regexp_replace(text, _WHITESPACE_PATTERN, "")


def _compute_digests(documents: DataFrame, batch_id: int) -> DataFrame:
    locator = F.struct(
        -F.length(text_or_empty()),
        document_key(),
        F.lit(batch_id),
        F.monotonically_increasing_id(),
    )
    digest = F.unhex(F.sha2(_normalise_text(text_or_empty()), 256))
    return checkpointed(
        documents.select(
            locator.cast(_LOCATOR_TYPE).alias("locator"), digest.alias("digest")
        )
    )


def _select_texts(documents: DataFrame, earlier: bool) -> DataFrame:
    return documents.select(
        document_key(), text_or_empty().alias("text"), F.lit(earlier).alias("earlier")
    )


def _select_decisions(rows_with_slots: DataFrame) -> DataFrame:
    return rows_with_slots.selectExpr(
        "locator.key.doc_id",
        "slot.winner.key.doc_id AS keep_id",
        "slot.group_size",
        "locator = slot.winner AS kept",
        "lower(hex(digest)) AS text_sha256",
        "slot.first_batch < locator.batch AS indexed",
        "locator.key",
    )


def _create_empty_index(spark: SparkSession) -> DataFrame:
    return create_empty_df(
        spark, StructType.fromDDL(f"{_SHARD_SCHEMA}, shards long, last_batch int")
    )


def _shard_id(num_shards: int) -> Column:
    return F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % num_shards


def _upsert_index(
    index: DataFrame, rows: DataFrame, batch_id: int, shard_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch and return the updated index and the displaced winners. Shards that grow too large are split."""
    rows_with_slots = checkpointed(_lookup_slots(rows, index, shard_rows))
    best_locator = F.min("locator").alias("best")
    row_count = F.count("*").alias("rows")
    matched = (
        rows_with_slots.where("slot IS NOT NULL")
        .groupBy("digest", "slot")
        .agg(best_locator, row_count)
    )
    unmatched = (
        rows_with_slots.where("slot IS NULL")
        .groupBy("digest")
        .agg(best_locator, row_count)
    )
    updated_slot = F.expr(
        "struct(least(slot.winner, best), slot.first_batch, slot.group_size + rows)"
    ).cast(_SLOT_TYPE)
    new_slot = F.struct("best", F.lit(batch_id), "rows").cast(_SLOT_TYPE)
    changes = matched.select("digest", updated_slot.alias("slot")).union(
        unmatched.select("digest", new_slot)
    )

    old_num_shards, num_stored = index.agg(
        F.max("shards"), F.sum(F.size("slots"))
    ).first()
    old_num_shards = old_num_shards or get_shuffle_partitions(rows.sparkSession)
    max_digests = (num_stored or 0) + rows_with_slots.where("slot IS NULL").count()
    num_shards = old_num_shards * max(
        1, math.ceil(max_digests / shard_rows / old_num_shards)
    )
    old_shards_by_target = index.withColumn(
        "heir",
        F.explode(F.sequence("shard", F.lit(num_shards - 1), F.lit(old_num_shards))),
    ).groupBy("heir")
    updated_index = (
        changes.withColumn("target", _shard_id(num_shards))
        .groupBy("target")
        .cogroup(old_shards_by_target)
        .applyInArrow(
            lambda key, new, old: _upsert_shard(key[0].as_py(), num_shards, new, old),
            _SHARD_SCHEMA,
        )
        .withColumns(
            {"shards": F.lit(num_shards).cast("long"), "last_batch": F.lit(batch_id)}
        )
    )
    displaced = matched.where("best < slot.winner").select(
        "slot.winner", "digest", updated_slot
    )
    return checkpointed(updated_index), displaced.toDF("locator", "digest", "slot")


def _lookup_slots(rows: DataFrame, index: DataFrame, shard_rows: int) -> DataFrame:
    """Add each row's index ``slot``, or null if unmatched. Shards with hot keys are salted across multiple tasks."""
    index_metadata = index.select("shards").first()
    if index_metadata is None:
        return rows.withColumn("slot", F.lit(None).cast(_SLOT_TYPE))
    rows = rows.withColumn("shard", _shard_id(index_metadata.shards))
    rows_per_task = 2 * min(
        shard_rows, rows.count() // get_shuffle_partitions(rows.sparkSession) + 1
    )
    salt_counts = rows.groupBy("shard").agg(
        F.ceil(F.count("*") / rows_per_task).alias("salts")
    )
    salt_counts = broadcast_if_small(checkpointed(salt_counts))
    probes = skew_join(rows, salt_counts, ["shard"]).withColumn(
        "salt", F.pmod(F.xxhash64("locator.serial"), F.col("salts"))
    )
    shard_salts = salt_counts.selectExpr(
        "shard AS asked", "explode(sequence(0, salts - 1)) AS copy"
    )
    replicas = index.join(shard_salts, F.col("shard") == F.col("asked"))
    return (
        probes.groupBy("shard", "salt")
        .cogroup(replicas.groupBy("asked", "copy"))
        .applyInArrow(_probe_shard, _LOOKUP_SCHEMA)
    )


def _verify_duplicate_texts(
    rows_with_slots: DataFrame, texts: DataFrame, first_new_batch: int
) -> None:
    """Look up duplicates in ``texts`` and raise ``StaleIndexError`` unless every text matches its group's winner.

    Only duplicated texts are shuffled, and each task sends each of them once.
    """
    winner_ref = F.struct(
        "slot.winner.key",
        (F.col("slot.winner.batch") < first_new_batch).alias("earlier"),
    )
    both_keys = F.explode(F.array("locator.key", "slot.winner.key"))
    duplicates = rows_with_slots.where("locator != slot.winner")
    keys_to_verify = checkpointed(
        duplicates.select(
            both_keys.alias("key"), winner_ref.alias("located")
        ).distinct()
    )
    variants = (
        sparse_lookup(texts, keys_to_verify, "key")
        .where("located IS NOT NULL")
        .groupBy("located", _normalise_text(F.col("text")))
        .agg(F.max(F.struct("key", "earlier") == F.col("located")).alias("of_winner"))
    )
    groups = variants.select("located", "of_winner").unionByName(
        keys_to_verify.select("located"), allowMissingColumns=True
    )
    stale = (
        groups.groupBy("located")
        .agg(F.every("of_winner").alias("agrees"))
        .where("agrees IS NOT TRUE")
    )
    stale_count, example_id = stale.agg(
        F.count("*"), F.min("located.key.doc_id")
    ).first()
    if stale_count:
        raise StaleIndexError(
            f"{stale_count} documents that should stay differ from their repeats, such as {example_id}"
        )


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return flatten_strings(digests.combine_chunks())[0].view("<u8").reshape(-1, 4)


def _find_slot_indices(digests: np.ndarray, shard: pa.Table) -> np.ndarray:
    """Return each digest's slot index in ``shard``, or -1 if it is not found. The shard table may be empty."""
    if not len(shard) or not len(shard["slots"][0]):
        return np.full(len(digests), -1)
    slot_indices = PerfectHash(
        shard["sizes"][0].as_py(), shard["bits"][0].as_py()
    ).slots(digests)
    return np.where(
        (_digests_to_uint64(shard["digests"])[slot_indices] == digests).all(axis=1),
        slot_indices,
        -1,
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    slot_indices = _find_slot_indices(_digests_to_uint64(probes["digest"]), shard)
    slots = (
        shard["slots"]
        .combine_chunks()
        .flatten()
        .take(pa.array(slot_indices, mask=slot_indices < 0))
    )
    return probes.select(["locator", "digest"]).append_column("slot", slots)


def _upsert_shard(
    shard_id: int, num_shards: int, changes: pa.Table, old_shard: pa.Table
) -> pa.Table:
    stored_digests = _digests_to_uint64(old_shard["digests"])
    changed_digests = _digests_to_uint64(changes["digest"])
    keep_mask = stored_digests.view(">u4")[:, 0] % num_shards == shard_id
    replaced_indices = _find_slot_indices(changed_digests, old_shard)
    keep_mask[replaced_indices[replaced_indices >= 0]] = False
    digests = np.vstack([stored_digests[keep_mask], changed_digests])
    new_slots = changes["slot"].combine_chunks()
    slots = pa.concat_arrays(
        [
            old_shard["slots"]
            .combine_chunks()
            .flatten()
            .filter(keep_mask)
            .cast(new_slots.type),
            new_slots,
        ]
    )

    perfect_hash = PerfectHash.build(digests)
    slot_order = np.argsort(perfect_hash.slots(digests))
    return pa.table(
        {
            "shard": [shard_id],
            "sizes": pa.array([perfect_hash.sizes], pa.list_(pa.int64())),
            "bits": [perfect_hash.bits],
            "digests": [digests[slot_order].tobytes()],
            "slots": pa.ListArray.from_arrays(
                [0, len(slot_order)], slots.take(slot_order)
            ),
        }
    )
