"""Top-k search with integer BM25 scoring over a document-sharded inverted index.

Each task indexes its own input in shards of bounded size, so indexing needs no shuffle and even the most frequent
term's posting list is bounded by the shard size. A search shuffles only the posting lists of the query terms.
Each shard computes its local top k for a block of queries, and the per-shard results are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import split_batches_by_bytes
from daybook.llm.max_score import find_top_k_documents
from daybook.llm.postings import (
    TermFrequencies,
    PostingList,
    build_inverted_index,
    compute_term_frequencies,
    count_terms,
)
from daybook.llm.rows import text_or_empty, use_small_arrow_batches
from daybook.operators.ordered import with_row_number
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.scratch import checkpointed, new_scratch_path
from daybook.session import get_shuffle_partitions
from daybook.sources.folders import write_table

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each shard's document ids and norms are stored under the empty term, which is added to every query.
_DOCUMENTS_SENTINEL_TERM = b""
_INDEX_SCHEMA = "size long, headers binary, postings binary, term binary, doc_ids array<long>, norms array<long>, shard long"
_HITS_SCHEMA = "query long, doc_id long, score long"
_BATCH_BYTES = 2 << 20
_POSTING_LISTS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index with one row per shard and term. To reuse a saved index, pass its table to this class."""

    lists: DataFrame

    @staticmethod
    def build(
        documents: DataFrame, path: str | None = None, shard_bytes: int = 16 << 20
    ) -> LexicalIndex:
        """Index ``documents`` (``doc_id``, ``text``) and write to a new ``path``, or to the shared scratch folder.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts without terms,
        including null and empty ones, are skipped. Long texts are not truncated. Null ids and duplicate rows are
        indexed like any other document. Other columns are ignored, and empty input gives an empty index. A shard
        is flushed once it holds ``shard_bytes`` of text.
        """
        use_small_arrow_batches(documents.sparkSession)
        texts_df = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        # Block-max scores are exact, so the average document length is needed before writing any posting list.
        counts_df = texts_df.select("text").mapInArrow(
            _count_documents_and_terms, "documents long, terms long"
        )
        totals = tuple(counts_df.agg(F.sum("documents"), F.sum("terms")).first())
        postings_df = texts_df.mapInArrow(
            partial(_build_inverted_index, totals=totals, shard_bytes=shard_bytes),
            _INDEX_SCHEMA,
        )
        index_df = postings_df.withColumn(
            "shard",
            F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("shard"),
        )
        return LexicalIndex(
            write_table(
                index_df,
                path or new_scratch_path(documents.sparkSession, "lexical-index"),
            )
        )

    def search(
        self, queries: DataFrame, k: int = 50, block_queries: int = 1000
    ) -> DataFrame:
        """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) for each of ``queries`` (``item_id``, ``text``).

        Given N documents with L terms in total, a term with document frequency df has the weight
        floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has the length norm m = 50 + 50 n N div L. Its
        score is the sum of weight * (10^9 tf div (1000 tf + 20 m)) over the distinct query terms, where tf is the
        term frequency. Only positive scores are returned. Ties are broken by ascending id, nulls last. The search
        is exact.

        Queries without terms, including null and empty ones, return no hits, and long queries are not truncated.
        Duplicate rows count as one query. Rows that share only an id, including a null id, are ranked separately.
        Other columns are ignored, and empty input gives empty output. The number of queries is unbounded; each task
        processes ``block_queries`` of them against one shard.
        """
        if k < 1:
            raise ValueError("a search must ask for at least one document")
        distinct_df = queries.select(
            "item_id", text_or_empty().alias("text")
        ).distinct()
        numbered_df = checkpointed(
            with_row_number(distinct_df, ["item_id", F.xxhash64("text")], "query")
        )
        query_terms_df = self._weighted(
            _group_queries_by_term(numbered_df, block_queries)
        )
        # Searching is expensive relative to its input size, so AQE must not coalesce these partitions.
        hits_df = (
            skew_join(
                self.lists, broadcast_if_small(query_terms_df), ["term"], how="inner"
            )
            .repartition(get_shuffle_partitions(queries.sparkSession), "shard", "block")
            .groupBy("shard", "block")
            .applyInArrow(
                lambda shard_table: _search_shard(shard_table, k), _HITS_SCHEMA
            )
        )
        # Spark keeps only each task's top k rows per query before shuffling for this window.
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        top_k_df = hits_df.withColumn("rank", rank).where(F.col("rank") <= k)
        return top_k_df.join(numbered_df.select("query", "item_id"), "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted(self, query_terms_df: DataFrame) -> DataFrame:
        """Add each query term's IDF ``weight`` across all shards, dropping terms that cannot affect a score."""
        terms_df = broadcast_if_small(query_terms_df.select("term").distinct())
        sizes_df = skew_join(
            self.lists.select("term", "size"), terms_df, ["term"], how="left_semi"
        )
        doc_freqs_df = checkpointed(
            sizes_df.groupBy("term").agg(F.sum("size").alias("df"))
        )
        is_sentinel = F.col("term") == _DOCUMENTS_SENTINEL_TERM
        num_documents = doc_freqs_df.where(is_sentinel).agg(F.sum("df")).first()[0] or 0
        weight = F.floor(
            1000 * F.ln(F.lit(2.0 * num_documents + 2) / (2.0 * F.col("df") + 1))
        ).alias("weight")
        weights_df = doc_freqs_df.select("term", weight).where(
            is_sentinel | (F.col("weight") > 0)
        )
        return checkpointed(query_terms_df.join(weights_df, "term"))


def _group_queries_by_term(queries: DataFrame, block_queries: int) -> DataFrame:
    """Return one row per query ``block`` and ``term``, listing the ``queries`` that contain the term."""
    terms = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(_TERM_PATTERN), 0
    )
    exploded_term = F.explode(
        F.array_union(terms, F.array(F.lit(_DOCUMENTS_SENTINEL_TERM.decode())))
    )
    return checkpointed(
        queries.select("query", exploded_term.alias("term"))
        .groupBy(
            F.expr(f"(query - 1) div {block_queries}").alias("block"),
            F.col("term").cast("binary").alias("term"),
        )
        .agg(F.collect_list("query").alias("queries"))
    )


def _count_documents_and_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        counts = count_terms(batch["text"])
        yield pa.record_batch(
            {"documents": [np.count_nonzero(counts)], "terms": [counts.sum()]}
        )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[TermFrequencies]]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches_by_bytes(batches, size=min(shard_bytes, _BATCH_BYTES)):
        if len(
            (
                term_freqs := compute_term_frequencies(batch["doc_id"], batch["text"])
            ).doc_ids
        ):
            buffer.append(term_freqs)
            buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= shard_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch], totals: tuple[int, int], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard_id, term_freqs in enumerate(_split_into_shards(batches, shard_bytes)):
        posting_lists, doc_ids, norms = build_inverted_index(term_freqs, *totals)
        doc_id_list = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
        sentinel_row = pa.table(
            {
                "term": [_DOCUMENTS_SENTINEL_TERM],
                "size": [len(norms)],
                "doc_ids": doc_id_list,
                "norms": [norms],
            }
        )
        shard_table = pa.concat_tables(
            [posting_lists, sentinel_row], promote_options="default"
        )
        yield from shard_table.append_column(
            "shard", pa.repeat(shard_id, len(shard_table))
        ).to_batches(_POSTING_LISTS_PER_BATCH)


def _search_shard(shard_table: pa.Table, k: int) -> pa.Table:
    sentinel_row = shard_table.filter(shard_table["doc_ids"].is_valid())
    doc_ids = sentinel_row["doc_ids"][0].values
    norms = sentinel_row["norms"][0].values.to_numpy()
    term_rows = shard_table.filter(shard_table["doc_ids"].is_null()).select(
        ["queries", "weight", "size", "headers", "postings"]
    )
    postings_by_query = defaultdict(list)
    for query_ids, *posting_fields in zip(*term_rows.to_pydict().values(), strict=True):
        posting_list = PostingList(*posting_fields, norms)
        for query_id in query_ids:
            postings_by_query[query_id].append(posting_list)
    hits = [
        (query_id, *hit)
        for query_id, posting_lists in postings_by_query.items()
        for hit in find_top_k_documents(posting_lists, len(norms), k)
    ]
    query_ids, scores, doc_indices = np.array(hits, np.int64).reshape(-1, 3).T
    return pa.table(
        {"query": query_ids, "doc_id": doc_ids.take(doc_indices), "score": scores}
    )
