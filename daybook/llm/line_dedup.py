"""Deduplicate lines and passages by hashing units of text.

Units are normalised, hashed and grouped by digest across the corpus, and only the first occurrence of
each digest is kept.

A unit is either a whole line or a word n-gram. N-grams are needed because a passage pasted into the
middle of a paragraph produces no identical lines. They are selected by content (winnowing: Schleimer,
Wilkerson and Aiken, 2003), so two copies of a passage yield the same n-grams regardless of position.
Units rarely align with passage boundaries, so each removed span is then extended to the passage's first
and last word. A short line is not evidence of a copied passage, so it is removed without being extended.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import before, cumulative_window
from daybook.llm.arrays import (
    offsets_to_segment_ids,
    find_run_offsets,
    split_batches_by_bytes,
)
from daybook.llm.margins import MarginReader, merge_spans, normalised
from daybook.llm.rows import (
    document_key,
    text_or_empty,
    unpack_row_struct,
    use_small_arrow_batches,
    row_struct,
)
from daybook.llm.words import Words, rolling_hashes
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions

_UNITS_SCHEMA = "rank long, doc_id long, text_hash long, digest long, digest_tail int, start int, end int, short boolean"
_DIGEST = ("digest", "digest_tail")
_OCCURRENCE = ("doc_id", "text_hash", "start")
_BOUNDARY_KEYS = [*_DIGEST, "opens"]
_CUT_TYPE = "struct<text: binary, spans: array<struct<start: int, end: int>>>"
_CUT_ARROW_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
_LONG_LINE_WORDS = 20


def remove_repeated_lines(
    documents: DataFrame,
    min_line_words: int = 1,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Return every row of ``documents`` (``doc_id``, ``text``) with all but the first occurrence of each unit removed.

    ``text`` is replaced by the remaining text. ``removed_spans`` lists the removed ranges as zero-based,
    end-exclusive ``start`` and ``end`` code point offsets into the original text; ``removed_chars`` is their total
    length. A span includes its trailing whitespace, but one that starts mid-line preserves the line breaks after it.

    Units match if their words are equal after NFKC normalisation and case folding. Every line with at least
    ``min_line_words`` words is a unit, which by default means every non-blank line. Every repeat of at least
    ``passage_words`` words is detected regardless of line breaks; shorter repeats may be detected from just over
    half that length. Each span boundary is then extended outwards while the words match the context of the
    boundary unit's first occurrence. If that occurrence contains the whole passage, the whole passage is removed;
    otherwise fewer than half of ``passage_words`` words may remain at that end. Pass None to deduplicate lines only.
    Lines with fewer than 20 words, and at most half of ``passage_words``, are not extended, because the words
    around a heading or stock phrase can match by chance.

    The first occurrence is chosen by lowest integer ``rank``, then ``doc_id`` (nulls last for both), text hash and
    offset, so repeats within a single text are removed too. Null and empty texts are unchanged, and long texts are
    not truncated. Rows with the same rank, id and text count as one document and get the same result. ``rank``
    must be deterministic. Other columns are preserved unless they share a name with an output column. Empty input
    gives empty output.
    """
    if min_line_words < 1 or (passage_words is not None and passage_words < 2):
        raise ValueError("a line needs at least one word and a passage at least two")
    use_small_arrow_batches(documents.sparkSession)
    rank_col = (F.lit(0) if rank is None else rank).cast("long").alias("rank")
    key = document_key([] if rank is None else [rank_col])
    texts_df = documents.select(rank_col, key, text_or_empty().alias("text"))
    extract_units = partial(
        _extract_units, min_line_words=min_line_words, passage_words=passage_words
    )
    units_df = texts_df.select(
        "rank", "key.doc_id", "key.text_hash", "text"
    ).mapInArrow(extract_units, _UNITS_SCHEMA)

    duplicates_df = checkpointed(_find_duplicate_units(units_df))
    edges_df = _find_span_boundaries(duplicates_df.where("lost"))
    if passage_words is None:
        edges_df = _add_empty_margins(edges_df)
    else:
        margin_words = passage_words - _minimizer_span_length(passage_words)
        edges_df = checkpointed(edges_df)
        extendable_df = _add_margins(
            edges_df.where("NOT short"),
            duplicates_df.where("NOT lost AND NOT short"),
            texts_df,
            margin_words,
        )
        edges_df = extendable_df.unionByName(
            _add_empty_margins(edges_df.where("short"))
        )
    # Spans with the same `short` flag never overlap, so this order puts each start directly before its end.
    sorted_edges = F.sort_array(
        F.collect_list(F.struct("short", "place", "opens", "margin"))
    )
    joined_df = skew_join(
        documents.select(key, row_struct()),
        edges_df.groupBy("key").agg(sorted_edges.alias("edges")),
        ["key"],
    )

    # Only send texts that have spans to remove to the Python worker.
    affected_text = F.when(
        F.col("edges").isNotNull(), F.col("row.text").cast("string").cast("binary")
    )
    joined_df = joined_df.withColumn(
        "cut", F.arrow_udf(_remove_spans, _CUT_TYPE)(affected_text, "edges")
    )
    spans = F.coalesce("cut.spans", F.array())
    removed_chars = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    text = F.coalesce(F.col("cut.text").cast("string"), "row.text")
    return unpack_row_struct(
        joined_df,
        {"text": text, "removed_spans": spans, "removed_chars": removed_chars},
    )


def _find_duplicate_units(units_df: DataFrame) -> DataFrame:
    """Return each repeated unit's later occurrences, flagged as ``lost``, plus one row for its first occurrence.

    Occurrences are ranked in two stages with one shuffle: within each partition, then across each partition's top
    two. This limits skew: even a unit found in every document sends only two rows per partition to its final task.
    """
    occurrence = F.struct(*_OCCURRENCE)
    sort_keys = [
        F.asc_nulls_last("rank"),
        F.asc_nulls_last("doc_id"),
        "text_hash",
        "start",
    ]
    marked_df = units_df.sortWithinPartitions(*_DIGEST, *sort_keys).mapInArrow(
        _mark_duplicates, f"{_UNITS_SCHEMA}, lost boolean"
    )
    # Rows already marked as duplicates only pass through, so salt them to spread them across tasks.
    salt = F.when(
        F.col("lost"),
        F.pmod(F.hash(occurrence), get_shuffle_partitions(units_df.sparkSession)),
    )
    digest_window = Window.partitionBy(*_DIGEST, "salt").orderBy(*sort_keys)
    is_duplicate = F.col("lost") | (
        F.first(occurrence).over(cumulative_window(digest_window)) != occurrence
    )
    has_duplicate = F.lead(occurrence).over(digest_window) != occurrence
    key = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_hash")
    return (
        marked_df.withColumn("salt", salt)
        .withColumns({"lost": is_duplicate, "challenged": has_duplicate})
        .where("lost OR challenged")
        .select(key.alias("key"), *_DIGEST, "start", "end", "short", "lost")
    )


def _mark_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag units after the first two occurrences of their digest. Input must be sorted by digest and rank."""
    carryover = []
    for batch in batches:
        # A digest may continue into the next batch, so carry over its first and last units.
        units = pa.concat_batches([*carryover, batch])
        offsets = np.union1d(
            *(find_run_offsets(units[name].to_numpy()) for name in _DIGEST)
        )
        first_indices = offsets[offsets_to_segment_ids(offsets)]
        key_columns = [
            units["doc_id"].is_null().cast(pa.int8()),
            *(units[name].fill_null(0) for name in _OCCURRENCE),
        ]
        differs_from_first = np.any(
            [
                column != column[first_indices]
                for column in map(np.asarray, key_columns)
            ],
            axis=0,
        )
        is_duplicate = differs_from_first & np.append(False, differs_from_first[:-1])
        yield batch.append_column(
            "lost", pa.array(is_duplicate[len(units) - len(batch) :])
        )
        carryover = [units.take([first_indices[-1], len(units) - 1])]


def _find_span_boundaries(duplicates_df: DataFrame) -> DataFrame:
    """Merge overlapping units into spans and return one row per span boundary.

    Each row has the offset (``place``), whether it starts the span (``opens``) and the boundary unit's digest.
    Short lines are merged separately; otherwise one at the end of a passage would stop that end from being extended.
    """
    document_window = Window.partitionBy("key", "short").orderBy("start", "end")
    starts_new_span = F.coalesce(
        F.col("start") > F.max("end").over(before(document_window)), F.lit(True)
    )

    def build_edge(offset_col: str, is_start: bool) -> Column:
        return F.struct(
            F.col(offset_col).alias("place"), F.lit(is_start).alias("opens"), *_DIGEST
        )

    return (
        duplicates_df.withColumn("run", F.when(starts_new_span, F.col("start")))
        .withColumn("run", F.max("run").over(cumulative_window(document_window)))
        .groupBy("key", "short", "run")
        .agg(
            F.array(
                F.min(build_edge("start", True)), F.max(build_edge("end", False))
            ).alias("edges")
        )
        .select("key", "short", F.inline("edges"))
    )


def _add_empty_margins(edges: DataFrame) -> DataFrame:
    return edges.withColumn("margin", F.lit(b""))


def _add_margins(
    edges: DataFrame, first_occurrences_df: DataFrame, texts: DataFrame, reach: int
) -> DataFrame:
    """Add the ``margin`` (context words) of the first occurrence of each edge's unit.

    Each margin is read once, regardless of how many edges reference it.
    """
    lookups_df = checkpointed(
        first_occurrences_df.join(
            edges.select(*_BOUNDARY_KEYS).distinct(), list(_DIGEST)
        )
    )
    offset = (
        F.when(F.col("opens"), F.col("start")).otherwise(F.col("end")).alias("place")
    )
    document_edges_df = lookups_df.groupBy("key").agg(
        F.collect_list(F.struct(*_BOUNDARY_KEYS, offset)).alias("edges")
    )
    margins_df = (
        skew_join(
            texts,
            broadcast_if_small(document_edges_df, lookups_df),
            ["key"],
            how="inner",
        )
        .select(F.col("text").cast("binary"), "edges")
        .mapInArrow(
            partial(_read_margins, reach=reach),
            "digest long, digest_tail int, opens boolean, margin binary",
        )
    )
    # Deduplicate margins, since a first occurrence in a duplicated row emits them once per copy.
    return skew_join(edges, margins_df.distinct(), _BOUNDARY_KEYS)


def _read_margins(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        margins = [
            reader.margin(edge["place"], edge["opens"], reach)
            for reader, edges in zip(
                map(MarginReader, batch["text"].to_pylist()),
                batch["edges"].to_pylist(),
                strict=True,
            )
            for edge in edges
        ]
        join_keys = pa.RecordBatch.from_struct_array(batch["edges"].flatten()).select(
            _BOUNDARY_KEYS
        )
        yield join_keys.append_column("margin", pa.array(margins, pa.binary()))


def _remove_spans(texts: pa.Array, edges: pa.Array) -> pa.Array:
    def remove_from_text(reader: MarginReader, text_edges: list[dict]) -> dict:
        offsets = [
            reader.widened(edge["place"], edge["opens"], edge["margin"])
            for edge in text_edges
        ]
        spans = [
            reader.sparing_break(*span)
            for span in merge_spans(zip(offsets[::2], offsets[1::2], strict=True))
        ]
        return {"text": reader.without(spans), "spans": spans}

    rows = zip(texts, edges, strict=True)
    return pa.array(
        [
            (
                remove_from_text(MarginReader(text.as_py()), text_edges.as_py())
                if text.is_valid
                else None
            )
            for text, text_edges in rows
        ],
        _CUT_ARROW_TYPE,
    )


def _extract_units(
    batches: Iterable[pa.RecordBatch], min_line_words: int, passage_words: int | None
) -> Iterator[pa.RecordBatch]:
    long_line_words = (
        _LONG_LINE_WORDS
        if passage_words is None
        else min(_LONG_LINE_WORDS, _minimizer_span_length(passage_words))
    )
    for batch in split_batches_by_bytes(batches):
        words = Words(batch["text"])
        word_hashes = _compute_digests(map(normalised, words.distinct()))[words.ids]
        line_offsets = words.line_bounds()
        units = np.stack([line_offsets[:-1], line_offsets[1:]], axis=1)[
            np.diff(line_offsets) >= min_line_words
        ]
        word_text_ids = offsets_to_segment_ids(words.bounds)
        if passage_words is not None:
            units = np.vstack(
                [
                    units,
                    _select_minimizer_spans(
                        word_hashes[:, 0], word_text_ids, passage_words
                    ),
                ]
            )
        digests = _compute_digests(
            word_hashes[start:end] for start, end in units.tolist()
        )

        unit_text_ids = word_text_ids[units[:, 0]]
        next_word_starts = np.append(words.starts, len(words.data))[units[:, 1]]
        text_ends = words.text_starts[unit_text_ids + 1] - 1
        byte_offsets = np.stack(
            [
                words.text_starts[unit_text_ids],
                words.starts[units[:, 0]],
                np.minimum(next_word_starts, text_ends),
            ]
        )
        continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(unit_text_ids)
                    for name in ("rank", "doc_id", "text_hash")
                },
                "digest": digests[:, 0].astype(np.int64),
                "digest_tail": digests[:, 1].astype(np.int32),
                "start": (starts - text_starts).astype(np.int32),
                "end": (ends - text_starts).astype(np.int32),
                "short": units[:, 1] - units[:, 0] < long_line_words,
            }
        )


def _select_minimizer_spans(
    word_hashes: np.ndarray, word_text_ids: np.ndarray, passage_words: int
) -> np.ndarray:
    """Return the word range of the lowest-hash n-gram in each sliding window of ``passage_words`` words of a text."""
    ngram_size = _minimizer_span_length(passage_words)
    ngrams_per_window = passage_words - ngram_size + 1
    ngram_hashes = rolling_hashes(word_hashes, ngram_size)
    minimizers = (ngram_hashes >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    window_size = 1
    while window_size < ngrams_per_window:
        step = min(window_size, ngrams_per_window - window_size)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size = window_size + step
    within_text = word_text_ids[: len(minimizers)] == word_text_ids[passage_words - 1 :]
    starts = (minimizers[within_text] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = starts[find_run_offsets(starts)[:-1]]
    # In a run of one repeated word, every position ties for the lowest hash; back-to-back n-grams suffice to cover it.
    run_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) != 1)
        | (ngram_hashes[starts] != ngram_hashes[starts - 1])
    )
    run_offsets = np.append(run_starts, len(starts))
    keep_mask = (
        starts - starts[run_starts][offsets_to_segment_ids(run_offsets)]
    ) % ngram_size == 0
    keep_mask[run_offsets[1:] - 1] = True
    return np.stack([starts[keep_mask], starts[keep_mask] + ngram_size], axis=1)


def _minimizer_span_length(passage_words: int) -> int:
    return passage_words // 2 + 1


def _compute_digests(values: Iterable[bytes | np.ndarray]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, values)), np.uint64
    ).reshape(-1, 2)
