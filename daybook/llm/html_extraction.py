"""Extract the main text of web pages by detecting boilerplate repeated across a host.

The token streams of a host's pages are concatenated, and a suffix array finds long token runs that occur on
different pages. Their coverage is used to locate each page's article. Outside the article, covered words are
removed and unique runs are kept. All visible words are considered, including those inside ``<article>``, so a
teaser with that tag is removed like any other boilerplate if the host repeats it. Markup is the fallback signal
for content that never repeats, such as reader comments.

Each host is split into partitions (``part``) of bounded size, each with its own suffix array. Partitions first
exchange short anchors of their runs. Each then emits the runs that repeat locally or share an anchor with another
partition. These candidates are merged per host before anything is removed, so partitioning does not affect the
result. Pages are parsed once and shuffled once, as compressed text.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    split_batches_by_bytes,
)
from daybook.llm.article_bounds import CoveredPage, has_choice
from daybook.llm.html_blocks import Block, parse_blocks
from daybook.llm.rows import use_small_arrow_batches
from daybook.llm.suffix_array import TokenStream
from daybook.llm.url_filter import url_host
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.scratch import checkpointed
from daybook.session import get_shuffle_partitions

_PARSED_SCHEMA = "page_id long, url string, host long, parts long, content long, copy long, blocks binary"
_ANCHORS_SCHEMA = "host long, bucket long, part long, anchors binary"
_RUNS_SCHEMA = "host long, bucket long, part long, digests binary, contents binary"
_FACTS_SCHEMA = "part long, meaning long, digests binary"
_SLOT_USAGE_SCHEMA = (
    "part long, digest long, content long, is_core boolean, is_repeat boolean"
)
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, repeated_words long, marked_words long"
)

# Values of the `meaning` column, which classifies a digest within its host.
_REPEATED_RUN, _ARTICLE_SLOT, _ROTATING_SLOT = range(3)
_ROTATING_TEXT_RATIO = 0.1
# Sentinel content hash for a run that occurs on different pages of one partition.
_VARIED = -1
# Sentinel digest emitted by every partition. Marked as repeated if any page of the host has multiple containers.
_CHOICE = 0
_ANCHOR_BITS = 24


def extract_main_text(
    pages: DataFrame,
    run_tokens: int = 8,
    part_pages: int = 400,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the main ``text`` and its ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A run of ``run_tokens`` words and block tags counts as repeated if it occurs on two pages of a host whose text
    differs. Blocks are joined in page order with a blank line. ``repeated_words`` counts words removed as repeats,
    and ``marked_words`` counts words removed based on markup alone. Nothing is removed from within the article,
    even if it is a duplicate.

    Null or empty pages produce empty text, and long pages are not truncated. Pages without a host are grouped as
    one host. When containers tie on unique word count, the longest becomes the article's core, then the earliest.
    Null ids and duplicate rows are preserved; identical pages of a host count once and get identical text. Other
    columns are ignored, and empty input gives empty output. Each task holds about ``part_pages`` pages or
    ``part_bytes`` of markup at a time.
    """
    use_small_arrow_batches(pages.sparkSession)
    parsed_df = _parse_and_partition(pages, part_pages, part_bytes)

    def repartition_by_part(df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(pages.sparkSession), "part")

    def group_by_part() -> GroupedData:
        return parsed_df.toDF(*parsed_df.columns).groupBy("part")

    anchors_df = group_by_part().applyInArrow(
        lambda part: _collect_anchors(part, run_tokens), _ANCHORS_SCHEMA
    )
    shared_anchors_df = anchors_df.groupBy("host", "bucket").applyInArrow(
        _find_shared_anchors, _ANCHORS_SCHEMA
    )
    with_anchors = group_by_part().cogroup(shared_anchors_df.groupBy("part"))
    runs_df = with_anchors.applyInArrow(
        lambda part, anchors: _collect_candidate_runs(part, anchors, run_tokens),
        _RUNS_SCHEMA,
    )
    repeats_df = repartition_by_part(
        runs_df.groupBy("host", "bucket").applyInArrow(
            _find_repeated_runs, _FACTS_SCHEMA
        )
    )
    with_repeats = group_by_part().cogroup(repeats_df.groupBy("part"))
    slots_df = _classify_slots(
        with_repeats.applyInArrow(
            lambda part, facts: _collect_slot_usage(part, facts, run_tokens),
            _SLOT_USAGE_SCHEMA,
        )
    )
    return (
        group_by_part()
        .cogroup(repeats_df.union(repartition_by_part(slots_df)).groupBy("part"))
        .applyInArrow(
            lambda part, facts: _extract_partition(part, facts, run_tokens),
            _EXTRACTED_SCHEMA,
        )
        .selectExpr(
            "page_id",
            "url",
            "text",
            "bigint(length(text)) AS n_chars",
            "repeated_words",
            "marked_words",
        )
    )


def _parse_and_partition(
    pages: DataFrame, part_pages: int, part_bytes: int
) -> DataFrame:
    """Parse pages into blocks and repartition by ``part``. All later passes reuse this shuffle."""
    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.xxhash64(url_host(F.col("url"))).alias("host"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    num_parts = F.ceil(
        F.greatest(
            F.count("*") / part_pages, F.sum(F.octet_length("html")) / part_bytes
        )
    )
    large_hosts_df = checkpointed(
        html_df.groupBy("host").agg(num_parts.alias("parts")).where("parts > 1")
    )
    # Each task numbers its duplicate rows in `copy`, so duplicates are also spread across partitions.
    row_hash = F.xxhash64("page_id", "url", "content", "copy")
    return (
        skew_join(html_df, broadcast_if_small(large_hosts_df), ["host"])
        .select("page_id", "url", "host", "parts", "html")
        .mapInArrow(_parse_batches, _PARSED_SCHEMA)
        .withColumn("part", F.xxhash64("host", F.pmod(row_hash, F.col("parts"))))
        .drop("copy")
        .repartition(get_shuffle_partitions(pages.sparkSession), "part")
    )


def _classify_slots(usage_df: DataFrame) -> DataFrame:
    """Return each partition's article slots (the core on most pages) and rotating slots (recurring text).

    Both windows hold at most one row per partition of a host.
    """
    dedup_window = Window.partitionBy(
        "digest", "content", "is_core", "is_repeat"
    ).orderBy("part")
    counts_df = (
        usage_df.withColumn("counts", F.row_number().over(dedup_window) == 1)
        .groupBy("part", "digest")
        .agg(
            F.expr("count_if(counts) AS pages"),
            F.expr("count_if(counts AND is_core) AS cores"),
            F.expr("count_if(counts AND is_repeat) AS repeats"),
        )
    )
    num_pages, num_cores, num_repeats = (
        F.sum(name).over(Window.partitionBy("digest"))
        for name in ("pages", "cores", "repeats")
    )
    slot_type = F.when(2 * num_cores > num_pages, _ARTICLE_SLOT)
    slot_type = slot_type.when(
        (num_repeats > 1) & (num_repeats >= _ROTATING_TEXT_RATIO * num_pages),
        _ROTATING_SLOT,
    )
    digests = F.unhex(F.lpad(F.hex("digest"), 16, "0"))
    return counts_df.select(
        "part", slot_type.cast("long").alias("meaning"), digests.alias("digests")
    ).dropna()


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    row_counts = Counter()

    def parse_page(
        page_id: int | None, url: bytes | None, html: bytes
    ) -> tuple[int, int, bytes]:
        blocks = json.dumps(
            parse_blocks(html.decode(errors="replace")), ensure_ascii=False
        ).encode()
        content_hash = xxhash.xxh3_64_intdigest(blocks) >> 1
        row_counts[page_id, url, content_hash] += 1
        return content_hash, row_counts[page_id, url, content_hash], compress(blocks)

    for batch in split_batches_by_bytes(batches, "html"):
        input_columns = (
            batch["page_id"],
            batch["url"].cast(pa.binary()),
            batch["html"].cast(pa.binary()),
        )
        parsed_columns = map(
            list,
            zip(
                *map(parse_page, *(column.to_pylist() for column in input_columns)),
                strict=True,
            ),
        )
        passthrough = batch.drop_columns("html")
        yield pa.record_batch(
            [*passthrough.columns, *parsed_columns],
            [*passthrough.column_names, "content", "copy", "blocks"],
        )


def _build_token_stream(part: pa.Table, run_tokens: int, host: int) -> TokenStream:
    decompress = zstandard.ZstdDecompressor().decompress
    pages = [
        list(map(Block._make, json.loads(decompress(packed))))
        for packed in part["blocks"].to_pylist()
    ]
    return TokenStream(pages, run_tokens, host)


def _select_digests(facts: pa.Table, digest_type: int) -> np.ndarray:
    return _unpack_longs(
        facts.filter(pc.equal(facts["meaning"], digest_type))["digests"]
    )


def _unpack_longs(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), ">i8").astype(np.int64)


def _pack_longs(values: np.ndarray) -> bytes:
    return values.astype(">i8").tobytes()


def _iter_covered_pages(stream: TokenStream, facts: pa.Table) -> Iterator[CoveredPage]:
    covered = stream.covered_by(_select_digests(facts, _REPEATED_RUN))
    for blocks, first_block in zip(
        stream.pages, stream.page_bounds.tolist(), strict=False
    ):
        offsets = stream.block_bounds[
            first_block : first_block + len(blocks) + 1
        ].tolist()
        yield CoveredPage(
            blocks,
            [covered[tag_offset + 1 : end] for tag_offset, end in pairwise(offsets)],
        )


def _build_bucket_table(
    part: pa.Table, buckets: np.ndarray, **packed: list[bytes]
) -> pa.Table:
    key_columns = {
        name: pa.repeat(part[name][0], len(buckets)) for name in ("host", "part")
    }
    return pa.table(
        {
            **key_columns,
            "bucket": buckets,
            **{name: pa.array(values, pa.binary()) for name, values in packed.items()},
        }
    )


def _compute_anchor_keys(
    stream: TokenStream, starts: np.ndarray, num_parts: int
) -> np.ndarray:
    """Return each run's truncated anchor, with its bucket id in the high bits.

    A host has one bucket per partition, which keeps buckets small.
    """
    return (stream.anchors(starts) % (num_parts << _ANCHOR_BITS)).view(np.int64)


def _compress_keys(keys: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sorted keys, to about two bytes per key."""
    deltas = np.diff(keys, prepend=0).astype("<i8")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view("<i8")
    )


def _collect_anchors(part: pa.Table, run_tokens: int) -> pa.Table:
    """Return the partition's distinct anchors by bucket, or no rows if it is the host's only partition."""
    keys = np.empty(0, np.int64)
    if num_parts := part["parts"][0].as_py():
        stream = _build_token_stream(part, run_tokens, part["host"][0].as_py())
        keys = np.sort(
            _compute_anchor_keys(stream, np.flatnonzero(stream.starts_run), num_parts)
        )
        keys = keys[find_run_offsets(keys)[:-1]]
    offsets = find_run_offsets(keys >> _ANCHOR_BITS)
    packed = [_compress_keys(keys[start:end]) for start, end in pairwise(offsets)]
    return _build_bucket_table(part, keys[offsets[:-1]] >> _ANCHOR_BITS, anchors=packed)


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Filter each partition's anchors in a bucket to those that also occur in another partition."""
    keys_by_part = list(map(_decompress_keys, bucket["anchors"].to_pylist()))
    _, inverse, counts = np.unique(
        np.concatenate(keys_by_part), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(keys) for keys in keys_by_part])[:-1]
    )
    packed = pa.array(
        [
            _compress_keys(keys[mask])
            for keys, mask in zip(keys_by_part, shared_masks, strict=True)
        ],
        pa.binary(),
    )
    return (
        bucket.drop_columns("anchors")
        .append_column("anchors", packed)
        .filter([mask.any() for mask in shared_masks])
    )


def _collect_candidate_runs(
    part: pa.Table, shared_anchors: pa.Table, run_tokens: int
) -> pa.Table:
    """Return runs that occur on different pages of the partition or share an anchor with another partition."""
    stream = _build_token_stream(part, run_tokens, part["host"][0].as_py())
    content_hashes = part["content"].to_numpy()
    starts, is_local_repeat = stream.distinct_runs(content_hashes)
    num_parts = part["parts"][0].as_py() or 1
    is_candidate = is_local_repeat
    if len(shared_anchors):
        keys = pa.array(
            np.concatenate(
                list(map(_decompress_keys, shared_anchors["anchors"].to_pylist()))
            )
        )
        is_candidate = is_local_repeat | pc.is_in(
            _compute_anchor_keys(stream, starts, num_parts), keys
        ).to_numpy(zero_copy_only=False)
    starts = starts[is_candidate]
    choice_marker = _VARIED if any(map(has_choice, stream.pages)) else 0
    digests = np.append(stream.digests[starts], _CHOICE)
    source_hashes = np.append(
        np.where(
            is_local_repeat[is_candidate], _VARIED, content_hashes[stream.page[starts]]
        ),
        choice_marker,
    )
    buckets = digests % num_parts
    order = np.lexsort([source_hashes, buckets])
    offsets = find_run_offsets(buckets[order])
    packed = {
        name: [
            _pack_longs(values[order[start:end]]) for start, end in pairwise(offsets)
        ]
        for name, values in (("digests", digests), ("contents", source_hashes))
    }
    return _build_bucket_table(part, buckets[order[offsets[:-1]]], **packed)


def _find_repeated_runs(bucket: pa.Table) -> pa.Table:
    """Filter each partition's runs in a bucket to those that occur on different pages anywhere on the host."""
    digests = _unpack_longs(bucket["digests"])
    content_hashes = _unpack_longs(bucket["contents"])
    _, first_indices, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    is_repeated = (
        np.bincount(
            inverse,
            (content_hashes == _VARIED)
            | (content_hashes != content_hashes[first_indices][inverse]),
        )[inverse]
        > 0
    )
    offsets = lengths_to_offsets(pc.binary_length(bucket["digests"]).to_numpy() // 8)
    packed = [
        _pack_longs(digests[start:end][is_repeated[start:end]])
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {
            "part": bucket["part"],
            "meaning": [_REPEATED_RUN] * len(packed),
            "digests": packed,
        }
    )


def _collect_slot_usage(part: pa.Table, facts: pa.Table, run_tokens: int) -> pa.Table:
    """Return how the partition's pages use each slot.

    Hosts whose pages have a single container each are skipped, since slots cannot affect their result.
    """
    host, usages = part["host"][0].as_py(), set()
    if _CHOICE in _select_digests(facts, _REPEATED_RUN):
        pages = zip(
            part["content"].to_pylist(),
            _iter_covered_pages(_build_token_stream(part, run_tokens, host), facts),
            strict=True,
        )
        usages = {
            (content_hash, *usage)
            for content_hash, page in pages
            for usage in page.slot_uses()
        }
    content_hashes, slots, is_core, is_repeat = (
        np.array(list(usages), np.int64).reshape(-1, 4).T
    )
    return pa.table(
        {
            "part": pa.repeat(part["part"][0], len(usages)),
            "digest": slots ^ host,
            "content": content_hashes,
            "is_core": is_core.astype(bool),
            "is_repeat": is_repeat.astype(bool),
        }
    )


def _extract_partition(part: pa.Table, facts: pa.Table, run_tokens: int) -> pa.Table:
    host = part["host"][0].as_py()
    slots = [
        set((_select_digests(facts, slot_type) ^ host).tolist())
        for slot_type in (_ARTICLE_SLOT, _ROTATING_SLOT)
    ]
    results = [
        page.main_text(*slots)._asdict()
        for page in _iter_covered_pages(
            _build_token_stream(part, run_tokens, host), facts
        )
    ]
    return (
        pa.Table.from_pylist(results)
        .append_column("page_id", part["page_id"])
        .append_column("url", part["url"])
    )
