import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.llm.queries import document_shards, read_table
from daybook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_df,
    preserves_extra_columns,
    make_edge_case_documents,
    collect_records,
    with_extra_columns,
)
from tests.results import assert_rows, get_physical_plan, collect_rows

RECORD_SCHEMA = "id long, name string, bytes long"


def assert_sharded(rows, num_shards, key_fn, size_fn):
    """Assert that slots are contiguous, shard sizes are within tolerance of the mean, and no small key is split."""
    slots = defaultdict(list)
    shard_sizes = Counter()
    key_sizes = Counter()
    key_shards = defaultdict(set)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += size_fn(row)
        key_sizes[key_fn(row)] += size_fn(row)
        key_shards[key_fn(row)].add(row["shard"])
    mean_size = shard_sizes.total() / num_shards
    tolerance = max(0.02 * mean_size, *map(size_fn, rows))
    assert all(
        shard in range(num_shards) and sorted(used) == list(range(len(used)))
        for shard, used in slots.items()
    )
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )
    assert all(
        len(key_shards[key]) == 1
        for key, total in key_sizes.items()
        if total <= tolerance
    )


def assert_document_shards(result, documents):
    actual = collect_records(result)
    assert_sharded(actual, 24, lambda row: row["text_crc32"], lambda row: row["size"])
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    assert_rows(
        [
            (
                row["doc_id"],
                row["size"],
                row["text_crc32"],
                row["law"],
                row["grown_shard"],
            )
            for row in actual
        ],
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts
        ],
    )


def test_shard_boundaries_match_weighted_quantiles_within_tolerance(spark):
    rng, num_shards = Random(2), 7
    records = [
        (i, f"{rng.gauss(0, 1):.9f}", rng.choice([1, 1, 1, 40])) for i in range(8000)
    ]
    sharded = assign_shards(
        make_df(spark, records, RECORD_SCHEMA),
        F.col("name"),
        F.col("bytes"),
        num_shards,
    )
    shard_by_id = dict(collect_rows(sharded.select("id", "shard")))
    total_size = sum(row[2] for row in records)
    cumulative_size = 0
    for record_id, _, size in sorted(records, key=lambda row: row[1]):
        quantile = (cumulative_size + size / 2) / total_size * num_shards
        assert int(quantile - 0.01) <= shard_by_id[record_id] <= int(quantile + 0.01)
        cumulative_size += size


def test_hot_keys_and_duplicate_rows_are_split_and_written_in_key_order(
    spark, tmp_path
):
    rng = Random(1)
    records = [
        *((i, f"é'\"{rng.randrange(2000)}", rng.randint(1, 30)) for i in range(6000)),
        *((i, "hot", 15) for i in range(6000)),
        *[(7, "repeated", 15)] * 3000,
        *[(None, None, None), (1, "", -5), (-(2**63), "😀", 0)],
    ]
    df = with_extra_columns(
        make_df(spark, records, RECORD_SCHEMA), "Slot", "place", "range"
    )
    sharded = assign_shards(df, F.col("name"), F.col("bytes"), 10, tie=F.col("id"))
    actual = sorted(
        collect_records(sharded), key=lambda row: (row["shard"], row["slot"])
    )
    assert_sharded(
        actual, 10, lambda row: row["name"] or "", lambda row: max(row["bytes"] or 1, 1)
    )
    assert_rows([(row["id"], row["name"], row["bytes"]) for row in actual], records)
    sort_keys = [(row["name"] or "", row["id"] or 0) for row in actual]
    assert sort_keys == sorted(sort_keys) and preserves_extra_columns(actual)

    write_shards(sharded.select("id", "shard", "slot"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [
        i for file in files for i in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == [row["id"] for row in actual]


def test_corpus_is_sharded_without_python_udfs(spark, medium_bank):
    result = document_shards(spark, medium_bank)
    assert not re.search(
        "Python|Arrow|Pandas|Join|SinglePartition", get_physical_plan(result)
    )
    assert_document_shards(
        result,
        collect_rows(
            read_table(spark, medium_bank, "documents").select("doc_id", "text")
        ),
    )


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), [(1, "alone")]], ids=["odd", "single"]
)
def test_assigns_all_rows_when_fewer_rows_than_shards(spark, tmp_path, documents):
    with_extra_columns(make_df(spark, documents), "shard").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_document_shards(document_shards(spark, str(tmp_path)), documents)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        make_df(spark, [], RECORD_SCHEMA), F.col("name"), F.col("bytes"), 4
    ).isEmpty()
