from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.exact_dedup import DedupHistory, StaleIndexError, find_exact_duplicates
from daybook.llm.perfect_hash import PerfectHash
from daybook.llm.queries import exact_duplicate_groups, read_table
from daybook.sources.folders import write_table
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_df,
    make_edge_case_documents,
    random_text,
    run_spec_sql,
    with_extra_columns,
)
from tests.results import assert_rows, collect_rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "indexed")


@pytest.mark.parametrize("size", [0, 1, 2, 20_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.zeros((size, 4), np.uint64)
    keys[:, 3] = np.arange(size)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert len(perfect_hash.bits) * 8 <= 3.5 * size + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_edge_cases_and_ties_match_spec_sql_without_broadcast(spark, configure):
    configure(NO_BROADCAST_CONF)
    ties = [
        (4, "a b"),
        (3, "a\tb"),
        (2, "ab"),
        (1, "A b"),
        (7, "éé é"),
        (8, "é é é"),
        (9, "a\u00a0b"),
    ]
    documents = make_df(spark, [*ties, *make_edge_case_documents()])
    actual = collect_rows(
        find_exact_duplicates(with_extra_columns(documents, "kept"), shard_rows=2).drop(
            "indexed", "key"
        )
    )
    assert_rows(actual, run_spec_sql("exact_duplicate_groups", documents=documents))
    assert {row[:3] for row in actual} >= {
        (4, 3, 3),
        (2, 3, 3),
        (1, 1, 1),
        (7, 8, 2),
        (9, 9, 1),
        (9000, 9002, 4),
    }


def test_corpus_matches_spec_sql(spark, medium_bank):
    expected = run_spec_sql(
        "exact_duplicate_groups", documents=read_table(spark, medium_bank, "documents")
    )
    assert_rows(exact_duplicate_groups(spark, medium_bank), expected)


def reference_dedup(documents):
    """Return ``(doc_id, keep_id, group_size, kept)`` for each row. Among identical rows, the first is kept."""
    groups = defaultdict(list)
    for position, (doc_id, text) in enumerate(documents):
        normalized_text = "".join(
            character for character in text or "" if character not in " \t\n\x0b\x0c\r"
        )
        groups[normalized_text].append(
            (-len(text or ""), doc_id is None, doc_id, position)
        )
    decisions = {
        row[3]: (row[2], min(rows)[2], len(rows), row == min(rows))
        for rows in groups.values()
        for row in rows
    }
    return [decisions[position] for position in range(len(documents))]


def test_corpus_matches_reference_and_covers_index_hits_and_misses(spark, medium_bank):
    documents = read_table(spark, medium_bank, "documents").select("doc_id", "text")
    actual = collect_rows(find_exact_duplicates(documents).select(*DECISION_COLUMNS))
    assert_rows([row[:4] for row in actual], reference_dedup(collect_rows(documents)))
    midpoint_id = (min(actual)[0] + max(actual)[0]) // 2
    assert {
        indexed
        for doc_id, _, _, kept, indexed in actual
        if doc_id > midpoint_id and not kept
    } == {True, False}


def test_persisted_index_ingests_batches_and_updates_canonical_documents_and_group_sizes(
    spark, tmp_path
):
    rng = Random(1)
    texts = [random_text(rng, 9) for _ in range(300)]
    ids = rng.sample(range(10_000), 700)
    rows = [(doc_id, rng.choice(texts) + " " * rng.randrange(3)) for doc_id in ids]
    batches = [
        rows[:40],
        [*rows[40:400], *rows[:5]],
        [],
        [*rows[400:], (None, None), (None, rows[0][1])],
    ]

    seen, history = batches[0], DedupHistory.of(
        make_df(spark, batches[0]), shard_rows=10
    )
    for batch_id, batch in enumerate(batches[1:]):
        stored_index = write_table(history.index, str(tmp_path / f"index-{batch_id}"))
        result = DedupHistory(history.documents, stored_index).take_in(
            make_df(spark, batch), shard_rows=10
        )
        before, after = reference_dedup(seen), reference_dedup([*seen, *batch])
        assert_rows(result.decisions.select(*DECISION_COLUMNS[:4]), after[len(seen) :])
        assert_rows(
            result.displaced,
            [
                new[:2]
                for old, new in zip(before, after, strict=False)
                if old[3] > new[3]
            ],
        )
        seen, history = [*seen, *batch], result.history
    shard_sizes = [
        size for (size,) in collect_rows(history.index.select(F.size("slots")))
    ]
    assert (
        sum(shard_sizes) == sum(row[3] for row in reference_dedup(seen))
        and max(shard_sizes) < 25
    )


def test_raises_stale_index_error_when_canonical_text_has_changed(spark):
    history = DedupHistory(
        make_df(spark, [(1, "edited")]),
        DedupHistory.of(make_df(spark, [(1, "first")])).index,
    )
    with pytest.raises(StaleIndexError):
        find_exact_duplicates(make_df(spark, [(1, "first")]), history)


def test_hot_key_lookup_is_spread_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 10 > 0, 'hot', string(id)) AS text"
    )
    hot_key_df = find_exact_duplicates(documents).where(
        "keep_id = 1 AND group_size = 18000"
    )
    partition_sizes = [
        count
        for _, count in collect_rows(hot_key_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 18_000 and max(partition_sizes) < 10_000


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_df(spark, [])).isEmpty()
