"""Tests for state that Python workers cache across batches and tasks."""

import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.word_cache import WordCache
from daybook.llm.workers import cache_per_worker
from tests.results import collect_rows


class WordReverserSpy:
    """Test spy that reverses each word and records which words were requested."""

    def __init__(self):
        self.asked = []

    def __call__(self, words):
        self.asked += words.to_pylist()
        return pa.table({"reverse": pc.binary_reverse(words)})


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=40), unique=True)), st.integers(0, 2000))
def test_cache_returns_correct_rows_and_respects_any_byte_limit(batches, max_bytes):
    cache = WordCache(max_bytes)
    for words in batches:
        result = cache.rows(pa.array(words, pa.large_binary()), WordReverserSpy())
        assert result["reverse"].to_pylist() == [word[::-1] for word in words]
        assert cache.nbytes <= max_bytes


def test_frequent_words_are_not_evicted_by_rare_words():
    cache, spy = WordCache(4000), WordReverserSpy()
    for batch_id in range(200):
        cache.rows(
            pa.array(
                [b"the", *(b"rare %d %d" % (batch_id, i) for i in range(20))],
                pa.large_binary(),
            ),
            spy,
        )
    assert spy.asked.count(b"the") == 1


def test_cached_object_is_built_once_per_worker(spark):
    get_cached_uuid = cache_per_worker(spark, uuid.uuid4)

    def report_worker_uuid(batches):
        for _ in batches:
            yield pa.record_batch(
                {"worker": [os.getpid()], "stamp": [get_cached_uuid().hex]}
            )

    reports = collect_rows(
        spark.range(0, 64, 1, 64).mapInArrow(
            report_worker_uuid, "worker long, stamp string"
        )
    )
    assert len(set(reports)) == len(dict(reports)) < len(reports)
