"""Lazily initialised objects that are cached per Python worker and reused across tasks."""

from collections.abc import Callable
from functools import cached_property
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


class _LazyValue(Generic[Built]):
    def __init__(self, factory: Callable[[], Built]) -> None:
        self._build = factory

    @cached_property
    def built(self) -> Built:
        return self._build()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that calls ``factory`` once per worker and caches the result.

    ``factory`` is broadcast, so its captured state must not grow with the data. A worker keeps a broadcast value
    until it runs a task that does not use it, so the object is freed when the next stage begins.
    """
    broadcast = spark.sparkContext.broadcast(_LazyValue(factory))
    return lambda: broadcast.value.built
