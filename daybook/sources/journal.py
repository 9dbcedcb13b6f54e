"""Exactly-once batch processing for plain Parquet tables."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.sources.folders import list_dir, ensure_dir
from daybook.sources.schemas import conform_to_schema

ChangeHandler = Callable[[DataFrame], object]


@dataclass(frozen=True)
class WriteAheadLog:
    """Persists each batch's changes before they are applied.

    Adding a batch to stored totals is not idempotent, but writing the resulting totals is.
    An interrupted job is therefore recovered by replaying the log instead of recomputing the batch.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def run_once(
        self,
        batch_id: str,
        compute_changes: Callable[[], DataFrame],
        apply_changes: ChangeHandler,
    ) -> None:
        """Log and apply the result of ``compute_changes``, unless the batch is already in the log.

        Any batch that an interrupted job logged but did not finish applying is replayed first.
        """
        for pending_batch_id in set(self._planned()).difference(
            list_dir(self.spark, f"{self.path}/applied")
        ):
            self._apply(pending_batch_id, apply_changes)
        if batch_id in self._planned():
            return
        # Each attempt writes to its own directory, so partial output from a failed attempt is never read.
        attempt_id = uuid.uuid4().hex
        conform_to_schema(compute_changes(), self.schema).write.parquet(
            f"{self.path}/changes/{attempt_id}"
        )
        ensure_dir(self.spark, f"{self.path}/planned/{batch_id}={attempt_id}")
        self._apply(batch_id, apply_changes)

    def _planned(self) -> dict[str, str]:
        return dict(
            name.split("=") for name in list_dir(self.spark, f"{self.path}/planned")
        )

    def _apply(self, batch_id: str, apply_changes: ChangeHandler) -> None:
        apply_changes(
            self.spark.read.schema(self.schema).parquet(
                f"{self.path}/changes/{self._planned()[batch_id]}"
            )
        )
        ensure_dir(self.spark, f"{self.path}/applied/{batch_id}")
