"""Merge-on-read tables that accept small upserts and deletes without rewriting their day partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.session import bounded_tasks, task_rows
from daybook.sources.day_table import Day, DayPartitionedTable
from daybook.sources.folders import list_dir, ensure_dir
from daybook.sources.publication import WriteTransaction
from daybook.sources.schemas import FLAG, LONG, build_schema

REVISIONS_PER_COMPACTION = 32


@dataclass(frozen=True)
class MergeOnReadTable(DayPartitionedTable):
    """A table that writes changed rows as separate revisions and merges them on read.

    Reads return the latest row per ``key``, which must include the day column and be non-null. The latest row is
    the last one written or, if ``newest_by`` is set, the one with the highest value in that column. Compaction
    merges the revisions into the base table, which is all that other engines see. Any other write compacts first.
    """

    key: Sequence[str] = ()
    newest_by: str | None = None

    def revise(
        self, rows: DataFrame, transaction: WriteTransaction | None = None
    ) -> None:
        """Upsert one row per changed key; a row with ``removed`` set deletes its key. Idempotent.

        With a ``transaction``, the revision takes effect on commit; call ``compact_if_due`` afterwards.
        """
        revision_number = self._revision_count() + 1
        generation_dir = self._generation_folder()
        if transaction is not None:
            generation_dir = transaction.additions(generation_dir)
        ensure_dir(self.spark, f"{generation_dir}/numbers/{revision_number}")
        self._revisions().at(f"{generation_dir}/rows").put_batch(rows, revision_number)
        if transaction is None:
            self.compact_if_due()

    def compact_if_due(self) -> None:
        """Compact if the revision count has reached ``REVISIONS_PER_COMPACTION``."""
        if self._revision_count() >= REVISIONS_PER_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Rewrite the partitions that have revisions and start a new generation of revisions. Idempotent.

        A single shuffle and sort both deduplicates the rows and partitions them by day. Large days are salted.
        """
        if days := self._revisions().days():
            base_table = replace(self._compacted(), rebalances=False)
            versions_df = (
                self._revisions()
                .read()
                .unionByName(base_table.read(days), allowMissingColumns=True)
            )
            row_counts = dict(versions_df.groupBy(self.day_column).count().collect())
            rows_per_task = task_rows(self.spark)
            salt_map_args = [
                F.lit(arg)
                for day, count in row_counts.items()
                if count > rows_per_task
                for arg in (day, count // rows_per_task + 1)
            ]
            num_salts = (
                F.try_element_at(F.create_map(*salt_map_args), F.col(self.day_column))
                if salt_map_args
                else F.lit(1)
            )
            versions_df = versions_df.withColumn(
                "_share", F.pmod(F.xxhash64(*self.key), num_salts)
            )
            with bounded_tasks(self.spark, sum(row_counts.values())):
                base_table.replace(
                    self._latest(
                        versions_df.repartition(self.day_column, "_share"), "_share"
                    ),
                    days,
                )
            ensure_dir(self.spark, f"{self.path}_revisions/{self._generation() + 1}")

    def days(self) -> set[Day]:
        """Return the days that have base rows or revisions."""
        return super().days() | self._revisions().days()

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the latest row per key for ``days``, or for all days by default."""
        days = None if days is None else set(days)
        base_df = self._compacted().read(days)
        revisions_table = self._revisions()
        if not (
            revisions_table.days() if days is None else revisions_table.days() & days
        ):
            return base_df
        versions_df = revisions_table.read(days)
        keys_df = versions_df.select(*self.key)
        if self.newest_by is not None:
            versions_df = versions_df.unionByName(
                base_df.join(keys_df, keys_df.columns, "left_semi"),
                allowMissingColumns=True,
            )
        return (
            base_df.join(keys_df, keys_df.columns, "left_anti")
            .select(*self.schema.names)
            .union(self._latest(versions_df))
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their day partitions."""
        self.compact()
        self._compacted().append(rows)

    def replace(self, rows: DataFrame, days: Iterable[Day] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and clear any of ``days`` that have no new rows."""
        self.compact()
        self._compacted().replace(rows, days)

    def delete(self, days: Iterable[Day]) -> None:
        """Delete the partitions for ``days`` from storage, leaving all others intact."""
        self.compact()
        self._compacted().delete(days)

    def _latest(self, versions_df: DataFrame, *extra_partition_cols: str) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys. A key has at most one version per revision."""
        key_window = Window.partitionBy(*self.key, *extra_partition_cols).orderBy(
            self.newest_by or "batch_id"
        )
        flagged_df = versions_df.withColumn(
            "_outdated", F.lead(F.lit(True)).over(key_window)
        )
        return flagged_df.where("_outdated IS NULL AND removed IS NOT TRUE").select(
            *self.schema.names
        )

    def _compacted(self) -> DayPartitionedTable:
        return self.at(self.path)

    def _generation(self) -> int:
        return max(map(int, list_dir(self.spark, f"{self.path}_revisions")), default=0)

    def _generation_folder(self) -> str:
        return f"{self.path}_revisions/{self._generation()}"

    def _revision_count(self) -> int:
        return len(list_dir(self.spark, f"{self._generation_folder()}/numbers"))

    def _revisions(self) -> DayPartitionedTable:
        schema = StructType([*self.schema, *build_schema(removed=FLAG, batch_id=LONG)])
        return DayPartitionedTable(
            self.spark,
            f"{self._generation_folder()}/rows",
            schema,
            self.day_column,
            self.sorted_by,
        )
