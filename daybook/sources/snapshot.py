"""Zero-copy snapshots of a mart's state before a job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from daybook.sources.day_table import Day
from daybook.sources.publication import superseded
from daybook.sources.revised_table import MergeOnReadTable
from daybook.sources.schemas import create_empty_df
from daybook.sources.warehouse import Warehouse


class Snapshot:
    """A point-in-time listing of a mart's files. Transactions retain replaced partitions, so these stay readable.

    A snapshot remains valid across loads and merges, but not across streaming batches, which compact in place.
    """

    def __init__(self, warehouse: Warehouse, mart: MergeOnReadTable) -> None:
        self.mart = mart
        self._root = warehouse.require_settled().root
        mart.compact()
        self._files = mart.files(mart.days())
        self._earlier = superseded(mart.spark, self._root)

    def rewritten_days(self) -> set[Day]:
        """Return the days written or deleted since the snapshot. All other days have identical files."""
        current_files = self.mart.files(self.mart.days().union(self._files))
        return {
            day
            for day, file_names in current_files.items()
            if file_names != self._files.get(day, set())
        }

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the rows as of the snapshot for ``days``, or for all days by default."""
        remaining_days = {
            day
            for day in (self._files if days is None else days)
            if self._files.get(day)
        }
        result_df = create_empty_df(self.mart.spark, self.mart.schema)
        for root in (
            self._root,
            *superseded(self.mart.spark, self._root) - self._earlier,
        ):
            table = self.mart.at(root + self.mart.path.removeprefix(self._root))
            if matched_days := {
                day
                for day, file_names in table.files(remaining_days).items()
                if file_names == self._files[day]
            }:
                result_df, remaining_days = (
                    result_df.unionByName(table.read(matched_days)),
                    remaining_days - matched_days,
                )
        if remaining_days:
            raise FileNotFoundError(
                f"the former files of {self.mart.folder(remaining_days.pop())} are gone"
            )
        return result_df
