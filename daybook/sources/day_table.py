"""Date-partitioned Parquet tables that are reloaded by partition."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.sources.folders import (
    COMPRESSION,
    qualify_path,
    find_any_entry,
    list_dir,
    exists,
    ensure_dir,
)
from daybook.sources.schemas import conform_to_schema, create_empty_df

Day = date | None

# The directory name that Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_days(rows: DataFrame, column: str) -> set[Day]:
    """Collect a column's distinct dates to the driver. The result is bounded by the date range, not the table size."""
    return {row[0] for row in rows.select(column).distinct().collect()}


@dataclass(frozen=True)
class DayPartitionedTable:
    """A plain partitioned Parquet table that any engine can read. Concurrent writers are not supported.

    Rows are shuffled by day before writing. Disable ``rebalances`` if the input is already suitably partitioned.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str = "on_date"
    sorted_by: Sequence[str] = ()
    rebalances: bool = field(default=True, kw_only=True)

    def create(self) -> Self:
        """Create the table if it does not exist, keeping any existing rows."""
        ensure_dir(self.spark, self.path)
        return self

    def at(self, path: str) -> DayPartitionedTable:
        """Return a plain ``DayPartitionedTable`` with the same layout at another path."""
        return DayPartitionedTable(
            self.spark,
            path,
            self.schema,
            self.day_column,
            self.sorted_by,
            rebalances=self.rebalances,
        )

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog if it is missing, and sync its partition metadata."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.day_column}) LOCATION :path",
            {"name": name, "path": qualify_path(self.spark, self.path)},
        )
        self.spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})

    def days(self) -> set[Day]:
        """Return the dates of the existing partitions, using a single directory listing."""
        prefix = f"{self.day_column}="
        partition_values = [
            name.removeprefix(prefix)
            for name in list_dir(self.spark, self.path)
            if name.startswith(prefix)
        ]
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default. Files in other partitions are not listed."""
        selected_days = self.days() if days is None else self.days().intersection(days)
        if not selected_days:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*sorted(map(self.folder, selected_days))).select(
            *self.schema.names
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their date partitions."""
        self._writer(rows).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame, days: Iterable[Day] = ()) -> None:
        """Overwrite the partitions present in ``rows``, and delete those in ``days`` that receive no rows.

        Spark stages the new files and commits them only after the whole query has succeeded,
        so a failed query leaves the table unchanged, and ``rows`` may read from this table.
        """
        sentinel_files = {
            day: find_any_entry(self.spark, self.folder(day))
            for day in self.days().intersection(days)
        }
        self._overwrite(self._writer(rows))
        # Dynamic overwrite only replaces partitions with new rows. If an old file remains, its partition received none.
        self.delete(
            [
                day
                for day, file in sentinel_files.items()
                if file is None or exists(self.spark, file)
            ]
        )

    def upsert(self, rows: DataFrame, keys: DataFrame, days: Collection[Day]) -> None:
        """Delete the existing rows that match ``keys`` and insert ``rows``. Only the partitions for ``days`` are rewritten."""
        self.replace(self.upserted(rows, keys, days), days)

    def upserted(
        self, rows: DataFrame, keys: DataFrame, days: Collection[Day]
    ) -> DataFrame:
        """Return the rows that ``days`` would contain after ``upsert``, without writing them."""
        return (
            self.read(days)
            .join(keys, keys.columns, "left_anti")
            .unionByName(conform_to_schema(rows, self.schema))
        )

    def put_batch(self, rows: DataFrame, batch_id: int | str) -> None:
        """Write ``rows`` to their ``batch_id`` subpartitions. Rewriting the same batch is idempotent."""
        self._overwrite(self._writer(rows.withColumn("batch_id", F.lit(batch_id))))

    def batch_ids(self) -> set[str]:
        """Return the IDs of the stored batches, using one directory listing per day."""
        names = set().union(*self.files(self.days()).values())
        return {
            name.removeprefix("batch_id=")
            for name in names
            if name.startswith("batch_id=")
        }

    def delete(self, days: Iterable[Day]) -> None:
        """Delete the partitions for ``days`` from storage, leaving all others unchanged."""
        if not (existing_days := self.days().intersection(days)):
            return
        null_columns = ", ".join(["NULL"] * (len(self.schema) - 1))
        table = self.spark.read.schema(self.schema).parquet(self.path)
        subpartition_spec = "".join(f", {name}" for name in self._subpartitions())
        for day in existing_days:
            day_literal = "NULL" if day is None else f"DATE '{day}'"
            partition_spec = (
                f"PARTITION ({self.day_column} = {day_literal}{subpartition_spec})"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} {partition_spec} SELECT {null_columns} WHERE false",
                table=table,
            )

    def files(self, days: Iterable[Day]) -> dict[Day, set[str]]:
        """Return the file names in each day's partition. Every write produces new file names."""
        existing_days = self.days()
        return {
            day: (
                set(list_dir(self.spark, self.folder(day)))
                if day in existing_days
                else set()
            )
            for day in days
        }

    def folder(self, day: Day) -> str:
        """Return the partition directory for ``day``."""
        return f"{self.path}/{self.day_column}={day or _NULL_PARTITION}"

    def _subpartitions(self) -> list[str]:
        return ["batch_id"] if "batch_id" in self.schema.names else []

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = conform_to_schema(rows, self.schema)
        # Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
        partitioned_rows = (
            rows.hint("rebalance", self.day_column) if self.rebalances else rows
        )
        partition_columns = [self.day_column, *self._subpartitions()]
        sorted_rows = partitioned_rows.sortWithinPartitions(
            *partition_columns, *self.sorted_by
        )
        return sorted_rows.write.option("compression", COMPRESSION).partitionBy(
            *partition_columns
        )

    def _overwrite(self, writer: DataFrameWriter) -> None:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
