"""The audit log: one record per load attempt for each table and day."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.period import Period
from daybook.sources.folders import list_dir
from daybook.sources.schemas import LOAD_LOG, conform_to_schema, create_empty_df

# Load statuses.
STARTED = "started"
COMPLETED = "completed"
ERROR = "error"
# A marker that invalidates the day's earlier loads; not a load itself.
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class LoadRecord:
    """A load log record. Timestamps are timezone-naive and in UTC."""

    id: int
    table_name: str
    on_date: date | None
    status: str
    start_time: datetime
    end_time: datetime | None = None
    rows_loaded: int | None = None
    error_message: str | None = None


@dataclass(frozen=True)
class LoadLog:
    """An append-only Parquet log. Each load writes one event when it starts and another when it ends."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the latest state of each load."""
        # Completed outranks error: a failed load that could not be rolled back is completed by the next job.
        status_rank = F.struct(F.col("status") == COMPLETED, F.col("status") != STARTED)
        latest_event = F.max_by(F.struct(*LOAD_LOG.names), status_rank)
        return (
            self._events()
            .groupBy("id")
            .agg(latest_event.alias("load"))
            .select("load.*")
        )

    def adopt(self, other_log_df: DataFrame) -> None:
        """Import the records of another log, skipping ids that already exist."""
        new_records_df = conform_to_schema(other_log_df, LOAD_LOG).join(
            self._events(), "id", "left_anti"
        )
        new_records_df.write.mode("append").parquet(self.path)

    def last_id(self) -> int:
        """Return the highest id, or 0 if the log is empty."""
        max_id_row = self._events().select("id").orderBy(F.desc("id")).first()
        return 0 if max_id_row is None else max_id_row.id

    def finished_days(self, table_name: str, period: Period) -> dict[date, int | None]:
        """Return the loaded row count for each day in ``period`` whose latest load into the table completed."""
        loads_df = self.read().where(
            (F.col("table_name") == table_name) & period.holds("on_date")
        )
        latest_df = loads_df.groupBy("on_date").agg(
            F.max_by(F.struct("status", "rows_loaded"), "id").alias("load")
        )
        return dict(
            latest_df.where(F.col("load.status") == COMPLETED)
            .select("on_date", "load.rows_loaded")
            .collect()
        )

    def unfinished_days(self, table_name: str, period: Period) -> list[date]:
        """Return the days in ``period`` that were never loaded into the table or whose latest load did not complete."""
        completed_days = self.finished_days(table_name, period)
        return [day for day in period if day not in completed_days]

    def withdrawn_days(self, table_name: str, period: Period) -> set[date]:
        """Return the days in ``period`` that were withdrawn from the table and have not been reloaded."""
        loads_df = self.read().where(
            (F.col("table_name") == table_name) & period.holds("on_date")
        )
        outcomes_df = loads_df.where(F.col("status").isin(COMPLETED, WITHDRAWN))
        latest_df = outcomes_df.groupBy("on_date").agg(
            F.max_by("status", "id").alias("status")
        )
        return {
            row.on_date
            for row in latest_df.where(F.col("status") == WITHDRAWN).collect()
        }

    def start(self, days_by_table: Mapping[str, Iterable[date]]) -> list[LoadRecord]:
        """Record one started load per table and day, each with a new id."""
        return self._record(days_by_table, STARTED)

    def withdraw(self, days_by_table: Mapping[str, Iterable[date]]) -> None:
        """Mark the given days as needing a reload."""
        self._record(days_by_table, WITHDRAWN)

    def complete(
        self, loads: list[LoadRecord], row_counts: Mapping[str, Counter[date]]
    ) -> None:
        """Mark started loads as completed, recording the row count for each table and day."""
        now = _utc_now()
        self._append(
            [
                replace(
                    load,
                    status=COMPLETED,
                    end_time=now,
                    rows_loaded=row_counts[load.table_name][load.on_date],
                )
                for load in loads
            ]
        )

    def fail(self, loads: list[LoadRecord], error: Exception) -> None:
        """Mark started loads as failed."""
        now = _utc_now()
        message = f"{type(error).__name__}: {error}"
        self._append(
            [
                replace(load, status=ERROR, end_time=now, error_message=message)
                for load in loads
            ]
        )

    @contextmanager
    def failures_of(self, *table_names: str) -> Iterator[None]:
        """Wrap work done before any day's load starts. On error, log an undated failed load per table and re-raise."""
        try:
            yield
        except Exception as error:
            self.fail(self.start(dict.fromkeys(table_names, [None])), error)
            raise

    def _record(
        self, days_by_table: Mapping[str, Iterable[date]], status: str
    ) -> list[LoadRecord]:
        now, ids = _utc_now(), count(self.last_id() + 1)
        loads = [
            LoadRecord(next(ids), name, day, status, now)
            for name, days in days_by_table.items()
            for day in days
        ]
        self._append(loads)
        return loads

    def _events(self) -> DataFrame:
        if not list_dir(self.spark, self.path):
            return create_empty_df(self.spark, LOAD_LOG)
        return self.spark.read.schema(LOAD_LOG).parquet(self.path)

    def _append(self, loads: list[LoadRecord]) -> None:
        if not loads:
            return
        arrow_table = pa.Table.from_pylist(
            [asdict(load) for load in loads], to_arrow_schema(LOAD_LOG)
        )
        # Write a single file so that a job's records become visible atomically.
        self.spark.createDataFrame(arrow_table, LOAD_LOG).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
