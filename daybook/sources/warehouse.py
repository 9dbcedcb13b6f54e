"""The warehouse directory, which holds the two marts, their quarantine tables and the load log."""

from datetime import date
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.folders import list_dir, ensure_dir
from daybook.sources.load_log import LoadLog
from daybook.sources.publication import stopped
from daybook.sources.revised_table import MergeOnReadTable
from daybook.sources.schemas import (
    BALANCE,
    BALANCE_HISTORY,
    MART_KEY,
    QUARANTINE,
    TURNOVER,
)

# Mart table names, used both in storage and in the load log.
TURNOVER_TABLE = "dm_account_turnover_f"
BALANCE_TABLE = "dm_account_balance_f"
HISTORY_TABLE = "dm_account_balance_history"

LOAD_NAMES = ("seed", "turnover", "balance")

_EMPTY_SEED = "empty"


class IncompleteCommitError(RuntimeError):
    """Raised when a job has committed only some of its tables, so the marts may be inconsistent."""


class Warehouse:
    """The tables under a warehouse root. Opening one creates any missing marts and preserves existing data."""

    def __init__(
        self, spark: SparkSession, root: str, log_name: str = "load_log"
    ) -> None:
        self.spark = spark
        self.root = root
        self.turnover, self.balance = (
            MergeOnReadTable(
                spark, f"{root}/{name}", schema, sorted_by=["account_rk"], key=MART_KEY
            ).create()
            for name, schema in ((TURNOVER_TABLE, TURNOVER), (BALANCE_TABLE, BALANCE))
        )
        self.balance_history = DayPartitionedTable(
            spark, f"{root}/{HISTORY_TABLE}", BALANCE_HISTORY, sorted_by=["account_rk"]
        )
        self.quarantine = {
            name: DayPartitionedTable(spark, f"{root}/quarantine/{name}", QUARANTINE)
            for name in LOAD_NAMES
        }
        self.log = LoadLog(spark, f"{root}/{log_name}")

    def require_settled(self) -> Self:
        """Raise ``IncompleteCommitError`` if a commit is pending, so readers do not see inconsistent marts."""
        if stopped(self.spark, self.root):
            raise IncompleteCommitError(
                f"a job is publishing in {self.root}; if it was stopped, 'settle' finishes it"
            )
        return self

    def mark_seeded(self, seed_date: date) -> None:
        """Record that a seed was fully written. The seed may have no rows for ``seed_date``."""
        ensure_dir(
            self.spark,
            f"{self.root}/seeded/{seed_date if seed_date in self.balance.days() else _EMPTY_SEED}",
        )

    def is_seeded(self) -> bool:
        """Return whether a seed was fully written and has not been withdrawn. The load log does not track this."""
        valid_markers = {_EMPTY_SEED, *map(str, self.balance.days())}
        return not valid_markers.isdisjoint(list_dir(self.spark, f"{self.root}/seeded"))

    def register(self, database: str) -> None:
        """Register both marts in a catalog database for SQL access. Call again after adding or removing partitions."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        self.turnover.register(f"{database}.{TURNOVER_TABLE}")
        self.balance.register(f"{database}.{BALANCE_TABLE}")

    def quarantined(self) -> DataFrame:
        """Return every quarantined key with its load name, day and reason."""
        return reduce(
            DataFrame.unionByName, (table.read() for table in self.quarantine.values())
        )
