"""Write-audit-publish staging: no stored partition changes until all new rows have been validated."""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import AMOUNT_TYPE, is_oversized
from daybook.operators.keys import (
    get_amount_columns,
    has_valid_key,
    build_quarantine_records,
)
from daybook.scratch import ScratchSpace
from daybook.sources.day_table import Day, DayPartitionedTable
from daybook.sources.load_log import LoadLog
from daybook.sources.publication import ProgressCallback, WriteTransaction
from daybook.sources.warehouse import Warehouse

_VALID = "fit"
_INVALID_KEY = "null or repeated keys"
_OVERSIZED = "amounts of 10^15 or more"


class LoadError(RuntimeError):
    """Raised when a load contains a null key, a duplicate key or an amount that overflows the mart's type."""


@dataclass(frozen=True)
class ValidatedLoad:
    """Validated rows for a mart, along with any quarantined keys."""

    load_name: str
    rows: DataFrame
    row_counts: Counter[Day]
    set_aside: DataFrame | None
    set_aside_days: set[Day]


def cast_to_mart_types(candidates: DataFrame) -> DataFrame:
    """Cast candidate amounts to the mart amount type for staging, flagging overflows in ``oversized``."""
    amount_columns = get_amount_columns(candidates)
    cast_columns = {name: F.col(name).try_cast(AMOUNT_TYPE) for name in amount_columns}
    return candidates.withColumns(
        {**cast_columns, "oversized": is_oversized(*amount_columns)}
    )


def fit_rows(staged: DataFrame, day: str = "on_date") -> DataFrame:
    """Return the staged rows that have a valid key, dropping the validation columns."""
    return staged.where(has_valid_key(day)).drop("row_count", "oversized")


def validate_load(
    staged: DataFrame, load_name: str, *, quarantine: bool = False
) -> ValidatedLoad:
    """Count and validate staged rows without reading amount columns. Invalid keys fail the load unless quarantined."""
    status = (
        F.when(~has_valid_key(), _INVALID_KEY)
        .when(F.col("oversized"), _OVERSIZED)
        .otherwise(_VALID)
    )
    status_counts = (
        staged.groupBy("on_date", status.alias("verdict"))
        .agg(F.count("*").alias("rows"), F.min("account_rk").alias("example"))
        .collect()
    )
    valid, invalid_keys, oversized = (
        [row for row in status_counts if row.verdict == kind]
        for kind in (_VALID, _INVALID_KEY, _OVERSIZED)
    )
    if failures := (oversized if quarantine else invalid_keys or oversized):
        first_failure = min(failures, key=lambda row: str(row.on_date))
        raise LoadError(
            f"{load_name} load: {first_failure.verdict}: {sum(row.rows for row in failures)} in all, "
            f"such as (on_date, account_rk) = ({first_failure.on_date}, {first_failure.example})"
        )
    return ValidatedLoad(
        load_name,
        rows=fit_rows(staged),
        row_counts=Counter({row.on_date: row.rows for row in valid}),
        set_aside=(
            build_quarantine_records(staged.where(~has_valid_key()), load_name)
            if invalid_keys
            else None
        ),
        set_aside_days={row.on_date for row in invalid_keys},
    )


def stage_load(
    candidates: DataFrame,
    load_name: str,
    scratch: ScratchSpace,
    *,
    quarantine: bool = False,
) -> ValidatedLoad:
    """Write candidate rows to ``scratch`` and validate the staged copy."""
    return validate_load(
        scratch.table(cast_to_mart_types(candidates)), load_name, quarantine=quarantine
    )


def publish_load(
    transaction: WriteTransaction,
    warehouse: Warehouse,
    mart: DayPartitionedTable,
    load: ValidatedLoad,
    days: Collection[Day],
) -> None:
    """Overwrite the ``days`` partitions of the mart with the valid rows, and of its quarantine with the invalid keys."""
    transaction.replace(warehouse.quarantine[load.load_name], load.set_aside, days)
    transaction.replace(mart, load.rows, days)


@contextmanager
def logged_publication(
    warehouse: Warehouse,
    days_by_table: Mapping[str, Collection[date]],
    row_counts: Mapping[str, Counter[date]],
    on_published: ProgressCallback | None = None,
) -> Iterator[WriteTransaction]:
    """Open a write transaction logged as one load per table and day. ``row_counts`` may be populated inside the block.

    The 'completed' log records are committed with the tables, so they exist if and only if the change does. If the
    block or the commit raises, every load is logged as failed and the exception is re-raised.
    """
    loads = warehouse.log.start(days_by_table)
    try:
        with WriteTransaction(
            warehouse.spark, warehouse.root, on_published
        ) as transaction:
            yield transaction
            LoadLog(
                warehouse.spark, transaction.additions(warehouse.log.path)
            ).complete(loads, row_counts)
    except Exception as error:
        warehouse.log.fail(
            loads or warehouse.log.start(dict.fromkeys(days_by_table, [None])), error
        )
        raise
