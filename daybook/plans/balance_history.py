"""Bitemporal history of daily balances, so past reports can be reproduced after late-arriving postings."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.balance import build_seed_candidates
from daybook.operators.keys import has_valid_key
from daybook.operators.known_balances import compute_balance_versions
from daybook.period import Period
from daybook.plans.staging import logged_publication, stage_load
from daybook.scratch import ScratchSpace
from daybook.session import bounded_tasks
from daybook.sources.ledger import Ledger
from daybook.sources.schemas import (
    BALANCE,
    BALANCE_AMOUNT_COLUMNS,
    MART_KEY,
    POSTINGS,
    conform_to_schema,
)
from daybook.sources.warehouse import HISTORY_TABLE, Warehouse


def load_balance_history(
    warehouse: Warehouse, ledger: Ledger, opening_balances: DataFrame, period: Period
) -> None:
    """Overwrite the history for ``period``, seeded from the day before it, and log each day. The marts are not modified.

    Rows with invalid keys are excluded. A balance version with an amount of 10^15 or more fails the load.
    """
    row_counts = {HISTORY_TABLE: Counter()}
    with (
        ScratchSpace(warehouse.spark) as scratch,
        logged_publication(warehouse, {HISTORY_TABLE: period}, row_counts) as txn,
        bounded_tasks(
            warehouse.spark,
            ledger.accounts.count() * len(period) + ledger.postings.count(),
        ),
    ):
        seed = build_seed_candidates(
            opening_balances.where(F.col("on_date") == period.eve),
            ledger.rates,
            period.eve,
        )
        conformed_ledger = Ledger(
            conform_to_schema(ledger.postings, POSTINGS), ledger.accounts, ledger.rates
        )
        versions = compute_balance_versions(
            conformed_ledger, seed.where(has_valid_key()), period
        )
        staged = stage_load(
            versions.withColumn("row_count", F.lit(1)), "history", scratch
        )
        row_counts[HISTORY_TABLE] = staged.row_counts
        txn.replace(warehouse.balance_history, staged.rows, period)


def read_balances_as_of(
    warehouse: Warehouse, day: date, period: Period | None = None
) -> DataFrame:
    """Read the balance mart as of the end of ``day``, optionally for ``period`` only. Later partitions are pruned."""
    history = warehouse.balance_history
    versions = history.read(
        on_date
        for on_date in (history.days() if period is None else period)
        if on_date <= day
    )
    was_current = F.lit(day).between(
        F.col("known_from"), F.coalesce("known_to", F.lit(day))
    )
    return versions.where(was_current).select(*BALANCE.names)


def find_restated_balances(
    warehouse: Warehouse, reported_on: date, day: date, period: Period | None = None
) -> DataFrame:
    """Return the balances known on ``reported_on`` whose amounts differ as of ``day``, with old and new values."""
    old_df, new_df = (
        read_balances_as_of(warehouse, as_of, period) for as_of in (reported_on, day)
    )
    joined_df = old_df.withColumnsRenamed(
        {name: f"old_{name}" for name in BALANCE_AMOUNT_COLUMNS}
    ).join(new_df, MART_KEY)
    return joined_df.where(
        " OR ".join(f"old_{name} != {name}" for name in BALANCE_AMOUNT_COLUMNS)
    )
