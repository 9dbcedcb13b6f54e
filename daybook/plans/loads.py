"""Load the turnover and balance marts.

Loads are idempotent: each overwrites all of its day partitions, even when it has no rows for them,
and leaves other partitions untouched. Changes do not cascade to later days. A null or duplicate key
fails the load, or is quarantined with ``quarantine=True``. An amount of 10^15 or more always fails it.
A failed load logs its error message, modifies no table, and raises.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.balance import compute_balance_runs, build_seed_candidates
from daybook.operators.runs import explode_days, explode_days_by_week
from daybook.operators.turnover import build_turnover_candidates
from daybook.period import EMPTY_PERIOD, Period, group_consecutive_days
from daybook.plans.merges import recover_and_compact
from daybook.plans.staging import (
    ValidatedLoad,
    LoadError,
    validate_load,
    fit_rows,
    logged_publication,
    cast_to_mart_types,
    publish_load,
    stage_load,
)
from daybook.scratch import ScratchSpace
from daybook.session import bounded_tasks
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.ledger import Ledger
from daybook.sources.publication import WriteTransaction, recover_pending_commits
from daybook.sources.schemas import MART_KEY
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE, Warehouse


@dataclass(frozen=True)
class Seed:
    """Candidate rows from an opening snapshot, and the date of the exchange rates used to convert them."""

    candidates: DataFrame
    on_date: date


def seed_balances(
    warehouse: Warehouse,
    opening: DataFrame,
    rates: DataFrame,
    seed_date: date,
    *,
    quarantine: bool = False,
) -> None:
    """Seed the balance mart from the opening snapshot. Seeding is not recorded in the load log.

    The ``seed_date`` partition is overwritten. Snapshot rows for other dates are appended to their
    partitions, and fail the seed if their key already exists in the mart.
    """
    recover_and_compact(warehouse)
    with (
        ScratchSpace(warehouse.spark) as scratch,
        WriteTransaction(warehouse.spark, warehouse.root) as txn,
    ):
        candidates = build_seed_candidates(opening, rates, seed_date)
        seed_load = stage_load(candidates, "seed", scratch, quarantine=quarantine)
        other_days = set(seed_load.row_counts) - {seed_date}
        _check_key_conflicts(warehouse.balance, seed_load, other_days)
        combined_df = seed_load.rows.unionByName(warehouse.balance.read(other_days))
        publish_load(
            txn,
            warehouse,
            warehouse.balance,
            replace(seed_load, rows=combined_df),
            {seed_date, *other_days},
        )
    warehouse.mark_seeded(seed_date)


def load_turnover(
    warehouse: Warehouse,
    ledger: Ledger,
    days: Collection[date],
    *,
    quarantine: bool = False,
) -> None:
    """Load the turnover mart for a ``Period`` or any other collection of days."""
    reload_marts(
        warehouse,
        ledger.accounts,
        build_turnover_for_days(ledger, days),
        days,
        EMPTY_PERIOD,
        quarantine=quarantine,
    )


def load_balances(
    warehouse: Warehouse,
    accounts: DataFrame,
    period: Period,
    *,
    quarantine: bool = False,
) -> None:
    """Load the balance mart from the stored turnover and the previous day's stored balances."""
    reload_marts(warehouse, accounts, None, EMPTY_PERIOD, period, quarantine=quarantine)


def load_range(
    warehouse: Warehouse,
    ledger: Ledger,
    period: Period,
    *,
    turnover_days: Collection[date] | None = None,
    quarantine: bool = False,
) -> None:
    """Load both marts atomically: a failure on any day of either mart leaves both unchanged.

    If ``turnover_days`` is given, turnover is reloaded for those days only and stored turnover is used for the rest.
    """
    days = period if turnover_days is None else set(turnover_days).intersection(period)
    reload_marts(
        warehouse,
        ledger.accounts,
        build_turnover_for_days(ledger, days),
        days,
        period,
        quarantine=quarantine,
    )


def reload_marts(
    warehouse: Warehouse,
    accounts: DataFrame,
    candidates: DataFrame | None,
    days: Collection[date],
    period: Period,
    *,
    seed: Seed | None = None,
    quarantine: bool = False,
) -> None:
    """Overwrite turnover for ``days`` with ``candidates`` and load balances for ``period``, in one logged transaction.

    If ``seed`` is given, its rows outside ``period`` are also written, replacing stored rows with the same keys.
    """
    if not (days or period or seed):
        return
    days_by_table = {TURNOVER_TABLE: sorted(days), BALANCE_TABLE: period}
    row_counts: dict[str, Counter[date]] = {}
    with (
        ScratchSpace(warehouse.spark) as scratch,
        logged_publication(warehouse, days_by_table, row_counts) as txn,
        bounded_tasks(warehouse.spark, accounts.count() * max(len(days), len(period))),
    ):
        recover_and_compact(warehouse)
        staged_loads = []
        turnover = (
            warehouse.turnover.read(set(period).difference(days)) if period else None
        )
        opening_balances = warehouse.balance.read([period.eve]) if period else None
        if seed is not None:
            load, seed_days = _stage_seed(warehouse, seed, period, scratch, quarantine)
            staged_loads.append((warehouse.balance, load, seed_days))
            if period and period.eve in seed_days:
                opening_balances = load.rows.where(F.col("on_date") == period.eve)
        if days:
            load = stage_load(candidates, "turnover", scratch, quarantine=quarantine)
            staged_loads.append((warehouse.turnover, load, days))
            row_counts[TURNOVER_TABLE] = load.row_counts
            if period:
                turnover = turnover.unionByName(
                    load.rows.where(period.holds("on_date"))
                )
        if period:
            # Stage and shuffle only the runs (date ranges). The exploded daily rows are written once, directly to the mart.
            runs = compute_balance_runs(
                accounts, turnover, opening_balances, period
            ).drop("currency_rk", "side_sign")
            runs = scratch.table(cast_to_mart_types(runs))
            load = validate_load(explode_days(runs), "balance", quarantine=quarantine)
            max_daily_rows = max(load.row_counts.values(), default=0)
            load = replace(
                load,
                rows=explode_days_by_week(fit_rows(runs, "valid_from"), max_daily_rows),
            )
            staged_loads.append(
                (replace(warehouse.balance, rebalances=False), load, period)
            )
            row_counts[BALANCE_TABLE] = load.row_counts

        if seed is not None:
            txn.replace(
                warehouse.quarantine["seed"], None, warehouse.quarantine["seed"].days()
            )
        for mart, load, overwrite_days in staged_loads:
            publish_load(txn, warehouse, mart, load, overwrite_days)
    if seed is not None:
        warehouse.mark_seeded(seed.on_date)


def build_turnover_for_days(ledger: Ledger, days: Collection[date]) -> DataFrame | None:
    """Build turnover candidates for ``days`` in a single scan of their postings. Return None if ``days`` is empty."""
    if not days:
        return None
    date_range = Period(min(days), max(days))
    if set(days) != set(date_range):
        ledger = ledger.where(F.col("oper_date").isin(*days))
    return build_turnover_candidates(ledger, date_range)


def load_month(
    warehouse: Warehouse,
    ledger: Ledger,
    opening: DataFrame,
    seed_date: date,
    period: Period,
    *,
    quarantine: bool = False,
) -> None:
    """Run the full job: seed the balances, then load both marts for ``period``."""
    seed_balances(warehouse, opening, ledger.rates, seed_date, quarantine=quarantine)
    load_range(warehouse, ledger, period, quarantine=quarantine)


def resume_month(
    warehouse: Warehouse,
    ledger: Ledger,
    opening: DataFrame,
    seed_date: date,
    period: Period,
    *,
    quarantine: bool = False,
) -> None:
    """Resume an interrupted monthly load, loading only the days that are not logged as finished."""
    recover_pending_commits(warehouse.spark, warehouse.root)
    unfinished_days = warehouse.log.unfinished_days(TURNOVER_TABLE, period)
    load_turnover(warehouse, ledger, unfinished_days, quarantine=quarantine)
    resume_balances(
        warehouse, ledger, opening, seed_date, period, quarantine=quarantine
    )


def resume_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    opening: DataFrame,
    seed_date: date,
    period: Period,
    *,
    quarantine: bool = False,
) -> None:
    """Load the unfinished balance days of ``period``, continuing each contiguous range from the preceding finished day.

    If the mart was never seeded, every day counts as unfinished and is loaded with the seed in one transaction.
    The ledger's postings are not read.
    """
    recover_pending_commits(warehouse.spark, warehouse.root)
    if warehouse.is_seeded() or seed_date in warehouse.balance.days():
        for unfinished_period in group_consecutive_days(
            warehouse.log.unfinished_days(BALANCE_TABLE, period)
        ):
            load_balances(
                warehouse, ledger.accounts, unfinished_period, quarantine=quarantine
            )
    else:
        seed = Seed(build_seed_candidates(opening, ledger.rates, seed_date), seed_date)
        reload_marts(
            warehouse,
            ledger.accounts,
            None,
            EMPTY_PERIOD,
            period,
            seed=seed,
            quarantine=quarantine,
        )


def append_rows(mart: DayPartitionedTable, df: DataFrame) -> None:
    """Append rows to a mart, matching columns by name. Fails on a null, duplicate or existing key."""
    amount_aggs = [
        F.max(name).alias(name) for name in mart.schema.names if name not in MART_KEY
    ]
    with ScratchSpace(mart.spark) as scratch:
        candidates = df.groupBy(*MART_KEY).agg(
            *amount_aggs, F.count("*").alias("row_count")
        )
        load = stage_load(candidates, "append", scratch)
        _check_key_conflicts(mart, load, set(load.row_counts))
        mart.append(load.rows)


def withdraw_days(warehouse: Warehouse, days: Collection[date]) -> None:
    """Delete days from both marts and the quarantine, and log them as withdrawn. Later balances are not recomputed."""
    recover_and_compact(warehouse)
    warehouse.log.withdraw({TURNOVER_TABLE: days, BALANCE_TABLE: days})
    with WriteTransaction(warehouse.spark, warehouse.root) as txn:
        for table in (
            warehouse.turnover,
            warehouse.balance,
            *warehouse.quarantine.values(),
        ):
            txn.replace(table, None, days)


def _stage_seed(
    warehouse: Warehouse,
    seed: Seed,
    period: Period,
    scratch: ScratchSpace,
    quarantine: bool,
) -> tuple[ValidatedLoad, set[date]]:
    """Stage the seed's partitions outside ``period`` and return their new contents and their days."""
    staged_df = scratch.table(cast_to_mart_types(seed.candidates))
    load = validate_load(staged_df, "seed", quarantine=quarantine)
    days = {seed.on_date, *load.row_counts, *load.set_aside_days}.difference(
        period, [None]
    )
    retained_df = warehouse.balance.read(days - {seed.on_date}).join(
        staged_df, MART_KEY, "left_anti"
    )
    return (
        replace(
            load,
            rows=load.rows.where(~period.holds("on_date")).unionByName(retained_df),
        ),
        days,
    )


def _check_key_conflicts(
    mart: DayPartitionedTable, load: ValidatedLoad, days: set[date]
) -> None:
    if mart.days().isdisjoint(days):
        return
    conflict = load.rows.join(mart.read(days), MART_KEY, "left_semi").first()
    if conflict is not None:
        raise LoadError(
            f"{load.load_name} load: key ({conflict.on_date}, {conflict.account_rk}) is stored already"
        )
