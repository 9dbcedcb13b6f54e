"""Read-side views of the marts for a period, used by reports and control checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.money import total
from daybook.operators.balance import compute_balance_runs, build_seed_candidates
from daybook.operators.keys import accepted
from daybook.operators.runs import explode_days
from daybook.operators.skew import prepare_lookup_table, is_broadcastable
from daybook.operators.turnover import gross_rub, compute_turnover_mart
from daybook.operators.versions import SPANS_PER_VERSION, build_version_spans, with_span
from daybook.period import Period
from daybook.scratch import checkpointed
from daybook.session import estimate_num_tasks
from daybook.sources.ledger import Ledger, read_source
from daybook.sources.receipts import ContentDigest
from daybook.sources.schemas import (
    BALANCE,
    BALANCE_AMOUNT_COLUMNS,
    MART_KEY,
    TURNOVER_AMOUNT_COLUMNS,
)
from daybook.sources.snapshot import Snapshot
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE, Warehouse


@dataclass(frozen=True)
class Marts:
    """The turnover and balance marts, read from a warehouse or derived from the sources on the fly.

    ``runs`` holds the period's balances as date ranges, each with the ``currency_rk`` and
    ``side_sign`` of its account version. ``other_balances`` holds the balance rows outside the period.
    """

    period: Period
    accounts: DataFrame
    turnover: DataFrame
    runs: DataFrame
    other_balances: DataFrame

    @classmethod
    def stored(cls, warehouse: Warehouse, accounts: DataFrame, period: Period) -> Marts:
        """Read the marts stored in the warehouse."""
        warehouse.require_settled()
        spans = build_version_spans(accounts, period, open_ended=False).drop("versions")
        daily_df = with_span(
            warehouse.balance.read(period),
            prepare_lookup_table(spans, accounts, SPANS_PER_VERSION),
            "on_date",
        )
        runs = daily_df.withColumn("valid_from", F.col("on_date")).withColumnRenamed(
            "on_date", "valid_to"
        )
        other_balances = warehouse.balance.read(
            warehouse.balance.days().difference(period)
        )
        return cls(
            period, accounts, warehouse.turnover.read(period), runs, other_balances
        )

    @classmethod
    def derived(
        cls, ledger: Ledger, opening: DataFrame, seed_date: date, period: Period
    ) -> Marts:
        """Lazily derive the marts that a monthly load with quarantine enabled would store, without writing anything."""
        seed_df = accepted(build_seed_candidates(opening, ledger.rates, seed_date))
        turnover = compute_turnover_mart(ledger, period)
        runs = compute_balance_runs(
            ledger.accounts,
            turnover,
            seed_df.where(F.col("on_date") == period.eve),
            period,
        )
        other_balances = seed_df.where(~period.holds("on_date"))
        return cls(
            period,
            ledger.accounts,
            turnover,
            accepted(runs, "valid_from"),
            other_balances,
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, period: Period) -> Marts:
        """Derive the marts from the sources in ``data_dir``, seeded on the day before ``period``."""
        return cls.derived(
            Ledger.read(spark, data_dir),
            read_source(spark, data_dir, "opening"),
            period.eve,
            period,
        )

    def settled(self) -> Marts:
        """Return a copy with ``runs`` checkpointed, for reports that scan derived balances twice."""
        return replace(self, runs=checkpointed(self.runs))

    def most_balances(self) -> int:
        """Return an upper bound on the period's balance row count without computing the balances."""
        return self.accounts.count() * len(self.period)

    def daily_balances(self) -> DataFrame:
        """Return the period's daily balance rows, with currency and side."""
        return explode_days(self.runs)

    def opening_balances(self) -> DataFrame:
        """Return the balance rows for the day before the period."""
        return self.other_balances.where(F.col("on_date") == self.period.eve)

    def closing_balances(self) -> DataFrame:
        """Return the balance rows for the period's last day, with currency and side."""
        return self.runs.where(F.col("valid_to") == self.period.last).drop(
            "valid_from", "valid_to"
        )

    def all_balances(self) -> DataFrame:
        """Return the full balance mart, including seed rows."""
        return (
            self.daily_balances()
            .select(*BALANCE.names)
            .unionByName(self.other_balances)
        )


def join_marts(warehouse: Warehouse) -> DataFrame:
    """Full outer join the stored turnover and balance marts on the mart key."""
    warehouse.require_settled()
    turnover = warehouse.turnover.read().withColumn("in_turnover", F.lit(True))
    balance = warehouse.balance.read().withColumn("in_balance", F.lit(True))
    flag_cols = ["in_turnover", "in_balance"]
    joined_df = turnover.join(balance, MART_KEY, "full").fillna(False, subset=flag_cols)
    return joined_df.select(
        *MART_KEY, *flag_cols, *TURNOVER_AMOUNT_COLUMNS, *BALANCE_AMOUNT_COLUMNS
    )


def get_mart_changes(snapshots: Mapping[str, Snapshot]) -> DataFrame:
    """Label each key in either mart or its snapshot with an ``action``: insert, delete, update or keep.

    The other columns match ``join_marts`` and hold current values. Each old and new row is shuffled once.
    """
    tagged_dfs = []
    for name, flag_col in (
        (TURNOVER_TABLE, "in_turnover"),
        (BALANCE_TABLE, "in_balance"),
    ):
        for df, is_new in (
            (snapshots[name].read(), False),
            (snapshots[name].mart.read(), True),
        ):
            tagged_dfs.append(
                df.withColumns({flag_col: F.lit(True), "is_new": F.lit(is_new)})
            )
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    flag_cols = ["in_turnover", "in_balance"]
    amount_cols = TURNOVER_AMOUNT_COLUMNS + BALANCE_AMOUNT_COLUMNS
    new_aggs = [
        F.expr(f"first(if(is_new, {name}, NULL), true) AS {name}")
        for name in flag_cols + amount_cols
    ]
    old_aggs = [
        F.expr(f"first(if(is_new, NULL, {name}), true) AS old_{name}")
        for name in flag_cols + amount_cols
    ]
    pivoted_df = (
        df.repartition(estimate_num_tasks(df.sparkSession, df.count()), *MART_KEY)
        .groupBy(*MART_KEY)
        .agg(*new_aggs, *old_aggs)
    )
    action = (
        F.when(F.expr("old_in_turnover IS NULL AND old_in_balance IS NULL"), "insert")
        .when(F.expr("in_turnover IS NULL AND in_balance IS NULL"), "delete")
        .when(
            F.expr(
                " AND ".join(
                    f"old_{name} <=> {name}" for name in flag_cols + amount_cols
                )
            ),
            "keep",
        )
        .otherwise("update")
    )
    return pivoted_df.select(
        *MART_KEY, action.alias("action"), *flag_cols, *amount_cols
    ).fillna(False, subset=flag_cols)


def snapshot_marts(warehouse: Warehouse) -> dict[str, Snapshot]:
    """Return a snapshot of each mart's current state, keyed by table name."""
    marts = {TURNOVER_TABLE: warehouse.turnover, BALANCE_TABLE: warehouse.balance}
    return {name: Snapshot(warehouse, mart) for name, mart in marts.items()}


def diff_against_snapshot(
    snapshot: Snapshot, affected_accounts: DataFrame | None = None
) -> DataFrame:
    """Return the mart rows inserted, deleted or updated since ``snapshot``, with their old and new amounts.

    Only rewritten partitions are read. ``affected_accounts`` lists each ``account_rk`` that is expected to differ.
    Other accounts are then compared by checksum, which avoids a shuffle, and row by row only if the checksums differ.
    """
    days = snapshot.rewritten_days()
    versions = snapshot.read(days), snapshot.mart.read(days)
    if days and affected_accounts is not None and is_broadcastable(affected_accounts):
        old, new = (
            ContentDigest.of(
                df.join(F.broadcast(affected_accounts), "account_rk", "left_anti")
            )
            for df in versions
        )
        if old == new:
            versions = [
                df.join(F.broadcast(affected_accounts), "account_rk", "left_semi")
                for df in versions
            ]
    amount_cols = [name for name in snapshot.mart.schema.names if name not in MART_KEY]
    old_names = {name: f"old_{name}" for name in ("stored", *amount_cols)}
    old, new = (df.withColumn("stored", F.lit(True)) for df in versions)
    is_unchanged = " AND ".join(
        f"{name} <=> {old_name}" for name, old_name in old_names.items()
    )
    diff_df = (
        old.withColumnsRenamed(old_names)
        .join(new, MART_KEY, "full")
        .where(f"NOT ({is_unchanged})")
    )
    return diff_df.select(
        *MART_KEY,
        *(column for name in amount_cols for column in (old_names[name], name)),
    )


def count_changed_rows(
    snapshots: Mapping[str, Snapshot], affected_accounts: DataFrame | None = None
) -> DataFrame:
    """Count the rows that changed since ``snapshots`` were taken, per mart and day."""
    turnover, balance = (
        diff_against_snapshot(snapshot, affected_accounts).select(
            F.lit(name).alias("table_name"), "on_date"
        )
        for name, snapshot in snapshots.items()
    )
    return (
        turnover.union(balance)
        .groupBy("table_name", "on_date")
        .agg(F.count("*").alias("changed_rows"))
    )


def compute_control_totals(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Compute ``row_count`` and ``total_rub`` per mart for each stored day, or each day of ``period`` even if empty."""
    amounts_by_table = {
        TURNOVER_TABLE: warehouse.turnover.read(period).select(
            "on_date", "account_rk", gross_rub().alias("rub")
        ),
        BALANCE_TABLE: warehouse.balance.read(period).select(
            *MART_KEY, F.col("balance_out_rub").alias("rub")
        ),
    }
    if period is not None:
        calendar_df = period.calendar(warehouse.spark)
        amounts_by_table = {
            name: df.unionByName(calendar_df, allowMissingColumns=True)
            for name, df in amounts_by_table.items()
        }
    turnover, balance = (
        df.withColumn("table_name", F.lit(name))
        for name, df in amounts_by_table.items()
    )
    return (
        turnover.unionByName(balance)
        .groupBy("table_name", "on_date")
        .agg(F.count("account_rk").alias("row_count"), total("rub").alias("total_rub"))
    )
