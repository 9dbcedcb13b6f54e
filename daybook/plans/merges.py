"""Merge named batches of postings into both stored marts, each exactly once and in one logged transaction.

Changes to both marts are computed and validated before either is modified. They are then committed together with
the batch's postings, receipt and log records. A failed merge therefore leaves only its log record, and an
interrupted commit is completed by the next job that runs.
"""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import is_oversized, coalesce_zero, add_totals
from daybook.operators.balance import compute_balance_runs
from daybook.operators.keys import OVERSIZED, has_valid_key, build_quarantine_records
from daybook.operators.legs import SIDES, aggregate_account_days, has_movement
from daybook.operators.runs import run_contains
from daybook.operators.skew import is_broadcastable, skew_join
from daybook.operators.turnover import convert_totals_to_rub
from daybook.period import ONE_DAY, Period
from daybook.plans.landing import open_landing_table
from daybook.plans.staging import (
    LoadError,
    validate_load,
    logged_publication,
    cast_to_mart_types,
)
from daybook.scratch import ScratchSpace
from daybook.session import bounded_tasks
from daybook.sources.day_table import Day, DayPartitionedTable, collect_distinct_days
from daybook.sources.folders import COMPRESSION, move, write_table
from daybook.sources.ledger import Ledger
from daybook.sources.publication import (
    ProgressCallback,
    WriteTransaction,
    recover_pending_commits,
    create_staging_dir,
)
from daybook.sources.receipts import ContentDigest, ReceiptStore
from daybook.sources.revised_table import MergeOnReadTable
from daybook.sources.schemas import (
    BALANCE_AMOUNT_COLUMNS,
    MART_KEY,
    POSTINGS,
    TURNOVER_AMOUNT_COLUMNS,
    create_empty_df,
)
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE, Warehouse


class MergeResult(NamedTuple):
    """Whether the batch was new, and the turnover rows it changed when it was first merged.

    Each row in ``changes`` has an ``action`` ('insert', 'update' or 'delete') and the new amounts.
    """

    is_new: bool
    changes: DataFrame


@dataclass(frozen=True)
class _MartChange:
    """Candidate rows for a mart's changed keys. Keys flagged ``gone`` (deleted) or ``unfit`` (invalid) are removed.

    ``few_accounts`` holds the batch's accounts if they are small enough to broadcast, and is None otherwise.
    """

    mart: MergeOnReadTable
    load_name: str
    candidates: DataFrame
    few_accounts: DataFrame | None

    def row_counts(self) -> Counter[date]:
        """Count the changed mart rows for each day that has a candidate."""
        return Counter(
            dict(
                self.candidates.groupBy("on_date")
                .agg(F.count_if(has_valid_key()))
                .collect()
            )
        )

    def fit_rows(self) -> DataFrame:
        return (
            cast_to_mart_types(self.candidates)
            .where("NOT gone AND NOT unfit")
            .select(*self.mart.schema.names)
        )

    def rewrite(self, txn: WriteTransaction, days: set[date]) -> None:
        """Rewrite the partitions for ``days``. If the batch's accounts are broadcast, other accounts are not shuffled."""
        changed_keys = self.candidates.select(*MART_KEY)
        if self.few_accounts is None:
            txn.replace(
                self.mart, self.mart.upserted(self.fit_rows(), changed_keys, days), days
            )
            return
        stored_df = self.mart.read(days)
        affected_df, unaffected_df = (
            stored_df.join(self.few_accounts, "account_rk", how)
            for how in ("left_semi", "left_anti")
        )
        merged_df = (
            affected_df.join(changed_keys, MART_KEY, "left_anti")
            .unionByName(self.fit_rows())
            .hint("rebalance", "on_date")
        )
        txn.replace(
            replace(self.mart, rebalances=False),
            unaffected_df.unionByName(merged_df),
            days,
        )


def merge_postings(
    warehouse: Warehouse,
    batch: Ledger,
    batch_name: str,
    period: Period | None = None,
    *,
    quarantine: bool = False,
    final: bool = True,
    on_published: ProgressCallback | None = None,
) -> MergeResult:
    """Incrementally merge a batch of postings into the stored marts, without reading earlier postings.

    Rouble amounts are recomputed and rounded from the new totals, and each change propagates to all later stored
    balances of its account, so the result matches a full load of all postings. Only changed days are written and
    logged. Postings outside ``period`` do not affect the marts; without a period, only turnover is updated.

    A batch already merged under this name is skipped if its rows match, in any order. If they differ,
    ``LoadRejectedError`` is raised.

    With ``final=False``, the batch is part of a feed that ends with ``finalize_merges``. No mart partition is rewritten
    and storing the postings is left to the feed. Both invalid keys and oversized totals are quarantined, since a
    later batch may cancel them out.
    """
    recover_pending_commits(warehouse.spark, warehouse.root)
    receipts = open_merge_receipts(warehouse)
    report_path = f"{warehouse.root}/merges/changes/{batch_name}"
    with (
        ScratchSpace(warehouse.spark) as scratch,
        create_staging_dir(warehouse.spark, warehouse.root) as staging_dir,
    ):
        staging_path = staging_dir.new_path()
        with warehouse.log.failures_of(TURNOVER_TABLE, BALANCE_TABLE):
            postings = create_empty_df(warehouse.spark, POSTINGS).unionByName(
                batch.postings, allowMissingColumns=True
            )
            postings = scratch.table(postings) if final else postings
            checksum, days = ContentDigest.of(postings)
            if receipts.has(batch_name, {"postings": checksum}):
                return MergeResult(
                    False,
                    _build_change_report(warehouse.spark.read.parquet(report_path)),
                )
            if final:
                recover_and_compact(warehouse)
            estimated_rows = batch.accounts.count() * len(period or days)
            with bounded_tasks(warehouse.spark, estimated_rows):
                changes = _plan_merge(
                    warehouse,
                    Ledger(postings, batch.accounts, batch.rates),
                    period,
                    scratch,
                    staging_path,
                )
            row_counts = {
                table: change.row_counts() for table, change in changes.items()
            }

        changed_days = {
            table: sorted(+daily_counts) for table, daily_counts in row_counts.items()
        }
        with (
            logged_publication(
                warehouse, changed_days, row_counts, on_published
            ) as txn,
            bounded_tasks(warehouse.spark, estimated_rows),
        ):
            if final:
                for change in changes.values():
                    validate_load(
                        cast_to_mart_types(change.candidates.where("NOT gone")),
                        change.load_name,
                        quarantine=quarantine,
                    )
            for table, change in changes.items():
                _stage_change(warehouse, txn, change, set(row_counts[table]), final)
            if final:
                txn.additions_to(open_merged_postings(warehouse)).put_batch(
                    postings, batch_name
                )
            move(warehouse.spark, staging_path, txn.additions(report_path))
            receipts.add(txn, batch_name, {"postings": checksum}, days)
    for change in changes.values():
        change.mart.compact_if_due()
    return MergeResult(
        True, _build_change_report(warehouse.spark.read.parquet(report_path))
    )


def open_merge_receipts(warehouse: Warehouse) -> ReceiptStore:
    """Open the store that records the name, checksum and days of each merged batch."""
    return ReceiptStore(warehouse.spark, f"{warehouse.root}/merges/receipts")


def open_merged_postings(warehouse: Warehouse) -> DayPartitionedTable:
    """Open the table of merged postings, stored by business day and batch name."""
    return open_landing_table(warehouse.spark, f"{warehouse.root}/merges/postings")


def finalize_merges(warehouse: Warehouse) -> None:
    """Finalize a series of batches: recover and compact the marts, and fail if any amount is still oversized."""
    recover_and_compact(warehouse)
    for load_name, table in (("turnover", TURNOVER_TABLE), ("balance", BALANCE_TABLE)):
        with warehouse.log.failures_of(table):
            if (
                oversized_row := _read_oversized_keys(warehouse, load_name).first()
            ) is not None:
                key = f"(on_date, account_rk) = ({oversized_row.on_date}, {oversized_row.account_rk})"
                raise LoadError(
                    f"{load_name} load: amounts of 10^15 or more, such as {key}"
                )


def recover_and_compact(warehouse: Warehouse) -> None:
    """Complete any load or merge that was interrupted mid-commit, then compact both marts."""
    recover_pending_commits(warehouse.spark, warehouse.root)
    warehouse.turnover.compact()
    warehouse.balance.compact()


def read_stored_totals(warehouse: Warehouse, days: set[Day]) -> DataFrame:
    """Read the turnover for ``days`` in account currency, including quarantined keys."""
    mart_totals, quarantined_totals = _read_totals_by_table(warehouse, days)
    return mart_totals.union(quarantined_totals)


def _read_totals_by_table(warehouse: Warehouse, days: set[Day]) -> list[DataFrame]:
    tables = (warehouse.turnover, warehouse.quarantine["turnover"])
    return [
        table.read(days).select(*MART_KEY, "credit_amount", "debet_amount")
        for table in tables
    ]


def _read_oversized_keys(warehouse: Warehouse, load_name: str) -> DataFrame:
    return (
        warehouse.quarantine[load_name]
        .read()
        .where(F.col("reason") == OVERSIZED)
        .select(*MART_KEY)
    )


def _plan_merge(
    warehouse: Warehouse,
    batch: Ledger,
    period: Period | None,
    scratch: ScratchSpace,
    staging_path: str,
) -> dict[str, _MartChange]:
    """Compute the changes to each mart. Turnover changes are written to ``staging_path`` to become the batch's report."""
    postings = (
        batch.postings
        if period is None
        else batch.postings.where(period.holds("oper_date"))
    )
    batch_totals = scratch.table(aggregate_account_days(postings).where(has_movement()))
    days = collect_distinct_days(batch_totals, "on_date")
    account_keys = scratch.table(batch_totals.select("account_rk").distinct())
    broadcast_keys = (
        F.broadcast(account_keys) if is_broadcastable(account_keys) else None
    )

    def prune_accounts(df: DataFrame) -> DataFrame:
        # This filter is only an optimization and not worth a shuffle: later joins drop the other accounts anyway.
        return (
            df
            if broadcast_keys is None
            else skew_join(df, broadcast_keys, ["account_rk"], how="left_semi")
        )

    accounts = skew_join(
        batch.accounts,
        account_keys if broadcast_keys is None else broadcast_keys,
        ["account_rk"],
        how="left_semi",
    )
    totals = _compute_new_totals(
        batch_totals, *map(prune_accounts, _read_totals_by_table(warehouse, days))
    )
    converted_totals = convert_totals_to_rub(totals, accounts, batch.rates, period)
    is_invalid = ~F.col("gone") & (
        ~has_valid_key() | is_oversized(*TURNOVER_AMOUNT_COLUMNS)
    )
    candidates = write_table(
        converted_totals.withColumn("unfit", is_invalid), staging_path, COMPRESSION
    )
    turnover_change = _MartChange(
        warehouse.turnover, "turnover", candidates, broadcast_keys
    )
    if period is None:
        return {TURNOVER_TABLE: turnover_change}

    extended_period = _extend_to_later_loads(warehouse, period)
    changed_keys = turnover_change.candidates.select(*MART_KEY)
    unchanged_turnover = prune_accounts(warehouse.turnover.read(extended_period)).join(
        changed_keys, MART_KEY, "left_anti"
    )
    merged_turnover = unchanged_turnover.unionByName(turnover_change.fit_rows())
    runs = compute_balance_runs(
        accounts,
        merged_turnover,
        prune_accounts(warehouse.balance.read([period.eve])),
        extended_period,
    )
    oversized = (
        _read_oversized_keys(warehouse, "turnover")
        .where(extended_period.holds("on_date"))
        .join(changed_keys, MART_KEY, "left_anti")
    )
    oversized = oversized.union(
        turnover_change.candidates.where(F.col("unfit") & has_valid_key()).select(
            *MART_KEY
        )
    )
    stored_df = prune_accounts(
        warehouse.balance.read(extended_period.from_earliest(days))
    )
    balances = scratch.table(
        _find_changed_balances(
            runs,
            stored_df,
            prune_accounts(_read_oversized_keys(warehouse, "balance")),
            oversized,
        )
    )
    return {
        TURNOVER_TABLE: turnover_change,
        BALANCE_TABLE: _MartChange(
            warehouse.balance, "balance", balances, broadcast_keys
        ),
    }


def _extend_to_later_loads(warehouse: Warehouse, period: Period) -> Period:
    """Extend ``period`` through the consecutive loaded days after it, since changes propagate to their balances too."""
    later_period = Period(
        period.last + ONE_DAY, max(warehouse.balance.days(), default=period.last)
    )
    loaded_days = (
        warehouse.log.finished_days(BALANCE_TABLE, later_period) if later_period else {}
    )
    return Period(
        period.first,
        max(takewhile(loaded_days.__contains__, later_period), default=period.last),
    )


def _compute_new_totals(
    batch_totals: DataFrame, mart_totals: DataFrame, quarantined_totals: DataFrame
) -> DataFrame:
    # The mart's latest revisions are already sorted by key. A union with the quarantine would shuffle them again.
    totals = (
        batch_totals.join(
            mart_totals.toDF(*MART_KEY, "old_credit", "old_debet"), MART_KEY, "left"
        )
        .join(
            quarantined_totals.toDF(*MART_KEY, "held_credit", "held_debet"),
            MART_KEY,
            "left",
        )
        .withColumns(
            {f"old_{side}": F.coalesce(f"old_{side}", f"held_{side}") for side in SIDES}
        )
        .drop("held_credit", "held_debet")
        .withColumn(
            "credit_amount",
            add_totals(F.col("credit_amount"), coalesce_zero("old_credit")),
        )
        .withColumn(
            "debet_amount",
            add_totals(F.col("debet_amount"), coalesce_zero("old_debet")),
        )
    )
    action = (
        F.when(~has_movement(), "delete")
        .when(F.col("old_credit").isNull(), "insert")
        .otherwise("update")
    )
    return totals.withColumns({"action": action, "gone": ~has_movement()}).drop(
        "old_credit", "old_debet"
    )


def _find_changed_balances(
    runs: DataFrame,
    stored_df: DataFrame,
    quarantined_keys: DataFrame,
    oversized_turnover: DataFrame,
) -> DataFrame:
    """Return the daily balances in ``runs`` that differ from ``stored_df`` or whose key is in ``quarantined_keys``.

    A balance is flagged ``unfit`` if it is oversized, or dated on or after its account's quarantined oversized turnover.
    """
    old_balances = stored_df.select(
        *MART_KEY, F.struct(*BALANCE_AMOUNT_COLUMNS).alias("old")
    )
    is_unchanged = " AND ".join(
        [
            "old IS NOT NULL",
            *(f"old.{name} <=> {name}" for name in BALANCE_AMOUNT_COLUMNS),
        ]
    )
    first_oversized_dates = oversized_turnover.groupBy("account_rk").agg(
        F.min("on_date").alias("held_from")
    )
    is_invalid = is_oversized(*BALANCE_AMOUNT_COLUMNS) | F.expr(
        "(on_date >= held_from) IS TRUE"
    )
    # The runs are already partitioned by account, so joining the stored days to them avoids exploding and shuffling them.
    return (
        runs.where(has_valid_key("valid_from"))
        .join(first_oversized_dates, "account_rk", "left")
        .join(
            old_balances.unionByName(quarantined_keys, allowMissingColumns=True),
            "account_rk",
        )
        .where(run_contains(F.col("on_date")))
        .withColumns({"unfit": is_invalid, "gone": F.lit(False)})
        .where(f"unfit OR NOT ({is_unchanged})")
        .select(*MART_KEY, *BALANCE_AMOUNT_COLUMNS, "row_count", "unfit", "gone")
    )


def _stage_change(
    warehouse: Warehouse,
    txn: WriteTransaction,
    change: _MartChange,
    days: set[date],
    final: bool,
) -> None:
    """Upsert valid rows into the mart, move ``unfit`` rows to the quarantine, and delete ``gone`` rows from both."""
    keys = change.candidates.select(*MART_KEY)
    invalid_df = change.candidates.where("unfit")
    quarantine = warehouse.quarantine[change.load_name]
    quarantined_df = quarantine.read(days).join(keys, MART_KEY, "left_semi")
    if affected_days := collect_distinct_days(
        invalid_df.select("on_date").union(quarantined_df.select("on_date")), "on_date"
    ):
        txn.replace(
            quarantine,
            quarantine.upserted(
                build_quarantine_records(invalid_df, change.load_name),
                keys,
                affected_days,
            ),
            affected_days,
        )
    if final:
        change.rewrite(txn, days)
    else:
        change.mart.revise(
            cast_to_mart_types(change.candidates).withColumn(
                "removed", F.expr("gone OR unfit")
            ),
            txn,
        )


def _build_change_report(turnover: DataFrame) -> DataFrame:
    """Return the changed rows from a batch's turnover candidates. Older warehouses store only the changed rows."""
    if "row_count" not in turnover.columns:
        return turnover
    amount_cols = (
        F.when(~F.col("gone"), F.col(name)).alias(name)
        for name in TURNOVER_AMOUNT_COLUMNS
    )
    return (
        cast_to_mart_types(turnover)
        .where(has_valid_key())
        .select(*MART_KEY, "action", *amount_cols)
    )
