"""The recurring incremental job: ingest a delivery, restate the affected days, and load the new days.

The cost of a run is proportional to what its delivery changes. The dates of new postings come from the delivery's
receipt, and accounts and rates are rewritten and compared only when updates to them have arrived.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators.balance import build_seed_candidates
from daybook.operators.history import merge_account_updates, merge_rate_updates
from daybook.operators.runs import explode_days
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.operators.versions import build_version_spans
from daybook.period import ONE_DAY, Period
from daybook.plans.landing import LineIngestor, open_landing_table
from daybook.plans.loads import Seed, reload_marts, build_turnover_for_days
from daybook.plans.merges import (
    open_merge_receipts,
    open_merged_postings,
    recover_and_compact,
)
from daybook.plans.restatements import (
    find_changed_days,
    find_days_with_changed_rates,
    seed_quotes_differ,
)
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.folders import list_dir, ensure_dir, write_table
from daybook.sources.ledger import Ledger
from daybook.sources.publication import WriteTransaction, recover_pending_commits
from daybook.sources.receipts import ContentDigest, ReceiptStore
from daybook.sources.schemas import (
    LONG,
    POSTING_BODY,
    SOURCE_SCHEMAS,
    conform_to_schema,
    build_schema,
)
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE, Warehouse

# Reserved prefixes: no delivery name can start with these.
_FIRST, _MERGED = "-first", "-merged-"
# Maps each versioned table to its (updates table, merge key, merge function).
_VERSIONED_SOURCES = {
    "accounts": ("account_updates", "account_rk", merge_account_updates),
    "rates": ("rate_updates", "currency_rk", merge_rate_updates),
}


@dataclass(frozen=True)
class Delivery:
    """The input data for one run. ``name`` is an idempotency key for this exact content. Every dataset is optional."""

    name: str
    postings: DataFrame | None = None
    posting_lines: DataFrame | None = None
    account_updates: DataFrame | None = None
    rate_updates: DataFrame | None = None

    def parts(self) -> dict[str, DataFrame]:
        """Return the provided datasets by name, each conformed to its source schema."""
        datasets = {
            name: df for name, df in vars(self).items() if isinstance(df, DataFrame)
        }
        return {
            name: conform_to_schema(df, SOURCE_SCHEMAS[name])
            for name, df in datasets.items()
        }


class StoredSources:
    """Storage for all ledger data delivered so far, under one root directory.

    Postings, lines and updates are append-only. Each delivery creates an *edition*: a ledger snapshot with the same
    sequence number as its receipt. The edition that the marts reflect is recorded only after they are published, so
    changes from a failed run are picked up by the next one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.postings = open_landing_table(spark, f"{root}/postings")
        self.lines = LineIngestor(spark, f"{root}/lines")
        self.receipts = ReceiptStore(spark, f"{root}/receipts")
        for updates_name, _, _ in _VERSIONED_SOURCES.values():
            ensure_dir(spark, f"{root}/{updates_name}")

    def start_from(self, ledger: Ledger) -> None:
        """Store the ledger that any loads so far have read as edition 0, unless one is stored already."""
        with WriteTransaction(self.spark, self.root) as txn:
            if not self.receipts:
                staged_postings = txn.additions_to(self.postings)
                staged_postings.put_batch(ledger.postings, _FIRST)
                for name in _VERSIONED_SOURCES:
                    self._write(txn, name, 0, getattr(ledger, name))
                self.receipts.add(txn, _FIRST, {}, staged_postings.days())

    def take_over_merges(self, warehouse: Warehouse) -> None:
        """Import each batch merged directly into the marts exactly once, so restating its days does not lose it.

        Postings that were both merged and delivered under the same name are stored only once.
        """
        merged_postings = open_merged_postings(warehouse)
        merge_receipts = open_merge_receipts(warehouse)
        recover_pending_commits(self.spark, self.root)
        ingested_names = self.receipts.names()
        for batch_id in sorted(
            name
            for name in merged_postings.batch_ids()
            if _MERGED + name not in ingested_names
        ):
            _, checksums, days = merge_receipts.get(batch_id)
            with WriteTransaction(self.spark, self.root) as txn:
                if not self._has_postings(batch_id, checksums):
                    batch = merged_postings.read({*days, None}).where(
                        F.col("batch_id") == batch_id
                    )
                    txn.additions_to(self.postings).put_batch(batch, _MERGED + batch_id)
                self.receipts.add(txn, _MERGED + batch_id, checksums, days)

    def take_in(self, delivery: Delivery) -> int:
        """Ingest a delivery atomically and idempotently, and return the latest edition.

        Reusing a name with different content raises ``LoadRejectedError`` and changes nothing. Update precedence
        is determined by ``update_id``, regardless of delivery order.
        """
        datasets = delivery.parts()
        checksums = {
            name: ContentDigest.of(df).checksum for name, df in datasets.items()
        }
        with WriteTransaction(self.spark, self.root) as txn:
            if not self.receipts.has(delivery.name, checksums):
                staged_postings = txn.additions_to(self.postings)
                if "postings" in datasets and not self._has_postings(
                    _MERGED + delivery.name, checksums
                ):
                    staged_postings.put_batch(datasets["postings"], delivery.name)
                line_days = (
                    self.lines.stage(datasets["posting_lines"], txn)
                    if "posting_lines" in datasets
                    else set()
                )
                for name, (updates_name, _, _) in _VERSIONED_SOURCES.items():
                    if updates_name in datasets:
                        self._merge_updates(txn, name, datasets[updates_name])
                self.receipts.add(
                    txn, delivery.name, checksums, line_days | staged_postings.days()
                )
        return len(self.receipts) - 1

    def ledger(self, edition: int, days: Collection[date] | None = None) -> Ledger:
        """Return a ledger with the accounts and rates as of ``edition`` and all stored postings, or those for ``days``."""
        delivered, parsed = (
            table.read(days).select(*POSTING_BODY.names)
            for table in (self.postings, self.lines.postings)
        )
        return Ledger(
            delivered.union(parsed),
            self.table("accounts", edition),
            self.table("rates", edition),
        )

    def table(self, name: str, edition: int) -> DataFrame:
        """Read the accounts or rates table as of ``edition``."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.root}/{name}/{self.last_change(name, edition)}"
        )

    def last_change(self, name: str, edition: int) -> int:
        """Return the latest edition, up to and including ``edition``, that changed the accounts or rates table."""
        return max(
            number
            for number in map(int, list_dir(self.spark, f"{self.root}/{name}"))
            if number <= edition
        )

    def updates(self, name: str, after: int = 0) -> DataFrame:
        """Read the rows of the updates table ``name`` from editions later than ``after``."""
        schema = StructType([*SOURCE_SCHEMAS[name], *build_schema(edition=LONG)])
        updates_df = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        return updates_df.where(F.col("edition") > after).drop("edition")

    def published(self) -> tuple[int, date]:
        """Return the edition reflected by the marts' completed days, and the last date for which it applies."""
        if not self.receipts:
            raise ValueError(f"no ledger has been stored in {self.root}")
        _, edition, end_date = max(
            list_dir(self.spark, f"{self.root}/published"), default=f"=0={date.max}"
        ).split("=")
        return int(edition), date.fromisoformat(end_date)

    def mark_published(self, edition: int, end_date: date) -> None:
        """Record that the marts' completed days through ``end_date`` reflect ``edition``."""
        sequence_number = len(list_dir(self.spark, f"{self.root}/published"))
        ensure_dir(
            self.spark,
            f"{self.root}/published/{sequence_number:08}={edition}={end_date}",
        )

    def _has_postings(self, name: str, checksums: Mapping[str, str]) -> bool:
        receipt = self.receipts.get(name)
        return (
            receipt is not None
            and receipt.checksums.get("postings") == checksums["postings"]
        )

    def _merge_updates(
        self, txn: WriteTransaction, name: str, incoming_updates: DataFrame
    ) -> None:
        """Append updates that are not already stored, and re-merge only the affected accounts or currencies."""
        (updates_name, key, merge_fn), edition = _VERSIONED_SOURCES[name], len(
            self.receipts
        )
        stored_updates = self.updates(updates_name)
        ids = broadcast_if_small(incoming_updates.select("update_id"))
        new_updates = incoming_updates.join(
            skew_join(stored_updates, ids, ["update_id"], how="left_semi"),
            "update_id",
            "left_anti",
        )
        if new_updates.isEmpty():
            return
        new_updates = write_table(
            new_updates, txn.additions(f"{self.root}/{updates_name}/edition={edition}")
        )
        affected_keys = broadcast_if_small(new_updates.select(key))
        base_df, prior_updates = (
            skew_join(df, affected_keys, [key], how="left_semi")
            for df in (self.table(name, 0), stored_updates)
        )
        merged_df = conform_to_schema(
            merge_fn(base_df, prior_updates.unionByName(new_updates)),
            SOURCE_SCHEMAS[name],
        )
        unchanged_df = skew_join(
            self.table(name, edition), affected_keys, [key], how="left_anti"
        )
        self._write(txn, name, edition, unchanged_df.unionByName(merged_df))

    def _write(
        self, txn: WriteTransaction, name: str, edition: int, df: DataFrame
    ) -> None:
        conform_to_schema(df, SOURCE_SCHEMAS[name]).write.parquet(
            txn.additions(f"{self.root}/{name}/{edition}")
        )


def load_delivery(
    warehouse: Warehouse,
    sources: StoredSources,
    delivery: Delivery,
    opening_balances: DataFrame,
    seed_date: date,
    end_date: date,
) -> Period:
    """Ingest a delivery and update the marts to match a full load with quarantine, from the seed through ``end_date``.

    Turnover is loaded for new or missing days, and for days whose postings, rates or account currencies have
    changed. Balances are reloaded from the earliest affected day, and that period is returned. The mart is
    seeded if it has no seed yet or if the rate quotes for the seed date have changed. All changes are
    published atomically. A rejected load is logged and raised like any other failure.

    Batches merged into the marts since the last run are imported into the sources, and their days are
    loaded too. From then on all their postings are included, even those outside the period of their merge.
    """
    period = Period(seed_date + ONE_DAY, end_date)
    with warehouse.log.failures_of(TURNOVER_TABLE, BALANCE_TABLE):
        recover_and_compact(warehouse)
        published_edition, published_through = sources.published()
        sources.take_over_merges(warehouse)
        edition = sources.take_in(delivery)
        turnover_days = {
            *(day for day in period if day > published_through),
            *_find_missing_days(warehouse, TURNOVER_TABLE, warehouse.turnover, period),
            *(
                day
                for receipt in sources.receipts.read(published_edition + 1)
                for day in receipt.days
                if day in period
            ),
        }
        balance_days, needs_reseed = (
            _find_missing_days(warehouse, BALANCE_TABLE, warehouse.balance, period),
            False,
        )
        if sources.last_change("rates", edition) > published_edition:
            rate_snapshots = [
                sources.table("rates", number)
                for number in (published_edition, edition)
            ]
            turnover_days |= find_days_with_changed_rates(*rate_snapshots, period)
            needs_reseed = seed_quotes_differ(*rate_snapshots, seed_date)
        if sources.last_change("accounts", edition) > published_edition:
            updated_keys = broadcast_if_small(
                sources.updates("account_updates", after=published_edition).select(
                    "account_rk"
                )
            )
            account_snapshots = (
                sources.table("accounts", number)
                for number in (published_edition, edition)
            )
            histories = [
                skew_join(accounts, updated_keys, ["account_rk"], how="left_semi")
                for accounts in account_snapshots
            ]
            turnover_days |= _find_days_with_changed_versions(
                histories, period, "currency_rk", open_ended=True
            )
            balance_days |= _find_days_with_changed_versions(
                histories, period, "side_sign", open_ended=False
            )

    ledger = sources.ledger(edition, turnover_days)
    seed = None
    reload_period = period.from_earliest(turnover_days | balance_days)
    if needs_reseed or not warehouse.is_seeded():
        seed = Seed(
            build_seed_candidates(opening_balances, ledger.rates, seed_date), seed_date
        )
        reload_period = period
    turnover = build_turnover_for_days(ledger, turnover_days)
    reload_marts(
        warehouse,
        ledger.accounts,
        turnover,
        turnover_days,
        reload_period,
        seed=seed,
        quarantine=True,
    )
    sources.mark_published(edition, end_date)
    return reload_period


def _find_missing_days(
    warehouse: Warehouse, table_name: str, mart: DayPartitionedTable, period: Period
) -> set[date]:
    """Return the days not logged as finished, plus those logged with rows whose partition is missing from the mart."""
    logged_counts = warehouse.log.finished_days(table_name, period)
    stored_days = mart.days()
    return {
        day
        for day in period
        if day not in logged_counts
        or (logged_counts[day] != 0 and day not in stored_days)
    }


def _find_days_with_changed_versions(
    histories: list[DataFrame], period: Period, column: str, open_ended: bool
) -> set[date]:
    daily_dfs = (
        explode_days(build_version_spans(history, period, open_ended=open_ended))
        for history in histories
    )
    return find_changed_days(
        *(df.select("on_date", "account_rk", "versions", column) for df in daily_dfs)
    )
