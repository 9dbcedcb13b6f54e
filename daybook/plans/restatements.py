"""Restate stored marts after late postings or rate corrections, reloading only the affected days."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.controls.loads import plan_reloads
from daybook.functions.dates import timestamp_ntz_lit
from daybook.functions.money import coalesce_one
from daybook.operators.balance import build_seed_candidates
from daybook.operators.keys import has_valid_key
from daybook.operators.legs import explode_posted_accounts
from daybook.operators.rates import get_daily_rates, get_interval_rates
from daybook.operators.runs import explode_days
from daybook.operators.turnover import convert_totals_to_rub
from daybook.operators.versions import build_version_spans
from daybook.period import Period
from daybook.plans.loads import Seed, load_range, reload_marts, build_turnover_for_days
from daybook.plans.marts import diff_against_snapshot
from daybook.plans.merges import recover_and_compact, read_stored_totals
from daybook.scratch import checkpointed
from daybook.sources.day_table import DayPartitionedTable, collect_distinct_days
from daybook.sources.ledger import Ledger
from daybook.sources.schemas import MART_KEY
from daybook.sources.snapshot import Snapshot
from daybook.sources.warehouse import BALANCE_TABLE, TURNOVER_TABLE, Warehouse


def restate_late_postings(
    warehouse: Warehouse,
    ledger: Ledger,
    closed_at: datetime,
    period: Period,
    *,
    quarantine: bool = False,
) -> DataFrame:
    """Restate a period for postings that arrived at or after ``closed_at``.

    Reloads turnover for those postings' business dates, and balances from the earliest such date onward.
    Returns the changed balance rows with their old and new values.
    """
    recover_and_compact(warehouse)
    late_postings = ledger.postings.where(
        period.holds("oper_date") & (F.col("loaded_at") >= timestamp_ntz_lit(closed_at))
    )
    affected_days = collect_distinct_days(late_postings, "oper_date")
    reload_period = period.from_earliest(affected_days)
    snapshot = Snapshot(warehouse, warehouse.balance)
    load_range(
        warehouse,
        ledger,
        reload_period,
        turnover_days=affected_days,
        quarantine=quarantine,
    )
    return checkpointed(
        diff_against_snapshot(
            snapshot, explode_posted_accounts(late_postings).distinct()
        )
    )


def refresh_stale_days(
    warehouse: Warehouse, ledger: Ledger, period: Period, *, quarantine: bool = False
) -> Period:
    """Atomically reload missing, stale or withdrawn days, along with the balances after them.

    Regardless of the log, a day also counts as missing if the sources produce rows for it but a mart has none.
    Returns the period whose balances were reloaded. Arrival timestamps must be in UTC to match the log.
    """
    recover_and_compact(warehouse)
    plan = plan_reloads(warehouse.log.read(), ledger.postings, period).collect()
    turnover_days = {row.on_date for row in plan if row.reload_turnover}
    turnover_days |= warehouse.log.withdrawn_days(TURNOVER_TABLE, period)
    if missing_days := set(period) - turnover_days - warehouse.turnover.days():
        turnover_days |= collect_distinct_days(
            build_turnover_for_days(ledger, missing_days).where(has_valid_key()),
            "on_date",
        )

    balance_days = turnover_days | {row.on_date for row in plan if row.reload_balance}
    balance_days |= warehouse.log.withdrawn_days(BALANCE_TABLE, period)
    if missing_days := set(period).difference(
        period.from_earliest(balance_days), warehouse.balance.days()
    ):
        spans = build_version_spans(ledger.accounts, period, open_ended=False)
        valid_spans = (
            spans.where("versions = 1 AND account_rk IS NOT NULL")
            .select("valid_from", "valid_to")
            .distinct()
        )
        balance_days |= missing_days & collect_distinct_days(
            explode_days(valid_spans), "on_date"
        )

    reload_period = period.from_earliest(balance_days)
    load_range(
        warehouse,
        ledger,
        reload_period,
        turnover_days=turnover_days,
        quarantine=quarantine,
    )
    return reload_period


def restate_rates(
    warehouse: Warehouse,
    ledger: Ledger,
    old_rates: DataFrame,
    opening: DataFrame,
    seed_date: date,
    period: Period,
    *,
    quarantine: bool = False,
) -> DataFrame:
    """Restate marts loaded with ``old_rates`` using the ledger's rates, without reading any postings.

    Revalues the stored totals on days where any applied rate changed, and reloads balances from the
    earliest such day onward. If the rates for the seed date changed, the seed and all balances are
    recomputed. Returns the turnover rows whose rouble amounts changed, with their old and new values.
    """
    recover_and_compact(warehouse)
    affected_days = find_days_with_changed_rates(old_rates, ledger.rates, period)
    rub_columns = ["credit_amount_rub", "debet_amount_rub"]
    old_amounts = _snapshot_amounts(warehouse.turnover, affected_days, rub_columns)
    seed = None
    reload_period = period.from_earliest(affected_days)
    if seed_quotes_differ(old_rates, ledger.rates, seed_date):
        seed = Seed(build_seed_candidates(opening, ledger.rates, seed_date), seed_date)
        reload_period = period
    revalued = convert_totals_to_rub(
        read_stored_totals(warehouse, affected_days),
        ledger.accounts,
        ledger.rates,
        period,
    )
    reload_marts(
        warehouse,
        ledger.accounts,
        revalued,
        affected_days,
        reload_period,
        seed=seed,
        quarantine=quarantine,
    )
    return _diff_amounts(
        old_amounts, warehouse.turnover.read(affected_days), rub_columns
    )


def find_days_with_changed_rates(
    old_rates: DataFrame, new_rates: DataFrame, period: Period
) -> set[date]:
    """Return the days on which the rate applied to any currency's turnover differs between two rate tables."""
    rate = coalesce_one("reduced_course").alias("course")
    applied_rates = (
        get_daily_rates(rates, period).select("currency_rk", "on_date", rate)
        for rates in (old_rates, new_rates)
    )
    return find_changed_days(*applied_rates)


def seed_quotes_differ(
    old_rates: DataFrame, new_rates: DataFrame, seed_date: date
) -> bool:
    """Return whether two rate tables could produce different seed balances."""
    return bool(
        find_changed_days(
            *(
                get_interval_rates(rates, Period.of(seed_date))
                for rates in (old_rates, new_rates)
            )
        )
    )


def find_changed_days(old_df: DataFrame, new_df: DataFrame) -> set[date]:
    """Return the ``on_date`` values of rows present in only one input. Each input must be free of duplicates."""
    unmatched = (
        old_df.unionByName(new_df).groupBy(*old_df.columns).count().where("count = 1")
    )
    return collect_distinct_days(unmatched, "on_date")


def _snapshot_amounts(
    mart: DayPartitionedTable, days: Collection[date], amount_columns: list[str]
) -> DataFrame:
    return checkpointed(
        mart.read(days).select(
            *MART_KEY, *(F.col(name).alias(f"old_{name}") for name in amount_columns)
        )
    )


def _diff_amounts(
    old_df: DataFrame, new_df: DataFrame, amount_columns: list[str]
) -> DataFrame:
    is_unchanged = " AND ".join(f"old_{name} <=> {name}" for name in amount_columns)
    diff_columns = [
        column for name in amount_columns for column in (f"old_{name}", name)
    ]
    return (
        old_df.join(new_df, MART_KEY, "full")
        .where(f"NOT ({is_unchanged})")
        .select(*MART_KEY, *diff_columns)
    )
