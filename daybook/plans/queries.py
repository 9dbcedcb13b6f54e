"""Preconfigured job runs over the source data in a directory.

Each run writes its tables to a new path under the shared checkpoint directory and returns the
stored result. Some replay posting arrival order to show how late-arriving data affects the marts.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.controls.loads import plan_reloads
from daybook.controls.marts import find_rollforward_breaks
from daybook.defaults import (
    BUSINESS_DAY,
    FOLLOWING_WEEK,
    LAST_DELIVERED_DAY,
    MONTH,
    MONTH_AND_WEEK,
    MONTH_CLOSED_AT,
    SEED_DATE,
    WITHDRAWN_DAY,
)
from daybook.functions.dates import arrival_delay_days, timestamp_ntz_lit
from daybook.operators.history import (
    merge_account_updates,
    merge_rate_updates,
    repair_timeline,
)
from daybook.operators.legs import explode_posted_accounts
from daybook.period import ONE_DAY, Period
from daybook.plans import loads, merges, restatements
from daybook.plans.balance_history import load_balance_history
from daybook.plans.deliveries import Delivery, StoredSources, load_delivery
from daybook.plans.landing import LineIngestor, land_postings, compute_landing_totals
from daybook.plans.marts import (
    Marts,
    count_changed_rows,
    compute_control_totals,
    get_mart_changes,
    join_marts,
    snapshot_marts,
)
from daybook.plans.staging import LoadError
from daybook.scratch import checkpointed, new_scratch_path
from daybook.session import bounded_tasks
from daybook.sources.folders import write_table
from daybook.sources.ledger import Ledger, read_source
from daybook.sources.load_log import COMPLETED
from daybook.sources.publication import WriteTransaction
from daybook.sources.receipts import LoadRejectedError
from daybook.sources.snapshot import Snapshot
from daybook.sources.warehouse import Warehouse

TURN_OF_MONTH = Period(date(2018, 1, 25), FOLLOWING_WEEK.last)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse under the shared checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def month_load(
    spark: SparkSession,
    data_dir: str,
    seed_date: date = SEED_DATE,
    period: Period = MONTH,
) -> DataFrame:
    """Seed and load a month, then return the joined turnover and balance marts."""
    warehouse = create_temp_warehouse(spark)
    opening = read_source(spark, data_dir, "opening")
    loads.load_month(
        warehouse, Ledger.read(spark, data_dir), opening, seed_date, period
    )
    return join_marts(warehouse)


def range_load_quarantined(
    spark: SparkSession, data_dir: str, period: Period = MONTH_AND_WEEK
) -> DataFrame:
    """Seed and load a date range, quarantining invalid keys, then return the joined marts."""
    warehouse = create_temp_warehouse(spark)
    opening = read_source(spark, data_dir, "opening")
    loads.load_month(
        warehouse,
        Ledger.read(spark, data_dir),
        opening,
        period.eve,
        period,
        quarantine=True,
    )
    return join_marts(warehouse)


def opening_balance_seed(
    spark: SparkSession, data_dir: str, seed_date: date = SEED_DATE
) -> DataFrame:
    """Seed an empty balance mart and return it."""
    warehouse = create_temp_warehouse(spark)
    opening, rates = (
        read_source(spark, data_dir, name) for name in ("opening", "rates")
    )
    loads.seed_balances(warehouse, opening, rates, seed_date)
    return warehouse.balance.read()


def turnover_backfill(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Load and return the turnover for a date range."""
    warehouse = create_temp_warehouse(spark)
    loads.load_turnover(warehouse, Ledger.read(spark, data_dir), period)
    return warehouse.turnover.read(period)


def account_turnover_day(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY
) -> DataFrame:
    """Load and return the turnover for one day."""
    return turnover_backfill(spark, data_dir, Period.of(day))


def balance_backfill(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Load and return the balances for a date range, using the stored seed and turnover."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period)
    loads.load_turnover(warehouse, ledger, period)
    loads.load_balances(warehouse, ledger.accounts, period)
    return warehouse.balance.read(period)


def account_balance_day(
    spark: SparkSession,
    data_dir: str,
    day: date = BUSINESS_DAY,
    seed_date: date = SEED_DATE,
) -> DataFrame:
    """Backfill the marts up to ``day``, then load and return that day's balances."""
    ledger = Ledger.read(spark, data_dir)
    prior_period = Period(seed_date + ONE_DAY, day - ONE_DAY)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, prior_period)
    loads.load_turnover(warehouse, ledger, Period(prior_period.first, day))
    loads.load_balances(warehouse, ledger.accounts, prior_period)
    loads.load_balances(warehouse, ledger.accounts, Period.of(day))
    return warehouse.balance.read([day])


def day_rerun(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY, period: Period = MONTH
) -> DataFrame:
    """Load a month without one day's late postings, reload only that day and return the joined marts."""
    return join_marts(_create_warehouse_with_reloaded_day(spark, data_dir, day, period))


def balance_rollforward_breaks(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY, period: Period = MONTH
) -> DataFrame:
    """Reload one day with its late postings and return the stored balances that fail the roll-forward check."""
    warehouse = _create_warehouse_with_reloaded_day(
        spark, data_dir, day, period, quarantine=True
    )
    return find_rollforward_breaks(
        Marts.stored(warehouse, read_source(spark, data_dir, "accounts"), period)
    )


def delete_date_slice(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY, period: Period = MONTH
) -> DataFrame:
    """Load a month, delete one day and return the control totals of the reopened warehouse."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period)
    loads.load_range(warehouse, ledger, period)
    loads.withdraw_days(warehouse, [day])
    return compute_control_totals(
        Warehouse(spark, warehouse.root), Period(period.eve, period.last)
    )


def range_load_rollback(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    closed_at: datetime = MONTH_CLOSED_AT,
    reloaded: Period = TURN_OF_MONTH,
) -> DataFrame:
    """Close a month, reload a date range atomically and return control totals with a ``published`` flag."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period)
    loads.load_range(warehouse, ledger.known_at(closed_at), period)
    try:
        loads.load_range(warehouse, ledger, reloaded)
        published = True
    except LoadError:
        published = False
    return compute_control_totals(warehouse).withColumn("published", F.lit(published))


def load_audit_completed(
    spark: SparkSession, data_dir: str, day: date = BUSINESS_DAY, period: Period = MONTH
) -> DataFrame:
    """Load a month, reload one of its days and return the new load log records."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period)
    warehouse.log.adopt(read_source(spark, data_dir, "load_log"))
    last_log_id = warehouse.log.last_id()
    loads.load_range(warehouse, ledger, period)
    loads.load_range(warehouse, ledger, Period.of(day))
    attempt = F.row_number().over(
        Window.partitionBy("table_name", "on_date").orderBy("id")
    )
    new_records = warehouse.log.read().where(F.col("id") > last_log_id)
    return new_records.select(
        "table_name",
        "on_date",
        attempt.alias("attempt"),
        "status",
        "rows_loaded",
        "error_message",
    )


def load_audit_error(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    daily: Period = FOLLOWING_WEEK,
) -> DataFrame:
    """Load a month, then run daily loads, continuing on failure, and return the daily loads' log records."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period)
    warehouse.log.adopt(read_source(spark, data_dir, "load_log"))
    loads.load_range(warehouse, ledger, period)
    last_log_id = warehouse.log.last_id()
    for day in daily:
        with suppress(LoadError):
            loads.load_turnover(warehouse, ledger, Period.of(day))
        with suppress(LoadError):
            loads.load_balances(warehouse, ledger.accounts, Period.of(day))
    new_records = warehouse.log.read().where(F.col("id") > last_log_id)
    return new_records.join(
        compute_control_totals(warehouse, daily), ["table_name", "on_date"]
    ).select(
        "table_name",
        "on_date",
        "status",
        "rows_loaded",
        F.coalesce(F.col("error_message") != "", F.lit(False)).alias("has_message"),
        F.col("row_count").alias("stored_rows"),
    )


def turnover_late_merge(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Load turnover from on-time postings, merge the late ones and return the changed rows."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    loads.load_turnover(warehouse, ledger.where(arrival_delay_days() <= 0), period)
    return merges.merge_postings(
        warehouse, ledger.where(arrival_delay_days() > 0), "late-postings", period
    ).changes


def balance_late_restatement(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    closed_at: datetime = MONTH_CLOSED_AT,
) -> DataFrame:
    """Close a month, restate it for late-arriving postings and return the changed balances."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period)
    loads.load_range(warehouse, ledger.known_at(closed_at), period)
    return restatements.restate_late_postings(warehouse, ledger, closed_at, period)


def rate_update_restatement(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Load a month, store the corrected rates, restate the month and return the changed turnover."""
    ledger = Ledger.read(spark, data_dir)
    opening = read_source(spark, data_dir, "opening")
    warehouse = create_temp_warehouse(spark)
    loads.load_month(warehouse, ledger, opening, period.eve, period)
    merged_rates = merge_rate_updates(
        ledger.rates, read_source(spark, data_dir, "rate_updates")
    )
    corrected_ledger = replace(
        ledger, rates=write_table(merged_rates, f"{warehouse.root}/rates.parquet")
    )
    return restatements.restate_rates(
        warehouse, corrected_ledger, ledger.rates, opening, period.eve, period
    )


def stale_days_refresh(
    spark: SparkSession,
    data_dir: str,
    day: date = WITHDRAWN_DAY,
    period: Period = MONTH,
) -> DataFrame:
    """Rebuild the marts from the source load log, delete a day, refresh stale days and summarize the daily changes."""
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_warehouse_from_log(spark, data_dir, ledger, period)
    loads.withdraw_days(warehouse, [day])
    snapshots = snapshot_marts(warehouse)
    last_log_id = warehouse.log.last_id()
    restatements.refresh_stale_days(warehouse, ledger, period)
    with bounded_tasks(spark, ledger.accounts.count() * len(period)):
        daily_changes = checkpointed(
            _summarize_daily_changes(warehouse, snapshots, last_log_id, period)
        )
    return daily_changes.withColumnRenamed("logged", "reloaded")


def late_batches_to_marts(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    closed_at: datetime = MONTH_CLOSED_AT,
) -> DataFrame:
    """Close a month, submit four batches and return the effect of each submission per mart and day.

    The first batch holds postings that arrived on the day after the close, and is interrupted between marts and resumed.
    It is then resubmitted. Finally, all later postings are submitted under the same batch name, then under a new one.
    """
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(
        spark, data_dir, ledger, period, quarantine=True
    )
    loads.load_range(warehouse, ledger.known_at(closed_at), period, quarantine=True)
    late_ledger, second_batch = (
        ledger.where(F.col("loaded_at") >= timestamp_ntz_lit(since))
        for since in (closed_at, closed_at + ONE_DAY)
    )
    first_batch = late_ledger.known_at(closed_at + ONE_DAY)

    reports = []
    for submission_no, (batch, name) in enumerate(
        [
            (first_batch, "A"),
            (first_batch, "A"),
            (second_batch, "A"),
            (second_batch, "B"),
        ],
        start=1,
    ):
        snapshots = snapshot_marts(warehouse)
        last_log_id = warehouse.log.last_id()
        outcome = _submit_batch(
            warehouse, batch, name, period, is_stopped=submission_no == 1
        )
        posted_accounts = explode_posted_accounts(
            batch.postings.where(period.holds("oper_date"))
        ).distinct()
        daily_changes = _summarize_daily_changes(
            warehouse, snapshots, last_log_id, period, posted_accounts
        )
        reports.append(
            checkpointed(
                daily_changes.withColumns(
                    {"offer_no": F.lit(submission_no), "outcome": F.lit(outcome)}
                )
            )
        )
    metric_columns = ["changed_rows", "row_count", "total_rub", "logged"]
    return reduce(DataFrame.unionByName, reports).select(
        "offer_no", "table_name", "on_date", "outcome", *metric_columns
    )


def balance_version_history(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Store and return every version of the period's daily balances with its validity interval."""
    warehouse = create_temp_warehouse(spark)
    load_balance_history(
        warehouse,
        Ledger.read(spark, data_dir),
        read_source(spark, data_dir, "opening"),
        period,
    )
    return warehouse.balance_history.read()


def deliveries_to_marts(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    closed_at: datetime = MONTH_CLOSED_AT,
    day: date = LAST_DELIVERED_DAY,
) -> DataFrame:
    """Close a month, ingest everything delivered since, load through ``day`` and return the mart changes."""
    ledger = Ledger.read(spark, data_dir)
    opening = read_source(spark, data_dir, "opening")
    warehouse = create_temp_warehouse(spark)
    sources = StoredSources(spark, f"{warehouse.root}/sources")
    sources.start_from(ledger.known_at(closed_at))
    loads.load_month(
        warehouse,
        ledger.known_at(closed_at),
        opening,
        period.eve,
        period,
        quarantine=True,
    )
    snapshots = snapshot_marts(warehouse)

    other_sources = (
        read_source(spark, data_dir, name)
        for name in ("posting_lines", "account_updates", "rate_updates")
    )
    delivery = Delivery(
        "since-close",
        ledger.postings.where(F.col("loaded_at") >= timestamp_ntz_lit(closed_at)),
        *other_sources,
    )
    load_delivery(warehouse, sources, delivery, opening, period.eve, day)
    return get_mart_changes(snapshots)


def account_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending updates into the account history, then store and return it."""
    accounts, updates = (
        read_source(spark, data_dir, name) for name in ("accounts", "account_updates")
    )
    return write_table(
        merge_account_updates(accounts, updates), new_scratch_path(spark, "accounts")
    )


def account_timeline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove overlaps and redundant versions from the account history, then store and return it."""
    return write_table(
        repair_timeline(read_source(spark, data_dir, "accounts")),
        new_scratch_path(spark, "accounts"),
    )


def postings_land_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings partitioned by business date and return the stored table's control totals."""
    landing_table = land_postings(
        read_source(spark, data_dir, "postings"),
        new_scratch_path(spark, "postings"),
        "all",
    )
    return compute_landing_totals(landing_table.read())


def posting_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw posting lines and return the outcome for each line."""
    lines = read_source(spark, data_dir, "posting_lines")
    ingestor = LineIngestor(spark, new_scratch_path(spark, "intake"))
    ingestor.take_in(lines)
    return ingestor.receipt(lines)


def _create_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    ledger: Ledger,
    period: Period,
    quarantine: bool = False,
) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    opening = read_source(spark, data_dir, "opening")
    loads.seed_balances(
        warehouse, opening, ledger.rates, period.eve, quarantine=quarantine
    )
    return warehouse


def _submit_batch(
    warehouse: Warehouse, batch: Ledger, name: str, period: Period, is_stopped: bool
) -> str:
    """Merge a batch and return its outcome. If ``is_stopped``, simulate a crash and recover in a reopened warehouse."""

    def interrupt_after_turnover(path: str) -> None:
        if is_stopped and path == warehouse.turnover.path:
            raise SystemExit

    try:
        result = merges.merge_postings(
            warehouse,
            batch,
            name,
            period,
            quarantine=True,
            on_published=interrupt_after_turnover,
        )
    except SystemExit:
        merges.recover_and_compact(Warehouse(warehouse.spark, warehouse.root))
        return "merged"
    except LoadRejectedError:
        return "refused"
    return "merged" if result.is_new else "skipped"


def _summarize_daily_changes(
    warehouse: Warehouse,
    snapshots: dict[str, Snapshot],
    last_log_id: int,
    period: Period,
    candidate_accounts: DataFrame | None = None,
) -> DataFrame:
    """Return changed row counts and totals per mart and day. ``logged`` flags a completed load after ``last_log_id``."""
    join_keys = ["table_name", "on_date"]
    completed_loads = warehouse.log.read().where(
        (F.col("id") > last_log_id) & (F.col("status") == COMPLETED)
    )
    return (
        compute_control_totals(warehouse.require_settled(), period)
        .join(
            completed_loads.select(*join_keys, F.lit(True).alias("logged")),
            join_keys,
            "left",
        )
        .join(count_changed_rows(snapshots, candidate_accounts), join_keys, "left")
        .fillna({"logged": False, "changed_rows": 0})
        .select(*join_keys, "logged", "changed_rows", "row_count", "total_rub")
    )


def _create_warehouse_from_log(
    spark: SparkSession, data_dir: str, ledger: Ledger, period: Period
) -> Warehouse:
    """Rebuild a warehouse from the source load log, using the postings that had arrived by each day's load time."""
    log = read_source(spark, data_dir, "load_log")
    # One row per day of the period.
    plan = checkpointed(
        plan_reloads(log, ledger.postings.limit(0), period).withColumnRenamed(
            "on_date", "oper_date"
        )
    )
    loaded_postings = ledger.postings.join(F.broadcast(plan), "oper_date").where(
        "loaded_at <= turnover_loaded_at"
    )
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period)
    # The source log already contains these loads, so record the rebuild in a separate log.
    rebuild_warehouse = Warehouse(spark, warehouse.root, log_name="rebuild_log")
    loads.load_range(
        rebuild_warehouse,
        replace(ledger, postings=loaded_postings.select(*ledger.postings.columns)),
        period,
    )

    never_loaded_days = {
        row.oper_date for row in plan.collect() if row.balance_loaded_at is None
    }
    with WriteTransaction(spark, warehouse.root) as transaction:
        transaction.replace(warehouse.balance, None, never_loaded_days)
    warehouse.log.adopt(log)
    return warehouse


def _create_warehouse_with_reloaded_day(
    spark: SparkSession,
    data_dir: str,
    day: date,
    period: Period,
    quarantine: bool = False,
) -> Warehouse:
    ledger = Ledger.read(spark, data_dir)
    warehouse = _create_seeded_warehouse(spark, data_dir, ledger, period, quarantine)
    initial_ledger = ledger.where(
        (F.col("oper_date") != day) | (arrival_delay_days() <= 0)
    )
    loads.load_range(warehouse, initial_ledger, period, quarantine=quarantine)
    loads.load_range(warehouse, ledger, Period.of(day), quarantine=quarantine)
    return warehouse
