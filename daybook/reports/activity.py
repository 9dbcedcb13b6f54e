"""Account activity reports. Postings are first aggregated by account or account-day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dates import is_valid_on
from daybook.functions.frames import before
from daybook.functions.money import TOTAL_TYPE, subtract_totals, coalesce_zero, total
from daybook.operators.legs import (
    CREDIT,
    DEBET,
    aggregate_account_days,
    explode_dated_legs,
    has_movement,
)


def compute_fifo_aging(postings: DataFrame, day: date) -> DataFrame:
    """Return the outstanding amount of each day's net movement as of ``day``, using FIFO offsetting.

    FIFO leaves the newest amounts outstanding, so each account's open total is allocated
    to its lots from newest to oldest.
    """
    totals = aggregate_account_days(postings.where(F.col("oper_date") <= day))
    net_movements = totals.select(
        "account_rk",
        "on_date",
        (F.col("debet_amount") - F.col("credit_amount")).alias("net"),
    )
    newest_first_window = Window.partitionBy("account_rk").orderBy(F.desc("on_date"))
    account_window = newest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lots = net_movements.withColumn(
        "open_total", F.sum("net").over(account_window)
    ).where("(open_total > 0 AND net > 0) OR (open_total < 0 AND net < 0)")
    lot_amount = F.abs("net").cast(TOTAL_TYPE)
    newer_lots_total = coalesce_zero(
        F.sum(lot_amount).over(before(newest_first_window))
    )
    return lots.select(
        "account_rk",
        F.col("on_date").alias("lot_date"),
        F.when(F.col("open_total") > 0, DEBET).otherwise(CREDIT).alias("open_side"),
        lot_amount.alias("lot_amount"),
        F.least(
            lot_amount, subtract_totals(F.abs("open_total"), newer_lots_total)
        ).alias("remaining_amount"),
        F.datediff(F.lit(day), "on_date").alias("age_days"),
    ).where("remaining_amount > 0")


def find_dormant_accounts(
    accounts: DataFrame, postings: DataFrame, day: date, min_idle_days: int = 21
) -> DataFrame:
    """Return the accounts open on ``day`` with no movement in the ``min_idle_days`` days up to and including it."""
    open_accounts = (
        accounts.where(is_valid_on(day, open_ended=True))
        .select("account_rk")
        .dropna()
        .distinct()
    )
    last_movements = (
        explode_dated_legs(postings.where(F.col("oper_date") <= day))
        .where(has_movement())
        .groupBy("account_rk")
        .agg(F.max("on_date").alias("last_movement"))
    )
    last_movement_date = F.col("last_movement")
    return (
        open_accounts.join(last_movements, "account_rk", "left")
        .where(
            last_movement_date.isNull()
            | (last_movement_date <= day - timedelta(days=min_idle_days))
        )
        .withColumn("idle_days", F.datediff(F.lit(day), last_movement_date))
    )


def find_transit_accounts(
    postings: DataFrame, match_percent: int = 95, min_transit_days: int = 3
) -> DataFrame:
    """Return the accounts whose credits and debits nearly match on at least half of their active days."""
    smaller_amount = F.least("credit_amount", "debet_amount")
    larger_amount = F.greatest("credit_amount", "debet_amount")
    is_transit_day = (smaller_amount > 0) & (
        smaller_amount * 100 >= larger_amount * match_percent
    )
    return (
        aggregate_account_days(postings)
        .where(has_movement())
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("active_days"),
            F.count_if(is_transit_day).alias("transit_days"),
            total(F.when(is_transit_day, smaller_amount)).alias("transit_amount"),
            F.min(F.when(is_transit_day, F.col("on_date"))).alias("first_date"),
            F.max(F.when(is_transit_day, F.col("on_date"))).alias("last_date"),
        )
        .where(
            (F.col("transit_days") >= min_transit_days)
            & (F.col("transit_days") * 2 >= F.col("active_days"))
        )
    )
