"""Reconciliations of postings against the turnover mart, and of turnover against balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.frames import before
from daybook.functions.money import TOTAL_TYPE, subtract_totals, coalesce_zero, total
from daybook.functions.sides import signed_amount
from daybook.operators.legs import SIDES, explode_legs
from daybook.operators.runs import merge_runs, next_day_value
from daybook.operators.skew import skew_join
from daybook.operators.versions import with_span
from daybook.period import Period
from daybook.plans.marts import Marts
from daybook.session import estimate_num_tasks
from daybook.sources.schemas import BALANCE_AMOUNT_COLUMNS, MART_KEY


def reconcile_turnover(
    postings: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Return control totals per day and side. ``difference`` is 0 unless mart rows are missing."""
    posting_totals = (
        explode_legs(
            postings.where(period.holds("oper_date")),
            F.col("oper_date").alias("on_date"),
        )
        .groupBy("on_date", "side")
        .agg(
            F.count("*").alias("posting_count"),
            total("amount").alias("posted_amount"),
            total(F.when(F.col("account_rk").isNull(), F.col("amount"))).alias(
                "no_account_amount"
            ),
        )
    )
    side_totals = [
        F.struct(
            F.lit(side).alias("side"),
            total(f"{side}_amount").alias("mart_amount"),
            total(f"{side}_amount_rub").alias("mart_amount_rub"),
        )
        for side in SIDES
    ]
    mart_totals = (
        turnover.groupBy("on_date")
        .agg(F.array(*side_totals).alias("sides"))
        .select("on_date", F.inline("sides"))
    )
    spine = period.calendar(postings.sparkSession).withColumn(
        "side", F.explode(F.lit(list(SIDES)))
    )
    joined = spine.join(posting_totals, spine.columns, "left").join(
        mart_totals, spine.columns, "left"
    )
    zero_filled = joined.withColumns(
        {
            name: coalesce_zero(name)
            for name in joined.columns
            if name not in spine.columns
        }
    )
    difference = subtract_totals(
        subtract_totals(F.col("posted_amount"), F.col("no_account_amount")),
        F.col("mart_amount"),
    )
    return zero_filled.withColumn("difference", difference)


def stranded_turnover(marts: Marts) -> DataFrame:
    """Return the turnover that is not reflected in any balance, aggregated by account and reason."""
    coverage = merge_runs(
        marts.runs.withColumn("has_balance", F.col("balance_out").isNotNull()),
        ["has_balance"],
    )
    unmatched_turnover = with_span(marts.turnover, coverage, "on_date").where(
        "has_balance IS NOT TRUE"
    )
    open_version_start = F.when(
        F.col("data_actual_end_date").isNull(), F.col("data_actual_date")
    )
    version_summary = marts.accounts.groupBy("account_rk").agg(
        F.count("*").alias("versions"), F.min(open_version_start).alias("open_since")
    )
    reason = (
        F.when(F.col("has_balance").isNotNull(), "unknown_side")
        .when(F.col("versions").isNull(), "unknown_account")
        .when(F.col("open_since") <= F.col("on_date"), "open_ended")
        .otherwise("not_valid")
    )
    return (
        skew_join(unmatched_turnover, version_summary, ["account_rk"])
        .groupBy("account_rk", reason.alias("reason"))
        .agg(
            F.count("*").alias("turnover_days"),
            F.min("on_date").alias("first_date"),
            F.max("on_date").alias("last_date"),
            total("credit_amount_rub").alias("credit_amount_rub"),
            total("debet_amount_rub").alias("debet_amount_rub"),
        )
    )


def carry_breaks(marts: Marts) -> DataFrame:
    """Return non-zero balances that are not carried forward because the next day's balance is missing or null."""
    opening = marts.opening_balances().withColumn("valid_from", F.col("on_date"))
    columns = ["account_rk", "valid_from", "valid_to", *BALANCE_AMOUNT_COLUMNS]
    runs = marts.runs.select(*columns).unionByName(
        opening.withColumnRenamed("on_date", "valid_to")
    )

    has_balance = F.col("balance_out").isNotNull()
    later_runs_window = before(
        Window.partitionBy("account_rk").orderBy(F.desc("valid_from"))
    )
    next_day_has_balance = next_day_value(has_balance)
    return (
        runs.select(
            F.col("valid_to").alias("on_date"),
            "account_rk",
            *BALANCE_AMOUNT_COLUMNS,
            F.when(next_day_has_balance.isNull(), "no_row")
            .when(~next_day_has_balance, "null_balance")
            .alias("reason"),
            F.min(F.when(has_balance, F.col("valid_from")))
            .over(later_runs_window)
            .alias("resumed_on"),
        )
        .where(F.col("reason").isNotNull() & (F.col("on_date") < marts.period.last))
        .where("balance_out != 0 OR balance_out_rub != 0")
    )


def find_rollforward_breaks(marts: Marts) -> DataFrame:
    """Return the balance rows that do not equal the previous day's balance plus the day's net turnover.

    Reloads do not cascade, so stale balances start on the day after a reloaded day.
    ``expected_out`` and ``expected_out_rub`` contain the recomputed balances.
    """
    balances = marts.daily_balances().unionByName(
        marts.opening_balances(), allowMissingColumns=True
    )
    suffixes = ("", "_rub")
    net_columns = (
        (
            coalesce_zero(f"debet_amount{suffix}")
            - coalesce_zero(f"credit_amount{suffix}")
        ).alias(f"net{suffix}")
        for suffix in suffixes
    )
    combined = balances.select(
        *MART_KEY, "side_sign", "balance_out", "balance_out_rub"
    ).unionByName(
        marts.turnover.select(*MART_KEY, *net_columns), allowMissingColumns=True
    )
    # Sort each day's turnover row directly before its balance row, so one shuffle is enough to match them.
    turnover_first_window = Window.partitionBy("account_rk").orderBy(
        "on_date", F.isnull("net")
    )
    is_same_day = F.lag("on_date").over(turnover_first_window) == F.col("on_date")
    movement_columns = {
        f"moved{suffix}": F.when(
            is_same_day, F.lag(f"net{suffix}").over(turnover_first_window)
        )
        for suffix in suffixes
    }
    repartitioned = combined.repartition(
        estimate_num_tasks(combined.sparkSession, marts.most_balances()), "account_rk"
    )
    balance_rows = repartitioned.withColumns(movement_columns).where(F.isnull("net"))
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    has_previous_day = F.lag("on_date").over(account_window) == F.date_sub("on_date", 1)

    def expected_balance(suffix: str) -> Column:
        previous_balance = coalesce_zero(
            F.when(has_previous_day, F.lag(f"balance_out{suffix}").over(account_window))
        )
        net_turnover = coalesce_zero(f"moved{suffix}")
        return (
            (previous_balance + signed_amount(F.col("side_sign"), net_turnover))
            .cast(TOTAL_TYPE)
            .alias(f"expected_out{suffix}")
        )

    return (
        balance_rows.select(
            *MART_KEY,
            "balance_out",
            expected_balance(""),
            "balance_out_rub",
            expected_balance("_rub"),
        )
        .where(marts.period.holds("on_date"))
        .where(
            "NOT (balance_out <=> expected_out AND balance_out_rub <=> expected_out_rub)"
        )
    )
