"""Bank-wide balance sheet reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.money import (
    TOTAL_TYPE,
    subtract_totals,
    coalesce_one,
    safe_divide,
    to_rub,
    total,
    total_to_rub,
)
from daybook.functions.sides import ASSET_SIGN, LIABILITY_SIGN, side_name, signed_amount
from daybook.operators.ordered import exact_percentiles, with_running_total
from daybook.operators.rates import get_latest_rates, with_rate
from daybook.operators.runs import explode_days
from daybook.operators.skew import broadcast_if_small, skew_join
from daybook.operators.versions import build_version_spans, with_span
from daybook.plans.marts import Marts
from daybook.scratch import checkpointed

PERCENTILES = (10, 50, 90, 99)


def daily_trial_balance(marts: Marts) -> DataFrame:
    """Aggregate rouble turnover and balances by day, side and currency, with subtotals per side and per day.

    Turnover is included only where the account has a balance row. The two marts are aggregated
    separately and unioned rather than joined, which avoids shuffling the daily balance rows.
    """
    group_keys = ["on_date", "side_sign", "currency_rk"]
    spans = build_version_spans(marts.accounts, marts.period, open_ended=False).where(
        "versions = 1"
    )
    turnover_totals = (
        with_span(marts.turnover, spans, "on_date", how="inner")
        .groupBy(*group_keys)
        .agg(
            total("debet_amount_rub").alias("debet_rub"),
            total("credit_amount_rub").alias("credit_rub"),
        )
    )
    balance_totals = (
        marts.daily_balances()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("account_count"),
            total("balance_out_rub").alias("balance_rub"),
        )
        .withColumn("net_rub", signed_amount(F.col("side_sign"), F.col("balance_rub")))
    )
    combined_totals = balance_totals.unionByName(
        turnover_totals, allowMissingColumns=True
    ).withColumn("side", _side_column())
    rollup_keys = ["on_date", "side", "currency_rk"]
    amount_columns = ["debet_rub", "credit_rub", "balance_rub", "net_rub"]
    grain = (
        F.when(F.grouping("side") == 1, "day")
        .when(F.grouping("currency_rk") == 1, "side")
        .otherwise("currency")
    )
    return (
        combined_totals.groupingSets(
            [rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys
        )
        .agg(
            grain.alias("grain"),
            F.sum("account_count").alias("account_count"),
            *(total(name).alias(name) for name in amount_columns),
        )
        .select(
            "on_date", "grain", "side", "currency_rk", "account_count", *amount_columns
        )
    )


def compute_open_positions(marts: Marts, rates: DataFrame) -> DataFrame:
    """Compute assets minus liabilities per day and currency, with the value at that day's rate and the daily change."""

    def sum_balances_for_side(sign: int) -> Column:
        return total(F.when(F.col("side_sign") == sign, F.col("balance_out")))

    positions = (
        explode_days(marts.runs.dropna(subset=["balance_out", "currency_rk"]))
        .groupBy("on_date", "currency_rk")
        .agg(
            sum_balances_for_side(ASSET_SIGN).alias("assets"),
            sum_balances_for_side(LIABILITY_SIGN).alias("liabilities"),
        )
        .withColumn(
            "net_position", subtract_totals(F.col("assets"), F.col("liabilities"))
        )
    )
    net_position = F.col("net_position")
    previous_day_window = (
        Window.partitionBy("currency_rk")
        .orderBy(F.unix_date("on_date"))
        .rangeBetween(-1, -1)
    )
    return with_rate(positions, rates, "on_date", marts.period).select(
        *positions.columns,
        total_to_rub(net_position, "reduced_course").alias("position_rub"),
        subtract_totals(
            net_position, F.max(net_position).over(previous_day_window)
        ).alias("day_change"),
    )


def revalue_balances(marts: Marts, rates: DataFrame) -> DataFrame:
    """Revalue closing balances at the closing rate and compute the unrealised gain over their historical rouble value."""
    closing_balances = marts.closing_balances().where(F.col("balance_out").isNotNull())
    revalued_rub = to_rub(F.col("balance_out"), "reduced_course")
    closing_rates = broadcast_if_small(
        get_latest_rates(rates, marts.period.last), rates
    )
    return skew_join(closing_balances, closing_rates, ["currency_rk"]).select(
        "account_rk",
        _side_column().alias("side"),
        "currency_rk",
        "balance_out",
        "balance_out_rub",
        coalesce_one("reduced_course").alias("closing_course"),
        revalued_rub.cast(TOTAL_TYPE).alias("revalued_rub"),
        signed_amount(F.col("side_sign"), revalued_rub - F.col("balance_out_rub"))
        .cast(TOTAL_TYPE)
        .alias("gain_rub"),
    )


def concentration(marts: Marts) -> DataFrame:
    """Rank the positive closing balances on each side in descending order, with their cumulative share."""
    positive_balances = marts.closing_balances().where("balance_out_rub > 0")
    holdings = checkpointed(
        positive_balances.select(
            "account_rk", _side_column().alias("side"), "balance_out_rub"
        )
    )
    sort_keys = [F.desc("balance_out_rub"), "account_rk"]
    ranked = with_running_total(
        holdings,
        ["side"],
        sort_keys,
        "balance_out_rub",
        "running_rub",
        position="place",
    )
    side_totals = holdings.groupBy("side").agg(
        F.sum("balance_out_rub").alias("side_rub")
    )
    # Safe to broadcast: the totals have only one row per side.
    return ranked.join(F.broadcast(side_totals), "side").select(
        *holdings.columns,
        "place",
        "running_rub",
        safe_divide(F.col("running_rub"), F.col("side_rub")).alias("running_share"),
    )


def compute_daily_percentiles(marts: Marts) -> DataFrame:
    """Compute the exact 10th, 50th, 90th and 99th percentiles of rouble balances per day and side."""
    balances = marts.daily_balances().withColumn("side", _side_column())
    return exact_percentiles(
        balances, ["on_date", "side"], "balance_out_rub", PERCENTILES
    ).select(
        "on_date",
        "side",
        F.col("row_count").alias("account_count"),
        *(F.col(f"p{percent}").alias(f"p{percent}_rub") for percent in PERCENTILES),
    )


def _side_column() -> Column:
    return side_name(F.col("side_sign"))
